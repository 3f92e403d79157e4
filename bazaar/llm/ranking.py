"""The first rows of each group, however large the groups are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 256


def first_rows(rows: DataFrame, group: str, order: list[Column], most: int, name: str = "rank") -> DataFrame:
    """The ``most`` first rows of each group by ``order``, numbered from 1 in a column ``name``.

    Groups are ranked in many parts first and then the best of the parts, so
    that no task's share grows with the number of input files."""
    rows = rows.withColumn("rank_part", F.spark_partition_id() % PARTS)
    for within in ([group, "rank_part"], [group]):
        rows = rows.withColumn(name, F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col(name) <= most)
    return rows.drop("rank_part")
