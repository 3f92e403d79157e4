"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def number_rows(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with a long column ``name`` that counts from 0 within ``group``.

    Rows are dealt by a hash of ``order`` into buckets of about 100,000 rows;
    each bucket is numbered by itself and starts where the one before ended, so
    a group that holds most rows is still numbered by many tasks.  ``rows`` is
    read more than once and must give the same rows each time (a stored table).
    Rows equal in ``order`` are interchangeable."""
    buckets = rows.count() // ROWS_PER_BUCKET + 1
    dealt = rows.withColumn("number_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(group, "number_bucket").agg(F.count("*").alias("number_size"))
    before = Window.partitionBy(group).orderBy("number_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("number_group"), F.col("number_bucket").alias("number_of"),
                          F.coalesce(F.sum("number_size").over(before), F.lit(0)).alias("number_start"))
    within = Window.partitionBy(group, "number_bucket").orderBy(*order)
    return (dealt.withColumn(name, F.row_number().over(within) - 1)
            .join(starts, F.col(group).eqNullSafe(F.col("number_group")) & (F.col("number_bucket") == F.col("number_of")))
            .withColumn(name, (F.col(name) + F.col("number_start")).cast("long"))
            .drop("number_bucket", "number_group", "number_of", "number_start"))
