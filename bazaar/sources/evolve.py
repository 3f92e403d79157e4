"""Reading product files of older and current layouts as one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bazaar.sources.tables import schema_of


def read_products_any_layout(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Files written before ``category_id`` existed read together with current
    ones; the missing column comes back as NULL, every other column keeps its
    type.  Reading with the current fixed schema does this without inference."""
    return spark.read.schema(schema_of("products")).parquet(*paths)
