"""Current versions of tables that must change together.

New versions of several tables are written first, each to a folder of its own.
Then one small file that names them all is added to the store's manifest, which
is what readers go by.  A file appears whole or not at all, so they see all old
tables or all new ones, also when a job fails half way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import shared_dir, use_utc
from bazaar.sources.tables import schema_of, table_path

MANIFEST_SCHEMA = "version bigint, tables map<string,string>"


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """All manifest entries of the store in ``tables_dir``; None before the first."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest(spark, tables_dir))
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _manifest(spark: SparkSession, tables_dir: str) -> str:
    store = spark.range(1).select(F.sha2(F.lit(tables_dir.rstrip("/")), 256)).first()[0]
    return f"{shared_dir(spark)}/current/{store[:16]}"


def current_paths(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Folders of the tables that were published for the store in ``tables_dir``."""
    entries = _entries(spark, tables_dir)
    last = None if entries is None else entries.agg(F.max_by("tables", "version")).first()[0]
    return last or {}


def read_current(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """The current version of several tables, all from one look at the manifest."""
    use_utc(spark)
    paths = current_paths(spark, tables_dir)
    return {n: spark.read.schema(schema_of(n)).parquet(paths.get(n, table_path(tables_dir, n))) for n in names}


def publish(spark: SparkSession, tables_dir: str, written: dict[str, str]) -> None:
    """Make ``written`` (table: folder) current, all at once; other tables stay as they are."""
    entries = _entries(spark, tables_dir)
    version = 0 if entries is None else entries.agg(F.max("version")).first()[0] or 0
    tables = current_paths(spark, tables_dir) | written
    spark.createDataFrame([(version + 1, tables)], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(_manifest(spark, tables_dir))
