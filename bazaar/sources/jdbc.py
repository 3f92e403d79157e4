"""Moving store tables between a relational database and Spark.

Reads are split into parallel ranges of ``id``: Spark issues one query per
partition with a WHERE clause on the range, so no single task pulls the
whole table.  Writes append in parallel, one connection per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.tables import CREDENTIAL_COLUMNS, schema_of


def read_table(spark: SparkSession, url: str, name: str, *, lower: int, upper: int,
               partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``name`` in ``partitions`` id ranges between ``lower`` and ``upper``
    (bounds only shape the ranges; rows outside them are still read) and cast
    the result to the table's fixed schema."""
    df = spark.read.jdbc(url, name, column="id", lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    schema = schema_of(name)
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields
                      if f.name in df.columns])
    if name == "users":
        out = out.drop(*CREDENTIAL_COLUMNS)
    return out


def id_bounds(spark: SparkSession, url: str, name: str, properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest id, asked of the database with one small query."""
    q = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) b"
    row = {k.lower(): v for k, v in spark.read.jdbc(url, q, properties=properties or {}).first().asDict().items()}
    return int(row["lo"] or 0), int(row["hi"] or 0)


def append_table(df: DataFrame, url: str, name: str, *, partitions: int | None = None,
                 properties: dict | None = None) -> None:
    """Append rows to ``name``; ``partitions`` bounds concurrent connections."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("append").jdbc(url, name, properties=properties or {})
