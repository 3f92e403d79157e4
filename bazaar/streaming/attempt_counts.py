"""Attempts, registrations and failed logins per address and clock hour, on
the attempt stream.

A windowed streaming aggregation with a watermark: each (address, hour)
row is written once, when the watermark passes the end of its hour, so it
can no longer change.  When a bounded run ends, hours still open are read
from the query's state with the state data source, so the final result also
holds them, with the same late rows left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTS = ("attempts", "registrations", "failed_logins")


def hourly_counts(attempts: DataFrame, lateness: str) -> DataFrame:
    rows = attempts.withWatermark("attempted_at", lateness)
    failed = (F.col("kind") == "login") & F.coalesce(F.col("credentials_ok") == F.lit(False), F.lit(False))
    return (rows.groupBy("ip", F.window("attempted_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("kind") == "register").alias("registrations"),
                 F.count_if(failed).alias("failed_logins"))
            .select("ip", F.col("w.start").alias("window_start"), *COUNTS))


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Hours still held in the aggregation state (not yet written)."""
    st = spark.read.format("statestore").load(checkpoint)
    # the state key is (ip, window); the value holds one running count per
    # aggregate, in the order of hourly_counts' agg
    # aggregate: the struct cast renames the value's fields by position
    named = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"
    flat = st.select(F.col("key").getField("ip").alias("ip"),
                     F.col("key").getField("window").getField("start").alias("window_start"),
                     F.col("value").cast(named).alias("v"))
    return flat.select("ip", "window_start", *[F.col(f"v.{c}").alias(c) for c in COUNTS])


def final_counts(spark: SparkSession, sink_path: str, checkpoint: str) -> DataFrame:
    closed = spark.read.parquet(sink_path).select(
        "ip", "window_start", *[F.col(c).cast("bigint").alias(c) for c in COUNTS])
    return closed.unionByName(open_windows(spark, checkpoint))
