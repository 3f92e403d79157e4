"""The attempt throttle on a stream of attempts.

Each micro-batch is decided by the batch rule, so an address that sends most
attempts is spread over many tasks here too.  What the next micro-batch needs
to know of an address are its attempts in windows that have not surely ended:
later attempts may still fall into such a window, or come before its attempts.
They are written as the state of the micro-batch and decided again with the
new ones.  An address whose windows have all ended has no rows there.

Attempts that are further behind the latest one than the allowed lateness are
dropped when they arrive, so ended windows are final.  The latest decision
of an attempt counts; it is the one that the batch rule gives over all
accepted attempts, whatever the micro-batch boundaries.

Decisions and state lie in folders named by batch id, rewritten whole if a
micro-batch is replayed.  Only the state of the last one is read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaar.operators.auth import throttle

STATE_SCHEMA = "attempt_id long, key string, attempted_at timestamp"
DECISION_SCHEMA = "attempt_id long, window_start timestamp, allowed boolean, retry_minutes int"


def _accepted_from(attempts: DataFrame, lateness: str) -> int | None:
    """Time, in microseconds, from which attempts are accepted after ``attempts``; None if there are none."""
    return attempts.agg(F.unix_micros(F.max("attempted_at") - F.expr(f"interval {lateness}"))).first()[0]


def decision_writer(out: str, limit: int, window: dt.timedelta, lateness: str, key_col: str = "ip"):
    """foreachBatch sink: decisions of each micro-batch (``out``/decisions) and the attempts of open windows (``out``/state)."""
    window_us = int(window.total_seconds() * 1_000_000)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"batch_id={batch_id}"
        held = spark.read.schema(STATE_SCHEMA).parquet(f"{out}/state/batch_id={batch_id - 1}")
        new = batch.select("attempt_id", F.col(key_col).cast("string").alias("key"), "attempted_at")
        if (start := _accepted_from(held, lateness)) is not None:
            new = new.where(F.col("attempted_at") >= F.timestamp_micros(F.lit(start)))
        attempts = held.union(new)
        throttle(attempts, ["key"], F.lit(limit), window).write.mode("overwrite").parquet(f"{out}/decisions/{own}")

        # a window that began before this has ended for all attempts that are still accepted
        ended = F.timestamp_micros(F.lit((_accepted_from(attempts, lateness) or 0) - window_us))
        is_open = spark.read.schema(DECISION_SCHEMA).parquet(f"{out}/decisions/{own}").where(F.col("window_start") >= ended)
        (attempts.where(F.col("attempted_at") >= ended).join(is_open, "attempt_id", "left_semi")
         .write.mode("overwrite").parquet(f"{out}/state/{own}"))
    return write


def throttle_stream(attempts: DataFrame, out: str, limit: int, window: dt.timedelta, lateness: str, key_col: str = "ip") -> StreamingQuery:
    """Start deciding a stream of attempts, to the end of what is there; with the same ``out`` it goes on where it stopped."""
    spark = attempts.sparkSession
    for name, schema in (("state", STATE_SCHEMA), ("decisions", DECISION_SCHEMA)):  # before the first micro-batch there are none
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out}/{name}/batch_id=-1")
    return (attempts.writeStream.foreachBatch(decision_writer(out, limit, window, lateness, key_col))
            .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())


def final_decisions(spark: SparkSession, out: str) -> DataFrame:
    """The latest decision of every attempt."""
    log = spark.read.schema(f"{DECISION_SCHEMA}, batch_id long").parquet(f"{out}/decisions")
    latest = log.groupBy("attempt_id").agg(F.max_by(F.struct("window_start", "allowed", "retry_minutes"), "batch_id").alias("d"))
    return latest.select("attempt_id", "d.*")
