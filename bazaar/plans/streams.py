"""Stream jobs run over a feed file to its end (availableNow trigger).

A run keeps its progress in a checkpoint folder; running the same job again
with the same ``out`` folder resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import new_output_dir
from bazaar.sources.tables import Tables, table_path
from bazaar.streaming import attempt_counts as AC
from bazaar.streaming import order_events as OE
from bazaar.streaming import throttle as TS
from bazaar.streaming.common import read_feed, run_to_end, start_file_sink

LATENESS = "3 hours"


def run_throttle_stream(spark: SparkSession, source: str, out: str, *, max_files: int | None = None,
                        limit: int = 5, window: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    logins = read_feed(spark, "auth_attempts", source, max_files).where(F.col("kind") == "login")
    run_to_end(TS.throttle_stream(logins, out, limit, window, LATENESS))
    return TS.final_decisions(spark, out)


def throttle_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_throttle_stream(spark, table_path(tables_dir, "auth_attempts"),
                               new_output_dir(spark, "throttle_stream"))


def run_order_events_stream(spark: SparkSession, source: str, orders: DataFrame, out: str, *,
                            max_files: int | None = None) -> DataFrame:
    """Fold the event feed into order states (log under ``out``/log) and, at the
    same time, write rejected events (``out``/rejected) as they arrive; both
    resume from their checkpoints."""
    events, again = (read_feed(spark, "order_events", source, max_files) for _ in range(2))
    rejects = start_file_sink(OE.rejects_stream(again, orders), out + "/rejected", out + "/checkpoint_rejected")
    fold = (OE.folded_stream(events, orders).writeStream.outputMode("update")
            .option("checkpointLocation", out + "/checkpoint_fold")
            .foreachBatch(OE.log_writer(out + "/log")).trigger(availableNow=True).start())
    try:
        run_to_end(fold)
        run_to_end(rejects)
    finally:
        fold.stop()
        rejects.stop()
    return OE.current_orders(spark, out + "/log", orders).select(
        "id", "status", "payment_status", "payment_reference", "notes", "shipped_at", "delivered_at")


def order_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = Tables(spark, tables_dir).shop_orders
    return run_order_events_stream(spark, table_path(tables_dir, "order_events"), orders,
                                   new_output_dir(spark, "order_events_stream"))


def run_attempt_counts_stream(spark: SparkSession, source: str, out: str, *,
                              max_files: int | None = None) -> DataFrame:
    attempts = read_feed(spark, "auth_attempts", source, max_files)
    run_to_end(start_file_sink(AC.hourly_counts(attempts, LATENESS), out + "/hours", out + "/checkpoint"))
    return AC.final_counts(spark, out + "/hours", out + "/checkpoint")


def attempts_per_ip_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_attempt_counts_stream(spark, table_path(tables_dir, "auth_attempts"),
                                     new_output_dir(spark, "attempts_per_ip_hourly"))
