"""The order event feed applied continuously.

The fold of an order's events (last valid status and payment status, last
non-empty reference and note, first and last delivery, last shipment) is a
set of ``max_by``/``min_by`` aggregates ordered by event id.  They give the
same answer when an event is delivered twice, so redelivered events - also
after a restart - change nothing, and the fold runs as Spark's own
streaming aggregation (state in the state store, no Python).  Each
micro-batch's updated orders are appended to a log under the batch id; an
order's current values are its latest log row.  Rejected events are a
second, stateless-but-deduplicated query over the same feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.events import EVENT_COLUMNS, apply_folded, fold_events
from bazaar.operators.reports import ORDER_STATUSES, PAYMENT_STATUSES

FOLDED = ("e_status", "e_payment_status", "e_payment_reference", "e_notes", "e_delivered_last",
          "e_delivered_first", "e_shipped_last")


def classified_stream(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Each event marked valid or with its reason; whether the order exists is
    a stream-static join with the orders table."""
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    ev = events.where(F.col("kind").isin("status", "payment")).join(known, "order_id", "left")
    value_ok = (F.when(F.col("kind") == "status", F.col("status").isin(*ORDER_STATUSES))
                .otherwise(F.col("payment_status").isin(*PAYMENT_STATUSES)))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_order"))
              .when(~F.coalesce(value_ok, F.lit(False)), F.lit("invalid_value")))
    return ev.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_known")


def folded_stream(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Updated folded values per order (use with output mode 'update')."""
    return fold_events(classified_stream(events, orders))


def rejects_stream(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Rejected events with their values, each event id once.  Events may arrive days late, so
    no watermark bounds this: the state keeps the ids of rejected events
    only (a small share of the feed)."""
    bad = classified_stream(events, orders).where(~F.col("valid"))
    return bad.dropDuplicates(["event_id"]).select(*EVENT_COLUMNS, "reason")


def log_writer(path: str):
    """foreachBatch sink: each micro-batch's updated orders go to their own
    folder named by batch id, rewritten whole if the batch is replayed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}")
    return write


def current_orders(spark: SparkSession, log_path: str, orders: DataFrame) -> DataFrame:
    """The orders with each order's latest folded values from the log."""
    log = spark.read.parquet(log_path)
    latest = log.groupBy("order_id").agg(F.max_by(F.struct(*FOLDED), "batch_id").alias("s"))
    return apply_folded(orders, latest.select("order_id", "s.*"))
