"""Folding the order event feed into the orders table.

Events apply in event_id order; per order the result is a handful of
order-aware aggregates (last valid status, last non-empty note, first and
last delivery), computed with ``max_by``/``min_by`` in one ``groupBy`` with
map-side partial aggregation, then joined to the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.reports import ORDER_STATUSES, PAYMENT_STATUSES

EVENT_COLUMNS = ("event_id", "event_ts", "order_id", "kind", "status", "payment_status",
                 "payment_reference", "notes")


def classify_events(events: DataFrame, orders: DataFrame, kinds=("status", "payment")) -> DataFrame:
    """Drop redelivered copies and mark each event valid or with a reason:
    unknown_order, or invalid_value (a value outside its list, exact case)."""
    ev = events.where(F.col("kind").isin(*kinds)).dropDuplicates(["event_id"])
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    ev = ev.join(known, "order_id", "left")
    value_ok = (F.when(F.col("kind") == "status", F.col("status").isin(*ORDER_STATUSES))
                .when(F.col("kind") == "payment", F.col("payment_status").isin(*PAYMENT_STATUSES)))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_order"))
              .when(~F.coalesce(value_ok, F.lit(False)), F.lit("invalid_value")))
    return ev.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_known")


def _last(value: Column, when: Column) -> Column:
    return F.max_by(value, F.when(when, F.col("event_id")))


def _nonempty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def fold_events(classified: DataFrame) -> DataFrame:
    """Per order: the values the valid events leave behind (null = untouched)."""
    ok = classified.where("valid")
    is_status, is_pay = F.col("kind") == "status", F.col("kind") == "payment"
    delivered = is_status & (F.col("status") == "delivered")
    shipped = is_status & (F.col("status") == "shipped")
    return ok.groupBy("order_id").agg(
        _last(F.col("status"), is_status).alias("e_status"),
        _last(F.col("payment_status"), is_pay).alias("e_payment_status"),
        _last(F.col("payment_reference"), is_pay & _nonempty("payment_reference")).alias("e_payment_reference"),
        _last(F.col("notes"), _nonempty("notes")).alias("e_notes"),
        _last(F.col("event_ts"), delivered).alias("e_delivered_last"),
        F.min_by(F.col("event_ts"), F.when(delivered, F.col("event_id"))).alias("e_delivered_first"),
        _last(F.col("event_ts"), shipped).alias("e_shipped_last"),
        F.max("event_id").alias("e_last_event"))


def apply_folded(orders: DataFrame, folded: DataFrame) -> DataFrame:
    """New order rows: folded values over the stored ones, by the shipping and
    delivery rules; all other columns unchanged."""
    o = orders.join(folded.withColumnRenamed("order_id", "id"), "id", "left")
    return o.select(
        *[c for c in orders.columns if c not in (
            "status", "payment_status", "payment_reference", "notes", "shipped_at", "delivered_at")],
        F.coalesce("e_status", "status").alias("status"),
        F.coalesce("e_payment_status", "payment_status").alias("payment_status"),
        F.coalesce("e_payment_reference", "payment_reference").alias("payment_reference"),
        F.coalesce("e_notes", "notes").alias("notes"),
        F.coalesce("e_shipped_last", "shipped_at", "e_delivered_first").alias("shipped_at"),
        F.coalesce("e_delivered_last", "delivered_at").alias("delivered_at"))


def apply_events(orders: DataFrame, events: DataFrame, kinds=("status", "payment")):
    """Returns (new orders, classified events)."""
    classified = classify_events(events, orders, kinds)
    return apply_folded(orders, fold_events(classified)), classified
