"""Jobs over raw requests and stored JSON: ingestion, validation, pricing,
order placement, JSON columns and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import ids as IDS
from bazaar.operators import orders as O
from bazaar.operators import quality as Q
from bazaar.session import materialise, new_output_dir
from bazaar.sources import jsonio as JS
from bazaar.sources.tables import Tables, scan_report


def scan_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_report(spark, tables_dir)


def ingest_order_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows; malformed bodies are also written to a quarantine folder."""
    req = Tables(spark, tables_dir).order_requests
    parsed = JS.ingest_order_requests(req)
    bad = (parsed.where(~F.col("parsed")).join(req.select("request_id", "received_at"), "request_id")
           .select("request_id", "received_at", F.col("corrupt_body").alias("body"), F.lit("malformed").alias("reason")))
    JS.write_quarantine(bad, new_output_dir(spark, "order_requests_quarantine"))
    return parsed


def decode_product_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return JS.decode_tags(Tables(spark, tables_dir).products)


def decode_order_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return JS.decode_addresses(Tables(spark, tables_dir).shop_orders)


def encode_product_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return JS.encode_tags(Tables(spark, tables_dir).products)


def encode_for_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in storage form; users and categories are written in theirs."""
    t = Tables(spark, tables_dir)
    out = new_output_dir(spark, "encode_for_storage")
    JS.users_for_storage(t.whole_users).write.parquet(out + "/users")
    JS.categories_for_storage(t.categories).write.parquet(out + "/categories")
    return JS.orders_for_storage(t.shop_orders)


def export_orders_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the orders as JSON lines and return the written lines read back."""
    path = JS.export_json(Tables(spark, tables_dir).shop_orders, new_output_dir(spark, "orders_json") + "/data")
    return JS.read_json_lines(spark, path)


def validate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = Q.changes_of(Tables(spark, tables_dir).entity_changes, "product", ["create"])
    return Q.validate(ch, "change_id", Q.PRODUCT_RULES)


def validate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = Q.changes_of(Tables(spark, tables_dir).entity_changes, "user", ["create"])
    return Q.validate(ch, "change_id", Q.USER_RULES)


def validate_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = Q.changes_of(Tables(spark, tables_dir).entity_changes, "category", ["create"])
    return Q.validate(ch, "change_id", Q.CATEGORY_RULES)


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate(Tables(spark, tables_dir).order_requests, "request_id", Q.ORDER_RULES)


def validate_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_patches(Tables(spark, tables_dir).entity_changes)


def validate_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_order_events(Tables(spark, tables_dir).order_events)


def assign_order_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.assign_order_numbers(Tables(spark, tables_dir).order_requests)


def price_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.price_orders(Tables(spark, tables_dir).order_requests)


def snapshot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return O.snapshot_items(t.order_requests, t.products)


def place_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide every request; write the rejects, and new shop_orders and
    order_items snapshots with the accepted orders and their lines appended."""
    t = Tables(spark, tables_dir)
    req, orders, items, products = t.order_requests, t.shop_orders, t.order_items, t.products
    decisions = O.place_orders(req, t.users, products)
    decisions = materialise(decisions, "order_decisions")
    out = new_output_dir(spark, "place_orders")
    rejects = (decisions.where(~F.col("accepted")).select("request_id", "reason")
               .join(req, "request_id"))
    JS.write_quarantine(rejects, out + "/rejected_requests")
    new_orders = O.accepted_order_rows(decisions, req, IDS.max_id(orders))
    new_orders = materialise(IDS.sum_before(new_orders, "id", F.col("item_count"), "lines_before"), "new_orders")
    lines = (O.snapshot_items(req.join(new_orders.select("request_id"), "request_id", "left_semi"), products)
             .join(new_orders.select("request_id", F.col("id").alias("order_id"), "created_at", "lines_before"), "request_id"))
    new_items = lines.select(
        (F.lit(IDS.max_id(items)) + F.col("lines_before") + F.col("line") + 1).alias("id"), "order_id", "product_id", "product_name", "product_sku", "quantity", "unit_price",
        F.col("total_price").cast("decimal(10,2)").alias("total_price"), "created_at",
        F.col("created_at").alias("updated_at"))
    orders.unionByName(new_orders.drop("request_id", "item_count", "lines_before")).write.parquet(out + "/shop_orders")
    items.unionByName(new_items).write.parquet(out + "/order_items")
    return decisions
