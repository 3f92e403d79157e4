"""Orders: customers and lines attached, request numbering, pricing and placement."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import json as J
from bazaar.operators import quality as Q
from bazaar.operators.ids import number_rows

ITEM_FIELDS = ("id", "product_id", "product_name", "quantity", "unit_price", "total_price")


def orders_with_customer(orders: DataFrame, users: DataFrame) -> DataFrame:
    u = users.select(F.col("id").alias("user_id"),
                     F.struct("first_name", "last_name", "email").alias("customer"))
    return orders.select("id", "user_id").join(u, "user_id", "left").select("id", "user_id", "customer")


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order with its lines nested in line-id order; [] when none.

    Lines are grouped per order first (partial aggregation on the map side)
    and the grouped result is joined to the orders."""
    lines = (items.groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("item_count"),
                  F.sort_array(F.collect_list(F.struct(*ITEM_FIELDS))).alias("items")))
    empty = F.array().cast(
        "array<struct<id:bigint,product_id:bigint,product_name:string,quantity:int,"
        "unit_price:decimal(10,2),total_price:decimal(10,2)>>")
    return (orders.select("id").join(lines.withColumnRenamed("order_id", "id"), "id", "left")
            .select("id", F.coalesce("item_count", F.lit(0)).cast("int").alias("item_count"),
                    F.coalesce("items", empty).alias("items")))


# ---------------------------------------------------------------------------
# Order requests: numbering, pricing, line snapshots and placement.

TAX_RATE = Decimal("0.075")
MONEY = "decimal(12,2)"
LARGEST_AMOUNT = Decimal("99999999.99")  # what the amount columns of the order tables hold


def order_number(ts_col: str, id_col: str):
    """'ORD-' + epoch milliseconds + '-' + id zero-padded to at least 3 digits:
    unique per id and identical when a task is retried."""
    return F.format_string("ORD-%d-%03d", F.unix_millis(F.col(ts_col)), F.col(id_col))


def assign_order_numbers(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", order_number("received_at", "request_id").alias("order_number"))


def _lines(v):
    """Request lines as structs of (product_id, quantity, unit_price)."""
    elems = J.Field(v, "items").elements()
    return F.transform(elems, lambda e: F.struct(
        J.Field(e, "product_id").long().alias("product_id"),
        J.Field(e, "quantity").number.alias("quantity"),
        J.Field(e, "price").decimal(12, 2).alias("unit_price")))


def _money_sum(lines):
    """Sum of price x quantity; null when it is too large for an amount."""
    return F.aggregate(lines, F.lit(0).cast("decimal(38,2)"), lambda acc, x: F.try_add(
        acc, F.round(x["unit_price"] * x["quantity"].try_cast("decimal(20,4)"), 2)).try_cast("decimal(38,2)")).try_cast(MONEY)


def _amount(v, key):
    f = J.Field(v, key)
    return F.when(f.is_number, f.decimal(12, 2)).otherwise(F.lit(Decimal("0.00")).cast(MONEY))


def pricing_columns(v):
    """subtotal, tax (7.5% of the subtotal before discount, half up), shipping,
    discount and total, all in exact decimals; null beyond 12 digits."""
    subtotal = _money_sum(_lines(v))
    tax = F.round(subtotal * F.lit(TAX_RATE), 2).try_cast(MONEY)
    shipping, discount = _amount(v, "shipping_amount"), _amount(v, "discount_amount")
    total = (subtotal + tax + shipping - discount).try_cast(MONEY)
    return {"subtotal": subtotal, "tax_amount": tax, "shipping_amount": shipping,
            "discount_amount": discount, "total_amount": total}


def priceable(v):
    """Object body with a non-empty items array whose elements all carry a
    numeric price and quantity."""
    elems = J.Field(v, "items").elements()
    each = F.forall(elems, lambda e: J.Field(e, "price").is_number & J.Field(e, "quantity").is_number)
    return J.is_object(v) & F.coalesce((F.size(elems) > 0) & each, F.lit(False))


def price_orders(requests: DataFrame) -> DataFrame:
    rows = requests.select("request_id", J.parse("body").alias("_v")).where(priceable(F.col("_v")))
    cols = pricing_columns(F.col("_v"))
    return rows.select("request_id", *[c.alias(k) for k, c in cols.items()])


def snapshot_items(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Requested lines with the product's current name and SKU copied on."""
    parsed = requests.select("request_id", J.parse("body").alias("_v"))
    v = F.col("_v")
    lines = (parsed.select("request_id", F.when(J.is_object(v), _lines(v)).alias("_l"))
             .select("request_id", F.posexplode("_l").alias("line", "l"))
             .select("request_id", F.col("line").cast("int").alias("line"), "l.product_id",
                     F.col("l.quantity").try_cast("int").alias("quantity"),
                     F.col("l.unit_price").try_cast("decimal(10,2)").alias("unit_price")))
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                            F.col("sku").alias("product_sku"), F.lit(True).alias("_found"))
    return (lines.join(prods, "product_id", "left")
            .select("request_id", "line", "product_id", "quantity", "unit_price",
                    (F.col("unit_price") * F.col("quantity")).try_cast(MONEY).alias("total_price"),
                    "product_name", "product_sku",
                    F.coalesce("_found", F.lit(False)).alias("product_found")))


def place_orders(requests: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Decide every order request, all or nothing: malformed, invalid,
    unknown_user, unknown_product or accepted with its amounts.

    The order form's rules hold, but the buyer is the requester unless staff
    ordered for a user.  Amounts and quantities must fit the order tables.
    Unknown products are found by exploding lines and anti-joining the
    products (shuffle on product id), then folded back per request."""
    v = F.col(Q.BODY)
    staff_choice = F.col("actor_role").isNotNull() & (F.col("actor_role") != "customer")
    body_user = J.Field(v, "user_id")
    user_id = F.when(staff_choice, body_user.long()).otherwise(F.col("actor_id"))
    amounts = pricing_columns(v)
    base = Q.with_errors(requests, Q.ORDER_RULES).select(
        "request_id", F.when(J.is_object(v), user_id).cast("bigint").alias("user_id"), (~J.is_object(v)).alias("_malformed"),
        _lines(v).alias("_lines"), *[c.alias(k) for k, c in amounts.items()],
        (F.size(F.array_remove("errors", "user_id")) > 0).alias("_bad_form"), body_user.is_null.alias("_null_user"))
    fits = F.forall("_lines", lambda x: x["quantity"] <= Q.LARGEST_INT)
    for k in amounts:
        fits = fits & (F.abs(k) <= F.lit(LARGEST_AMOUNT))
    invalid = (F.col("_bad_form") | F.col("_null_user") | ~F.coalesce(F.col("user_id") >= 1, F.lit(False))
               | ~F.coalesce(fits, F.lit(False)))
    base = base.withColumn("_invalid", invalid)
    lines = (base.where(~F.col("_malformed") & ~F.col("_invalid"))
             .select("request_id", F.explode("_lines").alias("l")).select("request_id", "l.product_id"))
    unknown_prod = (lines.join(products.select(F.col("id").alias("product_id")), "product_id", "left_anti")
                    .select("request_id").distinct().withColumn("_unknown_product", F.lit(True)))
    known_user = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known_user"))
    dec = base.join(known_user, "user_id", "left").join(unknown_prod, "request_id", "left")
    reason = (F.when(F.col("_malformed"), F.lit("malformed"))
              .when(F.col("_invalid"), F.lit("invalid"))
              .when(F.col("_known_user").isNull(), F.lit("unknown_user"))
              .when(F.col("_unknown_product").isNotNull(), F.lit("unknown_product")))
    acc = F.col("reason").isNull()
    return dec.withColumn("reason", reason).select(
        "request_id", acc.alias("accepted"), "reason", "user_id", F.when(acc, F.size("_lines")).alias("item_count"),
        *[F.when(acc, F.col(k)).alias(k) for k in amounts])


def accepted_order_rows(decisions: DataFrame, requests: DataFrame, start_id: int) -> DataFrame:
    """New shop_orders rows for accepted requests: pending, payment pending,
    NGN, numbered after ``start_id`` in request order."""
    acc = (decisions.where("accepted")
           .join(requests.select("request_id", "received_at", J.parse("body").alias("_v")), "request_id"))
    v = F.col("_v")
    acc = number_rows(acc, "request_id", start_id)
    return acc.select(
        "id", "user_id", order_number("received_at", "request_id").alias("order_number"),
        F.lit("pending").alias("status"),
        *[F.col(c).cast("decimal(10,2)").alias(c) for c in
          ("total_amount", "subtotal", "tax_amount", "shipping_amount", "discount_amount")],
        F.lit("NGN").alias("currency"), F.lit("pending").alias("payment_status"),
        J.Field(v, "payment_method").text.alias("payment_method"), F.lit(None).cast("string").alias("payment_reference"),
        F.to_json(J.Field(v, "shipping_address").value).alias("shipping_address"),
        F.coalesce(F.when(J.Field(v, "billing_address").is_object, F.to_json(J.Field(v, "billing_address").value)),
                   F.lit("{}")).alias("billing_address"),
        F.coalesce(J.Field(v, "notes").text, F.lit("")).alias("notes"),
        F.lit(None).cast("timestamp").alias("shipped_at"), F.lit(None).cast("timestamp").alias("delivered_at"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"), "request_id", "item_count")
