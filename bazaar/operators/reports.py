"""Store reports: one-row summaries, revenue by period, rankings.

Every summary is one ``agg`` pass (partial aggregation per partition, one
small final merge).  Rankings aggregate the large fact table first and join
the dimension afterwards, so the join sees one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import dates as D

ORDER_STATUSES = ("pending", "confirmed", "processing", "shipped", "delivered",
                  "cancelled", "refunded")
PAYMENT_STATUSES = ("pending", "paid", "failed", "refunded", "partially_refunded")
ROLES = ("customer", "admin", "manager")
MONEY_SUM = "decimal(20,2)"


def product_stats(products: DataFrame, as_of) -> DataFrame:
    return products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("is_active")).alias("active_products"),
        F.count_if(~F.col("is_active")).alias("inactive_products"),
        F.avg("price").cast("double").alias("average_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_if(F.col("stock_quantity") == 0).alias("out_of_stock"),
        F.count_if(F.col("stock_quantity").between(1, 10)).alias("low_stock"),
        *D.recency_counts("created_at", as_of, "products_added_"))


def user_stats(users: DataFrame, as_of) -> DataFrame:
    return users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("is_active")).alias("active_users"),
        *[F.count_if(F.col("role") == r).alias(f"{r}_users") for r in ("admin", "manager", "customer")],
        F.count_if(F.col("email_verified")).alias("verified_users"),
        *D.recency_counts("created_at", as_of, "users_"))


def category_stats(categories: DataFrame) -> DataFrame:
    return categories.agg(
        F.count(F.lit(1)).alias("total_categories"),
        F.count_if(F.col("is_active")).alias("active_categories"),
        F.count_if(F.col("parent_id").isNull()).alias("root_categories"),
        F.count_if(F.col("parent_id").isNotNull()).alias("subcategories"))


def order_stats(orders: DataFrame, as_of) -> DataFrame:
    per_status = [F.count_if(F.col("status") == s).alias(f"{s}_orders") for s in ORDER_STATUSES[:-1]]
    out = orders.agg(
        F.count(F.lit(1)).alias("total_orders"), *per_status,
        F.count_if(F.col("payment_status") == "paid").alias("paid_orders"),
        F.count_if(F.col("payment_status") == "pending").alias("pending_payments"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue"),
        F.count("total_amount").alias("_n"),
        *D.recency_counts("created_at", as_of, "orders_"))
    return (out.withColumn("average_order_value",
                           F.col("total_revenue").cast("double") / F.nullif(F.col("_n"), F.lit(0)))
            .select("total_orders", *[f"{s}_orders" for s in ORDER_STATUSES[:-1]], "paid_orders",
                    "pending_payments", "total_revenue", "average_order_value",
                    "orders_today", "orders_this_week", "orders_this_month"))


def dashboard(users: DataFrame, products: DataFrame, categories: DataFrame,
              orders: DataFrame, as_of) -> DataFrame:
    """Store totals, revenue, conversion and recency in one aggregation pass.

    The four tables are narrowed to the columns needed, tagged and unioned,
    so a single global aggregate (no join) computes every figure."""
    none_ts = F.lit(None).cast("timestamp")
    none_amt = F.lit(None).cast("decimal(10,2)")
    rows = (users.select(F.lit("u").alias("src"), F.col("created_at").alias("ts"), none_amt.alias("amt"))
            .unionByName(products.select(F.lit("p").alias("src"), none_ts.alias("ts"), none_amt.alias("amt")))
            .unionByName(categories.select(F.lit("c").alias("src"), none_ts.alias("ts"), none_amt.alias("amt")))
            .unionByName(orders.select(F.lit("o").alias("src"), F.col("created_at").alias("ts"),
                                       F.col("total_amount").alias("amt"))))
    today = D.as_date(as_of)
    day = (F.col("ts") >= D.ts_lit(today)) & (F.col("ts") < D.ts_lit(today + dt.timedelta(days=1)))
    week = F.col("ts") >= D.ts_lit(today - dt.timedelta(days=7))
    month = F.col("ts") >= D.ts_lit(today - dt.timedelta(days=30))
    is_u, is_o = F.col("src") == "u", F.col("src") == "o"
    agg = rows.agg(
        F.count_if(is_u).alias("total_users"),
        F.count_if(F.col("src") == "p").alias("total_products"),
        F.count_if(F.col("src") == "c").alias("total_categories"),
        F.count_if(is_o).alias("total_orders"),
        F.sum("amt").alias("_rev"), F.count("amt").alias("_n"),
        F.count_if(is_u & day).alias("users_today"),
        F.count_if(is_u & week).alias("users_this_week"),
        F.count_if(is_u & month).alias("users_this_month"),
        F.count_if(is_o & day).alias("orders_today"),
        F.count_if(is_o & week).alias("orders_this_week"),
        F.count_if(is_o & month).alias("orders_this_month"))
    return agg.select(
        "total_users", "total_products", "total_categories", "total_orders",
        F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.coalesce(F.col("_rev").cast("double") / F.nullif(F.col("_n"), F.lit(0)), F.lit(0.0)).alias("average_order_value"),
        F.coalesce(F.col("total_orders").cast("double") / F.nullif(F.col("total_users"), F.lit(0)) * 100,
                   F.lit(0.0)).alias("conversion_rate"),
        "users_today", "users_this_week", "users_this_month",
        "orders_today", "orders_this_week", "orders_this_month")


PERIOD_KEYS = {
    "day": lambda c: D.utc_date(c),
    "week": lambda c: D.year_week(c),
    "month": lambda c: D.month_key(c),
    "year": lambda c: F.year(c),
}


def revenue_by_period(orders: DataFrame, period: str = "month", start=None, end=None,
                      as_of=None) -> DataFrame:
    """Order count, revenue, average, paid orders and paid revenue per period.

    With both ``start`` and ``end`` the UTC dates between them (inclusive)
    count; otherwise the default range is the 30 days before ``as_of``'s date,
    with no upper bound.  An unknown period name falls back to months.
    """
    key = PERIOD_KEYS.get(period, PERIOD_KEYS["month"])
    if start is not None and end is not None:
        rows = orders.where(D.date_range("created_at", start, end))
    else:
        lo = D.as_date(as_of) - dt.timedelta(days=30)
        rows = orders.where(F.col("created_at") >= D.ts_lit(lo))
    paid = F.col("payment_status") == "paid"
    out = (rows.groupBy(key(F.col("created_at")).alias("period"))
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum("total_amount").alias("total_revenue"),
                F.count("total_amount").alias("_n"),
                F.count_if(paid).alias("paid_orders"),
                F.sum(F.when(paid, F.col("total_amount"))).alias("_paid")))
    return out.select(
        "period", "order_count", F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        (F.col("total_revenue").cast("double") / F.nullif(F.col("_n"), F.lit(0))).alias("average_order_value"),
        "paid_orders", F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY_SUM).alias("paid_revenue"))


def sales_per_product(items: DataFrame) -> DataFrame:
    """Units and revenue per product id, aggregated before any join."""
    return items.groupBy("product_id").agg(F.sum("quantity").alias("total_sold"),
                                           F.sum("total_price").alias("total_revenue"))


def category_performance(categories: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Per active category: products assigned, units sold and revenue of their
    lines whatever the order's state; no roll-up to parent categories."""
    per_product = sales_per_product(items)
    per_category = (products.where(F.col("category_id").isNotNull())
                    .select(F.col("id").alias("product_id"), "category_id")
                    .join(per_product, "product_id", "left")
                    .groupBy("category_id")
                    .agg(F.count_distinct("product_id").alias("product_count"),
                         F.sum("total_sold").alias("total_sold"),
                         F.sum("total_revenue").alias("total_revenue")))
    out = (categories.where(F.col("is_active"))
           .select("id", F.col("name").alias("category_name"))
           .join(per_category.withColumnRenamed("category_id", "id"), "id", "left")
           .select("id", "category_name",
                   F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
                   F.coalesce("total_sold", F.lit(0)).cast("bigint").alias("total_sold"),
                   F.coalesce("total_revenue", F.lit(0)).cast(MONEY_SUM).alias("total_revenue")))
    # categories is a small dimension (hundreds of rows): one ordered window is cheap
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("id").asc())
    return out.select(F.row_number().over(w).cast("int").alias("rank"), *out.columns)


def registration_trends(users: DataFrame, as_of) -> DataFrame:
    start = D.as_timestamp(as_of)
    lo = F.add_months(F.lit(start.date()), -12)
    return (users.where(F.col("created_at") >= lo.cast("timestamp"))
            .groupBy(D.month_key("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_users"),
                 F.count_if(F.col("role") == "customer").alias("new_customers"),
                 F.count_if(F.col("email_verified")).alias("verified_users")))


def activity_summary(users: DataFrame, as_of) -> DataFrame:
    t = D.ts_lit(as_of)
    ll = F.col("last_login")
    return (users.where((F.col("role") == "customer") & F.col("is_active"))
            .agg(F.count_if(ll >= t - F.expr("INTERVAL 1 DAY")).alias("active_today"),
                 F.count_if(ll >= t - F.expr("INTERVAL 7 DAYS")).alias("active_this_week"),
                 F.count_if(ll >= t - F.expr("INTERVAL 30 DAYS")).alias("active_this_month"),
                 F.count_if(ll.isNull()).alias("never_logged_in")))


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """Top ``k`` rows with a 1-based rank; the sort runs as a per-partition
    top-k followed by a merge of k rows per partition."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def top_selling_products(products: DataFrame, items: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    paid = orders.where(F.col("payment_status") == "paid").select(F.col("id").alias("order_id"))
    sold = (items.join(paid, "order_id", "left_semi")
            .groupBy("product_id")
            .agg(F.sum("quantity").cast("bigint").alias("total_sold"),
                 F.sum("total_price").cast(MONEY_SUM).alias("total_revenue"),
                 F.count_distinct("order_id").alias("order_count")))
    df = (products.select("id", "name", "sku", "price")
          .join(sold.withColumnRenamed("product_id", "id"), "id"))
    return _ranked(df, [F.col("total_sold").desc(), F.col("id").asc()], k)


def low_performing_products(products: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    sold = items.groupBy("product_id").agg(F.sum("quantity").alias("total_sold"))
    df = (products.select("id", "name", "sku", "price")
          .join(sold.withColumnRenamed("product_id", "id"), "id", "left")
          .withColumn("total_sold", F.coalesce("total_sold", F.lit(0)).cast("bigint")))
    return _ranked(df, [F.col("total_sold").asc(), F.col("id").asc()], k)


def top_customers(users: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    spent = (orders.where(F.col("payment_status") == "paid")
             .groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("total_orders"),
                  F.sum("total_amount").cast(MONEY_SUM).alias("total_spent"),
                  F.count("total_amount").alias("_n"),
                  F.max("created_at").alias("last_order_date")))
    df = (users.select("id", "first_name", "last_name", "email")
          .join(spent.withColumnRenamed("user_id", "id"), "id")
          .select("id", "first_name", "last_name", "email", "total_orders", "total_spent",
                  (F.col("total_spent").cast("double") / F.nullif(F.col("_n"), F.lit(0))).alias("average_order_value"),
                  "last_order_date"))
    return _ranked(df, [F.col("total_spent").desc(), F.col("id").asc()], k)
