"""Store reports with the shop's report parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import reports as R
from bazaar.sources.tables import Tables

# Reports are taken as of the store snapshot time.
AS_OF = dt.datetime(2026, 5, 1, 0, 0, 0)


def product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.product_stats(Tables(spark, tables_dir).products, AS_OF)


def user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_stats(Tables(spark, tables_dir).users, AS_OF)


def category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_stats(Tables(spark, tables_dir).categories)


def order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.order_stats(Tables(spark, tables_dir).shop_orders, AS_OF)


def admin_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.dashboard(t.users, t.products, t.categories, t.shop_orders, AS_OF)


def revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_period(Tables(spark, tables_dir).shop_orders, "day",
                               dt.date(2025, 1, 1), dt.date(2026, 4, 30), AS_OF)


def revenue_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_period(Tables(spark, tables_dir).shop_orders, "week",
                               dt.date(2025, 1, 1), dt.date(2026, 4, 30), AS_OF)


def revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_period(Tables(spark, tables_dir).shop_orders, "month",
                               dt.date(2024, 1, 1), dt.date(2026, 4, 30), AS_OF)


def revenue_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No dates given: the default range, the 30 days before the report date."""
    return R.revenue_by_period(Tables(spark, tables_dir).shop_orders, "year", None, None, AS_OF)


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.category_performance(t.categories, t.products, t.order_items)


def registration_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.registration_trends(Tables(spark, tables_dir).users, AS_OF)


def activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.activity_summary(Tables(spark, tables_dir).users, AS_OF)


def top_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.top_selling_products(t.products, t.order_items, t.shop_orders, 10)


def low_performing_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.low_performing_products(t.products, t.order_items, 10)


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.top_customers(t.users, t.shop_orders, 10)


# The reports above in SQL (DuckDB), for the tests.  Times are turned into UTC
# wall-clock values with timezone('UTC', ts) before taking dates.

PRODUCT_STATS_SQL = """
SELECT count(*) AS total_products,
       count(*) FILTER (WHERE is_active) AS active_products,
       count(*) FILTER (WHERE NOT is_active) AS inactive_products,
       avg(price)::DOUBLE AS average_price, min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (WHERE stock_quantity = 0) AS out_of_stock,
       count(*) FILTER (WHERE stock_quantity BETWEEN 1 AND 10) AS low_stock,
       count(*) FILTER (WHERE timezone('UTC', created_at)::DATE = DATE '2026-05-01') AS products_added_today,
       count(*) FILTER (WHERE timezone('UTC', created_at)::DATE >= DATE '2026-04-24') AS products_added_this_week,
       count(*) FILTER (WHERE timezone('UTC', created_at)::DATE >= DATE '2026-04-01') AS products_added_this_month
FROM products
"""

USER_STATS_SQL = """
SELECT count(*) AS total_users,
       count(*) FILTER (WHERE is_active) AS active_users,
       count(*) FILTER (WHERE role = 'admin') AS admin_users,
       count(*) FILTER (WHERE role = 'manager') AS manager_users,
       count(*) FILTER (WHERE role = 'customer') AS customer_users,
       count(*) FILTER (WHERE email_verified) AS verified_users,
       count(*) FILTER (WHERE timezone('UTC', created_at)::DATE = DATE '2026-05-01') AS users_today,
       count(*) FILTER (WHERE timezone('UTC', created_at)::DATE >= DATE '2026-04-24') AS users_this_week,
       count(*) FILTER (WHERE timezone('UTC', created_at)::DATE >= DATE '2026-04-01') AS users_this_month
FROM users
"""

CATEGORY_STATS_SQL = """
SELECT count(*) AS total_categories,
       count(*) FILTER (WHERE is_active) AS active_categories,
       count(*) FILTER (WHERE parent_id IS NULL) AS root_categories,
       count(*) FILTER (WHERE parent_id IS NOT NULL) AS subcategories
FROM categories
"""

ORDER_STATS_SQL = """
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'pending') AS pending_orders,
       count(*) FILTER (WHERE status = 'confirmed') AS confirmed_orders,
       count(*) FILTER (WHERE status = 'processing') AS processing_orders,
       count(*) FILTER (WHERE status = 'shipped') AS shipped_orders,
       count(*) FILTER (WHERE status = 'delivered') AS delivered_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (WHERE payment_status = 'paid') AS paid_orders,
       count(*) FILTER (WHERE payment_status = 'pending') AS pending_payments,
       sum(total_amount)::DECIMAL(20,2) AS total_revenue,
       (sum(total_amount)::DOUBLE / count(total_amount)) AS average_order_value,
       count(*) FILTER (WHERE timezone('UTC', created_at)::DATE = DATE '2026-05-01') AS orders_today,
       count(*) FILTER (WHERE timezone('UTC', created_at)::DATE >= DATE '2026-04-24') AS orders_this_week,
       count(*) FILTER (WHERE timezone('UTC', created_at)::DATE >= DATE '2026-04-01') AS orders_this_month
FROM shop_orders
"""

ADMIN_DASHBOARD_SQL = """
WITH u AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE timezone('UTC', created_at)::DATE = DATE '2026-05-01') AS d,
                  count(*) FILTER (WHERE timezone('UTC', created_at)::DATE >= DATE '2026-04-24') AS w,
                  count(*) FILTER (WHERE timezone('UTC', created_at)::DATE >= DATE '2026-04-01') AS m
           FROM users),
     o AS (SELECT count(*) AS n, sum(total_amount) AS rev, count(total_amount) AS k,
                  count(*) FILTER (WHERE timezone('UTC', created_at)::DATE = DATE '2026-05-01') AS d,
                  count(*) FILTER (WHERE timezone('UTC', created_at)::DATE >= DATE '2026-04-24') AS w,
                  count(*) FILTER (WHERE timezone('UTC', created_at)::DATE >= DATE '2026-04-01') AS m
           FROM shop_orders)
SELECT u.n AS total_users, (SELECT count(*) FROM products) AS total_products,
       (SELECT count(*) FROM categories) AS total_categories, o.n AS total_orders,
       coalesce(o.rev, 0)::DECIMAL(20,2) AS total_revenue,
       coalesce(o.rev::DOUBLE / nullif(o.k, 0), 0) AS average_order_value,
       coalesce(o.n::DOUBLE / nullif(u.n, 0) * 100, 0) AS conversion_rate,
       u.d AS users_today, u.w AS users_this_week, u.m AS users_this_month,
       o.d AS orders_today, o.w AS orders_this_week, o.m AS orders_this_month
FROM u, o
"""


def _revenue_sql(period_expr: str, where: str) -> str:
    return f"""
WITH o AS (SELECT timezone('UTC', created_at) AS t, total_amount, payment_status FROM shop_orders)
SELECT {period_expr} AS period, count(*) AS order_count,
       sum(total_amount)::DECIMAL(20,2) AS total_revenue,
       sum(total_amount)::DOUBLE / count(total_amount) AS average_order_value,
       count(*) FILTER (WHERE payment_status = 'paid') AS paid_orders,
       coalesce(sum(total_amount) FILTER (WHERE payment_status = 'paid'), 0)::DECIMAL(20,2) AS paid_revenue
FROM o WHERE {where}
GROUP BY 1
"""


REVENUE_DAILY_SQL = _revenue_sql("t::DATE", "t::DATE BETWEEN DATE '2025-01-01' AND DATE '2026-04-30'")
REVENUE_WEEKLY_SQL = _revenue_sql(
    "(year(t::DATE - (dayofweek(t::DATE))::INT) * 100 + (dayofyear(t::DATE - (dayofweek(t::DATE))::INT) - 1) // 7 + 1)::INT",
    "t::DATE BETWEEN DATE '2025-01-01' AND DATE '2026-04-30'")
REVENUE_MONTHLY_SQL = _revenue_sql("strftime(t, '%Y-%m')", "t::DATE BETWEEN DATE '2024-01-01' AND DATE '2026-04-30'")
REVENUE_YEARLY_SQL = _revenue_sql("year(t)::INT", "t >= TIMESTAMP '2026-04-01 00:00:00'")

CATEGORY_PERFORMANCE_SQL = """
WITH sold AS (SELECT product_id, sum(quantity) AS q, sum(total_price) AS r FROM order_items GROUP BY 1),
     per_cat AS (SELECT p.category_id, count(DISTINCT p.id) AS product_count,
                        sum(s.q) AS total_sold, sum(s.r) AS total_revenue
                 FROM products p LEFT JOIN sold s ON s.product_id = p.id
                 WHERE p.category_id IS NOT NULL GROUP BY 1),
     c AS (SELECT c.id, c.name AS category_name,
                  coalesce(product_count, 0)::BIGINT AS product_count,
                  coalesce(total_sold, 0)::BIGINT AS total_sold,
                  coalesce(total_revenue, 0)::DECIMAL(20,2) AS total_revenue
           FROM categories c LEFT JOIN per_cat ON per_cat.category_id = c.id
           WHERE c.is_active)
SELECT (row_number() OVER (ORDER BY total_revenue DESC, id))::INT AS rank, * FROM c
"""

REGISTRATION_TRENDS_SQL = """
SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month, count(*) AS new_users,
       count(*) FILTER (WHERE role = 'customer') AS new_customers,
       count(*) FILTER (WHERE email_verified) AS verified_users
FROM users WHERE timezone('UTC', created_at) >= TIMESTAMP '2025-05-01 00:00:00'
GROUP BY 1
"""

ACTIVITY_SUMMARY_SQL = """
WITH u AS (SELECT timezone('UTC', last_login) AS t FROM users WHERE role = 'customer' AND is_active)
SELECT count(*) FILTER (WHERE t >= TIMESTAMP '2026-04-30 00:00:00') AS active_today,
       count(*) FILTER (WHERE t >= TIMESTAMP '2026-04-24 00:00:00') AS active_this_week,
       count(*) FILTER (WHERE t >= TIMESTAMP '2026-04-01 00:00:00') AS active_this_month,
       count(*) FILTER (WHERE t IS NULL) AS never_logged_in
FROM u
"""

TOP_SELLING_PRODUCTS_SQL = """
WITH s AS (SELECT i.product_id, sum(i.quantity)::BIGINT AS total_sold,
                  sum(i.total_price)::DECIMAL(20,2) AS total_revenue,
                  count(DISTINCT i.order_id) AS order_count
           FROM order_items i JOIN shop_orders o ON o.id = i.order_id AND o.payment_status = 'paid'
           GROUP BY 1)
SELECT (row_number() OVER (ORDER BY total_sold DESC, p.id))::INT AS rank, p.id, p.name, p.sku, p.price,
       total_sold, total_revenue, order_count
FROM products p JOIN s ON s.product_id = p.id
ORDER BY rank LIMIT 10
"""

LOW_PERFORMING_PRODUCTS_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS q FROM order_items GROUP BY 1)
SELECT (row_number() OVER (ORDER BY coalesce(q, 0), p.id))::INT AS rank, p.id, p.name, p.sku, p.price,
       coalesce(q, 0)::BIGINT AS total_sold
FROM products p LEFT JOIN s ON s.product_id = p.id
ORDER BY rank LIMIT 10
"""

TOP_CUSTOMERS_SQL = """
WITH s AS (SELECT user_id, count(*) AS total_orders, sum(total_amount)::DECIMAL(20,2) AS total_spent,
                  max(created_at) AS last_order_date
           FROM shop_orders WHERE payment_status = 'paid' GROUP BY 1)
SELECT (row_number() OVER (ORDER BY total_spent DESC, u.id))::INT AS rank, u.id, u.first_name, u.last_name,
       u.email, total_orders, total_spent, total_spent::DOUBLE / total_orders AS average_order_value,
       last_order_date
FROM users u JOIN s ON s.user_id = u.id
ORDER BY rank LIMIT 10
"""
