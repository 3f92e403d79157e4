"""Listings, filters, lookups and access views with the shop's parameters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import text as T
from bazaar.operators import access as A
from bazaar.operators import search as S
from bazaar.sources.tables import Tables


def order_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.order_flags(Tables(spark, tables_dir).shop_orders)


def user_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_flags(Tables(spark, tables_dir).users, "manager")


def visible_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    viewers = A.viewers_with_roles(spark, t.users, [3, 2, 1])
    return A.visible_orders(t.shop_orders, viewers, requested_user_id=4)


def visible_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.visible_users(t.users, A.viewers_with_roles(spark, t.users, [1, 2, 3]))


def audit_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.audit_access(t.access_log, t.users)


def page_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Tables(spark, tables_dir).products
    return S.page_info(p.where(S.product_filter(is_active=True)), 3, 10)


def list_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Tables(spark, tables_dir).products.where(S.product_filter(is_active=True))
    return S.page(p.select("id", "name", "price"), [F.col("price").desc(), F.col("id").asc()], 2, 20)


def list_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    orders = t.shop_orders.where(S.order_filter(status="pending")).select("id", "user_id", "created_at", "total_amount")
    rows = S.page(orders, [F.col("created_at").desc(), F.col("id").asc()], 1, 50)
    users = t.users.select(F.col("id").alias("user_id"), F.col("first_name").alias("customer_first_name"),
                           F.col("last_name").alias("customer_last_name"), F.col("email").alias("customer_email"))
    # the page is at most 50 rows: attach the customers after paging
    return (rows.join(users, "user_id", "left")
            .select("position", "id", "created_at", "total_amount", "customer_first_name",
                    "customer_last_name", "customer_email"))


def list_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    u = Tables(spark, tables_dir).users.where(S.user_filter(role="customer", is_active=True))
    return S.page(u.select("id", "last_name", "email"), [T.search_text("last_name").asc(), F.col("id").asc()], 1, 100)


def list_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Tables(spark, tables_dir).categories
    rows = S.page(c.where(S.category_filter(is_active=True)).select("id", "name", "sort_order"),
                  [F.col("sort_order").asc_nulls_first(), F.col("id").asc()], 1, 100)
    kids = S.nested_children(c)
    return (rows.join(kids, "id", "left")
            .select("position", "id", "name",
                    F.coalesce("children", F.array().cast("array<bigint>")).alias("children")))


def filter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Tables(spark, tables_dir).products
    cond = S.product_filter(is_active=True, min_price=Decimal("10.00"), max_price=Decimal("500.00"),
                            tags=["sport", "audio"], search="pro")
    return p.where(cond).select("id", "name", "price")


def filter_by_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.filter_by_tags(Tables(spark, tables_dir).products, ["kitchen", "gift"])


def text_search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Tables(spark, tables_dir).products
    return (S.text_search(p, ["name", "description"], "kettle")
            .select("id", T.contains_ci_ai("name", "kettle").alias("in_name")))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = Tables(spark, tables_dir).shop_orders
    cond = S.order_filter(status="delivered", payment_status="paid", date_from=dt.date(2026, 1, 1),
                          date_to=dt.date(2026, 3, 31), min_amount=Decimal("100.00"),
                          max_amount=Decimal("1000.00"))
    return o.where(cond).select("id", "user_id", "total_amount")


def filter_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    u = Tables(spark, tables_dir).users
    return u.where(S.user_filter(search="mar", role="customer", is_active=True)).select("id", "email")


def filter_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Tables(spark, tables_dir).categories
    roots = c.where(S.category_filter("home", S.ROOTS, True)).select(F.lit("roots").alias("run"), "id", "name")
    kids = c.where(S.category_filter("home", 1, True)).select(F.lit("children_of_1").alias("run"), "id", "name")
    return roots.unionByName(kids)


def lookup_products_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = [1, 2, 3, 4, 5, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 999999999999]
    p = Tables(spark, tables_dir).products
    return S.lookup_by_id(p, ids, hide_inactive=True).select("id", "name", "price", "sku")


def lookup_users_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    keys = t.auth_attempts.where(F.col("email").isNotNull()).select(F.col("email").alias("key"))
    return S.lookup_by_key(keys, t.users, "email", "user_id")




def orders_for_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = Tables(spark, tables_dir).shop_orders.where(S.order_filter(user_id=3))
    return S.page(o.select("id", "created_at", "status", "total_amount"),
                  [F.col("created_at").desc_nulls_last(), F.col("id").asc()], 1, 10)


def public_view_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.public_users(Tables(spark, tables_dir).users)


def public_view_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.public_products(Tables(spark, tables_dir).products)


def public_view_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.public_orders(Tables(spark, tables_dir).shop_orders)


def public_view_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.public_categories(Tables(spark, tables_dir).categories)


def search_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    u = Tables(spark, tables_dir).users
    term = "ren"
    match = (T.any_contains(["first_name", "last_name", "email"], term)
             | T.contains_ci_ai(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")), term))
    order = [T.search_text("first_name").asc(), T.search_text("last_name").asc(), F.col("id").asc()]
    rows = u.where(match).select("id", "first_name", "last_name", "email").orderBy(*order).limit(50)
    from pyspark.sql import Window
    return rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *rows.columns)


# The same results in SQL (DuckDB), for the tests.  Case- and accent-blind matching is written with
# strip_accents(lower(...)).

ORDER_FLAGS_SQL = """
SELECT id, coalesce(status IN ('pending', 'confirmed'), false) AS can_cancel,
       coalesce(status IN ('confirmed', 'processing') AND payment_status = 'paid', false) AS can_ship,
       coalesce(status = 'delivered', false) AS is_completed
FROM shop_orders
"""

USER_FLAGS_SQL = r"""
SELECT id, regexp_replace(concat_ws(' ', first_name, last_name), '^\s+|\s+$', '', 'g') AS full_name,
       coalesce(role = 'manager', false) AS has_role, coalesce(role = 'admin', false) AS is_admin,
       coalesce(role IN ('manager', 'admin'), false) AS is_manager_or_admin
FROM users
"""

VISIBLE_ORDERS_SQL = """
WITH v AS (SELECT x.viewer_id, coalesce(u.role, 'customer') AS role
           FROM (VALUES (3), (2), (1)) x(viewer_id) LEFT JOIN users u ON u.id = x.viewer_id)
SELECT v.viewer_id::BIGINT AS viewer_id, o.id
FROM v JOIN shop_orders o
  ON o.user_id = CASE WHEN v.role IN ('manager', 'admin') THEN 4 ELSE v.viewer_id END
"""

VISIBLE_USERS_SQL = """
WITH v AS (SELECT x.viewer_id::BIGINT AS viewer_id, coalesce(u.role, 'customer') AS role
           FROM (VALUES (1), (2), (3)) x(viewer_id) LEFT JOIN users u ON u.id = x.viewer_id)
SELECT 'list' AS mode, v.viewer_id, u.id AS user_id FROM v, users u WHERE v.role IN ('manager', 'admin')
UNION ALL
SELECT 'detail', v.viewer_id, u.id FROM v, users u WHERE v.role = 'admin' OR u.id = v.viewer_id
"""

PAGE_INFO_SQL = """
SELECT 3::INT AS page, 10::INT AS "limit", count(*) AS total, ceil(count(*) / 10)::BIGINT AS total_pages,
       3 < ceil(count(*) / 10) AS has_next, true AS has_prev
FROM products WHERE is_active
"""

LIST_PRODUCTS_SQL = """
SELECT * FROM (SELECT (row_number() OVER (ORDER BY price DESC, id))::INT AS position, id, name, price
               FROM products WHERE is_active) WHERE position BETWEEN 21 AND 40
"""

LIST_ORDERS_SQL = """
WITH p AS (SELECT * FROM (SELECT (row_number() OVER (ORDER BY created_at DESC, id))::INT AS position,
                                 id, user_id, created_at, total_amount
                          FROM shop_orders WHERE status = 'pending') WHERE position <= 50)
SELECT position, p.id, p.created_at, p.total_amount, u.first_name AS customer_first_name,
       u.last_name AS customer_last_name, u.email AS customer_email
FROM p LEFT JOIN users u ON u.id = p.user_id
"""

FILTER_ORDERS_SQL = """
SELECT id, user_id, total_amount FROM shop_orders
WHERE status = 'delivered' AND payment_status = 'paid'
  AND timezone('UTC', created_at)::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
  AND total_amount BETWEEN 100.00 AND 1000.00
"""

LOOKUP_PRODUCTS_BY_ID_SQL = """
SELECT id, name, price, sku FROM products
WHERE id IN (1, 2, 3, 4, 5, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 999999999999) AND is_active
"""

ORDERS_FOR_USER_SQL = """
SELECT * FROM (SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, id))::INT AS position,
                      id, created_at, status, total_amount
               FROM shop_orders WHERE user_id = 3) WHERE position <= 10
"""

PUBLIC_VIEW_USERS_SQL = r"""
SELECT id, email, first_name, last_name,
       regexp_replace(concat_ws(' ', first_name, last_name), '^\s+|\s+$', '', 'g') AS full_name,
       coalesce(phone, '') AS phone, coalesce(role, 'customer') AS role, is_active, email_verified,
       last_login, created_at, updated_at
FROM users
"""

