"""Hierarchy, integrity and nesting jobs over the store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import hierarchy as H
from bazaar.operators import integrity as I
from bazaar.operators import orders as O
from bazaar.sources.tables import Tables


def categories_with_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.categories_with_children(Tables(spark, tables_dir).categories)


def category_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.category_tree(Tables(spark, tables_dir).categories)


def category_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.category_breadcrumbs(Tables(spark, tables_dir).categories)


def category_dependents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return H.category_dependents(t.categories, t.products)


def missing_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.missing_references(t.categories, t.products, t.users, t.shop_orders, t.order_items)


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.audit_constraints(t.categories, t.products, t.users, t.shop_orders, t.order_items)


def orders_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return O.orders_with_customer(t.shop_orders, t.users)


def orders_with_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return O.orders_with_items(t.shop_orders, t.order_items)


CATEGORY_TREE_SQL = """
WITH RECURSIVE t(id, depth, path, sort_path) AS (
  SELECT id, 0, [id], [struct_pack(k0 := sort_order IS NOT NULL, k1 := sort_order, k2 := id)]
  FROM categories WHERE is_active AND parent_id IS NULL
  UNION ALL
  SELECT c.id, t.depth + 1, list_append(t.path, c.id),
         list_append(t.sort_path, struct_pack(k0 := c.sort_order IS NOT NULL, k1 := c.sort_order, k2 := c.id))
  FROM categories c JOIN t ON c.parent_id = t.id WHERE c.is_active AND c.id <> c.parent_id)
SELECT id, depth::INT AS depth, path, (row_number() OVER (ORDER BY sort_path))::INT AS preorder FROM t
"""

CATEGORY_DEPENDENTS_SQL = """
SELECT c.id,
       (SELECT count(*) FROM categories k WHERE k.parent_id = c.id) AS child_count,
       (SELECT count(*) FROM products p WHERE p.category_id = c.id) AS product_count
FROM categories c
"""

MISSING_REFERENCES_SQL = """
SELECT 'products.category_id' AS relation, id AS child_id, category_id AS missing_key FROM products
 WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
UNION ALL
SELECT 'categories.parent_id', id, parent_id FROM categories
 WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM categories)
UNION ALL
SELECT 'shop_orders.user_id', id, user_id FROM shop_orders
 WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'order_items.order_id', id, order_id FROM order_items
 WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL
SELECT 'order_items.product_id', id, product_id FROM order_items
 WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
"""

ORDERS_WITH_CUSTOMER_SQL = """
SELECT o.id, o.user_id,
       CASE WHEN u.id IS NULL THEN NULL
            ELSE struct_pack(first_name := u.first_name, last_name := u.last_name, email := u.email) END AS customer
FROM shop_orders o LEFT JOIN users u ON u.id = o.user_id
"""

ORDERS_WITH_ITEMS_SQL = """
WITH l AS (SELECT order_id, count(*) AS n,
                  list(struct_pack(id := id, product_id := product_id, product_name := product_name,
                                   quantity := quantity, unit_price := unit_price, total_price := total_price)
                       ORDER BY id) AS items
           FROM order_items GROUP BY 1)
SELECT o.id, coalesce(l.n, 0)::INT AS item_count, coalesce(l.items, []) AS items
FROM shop_orders o LEFT JOIN l ON l.order_id = o.id
"""

AUDIT_CONSTRAINTS_SQL = """
WITH dup AS (
  SELECT 'unique:products.sku' AS c, coalesce(sum(n - 1), 0) AS v FROM
    (SELECT count(*) AS n FROM products WHERE sku IS NOT NULL GROUP BY strip_accents(lower(rtrim(sku))))
  UNION ALL SELECT 'unique:users.email', coalesce(sum(n - 1), 0) FROM
    (SELECT count(*) AS n FROM users WHERE email IS NOT NULL GROUP BY strip_accents(lower(rtrim(email))))
  UNION ALL SELECT 'unique:categories.slug', coalesce(sum(n - 1), 0) FROM
    (SELECT count(*) AS n FROM categories WHERE slug IS NOT NULL GROUP BY strip_accents(lower(rtrim(slug))))
  UNION ALL SELECT 'unique:shop_orders.order_number', coalesce(sum(n - 1), 0) FROM
    (SELECT count(*) AS n FROM shop_orders WHERE order_number IS NOT NULL
     GROUP BY strip_accents(lower(rtrim(order_number))))
  UNION ALL SELECT 'check:products.price', count(*) FILTER (WHERE price < 0) FROM products
  UNION ALL SELECT 'check:products.stock_quantity', count(*) FILTER (WHERE stock_quantity < 0) FROM products
  UNION ALL SELECT 'enum:users.role', count(*) FILTER (WHERE role NOT IN ('customer', 'admin', 'manager')) FROM users
  UNION ALL SELECT 'enum:shop_orders.status', count(*) FILTER (WHERE status NOT IN
    ('pending', 'confirmed', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')) FROM shop_orders
  UNION ALL SELECT 'enum:shop_orders.payment_status', count(*) FILTER (WHERE payment_status NOT IN
    ('pending', 'paid', 'failed', 'refunded', 'partially_refunded')) FROM shop_orders
  UNION ALL SELECT 'width:products.name', count(*) FILTER (WHERE length(name) > 255) FROM products
  UNION ALL SELECT 'width:products.sku', count(*) FILTER (WHERE length(sku) > 100) FROM products
  UNION ALL SELECT 'width:users.first_name', count(*) FILTER (WHERE length(first_name) > 100) FROM users
  UNION ALL SELECT 'width:users.last_name', count(*) FILTER (WHERE length(last_name) > 100) FROM users
  UNION ALL SELECT 'width:users.phone', count(*) FILTER (WHERE length(phone) > 20) FROM users
  UNION ALL SELECT 'fk:products.category_id', count(*) FROM products
    WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
  UNION ALL SELECT 'fk:categories.parent_id', count(*) FROM categories
    WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM categories)
  UNION ALL SELECT 'fk:shop_orders.user_id', count(*) FROM shop_orders
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'fk:order_items.order_id', count(*) FROM order_items
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)
  UNION ALL SELECT 'fk:order_items.product_id', count(*) FROM order_items
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products))
SELECT c AS constraint_name, v::BIGINT AS violations FROM dup
"""
