"""Referential integrity and schema-constraint audits over the store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import text as T
from bazaar.operators.reports import ORDER_STATUSES, PAYMENT_STATUSES, ROLES


def missing_refs(child: DataFrame, key: str, parent: DataFrame, relation: str) -> DataFrame:
    """Child rows whose non-null ``key`` matches no parent id (an anti join)."""
    return (child.where(F.col(key).isNotNull()).select("id", key)
            .join(parent.select(F.col("id").alias(key)), key, "left_anti")
            .select(F.lit(relation).alias("relation"), F.col("id").alias("child_id"),
                    F.col(key).alias("missing_key")))


def missing_references(categories, products, users, orders, items) -> DataFrame:
    parts = [missing_refs(products, "category_id", categories, "products.category_id"),
             missing_refs(categories, "parent_id", categories, "categories.parent_id"),
             missing_refs(orders, "user_id", users, "shop_orders.user_id"),
             missing_refs(items, "order_id", orders, "order_items.order_id"),
             missing_refs(items, "product_id", products, "order_items.product_id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one(name: str, df: DataFrame, count) -> DataFrame:
    return df.agg(F.coalesce(count, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("constraint_name"), "violations")


def _duplicates(name: str, df: DataFrame, col: str) -> DataFrame:
    """Rows beyond the first per value, values compared as unique keys are."""
    per_value = (df.where(F.col(col).isNotNull()).groupBy(T.key_text(col).alias("_k"))
                 .agg(F.count(F.lit(1)).alias("n")))
    return _one(name, per_value, F.sum(F.col("n") - 1))


def _fk(name: str, child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    missing = (child.where(F.col(key).isNotNull()).select(key)
               .join(parent.select(F.col("id").alias(key)), key, "left_anti"))
    return _one(name, missing, F.count(F.lit(1)))


def _row_checks(df: DataFrame, checks: dict) -> DataFrame:
    """Several per-row constraints of one table counted in one scan, one
    output row per constraint."""
    agg = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, cond in enumerate(checks.values())])
    rows = [F.struct(F.lit(name).alias("constraint_name"), F.col(f"_c{i}").cast("bigint").alias("violations"))
            for i, name in enumerate(checks)]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def audit_constraints(categories, products, users, orders, items) -> DataFrame:
    """Violations per constraint of the store schema, zero included.

    Checks, enumerations and widths of a table share one scan; each unique
    key is one grouped count; each foreign key one anti join."""
    def outside(c, values):
        return F.col(c).isNotNull() & ~F.col(c).isin(*values)

    def wider(c, n):
        return F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
    parts = [
        _duplicates("unique:products.sku", products, "sku"),
        _duplicates("unique:users.email", users, "email"),
        _duplicates("unique:categories.slug", categories, "slug"),
        _duplicates("unique:shop_orders.order_number", orders, "order_number"),
        _row_checks(products, {
            "check:products.price": F.col("price") < 0,
            "check:products.stock_quantity": F.col("stock_quantity") < 0,
            "width:products.name": wider("name", 255),
            "width:products.sku": wider("sku", 100)}),
        _row_checks(users, {
            "enum:users.role": outside("role", ROLES),
            "width:users.first_name": wider("first_name", 100),
            "width:users.last_name": wider("last_name", 100),
            "width:users.phone": wider("phone", 20)}),
        _row_checks(orders, {
            "enum:shop_orders.status": outside("status", ORDER_STATUSES),
            "enum:shop_orders.payment_status": outside("payment_status", PAYMENT_STATUSES)}),
        _fk("fk:products.category_id", products, "category_id", categories),
        _fk("fk:categories.parent_id", categories, "parent_id", categories),
        _fk("fk:shop_orders.user_id", orders, "user_id", users),
        _fk("fk:order_items.order_id", items, "order_id", orders),
        _fk("fk:order_items.product_id", items, "product_id", products),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
