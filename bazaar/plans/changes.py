"""Change-feed jobs: creates, patches, soft and hard deletes, bulk loads.

Each job decides every change, writes the new table snapshot (and rejected
changes) to a fresh folder under the shared folder, and returns the
decisions or the snapshot the job is about.  New snapshots are written as
new folders; nothing a plan reads is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import changes as C
from bazaar.operators import ids as IDS
from bazaar.session import materialise, new_output_dir
from bazaar.sources import versions
from bazaar.sources.tables import Tables


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _rejects(decided: DataFrame, changes: DataFrame, path: str) -> None:
    _write(decided.where(~F.col("accepted")).select("change_id", "reason")
           .join(changes, "change_id"), path)


def _materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute a result once, in the shared folder, before it is both written
    and returned."""
    return materialise(df, "change_stage")


def create_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ch, products = t.entity_changes, t.products
    decided = _materialise(spark, C.create_products(products, ch))
    out = new_output_dir(spark, "create_products")
    _rejects(decided, ch, out + "/rejected")
    _write(products.unionByName(C.new_product_rows(decided, IDS.max_id(products))), out + "/products")
    return decided.select("change_id", "accepted", "reason", "sku")


def create_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ch, users = t.entity_changes, t.whole_users
    decided = _materialise(spark, C.create_users(users, ch))
    out = new_output_dir(spark, "create_users")
    _rejects(decided, ch, out + "/rejected")
    _write(users.unionByName(C.new_user_rows(decided, IDS.max_id(users)), allowMissingColumns=True),
           out + "/users")
    return decided.select("change_id", "accepted", "reason")


def create_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ch, cats = t.entity_changes, t.categories
    decided = _materialise(spark, C.create_categories(cats, ch))
    out = new_output_dir(spark, "create_categories")
    _rejects(decided, ch, out + "/rejected")
    _write(cats.unionByName(C.new_category_rows(decided, IDS.max_id(cats))), out + "/categories")
    return decided.select("change_id", "accepted", "reason", "slug")


def assign_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.assign_skus(Tables(spark, tables_dir).entity_changes)


def assign_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.assign_slugs(Tables(spark, tables_dir).entity_changes)


def append_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    products = t.products
    rows = _materialise(spark, C.append_rows(products, t.entity_changes, IDS.max_id(products)))
    _write(products.unionByName(rows.drop("change_id")), new_output_dir(spark, "append_products") + "/products")
    return rows.select("change_id", "id", "created_at", "name")


def insert_missing_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    users = t.whole_users
    decided = _materialise(spark, C.insert_missing(users, t.entity_changes, "user", "email"))
    rows = C.new_user_rows(decided, IDS.max_id(users))
    _write(users.unionByName(rows, allowMissingColumns=True), new_output_dir(spark, "insert_missing_users") + "/users")
    return decided.select("change_id", "email", "inserted")


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    products, ch = t.products, t.entity_changes
    outcomes = _materialise(spark, C.load_catalog(products, ch))
    created = ch.join(outcomes.where(F.col("outcome") == "created"), "change_id", "left_semi")
    rows = C.append_rows(products, created, IDS.max_id(products)).drop("change_id")
    _write(products.unionByName(rows), new_output_dir(spark, "load_catalog") + "/products")
    return outcomes.agg(
        F.count_if(F.col("outcome") == "created").alias("created"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count(F.lit(1)).alias("total"))


def reset_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deactivate every product and load the catalog anew; returns the counts."""
    t = Tables(spark, tables_dir)
    products = t.products
    outcomes, rows = C.reset_catalog(products, t.entity_changes, IDS.max_id(products))
    _write(products.withColumn("is_active", F.when(F.col("is_active"), False).otherwise(F.col("is_active")))
           .unionByName(rows.select(*products.columns)), new_output_dir(spark, "reset_catalog") + "/products")
    every = outcomes.select("outcome").union(products.where("is_active").select(F.lit("deleted")))
    return every.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in ("deleted", "created", "skipped", "failed")],
                     F.count_if(F.col("outcome") != "deleted").alias("total"))


def patch_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    new, decided = C.patch_products(t.products, t.entity_changes)
    new = _materialise(spark, new)
    out = new_output_dir(spark, "patch_products")
    _rejects(decided, t.entity_changes, out + "/rejected")
    _write(new.withColumn("tags", F.to_json("tags")), out + "/products")
    return new.select("id", "name", "price", "tags", "description", "sku", "stock_quantity", "is_active",
                      "updated_at")


def patch_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    new, decided = C.patch_users(t.whole_users, t.entity_changes)
    out = new_output_dir(spark, "patch_users")
    _rejects(decided, t.entity_changes, out + "/rejected")
    _write(new, out + "/users")
    return spark.read.parquet(out + "/users").select(
        "id", "first_name", "last_name", "phone", "is_active", "updated_at")


def deactivate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    new, decided = C.deactivate_products(t.products, t.entity_changes)
    decided = _materialise(spark, decided)
    _write(new, new_output_dir(spark, "deactivate_products") + "/products")
    return decided


def deactivate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    new, decided = C.deactivate_users(t.whole_users, t.entity_changes)
    decided = _materialise(spark, decided)
    _write(new, new_output_dir(spark, "deactivate_users") + "/users")
    return decided


def purge_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    new, decided = C.purge_products(t.products, t.order_items, t.entity_changes)
    decided = _materialise(spark, decided)
    _write(new, new_output_dir(spark, "purge_products") + "/products")
    return decided


def purge_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three new tables, then make them current together."""
    t = Tables(spark, tables_dir)
    decided, users, orders, items = C.purge_users(t.whole_users, t.shop_orders, t.order_items, t.entity_changes)
    decided = _materialise(spark, decided)
    out = new_output_dir(spark, "purge_users")
    _write(users, out + "/users")
    _write(orders, out + "/shop_orders")
    _write(items, out + "/order_items")
    versions.publish(spark, tables_dir, {n: f"{out}/{n}" for n in ("users", "shop_orders", "order_items")})
    return decided


def delete_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    new, decided = C.delete_categories(t.categories, t.products, t.entity_changes)
    decided = _materialise(spark, decided)
    _write(new, new_output_dir(spark, "delete_categories") + "/categories")
    return decided


def assign_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    new = _materialise(spark, C.assign_categories(t.products, t.category_assignments))
    _write(new.drop("changed"), new_output_dir(spark, "assign_categories") + "/products")
    return new.select("id", "category_id", "changed")


def sku_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.sku_conflicts(t.entity_changes, t.products)


def email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.email_conflicts(t.entity_changes, t.users)


def slug_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.slug_conflicts(t.entity_changes, t.categories)


def patch_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    new, decided = C.patch_categories(t.categories, t.entity_changes)
    new = _materialise(spark, new)
    out = new_output_dir(spark, "patch_categories")
    _rejects(decided, t.entity_changes, out + "/rejected")
    _write(new, out + "/categories")
    return new.select("id", "name", "slug", "parent_id", "sort_order", "is_active", "image_url")


def apply_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product feed in one job; writes the new products and the rejects."""
    t = Tables(spark, tables_dir)
    products, ch = t.products, t.entity_changes
    new, decisions = C.apply_product_feed(products, t.order_items, ch, IDS.max_id(products))
    decisions = _materialise(spark, decisions)
    out = new_output_dir(spark, "apply_product_changes")
    _rejects(decisions, ch, out + "/rejected")
    _write(new, out + "/products")
    return decisions


def apply_user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user feed in one job; writes users, shop_orders and order_items
    side by side in one new folder."""
    t = Tables(spark, tables_dir)
    users, ch = t.whole_users, t.entity_changes
    decisions, new_users, new_orders, new_items = C.apply_user_feed(
        users, t.shop_orders, t.order_items, ch, IDS.max_id(users))
    decisions = _materialise(spark, decisions)
    out = new_output_dir(spark, "apply_user_changes")
    _rejects(decisions, ch, out + "/rejected")
    _write(new_users, out + "/users")
    _write(new_orders, out + "/shop_orders")
    _write(new_items, out + "/order_items")
    return decisions


def apply_category_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cats, ch = t.categories, t.entity_changes
    new, decisions = C.apply_category_feed(cats, t.products, ch, IDS.max_id(cats))
    decisions = _materialise(spark, decisions)
    out = new_output_dir(spark, "apply_category_changes")
    _rejects(decisions, ch, out + "/rejected")
    _write(new, out + "/categories")
    return decisions
