"""Category hierarchy: children, the visible tree, breadcrumbs, dependents.

Spark has no recursive type, so the tree is flat rows with depth and path.
Walks over parent links double their length with each join, so a chain of a
thousand categories takes about ten; each result is checkpointed to the shared
folder, which keeps lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.search import nested_children
from bazaar.session import shared_dir


def categories_with_children(categories: DataFrame) -> DataFrame:
    kids = nested_children(categories, ("id", "name", "slug"))
    empty = F.array().cast("array<struct<id:bigint,name:string,slug:string>>")
    return (categories.select("id").join(kids, "id", "left")
            .select("id", F.coalesce("children", empty).alias("children")))


def _sort_key():
    # display order of siblings: sort_order ascending with nulls first, then id
    return F.struct(F.col("sort_order").isNotNull().alias("k0"), F.col("sort_order").alias("k1"),
                    F.col("id").alias("k2"))


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint one round to the shared folder so that the next one's plan starts from it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def category_tree(categories: DataFrame) -> DataFrame:
    """Active categories reachable from active roots through active parents,
    with depth, root-to-node path and pre-order position.

    A node comes after its ancestors and after all that is below an earlier
    sibling of its own or of an ancestor.  So its position is a sum over its path,
    of numbers that each need only one category's children in order."""
    nodes = categories.where("is_active").select("id", "parent_id", "sort_order")
    tree = _cut(category_breadcrumbs(nodes).where("not has_cycle and not broken").select("id", F.col("trail").alias("path")))
    on_path = tree.select("id", F.explode("path").alias("node"))
    sizes = on_path.groupBy(F.col("node").alias("id")).agg(F.count("*").alias("size"))
    siblings = Window.partitionBy("parent_id").orderBy(_sort_key())
    steps = nodes.join(sizes, "id").select(F.col("id").alias("node"), (F.sum("size").over(siblings) - F.col("size") + 1).alias("step"))
    places = on_path.join(steps, "node").groupBy("id").agg(F.sum("step").cast("int").alias("preorder"))
    return tree.join(places, "id").select("id", (F.size("path") - 1).alias("depth"), "path", "preorder")


def category_breadcrumbs(categories: DataFrame) -> DataFrame:
    """Root-to-self trail for every category, ignoring active flags; the walk
    stops at a root, at a missing parent (broken) or at a repeated id (cycle).

    Every category knows a piece of its trail and the ancestor that comes next.
    In each round it takes over that ancestor's piece, so pieces double."""
    state = _cut(categories.select("id", F.array("id").alias("trail"), F.col("parent_id").alias("next"),
                                   F.lit(False).alias("has_cycle"), F.lit(False).alias("broken")))
    while not state.where("next is not null").isEmpty():
        ahead = state.select(F.col("id").alias("next"), F.struct("trail", F.col("next").alias("then"), "has_cycle", "broken").alias("a"))
        # from the category upwards, each id once: a walk that comes back to an id only repeats itself
        walk = F.concat(F.reverse("trail"), F.reverse("a.trail"))
        once = F.array_distinct(walk)
        cycle = F.col("a.has_cycle") | (F.size(once) < F.size(walk)) | F.coalesce(F.array_contains(once, F.col("a.then")), F.lit(False))
        walking = state.where("next is not null").drop("has_cycle", "broken").join(ahead, "next", "left").select(
            "id", F.when(F.col("a").isNull(), F.col("trail")).otherwise(F.reverse(once)).alias("trail"),
            F.when(~cycle, F.col("a.then")).alias("next"), F.coalesce(cycle, F.lit(False)).alias("has_cycle"), F.coalesce("a.broken", F.lit(True)).alias("broken"))
        state = _cut(state.where("next is null").select(*walking.columns).unionByName(walking))
    return state.select("id", "trail", "has_cycle", "broken")


def category_dependents(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Direct children and assigned products per category, inactive included."""
    kids = categories.groupBy(F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("child_count"))
    prods = products.groupBy(F.col("category_id").alias("id")).agg(F.count(F.lit(1)).alias("product_count"))
    return (categories.select("id").join(kids, "id", "left").join(prods, "id", "left")
            .select("id", F.coalesce("child_count", F.lit(0)).cast("bigint").alias("child_count"),
                    F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count")))
