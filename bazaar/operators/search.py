"""Filtering, text search, lookups and paged listings.

Filters are plain predicates so Catalyst pushes them to the Parquet scan.
A page is ``orderBy().offset().limit()``: Spark plans it as a per-partition
top-k and merges only ``offset + limit`` rows per partition, so a page of a
huge listing never sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import dates as D
from bazaar.functions import json as J
from bazaar.functions import text as T

MAX_PAGE_SIZE = 100


def decoded_tags(c="tags") -> Column:
    """Stored tag text as a list of strings; empty for null or unreadable text."""
    return J.string_elements(c)


def filter_by_tags(products: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Products having any of the tags exactly (case and spaces matter), with
    the distinct given tags each one has."""
    wanted = F.array(*[F.lit(t) for t in tags])
    matched = F.array_sort(F.array_distinct(F.array_intersect(decoded_tags(), wanted)))
    return (products.select("id", matched.alias("matched_tags"))
            .where(F.size("matched_tags") > 0))


def text_search(df: DataFrame, columns: Sequence[str], term: str | None) -> DataFrame:
    """Rows where any column contains ``term`` ignoring case and accents."""
    return df.where(T.any_contains(columns, term))


def product_filter(is_active: bool | None = None, min_price=None, max_price=None,
                   tags: Sequence[str] | None = None, search: str | None = None) -> Column:
    """AND of the given product conditions; absent ones filter nothing.

    Meant for ``where``: a NULL outcome drops the row, so plain comparisons
    suffice and reach the Parquet scan as pushed filters."""
    cond = F.lit(True)
    if is_active is not None:
        cond = cond & (F.col("is_active") == F.lit(is_active))
    if min_price is not None:
        cond = cond & (F.col("price") >= F.lit(min_price))
    if max_price is not None:
        cond = cond & (F.col("price") <= F.lit(max_price))
    if tags:
        cond = cond & F.arrays_overlap(decoded_tags(), F.array(*[F.lit(t) for t in tags]))
    return cond & T.any_contains(["name", "description"], search)


def order_filter(status=None, payment_status=None, user_id=None, date_from=None, date_to=None,
                 min_amount=None, max_amount=None) -> Column:
    """Equalities and independent inclusive bounds; each bound works alone."""
    cond = F.lit(True)
    if status is not None:
        cond = cond & (F.col("status") == status)
    if payment_status is not None:
        cond = cond & (F.col("payment_status") == payment_status)
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    if date_from is not None:
        cond = cond & (F.col("created_at") >= D.ts_lit(D.as_date(date_from)))
    if date_to is not None:
        import datetime as dt
        cond = cond & (F.col("created_at") < D.ts_lit(D.as_date(date_to) + dt.timedelta(days=1)))
    if min_amount is not None:
        cond = cond & (F.col("total_amount") >= F.lit(min_amount))
    if max_amount is not None:
        cond = cond & (F.col("total_amount") <= F.lit(max_amount))
    return cond


def user_filter(search=None, role=None, is_active=None) -> Column:
    cond = T.any_contains(["first_name", "last_name", "email"], search)
    if role is not None:
        cond = cond & (F.col("role") == F.lit(role))
    if is_active is not None:
        cond = cond & (F.col("is_active") == F.lit(is_active))
    return cond


ANY_PARENT = "any"
ROOTS = "roots"


def category_filter(search=None, parent=ANY_PARENT, is_active=None) -> Column:
    """Text, active flag and a three-way parent test: any, roots only, or
    children of one id."""
    cond = T.any_contains(["name", "description"], search)
    if is_active is not None:
        cond = cond & (F.col("is_active") == F.lit(is_active))
    if parent == ROOTS:
        cond = cond & F.col("parent_id").isNull()
    elif parent != ANY_PARENT and parent is not None:
        cond = cond & (F.col("parent_id") == F.lit(parent))
    return cond


def page(df: DataFrame, order: Sequence[Column], page_no: int = 1, limit: int | None = 10) -> DataFrame:
    """One page of the sorted rows with ``position``, 1-based in the whole list.

    ``limit=None`` returns every row: see ``number_sorted``."""
    if limit is None:
        return number_sorted(df, order)
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must lie in 1..{MAX_PAGE_SIZE}")
    if page_no < 1:
        raise ValueError("page must be >= 1")
    offset = (page_no - 1) * limit
    rows = df.orderBy(*order).offset(offset).limit(limit)
    w = Window.orderBy(*order)
    return rows.select((F.row_number().over(w) + offset).cast("int").alias("position"), *df.columns)


def number_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Every row with its 1-based position in the sorted list, without a
    single-task window: rows are range-partitioned and sorted, each partition
    counts its rows, and a running sum over those few counts gives each
    partition's offset."""
    from bazaar.session import materialise
    # range boundaries come from sampling: materialise once so counts and rows agree
    ranged = materialise(df.orderBy(*order).withColumn("_part", F.spark_partition_id()), "sorted_listing")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    w = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.withColumn("_k", F.row_number().over(w)).join(offsets, "_part")
    return numbered.select((F.col("_off") + F.col("_k")).cast("int").alias("position"), *df.columns)


def page_info(df: DataFrame, page_no: int, limit: int) -> DataFrame:
    total = df.agg(F.count(F.lit(1)).alias("total"))
    pages = F.ceil(F.col("total") / F.lit(limit)).cast("bigint")
    return total.select(F.lit(page_no).cast("int").alias("page"), F.lit(limit).cast("int").alias("limit"),
                        "total", pages.alias("total_pages"),
                        (F.lit(page_no) < pages).alias("has_next"), F.lit(page_no > 1).alias("has_prev"))


def lookup_by_id(df: DataFrame, ids: Iterable[int], *, hide_inactive: bool = False) -> DataFrame:
    """Rows for a set of ids (an IN list pushed to the scan)."""
    out = df.where(F.col("id").isin(sorted(set(ids))))
    if hide_inactive:
        out = out.where(F.col("is_active") == F.lit(True))
    return out


def lookup_by_key(keys: DataFrame, table: DataFrame, key_col: str, out_col: str = "id") -> DataFrame:
    """Resolve a column ``key`` of keys against ``table.key_col`` compared as
    the store's unique keys (ignoring case, accents and trailing spaces)."""
    t = table.select(T.key_text(key_col).alias("_k"), F.col("id").alias(out_col))
    k = keys.select("key").distinct().withColumn("_k", T.key_text("key"))
    return k.join(t, "_k").select("key", out_col)


def nested_children(categories: DataFrame, fields: Sequence[str] = ("id",)) -> DataFrame:
    """Per parent id, its active direct children in display order
    (sort_order ascending with nulls first, then id)."""
    key = F.struct(F.col("sort_order").isNotNull().alias("_has"), F.col("sort_order").alias("_so"),
                   F.col("id").alias("_id"), *[F.col(f).alias(f"f_{f}") for f in fields])
    grouped = (categories.where(F.col("is_active") & F.col("parent_id").isNotNull())
               .groupBy(F.col("parent_id").alias("id"))
               .agg(F.sort_array(F.collect_list(key)).alias("_kids")))
    if len(fields) == 1:
        kids = F.transform("_kids", lambda k: k[f"f_{fields[0]}"])
    else:
        kids = F.transform("_kids", lambda k: F.struct(*[k[f"f_{f}"].alias(f) for f in fields]))
    return grouped.select("id", kids.alias("children"))


# Sort keys each listing accepts, and its default key and direction.
SORT_KEYS = {
    "products": (("id", "name", "price", "created_at"), "id", "asc"),
    "orders": (("created_at", "id", "order_number", "total_amount"), "created_at", "desc"),
    "users": (("created_at", "id", "first_name", "last_name", "email"), "created_at", "desc"),
    "categories": (("sort_order", "id", "name", "created_at", "updated_at"), "sort_order", "asc"),
}
TEXT_SORT_KEYS = ("name", "first_name", "last_name", "email", "order_number")


def sort_order(listing: str, sort_by: str | None = None, direction: str | None = None) -> list[Column]:
    """Typed sort arguments of a listing: a listed key (text compared without
    case or accents), a direction, and id ascending to break ties."""
    keys, default_key, default_dir = SORT_KEYS[listing]
    key = sort_by or default_key
    if key not in keys:
        raise ValueError(f"{listing} can be sorted by {', '.join(keys)}")
    d = (direction or default_dir).lower()
    if d not in ("asc", "desc"):
        raise ValueError("direction must be asc or desc")
    col = T.search_text(key) if key in TEXT_SORT_KEYS else F.col(key)
    first = col.asc_nulls_first() if d == "asc" else col.desc_nulls_last()
    return [first] if key == "id" else [first, F.col("id").asc()]
