"""Table changes from the change feed, applied as a batch.

The shop applies one request at a time.  Here a whole feed is applied at
once: each job decides every change with joins and per-key aggregates and
returns the decisions plus the new snapshot of the table.  Sequential rules
become order-aware aggregates keyed by the target row:

* "the last supplied value wins" is ``max_by(value, change_id)``;
* "rejected after a deactivation" compares with the first deactivating
  change per target (``min`` per key, joined back);
* "the first of several requests for one key wins" is ``min(change_id)``
  per key of the accepted candidates.

All of them aggregate per key with partial (map-side) aggregation, so a key
that collects a large share of the changes does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import json as J
from bazaar.functions import text as T
from bazaar.operators import ledger as L
from bazaar.operators import quality as Q
from bazaar.operators.ids import number_rows
from bazaar.session import materialise

CHANGES_PER_BLOCK = 1 << 16


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def generated_sku(changed_at: str = "changed_at", change_id: str = "change_id") -> Column:
    """'PRD-' + epoch milliseconds + '-' + change id padded to 3 digits: the
    same value every time a task computes it."""
    return F.format_string("PRD-%d-%03d", F.unix_millis(F.col(changed_at)), F.col(change_id))


def assign_skus(changes: DataFrame) -> DataFrame:
    """SKUs for product creates: the given one, or a generated one when it is
    absent, null, not a string, or blank."""
    v = F.col(Q.BODY)
    sku = J.Field(v, "sku").text
    missing = sku.isNull() | (T.trim_white(sku) == "")
    rows = Q.changes_of(changes, "product", ["create"]).where(J.is_object(v))
    return rows.select("change_id", F.when(missing, generated_sku()).otherwise(sku).alias("sku"),
                       missing.alias("generated"))


def assign_slugs(changes: DataFrame) -> DataFrame:
    """Slugs generated from names for category creates and updates that bring
    a string name and no (or an empty) slug."""
    v = F.col(Q.BODY)
    name, slug = J.Field(v, "name"), J.Field(v, "slug")
    no_slug = ~slug.present | F.coalesce(slug.text == "", F.lit(False))
    rows = (Q.changes_of(changes, "category", ["create", "update"])
            .where(J.is_object(v) & name.is_string & no_slug))
    return rows.select("change_id", name.text.alias("name"), T.slugify(name.text).alias("slug"))


def _first_claims(candidates: DataFrame, key: Column) -> DataFrame:
    """For candidates keyed by ``key``, the lowest change_id per key."""
    return candidates.groupBy(key.alias("_claim")).agg(F.min("change_id").alias("_first"))


NEVER = (1 << 63) - 1


def _existing_keys(table: DataFrame, col: str, key_fn, removed: DataFrame | None = None) -> DataFrame:
    """Keys of the table's rows, each with the change that frees it: the last
    one in ``removed`` (target_id, change_id) to remove a row with that key."""
    rows = table.where(F.col(col).isNotNull()).withColumn("_until", F.lit(NEVER))
    if removed is not None:
        ends = removed.select(F.col("target_id").alias("id"), F.col("change_id").alias("_removed_at"))
        rows = rows.join(ends, "id", "left").withColumn("_until", F.coalesce("_removed_at", "_until"))
    return rows.groupBy(key_fn(F.col(col)).alias("_claim")).agg(F.max("_until").alias("_held_until"))


def decide_unique_creates(rows: DataFrame, key_fn, table: DataFrame, table_col: str, taken_reason: str,
                          later_reject: Column | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Decide create requests that claim a unique key.

    ``rows`` carries change_id, ``_claim_value`` and ``_invalid``.  A valid
    row whose key a table row holds is ``taken_reason``; otherwise the first
    accepted row per key wins and later rows with that key are also
    ``taken_reason``.  ``later_reject`` (a column on ``rows``) is a reason
    checked after the key, e.g. a missing parent.  Table rows in ``removed``
    (target_id, change_id) hold their key only until that change."""
    rows = rows.withColumn("_claim", key_fn(F.col("_claim_value")))
    rows = rows.join(_existing_keys(table, table_col, key_fn, removed), "_claim", "left")
    rows = rows.withColumn("_held", F.coalesce(F.col("_held_until") > F.col("change_id"), F.lit(False)))
    after = later_reject if later_reject is not None else F.lit(None).cast("string")
    rows = rows.withColumn("_after", after)
    free = rows.where(~F.col("_invalid") & ~F.col("_held") & F.col("_after").isNull())
    firsts = _first_claims(free, F.col("_claim"))
    rows = rows.join(firsts, "_claim", "left")
    reason = (F.when(F.col("_invalid"), F.lit("invalid"))
              .when(F.col("_held"), F.lit(taken_reason))
              .when(F.col("_first").isNotNull() & (F.col("_first") < F.col("change_id")), F.lit(taken_reason))
              .when(F.col("_after").isNotNull(), F.col("_after")))
    return rows.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()) \
        .drop("_claim", "_held", "_held_until", "_after", "_first")


# ---------------------------------------------------------------------------
# Creates


def create_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    v = F.col(Q.BODY)
    rows = Q.with_errors(Q.changes_of(changes, "product", ["create"]), Q.PRODUCT_RULES, "_errs").select(
        "change_id", "changed_at", "body", v.alias("_v"),
        (F.size("_errs") > 0).alias("_invalid"))
    sku = J.Field(F.col("_v"), "sku").text
    final_sku = F.when(J.is_object(F.col("_v")),
                       F.when(sku.isNull() | (T.trim_white(sku) == ""), generated_sku()).otherwise(sku))
    rows = rows.withColumn("sku", final_sku).withColumn("_claim_value", F.col("sku"))
    return decide_unique_creates(rows, T.key_text, products, "sku", "sku_taken")


def new_product_rows(decided: DataFrame, start_id: int) -> DataFrame:
    """Products rows for accepted creates, with documented defaults."""
    v = F.col("_v")
    acc = number_rows(decided.where("accepted"), "change_id", start_id)
    def f(k):
        return J.Field(v, k)
    return acc.select(
        "id", f("name").text.alias("name"), f("price").decimal(10, 2).alias("price"),
        F.to_json(F.coalesce(F.transform(f("tags").elements(), lambda e: F.try_variant_get(e, "$", "string")),
                             empty_strings())).alias("tags"),
        F.coalesce(f("description").text, F.lit("")).alias("description"), "sku",
        F.coalesce(f("stock_quantity").long(), F.lit(0)).cast("int").alias("stock_quantity"),
        F.coalesce(f("is_active").boolean, F.lit(True)).alias("is_active"),
        F.lit(None).cast("bigint").alias("category_id"),
        F.col("changed_at").alias("created_at"), F.col("changed_at").alias("updated_at"))


def create_users(users: DataFrame, changes: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Decide registrations; users in ``removed`` free their address at that change."""
    v = F.col(Q.BODY)
    rows = Q.with_errors(Q.changes_of(changes, "user", ["create"]), Q.USER_RULES, "_errs").select(
        "change_id", "changed_at", "body", v.alias("_v"),
        (F.size("_errs") > 0).alias("_invalid"))
    rows = rows.withColumn("_claim_value", J.Field(F.col("_v"), "email").text)
    return decide_unique_creates(rows, T.key_text, users, "email", "email_taken", removed=removed)


def new_user_rows(decided: DataFrame, start_id: int) -> DataFrame:
    v = F.col("_v")
    acc = number_rows(decided.where("accepted"), "change_id", start_id)
    def f(k):
        return J.Field(v, k)
    return acc.select(
        "id", f("email").text.alias("email"), f("first_name").text.alias("first_name"),
        f("last_name").text.alias("last_name"), f("phone").text.alias("phone"),
        F.coalesce(f("role").text, F.lit("customer")).alias("role"), F.lit(True).alias("is_active"),
        F.lit(False).alias("email_verified"), F.lit(None).cast("timestamp").alias("last_login"),
        F.col("changed_at").alias("created_at"), F.col("changed_at").alias("updated_at"))


def _lcase(c: Column) -> Column:
    return F.collate(c, "UTF8_LCASE")


def create_categories(categories: DataFrame, changes: DataFrame) -> DataFrame:
    v = F.col(Q.BODY)
    rows = Q.with_errors(Q.changes_of(changes, "category", ["create"]), Q.CATEGORY_RULES, "_errs").select(
        "change_id", "changed_at", "body", v.alias("_v"),
        (F.size("_errs") > 0).alias("_invalid"))
    slug, name = J.Field(F.col("_v"), "slug"), J.Field(F.col("_v"), "name")
    given = slug.text
    final = F.when(J.is_object(F.col("_v")),
                   F.when(given.isNull() | (given == ""), T.slugify(name.text)).otherwise(given))
    parent = J.Field(F.col("_v"), "parent_id").long()
    rows = rows.withColumn("slug", final).withColumn("_claim_value", F.col("slug")) \
        .withColumn("_parent", parent)
    ids = categories.select(F.col("id").alias("_parent"), F.lit(True).alias("_parent_found"))
    rows = rows.join(ids, "_parent", "left")
    missing = F.when(F.col("_parent").isNotNull() & F.col("_parent_found").isNull(), F.lit("parent_missing"))
    return decide_unique_creates(rows, _lcase, categories, "slug", "slug_taken", missing) \
        .drop("_parent_found")


def new_category_rows(decided: DataFrame, start_id: int) -> DataFrame:
    v = F.col("_v")
    acc = number_rows(decided.where("accepted"), "change_id", start_id)
    def f(k):
        return J.Field(v, k)
    return acc.select(
        "id", f("name").text.alias("name"), F.coalesce(f("description").text, F.lit("")).alias("description"),
        "slug", F.col("_parent").alias("parent_id"),
        F.coalesce(f("is_active").boolean, F.lit(True)).alias("is_active"),
        F.coalesce(f("sort_order").long(), F.lit(0)).cast("int").alias("sort_order"),
        F.coalesce(f("image_url").text, F.lit("")).alias("image_url"),
        F.coalesce(f("meta_title").text, F.lit("")).alias("meta_title"),
        F.coalesce(f("meta_description").text, F.lit("")).alias("meta_description"),
        F.col("changed_at").alias("created_at"), F.col("changed_at").alias("updated_at"))


def insert_missing(table: DataFrame, changes: DataFrame, entity: str, key: str) -> DataFrame:
    """Idempotent load: candidates whose key is new to the table and not taken
    by an earlier candidate are inserted; the first duplicate wins."""
    v = F.col(Q.BODY)
    k = J.Field(v, key).text
    rows = (Q.changes_of(changes, entity, ["create"])
            .select("change_id", "changed_at", "body", v.alias("_v"), k.alias(key))
            .where(J.is_object(F.col("_v")) & F.coalesce(F.col(key) != "", F.lit(False)))
            .withColumn("_invalid", F.lit(False)).withColumn("_claim_value", F.col(key)))
    decided = decide_unique_creates(rows, T.key_text, table, key, "exists")
    return decided.withColumn("inserted", F.col("accepted"))


def append_rows(table: DataFrame, changes: DataFrame, start_id: int) -> DataFrame:
    """Product creates appended as given (no validation), numbered after the
    largest id, with defaults and both timestamps.  A stock or price too large
    for its column becomes null."""
    v = F.col(Q.BODY)
    rows = (Q.changes_of(changes, "product", ["create"]).where(J.is_object(v))
            .select("change_id", "changed_at", v.alias("_v")))
    rows = number_rows(rows, "change_id", start_id)
    def f(k):
        return J.Field(F.col("_v"), k)
    return rows.select(
        "change_id", "id", F.col("changed_at").alias("created_at"), F.col("changed_at").alias("updated_at"),
        f("name").get("string").alias("name"), f("price").decimal(10, 2).alias("price"),
        F.to_json(F.coalesce(F.transform(f("tags").elements(), lambda e: F.try_variant_get(e, "$", "string")),
                             empty_strings())).alias("tags"),
        F.coalesce(f("description").get("string"), F.lit("")).alias("description"),
        f("sku").get("string").alias("sku"),
        F.coalesce(f("stock_quantity").long(), F.lit(0)).try_cast("int").alias("stock_quantity"),
        F.coalesce(f("is_active").boolean, F.lit(True)).alias("is_active"),
        F.lit(None).cast("bigint").alias("category_id"))


def load_catalog(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Bulk load: failed (bad name or price), skipped (SKU held by an active
    product or an earlier loaded row; blank SKUs never skip) or created."""
    v = F.col(Q.BODY)
    name, price, sku = J.Field(v, "name"), J.Field(v, "price"), J.Field(v, "sku").text
    name_ok = name.is_string & (F.char_length(name.text).between(1, 255))
    price_ok = price.is_number & (price.number >= 0)
    failed = ~J.is_object(v) | ~F.coalesce(name_ok & price_ok, F.lit(False))
    blank = sku.isNull() | (T.trim_white(sku) == "")
    rows = Q.changes_of(changes, "product", ["create"]).select(
        "change_id", failed.alias("_failed"), F.when(~blank, sku).alias("_sku"))
    active = products.where(F.col("is_active") == F.lit(True))
    held = _existing_keys(active, "sku", T.key_text)
    rows = rows.withColumn("_claim", T.key_text(F.col("_sku"))).join(held, "_claim", "left")
    free = rows.where(~F.col("_failed") & F.col("_held_until").isNull() & F.col("_claim").isNotNull())
    rows = rows.join(_first_claims(free, F.col("_claim")), "_claim", "left")
    skipped = ~F.col("_failed") & F.col("_claim").isNotNull() & (
        F.col("_held_until").isNotNull() | (F.col("_first") < F.col("change_id")))
    outcome = F.when(F.col("_failed"), "failed").when(skipped, "skipped").otherwise("created")
    return rows.select("change_id", outcome.alias("outcome"))


def reset_catalog(products: DataFrame, changes: DataFrame, start_id: int) -> tuple[DataFrame, DataFrame]:
    """Load the catalog anew after all ``products`` were made inactive.

    A row is skipped if an earlier loaded row, still active, has its SKU; it
    fails if a field is wrong or an inactive product has the SKU.  Returns
    (change_id and outcome of each row, the new products)."""
    v = F.col(Q.BODY)
    sku = J.Field(v, "sku").text
    blank = sku.isNull() | (T.trim_white(sku) == "")
    rows = Q.with_errors(Q.changes_of(changes, "product", ["create"]), Q.PRODUCT_RULES, "_errs").select(
        "change_id", "changed_at", "body", (F.size("_errs") > 0).alias("_invalid"), F.when(~blank, sku).alias("_sku"),
        F.coalesce(J.Field(v, "is_active").boolean, F.lit(True)).alias("_active"))
    rows = rows.withColumn("_claim", T.key_text("_sku")).join(_existing_keys(products, "sku", T.key_text), "_claim", "left")
    first = (rows.where(~F.col("_invalid") & F.col("_held_until").isNull() & F.col("_claim").isNotNull())
             .groupBy("_claim").agg(F.min("change_id").alias("_first"), F.min_by("_active", "change_id").alias("_first_active")))
    rows = rows.join(first, "_claim", "left")
    later = F.coalesce(F.col("_first") < F.col("change_id"), F.lit(False))
    outcome = (F.when(later & F.col("_first_active"), "skipped")
               .when(F.col("_invalid") | F.col("_held_until").isNotNull() | later, "failed").otherwise("created"))
    decided = materialise(rows.select("change_id", "changed_at", "body", F.coalesce("_sku", generated_sku()).alias("sku"), outcome.alias("outcome")), "catalog")
    created = decided.withColumn("accepted", F.col("outcome") == "created").withColumn("_v", J.parse("body"))
    return decided.select("change_id", "outcome"), new_product_rows(created, start_id)


# ---------------------------------------------------------------------------
# Patches


def _decide_product_changes(products: DataFrame, changes: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Updates and deactivations of products, each with accepted and reason, and
    the decisions of ``others``, events of the same feed that also move SKUs.

    Only changes that claim a SKU or end a product's life must be settled in
    order; the rest need to know only when their product ended."""
    v = F.col(Q.BODY)
    rows = materialise(Q.with_errors(Q.changes_of(changes, "product", ["update", "deactivate"]), Q.PRODUCT_PATCH_RULES,
                                     "_errs", at_least_one=True).select(
        "change_id", "changed_at", "action", "target_id", "body",
        F.when(F.col("action") == "update", F.size("_errs") > 0).otherwise(F.lit(False)).alias("_invalid"),
        F.when(F.col("action") == "update", J.Field(v, "sku").text).alias("_sku"),
        ((F.col("action") == "deactivate") | F.coalesce(~J.Field(v, "is_active").boolean, F.lit(False))).alias("_off")), "product_changes")
    moves = rows.where(~F.col("_invalid") & (F.col("_sku").isNotNull() | F.col("_off"))).select(
        "change_id", "action", F.col("target_id").alias("row"), F.col("_sku").alias("key"), F.col("_off").alias("off"), F.lit(None).cast("string").alias("fault"))
    table = products.select(F.col("id").alias("row"), F.col("sku").alias("key"), (~F.coalesce("is_active", F.lit(False))).alias("off"))
    moves = moves if others is None else moves.unionByName(others)
    settled = L.settle(table, moves, T.key_text("key"), "sku_taken")
    done = settled.where("reason is null").select("change_id")
    ends = (moves.where((F.col("off") | (F.col("action") == "delete")) & F.col("row").isNotNull()).join(done, "change_id", "left_semi")
            .groupBy(F.col("row").alias("target_id")).agg(F.min(F.when(F.col("action") != "delete", F.col("change_id"))).alias("_off_at"),
                                                          F.min(F.when(F.col("action") == "delete", F.col("change_id"))).alias("_gone_at")))
    state = table.select(F.col("row").alias("target_id"), F.lit(True).alias("_known"), F.col("off").alias("_was_off"))
    rows = rows.join(state, "target_id", "left").join(ends, "target_id", "left").join(settled, "change_id", "left")
    reason = (F.when(F.col("_invalid"), F.lit("invalid"))
              .when(F.col("_known").isNull() | (F.col("_gone_at") < F.col("change_id")), F.lit("unknown"))
              .when(F.col("_was_off") | (F.col("_off_at") < F.col("change_id")), F.lit("inactive")).otherwise(F.col("reason")))
    decided = rows.withColumn("reason", reason).select("change_id", "changed_at", "action", "target_id", "body", "reason")
    extra = [] if others is None else [settled.join(others.select("change_id", "action", F.col("row").alias("target_id")), "change_id")
                                       .select("change_id", F.lit(None).cast("timestamp").alias("changed_at"), "action", "target_id",
                                               F.lit(None).cast("string").alias("body"), "reason")]
    for more in extra:
        decided = decided.unionByName(more)
    return materialise(decided.withColumn("accepted", F.col("reason").isNull()), "product_decisions")


def patch_products(products: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply product updates and deactivations in change order.

    Returns (new products with decoded tags, decisions)."""
    decided = _decide_product_changes(products, changes)
    return _patched_products(products, decided), decided.select("change_id", "target_id", "action", "accepted", "reason")


def _patched_products(products: DataFrame, decided: DataFrame) -> DataFrame:
    """The products after the accepted updates and deactivations, tags decoded."""
    acc = decided.where(F.col("accepted") & F.col("action").isin("update", "deactivate")).withColumn("_v", J.parse("body"))

    def f(k):
        return J.Field(F.col("_v"), k)
    upd = F.col("action") == "update"

    def last(value: Column, key: str) -> Column:
        order = F.when(upd & f(key).present, F.col("change_id"))
        return F.max_by(value, order)

    def given(key: str) -> Column:
        return F.max(upd & f(key).present)
    tags = F.coalesce(F.transform(f("tags").elements(), lambda e: F.try_variant_get(e, "$", "string")), empty_strings())
    agg = acc.groupBy("target_id").agg(
        last(f("name").text, "name").alias("n_name"), given("name").alias("g_name"),
        last(f("price").decimal(10, 2), "price").alias("n_price"), given("price").alias("g_price"),
        last(tags, "tags").alias("n_tags"), given("tags").alias("g_tags"),
        last(f("description").text, "description").alias("n_description"), given("description").alias("g_description"),
        last(f("sku").text, "sku").alias("n_sku"), given("sku").alias("g_sku"),
        last(f("stock_quantity").long().cast("int"), "stock_quantity").alias("n_stock_quantity"),
        given("stock_quantity").alias("g_stock_quantity"),
        last(f("is_active").boolean, "is_active").alias("n_is_active"), given("is_active").alias("g_is_active"),
        F.max(F.col("action") == "deactivate").alias("_deactivated"),
        F.max_by("changed_at", "change_id").alias("n_updated_at"))
    p = products.withColumn("tags", J.string_elements("tags")).join(
        agg.withColumnRenamed("target_id", "id"), "id", "left")

    def pick(c):
        return F.when(F.coalesce(F.col(f"g_{c}"), F.lit(False)), F.col(f"n_{c}")).otherwise(F.col(c)).alias(c)
    active = (F.when(F.coalesce("_deactivated", F.lit(False)), F.lit(False))
              .when(F.coalesce("g_is_active", F.lit(False)), F.col("n_is_active"))
              .otherwise(F.col("is_active")))
    out = p.select("id", pick("name"), pick("price"), pick("tags"), pick("description"), pick("sku"),
                   pick("stock_quantity"), active.alias("is_active"),
                   F.coalesce("n_updated_at", "updated_at").alias("updated_at"),
                   "category_id", "created_at")
    return out


def patch_users(users: DataFrame, changes: DataFrame, actions=("update",), block: int = CHANGES_PER_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Apply profile updates in change order; ``is_active`` only from admins.

    updated_at moves to the last accepted update that altered a value.  The value
    before each change is looked up within a block of changes, and the last value
    of each block is carried to the next, so that a user with most of the changes
    is spread over many tasks.  With "deactivate" among
    ``actions`` soft deletes take their turn too; they leave updated_at.
    Returns (the whole new users table, decisions)."""
    v = F.col(Q.BODY)
    admin = F.coalesce(F.col("actor_role") == "admin", F.lit(False))
    off = F.col("action") == "deactivate"
    keys = F.col(Q.BODY_KEYS)
    eff_keys = F.when(admin, keys).otherwise(F.array_remove(keys, "is_active"))
    allowed = F.array(*[F.lit(k) for k in Q.USER_PATCH_RULES])
    bad = [F.when(F.array_contains(eff_keys, k) & Q.broken(J.Field(v, k), r), F.lit(k))
           for k, r in Q.USER_PATCH_RULES.items()]
    problems = F.concat(F.array_compact(F.array(*bad)), F.coalesce(F.array_except(eff_keys, allowed), empty_strings()))
    invalid = ~J.is_object(v) | F.coalesce(F.size(eff_keys) == 0, F.lit(True)) | (F.size(problems) > 0)
    rows = Q.changes_of(changes, "user", list(actions)).select(
        "change_id", "changed_at", "action", "target_id", v.alias("_v"),
        F.when(off, F.array(F.lit("is_active"))).otherwise(eff_keys).alias("_keys"),
        (~off & invalid).alias("_invalid"))
    known = users.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    rows = rows.join(known, "target_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.when(off, F.lit("not_found")).otherwise(F.lit("unknown")))
              .when(F.col("_invalid"), F.lit("invalid")))
    decided = rows.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    fields = ["first_name", "last_name", "phone", "is_active"]

    def value_text(k):
        f = J.Field(F.col("_v"), k)
        return F.when(off, F.lit("false")).otherwise(f.boolean.cast("string")) if k == "is_active" else f.text
    # one row per accepted change and supplied field, values as text for comparison
    sets = decided.where("accepted").select(
        "target_id", "change_id", F.when(~off, F.col("changed_at")).alias("changed_at"),
        F.explode(F.array(*[F.when(F.array_contains("_keys", k),
                                   F.struct(F.lit(k).alias("field"), value_text(k).alias("value")))
                            for k in fields])).alias("s")).where(F.col("s").isNotNull()) \
        .select("target_id", "change_id", "changed_at", "s.field", "s.value")
    stored = users.select(F.col("id").alias("target_id"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("field"), F.col(k).cast("string").alias("stored")) for k in fields])).alias("s")) \
        .select("target_id", "s.field", "s.stored")
    place = ["target_id", "field", "_block"]
    sets = materialise(sets.withColumn("_block", F.floor(F.col("change_id") / block)), "field_changes")
    carried = (sets.groupBy(*place).agg(F.max_by(F.struct("value"), "change_id").alias("_last"))
               .withColumn("_carried", F.lag("_last").over(Window.partitionBy("target_id", "field").orderBy("_block")))
               .join(stored, ["target_id", "field"], "left").select(*place, F.coalesce("_carried", F.struct(F.col("stored").alias("value"))).alias("_carried")))
    earlier = F.lag(F.struct("value")).over(Window.partitionBy(*place).orderBy("change_id"))
    seq = sets.withColumn("_earlier", earlier).join(carried, place).withColumn("_before", F.coalesce("_earlier", "_carried"))
    seq = seq.withColumn("_altered", ~F.col("value").eqNullSafe(F.col("_before.value")))
    touched = seq.groupBy("target_id").agg(
        *[F.max_by("value", F.when(F.col("field") == k, F.col("change_id"))).alias(f"n_{k}") for k in fields],
        *[F.max(F.col("field") == k).alias(f"g_{k}") for k in fields],
        F.max_by("changed_at", F.when(F.col("_altered") & F.col("changed_at").isNotNull(), F.col("change_id")))
        .alias("n_updated_at"))
    u = users.join(touched.withColumnRenamed("target_id", "id"), "id", "left")

    def pick(k, typ="string"):
        return F.when(F.coalesce(F.col(f"g_{k}"), F.lit(False)), F.col(f"n_{k}").cast(typ)).otherwise(F.col(k)).alias(k)
    new = {"first_name": pick("first_name"), "last_name": pick("last_name"), "phone": pick("phone"),
           "is_active": pick("is_active", "boolean"),
           "updated_at": F.coalesce("n_updated_at", "updated_at").alias("updated_at")}
    return (u.select(*[new.get(c, F.col(c)) for c in users.columns]),
            decided.select("change_id", "action", "target_id", "accepted", "reason"))


def deactivate_products(products: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Soft deletes in change order; an inactive or unknown product is not found,
    so only the first request per active product succeeds."""
    rows = Q.changes_of(changes, "product", ["deactivate"]).select("change_id", "changed_at", "target_id")
    live = products.where(F.col("is_active") == F.lit(True)).select(F.col("id").alias("target_id"))
    firsts = rows.join(live, "target_id", "left_semi").groupBy("target_id").agg(
        F.min("change_id").alias("_first"), F.min_by("changed_at", "change_id").alias("_at"))
    decided = rows.join(firsts, "target_id", "left").withColumn(
        "accepted", F.coalesce(F.col("_first") == F.col("change_id"), F.lit(False)))
    decided = decided.withColumn("reason", F.when(~F.col("accepted"), F.lit("not_found")))
    done = firsts.select(F.col("target_id").alias("id"), "_at")
    out = products.join(done, "id", "left").withColumn(
        "is_active", F.when(F.col("_at").isNotNull(), F.lit(False)).otherwise(F.col("is_active"))) \
        .withColumn("updated_at", F.coalesce("_at", "updated_at")).drop("_at")
    return out, decided.select("change_id", "target_id", "accepted", "reason")


def deactivate_users(users: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Soft deletes that succeed for every known user, already inactive or not."""
    rows = Q.changes_of(changes, "user", ["deactivate"]).select("change_id", "changed_at", "target_id")
    known = users.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    decided = rows.join(known, "target_id", "left").withColumn("accepted", F.col("_known").isNotNull()) \
        .withColumn("reason", F.when(~F.col("accepted"), F.lit("not_found")))
    hit = decided.where("accepted").select(F.col("target_id").alias("id")).distinct().withColumn("_off", F.lit(True))
    out = users.join(hit, "id", "left").withColumn(
        "is_active", F.when(F.col("_off").isNotNull(), F.lit(False)).otherwise(F.col("is_active"))).drop("_off")
    return out, decided.select("change_id", "target_id", "accepted", "reason")


def purge_products(products: DataFrame, items: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hard deletes, refused for any product that was ever ordered."""
    rows = Q.changes_of(changes, "product", ["delete"]).select("change_id", "target_id")
    known = products.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    ordered = items.select(F.col("product_id").alias("target_id")).distinct().withColumn("_ordered", F.lit(True))
    rows = rows.join(known, "target_id", "left").join(ordered, "target_id", "left")
    firsts = rows.where(F.col("_known").isNotNull() & F.col("_ordered").isNull()) \
        .groupBy("target_id").agg(F.min("change_id").alias("_first"))
    rows = rows.join(firsts, "target_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("not_found"))
              .when(F.col("_ordered").isNotNull(), F.lit("ordered"))
              .when(F.col("_first") < F.col("change_id"), F.lit("not_found")))
    decided = rows.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    out = products.join(firsts.select(F.col("target_id").alias("id")), "id", "left_anti")
    return out, decided.select("change_id", "target_id", "accepted", "reason")


def purge_users(users: DataFrame, orders: DataFrame, items: DataFrame, changes: DataFrame):
    """Hard deletes cascading to the users' orders and those orders' lines.

    Returns (decisions, users, orders, items)."""
    rows = Q.changes_of(changes, "user", ["delete"]).select("change_id", "target_id")
    known = users.select(F.col("id").alias("target_id"))
    firsts = rows.join(known, "target_id", "left_semi").groupBy("target_id").agg(F.min("change_id").alias("_first"))
    gone = firsts.select(F.col("target_id").alias("user_id"))
    gone_orders = orders.join(gone, "user_id", "left_semi").select(F.col("id").alias("order_id"), "user_id")
    per_order_items = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"))
    counts = (gone_orders.join(per_order_items, "order_id", "left").groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("_orders"), F.sum(F.coalesce("_items", F.lit(0))).alias("_lines")))
    decided = (rows.join(firsts, "target_id", "left")
               .join(counts.withColumnRenamed("user_id", "target_id"), "target_id", "left"))
    acc = F.coalesce(F.col("_first") == F.col("change_id"), F.lit(False))
    decided = decided.select(
        "change_id", "target_id", acc.alias("accepted"), F.when(~acc, F.lit("not_found")).alias("reason"),
        F.when(acc, F.coalesce("_orders", F.lit(0))).otherwise(0).cast("bigint").alias("orders_removed"),
        F.when(acc, F.coalesce("_lines", F.lit(0))).otherwise(0).cast("bigint").alias("items_removed"))
    new_users = users.join(gone.withColumnRenamed("user_id", "id"), "id", "left_anti")
    new_orders = orders.join(gone, "user_id", "left_anti")
    new_items = items.join(gone_orders.select("order_id"), "order_id", "left_anti")
    return decided, new_users, new_orders, new_items


def delete_categories(categories: DataFrame, products: DataFrame, changes: DataFrame):
    """Hard deletes checked against the tables before the batch: unknown,
    has children, has products; the first request per id wins."""
    rows = Q.changes_of(changes, "category", ["delete"]).select("change_id", "target_id")
    known = categories.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    kids = categories.where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("target_id")) \
        .distinct().withColumn("_kids", F.lit(True))
    prods = products.where(F.col("category_id").isNotNull()).select(F.col("category_id").alias("target_id")) \
        .distinct().withColumn("_prods", F.lit(True))
    rows = rows.join(known, "target_id", "left").join(kids, "target_id", "left").join(prods, "target_id", "left")
    ok = F.col("_known").isNotNull() & F.col("_kids").isNull() & F.col("_prods").isNull()
    firsts = rows.where(ok).groupBy("target_id").agg(F.min("change_id").alias("_first"))
    rows = rows.join(firsts, "target_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("not_found"))
              .when(F.col("_kids").isNotNull(), F.lit("has_children"))
              .when(F.col("_prods").isNotNull(), F.lit("has_products"))
              .when(F.col("_first") < F.col("change_id"), F.lit("not_found")))
    decided = rows.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    out = categories.join(firsts.select(F.col("target_id").alias("id")), "id", "left_anti")
    return out, decided.select("change_id", "target_id", "accepted", "reason")


def assign_categories(products: DataFrame, assignments: DataFrame) -> DataFrame:
    """Category per product from the latest assignment of its SKU (compared as
    the store's unique keys); unmatched products keep theirs."""
    latest = assignments.groupBy(T.key_text("sku").alias("_k")).agg(
        F.max_by("category_id", "seq").alias("_new"))
    p = products.withColumn("_k", T.key_text("sku")).join(latest, "_k", "left")
    matched = F.col("_k").isNotNull() & F.col("_new").isNotNull()
    new = F.when(matched, F.col("_new")).otherwise(F.col("category_id"))
    return p.withColumn("_old", F.col("category_id")).withColumn("category_id", new) \
        .withColumn("changed", ~F.col("category_id").eqNullSafe(F.col("_old"))) \
        .drop("_k", "_new", "_old")


def sku_conflicts(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Create and update requests whose SKU an active product other than the
    target already holds; conflict_id is the smallest such product id."""
    v = F.col(Q.BODY)
    sku = J.Field(v, "sku").text
    cands = (Q.changes_of(changes, "product", ["create", "update"])
             .select("change_id", "action", "target_id", sku.alias("sku"))
             .where(F.coalesce(F.col("sku") != "", F.lit(False))))
    held = (products.where((F.col("is_active") == F.lit(True)) & F.col("sku").isNotNull())
            .select(T.key_text("sku").alias("_k"), F.col("id").alias("_pid")))
    return _conflicts(cands, held, "sku")


def email_conflicts(changes: DataFrame, users: DataFrame) -> DataFrame:
    v = F.col(Q.BODY)
    email = J.Field(v, "email").text
    cands = (Q.changes_of(changes, "user", ["create", "update"])
             .select("change_id", "action", "target_id", email.alias("email"))
             .where(F.coalesce(F.col("email") != "", F.lit(False))))
    held = users.where(F.col("email").isNotNull()).select(T.key_text("email").alias("_k"), F.col("id").alias("_pid"))
    return _conflicts(cands, held, "email")


def slug_conflicts(changes: DataFrame, categories: DataFrame) -> DataFrame:
    """Category create and update requests whose slug, given or made from the
    name, another category already has."""
    v = F.col(Q.BODY)
    given, name = J.Field(v, "slug").text, J.Field(v, "name").text
    slug = F.when(F.coalesce(given, F.lit("")) != "", given).otherwise(T.slugify(name))
    cands = (Q.changes_of(changes, "category", ["create", "update"]).where(J.is_object(v))
             .select("change_id", "action", "target_id", slug.alias("slug")).where(F.coalesce("slug", F.lit("")) != ""))
    held = categories.where(F.col("slug").isNotNull()).select(T.key_text("slug").alias("_k"), F.col("id").alias("_pid"))
    return _conflicts(cands, held, "slug")


def _conflicts(cands: DataFrame, held: DataFrame, col: str) -> DataFrame:
    """Join candidates to holders of the same key; holders are few per key
    (the key is unique up to its dirty duplicates), so the join stays narrow."""
    j = (cands.withColumn("_k", T.key_text(col)).join(held, "_k", "left")
         .where(F.col("_pid").isNull() | F.col("target_id").isNull() | (F.col("_pid") != F.col("target_id"))
                | (F.col("action") == "create")))
    agg = j.groupBy("change_id").agg(F.min("_pid").alias("conflict_id"))
    return (cands.join(agg, "change_id", "left")
            .select("change_id", col, F.col("conflict_id").isNotNull().alias("conflict"), "conflict_id"))


# ---------------------------------------------------------------------------
# Category updates


CATEGORY_PATCH_FIELDS = {
    "name": "string", "description": "string", "slug": "string", "parent_id": "bigint",
    "sort_order": "int", "is_active": "boolean", "image_url": "string", "meta_title": "string",
    "meta_description": "string",
}


def _field_value(v: Column, key: str, typ: str) -> Column:
    f = J.Field(v, key)
    if typ == "string":
        return f.text
    if typ == "boolean":
        return f.boolean
    return f.long().cast(typ)


def _decide_category_changes(categories: DataFrame, changes: DataFrame, others: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(updates of categories with accepted and reason, what the ledger of slugs says of all changes).

    ``others`` are events of the same feed that also take or free slugs, or add or remove categories."""
    v = F.col(Q.BODY)
    slug, name, parent = (J.Field(v, k) for k in ("slug", "name", "parent_id"))
    new_slug = (F.when(name.is_string & (slug.text.isNull() | (slug.text == "")), T.slugify(name.text)).when(slug.present, slug.text))
    parents = categories.select(F.col("id").alias("_parent"), F.lit(True).alias("_parent_found"))
    rows = (Q.with_errors(Q.changes_of(changes, "category", ["update"]), Q.optional(Q.CATEGORY_RULES), "_errs", at_least_one=True)
            .select("change_id", "changed_at", "target_id", "body", (F.size("_errs") > 0).alias("_invalid"), new_slug.alias("_new_slug"), parent.present.alias("_moves"), parent.long().alias("_parent"))
            .join(parents, "_parent", "left"))
    fault = (F.when(F.coalesce(F.col("_parent") == F.col("target_id"), F.lit(False)), F.lit("self_parent"))
             .when(F.col("_parent").isNotNull() & F.col("_parent_found").isNull(), F.lit("parent_missing")))
    rows = materialise(rows.withColumn("_fault", fault), "category_changes")
    events = rows.where(~F.col("_invalid")).select("change_id", F.lit("update").alias("action"), F.col("target_id").alias("row"),
                                                   F.col("_new_slug").alias("key"), F.lit(False).alias("off"), F.col("_fault").alias("fault"),
                                                   F.col("_moves").alias("moves"), F.col("_parent").alias("above"))
    table = categories.select(F.col("id").alias("row"), F.col("slug").alias("key"), F.lit(False).alias("off"), F.col("parent_id").alias("above"))
    settled = L.settle(table, events if others is None else events.unionByName(others), _lcase(F.col("key")), "slug_taken")
    reason = F.when(F.col("_invalid"), F.lit("invalid")).otherwise(F.col("reason"))
    decided = rows.join(settled, "change_id", "left").withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return materialise(decided, "category_decisions"), settled


def patch_categories(categories: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply category updates in change order.

    Rejections: invalid body, unknown target, a slug that another category holds
    at that point, self-parent and missing parent.  Whether a slug is free depends
    on earlier changes; the ledger of slugs settles chains of hand-overs of any
    length.  Returns (new categories, decisions)."""
    decided, _ = _decide_category_changes(categories, changes)
    return _patched_categories(categories, decided), decided.select("change_id", "target_id", "accepted", "reason")


def _patched_categories(categories: DataFrame, decided: DataFrame) -> DataFrame:
    """The categories after the accepted updates."""
    acc = decided.where("accepted").withColumn("_v", J.parse("body"))

    def present(k):
        if k == "slug":
            return F.col("_new_slug").isNotNull()
        return J.Field(F.col("_v"), k).present

    def value(k, typ):
        return F.col("_new_slug") if k == "slug" else _field_value(F.col("_v"), k, typ)
    agg = acc.groupBy("target_id").agg(
        *[F.max_by(value(k, t), F.when(present(k), F.col("change_id"))).alias(f"n_{k}")
          for k, t in CATEGORY_PATCH_FIELDS.items()],
        *[F.max(present(k)).alias(f"g_{k}") for k in CATEGORY_PATCH_FIELDS],
        F.max_by("changed_at", "change_id").alias("n_updated_at"))
    c = categories.join(agg.withColumnRenamed("target_id", "id"), "id", "left")
    cols = []
    for col in categories.columns:
        if col in CATEGORY_PATCH_FIELDS:
            cols.append(F.when(F.coalesce(F.col(f"g_{col}"), F.lit(False)), F.col(f"n_{col}"))
                        .otherwise(F.col(col)).alias(col))
        elif col == "updated_at":
            cols.append(F.coalesce("n_updated_at", "updated_at").alias("updated_at"))
        else:
            cols.append(F.col(col))
    return c.select(*cols)


# ---------------------------------------------------------------------------
# Whole feeds per entity: creates, updates, soft and hard deletes together


def _after_removal(changes: DataFrame, removed: DataFrame, entity: str, actions) -> tuple[DataFrame, DataFrame]:
    """Split ``entity`` changes of ``actions`` into those still applicable and
    those whose target an earlier accepted hard delete removed."""
    rows = Q.changes_of(changes, entity, actions)
    gone = removed.select("target_id", F.col("change_id").alias("_removed_at"))
    tagged = rows.join(gone, "target_id", "left")
    late = F.coalesce(F.col("_removed_at") < F.col("change_id"), F.lit(False))
    keep = tagged.where(~late).drop("_removed_at")
    dropped = tagged.where(late).select("change_id", "target_id", F.col("action"),
                                        F.lit(False).alias("accepted"), F.lit("unknown").alias("reason"))
    return keep, dropped


def _decisions(df: DataFrame, action=None) -> DataFrame:
    a = F.col("action") if action is None else F.lit(action)
    cols = ["change_id", a.alias("action"),
            F.col("target_id") if "target_id" in df.columns else F.lit(None).cast("bigint").alias("target_id"),
            "accepted", "reason"]
    return df.select(*cols)


def _creates(decided: DataFrame, key: str, fault: Column, *place: Column) -> DataFrame:
    """Valid create requests as events of the ledger; ``place`` tells where in a hierarchy they go."""
    return decided.where(~F.col("reason").eqNullSafe("invalid")).select(
        "change_id", F.lit("create").alias("action"), F.lit(None).cast("bigint").alias("row"), F.col(key).alias("key"), F.lit(False).alias("off"), fault.alias("fault"), *place)


def _deletes(changes: DataFrame, entity: str, used: DataFrame) -> DataFrame:
    """Hard deletes as events of the ledger; ``used`` (row, fault) tells which rows may not go and why."""
    return (changes.where((F.col("entity") == entity) & (F.col("action") == "delete")).select("change_id", "action", F.col("target_id").alias("row"))
            .join(used, "row", "left").select("change_id", "action", "row", F.lit(None).cast("string").alias("key"), F.lit(False).alias("off"), "fault"))


def _with_settled(created: DataFrame, settled: DataFrame) -> DataFrame:
    """Create requests with the ledger's decisions where it has one."""
    said = settled.select("change_id", F.struct("reason").alias("_said"))
    reason = F.when(F.col("_said").isNotNull(), F.col("_said.reason")).otherwise(F.col("reason"))
    return (created.join(said, "change_id", "left").withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
            .withColumn("_v", J.parse("body")).drop("_said"))


def apply_product_feed(products: DataFrame, items: DataFrame, changes: DataFrame, start_id: int) -> tuple[DataFrame, DataFrame]:
    """Creates, updates, deactivations and hard deletes of products in change
    order: a SKU is free once its product has moved to another or is gone.
    Returns (new products with JSON tag text, decisions)."""
    ordered = items.select(F.col("product_id").alias("row")).distinct().withColumn("fault", F.lit("ordered"))
    deletes = materialise(_deletes(changes, "product", ordered), "deletes")
    created = materialise(create_products(products, changes).drop("_v"), "creates")
    # SKUs that no update names and no product gives up go to the first create alone, without the ledger
    renames = (Q.changes_of(changes, "product", ["update"]).select("target_id", J.Field(F.col(Q.BODY), "sku").text.alias("sku")).where("sku is not null"))
    leaving = products.join(renames.select(F.col("target_id").alias("id")).union(deletes.select("row")).distinct(), "id", "left_semi")
    moving = renames.select(T.key_text("sku").alias("_k")).union(leaving.select(T.key_text("sku"))).where("_k is not null").distinct()
    contested = created.withColumn("_k", T.key_text("sku")).join(moving, "_k", "left_semi")
    decided = _decide_product_changes(products, changes, deletes.unionByName(_creates(contested, "sku", F.lit(None).cast("string"))))
    created = _with_settled(created, decided.where("action = 'create'"))
    gone = decided.where("action = 'delete' and accepted").select(F.col("target_id").alias("id"))
    out = (_patched_products(products, decided).join(gone, "id", "left_anti").withColumn("tags", F.to_json("tags"))
           .select(*products.columns).unionByName(new_product_rows(created, start_id).select(*products.columns)))
    return out, _decisions(created, "create").unionByName(_decisions(decided.where("action <> 'create'")))


def apply_user_feed(users: DataFrame, orders: DataFrame, items: DataFrame, changes: DataFrame, start_id: int):
    """Registrations, profile updates, deactivations and cascading deletes.
    Returns (decisions, users, orders, items)."""
    purge_dec, _, new_orders, new_items = purge_users(users, orders, items, changes)
    removed = purge_dec.where("accepted").select("target_id", "change_id")
    actions = ["update", "deactivate"]
    live, dropped = _after_removal(changes, removed, "user", actions)
    patched, patch_dec = patch_users(users, live, actions)
    created = create_users(users, changes, removed)
    new_rows = new_user_rows(created, start_id)
    out_users = (patched.join(removed.select(F.col("target_id").alias("id")), "id", "left_anti")
                 .select(*users.columns).unionByName(new_rows, allowMissingColumns=True))
    decisions = (_decisions(created, "create").unionByName(_decisions(patch_dec))
                 .unionByName(_decisions(dropped))
                 .unionByName(_decisions(purge_dec.drop("orders_removed", "items_removed"), "delete")))
    return decisions, out_users, new_orders, new_items


def apply_category_feed(categories: DataFrame, products: DataFrame, changes: DataFrame, start_id: int) -> tuple[DataFrame, DataFrame]:
    """Creates, updates and guarded deletes of categories in change order: a slug
    is free once its category has moved to another or is gone, a category may go
    once its last child has moved away or is gone, and takes no children after
    that.  New categories get their ids when the table is written, so no change
    of the same feed can name them.  Returns (new categories, decisions)."""
    used = products.where("category_id is not null").select(F.col("category_id").alias("row"), F.lit("has_products").alias("fault")).distinct()
    deletes = _deletes(changes, "category", used).withColumns({"moves": F.lit(False), "above": F.lit(None).cast("bigint")})
    known = categories.select(F.col("id").alias("_parent"), F.lit(True).alias("_known"))
    created = materialise(create_categories(categories, changes).drop("_v").join(known, "_parent", "left"), "creates")
    missing = F.when(F.col("_parent").isNotNull() & F.col("_known").isNull(), F.lit("parent_missing"))
    creates = _creates(created, "slug", missing, F.lit(True).alias("moves"), F.col("_parent").alias("above"))
    decided, settled = _decide_category_changes(categories, changes, creates.unionByName(deletes))
    created = _with_settled(created, settled)
    deleted = changes.where("entity = 'category' and action = 'delete'").join(settled, "change_id").withColumn("accepted", F.col("reason").isNull())
    gone = deleted.where("accepted").select(F.col("target_id").alias("id"))
    out = _patched_categories(categories, decided).join(gone, "id", "left_anti").unionByName(new_category_rows(created, start_id))
    return out, _decisions(created, "create").unionByName(_decisions(decided, "update")).unionByName(_decisions(deleted))
