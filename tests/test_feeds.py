"""Whole-feed change jobs: every change decided once, consistent with the
single-purpose jobs, and snapshots without removed rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bazaar.plans import changes as P
from tests import models as M


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def decided(df):
    return {r.change_id: (r.action, r.accepted, r.reason) for r in df.collect()}


def latest_output(spark, job):
    base = spark.conf.get("spark.checkpoint.dir")
    runs = sorted((d for d in os.listdir(base) if d.startswith(job + "-")),
                  key=lambda d: os.path.getmtime(os.path.join(base, d)))
    return os.path.join(base, runs[-1])


def product_model(d, feed):
    """The product feed one change at a time: decisions, and the SKU of every product left."""
    prods = {r["id"]: {"sku": r["sku"], "on": r["is_active"] is True} for r in M.rows(d, "SELECT id, sku, is_active FROM products")}
    ordered = {r["product_id"] for r in M.rows(d, "SELECT DISTINCT product_id FROM order_items")}
    out, holders = {}, {}
    for i, p in prods.items():
        if p["sku"] is not None:
            holders.setdefault(M.fold(p["sku"]), set()).add(i)

    def hold(i, sku):
        if prods.get(i, {}).get("sku") is not None:
            holders[M.fold(prods[i]["sku"])].discard(i)
        if sku is not None:
            holders.setdefault(M.fold(sku), set()).add(i)

    for ch in feed:
        cid, target, body = ch["change_id"], ch["target_id"], M.parse(ch["body"]) if ch["body"] else None
        p = prods.get(target)
        if ch["action"] == "create":
            reason = "invalid" if M.product_errors(ch["body"]) else None
            if not reason:
                sku = body.get("sku")
                sku = M.gen_sku(ch) if sku is None or not sku.strip() else sku
                if holders.get(M.fold(sku)):
                    reason = "sku_taken"
                else:
                    hold(-cid, sku)
                    prods[-cid] = {"sku": sku, "on": True}
        elif ch["action"] == "delete":
            reason = "not_found" if p is None else "ordered" if target in ordered else None
            if not reason:
                hold(target, None)
                del prods[target]
        else:
            update = ch["action"] == "update"
            reason = ("invalid" if update and M.product_errors(ch["body"], required=False, at_least_one=True) else
                      "unknown" if p is None else None if p["on"] else "inactive")
            sku = body.get("sku") if update and not reason else None
            if sku is not None and holders.get(M.fold(sku), set()) - {target}:
                reason = "sku_taken"
            if not reason:
                if sku is not None:
                    hold(target, sku)
                    p["sku"] = sku
                p["on"] = update and M.to_bool(body.get("is_active", True))
        out[cid] = (ch["action"], reason is None, reason)
    return out, sorted(str(p["sku"]) for p in prods.values())


def test_product_feed(spark, tables):
    got = decided(P.apply_product_changes(spark, tables))
    feed = M.changes(tables, "product", ["create", "update", "deactivate", "delete"])
    expected, skus = product_model(tables, feed)
    assert got == expected
    out = spark.read.parquet(latest_output(spark, "apply_product_changes") + "/products")
    assert sorted(str(r.sku) for r in out.select("sku").collect()) == skus
    assert out.select("id").distinct().count() == len(skus)


def test_skus_pass_from_hand_to_hand(spark):
    """An update and a later create ask for one SKU; others wait for a product to move or to go."""
    from bazaar.operators.changes import apply_product_feed
    from bazaar.sources.tables import schema_of
    t = dt.datetime(2026, 5, 2)
    products = spark.createDataFrame([(i, f"P{i}", None, None, None, f"K{i}", 1, True, None, t, t) for i in (1, 2, 3)], "id long, name string, price decimal(10,2), tags string,"
                                     " description string, sku string, stock_quantity int, is_active boolean, category_id long, created_at timestamp, updated_at timestamp")
    items = spark.createDataFrame([], "product_id long")
    changes = spark.createDataFrame([(c, t, "product", a, i, 1, "admin", b) for c, a, i, b in [
        (1, "create", None, '{"name": "a", "price": 1, "sku": "k2"}'),
        (2, "update", 1, '{"sku": "NEW-1"}'),
        (3, "create", None, '{"name": "b", "price": 1, "sku": "new-1 "}'),
        (4, "create", None, '{"name": "c", "price": 1, "sku": "K1"}'),
        (5, "delete", 2, None),
        (6, "update", 3, '{"sku": "K2"}'),
        (7, "create", None, '{"name": "d", "price": 1, "sku": "K3"}'),
        (8, "deactivate", 3, None),
        (9, "update", 3, '{"sku": "K9"}'),
        (10, "create", None, '{"name": "e", "price": 1, "sku": "K9"}'),
        (11, "create", None, '{"name": "f", "price": 1, "sku": "K9"}')]], schema_of("entity_changes"))
    out, decisions = apply_product_feed(products, items, changes, 3)
    assert {r.change_id: r.reason for r in decisions.collect()} == {
        1: "sku_taken", 2: None, 3: "sku_taken", 4: None, 5: None, 6: None, 7: None, 8: None, 9: "inactive", 10: None, 11: "sku_taken"}
    assert sorted(r.sku for r in out.collect()) == ["K1", "K2", "K3", "K9", "NEW-1"]


def test_user_feed(spark, tables):
    got = decided(P.apply_user_changes(spark, tables))
    feed = M.rows(tables, "SELECT change_id, action, target_id FROM entity_changes WHERE entity = 'user'")
    assert set(got) == {c["change_id"] for c in feed}
    out = latest_output(spark, "apply_user_changes")
    users = {r.id for r in spark.read.parquet(out + "/users").select("id").collect()}
    orders = spark.read.parquet(out + "/shop_orders")
    items = spark.read.parquet(out + "/order_items")
    removed = {c["target_id"] for c in feed if c["action"] == "delete" and got[c["change_id"]][1]}
    assert not users & removed
    assert orders.where(F.col("user_id").isin(list(removed) or [-1])).count() == 0
    assert items.join(orders, items.order_id == orders.id, "left_anti").count() == \
        spark.read.parquet(f"{tables}/order_items.parquet").join(
            spark.read.parquet(f"{tables}/shop_orders.parquet").withColumnRenamed("id", "order_id"),
            "order_id", "left_anti").count()


def category_model(d, feed):
    """The category feed one change at a time: decisions, and (slug, parent) of every category left."""
    cats = {c["id"]: [c["slug"], c["parent_id"]] for c in M.rows(d, "SELECT id, slug, parent_id FROM categories")}
    used = {p["category_id"] for p in M.rows(d, "SELECT DISTINCT category_id FROM products")}
    out = {}

    def refused(target, slug, parent):
        if slug is not None and any(c[0] is not None and c[0].lower() == slug.lower() for i, c in cats.items() if i != target):
            return "slug_taken"
        if parent is not None and parent == target:
            return "self_parent"
        return None if parent is None or parent in cats else "parent_missing"

    for ch in feed:
        cid, target, update = ch["change_id"], ch["target_id"], ch["action"] == "update"
        if ch["action"] == "delete":
            reason = ("not_found" if target not in cats else "has_children" if any(c[1] == target for c in cats.values())
                      else "has_products" if target in used else None)
            if not reason:
                del cats[target]
        else:
            reason = "invalid" if M.category_errors(ch["body"], required=not update, at_least_one=update) else None
            if not reason and update and target not in cats:
                reason = "unknown"
            if not reason:
                body = M.parse(ch["body"])
                slug = body.get("slug")
                slug = M.slugify(body["name"]) if not slug and "name" in body else slug
                parent = None if body.get("parent_id") is None else int(M.num(body["parent_id"]))
                reason = refused(target if update else None, slug, parent)
            if not reason:
                row = cats.setdefault(target if update else -cid, [None, None])
                row[0] = row[0] if slug is None else slug
                row[1] = parent if "parent_id" in body or not update else row[1]
        out[cid] = (ch["action"], reason is None, reason)
    return out, sorted((str(s), p or 0) for s, p in cats.values())


def test_category_feed(spark, tables):
    got = decided(P.apply_category_changes(spark, tables))
    expected, left = category_model(tables, M.changes(tables, "category", ["create", "update", "delete"]))
    assert got == expected
    out = spark.read.parquet(latest_output(spark, "apply_category_changes") + "/categories")
    assert sorted((str(r.slug), r.parent_id or 0) for r in out.collect()) == left


def test_categories_go_once_their_children_have_left(spark):
    from bazaar.operators.changes import apply_category_feed
    from bazaar.sources.tables import schema_of
    t = dt.datetime(2026, 5, 2)
    parents = {1: None, 2: 1, 3: 1, 4: None, 5: 5, 6: None}
    categories = spark.createDataFrame([(i, f"c{i}", p, t) for i, p in parents.items()], "id long, slug string, parent_id long, updated_at timestamp")
    categories = categories.select(*[F.col(f.name) if f.name in categories.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema_of("categories").fields])
    products = spark.createDataFrame([(6,), (None,)], "category_id long")
    # made-up changes
    changes = spark.createDataFrame([(c, t, "category", a, i, 1, "admin", b) for c, a, i, b in [
        (1, "delete", 1, None),                                       # 2 and 3 are below it
        (2, "update", 2, '{"parent_id": 4}'),
        (3, "delete", 3, None),
        (4, "create", None, '{"name": "c3", "parent_id": 1}'),        # the slug of 3 is free
        (5, "delete", 1, None),                                       # the new one is below it
        (6, "delete", 4, None),
        (7, "update", 2, '{"parent_id": null}'),
        (8, "delete", 4, None),
        (9, "update", 2, '{"parent_id": 4}'),
        (10, "create", None, '{"name": "new", "parent_id": 4}'),
        (11, "delete", 5, None),                                      # is its own child
        (12, "delete", 6, None),
        (13, "create", None, '{"name": "c4", "parent_id": 99}'),      # free slug, unknown parent
        (14, "delete", 4, None)]], schema_of("entity_changes"))
    out, decisions = apply_category_feed(categories, products, changes, 6)
    assert {r.change_id: r.reason for r in decisions.collect()} == {
        1: "has_children", 2: None, 3: None, 4: None, 5: "has_children", 6: "has_children", 7: None, 8: None, 9: "parent_missing",
        10: "parent_missing", 11: "has_children", 12: "has_products", 13: "parent_missing", 14: "not_found"}
    assert sorted((r.slug, r.parent_id) for r in out.where("parent_id is not null").collect()) == [("c3", 1), ("c5", 5)]
    assert {r.id for r in out.collect()} == {1, 2, 5, 6, 7}


def test_values_are_carried_between_blocks_of_changes(spark):
    """One user with nearly all changes: the last one that altered a value is found across blocks."""
    from bazaar.operators.changes import patch_users
    from bazaar.sources.tables import schema_of
    day = [dt.datetime(2026, 5, 1) + dt.timedelta(days=i) for i in range(41)]
    users = spark.createDataFrame([(1, "Ann", day[0]), (2, "Bo", day[0])], "id long, first_name string, updated_at timestamp")
    users = users.select(*[F.col(f.name) if f.name in users.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema_of("users").fields])
    # made-up names; from change 18 on the name stays as it is
    names = ["Ann", "Eve", "Eve", *"ABCABCABCABCAB", *["Zoe"] * 22]
    rows = [(i + 1, day[i + 1], "user", "update", 1, 1, "admin", f'{{"first_name": "{n}"}}') for i, n in enumerate(names)]
    rows.append((40, day[40], "user", "update", 2, 1, "admin", '{"first_name": "Bo"}'))
    for block in (1, 7, 1000):
        out, _ = patch_users(users, spark.createDataFrame(rows, schema_of("entity_changes")), block=block)
        assert {r.id: (r.first_name, r.updated_at) for r in out.collect()} == {1: ("Zoe", day[18]), 2: ("Bo", day[0])}


def test_users_return_and_addresses_are_freed_in_order(spark):
    from bazaar.operators.changes import apply_user_feed
    from bazaar.sources.tables import schema_of
    # made-up users and changes
    users = spark.createDataFrame([(1, "a@x.org", True), (2, "b@x.org", True)], "id long, email string, is_active boolean")
    users = users.select(*[F.col(f.name) if f.name in users.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in schema_of("users").fields if "password" not in f.name and "token" not in f.name])
    new = '{"email": "b@x.org", "first_name": "C", "last_name": "D"}'
    feed = spark.createDataFrame([
        (1, "deactivate", 1, "admin", None), (2, "update", 1, "admin", '{"is_active": true}'), (3, "create", None, None, new),
        (4, "delete", 2, "admin", None), (5, "create", None, None, new), (6, "create", None, None, new)],
        "change_id long, action string, target_id long, actor_role string, body string").selectExpr(
        "*", "timestamp'2026-01-01' AS changed_at", "'user' AS entity")
    orders = spark.createDataFrame([], schema_of("shop_orders"))
    items = spark.createDataFrame([], schema_of("order_items"))
    decisions, out, _, _ = apply_user_feed(users, orders, items, feed, 2)
    assert {r.change_id: r.reason for r in decisions.collect()} == {
        1: None, 2: None, 3: "email_taken", 4: None, 5: None, 6: "email_taken"}
    assert sorted((r.id, r.email, r.is_active) for r in out.collect()) == [(1, "a@x.org", True), (3, "b@x.org", True)]


def test_slug_conflicts(spark, tables):
    got = {r.change_id: (r.slug, r.conflict_id) for r in P.slug_conflicts(spark, tables).collect()}
    held = M.rows(tables, "SELECT id, slug FROM categories WHERE slug IS NOT NULL")
    want = {}
    for ch in M.changes(tables, "category", ["create", "update"]):
        b = M.parse(ch["body"])
        if not isinstance(b, dict):
            continue
        slug = b.get("slug") if isinstance(b.get("slug"), str) and b["slug"] else (
            M.slugify(b["name"]) if isinstance(b.get("name"), str) else "")
        if slug:
            hits = [c["id"] for c in held if M.fold(c["slug"]) == M.fold(slug)
                    and (ch["action"] == "create" or c["id"] != ch["target_id"])]
            want[ch["change_id"]] = (slug, min(hits, default=None))
    assert got == want
