"""Batch change jobs against one-request-at-a-time models."""

import pytest

from bazaar.plans import changes as P
from bazaar.plans import requests as R
from tests import models as M


def collect(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_validate_products(spark, tables):
    got = collect(R.validate_products(spark, tables), "change_id")
    for ch in M.changes(tables, "product", ["create"]):
        exp = M.product_errors(ch["body"])
        assert got[ch["change_id"]]["errors"] == exp, ch
        assert got[ch["change_id"]]["valid"] == (exp == [])


def test_validate_users(spark, tables):
    got = collect(R.validate_users(spark, tables), "change_id")
    for ch in M.changes(tables, "user", ["create"]):
        assert got[ch["change_id"]]["errors"] == M.user_errors(ch["body"]), ch


def test_validate_categories(spark, tables):
    got = collect(R.validate_categories(spark, tables), "change_id")
    for ch in M.changes(tables, "category", ["create"]):
        assert got[ch["change_id"]]["errors"] == M.category_errors(ch["body"]), ch


def test_create_products(spark, tables):
    got = collect(P.create_products(spark, tables), "change_id")
    held = {M.fold(r["sku"]) for r in M.rows(tables, "SELECT sku FROM products WHERE sku IS NOT NULL")}
    for ch in M.changes(tables, "product", ["create"]):
        body = M.parse(ch["body"])
        sku = None
        if isinstance(body, dict):
            s = body.get("sku")
            sku = s if isinstance(s, str) and s.strip() != "" else M.gen_sku(ch)
        if M.product_errors(ch["body"]):
            exp = (False, "invalid")
        elif M.fold(sku) in held:
            exp = (False, "sku_taken")
        else:
            held.add(M.fold(sku))
            exp = (True, None)
        g = got[ch["change_id"]]
        assert (g["accepted"], g["reason"], g["sku"]) == (*exp, sku), ch


def test_create_users(spark, tables):
    got = collect(P.create_users(spark, tables), "change_id")
    held = {M.fold(r["email"]) for r in M.rows(tables, "SELECT email FROM users")}
    for ch in M.changes(tables, "user", ["create"]):
        if M.user_errors(ch["body"]):
            exp = (False, "invalid")
        else:
            e = M.fold(M.parse(ch["body"])["email"])
            if e in held:
                exp = (False, "email_taken")
            else:
                held.add(e)
                exp = (True, None)
        g = got[ch["change_id"]]
        assert (g["accepted"], g["reason"]) == exp, ch


def test_create_categories(spark, tables):
    got = collect(P.create_categories(spark, tables), "change_id")
    cats = M.rows(tables, "SELECT id, slug FROM categories")
    ids = {c["id"] for c in cats}
    held = {c["slug"].lower() for c in cats if c["slug"] is not None}
    for ch in M.changes(tables, "category", ["create"]):
        body = M.parse(ch["body"])
        slug = None
        if isinstance(body, dict):
            s = body.get("slug")
            slug = s if isinstance(s, str) and s != "" else (
                M.slugify(body["name"]) if isinstance(body.get("name"), str) else None)
        if M.category_errors(ch["body"]):
            exp = (False, "invalid")
        elif slug.lower() in held:
            exp = (False, "slug_taken")
        elif body.get("parent_id") is not None and int(M.num(body["parent_id"])) not in ids:
            exp = (False, "parent_missing")
        else:
            held.add(slug.lower())
            exp = (True, None)
        g = got[ch["change_id"]]
        assert (g["accepted"], g["reason"], g["slug"]) == (*exp, slug), ch


def test_patch_products(spark, tables):
    got = collect(P.patch_products(spark, tables), "id")
    prods = {r["id"]: r for r in M.rows(tables, "SELECT * FROM products")}
    state = {}
    for pid, r in prods.items():
        tags = M.parse(r["tags"])
        tags = [t for t in tags if isinstance(t, str)] if isinstance(tags, list) else []
        state[pid] = {"name": r["name"], "price": r["price"], "tags": tags, "description": r["description"],
                      "sku": r["sku"], "stock_quantity": r["stock_quantity"], "is_active": r["is_active"],
                      "updated_at": r["updated_at"]}
    for ch in M.changes(tables, "product", ["update", "deactivate"]):
        p = state.get(ch["target_id"])
        if p is None or p["is_active"] is not True:
            continue
        if ch["action"] == "deactivate":
            p["is_active"] = False
        else:
            if M.product_errors(ch["body"], required=False, at_least_one=True):
                continue
            sku = M.parse(ch["body"]).get("sku")
            if sku is not None and any(o["sku"] is not None and M.fold(o["sku"]) == M.fold(sku) for i, o in state.items() if i != ch["target_id"]):
                continue
            for k, v in M.parse(ch["body"]).items():
                if k == "price":
                    v = M.cents(v)
                elif k == "stock_quantity":
                    v = int(M.num(v))
                elif k == "is_active":
                    v = M.to_bool(v)
                p[k] = v
        p["updated_at"] = ch["changed_at"]
    for pid, exp in state.items():
        g = got[pid]
        for k, v in exp.items():
            gv = g[k]
            if k == "updated_at" and v is not None:
                v = v.replace(tzinfo=None)
            assert gv == v, (pid, k, gv, v)


def test_patch_users(spark, tables):
    got = collect(P.patch_users(spark, tables), "id")
    users = {r["id"]: r for r in M.rows(tables, "SELECT id, first_name, last_name, phone, is_active, updated_at FROM users")}
    for ch in M.changes(tables, "user", ["update"]):
        u = users.get(ch["target_id"])
        body = M.parse(ch["body"])
        if u is None or not isinstance(body, dict):
            continue
        if ch["actor_role"] != "admin":
            body.pop("is_active", None)
        if not body or any(k not in ("first_name", "last_name", "phone", "is_active") or
                           not M.user_field_ok(k, v) for k, v in body.items()):
            continue
        altered = False
        for k, v in body.items():
            v = M.to_bool(v) if k == "is_active" else v
            if u[k] != v:
                altered = True
            u[k] = v
        if altered:
            u["updated_at"] = ch["changed_at"]
    for uid, exp in users.items():
        g = got[uid]
        for k, v in exp.items():
            if k == "updated_at" and v is not None:
                v = v.replace(tzinfo=None)
            assert g[k] == v, (uid, k, g[k], v)


def test_patch_categories(spark, tables):
    got = collect(P.patch_categories(spark, tables), "id")
    cats = {r["id"]: r for r in M.rows(tables, "SELECT id, name, slug, parent_id, sort_order, is_active, image_url FROM categories")}
    for ch in M.changes(tables, "category", ["update"]):
        c = cats.get(ch["target_id"])
        if c is None or M.category_errors(ch["body"], required=False, at_least_one=True):
            continue
        body = M.parse(ch["body"])
        parent = body.get("parent_id", M.ABSENT)
        if parent is not M.ABSENT and parent is not None:
            parent = int(M.num(parent))
            if parent == ch["target_id"] or parent not in cats:
                continue
        slug = body.get("slug", M.ABSENT)
        if isinstance(body.get("name"), str) and (slug is M.ABSENT or slug == ""):
            slug = M.slugify(body["name"])
        if slug is not M.ABSENT and any(o["slug"] is not None and o["slug"].lower() == slug.lower()
                                        for oid, o in cats.items() if oid != ch["target_id"]):
            continue
        for k, v in body.items():
            if k in c and k != "slug":
                c[k] = (int(M.num(v)) if k in ("parent_id", "sort_order") and v is not None else
                        M.to_bool(v) if k == "is_active" else v)
        if parent is not M.ABSENT:
            c["parent_id"] = parent
        if slug is not M.ABSENT:
            c["slug"] = slug
    for cid, exp in cats.items():
        assert got[cid] == exp, (cid, got[cid], exp)


def test_deletes(spark, tables):
    prods = {r["id"]: r for r in M.rows(tables, "SELECT id, is_active FROM products")}
    ordered = {r["product_id"] for r in M.rows(tables, "SELECT DISTINCT product_id FROM order_items")}
    got = collect(P.deactivate_products(spark, tables), "change_id")
    active = {k: v["is_active"] is True for k, v in prods.items()}
    for ch in M.changes(tables, "product", ["deactivate"]):
        ok = active.get(ch["target_id"], False)
        if ok:
            active[ch["target_id"]] = False
        assert (got[ch["change_id"]]["accepted"], got[ch["change_id"]]["reason"]) == \
            (ok, None if ok else "not_found")
    got = collect(P.purge_products(spark, tables), "change_id")
    alive = set(prods)
    for ch in M.changes(tables, "product", ["delete"]):
        t = ch["target_id"]
        exp = "not_found" if t not in alive else "ordered" if t in ordered else None
        if exp is None:
            alive.discard(t)
        assert got[ch["change_id"]]["reason"] == exp
    cats = M.rows(tables, "SELECT id, parent_id FROM categories")
    ids = {c["id"] for c in cats}
    parents = {c["parent_id"] for c in cats}
    used = {r["category_id"] for r in M.rows(tables, "SELECT category_id FROM products")}
    got = collect(P.delete_categories(spark, tables), "change_id")
    gone = set()
    for ch in M.changes(tables, "category", ["delete"]):
        t = ch["target_id"]
        exp = ("not_found" if t not in ids or t in gone else "has_children" if t in parents
               else "has_products" if t in used else None)
        if exp is None:
            gone.add(t)
        assert got[ch["change_id"]]["reason"] == exp, ch


def test_purge_users_leaves_no_orphans(spark, tables):
    got = collect(P.purge_users(spark, tables), "change_id")
    users = {r["id"] for r in M.rows(tables, "SELECT id FROM users")}
    orders = M.rows(tables, "SELECT id, user_id FROM shop_orders")
    lines = M.rows(tables, "SELECT order_id FROM order_items")
    for ch in M.changes(tables, "user", ["delete"]):
        t = ch["target_id"]
        g = got[ch["change_id"]]
        if t in users:
            users.discard(t)
            mine = {o["id"] for o in orders if o["user_id"] == t}
            exp = (True, None, len(mine), sum(1 for x in lines if x["order_id"] in mine))
        else:
            exp = (False, "not_found", 0, 0)
        assert (g["accepted"], g["reason"], g["orders_removed"], g["items_removed"]) == exp


def test_load_catalog_counts(spark, tables):
    row = P.load_catalog(spark, tables).first()
    held = {M.fold(r["sku"]) for r in M.rows(tables, "SELECT sku FROM products WHERE is_active AND sku IS NOT NULL")}
    counts = {"created": 0, "skipped": 0, "failed": 0}
    for ch in M.changes(tables, "product", ["create"]):
        b = M.parse(ch["body"])
        if not isinstance(b, dict) or not M.text_ok(b.get("name"), 1, 255) or not (
                M.is_number(b.get("price")) and M.num(b["price"]) >= 0):
            counts["failed"] += 1
            continue
        s = b.get("sku")
        if isinstance(s, str) and s.strip() != "":
            if M.fold(s) in held:
                counts["skipped"] += 1
                continue
            held.add(M.fold(s))
        counts["created"] += 1
    assert row.asDict() == {**counts, "total": sum(counts.values())}


def test_assign_categories(spark, tables):
    got = collect(P.assign_categories(spark, tables), "id")
    latest = {}
    for a in M.rows(tables, "SELECT sku, category_id FROM category_assignments ORDER BY seq"):
        latest[M.fold(a["sku"])] = a["category_id"]
    for p in M.rows(tables, "SELECT id, sku, category_id FROM products"):
        new = latest.get(M.fold(p["sku"]), p["category_id"]) if p["sku"] is not None else p["category_id"]
        assert (got[p["id"]]["category_id"], got[p["id"]]["changed"]) == (new, new != p["category_id"])


def test_price_orders(spark, tables):
    got = collect(R.price_orders(spark, tables), "request_id")
    seen = set()
    for r in M.rows(tables, "SELECT request_id, body FROM order_requests"):
        b = M.parse(r["body"])
        if not isinstance(b, dict):
            continue
        items = b.get("items")
        if not isinstance(items, list) or not items or not all(
                isinstance(i, dict) and M.is_number(i.get("price")) and M.is_number(i.get("quantity"))
                for i in items):
            continue
        seen.add(r["request_id"])
        sub = sum((M.cents(i["price"]) * M.cents(i["quantity"]) for i in items), M.Decimal("0")).quantize(M.Decimal("0.01"))
        tax = (sub * M.Decimal("0.075")).quantize(M.Decimal("0.01"), rounding=M.ROUND_HALF_UP)
        ship = M.cents(b["shipping_amount"]) if M.is_number(b.get("shipping_amount")) else M.Decimal("0.00")
        disc = M.cents(b["discount_amount"]) if M.is_number(b.get("discount_amount")) else M.Decimal("0.00")
        g = got[r["request_id"]]
        assert (g["subtotal"], g["tax_amount"], g["total_amount"]) == (sub, tax, sub + tax + ship - disc), r
    assert seen == set(got)


def test_slug_hand_over_within_one_batch(spark):
    import datetime as dt
    from bazaar.operators.changes import patch_categories
    from bazaar.sources.tables import schema_of
    t = dt.datetime(2026, 5, 2)
    cats = spark.createDataFrame(
        [(1, "Alpha", None, "x", None, True, 0, None, None, None, t, t),
         (2, "Beta", None, "y", None, True, 0, None, None, None, t, t),
         (3, "Gamma", None, "z", None, True, 0, None, None, None, t, t)], schema_of("categories"))
    changes = spark.createDataFrame([
        # 3 asks for 'y' while 2 still holds it: refused
        (10, t, "category", "update", 3, 1, "admin", '{"slug": "y"}'),
        # 2 moves to 'w', freeing 'y'
        (11, t, "category", "update", 2, 1, "admin", '{"slug": "w"}'),
        # 1 takes 'y' after it was freed: accepted, freeing 'x'
        (12, t, "category", "update", 1, 1, "admin", '{"slug": "y"}'),
        # 3 takes 'x' after 1 left it: accepted
        (13, t, "category", "update", 3, 1, "admin", '{"slug": "x"}'),
        # 2 wants 'y' back, but 1 holds it now: refused
        (14, t, "category", "update", 2, 1, "admin", '{"slug": "y"}'),
        # a name without a slug regenerates it
        (15, t, "category", "update", 2, 1, "admin", '{"name": "New Beta!"}'),
    ], schema_of("entity_changes"))
    new, decided = patch_categories(cats, changes)
    reasons = {r.change_id: r.reason for r in decided.collect()}
    assert reasons == {10: "slug_taken", 11: None, 12: None, 13: None, 14: "slug_taken", 15: None}
    assert {r.id: r.slug for r in new.collect()} == {1: "y", 2: "new-beta", 3: "x"}


def test_long_chain_of_slug_hand_overs(spark):
    """Category k takes the slug that category k + 1 has just left, a thousand times over; a refused change holds up those after it."""
    import datetime as dt

    from bazaar.operators.changes import patch_categories
    from bazaar.sources.tables import schema_of
    t, n = dt.datetime(2026, 5, 2), 1000
    cats = spark.createDataFrame([(i, f"C{i}", None, f"s{i}", None, True, 0, None, None, None, t, t) for i in range(1, n + 1)], schema_of("categories"))
    free = [(n - i, t, "category", "update", i, 1, "admin", f'{{"slug": "{"free" if i == n else f"S{i + 1}".lower()}"}}') for i in range(n, 0, -1)]
    new, decided = patch_categories(cats, spark.createDataFrame(free, schema_of("entity_changes")))
    assert decided.where("accepted").count() == n
    assert {r.id: r.slug for r in new.collect()} == {i: f"s{i + 1}" if i < n else "free" for i in range(1, n + 1)}
    held = [(c[0], *c[1:7], '{"slug": "s1"}') if c[4] == n // 2 else c for c in free]  # s1 is taken until the end
    _, decided = patch_categories(cats, spark.createDataFrame(held, schema_of("entity_changes")))
    assert {r.target_id for r in decided.where("not accepted").collect()} == set(range(1, n // 2 + 1))
