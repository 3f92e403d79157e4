"""Order requests, feeds and keyed lookups against plain-Python models."""

import json
import os

import pytest

from bazaar.plans import changes as C
from bazaar.plans import requests as R
from bazaar.plans import search as S
from tests import models as M


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_assign_order_numbers(spark, tables):
    got = {r.request_id: r.order_number for r in R.assign_order_numbers(spark, tables).collect()}
    for r in M.rows(tables, "SELECT request_id, received_at FROM order_requests"):
        assert got[r["request_id"]] == f"ORD-{M.millis(r['received_at'])}-{r['request_id']:03d}"
    assert len(set(got.values())) == len(got)


def test_assign_skus_and_slugs(spark, tables):
    skus = {r.change_id: (r.sku, r.generated) for r in C.assign_skus(spark, tables).collect()}
    for ch in M.changes(tables, "product", ["create"]):
        b = M.parse(ch["body"])
        if not isinstance(b, dict):
            assert ch["change_id"] not in skus
            continue
        s = b.get("sku")
        gen = not (isinstance(s, str) and s.strip() != "")
        assert skus[ch["change_id"]] == ((M.gen_sku(ch) if gen else s), gen)
    slugs = {r.change_id: r.slug for r in C.assign_slugs(spark, tables).collect()}
    for ch in M.changes(tables, "category", ["create", "update"]):
        b = M.parse(ch["body"])
        if isinstance(b, dict) and isinstance(b.get("name"), str) and b.get("slug") in (None, "") \
                and ("slug" not in b or b["slug"] == ""):
            assert slugs[ch["change_id"]] == M.slugify(b["name"])
        else:
            assert ch["change_id"] not in slugs


def test_slug_examples(spark):
    from bazaar.functions.text import slugify
    df = spark.createDataFrame([("Home & Garden",), (" Sale! ",), ("Café Décor",), ("!!!",)], "n string")
    assert [r[0] for r in df.select(slugify("n")).collect()] == ["home-garden", "-sale-", "caf-dcor", ""]


def test_pricing_examples(spark):
    from bazaar.operators.orders import price_orders
    # made-up request bodies
    df = spark.createDataFrame([
        (1, '{"items": [{"product_id": 1, "quantity": 1, "price": 3}]}'),
        (2, '{"items": [{"product_id": 1, "quantity": "2", "price": "5.00"}], "discount_amount": 20}'),
        (3, '{"items": [{"product_id": 1, "quantity": 1, "price": 1.005}]}'),
        (4, '{"items": []}'), (5, '{"items": [{"quantity": 1}]}'), (6, 'nope')], "request_id long, body string")
    got = {r.request_id: (str(r.subtotal), str(r.tax_amount), str(r.total_amount)) for r in price_orders(df).collect()}
    assert got == {1: ("3.00", "0.23", "3.23"), 2: ("10.00", "0.75", "-9.25"), 3: ("1.01", "0.08", "1.09")}


def test_place_orders(spark, tables):
    got = {r.request_id: r.asDict() for r in R.place_orders(spark, tables).collect()}
    users = {r["id"] for r in M.rows(tables, "SELECT id FROM users")}
    products = {r["id"] for r in M.rows(tables, "SELECT id FROM products")}
    def address_bad(a):
        sizes = {"first_name": 100, "last_name": 100, "address_line_1": 255, "city": 100, "state": 100, "postal_code": 20}
        return (not isinstance(a, dict) or set(a) - {*sizes, "address_line_2", "country", "phone"}
                or not all(M.text_ok(a.get(k), 1, n) for k, n in sizes.items())
                or not M.text_ok(a.get("address_line_2", ""), 0, 255) or not M.text_ok(a.get("country", "x"), 1, 100)
                or a.get("phone", "") is None or not M.user_field_ok("phone", a.get("phone", "")))

    allowed = {"user_id", "items", "shipping_address", "billing_address", "payment_method", "notes",
               "discount_amount", "shipping_amount"}
    for r in M.rows(tables, "SELECT * FROM order_requests"):
        b = M.parse(r["body"])
        g = got[r["request_id"]]
        if not isinstance(b, dict):
            assert g["reason"] == "malformed"
            continue
        staff = r["actor_role"] not in (None, "customer")
        uid = b.get("user_id") if staff else r["actor_id"]
        items = b.get("items")

        def amount_bad(k):
            return k in b and not (M.is_number(b[k]) and M.num(b[k]) >= 0)
        invalid = (bool(set(b) - allowed) or not (uid is not None and M.is_int(uid) and M.num(uid) >= 1)
                   or b.get("user_id", 1) is None or not isinstance(items, list) or not items
                   or not all(isinstance(i, dict) and set(i) == {"product_id", "quantity", "price"}
                              and M.is_int(i["product_id"]) and M.num(i["product_id"]) >= 1
                              and M.is_int(i["quantity"]) and M.num(i["quantity"]) >= 1
                              and M.is_number(i["price"]) and M.num(i["price"]) >= 0 for i in items)
                   or b.get("payment_method") not in ("card", "bank_transfer", "cash_on_delivery", "wallet")
                   or address_bad(b.get("shipping_address"))
                   or (b.get("billing_address") is not None and address_bad(b["billing_address"]))
                   or not M.text_ok(b.get("notes", ""), 0, 1000)
                   or amount_bad("discount_amount") or amount_bad("shipping_amount"))
        if invalid:
            exp = "invalid"
        elif int(M.num(uid)) not in users:
            exp = "unknown_user"
        elif any(int(M.num(i["product_id"])) not in products for i in items):
            exp = "unknown_product"
        else:
            exp = None
        assert g["reason"] == exp, (r, g)
        assert g["accepted"] == (exp is None)
        if exp is None:
            sub = sum((M.cents(i["price"]) * int(M.num(i["quantity"])) for i in items), M.Decimal("0.00"))
            assert g["subtotal"] == sub and g["item_count"] == len(items)
        else:
            assert g["subtotal"] is None and g["item_count"] is None


def test_snapshot_items(spark, tables):
    got = {(r.request_id, r.line): r for r in R.snapshot_items(spark, tables).collect()}
    products = {r["id"]: r for r in M.rows(tables, "SELECT id, name, sku FROM products")}
    n = 0
    for r in M.rows(tables, "SELECT request_id, body FROM order_requests"):
        b = M.parse(r["body"])
        if not isinstance(b, dict) or not isinstance(b.get("items"), list):
            continue
        for line, it in enumerate(b["items"]):
            n += 1
            g = got[(r["request_id"], line)]
            pid = it.get("product_id") if isinstance(it, dict) else None
            pid = int(M.num(pid)) if pid is not None and M.is_int(pid) else None
            assert g.product_id == pid
            p = products.get(pid)
            assert g.product_found == (p is not None)
            assert g.product_name == (p["name"] if p else None)
    assert n == len(got)


def test_validate_order_events(spark, tables):
    got = {r.event_id: r.errors for r in R.validate_order_events(spark, tables).collect()}
    for e in M.rows(tables, "SELECT DISTINCT ON (event_id) * FROM order_events ORDER BY event_id"):
        errs = set()
        if e["kind"] == "status" and e["status"] not in ("pending", "confirmed", "processing", "shipped",
                                                          "delivered", "cancelled", "refunded"):
            errs.add("status")
        if e["kind"] == "payment":
            if e["payment_status"] not in ("pending", "paid", "failed", "refunded", "partially_refunded"):
                errs.add("payment_status")
            if e["payment_reference"] is not None and len(e["payment_reference"]) > 255:
                errs.add("payment_reference")
        if e["notes"] is not None and len(e["notes"]) > 1000:
            errs.add("notes")
        assert got[e["event_id"]] == sorted(errs)


def test_validate_patches(spark, tables):
    got = {r.change_id: r.errors for r in R.validate_patches(spark, tables).collect()}
    for ch in M.rows(tables, "SELECT * FROM entity_changes WHERE action = 'update'"):
        if ch["entity"] == "product":
            exp = M.product_errors(ch["body"], required=False, at_least_one=True)
        elif ch["entity"] == "category":
            exp = M.category_errors(ch["body"], required=False, at_least_one=True)
        else:
            v = M.parse(ch["body"])
            if not isinstance(v, dict):
                exp = ["body"]
            elif not v:
                exp = ["empty"]
            else:
                exp = sorted(k for k, x in v.items()
                             if k not in ("first_name", "last_name", "phone", "is_active") or not M.user_field_ok(k, x))
        assert got[ch["change_id"]] == exp, ch


def test_conflicts(spark, tables):
    got = {r.change_id: (r.conflict, r.conflict_id) for r in C.sku_conflicts(spark, tables).collect()}
    prods = M.rows(tables, "SELECT id, sku FROM products WHERE is_active AND sku IS NOT NULL")
    for ch in M.rows(tables, "SELECT * FROM entity_changes WHERE entity = 'product' AND action IN ('create', 'update')"):
        b = M.parse(ch["body"])
        if not isinstance(b, dict) or not isinstance(b.get("sku"), str) or b["sku"] == "":
            assert ch["change_id"] not in got
            continue
        hits = [p["id"] for p in prods if M.fold(p["sku"]) == M.fold(b["sku"])
                and (ch["action"] == "create" or p["id"] != ch["target_id"])]
        assert got[ch["change_id"]] == (bool(hits), min(hits) if hits else None)


def test_insert_missing_users_is_idempotent(spark, tables):
    first = {r.change_id: r.inserted for r in C.insert_missing_users(spark, tables).collect()}
    emails = {M.fold(r["email"]) for r in M.rows(tables, "SELECT email FROM users")}
    for ch in M.changes(tables, "user", ["create"]):
        b = M.parse(ch["body"])
        if not isinstance(b, dict) or not isinstance(b.get("email"), str) or b["email"] == "":
            continue
        e = M.fold(b["email"])
        assert first[ch["change_id"]] == (e not in emails)
        emails.add(e)


def test_lookup_and_listing_helpers(spark, tables):
    rows = S.list_categories(spark, tables).orderBy("position").collect()
    cats = M.rows(tables, "SELECT id, parent_id, is_active, sort_order FROM categories")
    active = sorted((c for c in cats if c["is_active"]),
                    key=lambda c: (c["sort_order"] is not None, c["sort_order"] or 0, c["id"]))
    assert [r.id for r in rows] == [c["id"] for c in active][:100]
    for r in rows:
        kids = sorted((c for c in cats if c["parent_id"] == r.id and c["is_active"]),
                      key=lambda c: (c["sort_order"] is not None, c["sort_order"] or 0, c["id"]))
        assert r.children == [c["id"] for c in kids]
    found = S.search_users(spark, tables).orderBy("position").collect()
    users = M.rows(tables, "SELECT id, first_name, last_name, email FROM users")

    def has(x):
        return x is not None and "ren" in M.fold(x)
    match = [u for u in users if has(u["first_name"]) or has(u["last_name"]) or has(u["email"])
             or has(f"{u['first_name']} {u['last_name']}")]
    assert len(found) == min(50, len(match))
    assert {r.id for r in found} <= {u["id"] for u in match}


def test_orders_too_large_for_their_columns_are_rejected_alone(spark):
    from bazaar.operators.orders import place_orders
    # made-up buyer, address and amounts
    def body(price, quantity=1):
        return json.dumps({"items": [{"product_id": 1, "quantity": quantity, "price": price}], "payment_method": "card",
                           "shipping_address": {"first_name": "A", "last_name": "B", "address_line_1": "1 Road", "city": "C",
                                                "state": "D", "postal_code": "1"}})
    rows = [(1, 7, None, body(2)), (2, 7, None, body(99999999.99)), (3, 7, None, body(1e30)), (4, 7, None, body(5, 10 ** 12)),
            (5, 7, None, body(0, 3 * 10 ** 9))]
    ids = spark.createDataFrame([(7,)], "id long"), spark.createDataFrame([(1,)], "id long")
    got = place_orders(spark.createDataFrame(rows, "request_id long, actor_id long, actor_role string, body string"), *ids)
    assert {r.request_id: (r.reason, r.total_amount) for r in got.collect()} == {
        1: (None, M.Decimal("2.15")), **{k: ("invalid", None) for k in (2, 3, 4, 5)}}


def test_placed_lines_are_numbered_by_order_and_line(spark, tables):
    R.place_orders(spark, tables)
    base = spark.conf.get("spark.checkpoint.dir")
    out = max((os.path.join(base, d) for d in os.listdir(base) if d.startswith("place_orders-")), key=os.path.getmtime)
    before = M.rows(tables, "SELECT max(id) AS last FROM order_items")[0]["last"]
    new = spark.read.parquet(out + "/order_items").where(f"id > {before}").orderBy("id").collect()
    assert [r.id for r in new] == list(range(before + 1, before + 1 + len(new)))
    assert [r.order_id for r in new] == sorted(r.order_id for r in new)
    assert all(r.total_price == r.unit_price * r.quantity for r in new)
