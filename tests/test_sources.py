"""Readers, JSON columns, request ingestion and JSON export."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from bazaar.plans import requests as R
from bazaar.sources import jsonio as JS
from bazaar.sources.tables import STORE_TABLES, FEEDS, read_table, schema_of
from tests import models as M


def test_scan_tables_reports_every_table(spark, sf001):
    rows = {r.table_name: (r.rows, r.schema_ok) for r in R.scan_tables(spark, sf001).collect()}
    assert set(rows) == set(STORE_TABLES + FEEDS)
    for name, (n, ok) in rows.items():
        assert ok, name
        assert n == M.rows(sf001, f"SELECT count(*) AS n FROM {name}")[0]["n"]


def test_users_are_read_without_credentials(spark, sf001):
    cols = read_table(spark, sf001, "users").columns
    assert "password" not in cols and "password_reset_token" not in cols


def test_mismatched_schema_is_refused(spark, tmp_path):
    bad = tmp_path / "categories.parquet"
    spark.createDataFrame([(1, "x")], "id string, name string").write.parquet(str(bad))
    with pytest.raises(ValueError):
        read_table(spark, str(tmp_path), "categories", verify=True)


def test_decode_tags(spark):
    # made-up stored tag texts, including broken ones
    df = spark.createDataFrame([(1, '["a", "A", "a", " b "]'), (2, None), (3, ""), (4, "[]"), (5, '["x", 3, null]'),
                                (6, '{"a": 1}'), (7, '["shoes,sport"]'), (8, '["a"')], "id bigint, tags string")
    got = {r.id: r.tags for r in JS.decode_tags(df).collect()}
    assert got == {1: ["a", "A", "a", " b "], 2: [], 3: [], 4: [], 5: ["x"], 6: [], 7: ["shoes,sport"], 8: []}


def test_encode_tags_round_trip(spark, sf001):
    products = read_table(spark, sf001, "products")
    enc = {r.id: r.tags_json for r in JS.encode_tags(products).collect()}
    dec = {r.id: r.tags for r in JS.decode_tags(products).collect()}
    for pid, text in enc.items():
        assert text is not None
        assert json.loads(text) == dec[pid]


def test_decode_addresses(spark):
    full = {k: k.upper() for k in JS.ADDRESS_FIELDS}
    extra = {**full, "zip": "1"}
    missing = {k: v for k, v in full.items() if k != "phone"}
    df = spark.createDataFrame([(1, json.dumps(full), None), (2, json.dumps(extra), "{}"),
                                (3, json.dumps(missing), "oops"), (4, json.dumps({**full, "city": None}), "")],
                               "id bigint, shipping_address string, billing_address string")
    got = {r.id: r for r in JS.decode_addresses(df).collect()}
    assert got[1].shipping_address.city == "CITY" and got[1].shipping_keys_ok
    assert not got[2].shipping_keys_ok and got[2].shipping_address.city == "CITY"
    assert not got[3].shipping_keys_ok and got[3].shipping_address.phone is None
    assert got[4].shipping_address.city is None and got[4].shipping_keys_ok
    for r in got.values():
        assert r.billing_address is not None
        if r.id != 1:
            assert all(v is None for v in r.billing_address.asDict().values())


def test_ingest_order_requests(spark, sf001):
    got = {r.request_id: r for r in R.ingest_order_requests(spark, sf001).collect()}
    for r in M.rows(sf001, "SELECT request_id, body FROM order_requests"):
        b = M.parse(r["body"])
        g = got[r["request_id"]]
        if not isinstance(b, dict):
            assert not g.parsed and g.corrupt_body == r["body"] and g.user_id is None
            continue
        assert g.parsed and g.corrupt_body is None
        items = b.get("items")
        assert g.item_count == (len(items) if isinstance(items, list) else 0)
        uid = b.get("user_id", None)
        assert g.user_id == (int(M.num(uid)) if uid is not None and M.is_int(uid) else None)
        pm = b.get("payment_method")
        assert g.payment_method == (pm if isinstance(pm, str) else None)
        d = b.get("discount_amount")
        assert g.discount_amount == (M.cents(d) if M.is_number(d) else None)
        known = {"user_id", "items", "shipping_address", "billing_address", "payment_method", "notes",
                 "discount_amount", "shipping_amount"}
        assert g.has_unknown_keys == bool(set(b) - known)


def test_export_json_round_trip(spark, sf001):
    lines = R.export_orders_json(spark, sf001)
    orders = {r.id: r for r in read_table(spark, sf001, "shop_orders").collect()}
    got = {r.id: r.line for r in lines.collect()}
    assert set(got) == set(orders)
    schema = schema_of("shop_orders")
    for oid, line in list(got.items())[:500]:
        rec = json.loads(line)
        assert set(rec) == set(schema.fieldNames())
        o = orders[oid]
        assert rec["currency"] == o.currency
        assert Decimal(str(rec["total_amount"])) == o.total_amount
        if o.created_at is not None:
            back = dt.datetime.fromisoformat(rec["created_at"].replace("Z", "+00:00"))
            assert back.replace(tzinfo=None) == o.created_at


def test_evolving_product_layouts(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from bazaar.sources.evolve import read_products_any_layout
    p = read_table(spark, sf001, "products")
    p.where(F.col("id") % 2 == 1).drop("category_id").write.parquet(str(tmp_path / "old"))
    p.where(F.col("id") % 2 == 0).write.parquet(str(tmp_path / "new"))
    from bazaar.sources.tables import schema_matches
    both = read_products_any_layout(spark, [str(tmp_path / "old"), str(tmp_path / "new")])
    assert schema_matches(schema_of("products"), both.schema)
    got = {r.id: (r.category_id, r.name, r.price) for r in both.collect()}
    exp = {r.id: (None if r.id % 2 == 1 else r.category_id, r.name, r.price) for r in p.collect()}
    assert got == exp


def test_json_records_keep_bad_lines_aside(spark, sf001, tmp_path):
    path = tmp_path / "orders.json"
    orders = read_table(spark, sf001, "shop_orders")
    JS.export_json(orders, str(path / "good"))
    # a made-up truncated line and a line of the wrong shape, added for the test
    (path / "bad").mkdir()
    (path / "bad" / "part-bad.json").write_text('{"id": 1, "user_id": \n{"id": "x", "total_amount": "lots"}\n')
    good, bad = JS.read_json_records(spark, str(path / "*"), schema_of("shop_orders"))
    assert good.count() == orders.count()
    assert bad.count() == 2
    back = {r.id: r for r in good.collect()}
    for o in orders.limit(200).collect():
        assert back[o.id] == o


def test_encode_for_storage_round_trip(spark, sf001):
    from bazaar.operators.access import public_products
    products = read_table(spark, sf001, "products")
    from bazaar.sources.tables import schema_matches
    stored = JS.encode_for_storage(public_products(products), "products")
    assert schema_matches(schema_of("products"), stored.schema)
    again = {r.id: r.tags for r in JS.decode_tags(stored).collect()}
    first = {r.id: r.tags for r in JS.decode_tags(products).collect()}
    assert again == first


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_public_products_and_addresses_match_model(spark, request, folder):
    from bazaar.plans import search as S
    d = request.getfixturevalue(folder)
    got = {r.id: r for r in S.public_view_products(spark, d).collect()}
    for p in M.rows(d, "SELECT id, tags, description, sku, stock_quantity FROM products"):
        v = M.parse(p["tags"])
        tags = [t for t in v if isinstance(t, str)] if isinstance(v, list) else []
        g = got[p["id"]]
        assert g.tags == tags
        assert g.description == (p["description"] or "") and g.sku == (p["sku"] or "")
        assert g.stock_quantity == (p["stock_quantity"] if p["stock_quantity"] is not None else 0)
    addr = {r.id: r for r in R.decode_order_addresses(spark, d).collect()}
    for o in M.rows(d, "SELECT id, shipping_address, billing_address FROM shop_orders"):
        for col in ("shipping_address", "billing_address"):
            v = M.parse(o[col])
            v = v if isinstance(v, dict) else {}
            got_addr = getattr(addr[o["id"]], col).asDict()
            for k in JS.ADDRESS_FIELDS:
                x = v.get(k)
                exp = None if x is None else (x if isinstance(x, str) else got_addr[k])
                assert got_addr[k] == exp, (o["id"], col, k)
        ship = M.parse(o["shipping_address"])
        assert addr[o["id"]].shipping_keys_ok == (isinstance(ship, dict) and set(ship) == set(JS.ADDRESS_FIELDS))
