"""Tables that jobs write in place of the old ones."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from bazaar.operators import changes as C
from bazaar.plans import activity, changes, requests
from bazaar.sources import versions
from bazaar.sources.tables import schema_of
from tests import models as M
from tests.test_feeds import latest_output


@pytest.mark.parametrize("job", [changes.create_users, changes.insert_missing_users, changes.patch_users, changes.deactivate_users, changes.purge_users,
                                 changes.apply_user_changes, activity.record_logins, activity.process_auth_attempts], ids=lambda j: j.__name__)
def test_new_users_tables_keep_untouched_rows_whole(spark, odd_dir, job):
    job(spark, odd_dir)
    new = spark.read.parquet(latest_output(spark, job.__name__) + "/users")
    old = spark.read.schema(schema_of("users")).parquet(f"{odd_dir}/users.parquet")
    assert sorted(new.columns) == sorted(old.columns)
    touched = {c["target_id"] for c in M.changes(odd_dir, "user", ["update", "deactivate", "delete"])}
    same = [c for c in old.columns if c != "last_login"]  # logins move that one
    untouched = old.where(~F.col("id").isin(list(touched) or [-1])).select(same)
    assert untouched.count() > 0 and untouched.exceptAll(new.select(same)).count() == 0


def test_readers_see_all_purged_tables_or_none(spark, odd_dir, monkeypatch):
    names = ["users", "shop_orders", "order_items"]

    def seen():
        return {n: t.count() for n, t in versions.read_current(spark, store, names).items()}

    store = odd_dir + "/."  # a store of its own, so that other tests publish nothing for it
    before, write = seen(), changes._write
    monkeypatch.setattr(changes, "_write", lambda df, path: 1 / 0 if path.endswith("order_items") else write(df, path))
    with pytest.raises(ZeroDivisionError):
        changes.purge_users(spark, store)
    assert seen() == before
    monkeypatch.setattr(changes, "_write", write)
    decided = changes.purge_users(spark, store).agg(F.count_if("accepted"), F.sum("orders_removed"), F.sum("items_removed")).first()
    after = seen()
    assert decided[0] > 0 and after["users"] < before["users"]
    assert before["shop_orders"] - after["shop_orders"] == decided[1]
    assert before["order_items"] - after["order_items"] == decided[2]


def test_oversized_values_do_not_stop_an_append(spark):
    products = spark.createDataFrame([], schema_of("products"))
    feed = spark.createDataFrame([(i, dt.datetime(2026, 5, 2), "product", "create", None, 1, "admin", b) for i, b in enumerate(
        ['{"name": "a", "price": 1, "stock_quantity": 3000000000}', '{"name": "b", "price": 1e12}', '{"name": "c", "price": 2, "stock_quantity": 5}'])],
        schema_of("entity_changes"))
    rows = {r.name: (r.id, r.price, r.stock_quantity) for r in C.append_rows(products, feed, 10).collect()}
    assert rows == {"a": (11, 1, None), "b": (12, None, 0), "c": (13, 2, 5)}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_reset_catalog(spark, request, folder):
    d = request.getfixturevalue(folder)
    products = M.rows(d, "SELECT sku, is_active FROM products")
    inactive, active = {M.fold(p["sku"]) for p in products if p["sku"] is not None}, set()
    want = {"deleted": sum(p["is_active"] is True for p in products), "created": 0, "skipped": 0, "failed": 0, "total": 0}
    for ch in M.changes(d, "product", ["create"]):
        body = M.parse(ch["body"])
        sku = body.get("sku") if isinstance(body, dict) else None
        key = M.fold(sku) if isinstance(sku, str) and sku.strip() else None
        outcome = "skipped" if key in active else "failed" if M.product_errors(ch["body"]) or key in inactive else "created"
        if outcome == "created" and key is not None:
            (active if M.to_bool(body.get("is_active", True)) else inactive).add(key)
        want[outcome] += 1
        want["total"] += 1
    assert changes.reset_catalog(spark, d).first().asDict() == want
    new = spark.read.parquet(latest_output(spark, "reset_catalog") + "/products")
    assert new.count() == len(products) + want["created"] and new.select("id").distinct().count() == len({r["id"] for r in M.rows(d, "SELECT id FROM products")}) + want["created"]


def test_encode_for_storage(spark, odd_dir):
    got = {r.id: r for r in requests.encode_for_storage(spark, odd_dir).collect()}
    for o in M.rows(odd_dir, "SELECT * FROM shop_orders"):
        r = got[o["id"]]
        assert (r.status, r.payment_status, r.currency) == (o["status"] or "pending", o["payment_status"] or "pending", o["currency"] or "NGN")
        assert (r.notes, r.payment_method, r.total_amount) == (o["notes"] or "", o["payment_method"] or "", o["total_amount"])
        for c in ("shipping_address", "billing_address"):
            try:
                stored = json.loads(o[c] or "{}")
            except ValueError:
                stored = {}
            assert json.loads(r[c]) == (stored if isinstance(stored, dict) else {})
    out = latest_output(spark, "encode_for_storage")
    assert spark.read.parquet(out + "/users").where("phone is null or role is null").count() == 0
    assert os.path.isdir(out + "/categories")
