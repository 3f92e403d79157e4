"""Access audit, approximate summaries, appends and order-form validation
against plain-Python models."""

import math

import pytest

from bazaar.operators.access import OWNER_RULES, ROUTE_ROLES
from bazaar.plans import changes as C
from bazaar.plans import requests as R
from bazaar.plans import search as S
from tests import models as M


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_audit_access(spark, tables):
    got = {r.request_id: (r.decision, r.http_status) for r in S.audit_access(spark, tables).collect()}
    users = {r["id"]: r for r in M.rows(tables, "SELECT id, role, is_active FROM users")}
    for q in M.rows(tables, "SELECT * FROM access_log"):
        u = users.get(q["user_id"]) if q["user_id"] is not None else None
        role = u["role"] if u else None
        if u is None:
            exp = ("unauthenticated", 401)
        elif u["is_active"] is not True:
            exp = ("deactivated", 401)
        elif q["route"] in ROUTE_ROLES and role not in ROUTE_ROLES[q["route"]]:
            exp = ("forbidden_role", 403)
        elif q["route"] in OWNER_RULES and not (
                (role == "admin" if OWNER_RULES[q["route"]] == "admin" else role in ("manager", "admin"))
                or q["owner_id"] == q["user_id"]):
            exp = ("not_owner", 403)
        else:
            exp = ("allowed", 200)
        assert got[q["request_id"]] == exp, q


def test_route_rules_cover_the_log(tables):
    routes = {r["route"] for r in M.rows(tables, "SELECT DISTINCT route FROM access_log")}
    known = set(ROUTE_ROLES) | {"GET /api/auth/me", "GET /api/users/:id", "PUT /api/users/:id"}
    assert routes <= known


def test_append_products_numbers_after_largest_id(spark, tables):
    got = {r.change_id: r for r in C.append_products(spark, tables).collect()}
    m = M.rows(tables, "SELECT max(id) AS m FROM products")[0]["m"]
    creates = [c for c in M.changes(tables, "product", ["create"]) if isinstance(M.parse(c["body"]), dict)]
    assert set(got) == {c["change_id"] for c in creates}
    for k, c in enumerate(creates, start=1):
        g = got[c["change_id"]]
        name = M.parse(c["body"]).get("name")
        assert g.id == m + k and g.created_at == c["changed_at"].replace(tzinfo=None)
        assert g.name == (name if isinstance(name, str) else (None if name is None else g.name))


def test_email_conflicts(spark, tables):
    got = {r.change_id: (r.conflict, r.conflict_id) for r in C.email_conflicts(spark, tables).collect()}
    users = M.rows(tables, "SELECT id, email FROM users")
    for ch in M.rows(tables, "SELECT * FROM entity_changes WHERE entity = 'user' AND action IN ('create', 'update')"):
        b = M.parse(ch["body"])
        if not isinstance(b, dict) or not isinstance(b.get("email"), str) or b["email"] == "":
            assert ch["change_id"] not in got
            continue
        hits = [u["id"] for u in users if M.fold(u["email"]) == M.fold(b["email"])
                and (ch["action"] == "create" or u["id"] != ch["target_id"])]
        assert got[ch["change_id"]] == (bool(hits), min(hits) if hits else None)


def test_deactivate_users(spark, tables):
    got = {r.change_id: (r.accepted, r.reason) for r in C.deactivate_users(spark, tables).collect()}
    ids = {r["id"] for r in M.rows(tables, "SELECT id FROM users")}
    for ch in M.changes(tables, "user", ["deactivate"]):
        ok = ch["target_id"] in ids
        assert got[ch["change_id"]] == (ok, None if ok else "not_found")


ADDRESS = {"first_name": (1, 100, True), "last_name": (1, 100, True), "address_line_1": (1, 255, True),
           "address_line_2": (0, 255, False), "city": (1, 100, True), "state": (1, 100, True),
           "postal_code": (1, 20, True), "country": (0, 100, False)}


def address_errors(a, prefix):
    errs = set()
    for k, (lo, hi, req) in ADDRESS.items():
        if k not in a:
            if req:
                errs.add(f"{prefix}.{k}")
        elif not M.text_ok(a[k], lo, hi):
            errs.add(f"{prefix}.{k}")
    if "phone" in a and not M.text_ok(a["phone"], pattern=M.PHONE, empty_ok=True):
        errs.add(f"{prefix}.phone")
    if set(a) - set(ADDRESS) - {"phone"}:
        errs.add(prefix)
    return errs


def order_errors(body):
    b = M.parse(body)
    if not isinstance(b, dict):
        return ["body"]
    errs = set(b) - {"user_id", "items", "shipping_address", "billing_address", "payment_method", "notes",
                     "discount_amount", "shipping_amount"}
    u = b.get("user_id")
    if u is None or not (M.is_int(u) and M.num(u) >= 1):
        errs.add("user_id")
    items = b.get("items")
    if not isinstance(items, list) or not items or not all(
            isinstance(i, dict) and not set(i) - {"product_id", "quantity", "price"}
            and M.is_int(i.get("product_id")) and M.num(i["product_id"]) >= 1
            and M.is_int(i.get("quantity")) and M.num(i["quantity"]) >= 1
            and M.is_number(i.get("price")) and M.num(i["price"]) >= 0 for i in items):
        errs.add("items")
    if b.get("payment_method") not in ("card", "bank_transfer", "cash_on_delivery", "wallet"):
        errs.add("payment_method")
    s = b.get("shipping_address", M.ABSENT)
    if not isinstance(s, dict):
        errs.add("shipping_address")
    else:
        errs |= address_errors(s, "shipping_address")
    if "billing_address" in b and b["billing_address"] is not None:
        if not isinstance(b["billing_address"], dict):
            errs.add("billing_address")
        else:
            errs |= address_errors(b["billing_address"], "billing_address")
    if "notes" in b and not M.text_ok(b["notes"], 0, 1000):
        errs.add("notes")
    for k in ("discount_amount", "shipping_amount"):
        if k in b and not (M.is_number(b[k]) and M.num(b[k]) >= 0):
            errs.add(k)
    return sorted(errs)


def test_validate_orders(spark, tables):
    got = {r.request_id: r.errors for r in R.validate_orders(spark, tables).collect()}
    for r in M.rows(tables, "SELECT request_id, body FROM order_requests"):
        assert got[r["request_id"]] == order_errors(r["body"]), r
