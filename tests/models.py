"""Plain-Python models of the shop's request rules, one request at a time.

They read the same Parquet tables with DuckDB and apply the rules the way
the shop's service does, so the Spark jobs can be compared with them."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import duckdb

NUMERIC = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
PHONE = re.compile(r"^\+?[1-9][0-9]{0,15}$")
SLUG = re.compile(r"^[a-z0-9]+(?:-[a-z0-9]+)*$")
EMAIL = re.compile(r"^[^@\s]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}$")
URI = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:\S+$")
ABSENT = object()


def rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("categories", "products", "users", "shop_orders", "order_items", "order_requests",
              "order_events", "entity_changes", "auth_attempts", "access_log", "category_assignments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def fold(s):
    """Compare ignoring case, accents and trailing spaces."""
    if s is None:
        return None
    s = unicodedata.normalize("NFKD", s.rstrip(" "))
    return "".join(c for c in s if not unicodedata.combining(c)).casefold()


def parse(body):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return ABSENT
    return v


def is_number(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return not (isinstance(v, float) and (math.isnan(v) or math.isinf(v)))
    return isinstance(v, str) and bool(NUMERIC.match(v))


def num(v):
    return float(v.strip()) if isinstance(v, str) else float(v)


def is_int(v):
    return is_number(v) and num(v) == math.floor(num(v))


def is_bool(v):
    return isinstance(v, bool) or (isinstance(v, str) and v.strip().lower() in ("true", "false"))


def to_bool(v):
    return v if isinstance(v, bool) else v.strip().lower() == "true"


def text_ok(v, lo=0, hi=None, pattern=None, empty_ok=False):
    if not isinstance(v, str) or len(v) < lo or (hi is not None and len(v) > hi):
        return False
    if pattern is not None and not (empty_ok and v == "") and not pattern.match(v):
        return False
    return True


def product_field_ok(k, v):
    if v is None:
        return False
    return {
        "name": lambda: text_ok(v, 1, 255),
        "price": lambda: is_number(v) and num(v) >= 0,
        "tags": lambda: isinstance(v, list) and len(v) <= 10 and all(text_ok(t, 1, 50) for t in v),
        "description": lambda: text_ok(v, 0, 1000),
        "sku": lambda: text_ok(v, 0, 100),
        "stock_quantity": lambda: is_int(v) and num(v) >= 0,
        "is_active": lambda: is_bool(v),
    }.get(k, lambda: False)()


def product_errors(body, required=True, at_least_one=False):
    v = parse(body)
    if not isinstance(v, dict):
        return ["body"]
    if at_least_one and not v:
        return ["empty"]
    errs = {k for k, x in v.items() if not product_field_ok(k, x)}
    if required:
        errs |= {k for k in ("name", "price") if k not in v}
    return sorted(errs)


def user_field_ok(k, v):
    if k == "phone":
        return v is None or text_ok(v, pattern=PHONE, empty_ok=True)
    if v is None:
        return False
    return {
        "email": lambda: text_ok(v, 1, 255, EMAIL),
        "first_name": lambda: text_ok(v, 1, 100),
        "last_name": lambda: text_ok(v, 1, 100),
        "role": lambda: v in ("customer", "admin", "manager"),
        "is_active": lambda: is_bool(v),
    }.get(k, lambda: False)()


def user_errors(body):
    v = parse(body)
    if not isinstance(v, dict):
        return ["body"]
    errs = {k for k, x in v.items() if k == "is_active" or not user_field_ok(k, x)}
    errs |= {k for k in ("email", "first_name", "last_name") if k not in v}
    return sorted(errs)


def category_field_ok(k, v):
    if k == "parent_id" and v is None:
        return True
    if v is None:
        return False
    return {
        "name": lambda: text_ok(v, 1, 255),
        "description": lambda: text_ok(v, 0, 1000),
        "slug": lambda: text_ok(v, 0, 255, SLUG, True),
        "parent_id": lambda: is_int(v) and num(v) >= 1,
        "sort_order": lambda: is_int(v) and num(v) >= 0,
        "image_url": lambda: text_ok(v, pattern=URI, empty_ok=True),
        "meta_title": lambda: text_ok(v, 0, 255),
        "meta_description": lambda: text_ok(v, 0, 500),
        "is_active": lambda: is_bool(v),
    }.get(k, lambda: False)()


def category_errors(body, required=True, at_least_one=False):
    v = parse(body)
    if not isinstance(v, dict):
        return ["body"]
    if at_least_one and not v:
        return ["empty"]
    errs = {k for k, x in v.items() if not category_field_ok(k, x)}
    if required and "name" not in v:
        errs.add("name")
    return sorted(errs)


def slugify(name):
    s = name.lower()
    s = re.sub(r"[^a-z0-9\s-]", "", s)
    s = re.sub(r"\s+", "-", s)
    return re.sub(r"-+", "-", s)


def millis(ts):
    """Epoch milliseconds, truncated."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)


def gen_sku(ch):
    return f"PRD-{millis(ch['changed_at'])}-{ch['change_id']:03d}"


def cents(v):
    return Decimal(str(v).strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def changes(d, entity, actions):
    acts = ", ".join(f"'{a}'" for a in actions)
    return rows(d, f"SELECT * FROM entity_changes WHERE entity = '{entity}' AND action IN ({acts}) "
                   "ORDER BY change_id")
