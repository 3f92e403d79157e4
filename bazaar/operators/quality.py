"""Field rules for create and update requests, checked on whole feeds.

Each request body is parsed once into VARIANT.  Every rule is a boolean
Column; a request's ``errors`` is the sorted, distinct list of fields whose
rule fails, so one pass reports every violation rather than the first.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import json as J
from bazaar.functions import text as T
from bazaar.operators.reports import ORDER_STATUSES, PAYMENT_STATUSES, ROLES

LARGEST_PRICE = 99_999_999.99
LARGEST_INT = 2_147_483_647
PAYMENT_METHODS = ("card", "bank_transfer", "cash_on_delivery", "wallet")


@dataclass(frozen=True)
class Rule:
    kind: str                  # text, number, integer, boolean, enum, string_list, address, items
    required: bool = False
    nullable: bool = False     # JSON null is accepted
    min_len: int = 0
    max_len: int | None = None
    pattern: str | None = None
    empty_ok: bool = False     # '' passes the pattern
    minimum: float | None = None
    maximum: float | None = None   # the largest value that the table's column holds
    values: tuple = ()
    max_items: int | None = None


def text(min_len=0, max_len=None, **kw) -> Rule:
    return Rule("text", min_len=min_len, max_len=max_len, **kw)


def number(minimum=None, **kw) -> Rule:
    return Rule("number", minimum=minimum, **kw)


def integer(minimum=None, **kw) -> Rule:
    return Rule("integer", minimum=minimum, **kw)


def boolean(**kw) -> Rule:
    return Rule("boolean", **kw)


def enum(values, **kw) -> Rule:
    return Rule("enum", values=tuple(values), **kw)


def optional(rules: dict) -> dict:
    """The same rules with nothing required (update requests)."""
    return {k: replace(r, required=False) for k, r in rules.items()}


PRODUCT_RULES = {
    "name": text(1, 255, required=True),
    "price": number(0, maximum=LARGEST_PRICE, required=True),
    "tags": Rule("string_list", max_items=10, min_len=1, max_len=50),
    "description": text(0, 1000),
    "sku": text(0, 100),
    "stock_quantity": integer(0, maximum=LARGEST_INT),
    "is_active": boolean(),
}
PRODUCT_PATCH_RULES = optional(PRODUCT_RULES)
USER_RULES = {
    "email": text(1, 255, pattern=T.EMAIL_PATTERN, required=True),
    "first_name": text(1, 100, required=True),
    "last_name": text(1, 100, required=True),
    "phone": text(pattern=T.PHONE_PATTERN, empty_ok=True, nullable=True),
    "role": enum(ROLES),
}
USER_PATCH_RULES = {
    "first_name": text(1, 100),
    "last_name": text(1, 100),
    "phone": text(pattern=T.PHONE_PATTERN, empty_ok=True, nullable=True),
    "is_active": boolean(),
}
CATEGORY_RULES = {
    "name": text(1, 255, required=True),
    "description": text(0, 1000),
    "slug": text(0, 255, pattern=T.SLUG_PATTERN, empty_ok=True),
    "parent_id": integer(1, nullable=True),
    "sort_order": integer(0, maximum=LARGEST_INT),
    "image_url": text(pattern=T.URI_PATTERN, empty_ok=True),
    "meta_title": text(0, 255),
    "meta_description": text(0, 500),
    "is_active": boolean(),
}
ADDRESS_RULES = {
    "first_name": text(1, 100, required=True),
    "last_name": text(1, 100, required=True),
    "address_line_1": text(1, 255, required=True),
    "address_line_2": text(0, 255),
    "city": text(1, 100, required=True),
    "state": text(1, 100, required=True),
    "postal_code": text(1, 20, required=True),
    "country": text(1, 100),
    "phone": text(pattern=T.PHONE_PATTERN, empty_ok=True),
}
ADDRESS_FIELDS = tuple(ADDRESS_RULES)
ITEM_RULES = {
    "product_id": integer(1, required=True),
    "quantity": integer(1, required=True),
    "price": number(0, required=True),
}
ORDER_RULES = {
    "user_id": integer(1, required=True),
    "items": Rule("items", required=True),
    "shipping_address": Rule("address", required=True),
    "billing_address": Rule("address", nullable=True),
    "payment_method": enum(PAYMENT_METHODS, required=True),
    "notes": text(0, 1000),
    "discount_amount": number(0),
    "shipping_amount": number(0),
}


def _text_ok(s: Column, rule: Rule) -> Column:
    ok = F.char_length(s) >= rule.min_len
    if rule.max_len is not None:
        ok = ok & (F.char_length(s) <= rule.max_len)
    if rule.pattern is not None:
        matches = s.rlike(rule.pattern)
        ok = ok & ((s == "") | matches if rule.empty_ok else matches)
    return ok


def _in_range(value: Column, rule: Rule) -> Column:
    low = value >= rule.minimum if rule.minimum is not None else F.lit(True)
    return low & (value <= rule.maximum) if rule.maximum is not None else low


def _value_ok(f: J.Field, rule: Rule) -> Column:
    """True when a present, non-null value satisfies the rule."""
    k = rule.kind
    if k == "text":
        return f.is_string & _text_ok(f.text, rule)
    if k == "number":
        return f.is_number & _in_range(f.number, rule)
    if k == "integer":
        return f.is_integer & _in_range(f.number, rule)
    if k == "boolean":
        return f.is_boolean
    if k == "enum":
        return f.is_string & f.text.isin(*rule.values)
    if k == "string_list":
        elems = f.elements()
        each = F.forall(elems, lambda e: F.coalesce(
            (J.json_type(e) == "STRING") & _text_ok(F.try_variant_get(e, "$", "string"), rule), F.lit(False)))
        return f.is_array & (F.size(elems) <= rule.max_items) & each
    if k == "items":
        elems = J.decoded_elements(f.elements(), ITEM_RULES)
        return f.is_array & F.coalesce((F.size(elems) >= 1) & F.forall(elems, _item_ok), F.lit(False))
    raise ValueError(k)


def _item_ok(d: Column) -> Column:
    """One decoded order line (see ``json.decoded_elements``) meets the line rules."""
    known = F.coalesce(F.size(F.array_except(d["_keys"], F.array(*[F.lit(x) for x in ITEM_RULES]))) == 0,
                       F.lit(False))
    ok = d["_object"] & known
    for key, rule in ITEM_RULES.items():
        ok = ok & ~broken(J.Parts(d[key]), rule)
    return F.coalesce(ok, F.lit(False))


def broken(f: J.Field, rule: Rule) -> Column:
    """True when the field breaks its rule (absent only matters if required)."""
    return (F.when(~f.present, F.lit(rule.required))
            .when(f.is_null, F.lit(not rule.nullable))
            .otherwise(~F.coalesce(_value_ok(f, rule), F.lit(False))))


BODY = "_v"
BODY_KEYS = "_keys"


def parsed(df: DataFrame, body: str = "body") -> DataFrame:
    """Parse each request body once: its VARIANT and its top-level keys
    become columns that every rule then reads."""
    return df.withColumn(BODY, J.parse(body)).withColumn(BODY_KEYS, J.object_keys(F.col(body)))


def unknown_keys(keys: Column, allowed) -> Column:
    return F.coalesce(F.array_except(keys, F.array(*[F.lit(k) for k in allowed])),
                      F.array().cast("array<string>"))


def address_errors(v: Column, key: str, reader=None) -> Column:
    """Failing fields of the body's address ``key`` as '<key>.<field>'
    (read by paths from the root); unknown keys as '<key>'."""
    keys = J.object_keys(F.to_json(F.variant_get(v, J.path_of(key), "variant")))
    read = reader or (lambda k: J.Field(v, k, parent=key))
    flags = [F.when(broken(read(k), r), F.lit(f"{key}.{k}")) for k, r in ADDRESS_RULES.items()]
    extra = F.when(F.size(F.array_except(keys, F.array(*[F.lit(k) for k in ADDRESS_FIELDS]))) > 0,
                   F.lit(key))
    return F.array_compact(F.array(*flags, extra))


def field_errors(rules: dict, *, at_least_one: bool = False, decoded: bool = False) -> Column:
    """Sorted distinct failing fields of a parsed JSON body (see ``parsed``);
    ['body'] when it is not an object, ['empty'] when an update body has no key.

    With ``decoded`` the fields are read from the columns ``decode_fields``
    added, instead of from the body."""
    v, keys = F.col(BODY), F.col(BODY_KEYS)
    flags = []
    for key, rule in rules.items():
        f = _decoded_field(key) if decoded else J.Field(v, key)
        if rule.kind == "address":
            reader = (lambda k, a=key: _decoded_field(k, a)) if decoded else None
            flags.append(F.when(~f.present, F.when(F.lit(rule.required), F.array(F.lit(key))))
                         .when(f.is_null, F.when(F.lit(not rule.nullable), F.array(F.lit(key))))
                         .when(~f.is_object, F.array(F.lit(key)))
                         .otherwise(address_errors(v, key, reader)))
        else:
            flags.append(F.when(broken(f, rule), F.array(F.lit(key))))
    flags.append(unknown_keys(keys, rules))
    errs = F.flatten(F.array(*[F.coalesce(x, F.array().cast("array<string>")) for x in flags]))
    errs = F.array_sort(F.array_distinct(errs))
    if at_least_one:
        errs = F.when(F.size(keys) == 0, F.array(F.lit("empty"))).otherwise(errs)
    return F.when(J.is_object(v), errs).otherwise(F.array(F.lit("body")))


def _names(key: str, parent: str | None = None) -> tuple[str, str]:
    base = key if parent is None else f"{parent}__{key}"
    return f"_t_{base}", f"_s_{base}"


def _decoded_field(key: str, parent: str | None = None) -> J.Parts:
    t, s = _names(key, parent)
    path = J.path_of(key) if parent is None else J.path_of(parent) + J.path_of(key)[1:]
    return J.Parts({"t": F.col(t), "s": F.col(s)}, F.variant_get(F.col(BODY), path, "variant"))


def _decode_cols(rule_sets) -> list[Column]:
    cols, seen = [], set()
    v = F.col(BODY)
    for rules in rule_sets:
        for key, rule in rules.items():
            todo = [(key, None, rule)]
            if rule.kind == "address":
                todo += [(k, key, r) for k, r in ADDRESS_RULES.items()]
            for k, parent, r in todo:
                t, s = _names(k, parent)
                if t in seen:
                    continue
                seen.add(t)
                path = J.path_of(k) if parent is None else J.path_of(parent) + J.path_of(k)[1:]
                val = F.variant_get(v, path, "variant")
                composite = r.kind in ("address", "items", "string_list")
                cols += [(J.kind(val) if composite else J.json_type(val)).alias(t),
                         F.try_variant_get(val, "$", "string").alias(s)]
    return cols


def decode_fields(df: DataFrame, *rule_sets) -> DataFrame:
    """Add, for the fields of ``rule_sets``, the JSON type name and text as
    columns, read once per row; rules checked with ``decoded=True`` then
    read these columns instead of reading the body again in every check."""
    return df.select("*", *_decode_cols(rule_sets))


def drop_decoded(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_t_") or c.startswith("_s_")])


def with_errors(df: DataFrame, rules: dict, out: str = "errors", *, at_least_one: bool = False) -> DataFrame:
    """``df`` (parsed) with the failing fields of each body in column ``out``."""
    d = decode_fields(parsed(df), rules)
    return drop_decoded(d.withColumn(out, field_errors(rules, at_least_one=at_least_one, decoded=True)))


def validate(df: DataFrame, id_col: str, rules: dict, *, at_least_one: bool = False,
             extra: list[str] | None = None) -> DataFrame:
    checked = with_errors(df, rules, at_least_one=at_least_one)
    return checked.select(id_col, *(extra or []), (F.size("errors") == 0).alias("valid"), "errors")


def changes_of(changes: DataFrame, entity: str, actions) -> DataFrame:
    """The changes of one entity and some actions, bodies parsed once."""
    return parsed(changes.where((F.col("entity") == entity) & F.col("action").isin(*actions)))


PATCH_RULES = {"product": optional(PRODUCT_RULES), "category": optional(CATEGORY_RULES),
               "user": USER_PATCH_RULES}


def patch_errors(entity_col: Column) -> Column:
    """Failing fields of update bodies; needs ``decode_fields`` with every
    entity's patch rules."""
    out = F.array(F.lit("body"))
    for entity, rules in PATCH_RULES.items():
        out = F.when(entity_col == entity, field_errors(rules, at_least_one=True, decoded=True)).otherwise(out)
    return out


def validate_patches(changes: DataFrame) -> DataFrame:
    rows = decode_fields(parsed(changes.where(F.col("action") == "update")), *PATCH_RULES.values())
    errs = patch_errors(F.col("entity"))
    return rows.select("change_id", "entity", errs.alias("errors")).select(
        "change_id", "entity", (F.size("errors") == 0).alias("valid"), "errors")


def event_errors() -> Column:
    """Failing fields of an order status or payment event."""
    kind = F.col("kind")
    status_bad = (kind == "status") & ~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))
    pay_bad = (kind == "payment") & ~F.coalesce(F.col("payment_status").isin(*PAYMENT_STATUSES), F.lit(False))
    ref_bad = (kind == "payment") & F.coalesce(F.char_length("payment_reference") > 255, F.lit(False))
    notes_bad = F.coalesce(F.char_length("notes") > 1000, F.lit(False))
    return F.array_sort(F.array_compact(F.array(
        F.when(notes_bad, F.lit("notes")), F.when(pay_bad, F.lit("payment_status")),
        F.when(ref_bad, F.lit("payment_reference")), F.when(status_bad, F.lit("status")))))


def validate_order_events(events: DataFrame) -> DataFrame:
    """One row per distinct event id (redelivered copies are identical)."""
    return (events.dropDuplicates(["event_id"]).select("event_id", event_errors().alias("errors"))
            .select("event_id", (F.size("errors") == 0).alias("valid"), "errors"))
