"""Typed access to JSON request bodies through Spark's VARIANT type.

Bodies arrive as JSON text.  ``try_parse_json`` turns them into VARIANT once
(NULL for unreadable text); ``schema_of_variant`` then tells the real JSON
type of a field, which ``from_json`` cannot (it would read a number into a
string field).  Form rules follow the request validator of the shop: numeric
and boolean strings are accepted as numbers and booleans, JSON null is a
value (not an absent key), and lengths count characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(c) -> Column:
    """VARIANT of JSON text; NULL when the text is null, empty or unreadable.

    The parser stops after the first value.  Only a text that is one whole
    value can stand both in a list and in an object."""
    listed = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v":'), _col(c), F.lit("}")))
    return F.when(held.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))


def json_type(v: Column) -> Column:
    """'OBJECT<..>', 'ARRAY<..>', 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE',
    'BOOLEAN' or 'VOID' (JSON null); NULL when the value is absent."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """A JSON object: a struct cast succeeds only for objects and, unlike the
    full type name, does not walk the whole value."""
    return F.try_variant_get(v, "$", "struct<k: variant>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def object_keys(text) -> Column:
    """Top-level keys of a JSON object text (NULL if it is not an object)."""
    return F.json_object_keys(_col(text))


def path_of(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def _whole(text: Column, number: Column) -> Column:
    """A whole number from its text, since a double does not hold all digits of a long one."""
    return F.coalesce(F.trim(text).try_cast("decimal(38,6)").try_cast("bigint"), number.try_cast("bigint"))


class Field:
    """One key of a JSON object held as VARIANT.

    ``present`` means the key exists (its value may be JSON null)."""

    def __init__(self, obj: Column, key: str, parent: str | None = None):
        self.key = key
        # a nested key is read by one path from the root, without copying
        # the parent object out first
        path = path_of(key) if parent is None else path_of(parent) + path_of(key)[1:]
        self.value = F.variant_get(obj, path, "variant")
        self.type = json_type(self.value)

    def get(self, spark_type: str) -> Column:
        return F.try_variant_get(self.value, "$", spark_type)

    @property
    def present(self) -> Column:
        return self.type.isNotNull()

    @property
    def is_null(self) -> Column:
        return F.coalesce(self.type == "VOID", F.lit(False))

    @property
    def is_string(self) -> Column:
        return F.coalesce(self.type == "STRING", F.lit(False))

    @property
    def text(self) -> Column:
        """The value when it is a JSON string, else NULL."""
        return F.when(self.is_string, self.get("string"))

    @property
    def is_number(self) -> Column:
        t = self.type
        native = (t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"))
        textual = self.is_string & self.get("string").rlike(NUMERIC_TEXT)
        return F.coalesce(native | textual, F.lit(False))

    @property
    def number(self) -> Column:
        """The value as double when it is a number or numeric text."""
        return F.when(self.is_number, F.trim(self.get("string")).cast("double"))

    def decimal(self, precision: int = 12, scale: int = 2) -> Column:
        """The value rounded half up to ``scale`` decimals, or NULL."""
        exact = F.trim(self.get("string")).try_cast("decimal(38,20)")
        return F.when(self.is_number, F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))

    @property
    def is_integer(self) -> Column:
        n = self.number
        return F.coalesce(self.is_number & (n == F.floor(n)), F.lit(False))

    def long(self) -> Column:
        return F.when(self.is_integer, _whole(self.get("string"), self.number))

    @property
    def is_boolean(self) -> Column:
        t = self.type
        textual = self.is_string & F.lower(F.trim(self.get("string"))).isin("true", "false")
        return F.coalesce((t == "BOOLEAN") | textual, F.lit(False))

    @property
    def boolean(self) -> Column:
        return F.when(self.is_boolean, F.lower(F.trim(self.get("string"))) == "true")

    @property
    def is_object(self) -> Column:
        return is_object(self.value)

    @property
    def is_array(self) -> Column:
        return is_array(self.value)

    def elements(self) -> Column:
        """Array elements as VARIANT (NULL when not an array)."""
        return F.when(self.is_array, self.get("array<variant>"))


def decoded_elements(elems: Column, keys) -> Column:
    """Array elements with the type name and text of ``keys`` decoded once
    per element: array<struct<_object, _keys, <key>: struct<t, s>>>.

    Inside array lambdas Spark does not share repeated subexpressions, so
    rules over elements should read these parts instead of re-reading the
    element for every check."""
    return F.transform(elems, lambda e: F.struct(
        is_object(e).alias("_object"), object_keys(F.to_json(e)).alias("_keys"),
        *[F.struct(json_type(F.variant_get(e, path_of(k), "variant")).alias("t"),
                   F.try_variant_get(e, path_of(k), "string").alias("s")).alias(k) for k in keys]))


class Parts:
    """A decoded element field (see ``decoded_elements``) with the rule
    readings of ``Field``: number, integer, boolean, text."""

    def __init__(self, part, value: Column | None = None):
        self.type, self.raw, self.value = part["t"], part["s"], value

    present = Field.present
    is_null = Field.is_null
    is_string = Field.is_string

    @property
    def text(self) -> Column:
        return F.when(self.is_string, self.raw)

    @property
    def is_number(self) -> Column:
        t = self.type
        native = (t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"))
        return F.coalesce(native | ((t == "STRING") & self.raw.rlike(NUMERIC_TEXT)), F.lit(False))

    @property
    def number(self) -> Column:
        return F.when(self.is_number, F.trim(self.raw).cast("double"))

    @property
    def is_integer(self) -> Column:
        n = self.number
        return F.coalesce(n == F.floor(n), F.lit(False))

    def long(self) -> Column:
        return F.when(self.is_integer, _whole(self.raw, self.number))

    def decimal(self, precision: int = 12, scale: int = 2) -> Column:
        exact = F.trim(self.raw).try_cast("decimal(38,20)")
        return F.when(self.is_number, F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))

    @property
    def is_boolean(self) -> Column:
        t = self.type
        textual = (t == "STRING") & F.lower(F.trim(self.raw)).isin("true", "false")
        return F.coalesce((t == "BOOLEAN") | textual, F.lit(False))

    @property
    def boolean(self) -> Column:
        return F.when(self.is_boolean, F.lower(F.trim(self.raw)) == "true")

    is_object = Field.is_object
    is_array = Field.is_array

    def elements(self) -> Column:
        return F.when(self.is_array, F.try_variant_get(self.value, "$", "array<variant>"))


def kind(v: Column) -> Column:
    """Type name without walking composite values: 'OBJECT', 'ARRAY', 'VOID'
    (JSON null), the scalar type, or NULL when absent."""
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(v), F.lit("VOID"))
            .when(is_object(v), F.lit("OBJECT"))
            .when(is_array(v), F.lit("ARRAY"))
            .otherwise(json_type(v)))


def string_elements(arr_text) -> Column:
    """String elements of a JSON array text, in order, repeats kept.

    NULL, empty, unreadable or non-array text gives an empty list; elements
    that are not strings are dropped."""
    v = parse(arr_text)
    elems = F.when(is_array(v), F.try_variant_get(v, "$", "array<variant>"))
    strings = F.filter(elems, lambda e: F.coalesce(json_type(e) == "STRING", F.lit(False)))
    return F.coalesce(F.transform(strings, lambda e: F.try_variant_get(e, "$", "string")),
                      F.array().cast("array<string>"))
