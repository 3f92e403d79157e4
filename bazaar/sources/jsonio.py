"""JSON text in and out: request ingestion, stored JSON columns, JSON export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import json as J

ORDER_REQUEST_KEYS = ("user_id", "items", "shipping_address", "billing_address", "payment_method",
                      "notes", "discount_amount", "shipping_amount")
ADDRESS_FIELDS = ("first_name", "last_name", "address_line_1", "address_line_2", "city", "state",
                  "postal_code", "country", "phone")
ADDRESS_TYPE = "struct<" + ",".join(f"{f}:string" for f in ADDRESS_FIELDS) + ">"


def ingest_order_requests(requests: DataFrame) -> DataFrame:
    """Typed top-level values of each order request body; malformed bodies
    (not a JSON object) keep their text in ``corrupt_body``."""
    parsed = requests.select("request_id", "body", J.parse("body").alias("_v"),
                             J.object_keys(F.col("body")).alias("_keys"))
    v = F.col("_v")
    ok = J.is_object(v)

    def f(k):
        return J.Field(v, k)
    items = f("items")
    keys = F.col("_keys")
    unknown = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in ORDER_REQUEST_KEYS]))) > 0
    cols = {
        "user_id": f("user_id").long(),
        "item_count": F.coalesce(F.size(items.elements()), F.lit(0)).cast("int"),
        "payment_method": f("payment_method").text,
        "notes": f("notes").text,
        "discount_amount": f("discount_amount").decimal(10, 2),
        "shipping_amount": f("shipping_amount").decimal(10, 2),
        "has_unknown_keys": unknown,
    }
    return parsed.select(
        "request_id", ok.alias("parsed"),
        *[F.when(ok, c).alias(k) for k, c in cols.items()],
        F.when(~ok, F.col("body")).alias("corrupt_body"))


def write_quarantine(df: DataFrame, path: str) -> str:
    """Write set-aside rows (with their original text and reason) as Parquet."""
    df.write.mode("errorifexists").parquet(path)
    return path


def decode_tags(products: DataFrame) -> DataFrame:
    return products.select("id", J.string_elements("tags").alias("tags"))


def address(text_col) -> Column:
    """Nine fixed address fields from JSON object text; a struct of nulls (never
    a null struct) for null, empty, unreadable or non-object text."""
    v = J.parse(text_col)
    obj = F.when(J.is_object(v), v)
    return F.struct(*[F.try_variant_get(obj, J.path_of(k), "string").alias(k) for k in ADDRESS_FIELDS])


def decode_addresses(orders: DataFrame) -> DataFrame:
    keys = F.array_sort(J.object_keys(F.col("shipping_address")))
    want = F.array(*[F.lit(k) for k in sorted(ADDRESS_FIELDS)])
    return orders.select("id", address("shipping_address").alias("shipping_address"),
                         address("billing_address").alias("billing_address"),
                         F.coalesce(keys == want, F.lit(False)).alias("shipping_keys_ok"))


def encode_tags(products: DataFrame) -> DataFrame:
    """Storage form of the tag list: compact JSON array text, '[]' when empty."""
    return products.select("id", F.to_json(J.string_elements("tags")).alias("tags_json"))


JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "compression": "none",
}


def export_json(df: DataFrame, path: str) -> str:
    """One JSON object per row and line, null fields written as null, times as
    ISO-8601 UTC, decimals as stored."""
    df.write.mode("errorifexists").options(**JSON_WRITE_OPTIONS).json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, id_field: str = "id") -> DataFrame:
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{id_field}").cast("bigint").alias(id_field),
                        F.col("value").alias("line"))


def read_json_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read exported records back with the table schema."""
    return spark.read.schema(schema).option("timestampFormat", JSON_WRITE_OPTIONS["timestampFormat"]).json(path)


CORRUPT_COLUMN = "_corrupt_record"


def read_json_records(spark: SparkSession, path: str, schema) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines files against a fixed schema (no inference).

    Returns (typed rows, malformed lines).  Lines that do not parse or do not
    fit the schema keep their original text in the second result, so they can
    be set aside instead of failing the job or turning into silent nulls."""
    from pyspark.sql.types import StringType, StructField, StructType
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType())])
    raw = (spark.read.schema(with_corrupt)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
           .option("timestampFormat", JSON_WRITE_OPTIONS["timestampFormat"]).json(path))
    # a raw JSON scan may not be queried for the corrupt-record column alone:
    # parse once into the shared folder, then split
    from bazaar.session import materialise
    parsed = materialise(raw, "json_records")
    good = parsed.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = parsed.where(F.col(CORRUPT_COLUMN).isNotNull()).select(F.col(CORRUPT_COLUMN).alias("line"))
    return good, bad


def encode_for_storage(df: DataFrame, name: str) -> DataFrame:
    """Rows in the stored layout of table ``name``: decoded lists and address
    structs turned back into compact JSON text, other columns as they are,
    in the stored column order (credential columns are never written)."""
    from bazaar.sources.tables import CREDENTIAL_COLUMNS, schema_of
    cols = []
    for field in schema_of(name).fields:
        if field.name in CREDENTIAL_COLUMNS:
            continue
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        dtype = df.schema[field.name].dataType.simpleString()
        if field.name in ("tags", "shipping_address", "billing_address") and dtype != "string":
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def orders_for_storage(orders: DataFrame) -> DataFrame:
    """Orders as the shop writes them back: defaults for what is missing, addresses always JSON object text."""
    def or_default(name: str, default: str) -> Column:
        return F.when(F.coalesce(name, F.lit("")) == "", F.lit(default)).otherwise(F.col(name)).alias(name)

    def address(name: str) -> Column:
        return F.when(F.coalesce(J.is_object(J.parse(name)), F.lit(False)), F.col(name)).otherwise(F.lit("{}")).alias(name)
    new = {"status": or_default("status", "pending"), "payment_status": or_default("payment_status", "pending"), "currency": or_default("currency", "NGN"),
           "payment_method": or_default("payment_method", ""), "notes": or_default("notes", ""),
           "shipping_address": address("shipping_address"), "billing_address": address("billing_address")}
    return orders.select(*[new.get(c, F.col(c)) for c in (
        "id", "user_id", "order_number", "status", "total_amount", "subtotal", "tax_amount", "shipping_amount", "discount_amount", "currency",
        "payment_status", "payment_method", "shipping_address", "billing_address", "notes", "shipped_at", "delivered_at")])


def users_for_storage(users: DataFrame) -> DataFrame:
    """Users' writable columns, the password hash among them; no phone is '', no role is a customer."""
    return users.select("id", "email", "password", "first_name", "last_name", F.coalesce("phone", F.lit("")).alias("phone"),
                        F.coalesce("role", F.lit("customer")).alias("role"), "is_active", "email_verified", "last_login")


def categories_for_storage(categories: DataFrame) -> DataFrame:
    """Categories' writable columns; missing text is '' and a missing sort order 0."""
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("name", "description", "slug")]
    return categories.select("id", *text, "parent_id", "is_active", F.coalesce("sort_order", F.lit(0)).alias("sort_order"),
                             *[F.coalesce(c, F.lit("")).alias(c) for c in ("image_url", "meta_title", "meta_description")])
