"""Fixed schemas of the shop's tables and the readers that enforce them.

Types are never inferred: every table is read with its documented schema.
Ids are bigint, money decimal(10,2), times UTC timestamps, flags boolean,
counts int and text string.  Credential columns of ``users`` are dropped on
read so that no later job can publish them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.session import use_utc

# Documented column layout of every store table and feed, in stored order.
SCHEMA_DDL = {
    "categories": (
        "id bigint, name string, description string, slug string, parent_id bigint, "
        "is_active boolean, sort_order int, image_url string, meta_title string, "
        "meta_description string, created_at timestamp, updated_at timestamp"),
    "products": (
        "id bigint, name string, price decimal(10,2), tags string, description string, "
        "sku string, stock_quantity int, is_active boolean, category_id bigint, "
        "created_at timestamp, updated_at timestamp"),
    "users": (
        "id bigint, email string, password string, first_name string, last_name string, "
        "phone string, role string, is_active boolean, email_verified boolean, "
        "email_verification_token string, password_reset_token string, "
        "password_reset_expires timestamp, last_login timestamp, created_at timestamp, "
        "updated_at timestamp"),
    "shop_orders": (
        "id bigint, user_id bigint, order_number string, status string, "
        "total_amount decimal(10,2), subtotal decimal(10,2), tax_amount decimal(10,2), "
        "shipping_amount decimal(10,2), discount_amount decimal(10,2), currency string, "
        "payment_status string, payment_method string, payment_reference string, "
        "shipping_address string, billing_address string, notes string, "
        "shipped_at timestamp, delivered_at timestamp, created_at timestamp, "
        "updated_at timestamp"),
    "order_items": (
        "id bigint, order_id bigint, product_id bigint, product_name string, "
        "product_sku string, quantity int, unit_price decimal(10,2), "
        "total_price decimal(10,2), created_at timestamp, updated_at timestamp"),
    "order_requests": (
        "request_id bigint, received_at timestamp, actor_id bigint, actor_role string, "
        "body string"),
    "order_events": (
        "event_id bigint, event_ts timestamp, order_id bigint, kind string, status string, "
        "payment_status string, payment_reference string, notes string"),
    "entity_changes": (
        "change_id bigint, changed_at timestamp, entity string, action string, "
        "target_id bigint, actor_id bigint, actor_role string, body string"),
    "auth_attempts": (
        "attempt_id bigint, attempted_at timestamp, ip string, kind string, email string, "
        "credentials_ok boolean"),
    "access_log": (
        "request_id bigint, requested_at timestamp, user_id bigint, route string, "
        "resource_id bigint, owner_id bigint"),
    "category_assignments": (
        "seq bigint, sku string, category_id bigint, assigned_at timestamp"),
}

STORE_TABLES = ("categories", "products", "users", "shop_orders", "order_items")
FEEDS = ("order_requests", "order_events", "entity_changes", "auth_attempts",
         "access_log", "category_assignments")

# Columns of users that hold credentials; never carried past the reader.
CREDENTIAL_COLUMNS = ("password", "email_verification_token", "password_reset_token",
                      "password_reset_expires")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMA_DDL[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """The schema written in the Parquet footers (no data is read)."""
    return spark.read.parquet(path).schema


def schema_matches(expected: StructType, stored: StructType) -> bool:
    """Names, order and types equal; nullability is not compared."""
    return [(f.name, f.dataType) for f in expected.fields] == \
        [(f.name, f.dataType) for f in stored.fields]


def read_table(spark: SparkSession, tables_dir: str, name: str, *,
               verify: bool = False, credentials: bool = False) -> DataFrame:
    """Read one table or feed with its fixed schema; the users' credential
    columns only with ``credentials``.

    With ``verify`` the stored footer schema is compared first and a mismatch
    raises, instead of letting a wrong type surface as nulls or a task error.
    """
    use_utc(spark)
    path = table_path(tables_dir, name)
    schema = schema_of(name)
    if verify and not schema_matches(schema, stored_schema(spark, path)):
        raise ValueError(f"stored schema of {name} differs from its documented schema")
    df = spark.read.schema(schema).parquet(path)
    if name == "users" and not credentials:
        df = df.drop(*CREDENTIAL_COLUMNS)
    return df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).products``.

    ``whole_users`` has the credential columns too: it is for jobs that write a
    new users table, which must be able to take the old one's place."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @property
    def whole_users(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "users", credentials=True)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMA_DDL:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def scan_report(spark: SparkSession, tables_dir: str, names=STORE_TABLES + FEEDS) -> DataFrame:
    """Row count and schema check per table.

    Counts are Spark jobs over each table (Parquet row counts come from the
    footers), unioned into one small result.
    """
    use_utc(spark)
    parts = []
    for name in names:
        path = table_path(tables_dir, name)
        ok = schema_matches(schema_of(name), stored_schema(spark, path))
        df = spark.read.schema(schema_of(name)).parquet(path)
        parts.append(df.groupBy().agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(ok).alias("schema_ok")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
