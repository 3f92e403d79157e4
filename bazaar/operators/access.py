"""Row-level access rules, public views and per-row flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import json as J
from bazaar.functions import text as T

STAFF = ("manager", "admin")


def order_flags(orders: DataFrame) -> DataFrame:
    status, pay = F.col("status"), F.col("payment_status")
    false = F.lit(False)
    return orders.select(
        "id",
        F.coalesce(status.isin("pending", "confirmed"), false).alias("can_cancel"),
        F.coalesce(status.isin("confirmed", "processing") & (pay == "paid"), false).alias("can_ship"),
        F.coalesce(status == "delivered", false).alias("is_completed"))


def full_name():
    return T.trim_white(F.concat_ws(" ", F.col("first_name"), F.col("last_name")))


def user_flags(users: DataFrame, role: str) -> DataFrame:
    r, false = F.col("role"), F.lit(False)
    return users.select(
        "id", full_name().alias("full_name"),
        F.coalesce(r == role, false).alias("has_role"),
        F.coalesce(r == "admin", false).alias("is_admin"),
        F.coalesce(r.isin(*STAFF), false).alias("is_manager_or_admin"))


def viewers_with_roles(spark, users: DataFrame, viewer_ids: Sequence[int]) -> DataFrame:
    """The viewers with their stored role; unknown viewers or a null role count
    as customers.  The viewer list is a small parameter, so it is broadcast."""
    v = spark.createDataFrame([(int(i),) for i in viewer_ids], "viewer_id bigint")
    roles = users.select(F.col("id").alias("viewer_id"), "role")
    return (F.broadcast(v).join(roles, "viewer_id", "left")
            .select("viewer_id", F.coalesce("role", F.lit("customer")).alias("role")))


def visible_orders(orders: DataFrame, viewers: DataFrame, requested_user_id: int) -> DataFrame:
    """Customers see only their own orders whatever they ask for; staff get
    what they asked for.  An equi-join on the effective user id."""
    scope = viewers.select(
        "viewer_id",
        F.when(F.col("role").isin(*STAFF), F.lit(requested_user_id)).otherwise(F.col("viewer_id"))
        .alias("user_id"))
    return (orders.select("id", "user_id").join(F.broadcast(scope), "user_id")
            .select("viewer_id", "id"))


def visible_users(users: DataFrame, viewers: DataFrame) -> DataFrame:
    """List mode: staff see everyone, customers no one.  Detail mode: admins
    see everyone, everyone else only themselves.

    ``viewers`` is a parameter-sized table (a handful of requesting users);
    its roles are resolved once, then each user row is tagged with the
    viewers who may see it, so the work is one pass over ``users``."""
    roles = [(int(r["viewer_id"]), r["role"]) for r in viewers.collect()]
    tags = []
    for vid, role in roles:
        if role in STAFF:
            tags.append(F.struct(F.lit("list").alias("mode"), F.lit(vid).cast("bigint").alias("viewer_id")))
        sees = F.lit(True) if role == "admin" else (F.col("id") == F.lit(vid))
        tags.append(F.when(sees, F.struct(F.lit("detail").alias("mode"),
                                          F.lit(vid).cast("bigint").alias("viewer_id"))))
    if not tags:
        return users.limit(0).select(F.lit("").alias("mode"), F.col("id").alias("viewer_id"),
                                     F.col("id").alias("user_id"))
    return (users.select(F.col("id").alias("user_id"), F.explode(F.array_compact(F.array(*tags))).alias("v"))
            .select("v.mode", "v.viewer_id", "user_id"))


# Route -> roles allowed ("any" = any known active user) and owner rule.
ADMIN_ONLY = ("admin",)
ANY_ROLE = ("customer", "manager", "admin")
ROUTE_ROLES = {
    "GET /api/admin/dashboard": ADMIN_ONLY,
    "GET /api/admin/analytics/users": ADMIN_ONLY,
    "GET /api/users/statistics": ADMIN_ONLY,
    "PUT /api/users/:id/deactivate": ADMIN_ONLY,
    "DELETE /api/users/:id": ADMIN_ONLY,
    "GET /api/admin/analytics/revenue": STAFF,
    "GET /api/admin/analytics/products": STAFF,
    "GET /api/categories/statistics": STAFF,
    "POST /api/categories": STAFF,
    "PUT /api/categories/:id": STAFF,
    "DELETE /api/categories/:id": STAFF,
    "GET /api/orders/statistics": STAFF,
    "PUT /api/orders/:id/status": STAFF,
    "PUT /api/orders/:id/payment": STAFF,
    "GET /api/users": STAFF,
    "GET /api/users/search": STAFF,
    "GET /api/orders": ANY_ROLE,
    "GET /api/orders/:id": ANY_ROLE,
    "POST /api/orders": ANY_ROLE,
}
# Routes where the caller must own the resource, and who is exempt.
OWNER_RULES = {
    "GET /api/users/:id": "admin",
    "PUT /api/users/:id": "admin",
    "GET /api/orders/:id": "staff",
}


def audit_access(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Access decision per logged request, checks in the order the shop
    applies them: authentication, account state, role, ownership."""
    u = users.select(F.col("id").alias("user_id"), F.col("is_active").alias("_active"),
                     F.col("role").alias("_role"), F.lit(True).alias("_known"))
    df = requests.join(u, "user_id", "left")
    route, role = F.col("route"), F.col("_role")
    role_ok = F.lit(True)
    for r, roles in ROUTE_ROLES.items():
        role_ok = F.when(route == r, F.coalesce(role.isin(*roles), F.lit(False))).otherwise(role_ok)
    owner_ok = F.lit(True)
    for r, exempt in OWNER_RULES.items():
        exempt_c = (role == "admin") if exempt == "admin" else role.isin(*STAFF)
        owns = F.coalesce(F.col("owner_id") == F.col("user_id"), F.lit(False))
        owner_ok = F.when(route == r, F.coalesce(exempt_c, F.lit(False)) | owns).otherwise(owner_ok)
    decision = (F.when(F.col("user_id").isNull() | F.col("_known").isNull(), F.lit("unauthenticated"))
                .when(~F.coalesce(F.col("_active"), F.lit(False)), F.lit("deactivated"))
                .when(~role_ok, F.lit("forbidden_role"))
                .when(~owner_ok, F.lit("not_owner"))
                .otherwise(F.lit("allowed")))
    status = (F.when(decision.isin("unauthenticated", "deactivated"), F.lit(401))
              .when(decision.isin("forbidden_role", "not_owner"), F.lit(403))
              .otherwise(F.lit(200)))
    return df.select("request_id", decision.alias("decision"), status.cast("int").alias("http_status"))


def public_users(users: DataFrame) -> DataFrame:
    """Users as published: no credentials, documented defaults filled in."""
    return users.select(
        "id", "email", "first_name", "last_name", full_name().alias("full_name"),
        F.coalesce("phone", F.lit("")).alias("phone"),
        F.coalesce("role", F.lit("customer")).alias("role"),
        "is_active", "email_verified", "last_login", "created_at", "updated_at")


def public_products(products: DataFrame) -> DataFrame:
    return products.select(
        "id", "name", "price", J.string_elements("tags").alias("tags"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("sku", F.lit("")).alias("sku"),
        F.coalesce("stock_quantity", F.lit(0)).cast("int").alias("stock_quantity"),
        "is_active", "created_at", "updated_at")


# Documented defaults of the published order and category views.
ORDER_DEFAULTS = {"status": "pending", "payment_status": "pending", "currency": "NGN", "notes": "",
                  "payment_method": ""}
CATEGORY_DEFAULTS = {"description": "", "image_url": "", "meta_title": "", "meta_description": ""}


def order_defaults() -> dict[str, Column]:
    """Order columns with their defaults in place of null and empty text."""
    return {c: F.when(F.coalesce(c, F.lit("")) == "", F.lit(v)).otherwise(F.col(c)) for c, v in ORDER_DEFAULTS.items()}


def public_orders(orders: DataFrame) -> DataFrame:
    """Orders as published: decoded addresses, defaults for missing values;
    the payment reference is not published."""
    from bazaar.sources.jsonio import address
    new = order_defaults() | {c: address(c) for c in ("shipping_address", "billing_address")}
    return orders.select(*[new.get(c, F.col(c)).alias(c) for c in orders.columns if c != "payment_reference"])


def public_categories(categories: DataFrame) -> DataFrame:
    """Categories as published: empty text for missing text, sort order 0."""
    return categories.select(
        "id", "name", F.coalesce("description", F.lit("")).alias("description"), "slug", "parent_id",
        "is_active", F.coalesce("sort_order", F.lit(0)).cast("int").alias("sort_order"),
        *[F.coalesce(c, F.lit(v)).alias(c) for c, v in CATEGORY_DEFAULTS.items() if c != "description"],
        "created_at", "updated_at")
