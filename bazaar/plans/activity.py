"""Order events, logins and attempt throttling with the shop's settings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import auth as AU
from bazaar.operators import events as EV
from bazaar.session import materialise, new_output_dir
from bazaar.sources.tables import Tables

# Attempt limits per address and kind, within 15 minutes.
LOGIN_LIMIT = 5
REGISTER_LIMIT = 10
THROTTLE_WINDOW = dt.timedelta(minutes=15)


def _checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    return materialise(df, "auth_stage")


def _events_job(spark, tables_dir, kinds, name, columns):
    t = Tables(spark, tables_dir)
    new_orders, classified = EV.apply_events(t.shop_orders, t.order_events, kinds)
    new_orders = _checkpointed(spark, new_orders)
    out = new_output_dir(spark, name)
    classified.where(~F.col("valid")).drop("valid").write.parquet(out + "/rejected_events")
    new_orders.write.parquet(out + "/shop_orders")
    return new_orders.select(*columns)


def apply_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events_job(spark, tables_dir, ("status",), "apply_status_events",
                       ["id", "status", "shipped_at", "delivered_at", "notes"])


def apply_payment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events_job(spark, tables_dir, ("payment",), "apply_payment_events",
                       ["id", "payment_status", "payment_reference", "notes", "status"])


def apply_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events_job(spark, tables_dir, ("status", "payment"), "apply_order_events",
                       ["id", "status", "payment_status", "payment_reference", "notes", "shipped_at",
                        "delivered_at"])


def record_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    logins = t.auth_attempts.where(F.col("kind") == "login")
    users = _checkpointed(spark, AU.last_logins(t.whole_users, AU.login_outcomes(logins, t.users)))
    users.drop("successes", "failures").write.parquet(new_output_dir(spark, "record_logins") + "/users")
    return users.select("id", "last_login", "successes", "failures")


def attempt_limits():
    return F.when(F.col("kind") == "register", F.lit(REGISTER_LIMIT)).otherwise(F.lit(LOGIN_LIMIT))


def throttle_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    logins = Tables(spark, tables_dir).auth_attempts.where(F.col("kind") == "login")
    return AU.throttle(logins, ["ip"], F.lit(LOGIN_LIMIT), THROTTLE_WINDOW)


def process_auth_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throttle per address and kind, classify allowed logins, and write the
    users snapshot with last logins from successful allowed attempts."""
    t = Tables(spark, tables_dir)
    attempts = t.auth_attempts
    decisions = _checkpointed(spark, AU.throttle(attempts, ["ip", "kind"], attempt_limits(), THROTTLE_WINDOW))
    allowed_logins = (attempts.join(decisions.where("allowed").select("attempt_id"), "attempt_id", "left_semi")
                      .where(F.col("kind") == "login"))
    outcomes = _checkpointed(spark, AU.login_outcomes(allowed_logins, t.users)
                             .select("attempt_id", "attempted_at", "outcome", "user_id"))
    AU.last_logins(t.whole_users, outcomes).drop("successes", "failures").write.parquet(
        new_output_dir(spark, "process_auth_attempts") + "/users")
    return (decisions.select("attempt_id", "allowed")
            .join(outcomes.select("attempt_id", "outcome", "user_id"), "attempt_id", "left")
            .select("attempt_id", "allowed",
                    F.when(~F.col("allowed"), F.lit("blocked")).otherwise(F.col("outcome")).alias("outcome"),
                    "user_id"))


APPLY_ORDER_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM order_events WHERE kind IN ('status', 'payment') ORDER BY event_id),
     v AS (SELECT e.* FROM e JOIN shop_orders o ON o.id = e.order_id
           WHERE (e.kind = 'status' AND e.status IN ('pending','confirmed','processing','shipped','delivered','cancelled','refunded'))
              OR (e.kind = 'payment' AND e.payment_status IN ('pending','paid','failed','refunded','partially_refunded'))),
     f AS (SELECT order_id,
                  arg_max(status, event_id) FILTER (WHERE kind = 'status') AS s,
                  arg_max(payment_status, event_id) FILTER (WHERE kind = 'payment') AS p,
                  arg_max(payment_reference, event_id) FILTER (WHERE kind = 'payment' AND coalesce(payment_reference, '') <> '') AS r,
                  arg_max(notes, event_id) FILTER (WHERE coalesce(notes, '') <> '') AS n,
                  arg_max(event_ts, event_id) FILTER (WHERE kind = 'status' AND status = 'delivered') AS dl,
                  arg_min(event_ts, event_id) FILTER (WHERE kind = 'status' AND status = 'delivered') AS df,
                  arg_max(event_ts, event_id) FILTER (WHERE kind = 'status' AND status = 'shipped') AS sl
           FROM v GROUP BY order_id)
SELECT o.id, coalesce(f.s, o.status) AS status, coalesce(f.p, o.payment_status) AS payment_status,
       coalesce(f.r, o.payment_reference) AS payment_reference, coalesce(f.n, o.notes) AS notes,
       coalesce(f.sl, o.shipped_at, f.df) AS shipped_at, coalesce(f.dl, o.delivered_at) AS delivered_at
FROM shop_orders o LEFT JOIN f ON f.order_id = o.id
"""

RECORD_LOGINS_SQL = r"""
WITH u AS (SELECT id, is_active, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM users),
     a AS (SELECT a.attempted_at, u.id AS user_id,
                  CASE WHEN NOT coalesce(u.is_active, false) THEN 'deactivated'
                       WHEN NOT coalesce(a.credentials_ok, false) THEN 'bad_credentials' ELSE 'success' END AS outcome
           FROM auth_attempts a JOIN u ON u.k = lower(regexp_replace(a.email, '^\s+|\s+$', '', 'g'))
           WHERE a.kind = 'login'),
     s AS (SELECT user_id, max(attempted_at) FILTER (WHERE outcome = 'success') AS last_ok,
                  count(*) FILTER (WHERE outcome = 'success') AS successes,
                  count(*) FILTER (WHERE outcome = 'bad_credentials') AS failures
           FROM a GROUP BY user_id)
SELECT users.id, coalesce(s.last_ok, users.last_login) AS last_login,
       coalesce(s.successes, 0) AS successes, coalesce(s.failures, 0) AS failures
FROM users LEFT JOIN s ON s.user_id = users.id
"""
