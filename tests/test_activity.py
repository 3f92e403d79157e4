import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from bazaar.operators.auth import throttle
from bazaar.plans import activity as P
from tests.compare import assert_same, duck

CASES = [
    ("apply_order_events", P.apply_order_events, P.APPLY_ORDER_EVENTS_SQL),
    ("record_logins", P.record_logins, P.RECORD_LOGINS_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_activity_matches_sql(spark, request, folder, name, plan, sql):
    d = request.getfixturevalue(folder)
    assert_same(plan(spark, d), duck(d), sql)


def sequential_throttle(rows, limit_of, window_us=15 * 60 * 1_000_000):
    """One attempt at a time, as the shop's middleware does."""
    state, out = {}, {}
    for aid, key, us, kind in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        w, used = state.get(key, (None, 0))
        if w is None or us - w > window_us:
            w, used = us, 0
        if used < limit_of(kind):
            used += 1
            out[aid] = (w, True, None)
        else:
            out[aid] = (w, False, math.ceil((window_us - (us - w)) / 60_000_000))
        state[key] = (w, used)
    return out


def to_us(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_throttle_equals_sequential_model(spark, request, folder):
    d = request.getfixturevalue(folder)
    df = spark.read.parquet(f"{d}/auth_attempts.parquet").where("kind = 'login'")
    got = {r.attempt_id: (to_us(r.window_start), r.allowed, r.retry_minutes)
           for r in throttle(df, ["ip"], F.lit(5), dt.timedelta(minutes=15)).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT attempt_id, ip, epoch_us(attempted_at), kind FROM '{d}/auth_attempts.parquet' "
                       "WHERE kind = 'login'").fetchall()
    assert got == sequential_throttle(rows, lambda k: 5)


def test_throttle_example(spark):
    base = dt.datetime(2026, 5, 1, 10, 0, 0)
    minutes = [0, 1, 2, 3, 4, 5, 15]
    rows = [(i + 1, "10.0.0.1", base + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows.append((8, "10.0.0.1", base + dt.timedelta(minutes=15, milliseconds=1)))
    df = spark.createDataFrame(rows, "attempt_id long, ip string, attempted_at timestamp")
    got = {r.attempt_id: (r.allowed, r.retry_minutes) for r in
           throttle(df, ["ip"], F.lit(5), dt.timedelta(minutes=15)).collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (True, None), 4: (True, None), 5: (True, None),
                   6: (False, 10), 7: (False, 0), 8: (True, None)}


def test_one_unbroken_session_is_decided_in_many_tasks(spark):
    """An attempt every 40 seconds for two days, some at the same moment, in batches that cut through blocks."""
    base = dt.datetime(2026, 5, 1)
    rows = [(i + 1, "10.0.0.1", base + dt.timedelta(seconds=i // 2 * 80 + i % 7 // 6)) for i in range(4320)]
    df = spark.createDataFrame(rows, "attempt_id long, ip string, attempted_at timestamp").repartition(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        decided = throttle(df, ["ip"], F.lit(5), dt.timedelta(minutes=15)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    got = {r.attempt_id: (to_us(r.window_start), r.allowed, r.retry_minutes) for r in decided}
    assert got == sequential_throttle([(a, ip, to_us(ts), "login") for a, ip, ts in rows], lambda k: 5)


def test_process_auth_attempts_matches_model(spark, sf001):
    res = {r.attempt_id: (r.allowed, r.outcome, r.user_id) for r in P.process_auth_attempts(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT attempt_id, ip || '|' || kind, epoch_us(attempted_at), kind, email, credentials_ok "
                       f"FROM '{sf001}/auth_attempts.parquet'").fetchall()
    users = {}
    for uid, email, active in con.execute(f"SELECT id, email, is_active FROM '{sf001}/users.parquet'").fetchall():
        users[email.strip().lower()] = (uid, active)
    thr = sequential_throttle([r[:4] for r in rows], lambda k: 10 if k == "register" else 5)
    for aid, _, _, kind, email, ok in rows:
        allowed = thr[aid][1]
        if not allowed:
            exp = (False, "blocked", None)
        elif kind != "login":
            exp = (True, None, None)
        else:
            u = users.get(email.strip().lower()) if email is not None else None
            if u is None:
                exp = (True, "unknown_email", None)
            elif not u[1]:
                exp = (True, "deactivated", u[0])
            elif ok is not True:
                exp = (True, "bad_credentials", u[0])
            else:
                exp = (True, "success", u[0])
        assert res[aid] == exp, aid


def test_throttle_matches_model_on_random_timelines(spark):
    from hypothesis import given, settings, strategies as st

    minute = 60_000_000
    base = dt.datetime(2026, 5, 1)

    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.tuples(st.sampled_from(["10.0.0.1", "10.0.0.2"]),
                              st.integers(min_value=0, max_value=90 * minute)), min_size=1, max_size=40))
    def check(events):
        rows = [(i + 1, ip, base + dt.timedelta(microseconds=us)) for i, (ip, us) in enumerate(events)]
        df = spark.createDataFrame(rows, "attempt_id long, ip string, attempted_at timestamp")
        got = {r.attempt_id: (to_us(r.window_start), r.allowed, r.retry_minutes)
               for r in throttle(df, ["ip"], F.lit(3), dt.timedelta(minutes=15)).collect()}
        model = sequential_throttle([(a, ip, to_us(ts), "login") for a, ip, ts in rows], lambda k: 3)
        assert got == model
    check()
