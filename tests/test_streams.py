"""Stream jobs over a feed split into several files, stopped and restarted."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaar.operators.auth import throttle
from bazaar.operators.events import EVENT_COLUMNS, apply_events
from bazaar.plans import activity, streams
from bazaar.sources.tables import read_table, schema_of
from tests import models as M


def split_feed(spark, tables_dir, name, order_col, parts):
    """Write the feed as ``parts`` files in arrival order (the test's own input)."""
    src = tempfile.mkdtemp(prefix=f"feed-{name}-")
    df = read_table(spark, tables_dir, name).orderBy(order_col).collect()
    step = -(-len(df) // parts)
    schema = read_table(spark, tables_dir, name).schema
    for i in range(parts):
        chunk = df[i * step:(i + 1) * step]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(src, f"part{i:03d}"))
    # the file source watches one folder: move each part's file up under an ordered name
    out = tempfile.mkdtemp(prefix=f"feed-{name}-flat-")
    for i in range(parts):
        d = os.path.join(src, f"part{i:03d}")
        f = [x for x in os.listdir(d) if x.endswith(".parquet")][0]
        os.link(os.path.join(d, f), os.path.join(out, f"{i:03d}.parquet"))
    return out


def rows_of(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def refused_events(spark, events, orders):
    _, classified = apply_events(orders, events)
    return rows_of(classified.where("not valid").select(*EVENT_COLUMNS, "reason"), "event_id")


@pytest.fixture(scope="module")
def attempts_feed(spark, sf001):
    return split_feed(spark, sf001, "auth_attempts", "attempt_id", 6)


def test_throttle_stream_equals_batch_across_restart(spark, sf001, attempts_feed):
    out = tempfile.mkdtemp(prefix="throttle-stream-")
    # first run sees two files per batch and stops; the second resumes from the checkpoint
    half = tempfile.mkdtemp(prefix="feed-half-")
    files = sorted(os.listdir(attempts_feed))
    for f in files[:3]:
        os.link(os.path.join(attempts_feed, f), os.path.join(half, f))
    streams.run_throttle_stream(spark, half, out, max_files=2)
    for f in files[3:]:
        os.link(os.path.join(attempts_feed, f), os.path.join(half, f))
    got = rows_of(streams.run_throttle_stream(spark, half, out, max_files=1), "attempt_id")
    batch = rows_of(activity.throttle_attempts(spark, sf001), "attempt_id")
    assert got == batch


def test_throttle_stream_keeps_only_attempts_of_open_windows(spark):
    """One address sends every minute for ten days: its state is the last hours, not its history."""
    start = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    feed, out = tempfile.mkdtemp(prefix="busy-"), tempfile.mkdtemp(prefix="throttle-busy-")
    # attempts made up for the test: the second file also has two late ones, of which only the first is still accepted
    minutes = [range(0, 14400, 2), [14398 - 178, 14398 - 182, *range(14400, 14500)]]
    ids = iter(range(100_000))
    for part, at in enumerate(minutes):
        rows = [(next(ids), start + dt.timedelta(minutes=m, seconds=part), "203.0.113.9", "login", None, False) for m in at]
        spark.createDataFrame(rows, schema_of("auth_attempts")).coalesce(1).write.mode("append").parquet(feed)
        decided = streams.run_throttle_stream(spark, feed, out)
        state = spark.read.parquet(f"{out}/state/batch_id={part}")
        oldest, latest, held = state.selectExpr("min(unix_seconds(attempted_at))", "max(unix_seconds(attempted_at))", "count(*)").first()
        assert latest - oldest <= (3 * 60 + 15) * 60 and 0 < held < 250
    got = rows_of(decided, "attempt_id")
    assert len(got) == 7200 + 101 and 7200 in got and 7201 not in got
    accepted = spark.read.parquet(feed).where("attempt_id <> 7201")
    assert got == rows_of(throttle(accepted, ["ip"], F.lit(5), dt.timedelta(minutes=15)), "attempt_id")


def test_order_events_stream_equals_batch_across_restart(spark, sf001):
    feed = split_feed(spark, sf001, "order_events", "event_id", 5)
    files = sorted(os.listdir(feed))
    live = tempfile.mkdtemp(prefix="events-live-")
    orders = read_table(spark, sf001, "shop_orders")
    out = tempfile.mkdtemp(prefix="events-stream-")
    for f in files[:2]:
        os.link(os.path.join(feed, f), os.path.join(live, f))
    streams.run_order_events_stream(spark, live, orders, out, max_files=1)
    # what was refused so far is there already, with its values
    refused = rows_of(spark.read.parquet(out + "/rejected"), "event_id")
    assert refused == refused_events(spark, spark.read.parquet(live), orders)
    for f in files[2:]:
        os.link(os.path.join(feed, f), os.path.join(live, f))
    # a redelivered file: the same events again under a new name
    os.link(os.path.join(feed, files[1]), os.path.join(live, "zz-redelivered.parquet"))
    got = rows_of(streams.run_order_events_stream(spark, live, orders, out, max_files=2), "id")
    batch = rows_of(activity.apply_order_events(spark, sf001), "id")
    assert got == batch
    assert rows_of(spark.read.parquet(out + "/rejected"), "event_id") == refused_events(spark, read_table(spark, sf001, "order_events"), orders)


def test_hourly_counts_equal_batch_counts(spark, sf001, attempts_feed):
    out = tempfile.mkdtemp(prefix="hourly-")
    # stop after half the files, then resume from the saved progress with the rest
    live = tempfile.mkdtemp(prefix="hourly-live-")
    files = sorted(os.listdir(attempts_feed))
    for f in files[:3]:
        os.link(os.path.join(attempts_feed, f), os.path.join(live, f))
    streams.run_attempt_counts_stream(spark, live, out, max_files=2)
    for f in files[3:]:
        os.link(os.path.join(attempts_feed, f), os.path.join(live, f))
    got = streams.run_attempt_counts_stream(spark, live, out, max_files=2)
    got = {(r.ip, r.window_start): (r.attempts, r.registrations, r.failed_logins) for r in got.collect()}
    # attempts arrive at most two hours late, so with three hours of lateness none is dropped
    exp = {}
    for r in M.rows(sf001, "SELECT ip, date_trunc('hour', timezone('UTC', attempted_at)) AS h, kind, "
                           "credentials_ok FROM auth_attempts"):
        a, g, f = exp.get((r["ip"], r["h"]), (0, 0, 0))
        exp[(r["ip"], r["h"])] = (a + 1, g + (r["kind"] == "register"),
                                  f + (r["kind"] == "login" and r["credentials_ok"] is False))
    assert got == exp
