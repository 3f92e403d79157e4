"""Authentication attempts: login outcomes, last logins and the attempt throttle.

Throttle rule (per key, attempts in (time, id) order): a window opens at a
key's first attempt and again at the first attempt more than ``window``
after the current window's start; the first ``limit`` attempts of a window
are allowed, later ones are blocked and neither count nor move the window.

Window starts depend only on the times.  An address's attempts are cut into
blocks of a few windows.  A block alone tells, for each moment at which the
window before it may end, which window is open when the block ends; these few
facts of its blocks are then joined up for each address, and every block is
decided by itself.  So an address that sends most attempts, even without a
pause, is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import text as T

MINUTE_US = 60_000_000
WINDOWS_PER_BLOCK = 4
NEVER_US = -(1 << 62)


def email_key(c) -> Column:
    """Emails match ignoring case and surrounding white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(T.trim_white(col))


def login_outcomes(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of each login attempt in order: unknown_email, deactivated,
    bad_credentials, success; with the matched user id."""
    u = users.select(email_key("email").alias("_ek"), F.col("id").alias("user_id"),
                     F.col("is_active").alias("_active"))
    a = attempts.withColumn("_ek", email_key("email")).join(u, "_ek", "left")
    outcome = (F.when(F.col("user_id").isNull(), F.lit("unknown_email"))
               .when(~F.coalesce("_active", F.lit(False)), F.lit("deactivated"))
               .when(~F.coalesce("credentials_ok", F.lit(False)), F.lit("bad_credentials"))
               .otherwise(F.lit("success")))
    return a.withColumn("outcome", outcome).drop("_ek", "_active")


def last_logins(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Users with last_login moved to their latest successful attempt, plus
    success and bad-credential counts."""
    per_user = outcomes.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.when(F.col("outcome") == "success", F.col("attempted_at"))).alias("_last"),
        F.count_if(F.col("outcome") == "success").alias("successes"),
        F.count_if(F.col("outcome") == "bad_credentials").alias("failures"))
    return (users.join(per_user.withColumnRenamed("user_id", "id"), "id", "left")
            .withColumn("last_login", F.coalesce("_last", "last_login"))
            .withColumn("successes", F.coalesce("successes", F.lit(0)).cast("bigint"))
            .withColumn("failures", F.coalesce("failures", F.lit(0)).cast("bigint"))
            .drop("_last"))


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows cut anew so that no (key, block) is spread over two frames."""
    held: list[pd.DataFrame] = []
    for rows in batches:
        if not len(rows):
            continue
        last = (rows["_key"] == rows["_key"].iloc[-1]) & (rows["_block"] == rows["_block"].iloc[-1])
        if last.all() and held and (held[-1]["_key"].iloc[-1], held[-1]["_block"].iloc[-1]) == (rows["_key"].iloc[0], rows["_block"].iloc[0]):
            held.append(rows)
            continue
        yield pd.concat([*held, rows[~last]])
        held = [rows[last]]
    if held:
        yield pd.concat(held)


def _block_edges(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of sorted rows begin, and the number of each row's block."""
    key, block = rows["_key"].to_numpy(), rows["_block"].to_numpy()
    new = np.ones(len(rows), bool)
    new[1:] = (key[1:] != key[:-1]) | (block[1:] != block[:-1])
    return np.flatnonzero(new), np.cumsum(new) - 1


def _exits(window_us: int):
    """For each block: how a window that is open when the block begins decides which one is open when it ends.

    Every attempt points to the one that would open the next window.  The
    pointers are doubled until they span the block, and lead each attempt to the
    block's last window if it opens one itself.  Attempts with the same last
    window are one row: it holds for a window that ends before ``_until``."""
    span = window_us * WINDOWS_PER_BLOCK

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_blocks(batches):
            if not len(rows):
                continue
            starts, group = _block_edges(rows)
            ends = np.append(starts[1:], len(rows))[group]
            us = rows["_us"].to_numpy(np.int64)
            into = us - rows["_block"].to_numpy(np.int64) * span
            at = group * (span + window_us + 1) + into  # one time line, on which no window reaches the next block
            following = np.searchsorted(at, at + window_us, side="right")
            last = np.where(following < ends, following, np.arange(len(rows)))
            for _ in range(WINDOWS_PER_BLOCK.bit_length()):
                last = last[last]
            last = np.searchsorted(at, at[last])  # of attempts at the same time the first one opens the window
            before = np.empty(len(rows), np.int64)
            before[1:] = into[:-1]
            before[starts] = -1
            can_open = before < window_us  # an earlier window may end just before this attempt
            piece_ends = np.append((last[1:] != last[:-1]) | ~can_open[1:] | (group[1:] != group[:-1]), True)
            keep = np.flatnonzero(can_open & piece_ends)
            yield pd.DataFrame({"_key": rows["_key"].to_numpy()[keep], "_block": rows["_block"].to_numpy()[keep], "_until": us[keep],
                                "_start": us[last[keep]], "_used": ends[keep] - last[keep], "_size": (ends - starts[group])[keep]})
    return run


def _entries(window_us: int):
    """The window that is open when each block begins, and its attempts so far, from the sorted rows of ``_exits``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = block = start = None
        used = size = 0
        left = True  # whether the window open at the end of the current block is known
        for rows in batches:
            out = []
            for k, b, until, opened, count, n in rows[["_key", "_block", "_until", "_start", "_used", "_size"]].itertuples(index=False, name=None):
                if (k, b) != (key, block):
                    if not left:
                        used += size  # the same window goes on
                    if k != key:
                        start, used = None, 0
                    key, block, size, left = k, b, n, False
                    out.append((k, b, start, used))
                if not left and (start is None or start + window_us < until):
                    start, used, left = opened, count, True
            yield pd.DataFrame({"_key": [r[0] for r in out], "_block": pd.array([r[1] for r in out], "Int64"),
                                "_open": pd.array([r[2] for r in out], "Int64"), "_so_far": pd.array([r[3] for r in out], "Int64")})
    return run


def _walk(window_us: int):
    """Decisions for rows that arrive sorted by (key, block, time, id), each with the window open when its block begins.

    The walk jumps window by window: the rows of a window are found with one
    binary search, so the Python loop runs once per window, not per row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None          # (key, block) of the previous batch's last row
        w, used = 0, 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            t, lim = pdf["_us"].to_numpy(np.int64), pdf["_limit"].to_numpy(np.int64)
            opened, so_far = pdf["_open"].to_numpy(np.int64), pdf["_so_far"].to_numpy(np.int64)
            key, block = pdf["_key"].to_numpy(), pdf["_block"].to_numpy()
            edges, _ = _block_edges(pdf)
            starts, pos = np.empty(n, np.int64), np.empty(n, np.int64)
            for i, end in zip(edges.tolist(), np.append(edges[1:], n).tolist(), strict=True):
                if (key[i], block[i]) != last:
                    w, used = int(opened[i]), int(so_far[i])
                while i < end:
                    if t[i] - w > window_us:
                        w, used = int(t[i]), 0
                    j = i + int(np.searchsorted(t[i:end], w + window_us, side="right"))
                    starts[i:j] = w
                    pos[i:j] = used + np.arange(1, j - i + 1)
                    used += j - i
                    i = j
                last = None
            last = (key[-1], block[-1])
            allowed = pos <= lim
            retry = np.where(allowed, np.nan, -((t - starts - window_us) // MINUTE_US))
            yield pd.DataFrame({"_id": pdf["_id"].to_numpy(), "_wstart": starts, "allowed": allowed,
                                "retry_minutes": pd.array(retry, dtype="Int32")})
    return run


def throttle(attempts: DataFrame, key_cols: list[str], limits: Column, window: dt.timedelta,
             id_col: str = "attempt_id", ts_col: str = "attempted_at") -> DataFrame:
    """Per-attempt throttle decision: window_start, allowed, retry_minutes.

    ``limits`` is a Column giving each attempt's limit (it may depend on the
    attempt kind, which should then be part of ``key_cols``)."""
    window_us = int(window.total_seconds() * 1_000_000)
    key = F.concat_ws("\x01", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key_cols])
    us = F.unix_micros(ts_col)
    rows = attempts.select(F.col(id_col).alias("_id"), us.alias("_us"), key.alias("_key"), limits.cast("long").alias("_limit"),
                           F.floor(us / (window_us * WINDOWS_PER_BLOCK)).alias("_block"))
    # an address with most attempts is spread over many tasks, block by block; only a few numbers of each block meet in one
    exits = (rows.select("_key", "_block", "_us").repartition("_key", "_block").sortWithinPartitions("_key", "_block", "_us")
             .mapInPandas(_exits(window_us), "_key string, _block long, _until long, _start long, _used long, _size long"))
    entries = (exits.repartition("_key").sortWithinPartitions("_key", "_block", "_until")
               .mapInPandas(_entries(window_us), "_key string, _block long, _open long, _so_far long"))
    out = (rows.join(entries, ["_key", "_block"]).withColumn("_open", F.coalesce("_open", F.lit(NEVER_US)))
           .repartition("_key", "_block").sortWithinPartitions("_key", "_block", "_us", "_id")
           .mapInPandas(_walk(window_us), "_id long, _wstart long, allowed boolean, retry_minutes int"))
    return out.select(F.col("_id").alias(id_col), F.timestamp_micros("_wstart").alias("window_start"),
                      "allowed", "retry_minutes")
