"""Who holds each unique key of a table, and which rows stand below which, from change to change.

A key that is taken now may be free later, once its holder has moved to another
key, which may itself have been taken until then.  So changes that touch the
same row or the same key must be decided one after the other, and all others
need not wait for them.  Changes are put into groups that share no row and no
key, however long their chains of hand-overs are; each group then settles its
changes in order, remembering only which row holds which key.

In a hierarchy a row may go once nothing is below it, and nothing may be put
below a row that is gone.  So a row that some change wants to delete is in one
group with all that ever stand below it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.components import connected_components
from bazaar.session import materialise

BEFORE_ALL = -1  # the change that brought the rows that are in the table already

EVENT_COLUMNS = ["change_id", "action", "row", "key", "off", "fault", "moves", "above"]


def _whole(events: DataFrame) -> DataFrame:
    """``events`` with all columns; without ``moves`` and ``above`` nothing is put anywhere."""
    absent = {"moves": F.lit(False), "above": F.lit(None).cast("bigint")}
    return events.select(*[absent[c].alias(c) if c not in events.columns else F.col(c) for c in EVENT_COLUMNS])


def _row_token(row: Column) -> Column:
    return F.concat(F.lit("row "), row.cast("string"))


class Holders:
    """Rows of one group with their keys and places, changed one by one."""

    def __init__(self, taken: str):
        self.taken = taken
        self.key: dict[int, str | None] = {}
        self.active: dict[int, bool] = {}
        self.rows: dict[str, set[int]] = {}
        self.above: dict[int, int] = {}
        self.below: Counter[int] = Counter()
        self.gone: set[int] = set()

    def _hold(self, row: int, key: str | None) -> None:
        self._leave(row)
        self.key[row] = key
        if key is not None:
            self.rows.setdefault(key, set()).add(row)

    def _leave(self, row: int) -> None:
        old = self.key.pop(row, None)
        if old is not None:
            self.rows[old].discard(row)

    def _put_below(self, row: int, above: int | None) -> None:
        old = self.above.pop(row, None)
        if old is not None:
            self.below[old] -= 1
        if above is not None:
            self.above[row] = above
            self.below[above] += 1

    def apply(self, change_id: int, action: str, row: int | None, key: str | None, off: bool, fault: str | None,
              moves: bool, above: int | None) -> str | None:
        """Make one change, or tell why not."""
        if action == "stored":
            self._hold(row, key)
            self._put_below(row, above)
            self.active[row] = not off
            return None
        if action == "create":
            row = -1 - change_id  # no other change can name it
        elif row not in self.active:
            return "unknown" if action in ("update", "deactivate") else "not_found"
        elif action == "delete":
            if self.below[row]:
                return "has_children"
            if fault is not None:
                return fault
            self._leave(row)
            self._put_below(row, None)
            self.gone.add(row)
            del self.active[row]
            return None
        elif not self.active[row]:
            return "inactive"
        if key is not None and self.rows.get(key, set()) - {row}:
            return self.taken
        if fault is not None:
            return fault
        if moves and above in self.gone:
            return "parent_missing"
        if key is not None:
            self._hold(row, key)
        if moves:
            self._put_below(row, above)
        self.active[row] = not off
        return None


def settle(table: DataFrame, events: DataFrame, fold: Column, taken: str) -> DataFrame:
    """(change_id, reason) of every event, as if they came one at a time; null where it is accepted.

    ``table`` has the rows' ``row`` id, ``key`` and ``off`` (inactive: refuses
    changes).  ``events`` (change_id, action, row, key, off, fault) create, update,
    deactivate or delete a row; a null key leaves the row's own.  A change is
    refused for an unknown row, an inactive one, a key that another row holds
    (``taken``), or else for its own ``fault``.  ``fold`` compares keys: it is a
    column made of ``key``.

    Where ``table`` has ``above``, the row that each row stands below, an event
    that ``moves`` its row puts it below ``above`` (null: below none).  A row with
    others below it is not deleted (has_children), and none is put below a
    deleted one (parent_missing)."""
    ranked = "above" in table.columns
    events = materialise(_whole(events), "events")
    stored = _whole(table.select("*", F.lit(BEFORE_ALL).cast("bigint").alias("change_id"), F.lit("stored").alias("action"), F.lit(None).cast("string").alias("fault")))
    rows = events.where("row is not null").select("row").distinct()
    keys = events.where("key is not null").select(fold.alias("_fold")).distinct()
    touched = stored.join(rows, "row", "left_semi").select(*EVENT_COLUMNS).union(
        stored.join(rows, "row", "left_anti").withColumn("_fold", fold).join(keys, "_fold", "left_semi").select(*EVENT_COLUMNS))
    ending = events.where("action = 'delete' and row is not null").select(F.col("row").alias("above")).distinct()
    if ranked:
        touched = touched.union(stored.join(ending, "above", "left_semi").select(*EVENT_COLUMNS)).distinct()
    every = materialise(touched.union(events).withColumn("_fold", fold), "events")
    # equal keys may be written differently: one spelling stands for all
    spelling = every.where("key is not null").groupBy("_fold").agg(F.min(F.collate("key", "UTF8_BINARY")).alias("_spelling"))
    every = materialise(every.drop("key").join(spelling, "_fold", "left").withColumnRenamed("_spelling", "key").select(*EVENT_COLUMNS), "events")
    row, key = _row_token(F.col("row")), F.concat(F.lit("key "), F.col("key"))
    own = F.coalesce(row, key, F.concat(F.lit("change "), F.col("change_id").cast("string")))
    links = every.where("row is not null and key is not null").select(row.alias("u"), key.alias("v"))
    if ranked:
        links = links.union(every.join(ending, "above", "left_semi").select(own, _row_token(F.col("above"))))
    groups = connected_components(links)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, holders = None, Holders(taken)
        for b in batches:
            ids, reasons = [], []
            for g, change_id, action, row, key, off, fault, moves, above in b.itertuples(index=False, name=None):
                if g != group:
                    group, holders = g, Holders(taken)
                reason = holders.apply(change_id, action, int(row) if row else None, key, off, fault, moves, int(above) if above else None)
                if action != "stored":
                    ids.append(change_id)
                    reasons.append(reason)
            yield pd.DataFrame({"change_id": pd.array(ids, "Int64"), "reason": pd.array(reasons, "string")})

    placed = every.withColumn("_own", own).join(groups, F.col("_own") == F.col("vertex"), "left")
    return materialise(placed.select(F.coalesce("root", "_own").alias("_group"), "change_id", "action", F.col("row").cast("string").alias("row"), "key",
                                     F.coalesce("off", F.lit(False)).alias("off"), "fault", F.coalesce("moves", F.lit(False)).alias("moves"), F.col("above").cast("string").alias("above"))
                       .repartition("_group").sortWithinPartitions("_group", "change_id")
                       .mapInPandas(decide, "change_id bigint, reason string"), "settled")
