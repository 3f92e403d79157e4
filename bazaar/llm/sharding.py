"""Shards of nearly equal bytes that never separate equal texts.

Groups of equal texts are put in order of size, largest first, and cut into
consecutive shards.  The smallest capacity that still suffices is found by
binary search, filling shards greedily to check each try.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.exact_copies import text_digest
from bazaar.llm.numbering import number_rows
from bazaar.session import materialise

ROW_OVERHEAD = 8


def cut_points(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """Where shards 1, 2, ... begin, as (group size, number of such groups before the cut).

    ``sizes`` has (group size, groups of that size), largest first.  Each shard
    gets the smallest capacity with which the groups left still fit into the
    shards left; so one huge group does not leave the last shards empty."""
    value = [s for s, _ in sizes]
    count_before = [0, *accumulate(n for _, n in sizes)]
    bytes_before = [0, *accumulate(s * n for s, n in sizes)]
    total, groups = bytes_before[-1], count_before[-1]

    def weight(position: int) -> int:
        run = min(bisect_right(count_before, position) - 1, len(value) - 1)
        return bytes_before[run] + (position - count_before[run]) * value[run]

    def filled(position: int, capacity: int) -> int:
        limit = weight(position) + capacity
        if limit >= total:
            return groups
        run = bisect_right(bytes_before, limit) - 1
        return count_before[run] + (limit - bytes_before[run]) // value[run]

    def fits(position: int, capacity: int, left: int) -> bool:
        for _ in range(left):
            position = filled(position, capacity)
        return position == groups

    cuts, position = [], 0
    for left in range(shards, 1, -1):
        low, high = (total - weight(position)) // left, total - weight(position)
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if fits(position, middle, left) else (middle + 1, high)
        position = filled(position, low)
        if position == groups:
            break
        run = bisect_right(count_before, position) - 1
        cuts.append((value[run], position - count_before[run]))
    return cuts


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 8 for the row; null text counts as
    empty.  Rows whose texts are equal but for the case of A-Z share a shard.
    ``slot`` counts from 0 in each shard.  ``grown_shard`` is null: adding a
    shard moves the cuts.  Ids may be null or repeat; an empty table gives an
    empty result.

    Only the distinct group sizes reach the driver.  There are at most
    sqrt(2 x total bytes) of them, and far fewer in practice."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialise(docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32"), text_digest(text).alias("digest")), "sizes")
    groups = materialise(rows.groupBy("digest").agg(F.sum("size").alias("group_bytes")), "groups")
    sizes = [tuple(r) for r in groups.groupBy("group_bytes").count().orderBy(F.desc("group_bytes")).collect()]
    cuts = cut_points(sizes, shards) if sizes else []

    # only groups as large as one at a cut need their place among their equals
    split = sorted({size for size, _ in cuts})
    placed = (number_rows(groups.where(F.col("group_bytes").isin(split)), "group_bytes", ["digest"], "place")
              .union(groups.where(~F.col("group_bytes").isin(split)).withColumn("place", F.lit(0).cast("long"))))
    shard = F.lit(0)
    for size, place in cuts:
        past = (F.col("group_bytes") < size) | ((F.col("group_bytes") == size) & (F.col("place") >= place))
        shard = shard + past.cast("int")
    chosen = placed.select(F.col("digest").alias("of"), shard.alias("shard"))
    dealt = materialise(rows.join(chosen, F.col("digest") == F.col("of")).drop("of", "digest"), "shards")
    return number_rows(dealt, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
