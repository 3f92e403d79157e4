"""Mixing sources to target weights with pivotal dependent rounding.

Every document of a source is wanted the same number of times, rarely a whole
number.  The fraction is a probability of one more copy.  Documents are paired,
and probability moves between the two at random until one of them is 0 or 1;
whoever is left over meets the next.  What moves is weighted by length, so the
expected words of a source stay as they were at every step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm import bloom
from bazaar.llm.numbering import number_rows
from bazaar.llm.text import count_words, mix
from bazaar.session import materialise

MAX_COPIES = 3
ROWS_PER_GROUP = 50_000
FAN_IN = 64
CORRECTIONS = 3


def word_targets(sizes: list[tuple[str | None, int]], weights: tuple[int, ...] = (1, 2, 3), most: float = MAX_COPIES) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code point order, null last, take the weights in turn and share
    all words by them.  A target stops at ``most`` times the source's own
    words; what is over goes to the others by weight."""
    order = sorted(sizes, key=lambda x: (x[0] is None, x[0] or ""))
    weight = {s: weights[k % len(weights)] for k, (s, _) in enumerate(order)}
    size = dict(order)
    target: dict[str | None, float] = {}
    left, free = float(sum(size.values())), set(size)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > most * size[s]}
        if not full:
            return target | {s: weight[s] * share for s in free}
        target |= {s: float(most * size[s]) for s in full}
        left -= sum(most * size[s] for s in full)
        free -= full
    return target


def _chance(row: np.ndarray, seed: int) -> np.ndarray:
    """A number in [0, 1) for each row, the same in every run."""
    return (mix(row.astype(np.uint64) * np.uint64(2 * seed + 1) + np.uint64(seed)) >> np.uint64(11)) / float(1 << 53)


def round_pivotal(share: np.ndarray, size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Probabilities turned into 0 or 1, all but one at most; keeps sum(share * size)."""
    out = share.copy()
    open_at = -1
    for k in np.flatnonzero((share > 0) & (share < 1) & (size > 0)).tolist():
        if open_at < 0:
            open_at = k
            continue
        i, j, ratio = open_at, k, size[k] / size[open_at]
        up, down = min(1 - out[i], out[j] * ratio), min(out[i], (1 - out[j]) * ratio)
        i_rises = chance[k] * (up + down) < down
        step = up if i_rises else -down
        first_done = step == (1 - out[i]) if i_rises else -step == out[i]
        out[i], out[j] = out[i] + step, out[j] - step / ratio
        if first_done:
            out[i], open_at = float(i_rises), j
            if not 1e-12 < out[j] < 1 - 1e-12:
                out[j], open_at = round(out[j]), -1
        else:
            out[j] = float(not i_rises)
            if not 1e-12 < out[i] < 1 - 1e-12:
                out[i], open_at = round(out[i]), -1
    return out


def _round_groups(rows: DataFrame, groups: int, level: int) -> DataFrame:
    def rounded(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["order", "row"], ignore_index=True)
        batch["share"] = round_pivotal(batch["share"].to_numpy(), batch["size"].to_numpy(float), _chance(batch["order"].to_numpy(), level + 1))
        return batch

    dealt = rows.withColumn("part", F.pmod("order", F.lit(groups)))
    return dealt.groupBy("source", "part").applyInPandas(rounded, dealt.schema).drop("part")


def with_word_counts(docs: DataFrame, text_col: str, keep: dict[str, str]) -> DataFrame:
    """The columns ``keep`` (name: column) of every row, its number of words and a hash of its whole text."""
    plan = docs.select(*[F.col(c).alias(n) for n, c in keep.items()], F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text_to_count"))
    schema = ", ".join(f"{n} {plan.schema[n].dataType.simpleString()}" for n in [*keep, "text_hash"]) + ", size bigint"

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(count_words(b.columns[-1]))], [*b.schema.names[:-1], "size"])

    return plan.mapInArrow(counted, schema)


def copies_to_take(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """For every row: doc_id, size, source_size, target, taken, copies, text_hash, source.

    ``copies`` (0 to 3) is how often the mix takes the row and ``taken`` its
    words in all.  Reruns give the same choice.  Null text has no words; rows
    without words are never taken.  Null is a source of its own; ids may repeat
    or be null.  Sources are few enough to list on the driver."""
    counted = materialise(with_word_counts(docs, text_col, {"doc_id": id_col, "source": source_col})
                          .withColumns({"row": F.monotonically_increasing_id(), "order": F.xxhash64("doc_id", "text_hash")}), "words")
    totals = [(r[0], r[1]) for r in counted.groupBy("source").agg(F.sum("size")).collect()]
    targets = word_targets(totals)
    spark = docs.sparkSession
    plan = spark.createDataFrame([(s, int(n), float(targets[s]), targets[s] / n if n else 0.0) for s, n in totals],
                                 "of string, source_size long, target double, wanted double")
    rows = counted.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumn("share", F.when(F.col("size") > 0, F.col("wanted") - F.floor("wanted")).otherwise(0.0))

    groups, level, done = counted.count() // ROWS_PER_GROUP + 1, 0, None
    narrow = rows.select("row", "order", "source", "size", "share")
    while True:
        narrow = materialise(_round_groups(narrow, groups, level), "rounding")
        is_open = (F.col("share") > 0) & (F.col("share") < 1)
        if groups == 1:  # one row a source at most is left: it is taken by its own chance
            luck = F.pmod(F.xxhash64("order"), F.lit(1 << 30)) / (1 << 30)
            narrow = narrow.withColumn("share", F.when(is_open, (luck < F.col("share")).cast("double")).otherwise(F.col("share")))
        settled = narrow.where((F.col("share") <= 0) | (F.col("share") >= 1)).select(F.col("row").alias("at"), F.col("share").alias("more"))
        done = settled if done is None else done.union(settled)
        if groups == 1:
            break
        narrow, groups, level = narrow.where(is_open), groups // FAN_IN + 1 if groups > FAN_IN else 1, level + 1
    copies = (F.floor("wanted") * (F.col("size") > 0).cast("int") + F.col("more")).cast("int")
    rounded = materialise(rows.join(done, F.col("row") == F.col("at")).withColumn("copies", copies).drop("at", "more", "share", "wanted", "order"), "rounded")
    for _ in range(CORRECTIONS):
        rounded = _closer(rounded)
    return rounded.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "text_hash", "source")


def _closer(rows: DataFrame) -> DataFrame:
    """The last fraction of a source is decided by chance, which may leave it off by up to one long document.

    One copy more, or less, of the document whose length is nearest to what is missing mends that."""
    gaps = rows.groupBy(F.col("source").alias("of")).agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
    off = F.abs(F.col("size") - F.abs("gap"))
    may = F.when(F.col("gap") > 0, F.col("copies") < MAX_COPIES).otherwise(F.col("copies") > 0)
    mends = (rows.join(F.broadcast(gaps), F.col("source").eqNullSafe(F.col("of"))).where(may & (off < F.abs("gap")))
             .groupBy("source").agg(F.min_by(F.struct("row", F.signum("gap").cast("int").alias("step")), F.struct(off, "row")).alias("mend"))
             .select(F.col("mend.row").alias("at"), "mend.step"))
    return rows.join(F.broadcast(mends), F.col("row") == F.col("at"), "left").withColumn("copies", F.col("copies") + F.coalesce("step", F.lit(0))).drop("at", "step")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with every row as often as the mix takes it; all columns unchanged.

    Rows that share id and text count as one document, whose copies are dealt
    out to them as evenly as goes.  Most rows of a source are taken equally often;
    a filter tells which may not be, and only their texts are shuffled."""
    counted = copies_to_take(docs, id_col, text_col, source_col)
    chosen = materialise(counted.groupBy(F.col("doc_id").alias("mix_id"), F.col("text_hash").alias("mix_hash"))
                         .agg(F.sum("copies").alias("mix_copies"), F.count("*").alias("mix_rows"), F.first("source").alias("mix_source")), "chosen")
    usual = materialise(chosen.where("mix_rows = 1").groupBy("mix_source", "mix_copies").agg(F.count("*").alias("n"))
                        .groupBy(F.col("mix_source").alias("of")).agg(F.max_by("mix_copies", F.struct("n", "mix_copies")).alias("usual")), "usual")
    in_source = F.col("mix_source").eqNullSafe(F.col("of"))
    unusual = chosen.join(F.broadcast(usual), in_source, "left").where("mix_rows > 1 or mix_copies <> usual").select(F.xxhash64("mix_id", "mix_hash").alias("document"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"),
                        F.col(source_col).alias("mix_source")).withColumn("document", F.xxhash64("id", "hash"))
    marked = bloom.passes(whole, "document", bloom.build(unusual, "document"), "maybe")
    out = marked.where("not maybe").join(F.broadcast(usual), in_source).select("whole", F.col("usual").alias("times"))

    def taken(rows: DataFrame) -> DataFrame:
        return marked.where("maybe").drop("mix_source").join(rows.where("mix_copies > 0"), F.col("id").eqNullSafe(F.col("mix_id")) & (F.col("hash") == F.col("mix_hash")))

    out = out.union(taken(chosen.where("mix_rows = 1")).select("whole", F.col("mix_copies").alias("times")))
    repeated = chosen.where("mix_rows > 1")
    if not repeated.isEmpty():
        rows = materialise(taken(repeated).withColumn("row", F.monotonically_increasing_id()), "repeated")
        out = out.union(number_rows(rows, "document", ["row"], "number").select(
            "whole", F.floor(F.col("mix_copies") / F.col("mix_rows")) + (F.col("number") < F.col("mix_copies") % F.col("mix_rows")).cast("long")))
    return out.where("times > 0").select("whole", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("whole.*")
