"""Near copies of texts found by minhashes, with tensored bands.

Two texts with similarity s agree in a minhash with chance s.  Each text has two
small collections of bands, four minhashes each, and every pair of a band from
the one with a band from the other is a table key.  20 + 20 bands thus make 400
keys of eight minhashes from only 160 minhashes, where keys of their own would
take 3200.  Texts that meet under a key are confirmed on their whole sets.

A pair with similarity 0.8 has some key in common but for once in 20,000
times, and one with 0.9 but for once in a billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm import bloom
from bazaar.llm.near_copies import ALL, Likeness, meet_apart, whole_runs
from bazaar.llm.text import mix, shingle_sets
from bazaar.operators.components import connected_components
from bazaar.session import materialise

BANDS = 20
ROWS = 4
MINHASHES = 2 * BANDS * ROWS
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, MINHASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Pairs agree in fewer minhashes than expected by this many standard deviations once in 300,000 times.
DEVIATIONS = 4.5
ROWS_AT_ONCE = 256
ODD_BITS = 10
SKETCH_ENDS = np.cumsum([8, MINHASHES, (1 << ODD_BITS) // 8, 2 * BANDS * 4])
LEADS = 4
ROUNDS_OF_LEADS = 2


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """The minhashes of some sets of 64-bit hashes, none of them empty."""
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(every * f, starts) for f in FACTORS], 1)


def bands_of(least: np.ndarray) -> np.ndarray:
    """The bands of both collections, each as one hash of its minhashes and its place."""
    rows = mix(least).reshape(len(least), 2 * BANDS, ROWS)
    weights = np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return mix((rows * weights).sum(2) + np.arange(2 * BANDS, dtype=np.uint64))


def sketch_of(least: np.ndarray, bands: np.ndarray, shingles: np.ndarray) -> bytes:
    """The size of a set, one byte of each of its minhashes, for 1024 groups of shingles whether their number is odd, and half of each band's hash."""
    odd = np.bincount((mix(shingles) >> np.uint64(64 - ODD_BITS)).astype(np.int64), minlength=1 << ODD_BITS) & 1
    return np.int64(len(shingles)).tobytes() + (mix(least) >> np.uint64(56)).astype(np.uint8).tobytes() + np.packbits(odd).tobytes() + bands.astype(np.uint32).tobytes()


class Sketches:
    """Sketches of many sets, to tell which pairs may be linked."""

    def __init__(self, column: pa.Array, like: Likeness):
        rows = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), SKETCH_ENDS[-1])
        size, self.marks, odd, bands = np.split(rows, SKETCH_ENDS[:-1], 1)
        self.size, self.odd, self.bands = size.copy().view(np.int64)[:, 0], odd.copy().view(np.uint64), bands.copy().view(np.uint32)
        self.like, share = like, like.percent / 100
        self.least = int(MINHASHES * share - DEVIATIONS * np.sqrt(MINHASHES * share * (1 - share)))

    def may_link(self, i: np.ndarray, other: "Sketches", j: np.ndarray) -> np.ndarray:
        """Whether sets ``i`` may be linked with the others' ``j``: they agree in enough minhashes, and the odd groups of one set
        that are even in the other, each of which has a shingle in one set only, are not too many."""
        likely = (self.marks[i] == other.marks[j]).sum(1) >= self.least
        differ = np.bitwise_count(self.odd[i[likely]] ^ other.odd[j[likely]]).sum(1, dtype=np.int64)
        likely[likely] = differ <= self.like.most_different(self.size[i[likely]] + other.size[j[likely]])
        return likely

    def first_key(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Half of the first table key that sets ``i`` have in common with ``j``."""
        same = self.bands[i] == self.bands[j]
        rows = np.arange(len(i))
        left, right = (self.bands[i][:, half][rows, same[:, half].argmax(1)] for half in (slice(BANDS), slice(BANDS, None)))
        return left ^ right


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return np.array([shingles.sum(), mix(shingles).sum()], np.uint64).tobytes()


def _signatures(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, size, set_key, bands, sketch) of every row."""
    names = ["doc_id", "size", "set_key", "bands", "sketch"]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first in range(0, b.num_rows, ROWS_AT_ONCE):
                some = b.slice(first, ROWS_AT_ONCE)
                size, keys, bands, sketches, held = [], [], [], [], []

                def flush() -> None:
                    if held:
                        least = minhashes(held)
                        hashes = bands_of(least)
                        bands.extend(r.tobytes() for r in hashes)
                        sketches.extend(map(sketch_of, least, hashes, held))
                        held.clear()

                for _, s in shingle_sets(some.column(1), words):
                    size.append(len(s))
                    keys.append(_set_key(s) if len(s) else None)
                    if len(s):
                        held.append(s)
                    else:
                        flush()
                        bands.append(None)
                        sketches.append(None)
                    if sum(map(len, held)) > 1 << 14:
                        flush()
                flush()
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(size, pa.int64()), *(pa.array(c, pa.binary()) for c in (keys, bands, sketches))], names)

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return materialise(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(signed, f"doc_id {kind}, size bigint, set_key binary, bands binary, sketch binary"), "minhashes")


def _table_keys(sets: DataFrame) -> DataFrame:
    """(key, set_id) of the table keys that several sets have.

    A key can only be shared where both its bands are, so bands that one set
    alone has are dropped before any pairs are formed."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bands = np.frombuffer(b"".join(b.column(1).to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(b.column(0).to_numpy(), 2 * BANDS)), pa.array(bands),
                                              pa.array(np.tile(np.arange(2 * BANDS, dtype=np.int32), b.num_rows))], ["set_id", "band", "place"])

    bands = materialise(sets.select("set_id", "bands").mapInArrow(split, "set_id bigint, band bigint, place int"), "bands")
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    left, right = (F.collect_list(F.when(half, F.col("band"))) for half in (F.col("place") < BANDS, F.col("place") >= BANDS))
    both = bands.join(shared, "band", "left_semi").groupBy("set_id").agg(left.alias("left"), right.alias("right"))
    keys = (both.select("set_id", F.explode("left").alias("one"), "right").select("set_id", "one", F.explode("right").alias("other"))
            .select(F.col("one").bitwiseXOR(F.col("other")).alias("key"), "set_id"))
    return materialise(keys, "keys")


def _confirmed(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, like: Likeness, id_col: str, text_col: str) -> DataFrame:
    """(u, v) of the ``pairs`` (a, b) whose whole sets are similar enough."""
    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            every = np.arange(b.num_rows)
            keep = pa.array(Sketches(b.column(2), like).may_link(every, Sketches(b.column(3), like), every))
            yield pa.RecordBatch.from_arrays([b.column(0).filter(keep), b.column(1).filter(keep)], ["a", "b"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, s in shingle_sets(b.column(0), words):
                if len(s):
                    yield pa.RecordBatch.from_arrays([pa.array([_set_key(s)], pa.binary()), pa.array([s.tobytes()], pa.binary())], ["set_key", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = []
            for x, y in zip(b.column(2), b.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                keep.append(int((both[1:] == both[:-1]).sum()) >= like.least_shared(len(x), len(y)))
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([b.column(0).filter(keep), b.column(1).filter(keep)], ["u", "v"])

    def beside(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
        one = pairs.join(values.select(F.col("set_id").alias("a"), F.col(column).alias("x")), "a")
        return one.join(values.select(F.col("set_id").alias("b"), F.col(column).alias("y")), "b").select("a", "b", "x", "y")

    close = materialise(beside(pairs, sets, "sketch").mapInArrow(agree, "a bigint, b bigint"), "close")
    asked = close.select(F.col("a").alias("set_id")).union(close.select("b")).distinct()
    asked = materialise(sets.join(asked, "set_id", "left_semi").select("set_id", "set_key", "first_id", F.xxhash64("first_id").alias("hash")), "asked")
    # few texts are asked for: the filter keeps all others out of the shuffle
    texts = bloom.passes(docs.select(F.col(text_col).alias("text"), F.xxhash64(id_col).alias("hash")), "hash", bloom.build(asked, "hash"), "maybe").where("maybe")
    whole = materialise(texts.select("text").mapInArrow(keyed, "set_key binary, shingles binary")
                        .join(asked, "set_key").groupBy("set_id").agg(F.first("shingles").alias("shingles")), "sets")
    return materialise(beside(close, whole, "shingles").mapInArrow(compare, "u bigint, v bigint"), "links")


def _similar_apart(parts: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """Distinct pairs (a, b) of sets with different labels that meet in ``parts`` (key, set_id, label, role, part) and may be linked.

    Near copies share dozens of table keys; a pair is given out under the first of them only."""
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in whole_runs(batches, "key"):
            key, own, label, role, part = (b.column(c).to_numpy() for c in ("key", "set_id", "label", "role", "part"))
            sketches, part = Sketches(b.column("sketch"), like), part.astype(np.uint32)
            at, end = np.arange(len(key)), np.searchsorted(key, key, "right")
            step = 1
            while len(at := at[at + step < end[at]]):  # each row with the row ``step`` further on under its key
                other = at + step
                near = at[(label[at] != label[other]) & ((role[at] == ALL) | (role[at] != role[other]))]
                near = near[sketches.may_link(near, sketches, near + step)]
                near = near[sketches.first_key(near, near + step) == part[near]]
                if len(near):
                    x, y = own[near], own[near + step]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])
                step += 1

    rows = parts.join(sets.select("set_id", "sketch"), "set_id").repartition("key").sortWithinPartitions("key")
    return materialise(rows.mapInArrow(paired, "a bigint, b bigint").distinct(), "pairs")


def _pairs_with_leads(keys: DataFrame, turn: int) -> DataFrame:
    """Distinct pairs (a, b) of each set with the few leads that it shares most ``keys`` (key, set_id, label) with and is apart from.

    Each key is led by one of its sets, by another one in another ``turn``."""
    chance = F.xxhash64("set_id", F.lit(turn))
    leads = keys.groupBy("key").agg(F.min_by(F.struct(F.col("set_id").alias("lead"), F.col("label").alias("led")), chance).alias("l")).select("key", "l.*")
    met = keys.join(leads, "key").where("label <> led").groupBy("set_id", "lead").agg(F.count("*").alias("times"))
    nearest = Window.partitionBy("set_id").orderBy(F.desc("times"), "lead")
    return (met.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= LEADS)
            .select(F.least("set_id", "lead").alias("a"), F.greatest("set_id", "lead").alias("b")).distinct())


def near_copy_groups(docs: DataFrame, percent: int = 80, words: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: doc_id, n_shingles, component_id, kept.

    A text is the set of its runs of ``words`` lower-cased words (of all its
    words if it has fewer).  Two texts are linked when the shared shingles are at
    least ``percent`` of all shingles of both; ``component_id`` is the smallest
    id that links lead to, the row's own included, and the row with that id is
    ``kept``.  Texts without words are linked with nothing.  Ids are whole
    numbers; a row with a null id is not linked, has no component and is kept.

    Equal sets count once.  Each key is led by one of its sets, and each set is first
    compared with the few leads that it shares most keys with, then with other leads,
    which joins most groups however large they are; then all sets under a key that
    are still apart are compared, in blocks."""
    like = Likeness(percent)
    signatures = _signatures(docs, words, id_col, text_col)
    sets = materialise(signatures.where("doc_id is not null and set_key is not null").groupBy("set_key")
                       .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
                       .withColumn("set_id", F.monotonically_increasing_id()), "distinct")
    labelled = apart = _table_keys(sets).withColumn("label", F.col("set_id"))
    links = tried = None
    for turn in range(ROUNDS_OF_LEADS):
        pairs = _pairs_with_leads(apart, turn)
        pairs = materialise(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        found = _confirmed(docs, sets, pairs, words, like, id_col, text_col)
        links, tried = (found, pairs) if tried is None else (links.union(found), tried.union(pairs))
        groups = connected_components(links)
        # merged sets stay apart only from those under a key that has another label
        labelled = (apart.select("key", "set_id").join(groups, F.col("set_id") == F.col("vertex"), "left")
                    .select("key", "set_id", F.coalesce("root", "set_id").alias("label")))
        labelled = materialise(labelled, "labelled")
        mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
        apart = materialise(labelled.join(mixed, "key", "left_semi"), "apart")
    rest = _similar_apart(meet_apart(apart), sets, like).join(tried, ["a", "b"], "left_anti")
    groups = connected_components(links.union(_confirmed(docs, sets, rest, words, like, id_col, text_col)))
    members = sets.join(groups, F.col("set_id") == F.col("vertex"), "left").select("set_key", "first_id", F.coalesce("root", "set_id").alias("root"))
    smallest = members.groupBy(F.col("root").alias("group_root")).agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, F.col("root") == F.col("group_root")).select(F.col("set_key").alias("of"), "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (signatures.join(named, F.col("set_key") == F.col("of"), "left")
            .select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
