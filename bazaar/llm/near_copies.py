"""Near copies of texts: groups linked by the Jaccard similarity of their word shingles.

Shingles are hashed into groups, and the counts of the groups make a text a
point.  The shingles that two texts share cannot be more than the sum of the
smaller counts, so a tree of bounding boxes over the points rules out most
pairs without their texts, and only what survives is compared exactly.

One tree over the whole corpus would have to visit most of its leaves.  So
texts first meet by a part of their shingles: similar sets differ in few
shingles, and with more parts than that some part must be wholly the same.

A part that very many texts share is dealt out in blocks, so that no task holds
them all.  There each text first meets a few leads of the part, which joins most
of a large group; then blocks meet whose texts are still apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm import bloom
from bazaar.llm.text import mix, shingle_sets
from bazaar.operators.components import connected_components
from bazaar.session import materialise

GROUP_BITS = 6
GROUPS = 1 << GROUP_BITS
FINE_BITS = 9
LEAF = 32
CLASS_RATIO = 1.5
WIDESPREAD = 4096
LUMP = 1 << 17
BLOCK = 2048
LEADS = 8
FIRST_KEYS = 8
# How a set meets the others of its block: all of them, those of the other side, or as a lead that all are compared with.
ALL, LEFT, RIGHT, LEAD = range(4)


class Likeness:
    """Similarity of at least percent / 100, kept in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent

    def least_shared(self, a, b):
        """Shingles that two sets of these sizes must share."""
        return -(-(self.percent * (a + b)) // (100 + self.percent))

    def most_different(self, total: int) -> int:
        """Shingles in only one of two linked sets whose sizes add up to ``total``."""
        return total * (100 - self.percent) // (100 + self.percent)

    def size_classes(self, n: int) -> list[tuple[int, int]]:
        """(class, largest size in it) that a set of ``n`` meets its partners in: its own, and the next if a partner may lie there."""
        edge, k = 1, 0
        while (top := max(edge + 1, int(edge * CLASS_RATIO))) <= n:
            edge, k = top, k + 1
        classes = [(k, top - 1)]
        if 100 * n >= self.percent * top:
            classes.append((k + 1, max(top + 1, int(top * CLASS_RATIO)) - 1))
        return classes


def _part_keys(shingles: np.ndarray, like: Likeness, classes: dict[int, list[tuple[int, int]]]) -> list[tuple[np.ndarray, int]]:
    """For each size class of a set: keys of its parts, and how many more of them it may leave out.

    Equal parts of sets in one class have equal keys, whose lowest bit tells
    the class from its neighbours.  There are ``spare`` more parts than linked
    sets need to have one in common, so they have more than ``spare`` in common.
    Hence each set may leave out ``spare`` parts, as long as all sets choose by
    one order: empty parts first, then those that most sets have."""
    n = len(shingles)
    if n not in classes:
        classes[n] = like.size_classes(n)
    sums, out = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))]), []
    for k, largest in classes[n]:
        differ = like.most_different(2 * largest)
        if not differ:  # so small that linked sets are equal
            continue
        spare = (differ + 1) // 3 + 1
        parts = differ + 1 + spare
        edges = np.searchsorted(shingles, (np.arange(parts) * (2.0 ** 64 / parts)).astype(np.uint64))
        edges = np.append(edges, n)
        empty = np.flatnonzero(edges[1:] == edges[:-1])[:spare]
        keep = np.delete(np.arange(parts), empty)
        keys = mix((sums[edges[keep + 1]] - sums[edges[keep]]) + mix(keep.astype(np.uint64) + np.uint64(k << 32)))
        out.append((keys & ~np.uint64(1) | np.uint64(k & 1), spare - len(empty)))
    return out


def _lumps(sets: Iterable[np.ndarray], shingles: int) -> Iterator[list[np.ndarray]]:
    """Successive sets in lists of about so many shingles, so that output stays small however many rows a batch has."""
    some, held = [], 0
    for s in sets:
        some.append(s)
        held += len(s)
        if held >= shingles:
            yield some
            some, held = [], 0
    if some:
        yield some


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _point(shingles: np.ndarray) -> tuple[bytes, bytes]:
    """Counts of the groups, in one byte each unless one is larger; and one bit for each of eight finer groups, whether its count is odd."""
    fine = np.bincount((mix(shingles) >> np.uint64(64 - FINE_BITS)).astype(np.int64), minlength=1 << FINE_BITS)
    counts = fine.reshape(GROUPS, -1).sum(1)
    return counts.astype(np.uint8 if counts.max() < 256 else np.uint32).tobytes(), np.packbits(fine & 1).tobytes()


def _points(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(c, np.uint8 if len(c) == GROUPS else np.uint32) for c in column.to_pylist()]).astype(np.int64)


def _odd_counts(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def most_shared(points: np.ndarray, odd: np.ndarray, i, j) -> np.ndarray:
    """Shingles that sets ``i`` and ``j`` can share at most.

    They share no more than the sum of the smaller counts, and wherever one
    count is odd and the other even, a shingle is in one of them only."""
    differ = np.bitwise_count(odd[i] ^ odd[j]).sum(-1, dtype=np.int64)
    return np.minimum(np.minimum(points[i], points[j]).sum(-1), (points[i].sum(-1) + points[j].sum(-1) - differ) // 2)


def _odd_groups(shingles: np.ndarray) -> bytes:
    """One bit for each of about as many groups as the set has shingles: whether its count is odd."""
    bits = max(3, len(shingles).bit_length())
    return np.packbits(np.bincount((mix(shingles) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) & 1).tobytes()


def surely_different(x: bytes, y: bytes) -> int:
    """Shingles that are surely in only one of two sets, by their ``_odd_groups``."""
    x, y = (np.unpackbits(np.frombuffer(v, np.uint8)) for v in (x, y))
    groups = min(len(x), len(y))
    return int(((x.reshape(groups, -1).sum(1) ^ y.reshape(groups, -1).sum(1)) & 1).sum())


def _signatures(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, size, set_id, counts, odd) of every row; equal sets have equal ids."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            size, ids, points = [], [], []
            for _, s in shingle_sets(b.column(1), words):
                size.append(len(s))
                ids.append(_set_id(s) if len(s) else None)
                points.append(_point(s))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(size, pa.int64()), pa.array(ids, pa.int64()),
                                              *(pa.array([p[k] for p in points], pa.binary()) for k in (0, 1))],
                                             ["doc_id", "size", "set_id", "counts", "odd"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return materialise(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(signed, f"doc_id {kind}, size bigint, set_id bigint, counts binary, odd binary"), "shingles")


def whole_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches of sorted rows cut anew so that no value of ``column`` is spread over two."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        if not b.num_rows:
            continue
        key = b.column(column).to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if held and (cut or held[0].column(column)[0].as_py() != key[0]):
            first = int(np.searchsorted(key, held[0].column(column)[0].as_py(), "right"))
            yield pa.Table.from_batches([*held, b.slice(0, first)]).combine_chunks().to_batches()[0]
            held, b, cut = [], b.slice(first), cut - first
        if cut > 0:
            yield b.slice(0, cut)
            b = b.slice(cut)
        if b.num_rows:
            held.append(b)
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _part_rows(*values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["key", "set_id", "spare", "sets"][:len(values)])


def count_sets(batches: Iterator[pa.RecordBatch], widespread: int = WIDESPREAD) -> Iterator[pa.RecordBatch]:
    """Distinct rows (key, set_id, spare) whose key more than one set has, with the number of its sets.

    Rows come sorted by key and set.  ``widespread`` stands for that many sets
    or more, so that no more rows than that are ever held back."""
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]  # the last key, while its sets are still few
    many: tuple[int, int] | None = None  # the last key and set, once its sets are many
    for b in batches:
        rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, b.columns, strict=True)]
        if not len(rows[0]):
            continue
        new = np.ones(len(rows[0]), bool)
        new[1:] = (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])
        new[0] = (rows[0][0], rows[1][0]) != many
        rows = [r[new] for r in rows]
        if not len(rows[0]):
            continue
        key = rows[0]
        times = np.diff(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])))
        sets = np.minimum(times, widespread)
        if many and many[0] == key[0]:
            sets[0] = widespread
        done = len(key)
        many = (key[-1], rows[1][-1])
        if sets[-1] < widespread:
            done, many = done - times[-1], None
        held = [r[done:] for r in rows]
        sets = np.repeat(sets, times)[:done]
        yield _part_rows(*(r[:done][sets > 1] for r in rows), sets[sets > 1].astype(np.int32))
    if len(held[0]) > 1:
        yield _part_rows(*held, np.full(len(held[0]), len(held[0]), np.int32))


def _shared_parts(docs: DataFrame, words: int, like: Likeness, text_col: str) -> DataFrame:
    """(key, set_id) of the parts by which sets may find their partners.

    Parts that only one set has are of no use.  Of the others every set leaves
    out as many as it may, the most widespread first; so texts that merely quote
    the same passages do not meet."""
    def parted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes: dict[int, list[tuple[int, int]]] = {}
        for b in batches:
            for some in _lumps((s for _, s in shingle_sets(b.column(0), words)), LUMP):
                rows = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
                for s in some:
                    for keys, spare in _part_keys(s, like, classes) if len(s) else ():
                        rows.append((keys, np.full(len(keys), _set_id(s)), np.full(len(keys), spare, np.int32)))
                keys, ids, spares = map(np.concatenate, zip(*rows, strict=True))
                yield _part_rows(keys.view(np.int64), ids, spares)

    parts = docs.select(text_col).mapInArrow(parted, "key bigint, set_id bigint, spare int")
    shared = parts.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(count_sets, "key bigint, set_id bigint, spare int, sets int")
    order = Window.partitionBy("set_id", F.col("key").bitwiseAND(1)).orderBy(F.desc("sets"), "key")
    return materialise(shared.withColumn("place", F.row_number().over(order)).where("place > spare").select("key", "set_id"), "parts")


def distinct_meetings(parts: DataFrame) -> DataFrame:
    """``parts`` (key, set_id; distinct) with one key for each group of sets that have it in common.

    Near copies share dozens of parts.  Under parts that the same sets have, the
    same pairs would meet each time; sets alone under a key meet nobody."""
    members = (F.bit_xor(F.xxhash64("set_id", F.lit(seed))).alias(f"members_{seed}") for seed in (1, 2))
    meetings = (parts.groupBy("key").agg(F.count("*").alias("sets"), *members).where("sets > 1")
                .groupBy("sets", "members_1", "members_2").agg(F.min("key").alias("key")))
    return materialise(parts.join(meetings.select("key"), "key", "left_semi"), "meetings")


def box_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An R-tree of one level: the points' order by leaf, and the upper corner of each leaf's box."""
    order = np.lexsort((points[:, 1], points[:, 0], points.sum(1)))
    return order, np.maximum.reduceat(points[order], np.arange(0, len(points), LEAF), axis=0)


def points_near_leads(points: np.ndarray, odd: np.ndarray, lead: np.ndarray, like: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points that may be similar: each point with its most similar lead, and all leads with each other."""
    size, every = points.sum(1), np.arange(len(points))
    leads = np.flatnonzero(lead)
    spare = np.stack([most_shared(points, odd, every, k) - like.least_shared(size, size[k]) for k in leads], 1)
    nearest = spare.argmax(1)
    near = np.flatnonzero(spare[every, nearest] >= 0)
    one, other = np.nonzero(spare[leads] >= 0)
    return np.concatenate([near, leads[one]]), np.concatenate([leads[nearest[near]], leads[other]])


def first_keys(parts: DataFrame) -> DataFrame:
    """(set_id, first): up to ``FIRST_KEYS`` smallest keys of each set in ``parts`` (key, set_id)."""
    order = Window.partitionBy("set_id").orderBy("key")
    return (parts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= FIRST_KEYS)
            .groupBy("set_id").agg(F.collect_list("key").alias("first")))


def _first(column: pa.Array) -> np.ndarray:
    """The lists of ``first_keys`` as rows of one length, filled up with the largest number."""
    out = np.full((len(column), FIRST_KEYS), np.iinfo(np.int64).max)
    out[np.arange(FIRST_KEYS) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return out


def met_before(part, first: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether sets surely have a smaller key than ``part`` in common, by their first keys.

    Never so for the smallest key that two sets share, so no pair is lost."""
    return ((first[..., :, None] == others[..., None, :]) & (first < part)[..., :, None]).any((-1, -2))


def similar_points(points: np.ndarray, odd: np.ndarray, group: np.ndarray, role: np.ndarray, first: np.ndarray, part: int,
                   like: Likeness, nearest_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points of different groups, and of different sides if there are two, that may be similar.

    All pairs that have not met before ``part``; or, for each point that has
    ``part`` among its first keys, its most similar partner only.  The overlap of two texts is at most the sum of the smaller coordinates; for
    a whole leaf, its upper corner stands in for each of its points."""
    order, corner = box_tree(points)
    points, odd, group, role, first = points[order], odd[order], group[order], role[order], first[order]
    size = points.sum(1)
    left, right = [], []
    for i in np.flatnonzero((first == part).any(1)) if nearest_only else range(len(points) - 1):
        # later points are no smaller; what must be shared grows with their size
        leaves = np.arange((i + 1) // LEAF, len(corner))
        bound = np.minimum(points[i], corner[leaves]).sum(1)
        leaves = leaves[bound >= like.least_shared(size[i], np.maximum(size[leaves * LEAF], size[i]))]
        if not len(leaves):
            continue
        others = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        others = others[(others > i) & (others < len(points))]
        others = others[(group[others] != group[i]) & ((role[others] == ALL) | (role[others] != role[i]))]
        spare = most_shared(points, odd, i, others) - like.least_shared(size[i], size[others])
        others = others[spare >= 0]
        if not nearest_only:
            others = others[~met_before(part, first[i], first[others])]
        elif len(others):
            others = others[[int(np.argmax(spare[spare >= 0]))]]
        left.append(np.full(len(others), i))
        right.append(others)
    none = np.zeros(0, int)
    return order[np.concatenate([none, *left])], order[np.concatenate([none, *right])]


def meet_leads(parts: DataFrame) -> DataFrame:
    """(key, set_id, label, role, part) of sets that meet by ``parts`` (key, set_id), each set with a label of its own.

    The sets of a part that more than ``BLOCK`` have are dealt out in blocks,
    each of which also gets the part's leads: sets with the smallest hashes, so
    that most parts of a group have the same."""
    sets = parts.select("key", "set_id", F.col("set_id").alias("label"), F.lit(ALL).alias("role"), F.col("key").alias("part"))
    slots = parts.groupBy("key", F.pmod(F.xxhash64("set_id"), F.lit(LEADS)).alias("slot")).agg(
        F.min(F.struct(F.xxhash64("set_id"), "set_id")).alias("lead"), F.count("*").alias("n"))
    large = materialise(slots.groupBy("key").agg(F.collect_list("lead.set_id").alias("leads"), F.ceil(F.sum("n") / BLOCK).alias("blocks"))
                        .where("blocks > 1"), "large")
    if large.isEmpty():
        return sets
    dealt = parts.join(large, "key").select(F.xxhash64("key", F.pmod(F.xxhash64("set_id", "key"), "blocks")).alias("key"), "set_id", F.lit(ALL).alias("role"), F.col("key").alias("part"))
    leads = (large.select("key", "leads", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
             .select(F.xxhash64("key", "block").alias("key"), F.explode("leads").alias("set_id"), F.lit(LEAD).alias("role"), F.col("key").alias("part")))
    return sets.join(large, "key", "left_anti").union(dealt.union(leads).select("key", "set_id", F.col("set_id").alias("label"), "role", "part"))


def meet_apart(labelled: DataFrame) -> DataFrame:
    """(key, set_id, label, role, part) of sets that meet by ``labelled`` parts (key, set_id, label), so that all with different labels do.

    The sets of a part that more than ``BLOCK`` have are dealt out in blocks, and
    blocks meet two by two.  Labels with many sets have blocks of their own,
    which need not meet each other."""
    sets = labelled.select("key", "set_id", "label", F.lit(ALL).alias("role"), F.col("key").alias("part"))
    sizes = labelled.groupBy("key", "label").agg(F.count("*").alias("n"))
    large = materialise(sizes.groupBy("key").agg(F.sum("n").alias("total")).where(F.col("total") > BLOCK).select("key"), "large")
    if large.isEmpty():
        return sets
    # home: the label whose own blocks a set is in, null for the blocks that small labels share
    own = materialise(sizes.join(large, "key").where(F.col("n") >= BLOCK).select("key", "label", F.col("label").alias("home")), "own")
    homed = materialise(labelled.join(large, "key").join(own, ["key", "label"], "left"), "homed")
    homes = homed.groupBy("key", "home").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = materialise(homes.select("key", "home", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
                         .withColumn("id", F.xxhash64("key", F.col("home").isNull(), "home", "block")), "blocks")
    x, y = (blocks.select("key", F.col("home").alias(f"{c}_home"), F.col("id").alias(c)) for c in "xy")
    pairs = x.join(y, "key").where("x <= y and not (x_home <=> y_home and x_home is not null)").withColumn("meeting", F.xxhash64("x", "y"))
    sides = (pairs.where("x < y").select("meeting", F.explode(F.array(F.struct(F.col("x").alias("id"), F.lit(LEFT).alias("role")),
                                                                      F.struct(F.col("y").alias("id"), F.lit(RIGHT).alias("role")))).alias("side"))
             .select("meeting", "side.*").union(pairs.where("x = y").select("meeting", "x", F.lit(ALL))))
    placed = (homed.join(homes.select("key", F.col("home").alias("of"), "blocks"), ["key"]).where("home <=> of")
              .select(F.xxhash64("key", F.col("home").isNull(), "home", F.pmod(F.xxhash64("set_id", "key"), "blocks")).alias("id"), "set_id", "label", F.col("key").alias("part")))
    return sets.join(large, "key", "left_anti").union(placed.join(sides, "id").select(F.col("meeting").alias("key"), "set_id", "label", "role", "part"))


def similar_sets(batches: Iterator[pa.RecordBatch], like: Likeness, nearest_only: bool) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of the sets with different labels that meet in rows sorted by key and may be linked.

    Near copies share dozens of parts.  All pairs are given out under the first
    part that both have; or each set's most similar partners, under its first
    few parts only.  So there are no more rows for sets with more parts."""
    for b in whole_runs(batches, "key"):
        key, own, label, role, part = (b.column(c).to_numpy() for c in ("key", "set_id", "label", "role", "part"))
        points, odd, first = _points(b.column("counts")), _odd_counts(b.column("odd")), _first(b.column("first"))
        asks = (first == part[:, None]).any(1)
        edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        two = edges[:-1][np.diff(edges) == 2]
        two = two[(label[two] != label[two + 1]) & (asks[two] | asks[two + 1] if nearest_only else ~met_before(part[two, None], first[two], first[two + 1]))]
        two = two[most_shared(points, odd, two, two + 1) >= like.least_shared(points[two].sum(1), points[two + 1].sum(1))]
        a, c = [own[two]], [own[two + 1]]
        for s, e in zip(edges[:-1], edges[1:]):
            if e - s > 2 and (label[s:e] != label[s]).any():
                if (role[s:e] == LEAD).any():
                    i, j = points_near_leads(points[s:e], odd[s:e], role[s:e] == LEAD, like)
                    apart = asks[s + i] & (own[s + i] != own[s + j])
                    i, j = i[apart], j[apart]
                else:
                    i, j = similar_points(points[s:e], odd[s:e], label[s:e], role[s:e], first[s:e], part[s], like, nearest_only)
                a.append(own[s + i])
                c.append(own[s + j])
        a, c = np.concatenate(a), np.concatenate(c)
        pairs = np.unique(np.stack([np.minimum(a, c), np.maximum(a, c)], 1), axis=0) if len(a) else np.zeros((0, 2), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _candidates(parts: DataFrame, like: Likeness, nearest_only: bool) -> DataFrame:
    """Distinct pairs (a, b) of set ids from ``parts`` (key, set_id, label, role, part, counts, odd, first) that may be linked."""
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return similar_sets(batches, like, nearest_only)

    return materialise(parts.repartition("key").sortWithinPartitions("key").mapInArrow(paired, "a bigint, b bigint").distinct(), "pairs")


def _linked(docs: DataFrame, pairs: DataFrame, firsts: DataFrame, words: int, like: Likeness, id_col: str, text_col: str) -> DataFrame:
    """The pairs whose texts, compared whole, are similar enough."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for some in _lumps((s for _, s in shingle_sets(b.column(1), words)), LUMP):
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(some)), pa.array([len(s) for s in some], pa.int64()),
                                                  pa.array(map(_odd_groups, some), pa.binary()), pa.array((s.tobytes() for s in some), pa.binary())],
                                                 ["id", "size", "odd", "shingles"])
                at += len(some)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = b.column("m").to_numpy() + b.column("n").to_numpy()
            differ = [surely_different(x, y) for x, y in zip(b.column("x").to_pylist(), b.column("y").to_pylist(), strict=True)]
            keep = pa.array([d <= like.most_different(int(s)) for d, s in zip(differ, sizes, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([b.column(c).filter(keep) for c in ("a", "b")], ["a", "b"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = []
            for x, y in zip(b.column(2), b.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                keep.append(int((both[1:] == both[:-1]).sum()) >= like.least_shared(len(x), len(y)))
            yield pa.RecordBatch.from_arrays([b.column(0).filter(pa.array(keep, pa.bool_())), b.column(1).filter(pa.array(keep, pa.bool_()))], ["u", "v"])

    asked = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    asked = materialise(firsts.join(asked, "set_id", "left_semi").withColumn("hash", F.xxhash64("first_id")), "asked")
    # few rows are asked for: the filter keeps all other texts out of the shuffle
    texts = bloom.passes(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("hash", F.xxhash64("id")), "hash",
                         bloom.build(asked, "hash"), "maybe").where("maybe").select("id", "text")
    shingles = materialise(texts.join(asked.select(F.col("first_id").alias("id"), "set_id"), "id").select("set_id", "text")
                           .mapInArrow(sets, "id bigint, size bigint, odd binary, shingles binary"), "sets")

    def beside(pairs: DataFrame, column: str) -> DataFrame:
        one = pairs.join(shingles.select(F.col("id").alias("a"), F.col("size").alias("m"), F.col(column).alias("x")), "a")
        return one.join(shingles.select(F.col("id").alias("b"), F.col("size").alias("n"), F.col(column).alias("y")), "b")

    # whole sets travel only for pairs that their odd counts, a fiftieth as large, leave possible
    close = materialise(beside(pairs, "odd").select("a", "b", "m", "n", "x", "y").mapInArrow(likely, "a bigint, b bigint"), "close")
    both = beside(close, "shingles").select("a", "b", "x", "y")
    return materialise(both.mapInArrow(compared, "u bigint, v bigint"), "links")


def near_copy_groups(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: doc_id, n_shingles, component_id.

    A text is the set of its runs of ``words`` lower-cased words (of all its
    words if it has fewer).  Two texts are linked when the shared shingles are at
    least ``percent`` of all shingles of both; ``component_id`` is the smallest
    id that links lead to, the row's own included.  Texts without words are
    linked with nothing.  Ids are whole numbers; a row with a null id is not
    linked and its component is null.  Rows that share an id share a component.

    Links are found in two rounds.  The first compares each text with its most
    similar partner in the first few places where they meet, or with a few leads
    where very many meet, which joins most groups; the second compares all texts that may be similar and are still apart."""
    like = Likeness(percent)
    signatures = _signatures(docs, words, id_col, text_col)
    known = signatures.where("doc_id is not null and set_id is not null")
    firsts = known.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    parts = distinct_meetings(_shared_parts(docs.where(F.col(id_col).isNotNull()), words, like, text_col))
    points = known.groupBy("set_id").agg(F.first("counts").alias("counts"), F.first("odd").alias("odd"))
    points = materialise(points.join(first_keys(parts), "set_id"), "points")
    first_pairs = _candidates(meet_leads(parts).join(points, "set_id"), like, True)
    links = _linked(docs, first_pairs, firsts, words, like, id_col, text_col)

    groups = connected_components(links)
    labelled = materialise(parts.join(groups, F.col("set_id") == F.col("vertex"), "left").select("key", "set_id", F.coalesce("root", "set_id").alias("label")), "labelled")
    apart = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
    more_pairs = _candidates(meet_apart(materialise(labelled.join(apart, "key", "left_semi"), "apart")).join(points, "set_id"), like, False)
    # what the first round compared and found too different need not be compared again
    more = _linked(docs, more_pairs.join(first_pairs, ["a", "b"], "left_anti"), firsts, words, like, id_col, text_col)
    groups = connected_components(links.union(more))
    members = firsts.join(groups, F.col("set_id") == F.col("vertex"), "left").select(
        F.col("set_id").alias("of"), "first_id", F.coalesce("root", "set_id").alias("root"))
    smallest = members.groupBy(F.col("root").alias("group_root")).agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, F.col("root") == F.col("group_root")).select("of", "component_id")
    return (signatures.select("doc_id", F.col("size").alias("n_shingles"), "set_id").join(named, F.col("set_id") == F.col("of"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def drop_near_copies(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of ``near_copy_groups``, the one with the smallest id; all columns unchanged.

    Rows with a null id stay, and so do all rows that share the smallest id."""
    groups = near_copy_groups(docs, percent, words, id_col, text_col)
    dropped = materialise(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
                          .withColumn("hash", F.xxhash64("dropped_id")), "dropped")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"), F.col(id_col).alias("id"), F.xxhash64(id_col).alias("hash"))
    marked = bloom.passes(whole, "hash", bloom.build(dropped, "hash"), "maybe")
    checked = marked.where("maybe").join(dropped.select("dropped_id"), F.col("id") == F.col("dropped_id"), "left_anti")
    return marked.where("not maybe").select("whole.*").union(checked.select("whole.*"))
