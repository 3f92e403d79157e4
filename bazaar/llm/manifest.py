"""A Merkle manifest of a dataset, and proofs that rows received elsewhere are the manifest's own.

Every row is a leaf, and every three nodes of one level have a common parent,
first within a group of rows and then over the groups.  The tree is persistent:
a received row starts a version of its own that shares all nodes but the row's
ancestors, which are copied.  Copying starts within blocks of 3^8 leaves that
lie in one task; blocks are the leaves of the next tier of the tree, and a
version goes on there with what lies beside its block's way to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bazaar.session import materialise

FAN = 3
BLOCK_LEVELS = 8
ROWS_PER_BUCKET = 30_000
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 (binary) of a row's fields in order: each its number of UTF-8 bytes, a colon and its value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256))


def digest(texts: list[str]) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels_of(leaves: list[str], height: int) -> list[list[str]]:
    """The nodes of a block, level by level, from its leaves to its root."""
    levels = [leaves]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest(below[k:k + FAN]) for k in range(0, len(below), FAN)])
    return levels


def beside(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """What stands to the left and to the right of a leaf and of each of its ancestors below the root, as joined digests."""
    out = []
    for nodes in levels[:-1]:
        first = at - at % FAN
        out.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + FAN])))
        at //= FAN
    return out


def copied_root(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root of the version that has ``leaf`` at the foot of ``path``: only the leaf's ancestors are made anew."""
    for left, right in path:
        leaf = digest([left, leaf, right])
    return leaf


def _height(leaves: int, most: int) -> int:
    """Levels of a block in a tree of so many leaves; blocks of larger trees have all levels."""
    height = 0
    while height < most and FAN ** height < leaves:
        height += 1
    return height


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """Stored ``rows`` with their ``position`` within ``tree`` from 0, and the tree's ``size``.

    Rows are dealt out by range, and each range starts where the one before
    ended, so a tree that holds most rows is still put in order by many tasks.
    Rows equal in ``order`` are interchangeable."""
    keys = ["tree", *order, "row"]
    ranged = materialise(rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .drop("row").withColumn("place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", 33)
    spans = ranged.groupBy(F.col("tree").alias("span_tree"), part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("span_tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select("span_tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return (ranged.join(starts, (F.col("tree") == F.col("span_tree")) & (part == F.col("part")))
            .withColumn("position", F.col("place") + F.col("shift")).drop("span_tree", "part", "shift", "place"))


def _blocks(nodes: pd.DataFrame, levels: int) -> Iterator[tuple[pd.DataFrame, list[list[str]]]]:
    """The blocks of some whole blocks' nodes, each with its levels."""
    nodes = nodes.sort_values(["tree", "position"], ignore_index=True)
    for _, block in nodes.groupby([nodes["tree"], nodes["position"] // FAN ** levels], sort=False):
        yield block, levels_of([d.hex() for d in block["digest"]], _height(int(block["size"].iloc[0]), levels))


def _in_buckets(rows: DataFrame, block: str, nodes: int) -> GroupedData:
    """Rows grouped so that a group has some whole blocks, about ``ROWS_PER_BUCKET`` of the ``nodes`` in all."""
    return rows.groupBy(F.expr(f"pmod(xxhash64(tree, {block}), {nodes // ROWS_PER_BUCKET + 1})").alias("bucket"))


def _block_ways(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, position, root, lefts, rights) for each block of ``nodes``: its tree's root, and what stands beside the way there."""
    def rooted(some: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(b["tree"].iloc[0], b["position"].iloc[0] // FAN ** levels, -(-b["size"].iloc[0] // FAN ** levels), bytes.fromhex(block[-1][0]))
                             for b, block in _blocks(some, levels)], columns=["tree", "position", "size", "digest"])

    tops = materialise(_in_buckets(nodes, f"position div {FAN ** levels}", nodes.count()).applyInPandas(
        rooted, "tree string, position bigint, size bigint, digest binary"), "blocks")
    none = F.array().cast("array<string>")
    done = tops.where("size = 1").select("tree", "position", F.lower(F.hex("digest")).alias("root"), none.alias("lefts"), none.alias("rights"))
    tall = tops.where("size > 1")
    return done if tall.isEmpty() else done.union(_node_ways(tall, levels))


def _node_ways(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, position, root, lefts, rights) for each of stored ``nodes``: its tree's root, and what stands beside the way there."""
    def joined(some: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for b, block, way in _with_ways(some, above, levels):
            for at, position in enumerate(b["position"]):
                path = beside(block, at)
                rows.append((way.tree, position, way.root, [p[0] for p in path] + list(way.lefts), [p[1] for p in path] + list(way.rights)))
        return pd.DataFrame(rows, columns=["tree", "position", "root", "lefts", "rights"])

    n = nodes.count()
    return _in_buckets(nodes, f"position div {FAN ** levels}", n).cogroup(_in_buckets(_block_ways(nodes, levels), "position", n)).applyInPandas(
        joined, "tree string, position bigint, root string, lefts array<string>, rights array<string>")


def _with_ways(some: pd.DataFrame, above: pd.DataFrame, levels: int) -> Iterator[tuple]:
    ways = {(w.tree, w.position): w for w in above.itertuples()}
    for b, block in _blocks(some, levels):
        yield b, block, ways[b["tree"].iloc[0], b["position"].iloc[0] // FAN ** levels]


def check_rows(docs: DataFrame, received: dict[str, str], fields: list[str] = FIELDS, id_col: str = "doc_id", group_col: str = "source",
               levels: int = BLOCK_LEVELS) -> DataFrame:
    """For every row: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    The manifest is made of ``fields``.  ``received`` names, for some of them, a
    column of ``docs`` with the value that was received; the others were received
    as they are.  ``subroot`` is the root over the rows of the same group in
    ascending order of id, and ``root`` the one over all groups, a null group
    first.  The proof is what stands beside the row's way to the root, given as
    its digest; ``folded_root`` is what it makes of the row as received, and
    ``verified`` whether that is the root.  Null ids come first; rows that share
    an id go by their digests.  An empty table has no rows and no root.  One task
    handles blocks of 3^``levels`` rows."""
    def digest_of(names: list[str]) -> Column:
        return row_digest([F.col(f"`{n}`") for n in names])

    group, changed = F.col(f"`{group_col}`").cast("string"), F.lit(False)
    for f, other in received.items():
        changed = changed | ~F.col(f"`{f}`").eqNullSafe(F.col(f"`{other}`"))
    leaves = docs.select(F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group)).alias("tree"), F.col(f"`{id_col}`").alias("doc_id"),
                         digest_of(fields).alias("digest"), F.when(changed, digest_of([received.get(f, f) for f in fields])).alias("received"))
    nodes = materialise(in_order(materialise(leaves, "leaves"), ["doc_id", "digest"]), "leaves")
    ways = materialise(_block_ways(nodes, levels), "ways")
    groups = ways.groupBy("tree").agg(F.first("root").alias("subroot")).select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.unhex("subroot").alias("digest"))
    groups = materialise(in_order(materialise(groups, "groups"), ["of"]), "groups")
    tops = groups.select("of", F.col("position").alias("at")).join(_node_ways(groups, levels), F.col("at") == F.col("position"))
    ways = ways.withColumnRenamed("root", "subroot").join(tops.select("of", "root", F.col("lefts").alias("more_lefts"), F.col("rights").alias("more_rights")),
                                                          F.col("tree") == F.col("of"))
    ways = ways.select("tree", "position", "subroot", "root", F.concat("lefts", "more_lefts").alias("lefts"), F.concat("rights", "more_rights").alias("rights"))

    def folded(some: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for b, block, way in _with_ways(some, above, levels):
            higher = list(zip(way.lefts, way.rights, strict=True))
            for at, (doc_id, leaf, got) in enumerate(zip(b["doc_id"], block[0], b["received"], strict=True)):
                path = beside(block, at) + higher
                rows.append((doc_id, leaf, way.subroot, way.root, digest([x for pair in path for x in pair]), copied_root(got.hex() if got else leaf, path)))
        return pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    n = nodes.count()
    # ids travel as text, since pandas would round whole numbers beside nulls
    out = (_in_buckets(nodes.withColumn("doc_id", F.col("doc_id").cast("string")), f"position div {FAN ** levels}", n).cogroup(_in_buckets(ways, "position", n))
           .applyInPandas(folded, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"))
    return out.withColumns({"doc_id": F.col("doc_id").cast(nodes.schema["doc_id"].dataType), "verified": F.col("folded_root") == F.col("root")})
