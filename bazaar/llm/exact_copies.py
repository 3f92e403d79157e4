"""Exact copies of texts, found with two passes over a Bloom filter.

The first pass marks the hashes that may occur more than once.  In the second,
rows whose hash is not marked are unique and pass straight through; only the
others are shuffled and compared by the full digest of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm import bloom
from bazaar.session import materialise

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of a text after lower-casing A-Z only; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.unhex(F.sha2(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower())).cast("binary"), 256))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept, text_sha256.

    Of rows with equal texts the one with the largest id stays; a null id is
    smaller than all others, and of rows equal in id and text one stays.  An
    empty table gives an empty result; other columns are not read."""
    rows = materialise(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"))
                       .withColumns({"row": F.monotonically_increasing_id(), "hash": F.xxhash64("digest")}), "copies")
    marked = bloom.passes(rows, "hash", bloom.build(rows, "hash", seen=2), "repeats")
    unique = marked.where("not repeats").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                                F.lit(True).alias("kept"), "digest")
    suspects = marked.where("repeats")
    groups = suspects.groupBy(F.col("digest").alias("of")).agg(F.max(F.struct("doc_id", "row")).alias("top"), F.count("*").alias("group_size"))
    copies = suspects.join(groups, F.col("digest") == F.col("of")).select(
        "doc_id", F.col("top.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("top.row")).alias("kept"), "digest")
    return unique.union(copies).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``copy_groups`` would not keep, all columns unchanged.

    Texts of unique rows are not shuffled; of repeated ones each task sends at
    most one row per group."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole")
    rows = docs.select(whole, text_digest(F.col(text_col)).alias("digest"), F.col(id_col).alias("id")).withColumn("hash", F.xxhash64("digest"))
    repeated = materialise(bloom.build(rows.select("hash"), "hash", seen=2), "repeated")
    marked = bloom.passes(rows, "hash", repeated, "repeats")
    best = marked.where("repeats").groupBy("digest").agg(F.max_by("whole", F.struct("id", F.xxhash64("whole"))).alias("whole"))
    return marked.where("not repeats").select("whole.*").union(best.select("whole.*"))
