"""Named corpus jobs: whole tables in, one documented result out.

Each takes the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (
    exact_copies, language, licences, minhash, mixing, near_copies, neighbours, packing, quality, ranked_search, secrets_scan, sharding,
)

SHARDS = 24

DUPLICATE_TEXTS_SQL = """
WITH t AS (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
           FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""

RANKED_SEARCH_SQL = r"""
WITH term_lists AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
totals AS (SELECT count(*)::BIGINT AS docs, sum(len(terms))::BIGINT AS words FROM term_lists WHERE len(terms) > 0),
counted AS (
    SELECT doc_id, term, count(*)::BIGINT AS tf, 50 + (50 * any_value(n) * any_value(docs)) // any_value(words) AS m
    FROM (SELECT doc_id, unnest(terms) AS term, len(terms)::BIGINT AS n FROM term_lists), totals GROUP BY doc_id, term),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counted, totals GROUP BY term),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN counted USING (term) JOIN weights USING (term) GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold for each document, from its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in each document, with the places of the settling phrases."""
    return licences.licence_summary(_table(spark, tables_dir, "documents"))


def link_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return near_copies.near_copy_groups(_table(spark, tables_dir, "documents"), percent=90, words=3)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in each document, with their places."""
    return secrets_scan.secret_summary(_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a quarter of them is held out from learning and marked."""
    docs, held_out = _table(spark, tables_dir, "documents"), _fold(4) == 2
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    return exact_copies.copy_groups(_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, by the weights of the sources."""
    return mixing.copies_to_take(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A place for every document in training sequences of 2048 tokens."""
    return packing.pack_sequences(_table(spark, tables_dir, "documents"))


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 24 shards of nearly equal bytes that keep equal texts together."""
    return sharding.shard_by_bytes(_table(spark, tables_dir, "documents"), SHARDS)


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that quality may be learned from; a third is held out."""
    return _table(spark, tables_dir, "labels").where(_fold(3) != 1).select("doc_id", "quality")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document; a third of them is held out from learning and marked."""
    docs = _table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), quality.quality_of(docs, quality_labels(spark, tables_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    return ranked_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of two words, and which of them stays."""
    return minhash.near_copy_groups(_table(spark, tables_dir, "documents"))
