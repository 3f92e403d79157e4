"""Ranked lexical search: the best documents for every item of a query set.

The impacts of a document's terms are folded into a sketch: each term falls on
one of ``WIDTH`` places by its hash, and a place keeps the largest impact.  An
item's terms, looked up in the sketch, give a score that the document cannot
exceed.  Documents are then scored exactly in descending order of that bound,
until it falls below the worst score that is still among the best.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.ranking import first_rows
from bazaar.llm.text import mix, text_slices, word_hashes
from bazaar.session import materialise

WIDTH_BITS = 12
WIDTH = 1 << WIDTH_BITS
TERMS_PER_BLOCK = 100_000
PAIRS_AT_ONCE = 2_000
_NO_ID = (1 << 63) - 1  # stands for a null id, which comes last

# Digits, A-Z, a-z and all bytes of other scripts make terms.
_BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


class Items:
    """The terms of some items, side by side: item ``i`` has those from ``start[i]`` on."""

    def __init__(self, rows: list[tuple[int | None, int]]):
        rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        self.ids = list(dict.fromkeys(r[0] for r in rows))
        number = {item: k for k, item in enumerate(self.ids)}
        self.start = np.searchsorted(np.array([number[r[0]] for r in rows], np.int64), np.arange(len(self.ids) + 1))
        self.terms = np.array([r[1] for r in rows], np.int64).view(np.uint64)
        self.vocabulary = np.unique(self.terms)
        self.weight = np.zeros(len(rows), np.int64)

    def weigh(self, documents: int, words: int, holding: dict[int, int]) -> None:
        """Weights of the terms by how many documents hold each."""
        self.documents, self.words = documents, words
        self.weight[:] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in self.terms.view(np.int64).tolist()]


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for first, _, data, offsets in text_slices(b.column(1)):
            hashes, at = word_hashes(data, offsets, _BETWEEN)
            rows = np.repeat(np.arange(first, first + len(at) - 1), np.diff(at))
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(rows)), pa.array(hashes.view(np.int64))], ["item_id", "term"])


def _counted(docs: DataFrame, items: Items) -> tuple[int, int, dict[int, int]]:
    """Documents with terms, all terms, and how many documents hold each of the items' terms."""
    shared = docs.sparkSession.sparkContext.broadcast(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, words = shared.value, 0, 0
        holding = np.zeros(len(known), np.int64)
        for b in batches:
            for _, _, data, offsets in text_slices(b.column(0)):
                hashes, at = word_hashes(data, offsets, _BETWEEN)
                documents += int((np.diff(at) > 0).sum())
                words += len(hashes)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = np.flatnonzero(known[place] == hashes)
                row = np.searchsorted(at, found, "right") - 1
                holding += np.bincount(np.unique(row * len(known) + place[found]) % len(known), minlength=len(known))
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([None, *known[some].view(np.int64).tolist()], pa.int64()), pa.array([documents, *holding[some].tolist()], pa.int64()),
                                          pa.array([words, *[0] * len(some)], pa.int64())], ["term", "documents", "words"])

    counts = {r[0]: (r[1], r[2]) for r in docs.mapInArrow(count, "term bigint, documents bigint, words bigint")
              .groupBy("term").agg(F.sum("documents"), F.sum("words")).collect()}
    documents, words = counts.pop(None, (0, 0))
    return documents, words, {t: n for t, (n, _) in counts.items()}


class Slice:
    """The terms of a slice of documents, with their impacts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, items: Items):
        hashes, at = word_hashes(data, offsets, _BETWEEN)
        self.items, self.size = items, len(at) - 1
        doc = np.repeat(np.arange(self.size), np.diff(at))
        self.keys, first, times = np.unique(self._key(doc, hashes), return_index=True, return_counts=True)
        length = 50 + 50 * np.diff(at) * items.documents // max(items.words, 1)
        self.doc, self.place = doc[first], (hashes[first] >> np.uint64(64 - WIDTH_BITS)).astype(np.int64)
        self.impact = 1_000_000_000 * times // (1000 * times + 20 * length[self.doc])

    @staticmethod
    def _key(doc: np.ndarray, term: np.ndarray) -> np.ndarray:
        return mix(term + (doc.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))

    def bounds(self) -> np.ndarray:
        """For each document and item, a score that is not exceeded."""
        sketch = np.zeros((self.size, WIDTH), np.int64)
        np.maximum.at(sketch, (self.doc, self.place), self.impact)
        looked_up = sketch[:, (self.items.terms >> np.uint64(64 - WIDTH_BITS)).astype(np.int64)] * self.items.weight
        return np.add.reduceat(looked_up, self.items.start[:-1], axis=1)

    def scores(self, doc: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a document and an item."""
        start, n = self.items.start[item], np.diff(self.items.start)[item]
        first = np.cumsum(n) - n
        term = np.repeat(start - first, n) + np.arange(n.sum())
        key = self._key(np.repeat(doc, n), self.items.terms[term])
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.add.reduceat(np.where(self.keys[at] == key, self.impact[at] * self.items.weight[term], 0), first)


def _best_of_task(items: Items, k: int, batches: Iterator[pa.RecordBatch]) -> list[list[tuple[int, int]]]:
    """For each item the (score, minus the id) of the best documents of a task."""
    best: list[list[tuple[int, int]]] = [[] for _ in items.ids]
    least = np.ones(len(items.ids), np.int64)  # what a document must score to be of use
    for b in batches:
        ids = b.column(0).fill_null(_NO_ID).to_numpy()
        for first, _, data, offsets in text_slices(b.column(1)):
            some = Slice(data, offsets, items)
            if not len(some.keys):
                continue
            bound = some.bounds()
            doc, item = np.nonzero(bound >= least)
            order = np.argsort(-bound[doc, item], kind="stable")
            doc, item = doc[order], item[order]
            while len(doc):
                score = some.scores(doc[:PAIRS_AT_ONCE], item[:PAIRS_AT_ONCE])
                for p in np.flatnonzero(score >= least[item[:PAIRS_AT_ONCE]]).tolist():
                    heap, entry = best[item[p]], (int(score[p]), -int(ids[first + doc[p]]))
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        least[item[p]] = heap[0][0]
                doc, item = doc[PAIRS_AT_ONCE:], item[PAIRS_AT_ONCE:]
                use = bound[doc, item] >= least[item]
                doc, item = doc[use], item[use]
    return best


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every item, those with a score above 0.

    Terms are runs of letters and digits, A-Z lower-cased.  A term weighs more
    the fewer documents hold it, and counts for less in long documents.  Equal
    scores go by ascending id, null ids last.  Null texts have no terms; items
    without terms get no rows, and rows that share an item id are one item.  Ids
    are whole numbers.  Items are taken in blocks of about ``TERMS_PER_BLOCK``
    terms, each of which reads all documents."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    terms = materialise(items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
                        .mapInArrow(_item_terms, "item_id bigint, term bigint").distinct(), "terms")
    blocks = terms.count() // TERMS_PER_BLOCK + 1
    spark, found = docs.sparkSession, docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in range(blocks):
        asked = Items([tuple(r) for r in terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()])
        if not asked.ids:
            continue
        asked.weigh(*_counted(texts.select("text"), asked))
        found = found.union(_best_documents(texts, spark.sparkContext.broadcast(asked), k))
    ranked = first_rows(found, "item_id", [F.desc("score"), F.asc_nulls_last("doc_id")], k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _best_documents(texts: DataFrame, shared, k: int) -> DataFrame:
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(item, None if minus_id == -_NO_ID else -minus_id, score)
                for item, heap in zip(shared.value.ids, _best_of_task(shared.value, k, batches), strict=True) for score, minus_id in heap]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], ["item_id", "doc_id", "score"])

    return texts.mapInArrow(best, "item_id bigint, doc_id bigint, score bigint")
