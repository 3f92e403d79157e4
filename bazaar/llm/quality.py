"""Quality of texts by learned vectors of words and of their character n-grams.

Every word, every pair of neighbouring words, and every run of three and four
bytes has a vector by its hash.  All pairs of one word with itself share a
vector, since what tells is that words repeat, not which.  A document is the average of its vectors, and a softmax layer tells good from
bad.  Vectors and layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.sampling import sample_per_label, texts_of
from bazaar.llm.text import ngram_buckets, text_slices, word_hashes

BITS = 12
LENGTHS = (3, 4)
WIDTH = (2 + len(LENGTHS)) << BITS
DIMENSIONS = 16


def feature_buckets(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs and each n-gram length: the buckets of a slice in order, and where each text's begin."""
    words, at = word_hashes(data, offsets)
    high = np.uint64(64 - BITS)
    pairs = ((words[1:] ^ words[:-1]) * np.uint64(0x9E3779B97F4A7C15) >> high).astype(np.int64)
    last = at[1:-1][np.diff(at)[:-1] > 0] - 1  # the last word of a text has no partner
    last = np.unique(last[last < len(pairs)])
    pairs_before = np.arange(len(words) + 1) - np.searchsorted(last, np.arange(len(words) + 1))
    found = [((words >> high).astype(np.int64), at), (np.delete(pairs, last) + (1 << BITS), np.minimum(pairs_before[at], max(0, len(pairs) - len(last))))]
    for k, n in enumerate(LENGTHS, 2):
        code = ngram_buckets(data, offsets, n, BITS)
        whole = code < 1 << BITS
        before = np.concatenate([[0], np.cumsum(whole)])
        found.append((code[whole] + np.uint32(k << BITS), before[offsets]))
    return found


def histograms(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each bucket among the features of each text of a slice."""
    out = np.zeros((len(offsets) - 1, WIDTH), np.float32)
    for codes, at in feature_buckets(data, offsets):
        for row, (s, e) in enumerate(zip(at[:-1], at[1:])):
            out[row] += np.bincount(codes[s:e], minlength=WIDTH)
    return out / np.maximum(out.sum(1, keepdims=True), 1)


class SubwordClassifier:
    """Averaged hashed vectors with a softmax layer for labels 0 and 1."""

    def __init__(self, texts: np.ndarray, labels: np.ndarray, epochs: int = 20, rate: float = 0.5, batch: int = 32):
        rng = np.random.default_rng(0)
        # frequent buckets would drown the others: a vector's scale is learned from its bucket's spread
        spread = np.einsum("ij,ij->j", texts, texts) / len(texts) - texts.mean(0) ** 2
        self.scale = 1 / (np.sqrt(np.maximum(spread, 0)) + np.float32(1e-4))
        texts *= self.scale / np.sqrt(WIDTH)
        vectors = rng.normal(0, 1 / np.sqrt(WIDTH), (WIDTH, DIMENSIONS)).astype(np.float32)
        layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
        wanted = np.eye(2, dtype=np.float32)[labels]
        for epoch in range(epochs):
            step = np.float32(rate * (1 - epoch / epochs))
            order = rng.permutation(len(texts))
            for k in range(0, len(order), batch):
                some = order[k:k + batch]
                hidden = texts[some] @ vectors
                out = hidden @ layer + bias
                out = np.exp(out - out.max(1, keepdims=True))
                error = (out / out.sum(1, keepdims=True) - wanted[some]) / len(some)
                change = texts[some].T @ (error @ layer.T)
                layer -= step * (hidden.T @ error)
                bias -= step * error.sum(0)
                vectors -= step * change
        # the average of vectors through a linear layer is the average of one number for each bucket
        self.weight = (vectors @ (layer[:, 1] - layer[:, 0]) * self.scale / np.sqrt(WIDTH)).astype(np.float64)
        self.bias = float(bias[1] - bias[0])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every text of a slice."""
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for codes, at in feature_buckets(data, offsets):
            sums = np.concatenate([[0.0], np.cumsum(self.weight[codes])])
            total += sums[at[1:]] - sums[at[:-1]]
            count += np.diff(at)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def fit(texts: DataFrame) -> SubwordClassifier | None:
    """Fit on (text, label 0 or 1); None unless both labels occur."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [zlib.compress(row.tobytes(), 1) for _, _, data, offsets in text_slices(b.column(0)) for row in histograms(data, offsets).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), b.column(1)], ["shares", "label"])

    rows = texts.withColumn("label", F.col("label").cast("int")).mapInArrow(counted, "shares binary, label int").collect()
    rows.sort(key=lambda r: (zlib.crc32(r[0]), r[1]))
    labels = np.array([r[1] for r in rows], int)
    if len(set(labels.tolist())) < 2:
        return None
    shares = np.empty((len(rows), WIDTH), np.float32)
    for k, r in enumerate(rows):  # one at a time: the driver holds the sample only once
        shares[k] = np.frombuffer(zlib.decompress(r[0]), np.float16)
    return SubwordClassifier(shares, labels)


def quality_of(docs: DataFrame, labels: DataFrame, per_label: int = 1000,
               id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Column:
    """A column of ``docs``: how likely the label of a row is 1, by the text alone.

    Learns from at most ``per_label`` rows of each label (0 and 1) that
    ``labels`` gives for ids of ``docs``.  Null and empty texts get the score of a text without
    features.  Without rows of both labels every score is 1, so that a filter
    on it keeps all."""
    present = labels.where(F.col(label_col).isin(0, 1)).join(docs.select(id_col), id_col, "left_semi")
    model = fit(texts_of(docs, sample_per_label(present, id_col, label_col, per_label), id_col, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        if model is None:
            return pa.array(np.ones(len(texts)))
        return pa.array(np.concatenate([np.zeros(0), *(model.score(data, offsets) for _, _, data, offsets in text_slices(texts))]))

    return score(F.col(text_col))
