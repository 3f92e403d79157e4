"""Language of texts by a string kernel over n-grams of one to three bytes.

Two texts are alike as far as they have the same n-grams, however often
(blended-spectrum presence kernel).  A few hundred landmark texts stand for the
whole kernel (Nystroem), and ridge regression tells each language from the
rest.  Scoring is a matrix product for a slice of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.sampling import sample_per_label, texts_of
from bazaar.llm.text import LOWER, ngram_buckets, text_slices

BITS = 13
LENGTHS = (1, 2, 3)
UNKNOWN = "und"

# A-Z and a-z, and all bytes of other scripts; everything else separates words.
_LETTER_BYTES = np.full(256, 0x20, np.uint8)
_LETTER_BYTES[0x41:0x5B] = LOWER[0x41:0x5B]
_LETTER_BYTES[0x61:0x7B] = LOWER[0x61:0x7B]
_LETTER_BYTES[0x80:] = LOWER[0x80:]


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which n-gram buckets each text of a slice has (0 or 1), for all lengths side by side."""
    width = (1 << BITS) + 1
    out = np.zeros((len(offsets) - 1, len(LENGTHS), width), np.uint8)
    row = np.repeat(np.arange(len(offsets) - 1) * (len(LENGTHS) * width), np.diff(offsets))
    data, flat = _LETTER_BYTES[data], out.ravel()
    for k, n in enumerate(LENGTHS):
        flat[row + ngram_buckets(data, offsets, n, BITS) + k * width] = 1
    return out[:, :, :-1].reshape(len(out), -1).astype(np.float32)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class KernelClassifier:
    """One-versus-rest kernel ridge regression on landmark texts."""

    def __init__(self, landmarks: np.ndarray, texts: np.ndarray, labels: list[str], ridge: float = 1e-3):
        self.labels = sorted(set(labels))
        scale = 1 / np.sqrt(np.maximum(landmarks.sum(1), 1))
        points = landmarks * scale[:, None]
        value, vector = np.linalg.eigh((points @ points.T).astype(np.float64))
        root = (vector / np.sqrt(np.maximum(value, 1e-6))) @ vector.T
        features = self._similar(texts, points) @ root
        wanted = np.where(np.array(labels)[:, None] == np.array(self.labels), 1.0, -1.0)
        # rare languages weigh as much as common ones
        weight = 1 / np.array([labels.count(x) for x in labels])[:, None]
        gram = features.T @ (features * weight) + ridge * np.eye(len(root))
        self.weights = (points.T @ (root @ np.linalg.solve(gram, features.T @ (wanted * weight)))).astype(np.float32)

    @staticmethod
    def _similar(texts: np.ndarray, points: np.ndarray) -> np.ndarray:
        return texts @ points.T / np.sqrt(np.maximum(texts.sum(1), 1))[:, None]

    def decide(self, texts: np.ndarray) -> np.ndarray:
        """Decision values of each text for each language: about 1 for its own, -1 for others."""
        return texts @ self.weights / np.sqrt(np.maximum(texts.sum(1), 1))[:, None]


def fit(texts: DataFrame, landmarks: int) -> KernelClassifier | None:
    """Fit on (text, label); None without any labelled text that has a letter."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = [np.packbits(row.astype(bool)).tobytes() for _, _, data, offsets in text_slices(b.column(0))
                    for row in presence(data, offsets)]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary()), b.column(1)], ["bits", "label"])

    rows = texts.where(F.length(F.trim("text")) > 0).mapInArrow(packed, "bits binary, label string").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (bytes(r[0]), r[1]))
    order = np.random.default_rng(0).permutation(len(rows))
    points = np.unpackbits(np.frombuffer(b"".join(rows[i][0] for i in order), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
    return KernelClassifier(points[:landmarks], points, [rows[i][1] for i in order])


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 500, landmarks: int = 256,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """For every row of ``docs``: doc_id, lang_pred, score.

    Learns from at most ``per_language`` rows of each language of ``labelled``;
    null languages, ids and texts teach nothing.  Only the text decides.  A text that is
    null or has no letter is ``und`` with score 0, and so is every text when
    there is nothing to learn from.  ``score`` is 1 when the text lies where the
    language's own texts do."""
    model = fit(texts_of(labelled, sample_per_label(labelled, id_col, lang_col, per_language), id_col, text_col), landmarks)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for b in batches:
            lang, value = [], []
            for first, end, data, offsets in text_slices(b.column(1)):
                if model is None:
                    lang += [UNKNOWN] * (end - first)
                    value += [0.0] * (end - first)
                    continue
                decided = model.decide(presence(data, offsets))
                best = decided.argmax(1)
                for row, k, d in zip(range(first, end), best.tolist(), decided.max(1).tolist(), strict=True):
                    known = has_letter(b.column(1)[row].as_py() or "")
                    lang.append(model.labels[k] if known else UNKNOWN)
                    value.append(min(1.0, max(0.0, (d + 1) / 2)) if known else 0.0)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(lang, pa.string()), pa.array(value, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")
