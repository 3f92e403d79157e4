"""Secrets in texts: known forms, and strings too random to be words.

Long tokens without a known form go through a battery of tests.  The encoding
(hexadecimal, base 32, letters and digits, base 64) is inferred from the
characters used.  A random string uses its alphabet evenly, without runs and
without correlation between neighbours.  An ordinary string is put together like
the words of the corpus: its letters follow each other as theirs do, and it
seldom changes between capitals, small letters and digits.  How sure that is
depends on length, so false finds are controlled among strings of similar
length, over the whole corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.text import text_slices
from bazaar.session import materialise

KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.001
LEAST_P = 0.001
LONG = 20

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_-]{%d,}={0,2}" % LONG)

_ALPHABETS = [
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
]

# For each byte its letter (1 to 26, 0 for none) and its kind (small letter, capital, digit, sign; 0 for what ends a token).
_LETTER, _KIND = np.zeros(256, np.int64), np.zeros(256, np.int64)
_LETTER[0x61:0x7B] = _LETTER[0x41:0x5B] = range(1, 27)
_KIND[0x61:0x7B], _KIND[0x41:0x5B], _KIND[0x30:0x3A], _KIND[list(b"+/_-")] = 1, 2, 3, 4
_CHOICES = (0, 26, 26, 10, 4)
_LETTER_PAIRS, _KIND_TRIPLES = 27 * 27, 5 * 5 * 5

# What is assumed before any word is seen: letters in a thousand of English text, and kinds that mostly stay as they are,
# except that small letters follow a first capital.
_USUAL = np.array([82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1]) / 1029
_KEPT = np.tile(0.02 + 0.92 * np.eye(5)[:, 1:], (5, 1, 1))
_KEPT[[0, 1, 3, 4], 2] = 0.7, 0.26, 0.02, 0.02
_ASSUMED = 50
# Shares of letters, and of changes of kind, in ordinary strings that follow no habit of the corpus, as in names, rare languages and joined words.
_FREE_LETTERS, _FREE_KINDS = 0.25, 0.1


def _before(letter: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """The letter before each but the first; none where a capital begins a new word."""
    return np.where((kind[:-1] == 1) & (kind[1:] == 2), 0, letter[:-1])


def count_habits(column: pa.Array) -> np.ndarray:
    """How often letters follow each other, and kinds of characters the two before them, in the words of some texts.

    Only tokens too short to be looked at for secrets count, so that random
    strings, however many, do not pass for ordinary."""
    counts = np.zeros(_LETTER_PAIRS + _KIND_TRIPLES, np.int64)
    for _, _, data, offsets in text_slices(column):
        data = np.concatenate([[0x20, 0x20], np.insert(data, offsets[1:], 0x20)]).astype(np.uint8)
        ends = np.flatnonzero(_KIND[data] == 0)
        long = np.flatnonzero(np.diff(ends) > LONG)
        edges = np.zeros(len(data) + 1, np.int64)
        edges[ends[long] + 1] += 1
        edges[ends[long + 1]] -= 1
        data[np.cumsum(edges[:-1]) > 0] = 0x20
        letter, kind = _LETTER[data], _KIND[data]
        counts[:_LETTER_PAIRS] += np.bincount(_before(letter, kind) * 27 + letter[1:], minlength=_LETTER_PAIRS)
        counts[_LETTER_PAIRS:] += np.bincount(np.where(kind[1:-1] > 0, kind[:-2], 0) * 25 + kind[1:-1] * 5 + kind[2:], minlength=_KIND_TRIPLES)
    return counts


class Habits:
    """How likely ordinary strings are, by the counts of ``count_habits``."""

    def __init__(self, counts: np.ndarray):
        letters = counts[:_LETTER_PAIRS].reshape(27, 27)[:, 1:] + _ASSUMED * _USUAL
        kinds = counts[_LETTER_PAIRS:].reshape(5, 5, 5)[:, :, 1:] + _ASSUMED * _KEPT
        self.letters = np.log((1 - _FREE_LETTERS) * letters / letters.sum(-1, keepdims=True) + _FREE_LETTERS * (_USUAL + 1 / 26) / 2)
        self.kinds = np.log((1 - _FREE_KINDS) * kinds / kinds.sum(-1, keepdims=True) + _FREE_KINDS / 4)

    def log_chance(self, text: str) -> float:
        """Logarithm of the chance that an ordinary string of this length is ``text``."""
        data = np.frombuffer(b"  " + text.encode(), np.uint8)
        letter, kind = _LETTER[data], _KIND[data]
        is_letter = letter[2:] > 0
        other = sum(math.log(_CHOICES[k]) for k in kind[2:][~is_letter].tolist())
        return float(self.kinds[kind[:-2], kind[1:-1], kind[2:] - 1].sum() + self.letters[_before(letter, kind)[1:], letter[2:] - 1][is_letter].sum()) - other


ASSUMED_HABITS = Habits(np.zeros(_LETTER_PAIRS + _KIND_TRIPLES, np.int64))


def _tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def ordinary_chance(text: str, habits: Habits = ASSUMED_HABITS) -> float:
    """How likely an ordinary string of this length looks as random; 1 if ``text`` does not look random.

    Uniformity is the chi-squared statistic, which is a linear function of the
    number of equal pairs of characters.  An ordinary string is r times likelier
    as a random one with a chance of at most 1 / r, for each alphabet."""
    text = text.rstrip("=")
    used, n = Counter(text), len(text)
    alphabet = min((a for a in _ALPHABETS if all(c in a for c in used)), key=len, default=None)
    if alphabet is None or text.isdecimal() or n < 8:
        return 1.0
    k, pairs = len(alphabet), sum(c * (c - 1) // 2 for c in used.values())
    chi2, df = k / n * (2 * pairs + n) - n, k - 1
    uneven = ((max(chi2, 0) / df) ** (1 / 3) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df))

    value = [alphabet.index(c) for c in text]
    high = [v >= k / 2 for v in value]
    n1 = sum(high)
    n0 = n - n1
    if not n1 or not n0:
        return 1.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    expected = 1 + 2 * n0 * n1 / n
    runs_z = abs(runs - expected) / math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    mean = sum(value) / n
    spread = sum((v - mean) ** 2 for v in value)
    serial_z = abs(sum((a - mean) * (b - mean) for a, b in zip(value, value[1:]))) / spread * math.sqrt(n)
    if min(_tail(uneven), 2 * _tail(runs_z), 2 * _tail(serial_z)) < LEAST_P:
        return 1.0
    likelier = -n * math.log(k) - habits.log_chance(text)
    return min(1.0, max(len(_ALPHABETS) * math.exp(-max(likelier, 0)), 1e-30))


def find_secrets(text: str, habits: Habits = ASSUMED_HABITS) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, float]]]:
    """Spans (start, kind number, end) of known forms, and other long tokens (start, end, chance to be ordinary)."""
    known = []
    if ":" in text or "=" in text:
        known += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        known += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    known += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    other = [(m.start(), m.end(), ordinary_chance(m[0], habits)) for m in _LONG.finditer(text)
             if not any(s < m.end() and m.start() < e for s, _, e in known)]
    return sorted(known), other


def corpus_habits(docs: DataFrame, text_col: str = "text") -> Habits:
    """The habits of all words of the corpus."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum((count_habits(b.column(0)) for b in batches), np.zeros(_LETTER_PAIRS + _KIND_TRIPLES, np.int64))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    counts = np.zeros(_LETTER_PAIRS + _KIND_TRIPLES, np.int64)
    for cell, n in docs.select(text_col).mapInArrow(counted, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    return Habits(counts)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: doc_id and spans (start, kind, end) in code points, end exclusive, by start and then kind.

    Null and empty texts have none.  Ids may be null or repeat.  Of the strings
    found by randomness alone, at most one in a thousand is expected to be
    ordinary, at every length."""
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    known_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())]))
    other_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())]))

    habits = corpus_habits(docs, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [find_secrets(t.as_py() or "", habits) for t in b.column(1)]
            known = [[{"start": s, "kind": k, "end": e} for s, k, e in x] for x, _ in found]
            other = [[{"start": s, "end": e, "chance": p} for s, e, p in x] for _, x in found]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(known, known_type), pa.array(other, other_type)], ["doc_id", "known", "other"])

    found = materialise(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        scan, f"doc_id {kind}, known array<struct<start:bigint,kind:bigint,end:bigint>>, other array<struct<start:bigint,end:bigint,chance:double>>"), "secrets")

    def length_class(token):
        return F.floor(F.log2(token["end"] - token["start"]) * 2)

    # step-up rule within each class: the largest chance p with p * tests <= FALSE_SHARE * strings at or below p
    tests = (found.select(F.explode("other").alias("token"))
             .groupBy(length_class(F.col("token")).alias("class"), F.ceil(F.log10("token.chance") * 10).alias("tenths")).count())
    limits, counts = {}, {}
    for row in tests.orderBy("class", "tenths").collect():
        counts.setdefault(row[0], []).append((row[1], row[2]))
    for c, bins in counts.items():
        total, below = sum(n for _, n in bins), 0
        for tenths, n in bins:
            below += n
            if 10 ** (tenths / 10) * total <= FALSE_SHARE * below:
                limits[c] = tenths
    limit = F.create_map(*[F.lit(x) for item in limits.items() for x in item]) if limits else F.lit(None).cast("map<bigint,bigint>")
    random = F.transform(F.filter("other", lambda t: F.ceil(F.log10(t["chance"]) * 10) <= F.coalesce(limit[length_class(t)], F.lit(-10_000))),
                         lambda t: F.struct(t["start"].alias("start"), F.lit(3).cast("long").alias("kind"), t["end"].alias("end")))
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def secret_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``scan_secrets`` summed up: counts of the known forms, a digest of their places, and all places as text."""
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])))

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return scan_secrets(docs, id_col, text_col).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
