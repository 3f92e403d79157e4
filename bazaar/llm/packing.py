"""Packing tokenised documents into training sequences, best two fit.

A sequence is filled greedily with the longest pieces that fit.  Then its
smallest piece gives way to two others that together fill the gap better.
Only the count of pieces of each length matters for this, so the whole corpus
is packed from one small table of lengths, and pieces then find their places
by their number among pieces of equal length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.numbering import number_rows
from bazaar.llm.text import text_slices, word_bounds, word_hashes
from bazaar.session import materialise

TOKENIZER_FILE = "word_bpe_49k.json"
_PLAIN = re.compile("([A-Za-zß-öø-ÿÀ-ÖØ-Þ]*)([!-&(-/:-@\\[-`{-~]*)")
# byte-level vocabularies write each byte as a visible character: itself, or else the next one from U+0100 on
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_AS_CHARACTER = dict(zip([*_VISIBLE, *sorted({*range(256)} - {*_VISIBLE})], map(chr, [*_VISIBLE, *range(0x100, 0x144)]), strict=True))


class WordTokens:
    """Token ids of texts, with the ids of every word seen so far kept in a hash table.

    The tokenizer splits at white space and ignores case, so a word has the
    same ids wherever it stands.  Words are known by 64-bit hashes.  New ones
    of Western letters with marks behind them are split by the vocabulary model
    directly, which gives the same ids as the whole tokenizer.  A table that is
    half full is emptied and learns again.  Texts that hold one of the
    tokenizer's special markers, even inside a word, are encoded as a whole."""

    slots = 1 << 21

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.markers = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.marks: dict[str, list[int]] = {"": []}
        self._clear()

    def _clear(self, words: int = 0) -> None:
        """An empty table with room for so many words at least."""
        self.slots = max(type(self).slots, 1 << (2 * words).bit_length())
        self.shift = np.uint64(65 - self.slots.bit_length())
        self.key = np.zeros(self.slots, np.uint64)
        self.entry = np.zeros(self.slots, np.int32)
        self.start, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _ids(self, word: str) -> list[int]:
        if not (m := _PLAIN.fullmatch(word)):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        letters, marks = m[1].lower(), m[2]
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_AS_CHARACTER)
        if marks not in self.marks:
            if len(self.marks) > 10_000:
                self.marks = {"": []}
            self.marks[marks] = [t.id for t in self.model.tokenize(marks)]
        return [t.id for t in self.model.tokenize(letters)] + self.marks[marks] if letters else self.marks[marks]

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        """The slot that holds each hash, or the free one where its search ends."""
        slot = (hashes >> self.shift).astype(np.int64)
        ask = np.arange(len(hashes))
        while len(ask):
            held = self.key[slot[ask]]
            ask = ask[(held != hashes[ask]) & (held != 0)]
            slot[ask] = (slot[ask] + 1) % self.slots
        return slot

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        found = [self._ids(w.decode()) for w in words]
        ends = np.cumsum([len(x) for x in found])
        first = len(self.start) - 1
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
        self.start = np.concatenate([self.start, self.start[-1] + ends])
        entry = np.arange(first, first + len(words))
        while len(hashes):
            slot = self._slot(hashes)
            _, won = np.unique(slot, return_index=True)
            self.key[slot[won]], self.entry[slot[won]] = hashes[won], entry[won]
            hashes, entry = np.delete(hashes, won), np.delete(entry, won)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a slice of texts, and where each text's begin."""
        text = data.tobytes()
        if not any(m in text for m in self.markers):
            return self._encode_words(data, offsets)
        found = []
        for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if any(m in text[s:e] for m in self.markers):
                found.append(np.array(self.tokenizer.encode(text[s:e].decode(), add_special_tokens=False).ids, np.uint32))
            else:
                found.append(self._encode_words(data[s:e], np.array([0, e - s]))[0])
        return np.concatenate(found), np.concatenate([[0], np.cumsum([len(ids) for ids in found])])

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, at = word_hashes(data, offsets)
        hashes |= np.uint64(1)
        slot = self._slot(hashes)
        new = np.flatnonzero(self.key[slot] == 0)
        if len(new):
            if len(self.start) + len(new) > self.slots // 2:
                self._clear(len(hashes))
                new = np.arange(len(hashes))
            unknown, first = np.unique(hashes[new], return_index=True)
            starts, ends = word_bounds(data, offsets)
            text, picked = data.tobytes(), new[first]
            self._learn(unknown, [text[s:e] for s, e in zip(starts[picked].tolist(), ends[picked].tolist(), strict=True)])
            slot = self._slot(hashes)
        entry = self.entry[slot]
        start, length = self.start[entry], self.start[entry + 1] - self.start[entry]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
        return ids, ends[at]


_tables: WeakKeyDictionary[Broadcast, WordTokens] = WeakKeyDictionary()


def word_tokens(tokenizer_json: Broadcast) -> WordTokens:
    """One table for each Python worker, which later tasks of the job go on with.

    A worker drops a broadcast once it gets other work, and the table, which
    may take over a hundred megabytes, goes with it."""
    if tokenizer_json not in _tables:
        _tables[tokenizer_json] = WordTokens(tokenizer_json.value)
    return _tables[tokenizer_json]


def pieces_of(docs: DataFrame, tokenizer_json: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document: its token ids, then id 0, cut only beyond ``capacity``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(shared)
        for b in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for first, _, data, offsets in text_slices(b.column(1)):
                all_ids, at = tokens.encode(data, offsets)
                for row, (s, e) in enumerate(zip(at[:-1].tolist(), at[1:].tolist()), first):
                    ids = all_ids[s:e].astype("<u4").tobytes() + b"\0\0\0\0"
                    for k, begin in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[begin:begin + 4 * capacity]
                        rows.append(row)
                        piece.append(k)
                        start.append(begin // 4)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first, end, sequence, per_sequence, offset): pieces first..end of a length fill
    ``per_sequence`` places each from ``offset`` in the sequences from ``sequence`` on."""
    left = {n: c for n, c in counts.items() if c}
    mask = sum(1 << n for n in left)
    taken = dict.fromkeys(left, 0)
    out, sequence = [], 0

    def longest(room: int) -> int:
        return (mask & ((1 << (room + 1)) - 1)).bit_length() - 1 if room > 0 else -1

    while mask:
        bin_, gap = {}, capacity
        while (n := longest(gap)) > 0:
            k = min(gap // n, left[n])
            bin_[n] = k
            gap -= k * n
            left[n] -= k
            if not left[n]:
                mask ^= 1 << n
            elif gap >= n:
                break
        small = min(bin_)
        if gap and mask:
            room, best, pair = gap + small, small, None
            x = longest(room - 1)
            while x > 0 and 2 * x > best:
                y = longest(min(x, room - x))
                if y == x and left[x] < 2:
                    y = longest(x - 1)
                if y > 0 and x + y > best:
                    best, pair = x + y, (x, y)
                    if best == room:
                        break
                x = longest(x - 1)
            if pair:
                bin_[small] -= 1
                if not left[small]:
                    mask |= 1 << small
                left[small] += 1
                for n in pair:
                    bin_[n] = bin_.get(n, 0) + 1
                    left[n] -= 1
                    if not left[n]:
                        mask ^= 1 << n
        bin_ = {n: k for n, k in bin_.items() if k}
        times = 1 + min(left[n] // k for n, k in bin_.items())
        offset = 0
        for n, k in sorted(bin_.items(), reverse=True):
            if times > 1:
                left[n] -= k * (times - 1)
                if not left[n]:
                    mask &= ~(1 << n)
            out.append((n, taken[n], taken[n] + k * times, sequence, k, offset))
            taken[n] += k * times
            offset += k * n
        sequence += times
    return out


def pack_sequences(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every document.

    A document is its token ids followed by id 0; null text counts as empty and
    gives that one token.  Rows that repeat are packed as often as they occur.
    The driver sees one count per length, ``capacity`` at most.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer_json = f.read()
    pieces = materialise(pieces_of(docs, tokenizer_json, capacity, id_col, text_col), "pieces")
    places = plan_sequences({r[0]: r[1] for r in pieces.groupBy("length").count().collect()}, capacity)
    plan = docs.sparkSession.createDataFrame(places, "of long, first long, end long, sequence long, per long, base long")
    rank = F.col("place") - F.col("first")
    return (number_rows(pieces, "length", ["doc_id", "piece", "ids_crc32"], "place")
            .join(F.broadcast(plan), (F.col("length") == F.col("of")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("end")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(rank / F.col("per"))).cast("long").alias("sequence_id"),
                    (F.col("base") + rank % F.col("per") * F.col("length")).cast("long").alias("offset")))
