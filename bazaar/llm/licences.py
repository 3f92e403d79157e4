"""Licence notices in texts, found with a suffix automaton over template words.

One automaton holds all templates.  Reading a text word by word, it knows at
every place the longest run of words up to there that stands in any template.
Long runs of one template are then chained into spans that may skip a few
changed words, such as names and years, but not the words that tell a licence
from its neighbours.  Where spans overlap, the best covered one counts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short phrases that settle a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GNU = [("gpl-2", "General", "2"), ("gpl-3", "General", "3"), ("lgpl-2.1", "Lesser General", "2.1"), ("lgpl-3", "Lesser General", "3"),
        ("agpl-3", "Affero General", "3")]
_COMMONS = [("cc-by", "Attribution"), ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-nc", "Attribution-NonCommercial"), ("cc-by-nd", "Attribution-NoDerivatives"),
            ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"), ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives")]
_COMMONS_VERSIONS = ["4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic"]

# Customary notices of each licence.  Words in <> decide which licence it is: a text must have them with nothing put between.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
            " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("mit", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES"
            " OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE <AUTHORS OR COPYRIGHT HOLDERS> BE"
            " LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY"),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
                 " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    *((label, f"This work is licensed under the <GNU {name} Public License, version {version}>.") for label, name, version in _GNU),
    *((label, f"<GNU {name} Public License version {version}> as published by the Free Software Foundation") for label, name, version in _GNU),
    *((label, f"This program is free software: you can redistribute it and/or modify it under the terms of the <GNU {name} Public License>"
              f" as published by the Free Software Foundation, either <version {version} of> the License, or (at your option) any later version.")
      for label, name, version in _GNU),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
            " following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((label, f"Licensed under <{label.replace('-', ' ')} {version.split()[0]}>.") for label, _ in _COMMONS for version in _COMMONS_VERSIONS),
    *((label, f"This work is licensed under a <Creative Commons {name} {version.split()[0]}> {version.split()[1]} License.")
      for label, name in _COMMONS for version in _COMMONS_VERSIONS),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]

LONG_RUN = 4
LARGEST_SKIP = 8
LEAST_COVER = 0.6

# Digits, a-z and all bytes of other scripts make words; A-Z are lower-cased.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _deciding(text: str) -> frozenset[tuple[int, int]]:
    """Places (start, end), in words, of what stands in <>."""
    ends = [0]
    for part in text.replace(">", "<").split("<"):
        ends.append(ends[-1] + len(words_of(part.encode())))
    return frozenset(zip(ends[1:-1:2], ends[2::2]))


class PhraseAutomaton:
    """Suffix automaton of several word sequences; state 0 is the empty run."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        texts = [*((v, k) for k, v in phrases.items()), *notices]
        self.templates = [(label, words_of(text.encode())) for label, text in texts]
        self.deciding = [_deciding(text) for _, text in texts]
        self.longest, self.shorter, self.step = [0], [-1], [{}]
        self.ends: list[dict[int, int]] = [{}]
        for t, (_, words) in enumerate(self.templates):
            last = 0
            for place, word in enumerate(words):
                last = self._add(last, word)
                self.ends[last].setdefault(t, place)
        for state in sorted(range(1, len(self.step)), key=self.longest.__getitem__, reverse=True):
            for t, place in self.ends[state].items():
                self.ends[self.shorter[state]].setdefault(t, place)
        self.vocabulary = {w for _, words in self.templates for w in words}
        # phrases that end wherever a state is reached: (words, label)
        whole: dict[int, list[tuple[int, str]]] = {}
        for label, words in self.templates[:len(phrases)]:
            state = 0
            for w in words:
                state = self.step[state][w]
            whole.setdefault(state, []).append((len(words), label))
        self.phrases = [self._inherited(s, whole) for s in range(len(self.step))]

    def _inherited(self, state: int, whole: dict[int, list[tuple[int, str]]]) -> list[tuple[int, str]]:
        found = []
        while state > 0:
            found += whole.get(state, [])
            state = self.shorter[state]
        return found

    def _new(self, longest: int, shorter: int, step: dict[bytes, int]) -> int:
        self.longest.append(longest)
        self.shorter.append(shorter)
        self.step.append(step)
        self.ends.append({})
        return len(self.step) - 1

    def _split(self, at: int, word: bytes) -> int:
        """The state of the run at ``at`` plus ``word``, made separate if longer runs share it."""
        state = self.step[at][word]
        if self.longest[state] == self.longest[at] + 1:
            return state
        own = self._new(self.longest[at] + 1, self.shorter[state], dict(self.step[state]))
        self.shorter[state] = own
        while at >= 0 and self.step[at].get(word) == state:
            self.step[at][word] = own
            at = self.shorter[at]
        return own

    def _add(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new, at = self._new(self.longest[last] + 1, 0, {}), last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.shorter[at]
        if at >= 0:
            self.shorter[new] = self._split(at, word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Phrases (start, label) and maximal long runs (start, end, state)."""
        phrases, runs = [], []
        state = length = 0
        known = self.vocabulary
        for i, word in enumerate(words):
            if word not in known:
                if length >= LONG_RUN:
                    runs.append((i - length, i, state))
                state = length = 0
                continue
            if word not in self.step[state]:
                if length >= LONG_RUN:
                    runs.append((i - length, i, state))
                while word not in self.step[state]:
                    state = self.shorter[state]
                length = self.longest[state]
            state, length = self.step[state][word], length + 1
            for n, label in self.phrases[state]:
                if n <= length:
                    phrases.append((i + 1 - n, label))
        if length >= LONG_RUN:
            runs.append((len(words) - length, len(words), state))
        return phrases, runs

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, str, float]]:
        """(start, end, label, covered share) of chains of runs that cover enough of a template, its deciding words included."""
        chains: dict[int, tuple[int, int, int, int, frozenset[tuple[int, int]]]] = {}
        found = []

        def close(t: int) -> None:
            start, end, _, covered, missing = chains.pop(t)
            label, words = self.templates[t]
            if covered >= LEAST_COVER * len(words) and not missing:
                found.append((covered / len(words), covered, start, end, label))

        for start, end, state in runs:
            for t, place in self.ends[state].items():
                begin = place + 1 - (end - start)
                if t in chains and (start - chains[t][1] > LARGEST_SKIP or begin < chains[t][2]):
                    close(t)
                first, _, _, covered, missing = chains.get(t, (start, 0, 0, 0, self.deciding[t]))
                missing = frozenset((a, b) for a, b in missing if a < begin or b > place + 1)
                chains[t] = (first, end, place + 1, covered + end - start, missing)
        for t in list(chains):
            close(t)
        best: list[tuple[int, int, str, float]] = []
        taken: list[int] = []  # starts and ends of the best spans, in order
        for cover, _, start, end, label in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            at = bisect_right(taken, start)
            if at % 2 == 0 and at == bisect_left(taken, end):
                taken[at:at] = [start, end]
                best.append((start, end, label, cover))
        return sorted(best)


@lru_cache(maxsize=1)
def automaton() -> PhraseAutomaton:
    return PhraseAutomaton(PHRASES, NOTICES)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: doc_id, n_words, phrases (start, label) and spans (start, end, label, cover), places counted in words.

    Null and empty texts have no words and no finds; rows that repeat are scanned each."""
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    phrase = pa.struct([("start", pa.int64()), ("label", pa.string())])
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("cover", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton()
        for b in batches:
            n, phrases, spans = [], [], []
            for text in b.column(1):
                words = words_of(text.as_py()) if text.is_valid else []
                places, runs = found.scan(words)
                n.append(len(words))
                phrases.append([{"start": s, "label": x} for s, x in places])
                spans.append([{"start": s, "end": e, "label": x, "cover": c} for s, e, x, c in found.spans(runs)])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64()), pa.array(phrases, pa.list_(phrase)), pa.array(spans, pa.list_(span))],
                                             ["doc_id", "n_words", "phrases", "spans"])

    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(
        scan, f"doc_id {kind}, n_words bigint, phrases array<struct<start:bigint,label:string>>,"
              " spans array<struct<start:bigint,end:bigint,label:string,cover:double>>")


def licence_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``scan_licences`` summed up: places of the short phrases, labels of them and of both, and a score.

    The score is the largest covered share of a notice, 1 for a phrase, 0 without finds."""
    labels = F.array_sort(F.array_distinct("phrases.label"))
    both = F.array_sort(F.array_union("phrases.label", "spans.label"))
    cover = F.coalesce(F.array_max("spans.cover"), F.lit(0.0))
    return scan_licences(docs, id_col, text_col).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"), F.concat_ws(",", labels).alias("base_labels"), F.concat_ws(",", both).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(cover, F.lit(1.0))).alias("score"), "spans")
