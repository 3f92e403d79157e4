"""Ranked search, the manifest and minhash groups against plain versions; all texts are made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import jobs, manifest, minhash, mixing, neighbours, packing, ranked_search, sampling


def prose(rng, n, vocabulary=200):
    return " ".join(f"w{int(rng.paretovariate(0.8)) % vocabulary}" for _ in range(n))


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())


def test_ranked_search_equals_a_plain_one(spark):
    rng = random.Random(1)
    texts = [None, "", "...", "É é W1", *(prose(rng, rng.randrange(1, 300)) for _ in range(150)), prose(rng, 40_000, 30_000)]
    rows = [*enumerate(texts), (None, "w1 w2"), (7, texts[7]), (8, texts[7])]
    asked = [(1, "W1, w2! w2 é"), (1, "w3"), (2, None), (3, "--"), (4, "unheard"), (5, prose(rng, 60)), (None, "w5")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string").repartition(5)
    found = defaultdict(list)
    for r in sorted(ranked_search.search(docs, spark.createDataFrame(asked, "item_id long, text string"), k=20).collect(), key=lambda r: r["rank"]):
        found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))

    counts = [(i, Counter(terms_of(t))) for i, t in rows]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    items = defaultdict(set)
    for item, text in asked:
        items[item].update(terms_of(text))
    for item, terms in items.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            scores.append((-score, i is None, i))
        best = [(k, i, -s) for k, (s, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:20], 1)]
        assert found[item] == best


def test_ranked_search_equals_sql(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    assert {tuple(r) for r in jobs.rank_documents(spark, tables).collect()} == set(con.execute(jobs.RANKED_SEARCH_SQL).fetchall())


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([manifest.digest(levels[-1][k:k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def plain_path(levels, at):
    for nodes in levels[:-1]:
        first = at - at % 3
        yield nodes[first:at], nodes[at + 1:first + 3]
        at //= 3


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "ROWS_PER_BUCKET", 20)
    rows = [(i * 7 % 101 if i else None, [None, "", "a", "é", "b"][min(i % 9, 4)], "en", i, None if i == 5 else f"line {i}\nend") for i in range(100)] + [(900, "lone", None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(4)
    # made up for the test: every second document has lost its line breaks on the way
    got = {r[0]: r[4].replace("\n", "") if r[4] and r[3] is not None and r[3] % 2 else r[4] for r in rows}
    received = docs.withColumn("place", F.when(F.col("n_chars") % 2 == 1, F.translate("text", "\n", "")).otherwise(F.col("text")))
    found = {r["doc_id"]: r for r in manifest.check_rows(received, {"text": "place"}, levels=block_levels).collect()}
    assert len(found) == len(rows)

    def leaf(*fields):
        return manifest.digest(["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])

    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        groups[r[1]].append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_levels([leaf(*r) for r in groups[s]]) for s in order}
    top = plain_levels([trees[s][-1][0] for s in order])
    for k, s in enumerate(order):
        for at, r in enumerate(groups[s]):
            path = [*plain_path(trees[s], at), *plain_path(top, k)]
            folded = leaf(*r[:4], got[r[0]])
            for left, right in path:
                folded = manifest.digest([*left, folded, *right])
            own = found[r[0]]
            assert (own["leaf"], own["subroot"], own["root"]) == (leaf(*r), trees[s][-1][0], top[-1][0])
            assert own["proof_sha256"] == hashlib.sha256("".join(x for pair in path for side in pair for x in side).encode()).hexdigest()
            assert (own["folded_root"], own["verified"]) == (folded, got[r[0]] == r[4])


def test_manifest_of_few_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert manifest.check_rows(spark.createDataFrame([], schema), {}).count() == 0
    [one] = manifest.check_rows(spark.createDataFrame([(1, None, None, None, None)], schema), {}).collect()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] == manifest.digest(["1:1", "-", "-", "-", "-"])
    twice = manifest.check_rows(spark.createDataFrame([(1, "a", None, None, "x")] * 5, schema), {}).collect()
    assert len(twice) == 5 and all(r["verified"] for r in twice)


def groups_of(sets, percent):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(sets, 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: find(i) for i in sets}


def test_minhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "one", "One", "two words", "TWO words", "words two"]
    for size in (8, 40, 300):
        for _ in range(6):
            base = prose(rng, size, 2000).split()
            for _ in range(8):  # a chain: each version differs a little from the one before
                base[rng.randrange(len(base))] = f"x{rng.randrange(10**6)}"
                texts.append(" ".join(base))
    texts += texts[20:30]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[20], "clash")], "doc_id long, text string, set_id string")
    found = {r["doc_id"]: r for r in minhash.near_copy_groups(docs).collect()}
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").encode().lower().split()
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    assert {i: found[i]["n_shingles"] for i in sets} == {i: len(s) for i, s in sets.items()}
    expected = groups_of(sets, 80)
    assert {i: found[i]["component_id"] for i in sets} == expected
    assert all(found[i]["kept"] == (expected[i] == i) for i in sets)
    assert found[None]["component_id"] is None and found[None]["kept"]
    assert minhash.near_copy_groups(docs.limit(0)).count() == 0


def test_bands_meet_as_often_as_similar_sets_should():
    rng, met = np.random.default_rng(4), 0
    for _ in range(300):  # 160 shared of 200 in all
        every = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
        bands = minhash.bands_of(minhash.minhashes([every[:180], np.concatenate([every[:160], every[180:]])]))
        same = bands[0] == bands[1]
        met += same[:minhash.BANDS].any() and same[minhash.BANDS:].any()
    assert met >= 299


def test_special_markers_are_tokens_of_their_own():
    import pyarrow as pa
    from bazaar.llm.text import text_slices
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        cached, whole = packing.WordTokens(f.read()), Tokenizer.from_file(path)
    odd = ["x <|endoftext|> y", "in<|endoftext|>side", "<|startoftext|>", "plain words", "", "<|EndOfText|> <|endoftext"]
    for _, _, data, offsets in text_slices(pa.array(odd)):
        ids, at = cached.encode(data, offsets)
        assert [ids[s:e].tolist() for s, e in zip(at[:-1], at[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in odd]


def test_mixing_gives_repeated_rows_their_share(spark):
    docs = spark.createDataFrame([(i % 50, f"text {i % 50} " * (i % 50 % 7 + 1), "abc"[i % 50 % 3], i) for i in range(400)], "doc_id long, text string, source string, extra long")
    wanted = sum(r["copies"] for r in mixing.copies_to_take(docs).collect())
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == wanted


def test_neighbours_of_very_long_vectors(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(400, 16))
    points[::10] *= 1e20
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest(rows, F.col("vec_id") % 20 == 0).collect():
        found[r["query_id"]].add(r["vec_id"])
    hits = 0
    for q in range(0, 400, 20):
        score = (points * points[q]).sum(1)
        score[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-score)[:20].tolist()))
    assert hits >= 0.95 * 400


def test_samples_are_the_same_however_rows_are_dealt(spark):
    rows = spark.range(2000).select("id", (F.col("id") % 3).alias("label"))
    some = [{tuple(r) for r in sampling.sample_per_label(rows.repartition(n), "id", "label", 20).collect()} for n in (1, 7)]
    assert some[0] == some[1] and len(some[0]) == 60
