"""Nearest neighbours by inner product, from one-bit codes of randomly rotated vectors.

After a random rotation the signs of a vector's coordinates say much about its
direction.  The inner product of a query with those signs, divided by a stored
correction, estimates the true product, and the error has a known bound.  The
best estimates are compared exactly first; after that only vectors whose
estimate and error together can still beat the worst of the nearest so far.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import materialise

VECTORS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 2_000
ERROR_WIDTH = 3.0
LEAST_BITS = 256


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every process.

    Short vectors are turned in a larger space, as if they had more components
    that are zero: their codes are longer, and the estimates better."""
    size = max(dimensions, LEAST_BITS)
    q, r = np.linalg.qr(np.random.default_rng(dimensions).normal(size=(size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)[:dimensions]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their lengths, and the correction: how well the signs follow the direction."""
    largest = np.abs(vectors).max(1, keepdims=True)
    scaled = vectors / largest
    length = np.linalg.norm(scaled, axis=1)
    turned = (scaled / length[:, None]).astype(np.float32) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length * largest[:, 0], np.abs(turned).sum(1, dtype=float) / np.sqrt(turned.shape[1])


def estimates(queries: np.ndarray, codes: np.ndarray, length: np.ndarray, correction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner product of each query with each coded vector, and the widest error to expect; both for queries of length 1."""
    turn = rotation(queries.shape[1])
    d = turn.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(d))
    largest = np.abs(queries).max(1, keepdims=True)
    direction = queries / largest / np.linalg.norm(queries / largest, axis=1, keepdims=True)
    cosine = (direction.astype(np.float32) @ turn) @ signs.T / correction
    return cosine * length, (ERROR_WIDTH * np.sqrt(np.maximum(1 / correction ** 2 - 1, 0) / max(d - 1, 1)) + 1e-5) * length


def nearest_of(query: np.ndarray, points: np.ndarray, ids: np.ndarray, estimate: np.ndarray, error: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and scores of the ``k`` nearest points, and how many points were compared exactly."""
    def compare(some: np.ndarray) -> np.ndarray:
        return (points[some] * query).sum(1)

    if len(ids) > 2 * k:
        first = np.argpartition(-estimate, 2 * k - 1)[:2 * k]
        score = compare(first)
        # an inner product with the query itself, not with its direction
        least = np.partition(score, -k)[-k] / np.linalg.norm(query / np.abs(query).max()) / np.abs(query).max()
        rest = estimate + error >= least
        rest[first] = False
        rest = np.flatnonzero(rest)
        at, score = np.concatenate([first, rest]), np.concatenate([score, compare(rest)])
    else:
        at = np.arange(len(ids))
        score = compare(at)
    best = np.lexsort((ids[at], -score))[:k]
    return at[best], score[best], len(at)


def _nearest_in_block(k: int):
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            points, ids = np.stack(vectors["vector"]).astype(np.float64), vectors["id"].to_numpy()
            codes = np.frombuffer(b"".join(vectors["code"]), np.uint8).reshape(len(vectors), -1)
            length, correction = vectors["length"].to_numpy(), vectors["correction"].to_numpy()
            for at in range(0, len(queries), 200):
                some = queries.iloc[at:at + 200]
                asked = np.stack(some["vector"]).astype(np.float64)
                for q, own, estimate, error in zip(asked, some["id"], *np.broadcast_arrays(*estimates(asked, codes, length, correction)), strict=True):
                    others = np.flatnonzero(ids != own)
                    near, score, _ = nearest_of(q, points[others], ids[others], estimate[others], error[others], k)
                    found.append(pd.DataFrame({"query_id": own, "vec_id": ids[others][near], "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, the ``k`` other rows of largest inner product.

    Nearest first, ties to the smaller id, scores in double precision on the
    stored vectors.  Rows with a null id, and vectors that are null, all zero or
    have null or non-finite components take no part; vectors are compared with
    those of equal length.  Queries and vectors meet in blocks of bounded size,
    each pair of blocks in one task."""
    valid = (F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
             & F.exists("vector", lambda x: x != 0))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
            .where("id is not null").where(valid).withColumn("dimensions", F.size("vector")))

    def with_codes(batches):
        for b in batches:
            for _, same in b.groupby("dimensions"):
                codes, length, correction = encode(np.stack(same["vector"]))
                yield same.assign(code=[c.tobytes() for c in codes], length=length, correction=correction)

    index = materialise(rows.mapInPandas(with_codes, "id long, vector array<double>, asks boolean, dimensions int, code binary, length double, correction double"), "codes")
    counts = index.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = counts[0] // VECTORS_PER_BLOCK + 1, counts[1] // QUERIES_PER_BLOCK + 1
    asked = (index.where("asks").select("id", "vector", "dimensions", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"),
                                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")))
    held = (index.select("id", "vector", "dimensions", "code", "length", "correction", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")))
    keys = ["dimensions", "part", "block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(_nearest_in_block(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
