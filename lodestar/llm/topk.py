"""Exact top-k search by inner product, pruned dimension block by dimension block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most candidates and most queries that meet in one task. Every candidate is sent once for each block of queries.
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 16384
#: Queries whose first scores are computed together.
_AT_ONCE = 1024
#: Dimensions added to the scores between two rounds of pruning.
DIMENSION_BLOCK = 16
_EXACT = float(1 << 53)


def quantized(vector: str, scale: int = 64) -> Column:
    """``floor(scale * x)`` for every component x, or null for vectors that can't take part.

    These are null vectors and vectors that hold a null, NaN or infinity.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def block_top_k(queries: np.ndarray, vectors: np.ndarray, same: np.ndarray, ids: np.ndarray, k: int) -> list:
    """For each query the positions and scores of its k best vectors, ties to smaller ids.

    The vectors lie in columns, one row for each dimension, with the
    dimensions of the greatest spread first. Scores grow by one block of
    dimensions at a time. After a block, what is left of a score is at most
    the product of the two remaining lengths, so vectors whose greatest
    possible score is below the k-th greatest certain score are dropped and
    the survivors are packed together. ``same`` holds each query's own id,
    whose vectors are left out.
    """
    order = np.argsort(-(vectors.astype(np.float64) ** 2).sum(axis=0), kind="stable")
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    exact = largest * len(order) < _EXACT
    kind = np.float64 if exact else np.int64
    columns, wanted = np.ascontiguousarray(vectors[:, order].T, kind), queries[:, order].astype(kind)
    starts = range(0, len(order), DIMENSION_BLOCK)

    def left(rows: np.ndarray) -> list[np.ndarray]:
        squares = rows.astype(np.float64) ** 2
        return [np.sqrt(squares[s + DIMENSION_BLOCK :].sum(axis=0)) for s in starts]

    mass, query_mass = left(columns), left(wanted.T)
    found = []
    for row, query in enumerate(wanted):
        if row % _AT_ONCE == 0:
            first = wanted[row : row + _AT_ONCE, :DIMENSION_BLOCK] @ columns[:DIMENSION_BLOCK]
        alive = np.flatnonzero(ids != same[row])
        scores = first[row % _AT_ONCE, alive]
        for block, start in enumerate(starts):
            if block:
                rows = slice(start, start + DIMENSION_BLOCK)
                scores = scores + query[rows] @ columns[rows, alive]
            rest = mass[block][alive] * query_mass[block][row] * (1 + 1e-9)
            if len(alive) > k:
                certain = np.partition(scores - rest, len(alive) - k)[len(alive) - k]
                keep = scores + rest >= certain - 1e-6 * abs(certain)
                alive, scores = alive[keep], scores[keep]
        best = np.lexsort((ids[alive], -scores))[:k]
        found.append((alive[best], scores[best].astype(np.int64)))
    return found


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k vectors with the greatest inner product for every query row, exactly.

    Queries are the rows where ``is_query`` holds, candidates are all rows
    with another key. Components count as ``floor(64 * x)``. Returns one row
    per query and rank: ``query_id``, ``rank`` from 1, the key and ``score``;
    ties go to the smaller key, and a query with fewer candidates gets them
    all. Vectors that are null or hold null or non-finite components take no
    part, nor do null keys; vectors meet only those of their own length. Rows
    that repeat a key and vector count once. Scores beyond 64 bits wrap.

    Queries and candidates are dealt into blocks of bounded size by a hash of
    the key, and every pair of blocks is one group, so no task depends on how
    often a vector or a query occurs.
    """
    usable = vectors.select(F.col(key).alias("id"), quantized(vector).alias("v"), is_query.alias("asks"))
    usable = usable.where(F.col("id").isNotNull() & F.col("v").isNotNull()).distinct()
    sizes = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    parts, askers = sizes[0] // CANDIDATE_BLOCK + 1, sizes[1] // QUERY_BLOCK + 1
    length = F.size("v").alias("length")
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    asker = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(askers)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = usable.select("id", "v", length, part.alias("part"), all_of(askers).alias("asker"))
    queries = usable.where("asks").select("id", "v", length, asker.alias("asker"), all_of(parts).alias("part"))

    def search(asking: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(known):
            ids, own = known["id"].to_numpy(), asking["id"].to_numpy()
            found = block_top_k(np.stack(asking["v"]), np.stack(known["v"]), own, ids, k)
            out = [(q, i, s) for q, (at, scores) in zip(own, found, strict=True) for i, s in zip(ids[at], scores, strict=True)]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    names = ["length", "part", "asker"]
    best = (
        queries.groupBy(*names)
        .cogroup(candidates.groupBy(*names))
        .applyInPandas(search, "query_id long, id long, score long")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.distinct()
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
