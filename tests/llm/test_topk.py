"""Exact top-k search against sorting all scores."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from lodestar.llm.topk import block_top_k, top_k


def brute_force(rows, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_matches_sorting_all_scores(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) + (i % 3) * (d < 5) for d in range(40)]) for i in range(230)]
    rows += [(i, rows[3][1]) for i in range(300, 330)]
    rows += [(400, None), (420, [None] * 40), (440, [float("nan")] * 40), (460, [float("inf")] * 40), (480, [0.5, 1.0]), (481, [1.0, 1.0])]
    table = spark.createDataFrame(rows + rows[:2], "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = [tuple(r) for r in top_k(table, F.col("vec_id") % 20 == 0).collect()]
    assert set(found) == brute_force(rows, 20) and len(found) == len(set(found))
    assert top_k(table.limit(0), F.lit(True)).collect() == []


def test_pruning_keeps_ties_and_large_values():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (500, 48)) * np.where(np.arange(48) < 8, 50, 1)
    for scale in (1, 1 << 22):
        ids = rng.permutation(500)
        scores = (vectors[:5] * scale) @ (vectors.T * scale)
        found = block_top_k(vectors[:5] * scale, vectors * scale, np.full(5, -1), ids, 20)
        for row, (at, got) in enumerate(found):
            want = np.lexsort((ids, -scores[row]))[:20]
            assert (at == want).all() and (got == scores[row][want]).all()
