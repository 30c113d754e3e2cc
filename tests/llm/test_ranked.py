"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lodestar.llm import ranked
from lodestar.llm.ranked import best_documents


def plain_ranking(docs, items, k):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    counted = [(key, Counter(words(text))) for key, text in docs]
    n = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
    rows = set()
    for item, text in items:
        scores = []
        for key, c in counted:
            m = 100 - 25 + 25 * sum(c.values()) * n // max(total, 1)
            score = sum(weight(t) * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in words(text))
            scores += [(-score, key)] if score > 0 else []
        rows |= {(item, rank, key, -s) for rank, (s, key) in enumerate(sorted(scores)[:k], 1)}
    return rows


def test_ranking_equals_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(ranked, "BLOCK_POSTINGS", 500)
    monkeypatch.setattr(ranked, "WIDTH", 3)
    rng = random.Random(2)
    word = lambda: rng.choice(["Thé", "of", "a1", "x", "it's", "Zürich"] + [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(6)])
    texts = [" ".join(word() for _ in range(int(rng.paretovariate(0.7)) % 300)) for _ in range(400)]
    texts[10:60] = [texts[3]] * 50
    docs = [(i * 3, t) for i, t in enumerate([*texts, None, "", " . ", "long " * 40000])]
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([0, 1, 3, 30, 200])] + [(9, texts[3]), (10, None), (11, "unheardof"), (12, "long LONG")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("terms", F.lit("clash")).repartition(3)
    got = best_documents(table, spark.createDataFrame(items, "item_id long, text string"), 20).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_ranking(docs, items, 20)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "b"), (3, "c"), (4, "c d"), (5, "e")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in best_documents(docs, items).orderBy("rank").collect()] == [(1, 1), (2, 1)]
    assert best_documents(docs.limit(0), items).collect() == best_documents(docs, items.limit(0)).collect() == []
