"""Periodic runs against a search over all periods."""

import random

from pyspark.sql import functions as F

from lodestar.llm.runs import run_summary, runs_of, with_runs


def plain_runs(words):
    """Every run, by trying all periods; a longer period counts only where no shorter one holds the stretch."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(q, len(words) + 1):
            if i < len(words) and words[i] == words[i - q]:
                start = i - q if start is None else start
            elif start is not None:
                inside = any(s <= start and i <= s + n for s, n, _ in found)
                if i - start >= max(6, 4 * q) and not (inside and any(s <= start and i <= s + n and q % p == 0 for s, n, p in found)):
                    found.append((start, i - start, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng, n, letters):
    words = []
    while len(words) < n:
        piece = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
        words += (piece * rng.choice([1, 1, 3, 4, 5, 9]))[: rng.randint(1, 60)]
    return words[:n]


def test_runs_equal_all_periods():
    rng = random.Random(7)
    for trial in range(600):
        words = repetitive(rng, rng.randint(0, 120), range(rng.choice([1, 2, 3, 9])))
        assert runs_of(words) == plain_runs(words), words


def test_texts_with_odd_rows(spark):
    rng = random.Random(8)
    texts = [" ".join(map(str, repetitive(rng, n, "abcdé"))) for n in (5, 6, 40, 300, 5000)]
    texts += [None, "", " \n\t", "one", "a a a a a a", "A a a a a a a", "x y " * 4, "        \n   "]
    texts += [" ".join(str(i) for i in range(3000)) + " z" * 7, texts[2]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "b b b b b b b")], "doc_id long, text string")
    docs = docs.withColumn("runs", F.lit("clash"))
    got = with_runs(docs).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        words = ("b b b b b b b" if row.doc_id is None else texts[row.doc_id] or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert with_runs(docs.limit(0)).collect() == []


def test_summary_takes_the_most_repetitive_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b c b c b"), (2, "no runs")], "doc_id long, text string")
    first, second = run_summary(with_runs(docs)).orderBy("doc_id").collect()
    assert first[1:6] == (2, 6, 13, 2, 6500) and second[1:6] == (0, None, None, None, None)
