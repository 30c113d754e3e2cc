"""The exact Jaccard join against comparing all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import jaccard
from lodestar.llm.jaccard import linked, shingles, similar_sets


def plain_set(text):
    words = "".join(" " if c in " \t\n\v\f\r" else c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(sets):
    """The smallest member that links lead to, per set."""
    label = list(range(len(sets)))
    pairs = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    for _ in sets:
        for i, j in pairs:
            label[i] = label[j] = min(label[i], label[j])
    return label


def copies(rng, count, words=60):
    """Texts of which many were copied from earlier ones with a few words changed (made up for the test)."""
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.8:
            text = rng.choice(texts[-30:]).split(" ")
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                text[rng.randrange(len(text))] = str(rng.random())
            texts.append(" ".join(text[rng.choice([0, 0, 1, 4]) :] or ["x"]))
        else:
            texts.append(" ".join(str(rng.randrange(10**6)) for _ in range(rng.randint(1, words))))
    return texts


def test_links_in_a_region_connect_all_similar_sets():
    rng = random.Random(4)
    for count in (2, 30, 250):
        texts = copies(rng, count)
        label = list(range(count))
        links = linked([shingles(t) for t in texts])
        for _ in range(count):
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        assert label == plain_groups([plain_set(t) for t in texts])


@pytest.mark.parametrize("limit", [jaccard.TASK_SHINGLES, 300])
def test_groups_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(jaccard, "TASK_SHINGLES", limit)
    rng = random.Random(limit)
    texts = copies(rng, 400, 120)
    texts += [None, "", " \n", "One", "one", "a b", "A\tB ", "same words here now again", texts[5], texts[5].upper(), "z " * 50000]
    docs = spark.createDataFrame([(i * 2 + 10, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("node", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets(docs).collect()}
    sets = [plain_set(t) for t in texts]
    assert got == {i * 2 + 10: (len(s), label * 2 + 10) for i, (s, label) in enumerate(zip(sets, plain_groups(sets)))}


def test_repeated_and_null_keys(spark):
    long = [" ".join(f"{k}{i}" for i in range(40)) for k in "abc"]
    rows = [(5, long[0]), (5, long[0]), (5, long[1]), (7, long[1] + " x"), (8, long[0] + " y"), (None, long[0]), (9, long[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in similar_sets(docs).collect()), key=str)
    assert got == sorted([(5, 5), (5, 5), (5, 5), (7, 5), (8, 5), (None, None), (9, 9)], key=str)
    assert similar_sets(docs.limit(0)).collect() == []


def test_shingles_of_odd_texts():
    assert [len(shingles(t)) for t in (None, "", "a", "a b c d", "a b c d e f", "a a a a a a a")] == [0, 0, 1, 1, 2, 1]
    assert np.array_equal(shingles("É b C d e"), shingles("É  B c\td e")) and not np.array_equal(shingles("É"), shingles("é"))
