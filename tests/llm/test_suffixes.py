"""Removal of shared passages against looking up every 50-byte string."""

import random

import numpy as np

from pyspark.sql import functions as F

from lodestar.llm.suffixes import SuffixIndex, remove_repeats, repeats


def expected(docs):
    first = {}
    texts = {k: (t or "").encode() for k, t in docs if k is not None}
    for key, raw in sorted(texts.items()):
        for i in range(len(raw) - 49):
            first.setdefault(raw[i : i + 50], key)
    out = {}
    for key, raw in texts.items():
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 49):
            if first[raw[i : i + 50]] < key:
                gone[i : i + 50] = True
        spans = int((gone[1:] > gone[:-1]).sum() + gone[0])
        out[key] = (len(raw), spans, bytes(b for b, g in zip(raw, gone, strict=False) if not g))
    return out


def test_matches_looking_up_all_strings(spark):
    rng = random.Random(21)
    line = lambda n: "".join(rng.choices("aeioutrnsl é", k=n))
    shared = [line(rng.choice([49, 50, 51, 60, 90, 300])) for _ in range(15)] + ["-" * 70, "ab" * 60, "\0" * 55, "x" * 48 + "\0\0"]
    docs = []
    for i in range(400):
        parts = [line(rng.randrange(0, 60)) if rng.random() < 0.5 else rng.choice(shared)[rng.randrange(0, 5) :] for _ in range(6)]
        docs.append((1000 - i, "".join(parts)))
    docs += [(2000, docs[0][1]), (3, None), (4, ""), (5, "short"), (2001, line(70000) + shared[3])]
    table = spark.createDataFrame([*docs, (2000, docs[0][1]), (None, shared[5])], "doc_id long, text string")
    rows = remove_repeats(table.repartition(5).withColumn("runs", F.lit("clash"))).collect()
    assert len(rows) == len(docs) + 2
    assert {r.doc_id: (r.n_bytes, len(r.spans.starts), bytes(r.kept)) for r in rows if r.doc_id is not None} == expected(docs)
    assert [bytes(r.kept).decode() for r in rows if r.doc_id is None] == [shared[5]]
    assert remove_repeats(table.limit(0)).collect() == []


def test_levels_grow_geometrically():
    rng = np.random.default_rng(1)
    index, seen = SuffixIndex(), {}
    for owner in range(60):
        batch = rng.integers(0, 3000, 50)
        found = index.add(np.array([b"%d." % v for v in batch]).astype("S51"), np.full(50, owner))
        assert found.tolist() == [seen.get(v, owner) < owner for v in batch.tolist()]
        for v in batch.tolist():
            seen.setdefault(v, owner)
        assert len(index.levels) < 9


def test_an_empty_text_before_others(spark):
    """The first 50-byte string after an empty text counts like any other."""
    line = "".join(random.Random(5).choices("aeioutrnsl", k=200))
    rows = spark.createDataFrame([(1, ""), (2, line), (3, line)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(rows).collect()} == {1: b"", 2: line.encode(), 3: b""}


def test_a_common_phrase_alone_sends_nothing_to_the_suffix_index(spark):
    """Texts that share phrases of 24 bytes, but no longer ones, hold no candidates for 50 equal bytes."""
    rng = random.Random(8)
    text = lambda: "".join("".join(rng.choices("abcdefghij", k=12)) + "a phrase of common words" for _ in range(20))
    docs = spark.createDataFrame([(i, text()) for i in range(100)], "doc_id long, text string")
    assert repeats(docs).collect() == []
