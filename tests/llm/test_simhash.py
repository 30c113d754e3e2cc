"""SimHash fingerprints and groups against plain definitions."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from lodestar.llm.simhash import fingerprint, near_duplicates, near_fingerprints, one_per_group
from lodestar.llm.simhash import _with_possible_neighbour as possible


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "A b C\td", "x y É é É z z z", "a b c " * 500])
def test_fingerprint(text):
    assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def groups_of(prints):
    """Smallest member of every fingerprint's group, by comparing all pairs."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((a ^ b) % (1 << 64)).bit_count() <= 3 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_links_connect_exactly_the_near_fingerprints(spark):
    rng = random.Random(5)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = {0, -1, signed(1 << 63)}
    for _ in range(40):
        base = rng.getrandbits(64)
        prints.add(signed(base))
        for flips in (1, 2, 3, 3, 3, 4, 5):
            prints.add(signed(base ^ sum(1 << b for b in rng.sample(range(64), flips))))
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    links = [tuple(r) for r in near_fingerprints(possible(table)).select("hub", "print").collect()]
    label = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == groups_of(sorted(prints))


def test_groups_with_odd_rows(spark):
    rows = [(5, "a b c d"), (3, "A b  c\nd"), (9, None), (8, ""), (7, " "), (4, "other words stand here"), (4, "other words stand here"), (None, "lonely text here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("clash"))
    found = sorted((tuple(r) for r in near_duplicates(docs).select("doc_id", "component_id").collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (9, 7), (8, 7), (7, 7), (4, 4), (4, 4), (None, None)], key=str)
    kept = [r.doc_id for r in one_per_group(docs).collect()]
    assert sorted(kept, key=str) == [3, 4, 4, 7, None]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_halves_that_meet_by_chance_are_dropped(spark):
    """Two fingerprints with one equal half and far apart in the other need no variants; near ones and larger groups do."""
    rng = random.Random(8)
    half = lambda: rng.getrandbits(31)
    low, high, near, shared = half(), half(), half() << 32 | half(), half()
    apart = [half() << 32 | low, half() << 32 | low, high << 32 | half(), high << 32 | half()]
    kept = {near, near ^ 7 << 50, *(half() << 32 | shared for _ in range(3))}
    prints = spark.createDataFrame([(p,) for p in [*apart, *kept]], "print long")
    assert {r[0] for r in possible(prints).collect()} == kept
