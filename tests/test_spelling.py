"""Likely misspellings against trying every edit of every word."""

from __future__ import annotations

import random

from lodestar.operators.spelling import likely_misspellings


def edits(word: str, letters: str) -> set[str]:
    """All texts one typing error away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    for c in letters:
        out |= {a + c + b for a, b in cuts} | {a + c + b[1:] for a, b in cuts if b}
    return out - {word}


def test_equals_trying_every_edit(spark):
    rng, letters = random.Random(6), "abé☃😀1"
    counts = {"".join(rng.choices(letters, k=rng.randint(1, 7))): int(rng.paretovariate(0.4)) for _ in range(1500)}
    counts["x" * 3000] = 1
    want = set()
    for word, n in counts.items():
        if len(word) >= 4 and "1" not in word:
            found = [(-counts[e], e) for e in edits(word, letters) if counts.get(e, 0) >= 100 * n]
            if found:
                want.add((word, n, min(found)[1], -min(found)[0]))
    got = likely_misspellings(spark.createDataFrame(list(counts.items()), "word string, count long")).collect()
    assert len(want) > 20 and len(got) == len(want) and {tuple(r) for r in got} == want
