"""Held-out accuracy of both classifiers on invented documents, and odd rows."""

import random
import zlib

import numpy as np

from lodestar.llm import quality, toxicity


def test_held_out_accuracy(spark):
    """Junk and insults are made up for the test."""
    rng = random.Random(31)
    word = lambda: "".join(rng.choices("aeioutrnsl", k=rng.randrange(2, 8)))
    docs, labels = [], {}
    for i in range(900):
        good, toxic = int(i % 4 > 0), int(i % 5 == 0)
        words = [word() + ("" if good else "***") for _ in range(rng.randrange(20, 120))]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["grumblefoot", "Nincompoop"])
        docs.append((i, " ".join(words)))
        labels[i] = good, toxic
    docs += [(2000, None), (2001, ""), (None, "a b"), (2002, "x " * 200000)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(2001, None, None)], "doc_id long, quality int, toxic int")
    for place, module, limit in ((0, quality, quality.ACCEPT), (1, toxicity, toxicity.TOXIC)):
        score = module.score(module.fit(table, marks), "text")
        rows = [(r[0], r[1]) for r in table.select("doc_id", score).collect()]
        assert len(rows) == len(docs) and all(0 <= s <= 1 for _, s in rows)
        held = [(labels[i][place], s >= limit) for i, s in rows if i in labels and zlib.crc32(str(i).encode()) % 4 == 2]
        assert len(held) > 100 and sum(a == b for a, b in held) >= 0.95 * len(held)
        empty = module.fit(table, marks.limit(0))
        assert len(set(empty.scores(["a", "", None]))) == 1


def test_calibration_ignores_the_order_of_equal_scores():
    labels = np.zeros(100)
    for toxic in (0, 99):
        labels[:] = 0
        labels[toxic] = 1
        raw, probability = toxicity._isotonic(np.full(100, 0.3), labels)
        assert np.interp(0.3, raw, probability) == 0.01
