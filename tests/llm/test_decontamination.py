"""Benchmark search against a plain distance table."""

import random

from pyspark.sql import functions as F

from lodestar.llm.decontamination import ItemSearch, edit_distance, find_items, without_items


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min((d, j) for j, d in enumerate(row))


def test_edit_distance():
    rng = random.Random(4)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randrange(1, 80)))
        text = "".join(rng.choices("abc", k=rng.randrange(0, 120)))
        assert edit_distance(pattern, text) == plain_distance(pattern, text)


def test_short_items_are_found_as_whole_words():
    search = ItemSearch([(1, "who am i?"), (2, "art"), (3, "what is 12 + 30")])
    found = lambda text: sorted(key for key, *_ in search.matches(text))
    assert found("so: who am i? an art.") == [1, 2]
    assert found("start, arty, then art") == [2]
    assert found("start, arty, arts, what is 12 + 31, what is 12 + 305") == []
    assert found("what is 12 + 30") == [3]


def test_finds_edited_items_only(spark):
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choices("aeioutrnsl", k=rng.randrange(2, 9))) for _ in range(n))
    items = [(i, words(30)) for i in range(6)] + [(90, "too short"), (91, None)]

    def edited(text, n):
        for _ in range(n):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "x", "xy"]) + text[at + 1 :]
        return text

    docs = [(i, f"{words(200)} {edited(items[i][1], i).upper()}\n\n{words(50)}") for i in range(6)]
    docs += [(10, words(3000)), (11, None), (12, ""), (13, items[2][1][:80]), (14, "too short"), (None, items[1][1]), (15, items[0][1]), (15, items[0][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in find_items(table, bench).collect())
    assert found == [(i, i) for i in range(6)] + [(14, 90), (15, 0), (15, 0)]
    kept = [r.doc_id for r in without_items(table, bench).collect()]
    assert sorted(kept, key=str) == [10, 11, 12, 13, None]
    assert find_items(table, bench.limit(0)).collect() == [] == find_items(table.limit(0), bench).collect()
