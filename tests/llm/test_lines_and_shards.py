"""Line removal against comparing all lines, and the sizes of shards."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lodestar.llm import lines as line_removal
from lodestar.llm.lines import _candidates, dedup_lines
from lodestar.llm.sharding import assign_shards, write_shards


def shingles(line):
    return {line[i : i + 8] for i in range(len(line) - 7)} or {line}


def expected(docs):
    """Groups of lines with a similarity of 0.8 by comparing all pairs; the first of each group stays."""
    lines = sorted({line for _, t in docs if t for line in t.split("\n") if line.strip()})
    group = {line: {line} for line in lines}
    for a in lines:
        for b in lines:
            x, y = shingles(a), shingles(b)
            if group[a] is not group[b] and len(x & y) >= 0.8 * len(x | y):
                group[a] |= group[b]
                for line in group[a]:
                    group[line] = group[a]
    seen, out = set(), {}
    for key, text in sorted(d for d in docs if d[0] is not None):
        kept = []
        for line in text.split("\n") if text else []:
            if not line.strip() or id(group[line]) not in seen:
                kept.append(line)
            if line.strip():
                seen.add(id(group[line]))
        out[key] = "\n".join(kept) if text else text
    return out


def test_lines(spark):
    rng = random.Random(12)
    line = lambda n: " ".join("".join(rng.choices("aeioutrnsl", k=rng.randrange(2, 9))) for _ in range(n))
    shared = [line(30) for _ in range(12)] + ["short", "ünï 😀 cödé line with signs", " "]
    docs = []
    for i in range(60):
        own = [line(rng.randrange(1, 25)) for _ in range(3)]
        near = [s[:40] + rng.choice("xyz") + s[41:] if len(s) > 99 and rng.random() < 0.5 else s for s in rng.sample(shared, 4)]
        docs.append((i, "\n".join([*own, *near, ""])))
    docs += [(70, "")]
    table = spark.createDataFrame([*docs, (71, None), (None, "short\nshort")], "doc_id long, text string").withColumn("line", F.lit("clash"))
    rows = dedup_lines(table).collect()
    assert {r.doc_id: r.text for r in rows} == expected(docs) | {71: None, None: "short\nshort"}
    assert sum(r.n_removed for r in rows) > 100
    assert dedup_lines(table.limit(0)).collect() == []


def test_near_copies_among_lines_of_one_template(spark):
    rng = random.Random(14)
    text = lambda n: "".join(rng.choices("aeioutrnsl ", k=n)).replace(" ", "-")
    edited = lambda line, at: line[:at] + "X" + line[at + 1 :]
    template, lines = text(200), []
    for _ in range(120):
        line = template + text(40)
        # A chain: the ends differ more from each other than from the line between them.
        lines += [line, edited(edited(line, 20), 60), edited(edited(edited(edited(line, 20), 60), 100), 140)]
    docs = list(enumerate(rng.sample(lines, len(lines))))
    rows = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == expected(docs)


def template_lines(rng, count):
    """Lines of one template; few pairs are near copies."""
    template, lines = "".join(rng.choices("aeioutrnsl", k=300)), []
    for i in range(count):
        line = list(template)
        for at in rng.sample(range(10, 290, 20), 3):
            line[at : at + 2] = f"{i:02d}"
        lines.append("".join(line))
    return lines


def test_few_lines_that_meet_are_compared_without_dealing_out_their_shingles(spark, monkeypatch):
    def dealt_out(lines):
        raise AssertionError("all shingles were dealt out")

    monkeypatch.setattr(line_removal, "_candidates", dealt_out)
    docs = list(enumerate(template_lines(random.Random(17), 40)))
    rows = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == expected(docs)


def test_crowded_bands_lose_no_near_copies(spark, monkeypatch):
    monkeypatch.setattr(line_removal, "CROWD", 3)
    docs = list(enumerate(template_lines(random.Random(18), 60)))
    rows = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == expected(docs)


def test_lines_of_one_template_are_seldom_candidates_unless_near(spark):
    rng = random.Random(16)
    template, lines = "".join(rng.choices("aeioutrnsl", k=300)), []
    for i in range(60):
        line = list(template)
        # Most pairs of these lines are just too different for near copies.
        for at in rng.sample(range(10, 290, 20), 3):
            line[at : at + 2] = f"{i:02d}"
        lines.append("".join(line))
    sets = [shingles(line) for line in lines]
    near = {(a, b) for b in range(60) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    rows = [(i, line, i) for i, line in enumerate(lines)]
    pairs = {(r.line_id, r.hub) for r in _candidates(spark.createDataFrame(rows, "line_id long, line string, root long")).collect()}
    assert near and near <= pairs and len(pairs) < 60


def test_shards(spark, tmp_path):
    rng = random.Random(13)
    docs = [(i % 50, "x" * rng.randrange(400)) for i in range(900)] + [(5, "same")] * 300 + [(None, None), (7, "y" * 5000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("shard", F.lit("clash"))
    rows = assign_shards(table, limit=3000).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in rows) == sorted((str(k), t or "") for k, t in docs)
    held = {}
    for r in rows:
        held.setdefault(r.shard, []).append(len(r.text or ""))
        assert r.shard_bytes >= len(r.text or "")
    assert all(sum(sizes) <= 3000 or len(sizes) == 1 for sizes in held.values())
    assert not any(a != b and b.startswith(a) for a in held for b in held)
    assert len({r.shard for r in assign_shards(table, limit=1 << 30).collect()}) == 1
    empty = assign_shards(table.limit(0))
    assert empty.collect() == [] and write_shards(empty, f"{tmp_path}/none").collect() == []


def test_shard_files(spark, tmp_path):
    rng = random.Random(15)
    docs = [(i, "x" * rng.randrange(400)) for i in range(500)] + [(5, "same")] * 200 + [(None, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    back = write_shards(assign_shards(table, limit=3000), f"{tmp_path}/out")
    rows = [tuple(r) for r in back.collect()]
    assert Counter(r[:2] for r in rows) == Counter(docs)
    files = Counter()
    for text, file in back.select("text", F.input_file_name()).collect():
        files[file] += len(text or "")
    assert max(files.values()) <= 3000 and len(files) == len({r[2] for r in rows})
    # The same documents in another order and other partitions are filed alike.
    shuffled = spark.createDataFrame(rng.sample(docs, len(docs)), table.schema).repartition(5)
    assert Counter(map(tuple, assign_shards(shuffled, limit=3000).collect())) == Counter(rows)


def test_blank_lines_of_any_kind_stay(spark):
    text = "first line of some text here\r\n\r\n \t\nlast line"
    docs = spark.createDataFrame([(1, text), (2, text.replace("last", "other"))], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in dedup_lines(docs).collect()}
    assert kept == {1: text, 2: "\r\n \t\nother line"}
