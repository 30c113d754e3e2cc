"""Landed JSON files stream into records exactly once, with the batch reader's rules."""

from __future__ import annotations

import json

from lodestar.plans import jobs
from lodestar.sources.json_records import parse_feed, read_record_files
from lodestar.streaming import feed, words
from tests.compare import assert_same_bag

# Made-up delivery bodies.
FIRST = json.dumps([{"id": "1", "name": "a", "mass": 5}, {"id": "2", "name": "b"}], indent=2)
SECOND = json.dumps([{"id": "3", "name": "c", "geolocation": {"type": "Point", "coordinates": [1.0, 2.0]}}])
BROKEN = '[{"id": "4"'


def run(spark, landing, out, name):
    files = feed.landed_files(spark, str(landing))
    records = feed.start_to_parquet(feed.record_stream(files), str(out / "records"), str(out / "ck_records"),
                                    available_now=True, name=f"{name}_records")
    records.awaitTermination(120)
    bad = feed.start_to_parquet(feed.quarantine_stream(files), str(out / "bad"), str(out / "ck_bad"),
                                available_now=True, name=f"{name}_bad")
    bad.awaitTermination(120)


def test_stream_matches_batch_and_resumes(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "2024-01-01").mkdir(parents=True)
    (landing / "2024-01-01" / "a.json").write_text(FIRST, encoding="utf-8")
    (landing / "2024-01-01" / "broken.json").write_text(BROKEN, encoding="utf-8")
    out = tmp_path / "out"
    run(spark, landing, out, "first")
    got = sorted(tuple(r) for r in spark.read.parquet(str(out / "records")).collect())
    want = sorted(tuple(r) for r in read_record_files(spark, str(landing)).collect())
    assert got == want and len(got) == 2
    (landing / "2024-01-01" / "b.json").write_text(SECOND, encoding="utf-8")
    run(spark, landing, out, "second")
    rows = spark.read.parquet(str(out / "records")).collect()
    assert sorted(r.id for r in rows) == ["1", "2", "3"]
    assert [r.file_name for r in spark.read.parquet(str(out / "bad")).collect()] == ["2024-01-01/broken.json"]


def test_incremental_feed_records_continue_after_a_stop(spark, tmp_path):
    """Made-up arrivals in two portions: late, replaced, emptied and invalid files."""
    portions = [
        [(1, "a", 1, '[{"id": "old"}]'), (2, "b", 5, '[{"id": "b"}, {"id": "b"}]'), (3, "c", 1, '[{"id": "c"}]')],
        [(4, "a", 2, '[{"id": "new"}]'), (5, "b", 4, '[{"id": "late"}]'), (6, "c", 1, "[]"), (7, "d", 1, "{"), (8, "a", 1, "x")],
    ]
    expected = [[("a", 1, "old"), ("b", 2, "b"), ("b", 2, "b"), ("c", 3, "c")], [("a", 4, "new"), ("b", 2, "b"), ("b", 2, "b")]]
    for rows, records in zip(portions, expected):
        arrivals = spark.createDataFrame(rows, "arrival_id long, file_name string, at long, body string")
        arrivals.selectExpr("arrival_id", "file_name", "timestamp_seconds(at) AS arrived_at", "body").write.mode("append").parquet(
            str(tmp_path / "impact_feed_arrivals.parquet")
        )
        for _ in range(2):
            current = jobs.incremental_feed_records(spark, str(tmp_path), output_root=str(tmp_path / "out"))
            assert sorted((r.file_name, r.arrival_id, r.id) for r in current.collect()) == records
    quarantine = spark.read.parquet(str(tmp_path / "out" / "arrivals")).where("not valid")
    assert sorted((r.arrival_id, r.body) for r in quarantine.collect()) == [(7, "{"), (8, "x")]


def test_incremental_feed_records_equal_the_batch_reader(spark, data_root):
    root = f"{data_root}/sf0.01"
    arrivals = spark.read.parquet(f"{root}/impact_feed_arrivals.parquet")
    batch = parse_feed(arrivals.withColumnsRenamed({"arrival_id": "feed_id", "arrived_at": "received_at"}))
    streamed = jobs.incremental_feed_records(spark, root)
    assert streamed.columns == ["file_name", "arrival_id", *batch.columns[1:]]
    assert batch.count() > 0
    assert_same_bag(streamed.drop("arrival_id").collect(), batch.collect())


def test_word_counts_after_late_files_and_a_restart(spark, tmp_path):
    """Totals equal those of the distinct lines, however the deliveries are cut and when they come."""
    lines = [("a.txt", 1, "One two, two"), ("a.txt", 2, "three"), ("a.txt", 2, "three!"), ("b.txt", 1, "One two, two"), ("b.txt", 2, None)]
    deliveries = [lines[:2], lines[1:4], lines, [("c.txt", 7, "late two")]]
    schema, landing = "source string, line_no long, line string", str(tmp_path / "lines")
    for number, delivery in enumerate(deliveries):
        spark.createDataFrame(delivery, schema).write.mode("append").parquet(landing)
        if number != 1:
            arriving = spark.readStream.schema(schema).parquet(landing)
            words.start_word_counts(arriving, str(tmp_path / "counts"), available_now=True).awaitTermination(120)
    got = {r.word: r["count"] for r in words.current_counts(spark, str(tmp_path / "counts")).collect()}
    assert got == {"one": 2, "two": 5, "three": 2, "late": 1}
