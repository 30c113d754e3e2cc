"""Feed validation, latest-delivery selection, schema inference and the file readers."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from lodestar.sources import json_records
from lodestar.sources.text import read_text_lines

FEED_SCHEMA = "feed_id bigint, file_name string, received_at timestamp, body string"

GOOD = json.dumps(
    [
        {"id": "1", "name": "Thür", "mass": 12, "fall": "Found", "reclat": "1.5", "reclong": "2.5",
         "geolocation": {"type": "Point", "coordinates": [2.5, None]}, "nametype": "Valid"},
        {"id": "2", "mass": "7.99", "geolocation": None},
        {"id": "3", "mass": 0.1, "geolocation": {"type": "Point"}},
    ],
    indent=2,
    ensure_ascii=True,
)

# Made-up delivery bodies, valid and deliberately broken.
BODIES = {
    "good": (GOOD, True),
    "crlf": ('[\r\n  {"id": "4"}\r\n]\r\n', True),
    "empty": ("  [ ]  ", True),
    "truncated": ('[\n  {"id": "5", "mass": 2', False),
    "trailing text": ('[{"id": "6"}] xyz', False),
    "trailing bracket": ('[{"id": "7"}]]', False),
    "second array": ('[{"id": "8"}] [{"id": "9"}]', False),
    "numbers": ("[1, 2]", False),
    "mixed": ('[{"id": "10"}, 2]', False),
    "null element": ('[{"id": "11"}, null]', False),
    "object": ('{"id": "12"}', False),
    "blank": ("   ", False),
    "single quotes": ("[{'id': '13'}]", False),
    "nan literal": ('[{"id": "14", "mass": NaN}]', False),
}


@pytest.fixture()
def deliveries(spark):
    rows = [
        (i, f"feed/{name}.json", datetime(2024, 1, 1 + i), body)
        for i, (name, (body, _)) in enumerate(BODIES.items())
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_validity_of_each_body(deliveries):
    got = {r.file_name: r.valid for r in json_records.checked_bodies(deliveries).collect()}
    assert got == {f"feed/{name}.json": ok for name, (_, ok) in BODIES.items()}


def test_quarantine_lists_every_invalid_delivery(deliveries):
    bad = {r.file_name for r in json_records.malformed_deliveries(deliveries).collect()}
    assert bad == {f"feed/{name}.json" for name, (_, ok) in BODIES.items() if not ok}


def test_parsed_values(deliveries):
    rows = {r.id: r for r in json_records.parse_feed(deliveries).collect()}
    assert set(rows) == {"1", "2", "3", "4"}
    assert rows["1"].name == "Thür" and rows["1"].mass == "12"
    assert rows["1"].coordinates == [2.5, None] and rows["1"].geo_type == "Point"
    assert rows["2"].mass == "7.99" and rows["2"].coordinates is None and rows["2"].geo_type is None
    assert rows["3"].mass == "0.1" and rows["3"].geo_type == "Point" and rows["3"].coordinates is None
    assert rows["4"].file_name == "feed/crlf.json"
    assert list(json_records.parse_feed(deliveries).columns) == list(json_records.PARSED_COLUMNS)


def test_latest_delivery_wins(spark):
    rows = [
        (1, "a.json", datetime(2024, 1, 1), '[{"id": "old"}]'),
        (2, "a.json", datetime(2024, 3, 1), '[{"id": "new"}]'),
        (3, "b.json", datetime(2024, 2, 1), '[{"id": "b1"}]'),
        (4, "b.json", datetime(2024, 2, 1), '[{"id": "b2"}]'),
        (5, "c.json", datetime(2024, 5, 1), '[{"id": "c-truncated"'),
        (6, "c.json", datetime(2024, 4, 1), '[{"id": "c-valid"}]'),
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    assert sorted(r.id for r in json_records.parse_feed(df).collect()) == ["b2", "new"]
    assert {r.feed_id for r in json_records.malformed_deliveries(df).collect()} == {5}


def test_inferred_schema(deliveries):
    got = dict(json_records.infer_feed_schema(deliveries).collect())
    assert got == {
        "id": "string",
        "name": "string",
        "mass": "string",
        "fall": "string",
        "reclat": "string",
        "reclong": "string",
        "nametype": "string",
        "geolocation.type": "string",
        "geolocation.coordinates": "array<double>",
    }


def test_inferred_number_types(spark):
    bodies = [
        '[{"i": 1, "f": 1, "b": true, "n": null, "a": [1, 2], "e": [], "x": {"y": {"z": 2.5}}}]',
        '[{"i": 2, "f": 2.5, "b": false, "n": null, "a": [3], "e": [], "x": {"y": {"z": 1e3}}}]',
    ]
    df = spark.createDataFrame([(i, f"f{i}", datetime(2024, 1, 1), b) for i, b in enumerate(bodies)], FEED_SCHEMA)
    got = dict(json_records.infer_feed_schema(df).collect())
    assert got == {
        "i": "bigint", "f": "double", "b": "boolean", "n": "string",
        "a": "array<bigint>", "e": "array<string>", "x.y.z": "double",
    }


def test_read_record_files(spark, tmp_path):
    (tmp_path / "feed" / "2024-01-01").mkdir(parents=True)
    (tmp_path / "feed" / "2024-01-01" / "good.json").write_text(GOOD, encoding="utf-8")
    (tmp_path / "feed" / "2024-01-01" / "crlf.json").write_bytes(b'[\r\n  {"id": "4"}\r\n]\r\n')
    (tmp_path / "feed" / "broken.json").write_text('[{"id": "5"', encoding="utf-8")
    (tmp_path / "feed" / "empty.json").write_text("[]", encoding="utf-8")
    folder = str(tmp_path)
    rows = json_records.read_record_files(spark, folder).collect()
    assert sorted((r.file_name, r.id) for r in rows) == [
        ("feed/2024-01-01/crlf.json", "4"),
        ("feed/2024-01-01/good.json", "1"),
        ("feed/2024-01-01/good.json", "2"),
        ("feed/2024-01-01/good.json", "3"),
    ]
    assert [r.file_name for r in json_records.quarantined_files(spark, folder).collect()] == ["feed/broken.json"]
    assert dict(json_records.infer_file_schema(spark, folder).collect())["mass"] == "string"


def test_read_text_lines_splits_on_every_terminator(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "a.txt").write_bytes("one\r\ntwo\rthree\n\n  four five \n".encode("utf-8"))
    (tmp_path / "sub" / "b.txt").write_bytes("😀 emoji\n".encode("utf-8"))
    lines = sorted(r.line for r in read_text_lines(spark, str(tmp_path)).collect())
    assert lines == sorted(["one", "two", "three", "", "  four five ", "😀 emoji"])


def test_file_names_are_relative_for_any_folder_spelling(spark, tmp_path):
    (tmp_path / "in dir").mkdir()
    (tmp_path / "in dir" / "a+b c.json").write_text('[{"id": "1"}]', encoding="utf-8")
    for spelling in (str(tmp_path), f"file:{tmp_path}", f"file://{tmp_path}/"):
        rows = json_records.read_record_files(spark, spelling).collect()
        assert [r.file_name for r in rows] == ["in dir/a+b c.json"]
