"""Record audits, distances and point tables on hand-made records."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from lodestar.functions.geo import haversine_km
from lodestar.operators import geo
from lodestar.sources.json_records import RECORD_SCHEMA, read_json_records

# Made-up catalogue records covering every kind of point the audits look at.
RECORDS = [
    {"id": "9", "name": "Alpha", "mass": "10", "fall": "Fell", "year": "1900-01-01T00:00:00.000",
     "reclat": "0.0", "reclong": "0.0", "geolocation": {"type": "Point", "coordinates": [0.0, 0.0]}},
    {"id": "10", "name": "Bravo", "mass": "20.5", "fall": "Found",
     "reclat": "0.0", "reclong": "1.0", "geolocation": {"type": "Point", "coordinates": [1.0, 0.1]}},
    {"id": "11", "name": "Charlie", "fall": "Found",
     "reclat": "0.0", "reclong": "3.0", "geolocation": {"type": "Point", "coordinates": [0.0, 3.0]}},
    {"id": "12", "name": "Delta", "mass": "29.5", "fall": "Fell", "year": "1850-01-01T00:00:00.000"},
    {"id": "13", "name": "Echo", "fall": "Found", "geolocation": {"type": "Point"}},
    {"id": "14", "name": "Foxtrot", "year": "2000-01-01T00:00:00.000",
     "geolocation": {"type": "Point", "coordinates": [5.0]}},
]


@pytest.fixture()
def impacts(spark, tmp_path):
    path = tmp_path / "records.json"
    path.write_text(json.dumps(RECORDS, indent=2), encoding="utf-8")
    return read_json_records(spark, str(path), schema=RECORD_SCHEMA)


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r.distance for r in geo.with_distance(df, "a", "b", "c", "d").collect()]
    assert got[0] == pytest.approx(111.194927, abs=1e-6)
    assert got[1] == pytest.approx(20015.086796, abs=1e-6)
    assert got[2] is None


def test_haversine_is_symmetric_and_bounded(spark):
    rows = [(lat1 * 7.3 % 180 - 90, lon1 * 13.7 % 360 - 180, lat1 * 3.1 % 180 - 90, lon1 * 5.9 % 360 - 180)
            for lat1 in range(40) for lon1 in range(5)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    there = haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    back = haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b"))
    for r in df.select(there.alias("x"), back.alias("y")).collect():
        assert r.x == pytest.approx(r.y, abs=1e-9)
        assert 0.0 <= r.x <= math.pi * 6371.0 + 1e-9


def test_record_distances(impacts):
    got = {r.id: r.distance for r in geo.record_distances(impacts).collect()}
    assert got["9"] == pytest.approx(0.0)
    assert got["10"] == pytest.approx(11.119493, abs=1e-6)
    assert got["12"] is None and got["14"] is None


def test_extract_and_append_points(spark, impacts):
    points = geo.extract_points(impacts)
    assert [tuple(r) for r in points.collect()] == [("Point", 0.0, 0.0), ("Point", 1.0, 0.1), ("Point", 0.0, 3.0)]
    extra = geo.points_frame(spark, [("Point", 8.766, 50.809), ("Point", 13.405, 52.52), ("Point", 8.766, 50.809)])
    appended = geo.append_points(points, extra)
    assert appended.count() == 6
    assert appended.columns == ["type", "longitude", "latitude"]


def test_extract_points_skips_null_first_element(spark):
    df = spark.createDataFrame(
        [(("Point", [None, 5.0]),), ((None, [1.0, 2.0, 3.0]),), (None,)],
        "geolocation struct<type:string,coordinates:array<double>>",
    )
    assert [tuple(r) for r in geo.extract_points(df).collect()] == [(None, 1.0, 2.0)]


def test_append_points_takes_tuples(spark, impacts):
    appended = geo.append_points(geo.extract_points(impacts), [("Point", 8.766, 50.809), ("Point", -0.127, 51.507)])
    assert appended.count() == 5
