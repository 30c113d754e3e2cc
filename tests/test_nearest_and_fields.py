"""Nearest places and find fields against all pairs, at poles, the antimeridian and in dense fields."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators import nearest
from lodestar.operators.fields import find_fields, place_fields
from lodestar.operators.nearest import nearest_places
from lodestar.storage import store


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances in km between all places of two tables of latitude and longitude."""
    (lat1, lon1), (lat2, lon2) = np.radians(a).T[:, :, None], np.radians(b).T[:, None, :]
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * np.arctan2(np.sqrt(np.clip(h, 0, 1)), np.sqrt(1 - np.clip(h, 0, 1)))


def scattered(rng: random.Random, n: int) -> list[tuple[float, float]]:
    """Distinct places all over the globe, in dense fields, around a pole and on both sides of the antimeridian."""
    places = {(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0)}
    while len(places) < n:
        lat, lon, spread = rng.choice([(0, 0, 180), (-79.5, 160, 0.2), (-79.5, 160, 0.01), (89.99, 0, 180), (10, 179.99, 0.05)])
        lat = min(90.0, max(-90.0, lat + rng.uniform(-1, 1) * min(spread, 90) * (0.0001 if lat > 89 else 1)))
        lon = (lon + rng.uniform(-1, 1) * spread + 180) % 360 - 180
        places.add((round(lat, 5), round(lon, 5)))
    return sorted(places)


@pytest.mark.parametrize("n_places", [1, 900])
def test_nearest_places_equal_brute_force(spark, n_places):
    rng = random.Random(n_places)
    points, places = scattered(rng, 500), scattered(rng, 905)[:n_places]
    known = spark.createDataFrame([(a, o, str(i % 700)) for i, (a, o) in enumerate(places)], "lat double, lon double, id string")
    found = nearest_places(spark.createDataFrame(points, "lat double, lon double"), known).collect()
    assert sorted((r.lat, r.lon) for r in found) == points
    km = np.round(distances(np.array(points), np.array(places)), 6)
    for r in found:
        row = km[points.index((r.lat, r.lon))]
        assert math.isclose(r.distance, row.min(), abs_tol=2e-6)
        assert r.nearest_id in {str(i % 700) for i in np.flatnonzero(row <= row.min() + 2e-6)}


def test_nearest_place_without_known_places(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double")
    assert nearest_places(points, points.withColumn("id", F.lit("1")).limit(0)).collect() == []


@pytest.mark.parametrize("step_km", [5.0, 0.1, 400.0])
def test_fields_equal_brute_force(spark, step_km):
    places = scattered(random.Random(3), 700)
    table = spark.createDataFrame(places, "lat double, lon double")
    got = {}
    for r in place_fields(table, step_km).collect():
        got.setdefault(r.field, set()).add((r.lat, r.lon))
    near, label = distances(np.array(places), np.array(places)) <= step_km, np.arange(len(places))
    while True:
        following = np.where(near, label[None, :], len(places)).min(axis=1)
        if (following == label).all():
            break
        label = following
    want = {frozenset(places[i] for i in np.flatnonzero(label == root)) for root in set(label)}
    assert {frozenset(field) for field in got.values()} == want


def test_two_dense_fields_just_apart_stay_apart(spark):
    """Two strips of 2,000 places each, 5.1 km apart at their edges; one more place bridges another gap."""
    rng = random.Random(1)
    strip = lambda west: [(rng.uniform(0, 0.04), west + rng.uniform(0, 0.04), "x") for _ in range(2000)]
    gap = 0.04 + 5.1 / 111.19
    rows = [*strip(0.0), *strip(gap), (0.0, -0.03, "bridge"), (0.0, -0.03, "bridge"), (5.0, 5.0, "alone")]
    fields, members = find_fields(spark.createDataFrame(rows, "lat double, lon double, name string"))
    assert sorted((r.n_places, r.n_records) for r in fields.collect()) == [(2000, 2000), (2001, 2002)]
    assert members.count() == 4002 and members.where("name = 'alone'").count() == 0


def test_fields_refuse_a_step_below_the_grid(spark):
    with pytest.raises(ValueError, match="at least"):
        place_fields(spark.createDataFrame([(0.0, 0.0)], "lat double, lon double"), 0.001)


def test_parts_out_of_reach_are_dropped_before_they_are_shuffled(spark, monkeypatch):
    """Only parts within reach of a point meet in the window that lowers its bound."""
    plans = []

    def planned(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df)

    monkeypatch.setattr(nearest, "store", planned)
    places = spark.range(400).selectExpr("id / 100 AS lat", "id % 20 / 10 AS lon", "cast(id AS string) AS id")
    assert nearest.nearest_places(spark.sql("SELECT 1.0D AS lat, 1.0D AS lon"), places).count() == 1
    below = [plan.split("Window [", 1)[1] for plan in plans if "Window [" in plan]
    assert below and all(re.search(r"SQRT\(.*<= reach", plan) for plan in below)
