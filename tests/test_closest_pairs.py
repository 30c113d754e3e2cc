"""Closest pairs equal a brute-force pairing of every row with every other."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lodestar.functions.geo import haversine_km
from lodestar.operators.closest_pairs import closest_pairs, closest_point_pairs

SCHEMA = "id string, name string, reclat string, reclong string"


def brute_force(records: DataFrame, k: int = 15) -> list[tuple]:
    """Every pair of rows with id1 < id2, scored with the same distance expression."""
    points = records.select(
        "id", "name", F.col("reclat").cast("double").alias("lat"), F.col("reclong").cast("double").alias("lon")
    ).where(F.col("id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    points = points.where(~F.isnan("lat") & ~F.isnan("lon"))
    a, b = points.alias("a"), points.alias("b")
    pairs = a.join(b, F.col("a.id") < F.col("b.id")).select(
        F.col("a.id").alias("id1"),
        F.col("a.name").alias("name1"),
        F.col("b.id").alias("id2"),
        F.col("b.name").alias("name2"),
        F.round(haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")), 6).alias("distance"),
    )
    order = [F.col("distance"), F.col("id1"), F.col("id2"), F.col("name1"), F.col("name2")]
    top = pairs.orderBy(*order).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "*")
    return [tuple(r) for r in ranked.orderBy("rank").collect()]


def fast(records: DataFrame, k: int = 15) -> list[tuple]:
    return [tuple(r) for r in closest_pairs(records, k).collect()]


def test_fixture_pairs(spark):
    df = spark.createDataFrame(
        [("9", "Alpha", "0.0", "0.0"), ("10", "Bravo", "0.0", "1.0"), ("11", "Charlie", "0.0", "3.0"),
         ("12", "Delta", None, None)],
        SCHEMA,
    )
    rows = fast(df)
    assert [(r[1], r[3]) for r in rows] == [("10", "9"), ("10", "11"), ("11", "9")]
    assert [r[5] for r in rows] == pytest.approx([111.194927, 222.389853, 333.58478], abs=1e-6)


def test_empty_and_tiny_inputs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fast(empty) == []
    one = spark.createDataFrame([("1", "a", "1", "1")], SCHEMA)
    assert fast(one) == []
    same_id = spark.createDataFrame([("1", "a", "1", "1"), ("1", "a", "1", "1")], SCHEMA)
    assert fast(same_id) == []
    assert fast(spark.createDataFrame([("1", "a", "1", "1"), ("2", "b", "1", "1")], SCHEMA), k=0) == []


def random_records(seed: int, n: int) -> list[tuple]:
    """Made-up records: dense fields, shared coordinates, (0, 0) placeholders, poles, the antimeridian."""
    rnd = random.Random(seed)
    fields = [(-79.5, 156.0), (26.5, 11.8), (0.0, 0.0)]
    rows = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.15:
            lat, lon = 0.0, 0.0
        elif kind < 0.45:
            flat, flon = rnd.choice(fields)
            lat, lon = round(flat + rnd.gauss(0, 0.05), 3), round(flon + rnd.gauss(0, 0.05), 3)
        elif kind < 0.5:
            lat, lon = rnd.choice([(89.9999, rnd.uniform(-180, 180)), (-89.9999, rnd.uniform(-180, 180))])
        elif kind < 0.55:
            lat, lon = rnd.uniform(-1, 1), rnd.choice([179.9999, -179.9999])
        else:
            lat, lon = rnd.uniform(-90, 90), rnd.uniform(-180, 180)
        ident = str(rnd.randrange(n)) if rnd.random() < 0.1 else str(i)
        row = (ident, f"site {i % 7}", f"{lat:.5f}", f"{lon:.5f}")
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)
    rows.append((None, "no id", "1.0", "1.0"))
    rows.append(("x", "no lat", None, "1.0"))
    return rows


@pytest.mark.parametrize("seed,n", [(1, 60), (2, 300), (3, 900)])
def test_matches_brute_force(spark, seed, n):
    df = spark.createDataFrame(random_records(seed, n), SCHEMA)
    assert fast(df) == brute_force(df)


def test_sparse_points_need_the_coarse_levels(spark):
    rnd = random.Random(7)
    rows = [(str(i), "s", f"{rnd.uniform(-90, 90):.4f}", f"{rnd.uniform(-180, 180):.4f}") for i in range(12)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert fast(df, k=40) == brute_force(df, k=40)


def test_one_location_holding_a_third_of_all_rows(spark):
    rows = [(f"{i:05d}", "hot", "0.00000", "0.00000") for i in range(400)]
    rows += [(f"c{i}", "cold", f"{i * 0.37 % 90:.4f}", f"{i * 1.3 % 180:.4f}") for i in range(800)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = fast(df)
    assert got == brute_force(df)
    assert [(r[1], r[3]) for r in got[:3]] == [("00000", "00001"), ("00000", "00002"), ("00000", "00003")]


def test_copies_of_one_row_count_as_separate_pairs(spark):
    rows = [("1", "a", "10.0", "10.0")] * 5 + [("2", "b", "10.0", "10.001"), ("3", "c", "40.0", "40.0")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = fast(df, k=7)
    assert got == brute_force(df, k=7)
    assert [(r[1], r[3]) for r in got[:5]] == [("1", "2")] * 5


def test_plan_has_no_cartesian_product_or_python(spark):
    df = spark.createDataFrame(random_records(4, 200), SCHEMA)
    points = df.select(
        "id", "name", F.col("reclat").cast("double").alias("lat"), F.col("reclong").cast("double").alias("lon")
    ).where(F.col("id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    plan = closest_point_pairs(points)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan


def test_large_hot_location_stays_fast_and_exact(spark):
    # made-up points: a third at a (0, 0) placeholder, the rest spread out
    hot = spark.range(20000).selectExpr("lpad(cast(id as string), 5, '0') as id", "'hot' as name",
                                        "'0.00000' as reclat", "'0.00000' as reclong")
    cold = spark.range(40000).selectExpr(
        "concat('c', cast(id as string)) as id", "'cold' as name",
        "cast(round(rand(1) * 170 - 85, 5) as string) as reclat",
        "cast(round(rand(2) * 350 - 175, 5) as string) as reclong",
    )
    got = fast(hot.unionByName(cold))
    assert [(r[1], r[3], r[5]) for r in got] == [("00000", f"{j:05d}", 0.0) for j in range(1, 16)]


def test_spread_points_use_a_middle_level(spark):
    # made-up points with distinct coordinates, so no pair is at distance zero
    rnd = random.Random(11)
    rows = [(f"p{i}", "s", f"{rnd.uniform(-60, 60):.6f}", f"{rnd.uniform(-90, 90):.6f}") for i in range(1500)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = fast(df)
    assert got == brute_force(df)
    assert got[0][5] > 0


def test_numeric_ids_keep_their_order(spark):
    df = spark.createDataFrame([(9, "a", "0.0", "0.0"), (10, "b", "0.0", "1.0")],
                               "id bigint, name string, reclat string, reclong string")
    assert [(r.id1, r.id2) for r in closest_pairs(df).collect()] == [(9, 10)]
