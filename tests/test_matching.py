"""Matching a second catalogue, and the history of delivered records, on small made-up input."""

import json
import random
from datetime import datetime

from lodestar.operators.history import record_history
from lodestar.operators.matching import match_records

FIELDS = "name string, recclass string, mass string, fall string, year string, lat double, lon double"


def test_matches_are_found_despite_errors(spark):
    """Made-up impacts: a dense field whose names differ in their numbers, places on the antimeridian, and strangers."""
    rng = random.Random(31)

    def impact(i):
        lat, lon = (10.0, 20.0) if i % 3 else (rng.uniform(-80, 80), rng.choice([180.0, -180.0, rng.uniform(-170, 170)]))
        name = f"Field {i:04}" if i % 3 else "".join(rng.choices("abcdefgh", k=9))
        return [name, rng.choice(["L5", "L5", "H4"]), str(rng.randrange(1, 900)), "Found", str(rng.randrange(1950, 2020)), lat, lon]

    known = [(str(i), *impact(i)) for i in range(600)]
    copies = []
    for key, *values in known[:400]:
        at = rng.randrange(len(values[0]))
        values[0] = values[0][:at] + "X" + values[0][at + 1 :]
        values[rng.randrange(5)] = None
        values[5] += rng.uniform(-0.01, 0.01)
        values[6] = (values[6] + rng.uniform(-0.01, 0.01) + 180) % 360 - 180
        copies.append((f"K{key}", *values))
    strangers = [(f"F{i}", *impact(i)) for i in range(1000, 1300)]
    empty = [("F0", *[None] * 5, 10.0, 20.0)]
    new = spark.createDataFrame(rng.sample(copies + strangers + empty, 701), f"new_id string, {FIELDS}")
    table = spark.createDataFrame(known, f"id string, {FIELDS}")
    rows = match_records(new, table).collect()
    right = sum(r.new_id == f"K{r.match_id}" for r in rows)
    assert right >= 0.9 * len(copies) and right >= 0.95 * len(rows)
    assert all(0.5 <= r.probability <= 1 for r in rows) and len({r.new_id for r in rows}) == len(rows)
    assert match_records(new.limit(0), table).collect() == match_records(new, table.limit(0)).collect() == []


def test_history_of_a_record(spark):
    """Made-up arrivals: a record that stays, vanishes with a broken body, returns, and then changes."""
    one, other = {"id": "1", "name": "Ae", "mass": "2.50"}, {"id": "1", "name": "Ae", "mass": "3"}
    bodies = [[one, one], [one], None, [one], [other], []]
    rows = [("a.json", i, datetime(2024, 1, 1 + i), "[{" if b is None else json.dumps(b)) for i, b in enumerate(bodies)]
    rows += [("b.json", 9, datetime(2024, 1, 2), json.dumps([one])), ("b.json", 9, datetime(2024, 1, 2), json.dumps([one]))]
    table = spark.createDataFrame(rows[::-1], "file_name string, arrival_id long, arrived_at timestamp, body string")
    got = record_history(table).select("file_name", "mass", "from_arrival_id", "to_arrival_id", "valid_to").collect()
    day = lambda n: datetime(2024, 1, 1 + n)
    assert sorted(map(tuple, got)) == [
        ("a.json", "2.50", 0, 2, day(2)),
        ("a.json", "2.50", 3, 4, day(4)),
        ("a.json", "3", 4, 5, day(5)),
        ("b.json", "2.50", 9, None, None),
    ]
    assert record_history(table.limit(0)).collect() == []
