"""The body check agrees with a strict JSON parser on generated and mutated bodies."""

from __future__ import annotations

import json
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lodestar.sources import json_records

FEED_SCHEMA = "feed_id bigint, file_name string, received_at timestamp, body string"

KEYS = st.sampled_from(["id", "name", "mass", "fall", "reclat", "geolocation", "coordinates", "type", "x"])
SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-10**12, 10**12),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(st.characters(blacklist_categories=("Cs",)), max_size=8),
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(KEYS, inner, max_size=3)),
    max_leaves=8,
)
RECORDS = st.dictionaries(KEYS, VALUES, max_size=5)
ELEMENTS = st.one_of(RECORDS, RECORDS, RECORDS, VALUES)
MUTATIONS = st.sampled_from(["none", "truncate", "suffix", "bracket", "comma", "spaces", "crlf", "object"])


def strict_valid(body: str) -> bool:
    """Exactly one JSON array of objects, by Python's strict parser (no NaN or Infinity)."""

    def refuse(token):
        raise ValueError(token)

    try:
        value = json.loads(body, parse_constant=refuse)
    except ValueError:
        return False
    return isinstance(value, list) and all(isinstance(e, dict) for e in value)


def mutate(body: str, how: str, cut: int, suffix: str) -> str:
    if how == "truncate":
        return body[: cut % max(len(body), 1)]
    if how == "suffix":
        return body + suffix
    if how == "bracket":
        return body + "]"
    if how == "comma":
        return body + ",{}"
    if how == "spaces":
        return " \n\t" + body + " \r\n"
    if how == "crlf":
        return body.replace("\n", "\r\n")
    if how == "object":
        return body.strip()[1:-1] if body.strip().startswith("[") else body
    return body


# Made-up delivery bodies, many deliberately corrupted.
@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.lists(ELEMENTS, max_size=4),
            st.booleans(),
            MUTATIONS,
            st.integers(0, 10**6),
            st.sampled_from([" x", "}", "[]", "0", "\"a\"", " ", "null"]),
        ),
        min_size=1,
        max_size=12,
    )
)
def test_body_check_matches_strict_parser(spark, cases):
    bodies = []
    for elements, indent, how, cut, suffix in cases:
        body = json.dumps(elements, indent=2 if indent else None, ensure_ascii=indent)
        bodies.append(mutate(body, how, cut, suffix))
    df = spark.createDataFrame(
        [(i, f"f{i}.json", datetime(2024, 1, 1), body) for i, body in enumerate(bodies)], FEED_SCHEMA
    )
    got = {r.feed_id: r.valid for r in json_records.checked_bodies(df).select("feed_id", "valid").collect()}
    want = {i: strict_valid(body) for i, body in enumerate(bodies)}
    assert got == want, [(bodies[i], got[i], want[i]) for i in want if got[i] != want[i]]
