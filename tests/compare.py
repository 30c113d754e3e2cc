"""Comparing Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import Row


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def plain(value):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "as_tuple") and not isinstance(value, float):
        return float(value)
    return value


def _coarse(value):
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else round(value, 3)
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, repr(type(v)), v) for v in _coarse(row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_bag(spark_rows, duck_rows, columns=None) -> None:
    """Assert two results hold the same rows, floats equal to about 1e-6."""
    left = sorted((plain(tuple(r)) for r in spark_rows), key=_sort_key)
    right = sorted((plain(tuple(r)) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b), f"rows differ{' in ' + str(columns) if columns else ''}:\n spark  {a}\n duckdb {b}"
