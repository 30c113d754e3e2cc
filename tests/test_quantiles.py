"""Merged summaries give quantiles within one percent of the ranks."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lodestar.operators.quantiles import quantiles_to_date, summarize
from lodestar.plans import jobs
from tests.compare import duckdb_over


def assert_ranks(values, quantile, share):
    values = sorted(values)
    assert quantile in values
    assert bisect_right(values, quantile) >= (share - 0.01) * len(values)
    assert len(values) - bisect_left(values, quantile) >= (0.99 - share) * len(values)


def test_quantiles_to_date_of_many_values(spark):
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 3 > 0, "a").alias("kind"), (F.col("id") % 7).alias("period"),
        F.when(F.col("id") % 11 > 0, F.pmod(F.xxhash64("id"), F.lit(10_000)) * F.col("period")).alias("value"),
    )
    found = quantiles_to_date(summarize(rows, "kind", F.col("period"), F.col("value")), "kind", {"low": 0.1, "high": 0.9}).collect()
    values = defaultdict(list)
    for kind, period, value in rows.where("value is not null").collect():
        for end in range(period, 7):
            values[kind, end].append(value)
    assert len(found) == len(values) == 14
    for kind, period, n, low, high in found:
        assert n == len(values[kind, period])
        assert_ranks(values[kind, period], low, 0.1)
        assert_ranks(values[kind, period], high, 0.9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_covers_every_class_and_month(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = jobs.class_mass_quantiles_job(spark, folder).collect()
    masses = duckdb_over(folder).execute("""
        WITH latest AS (
          SELECT arg_max(body, (received_at, feed_id)) AS body, max((received_at, feed_id))[1] AS received_at
          FROM impact_feed_files GROUP BY file_name
        ), elements AS (
          SELECT received_at, unnest(json_extract(body, '$[*]')) AS e FROM latest
          WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
        )
        SELECT json_extract_string(e, '$.recclass'), strftime(received_at, '%Y-%m'), TRY_CAST(json_extract_string(e, '$.mass') AS DOUBLE)
        FROM elements WHERE TRY_CAST(json_extract_string(e, '$.mass') AS DOUBLE) IS NOT NULL
    """).fetchall()
    months = {(c, m) for c, m, _ in masses}
    assert {(r.recclass, r.month) for r in got} == months and len(got) == len(months)
    for r in got:
        values = [v for c, m, v in masses if c == r.recclass and m <= r.month]
        assert r.n_masses == len(values)
        for quantile, share in ((r.q10, 0.1), (r.q50, 0.5), (r.q90, 0.9)):
            assert_ranks(values, quantile, share)
