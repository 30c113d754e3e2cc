"""Quantiles over growing periods, from one small stored summary per group and period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of a summary. Ranks are right to about a quarter of a percent, merged or not;
# a group with fewer values keeps them all.
SUMMARY_SIZE = 1000


def summarize(rows: DataFrame, group: str, period: Column, value: Column) -> DataFrame:
    """One summary per group and period: ``<group>, period, n, summary``.

    ``summary`` is a KLL sketch of the values. Null and NaN values are left
    out, and a null group is a group of its own. Sketches are built inside each
    task and merged, so a group with most of the rows costs no more.
    """
    counted = rows.select(F.col(group), period.alias("period"), value.cast("double").alias("value"))
    counted = counted.where(F.col("value").isNotNull() & ~F.isnan("value"))
    summary = F.kll_sketch_agg_double("value", F.lit(SUMMARY_SIZE)).alias("summary")
    return counted.groupBy(group, "period").agg(F.count(F.lit(1)).alias("n"), summary)


def quantiles_to_date(summaries: DataFrame, group: str, shares: dict[str, float]) -> DataFrame:
    """The quantiles of all values up to the end of each period: ``<group>, period, n`` and one column per share.

    Only the stored summaries are read. ``shares`` names the columns, as in
    ``{"q50": 0.5}``.
    """
    ends = summaries.select(F.col(group).alias("_group"), F.col("period").alias("_end"))
    upto = summaries.join(ends, F.col(group).eqNullSafe(F.col("_group")) & (F.col("period") <= F.col("_end")))
    merged = upto.groupBy("_group", "_end").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("summary", F.lit(SUMMARY_SIZE)).alias("summary")
    )
    found = [F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias(name) for name, p in shares.items()]
    return merged.select(F.col("_group").alias(group), F.col("_end").alias("period"), "n", *found)
