"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.storage import Stored, store


def _stars(edges: DataFrame) -> DataFrame:
    """One round of star contraction over edges ``(node, root)`` with ``node > root``.

    First every node hands its larger neighbours to its smallest neighbour,
    then every node hands its smaller neighbours to the smallest of them.
    Both steps keep the components, and repeated rounds turn each component
    into a star around its smallest node. The smallest neighbour is found by
    an aggregation that combines inside each task, and the joins are plain
    equi-joins, which adaptive execution splits where one node has a large
    share of the edges.
    """
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("low"))
    least = least.select("hub", F.least("hub", "low").alias("low"))
    large = (
        both.join(least, F.col("node") == F.col("hub"))
        .where(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.col("low").alias("root"))
        .distinct()
    )
    least = large.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("low"))
    small = (
        large.join(least, F.col("node") == F.col("hub"))
        .where(F.col("root") > F.col("low"))
        .select(F.col("root").alias("node"), F.col("low").alias("root"))
    )
    return small.union(least.select("hub", "low")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of edges and a sum over their hashes, equal for equal edge sets."""
    return tuple(
        edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    )


def connected_components(edges: DataFrame, left: str, right: str) -> Stored:
    """Label every node of an undirected graph with its component's smallest node.

    ``edges`` holds one link per row in the columns ``left`` and ``right``,
    of one orderable type; repeated links, both directions of a link, links
    of a node to itself and nulls are allowed. The result has one row
    ``(node, root)`` per node that is linked to a smaller one; all other
    nodes are their own root and have no row. Rounds of star contraction run
    until nothing changes, their number growing with the logarithm of the
    longest chain; each round is written to shared storage, so a lost
    executor never repeats earlier rounds.
    """
    current = store(
        edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct()
    )
    before = _fingerprint(current.rows)
    while True:
        following = store(_stars(current.rows))
        after = _fingerprint(following.rows)
        current.drop()
        current = following
        if after == before:
            return current
        before = after
