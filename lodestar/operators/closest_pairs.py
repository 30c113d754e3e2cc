"""The exact k closest pairs of points, without comparing every pair.

A self cross join scores n(n-1)/2 pairs. This operator returns the same
rows while scoring only pairs that can still be among the k closest:

1. **Collapse copies.** Identical ``(id, name, lat, lon)`` rows become one
   row with a ``copies`` count, so a record delivered many times costs one
   row; pair multiplicities are restored at the end.
2. **Cap co-located ids.** At one exact location all pairs are at distance
   0 and rank by id, so only the ``k + 1`` smallest ids there can appear in
   the answer: any pair of a later id is beaten by at least ``k`` pairs of the
   earlier ones. Spark runs the filtered ``dense_rank`` with a partial
   group limit before its shuffle, so a location holding a large share of
   all rows never lands whole in one task.
3. **Bound the k-th distance.** Points are mapped to unit vectors and
   counted in nested grid cells of side ``2^-L``. The finest level whose
   cells hold at least ``k`` pairs of different ids gives an upper bound
   ``r`` (the cell diameter) on the k-th smallest distance. The counts are
   plain aggregations with map-side combining, so dense clusters cost no
   more than sparse ones.
4. **Join neighbouring cells.** With cells of side ``4·chord(r)``, every
   pair within ``r`` lies in the same or an adjacent cell, and a point can
   only reach a neighbour across a face it is within ``chord(r)`` of. One
   side is expanded to those cells (about 3.4 per point) and equi-joined on
   the cell with ``id1 < id2``; each pair is found exactly once. Because the finer
   level holds fewer than ``k`` pairs, each cell holds few points.
5. **Rank.** Distances are rounded to 6 decimals, ordered with ``id1``
   and ``id2`` as tie-breakers, and the top ``k`` taken with copies counted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from lodestar.functions.numbers import is_finite, text_to_double
from lodestar.storage import materialize

# Finest grid level: cell side 2^-32 of the unit sphere, about 1.5 mm on Earth,
# which is close to the 1 mm resolution of distances rounded to 6 decimals.
FINEST_LEVEL = 32

# Join cells are this many times the bound wide: wider cells mean fewer
# neighbour copies per point but more points per cell.
CELL_SIDE_IN_REACHES = 4.0

# Slack added to the bound, in km: pairs whose unrounded distance is up to half
# a unit of the sixth decimal beyond the bound can still round to a tie.
ROUNDING_SLACK_KM = 1e-6

# Rows of one id in a cell from which that id is kept from meeting itself.
CROWD = 100

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.LongType()),
        T.StructField("id1", T.StringType()),
        T.StructField("name1", T.StringType()),
        T.StructField("id2", T.StringType()),
        T.StructField("name2", T.StringType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def closest_pairs(
    records: DataFrame,
    k: int = 15,
    id: str = "id",
    name: str = "name",
    lat: str = "reclat",
    lon: str = "reclong",
    strict: bool = True,
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """The ``k`` closest pairs of records by great-circle distance.

    Points are records with a non-null id and finite ``lat``/``lon`` read as
    doubles (text that is not a number fails the query with ``strict``, else
    is skipped). A pair is two rows with ``id1 < id2`` in the ids' own type
    (binary order for text, so ``"10"`` comes before ``"9"``).
    Columns: ``rank, id1, name1, id2, name2, distance`` with the distance in
    km rounded to 6 decimals, ordered by distance, then ``id1``, ``id2``.
    """
    points = records.select(
        F.col(id).alias("id"),
        F.col(name).alias("name"),
        text_to_double(F.col(lat), strict=strict, what=lat).alias("lat"),
        text_to_double(F.col(lon), strict=strict, what=lon).alias("lon"),
    ).where(F.col("id").isNotNull() & is_finite(F.col("lat")) & is_finite(F.col("lon")))
    return closest_point_pairs(points, k, radius_km)


def closest_point_pairs(points: DataFrame, k: int = 15, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """:func:`closest_pairs` over ``id, name, lat, lon`` rows with finite doubles."""
    spark = points.sparkSession
    if k <= 0:
        return spark.createDataFrame([], RESULT_SCHEMA)

    capped = capped_points(points, k + 1)
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    located = materialize(capped.select("*", x.alias("x"), y.alias("y"), z.alias("z")))

    level = FINEST_LEVEL if _colocated_pairs(located) >= k else _finest_level_with_pairs(located, k)
    reach = _chord_of(_bound_km(level, radius_km) + ROUNDING_SLACK_KM, radius_km)
    side = CELL_SIDE_IN_REACHES * reach
    bound_km = _bound_km(level, radius_km) + ROUNDING_SLACK_KM

    def cells(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            F.floor(F.col("x") / side).alias("cx"),
            F.floor(F.col("y") / side).alias("cy"),
            F.floor(F.col("z") / side).alias("cz"),
        )

    def reachable(axis: str) -> Column:
        # Offsets of the cells along one axis that hold points within reach:
        # the own cell, and the lower or upper neighbour when the point lies
        # within reach of that face. With cells four times the reach, a point
        # needs a neighbour on half of the axes, about 3.4 cells in all.
        offset = F.col(axis) / side - F.col(f"c{axis}")
        near = (reach / side) * (1.0 + 1e-9)
        return F.array_compact(
            F.array(F.lit(0), F.when(offset <= near, F.lit(-1)), F.when(offset >= 1.0 - near, F.lit(1)))
        )

    left = (
        cells(located)
        .select("*", F.explode(reachable("x")).alias("dx"))
        .select("*", F.explode(reachable("y")).alias("dy"))
        .select("*", F.explode(reachable("z")).alias("dz"))
        .select(
            F.col("id").alias("id1"),
            F.col("name").alias("name1"),
            F.col("lat").alias("lat1"),
            F.col("lon").alias("lon1"),
            F.col("copies").alias("copies1"),
            (F.col("cx") + F.col("dx")).alias("cx"),
            (F.col("cy") + F.col("dy")).alias("cy"),
            (F.col("cz") + F.col("dz")).alias("cz"),
        )
    )
    right = cells(located).select(
        F.col("id").alias("id2"),
        F.col("name").alias("name2"),
        F.col("lat").alias("lat2"),
        F.col("lon").alias("lon2"),
        F.col("copies").alias("copies2"),
        "cx",
        "cy",
        "cz",
    )
    left, right = _without_own_pairs(left, right)
    raw = haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"), radius_km)
    candidates = (
        left.join(right, ["cx", "cy", "cz", "side"])
        .where(F.col("id1") < F.col("id2"))
        .select("id1", "name1", "id2", "name2", "copies1", "copies2", raw.alias("raw"))
        .where(F.col("raw") <= bound_km)
    )
    order = (F.col("distance").asc(), F.col("id1").asc(), F.col("id2").asc(), F.col("name1"), F.col("name2"))
    best = (
        candidates.select(
            "id1",
            "name1",
            "id2",
            "name2",
            F.round("raw", 6).alias("distance"),
            (F.least("copies1", F.lit(k)) * F.least("copies2", F.lit(k))).alias("copies"),
        )
        .orderBy(*order)
        .limit(k)
    )
    expanded = best.select(
        "*", F.explode(F.array_repeat(F.lit(0), F.least("copies", F.lit(k)).cast("int"))).alias("_copy")
    )
    top = expanded.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return top.select(rank.alias("rank"), "id1", "name1", "id2", "name2", "distance").orderBy("rank")


def _without_own_pairs(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give both sides of the cell join a ``side`` that keeps a crowded id from meeting itself.

    One id may stand at very many places of a cell, and rows of one id never
    form a pair. In cells where an id has over ``CROWD`` rows, the most
    frequent id's rows form a side of their own, which only other ids meet.
    """
    cell = ["cx", "cy", "cz"]
    crowds = right.groupBy(*cell, "id2").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD)
    crowds = materialize(crowds.groupBy(*cell).agg(F.max_by("id2", "n").alias("crowd")))
    own = F.when(F.col("id1") == F.col("crowd"), F.array(F.lit(0)))
    sides = own.when(F.col("crowd").isNotNull(), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    left = left.join(crowds, cell, "left").withColumn("side", F.explode(sides)).drop("crowd")
    crowded = F.coalesce(F.col("id2") == F.col("crowd"), F.lit(False)).cast("int")
    return left, right.join(crowds, cell, "left").withColumn("side", crowded).drop("crowd")


def capped_points(points: DataFrame, keep: int) -> DataFrame:
    """Identical rows collapsed with ``copies``; at each location only the ``keep`` smallest ids.

    The filtered ``dense_rank`` lets Spark apply a partial group limit in
    every task before the shuffle, so a location shared by a large share of
    all rows sends at most ``keep`` ids per task to the reducer.
    """
    collapsed = points.groupBy("id", "name", "lat", "lon").agg(F.count(F.lit(1)).alias("copies"))
    by_location = Window.partitionBy("lat", "lon").orderBy("id")
    return (
        collapsed.withColumn("id_rank", F.dense_rank().over(by_location))
        .where(F.col("id_rank") <= keep)
        .drop("id_rank")
    )


def _pair_count(cells: DataFrame, keys: list[str]) -> tuple[DataFrame, Column]:
    """Groups of ``keys`` with a column counting their pairs of rows of different ids.

    For one group with ``m_i`` rows of id ``i`` that is ``((Σ m_i)² − Σ m_i²) / 2``.
    """
    per_id = cells.groupBy(*keys, "id").agg(F.sum("copies").cast("double").alias("m"))
    per_cell = per_id.groupBy(*keys).agg(F.sum("m").alias("rows"), F.sum(F.col("m") * F.col("m")).alias("squares"))
    return per_cell, ((F.col("rows") * F.col("rows") - F.col("squares")) / 2).alias("pairs")


def _colocated_pairs(located: DataFrame) -> float:
    """Pairs of rows of different ids at exactly the same location.

    When these alone number ``k`` or more, the k-th smallest distance is 0
    and the finest grid serves without counting any coarser level.
    """
    per_location, pairs = _pair_count(located, ["lat", "lon"])
    total = per_location.agg(F.sum(pairs).alias("pairs")).first()["pairs"]
    return float(total or 0.0)


def _pairs_per_level(located: DataFrame, levels: list[int]) -> dict[int, float]:
    """Same-cell pairs of rows of different ids at each of ``levels``.

    Level -1 is a single cell holding every point; level ``L >= 0`` has
    cells of side ``2^-L``. One aggregation covers all requested levels.
    """
    level = F.explode(F.array(*[F.lit(v) for v in levels])).alias("level")
    scale = F.when(F.col("level") < 0, F.lit(0.0)).otherwise(F.pow(F.lit(2.0), F.col("level")))
    cells = located.select("id", "copies", "x", "y", "z", level).select(
        "level",
        "id",
        "copies",
        F.floor(F.col("x") * scale).alias("cx"),
        F.floor(F.col("y") * scale).alias("cy"),
        F.floor(F.col("z") * scale).alias("cz"),
    )
    per_cell, pairs = _pair_count(cells, ["level", "cx", "cy", "cz"])
    rows = per_cell.groupBy("level").agg(F.sum(pairs).alias("pairs")).collect()
    return {int(r["level"]): float(r["pairs"] or 0.0) for r in rows}


def _finest_level_with_pairs(located: DataFrame, k: int) -> int | None:
    """The finest grid level whose cells together hold ``k`` or more pairs.

    Cells nest, so the pair count never grows from one level to the next
    finer one. A first pass counts every fourth level, a second the three
    levels between the finest qualifying one and the next coarse level.
    Returns None when even the single all-points cell has fewer than ``k``.
    """
    coarse = [-1, *range(0, FINEST_LEVEL + 1, 4)]
    counts = _pairs_per_level(located, coarse)
    qualifying = [v for v in coarse if counts.get(v, 0.0) >= k]
    if not qualifying:
        return None
    found = max(qualifying)
    between = [v for v in range(max(found, 0) + 1, min(found + 4, FINEST_LEVEL + 1))]
    if between:
        finer = _pairs_per_level(located, between)
        found = max([found, *[v for v in between if finer.get(v, 0.0) >= k]])
    return found


def _bound_km(level: int | None, radius_km: float) -> float:
    """Upper bound on the k-th smallest distance implied by ``level``."""
    if level is None or level < 0:
        return math.pi * radius_km
    chord = min(2.0, math.sqrt(3.0) * 2.0**-level)
    return 2.0 * radius_km * math.asin(chord / 2.0)


def _chord_of(distance_km: float, radius_km: float) -> float:
    """Straight-line distance on the unit sphere for a great-circle distance, padded for rounding."""
    chord = 2.0 * math.sin(min(math.pi, distance_km / radius_km) / 2.0)
    return chord * (1.0 + 1e-9) + 1e-15
