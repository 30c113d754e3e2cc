"""The nearest known place of every point, however far away, without comparing all pairs.

Known places are counted in nested cells of the unit sphere's cube, each
cell eight times narrower than the one above it. Cells are split as long as
they hold over :data:`LEAF_PLACES` places, so a dense field has small cells and
an ocean has large ones. The search works outwards and then downwards:

1. the cells around a point hold known places, and the far corner of the box
   around these places bounds the search;
2. all cells within that bound are looked up, at most eight on each level;
3. where such a cell is crowded, its parts are looked at, and those farther
   away than the best bound so far are dropped, level by level;
4. only the few places in the remaining cells are measured.

Straight-line distances between unit vectors decide which cells are near, so
the poles and the antimeridian need no special case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from lodestar.storage import store

# Cells of level b have the side 2^-b, from about 3,200 km down to about 12 m.
STEP = 3
LEVELS = range(1, 20, STEP)

# Cells with more places than this are split.
LEAF_PLACES = 32

# Added to every bound: places within one unit of the sixth decimal of a
# kilometre (1.6e-10 of the radius) can round to the same distance.
SLACK = 4e-10

CELL = ["level", "cx", "cy", "cz"]
AXES = ("x", "y", "z")


def _farthest() -> Column:
    """Upper bound of the distance from the row's point to any place in its cell's box."""
    gaps = [F.greatest(F.abs(F.col(a) - F.col(f"{a}0")), F.abs(F.col(a) - F.col(f"{a}1"))) for a in AXES]
    return F.sqrt(gaps[0] ** 2 + gaps[1] ** 2 + gaps[2] ** 2) + SLACK


def _with_vector(points: DataFrame) -> DataFrame:
    return points.select("*", *[v.alias(a) for v, a in zip(unit_vector(F.col("lat"), F.col("lon")), AXES)])


def _per_level(points: DataFrame) -> DataFrame:
    """Every point once per level, with its cell there."""
    scale = F.pow(F.lit(2.0), F.col("level"))
    rows = points.select("*", F.explode(F.array(*[F.lit(b) for b in LEVELS])).alias("level"))
    return rows.select("*", *[F.floor(F.col(a) * scale).alias(f"c{a}") for a in AXES])


def _cells(placed: DataFrame) -> DataFrame:
    """The cells that are worth knowing: all of the first level, and the parts of crowded ones.

    ``n`` is the number of places, and the columns ``x0`` to ``z1`` are the box
    around them.
    """
    box = [f(a).alias(f"{a}{i}") for a in AXES for i, f in ((0, F.min), (1, F.max))]
    counted = store(placed.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"), *box)).rows
    up = [F.shiftright(F.col(f"c{a}"), STEP).alias(f"p{a}") for a in AXES]
    parts = counted.select("*", (F.col("level") - STEP).alias("above"), *up)
    crowded = counted.where(F.col("n") > LEAF_PLACES).select(*[F.col(c).alias(f"_{c}") for c in CELL])
    above = [F.col(a) == F.col(b) for a, b in zip(("above", "px", "py", "pz"), crowded.columns)]
    kept = parts.join(crowded, above, "left_semi").union(parts.where(F.col("level") == LEVELS[0]))
    leaf = (F.col("n") <= LEAF_PLACES) | (F.col("level") == LEVELS[-1])
    return kept.withColumn("leaf", leaf)


def _within_reach(reach: Column) -> Column:
    """Whether the box of the row's cell comes as near to its point as ``reach``."""
    gaps = [F.greatest(F.col(f"{a}0") - F.col(a), F.col(a) - F.col(f"{a}1"), F.lit(0.0)) for a in AXES]
    return F.sqrt(gaps[0] ** 2 + gaps[1] ** 2 + gaps[2] ** 2) <= reach


def _bounded(points: DataFrame, cells: DataFrame) -> DataFrame:
    """``points`` with ``reach``, within which each has a known place."""
    boxes = cells.select(*CELL, *[f"{a}{i}" for a in AXES for i in (0, 1)])
    near = _per_level(points).join(boxes, CELL).groupBy("lat", "lon").agg(F.min(_farthest()).alias("reach"))
    reach = F.coalesce("reach", F.lit(2.0 + SLACK)).alias("reach")
    return points.join(near, ["lat", "lon"], "left").select("lat", "lon", *AXES, reach)


def _cells_in_reach(points: DataFrame) -> DataFrame:
    """The cells of every level that are within reach, down to the level whose cells are twice as wide as the reach."""
    wide = [F.when(F.lit(2.0**-b) >= 2 * F.col("reach"), F.lit(b)) for b in LEVELS[1:]]
    last = F.greatest(F.lit(LEVELS[0]), F.lit(None).cast("int"), *wide)
    rows = points.select("*", last.alias("last"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(LEVELS[0]), F.col("last"), F.lit(STEP))).alias("level"))
    scale = F.pow(F.lit(2.0), F.col("level"))
    for a in AXES:
        ends = [F.floor(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(a) + s * F.col("reach"))) * scale) for s in (-1, 1)]
        rows = rows.select("*", F.explode(F.sequence(*ends)).alias(f"c{a}"))
    return rows


def nearest_places(points: DataFrame, places: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """The nearest of ``places`` for each of ``points``: ``lat, lon, nearest_id, distance``.

    ``points`` has distinct ``lat, lon`` and ``places`` distinct ``lat, lon``
    with an ``id``, all in degrees and finite. The distance is in km, rounded
    to 6 decimals; of several places at that distance the smallest id is
    returned. Without places there are no rows.
    """
    placed = _per_level(_with_vector(places))
    cells = store(_cells(placed)).rows
    located = store(_bounded(_with_vector(points), cells)).rows
    met = _cells_in_reach(located).join(cells, CELL).where(F.col("leaf") | (F.col("level") == F.col("last")))
    open_cells = met.where(_within_reach(F.col("reach"))).select("lat", "lon", *AXES, "reach", *CELL, "leaf")
    leaves = None
    parts = cells.select(
        F.col("above").alias("level"), *[F.col(f"p{a}").alias(f"c{a}") for a in AXES], "leaf",
        F.struct(*CELL).alias("part"), *[f"{a}{i}" for a in AXES for i in (0, 1)],
    )
    while True:
        seen = store(open_cells).rows
        done = seen.where("leaf").select("lat", "lon", *CELL)
        leaves = done if leaves is None else leaves.union(done)
        crowded = seen.where("not leaf").drop("leaf")
        if crowded.isEmpty():
            break
        nearer = F.min(_farthest()).over(Window.partitionBy("lat", "lon"))
        # A part out of reach has no place that could lower the bound, so it need not meet the others.
        inner = crowded.join(parts, CELL).where(_within_reach(F.col("reach"))).withColumn("nearer", nearer)
        inner = inner.withColumn("reach", F.least("reach", "nearer")).where(_within_reach(F.col("reach")))
        open_cells = inner.select("lat", "lon", *AXES, "reach", "part.*", "leaf")
    members = placed.join(cells.where("leaf").select(*CELL), CELL, "left_semi")
    members = members.select(*CELL, F.col("lat").alias("known_lat"), F.col("lon").alias("known_lon"), "id")
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("known_lat"), F.col("known_lon"), radius_km)
    best = F.min(F.struct(F.round(distance, 6).alias("distance"), "id"))
    found = leaves.join(members, CELL).groupBy("lat", "lon").agg(best.alias("best"))
    return found.select("lat", "lon", F.col("best.id").alias("nearest_id"), F.col("best.distance").alias("distance"))


def nearest_known(new: DataFrame, known: DataFrame, columns: tuple[str, ...] = ("file_name", "id", "name")) -> DataFrame:
    """Every new record with its nearest known one: ``columns``, ``nearest_id``, ``distance`` in km.

    Both tables hold coordinates as :func:`with_place` gives them; known
    records without an id are ignored. Records at equal places are searched
    for once, however many there are.
    """
    places = known.where(F.col("id").isNotNull()).groupBy("lat", "lon").agg(F.min("id").alias("id"))
    found = nearest_places(new.select("lat", "lon").distinct(), places)
    return new.join(found, ["lat", "lon"]).select(*columns, "nearest_id", "distance")
