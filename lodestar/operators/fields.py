"""Find fields: places chained together by steps of at most a given distance.

Every place belongs to a cell so narrow that all places in it are linked, and
fields are the connected components of these cells. Whether two neighbouring
cells are linked is first asked of one place in each. Where that does not
settle it, both are cut into parts, and parts whose surrounding boxes are
too far apart are dropped; cells that are in one field by then need no answer.
A dense field thus costs about as much as scattered places, and no two cells
have all their places compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from lodestar.operators.components import connected_components
from lodestar.storage import store

AXES = ("x", "y", "z")

# Cells are cut this often, each time into parts four times narrower, before
# the few places that still share a part are compared one by one.
CUTS = 8

# Cell numbers take 21 bits per axis, which sets the least distance.
LEAST_KM = 0.03


def _parts(places: DataFrame, side: float) -> DataFrame:
    """The parts of the given side: the ``cell`` and place in the grid, one place (``lat, lon``) and the box around all."""
    place = [F.floor(F.col(a) / side).alias(f"c{a}") for a in AXES]
    box = [f(a).alias(f"{a}{i}") for a in AXES for i, f in ((0, F.min), (1, F.max))]
    # Both take the first row that the aggregation meets, so they name one place.
    some = F.first("lat").alias("lat"), F.first("lon").alias("lon")
    return places.groupBy("cell", *place).agg(*some, *box)


def _near(side: float, reach: float) -> list[Column]:
    """Offsets ``(dx, dy, dz)`` to half of the neighbouring cells, so that each pair is met once."""
    far = math.ceil(reach / side)
    steps = range(-far, far + 1)
    gap = lambda d: max(abs(d) - 1, 0) * side
    offsets = [
        (i, j, k) for i in steps for j in steps for k in steps
        if (i, j, k) > (0, 0, 0) and math.hypot(gap(i), gap(j), gap(k)) <= reach
    ]
    return [F.struct(*[F.lit(d).alias(f"d{a}") for a, d in zip(AXES, offset)]) for offset in offsets]


def _touches_sphere(side: float) -> Column:
    """Whether the row's grid cell ``cx, cy, cz`` holds any point of the unit sphere."""
    low, high = F.lit(0.0), F.lit(0.0)
    for a in AXES:
        ends = F.abs(F.col(f"c{a}") * side), F.abs((F.col(f"c{a}") + 1) * side)
        inside = F.col(f"c{a}").isin(0, -1)
        low = low + F.when(inside, 0.0).otherwise(F.least(*ends) ** 2)
        high = high + F.greatest(*ends) ** 2
    return (low <= 1 + 1e-9) & (high >= 1 - 1e-9)


def _sides(parts: DataFrame, suffix: str) -> DataFrame:
    return parts.select(*[F.col(c).alias(f"{c}_{suffix}") for c in parts.columns])


def _apart() -> Column:
    """Straight-line distance between the boxes of the two parts of a row."""
    gaps = [F.greatest(F.col(f"{a}0_b") - F.col(f"{a}1_a"), F.col(f"{a}0_a") - F.col(f"{a}1_b"), F.lit(0.0)) for a in AXES]
    return F.sqrt(gaps[0] ** 2 + gaps[1] ** 2 + gaps[2] ** 2)


def place_fields(places: DataFrame, step_km: float = 5.0, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """``places`` (distinct ``lat, lon`` in degrees) with the number ``field`` of the field each is in.

    Two places are in one field if a chain of places, each at most
    ``step_km`` from the next, leads from one to the other. A place on its
    own is a field too. Other columns are kept.
    """
    if step_km < LEAST_KM:
        raise ValueError(f"step_km must be at least {LEAST_KM}")
    reach = 2.0 * math.sin(min(step_km / radius_km, math.pi) / 2.0)
    side = reach / math.sqrt(3.0) * (1 - 1e-6)
    reach = reach * (1 + 1e-9) + 1e-14
    vector = [v.alias(a) for v, a in zip(unit_vector(F.col("lat"), F.col("lon")), AXES)]
    cell = F.lit(0).cast("long")
    for a in AXES:
        cell = F.shiftleft(cell, 21) + F.floor(F.col(a) / side) + (1 << 20)
    located = store(places.select("*", *vector).withColumn("cell", cell)).rows

    parts = store(_parts(located, side)).rows
    near = parts.select("cell", *[f"c{a}" for a in AXES], F.explode(F.array(*_near(side, reach))).alias("d"))
    near = near.select(F.col("cell").alias("cell_a"), *[(F.col(f"c{a}") + F.col(f"d.d{a}")).alias(f"c{a}") for a in AXES])
    near = near.where(_touches_sphere(side)).join(parts.select("cell", *[f"c{a}" for a in AXES]), [f"c{a}" for a in AXES])
    pairs = near.select("cell_a", F.col("cell").alias("cell_b"))
    pairs = pairs.join(_sides(parts, "a"), "cell_a").join(_sides(parts, "b"), "cell_b")

    linked = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"), radius_km) <= step_km
    fields = links = None
    for cut in range(1, CUTS + 2):
        judged = store(pairs.where(_apart() <= reach).withColumn("linked", linked)).rows
        found = judged.where("linked").select("cell_a", "cell_b").distinct()
        unclear = judged.where("not linked").join(found, ["cell_a", "cell_b"], "left_anti")
        if fields is None:
            # Nearly all links are known by now, which settles most other pairs.
            fields = links = connected_components(found, "cell_a", "cell_b").rows.toDF("cell_a", "cell_b")
        else:
            links = links.union(found)
        for s in "ab":
            roots = fields.toDF(f"cell_{s}", f"root_{s}")
            unclear = unclear.join(roots, f"cell_{s}", "left").withColumn(f"root_{s}", F.coalesce(f"root_{s}", f"cell_{s}"))
        grid = [F.col(f"c{a}_{s}").alias(f"p{a}_{s}") for s in "ab" for a in AXES]
        unclear = store(unclear.where(F.col("root_a") != F.col("root_b")).select("cell_a", "cell_b", *grid)).rows
        if cut > CUTS or unclear.isEmpty():
            break
        wanted = unclear.select(F.col("cell_a").alias("cell")).union(unclear.select("cell_b")).distinct()
        inner = located.join(wanted, "cell", "left_semi")
        if cut < CUTS:
            parts = store(_parts(inner, side / 4**cut)).rows
            up = parts.select("*", *[F.shiftright(F.col(f"c{a}"), 2).alias(f"p{a}") for a in AXES])
        else:
            own = [F.floor(F.col(a) / (side / 4 ** (cut - 1))).alias(f"p{a}") for a in AXES]
            box = [F.col(a).alias(f"{a}{i}") for a in AXES for i in (0, 1)]
            up = inner.select("cell", "lat", "lon", *box, *own, *[F.lit(0).alias(f"c{a}") for a in AXES])
        pairs = unclear
        for s in "ab":
            pairs = pairs.join(_sides(up, s), [f"cell_{s}", *[f"p{a}_{s}" for a in AXES]])
    if links is not fields:
        links = connected_components(links, "cell_a", "cell_b").rows
    fields = links.toDF("node", "root")
    field = F.coalesce("root", "cell").alias("field")
    return located.join(fields, F.col("cell") == F.col("node"), "left").select(*places.columns, field)


def find_fields(records: DataFrame, step_km: float = 5.0) -> tuple[DataFrame, DataFrame]:
    """The fields of at least two places, and the records in them.

    ``records`` has the coordinates ``lat`` and ``lon`` and any other columns. A
    field is named by its place with the smallest latitude, then the smallest
    longitude: ``south_lat, south_lon, n_places, n_records``. Records come back
    with their field's ``south_lat`` and ``south_lon``.
    """
    places = records.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    named = store(place_fields(places, step_km)).rows
    south = F.min(F.struct("lat", "lon"))
    fields = named.groupBy("field").agg(south.alias("south"), F.count(F.lit(1)).alias("n_places"), F.sum("n").alias("n_records"))
    fields = store(fields.where(F.col("n_places") > 1)).rows
    summary = fields.select(F.col("south.lat").alias("south_lat"), F.col("south.lon").alias("south_lon"), "n_places", "n_records")
    members = named.join(fields, "field").select("lat", "lon", F.col("south.lat").alias("south_lat"), F.col("south.lon").alias("south_lon"))
    return summary, records.join(members, ["lat", "lon"])
