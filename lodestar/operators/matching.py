"""Finding the known impacts among the records of another catalogue, without labelled examples."""

from __future__ import annotations

from itertools import product
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.storage import store

#: Fields that are compared as whole texts; the name is compared by its edits.
_WHOLE = ("recclass", "mass", "fall", "year")
_FIELDS = ("name", *_WHOLE)
#: How a field compares: not at all as one is missing, differently, equal but for one character, equal.
_MISSING, _OTHER, _CLOSE, _EQUAL = range(4)
_ROUNDS = 50


def _levels() -> list[Column]:
    """How every field of the pair ``new`` and ``known`` compares."""
    missing = lambda c: F.col(f"new.{c}").isNull() | F.col(f"known.{c}").isNull()
    edits = F.levenshtein("new.name", "known.name", 1)
    name = F.when(missing("name"), _MISSING).when(edits == 0, _EQUAL).when(edits == 1, _CLOSE).otherwise(_OTHER)
    same = lambda c: F.when(missing(c), _MISSING).when(F.col(f"new.{c}") == F.col(f"known.{c}"), _EQUAL).otherwise(_OTHER)
    return [name.alias("name"), *[same(c).alias(c) for c in _WHOLE]]


def _cell(lat: Column, lon: Column, size: float) -> Column:
    """The place's cell; cells meet again at the antimeridian."""
    around = round(360 / size)
    return F.struct(F.floor(lat / size).alias("y"), F.pmod(F.floor(lon / size), F.lit(around)).alias("x"))


def _with_keys(records: DataFrame, cells: Column) -> DataFrame:
    """One row per key under which a record may meet its counterpart.

    With one character of the name wrong, one half of it is still right, and
    it is looked up with the mass and with the year, as one of them may be
    missing. Nameless records are looked up by all that is left of them.
    """
    middle = F.floor(F.length("name") / 2).cast("int")
    halves = [F.substring("name", F.lit(1), middle), F.substring(F.col("name"), middle + 1, F.length("name"))]
    keys = [F.xxhash64(F.lit(f"{i}{c}"), half, c) for i, half in enumerate(halves) for c in ("mass", "year")]
    present = [F.col("name").isNotNull() & F.col(c).isNotNull() for _ in halves for c in ("mass", "year")]
    rest = F.when(F.col("mass").isNotNull() & F.col("year").isNotNull(), F.xxhash64("mass", "year", "recclass"))
    found = F.array_compact(F.array(*[F.when(p, k) for p, k in zip(present, keys, strict=True)], rest))
    return records.select("row", F.explode(found).alias("key"), cells.alias("cells")).select("row", "key", F.explode("cells").alias("cell"))


def _learned(patterns: dict[tuple, int], chance: dict[tuple, float], pairs: float) -> dict[tuple, float]:
    """The probability of a match for every pattern of levels, by expectation maximisation.

    ``patterns`` counts the pairs that met, ``chance`` holds how often
    unrelated records compare so, per field and level, and ``pairs`` is the
    number of pairs of neighbouring places, met or not.
    """
    usual = {_MISSING: 0.1, _OTHER: 0.05, _CLOSE: 0.4, _EQUAL: 0.8}
    match = {(f, level): usual[level] for f in range(len(_FIELDS)) for level in usual}
    share, sure = 0.5 * min(sum(patterns.values()) / max(pairs, 1), 1), {}
    for _ in range(_ROUNDS):
        for p in patterns:
            yes = share * prod(match[f, level] for f, level in enumerate(p))
            no = (1 - share) * prod(chance[f, level] for f, level in enumerate(p))
            sure[p] = yes / (yes + no)
        total = sum(sure[p] * n for p, n in patterns.items())
        share = min(max(total / max(pairs, 1), 1e-12), 0.5)
        for f, level in match:
            match[f, level] = (sum(sure[p] * n for p, n in patterns.items() if p[f] == level) + 0.1) / (total + 0.4)
    return sure


def match_records(new: DataFrame, known: DataFrame, reach: float = 0.01, least: float = 0.5) -> DataFrame:
    """The records of ``new`` that are known impacts: ``new_id, match_id, probability``.

    ``new`` has the column ``new_id`` and ``known`` the column ``id``, which
    are only reported; both have ``name, recclass, mass, fall, year`` (text)
    and ``lat, lon`` in degrees. Counterparts lie within ``reach`` degrees on
    both axes. Any field may be missing.

    Records meet by their place and parts of their fields, so dense find
    fields are never compared pair by pair. What agreement in a field is
    worth is learned from the data: unrelated records, paired at random,
    show how often it comes by chance, and the pairs that met show how
    often it holds for matches. Every new record gets its most probable
    counterpart if that is at least ``least`` probable. Repeated rows give
    repeated rows.
    """
    number = F.monotonically_increasing_id().alias("row")
    near = store(new.select(number, "new_id", *_FIELDS, "lat", "lon")).rows
    old = store(known.select(number, "id", *_FIELDS, "lat", "lon")).rows
    size = 2.5 * reach
    # Moved coordinates are written with some digits only, so a little more than the reach is searched.
    moves = [1.01 * reach * s for s in (-1, 1)]
    around = F.array_distinct(F.array(*[_cell(F.col("lat") + a, F.col("lon") + b, size) for a, b in product(moves, moves)]))
    own = F.array(_cell(F.col("lat"), F.col("lon"), size))
    met = _with_keys(near, around).join(_with_keys(old, own).withColumnRenamed("row", "known_row"), ["cell", "key"])
    met = met.select("row", "known_row").distinct()
    turned = F.abs(F.col("new.lon") - F.col("known.lon"))
    close = (F.abs(F.col("new.lat") - F.col("known.lat")) <= moves[1]) & (F.least(turned, 360 - turned) <= moves[1])
    both = met.join(near.alias("new"), "row").join(old.alias("known"), F.col("known_row") == F.col("known.row")).where(close)
    pairs = store(both.select("new.row", "new.new_id", F.col("known.id").alias("match_id"), F.array(*_levels()).alias("levels"))).rows
    # There are at most a few hundred patterns, whatever the size of the catalogues.
    patterns = {tuple(r.levels): r["count"] for r in pairs.groupBy("levels").count().collect()}

    n_known = old.count()
    bucket = lambda seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(max(n_known // 4, 1)))
    random = near.withColumn("bucket", bucket(1)).alias("new").join(old.withColumn("bucket", bucket(2)).alias("known"), "bucket")
    unrelated = random.select(F.array(*_levels()).alias("levels")).groupBy("levels").count().collect()
    total = sum(r["count"] for r in unrelated)
    count = lambda f, level: sum(r["count"] for r in unrelated if r.levels[f] == level)
    chance = {(f, level): (count(f, level) + 0.1) / (total + 0.4) for f in range(len(_FIELDS)) for level in range(4)}
    in_cell = lambda rows, cells: rows.select(F.explode(cells).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).cast("double").alias("n"))
    neighbours = in_cell(near, around).join(in_cell(old, own).withColumnRenamed("n", "m"), "cell").agg(F.sum(F.col("n") * F.col("m"))).first()[0]

    sure = [(list(p), float(value)) for p, value in _learned(patterns, chance, neighbours or 0.0).items()]
    known_sure = new.sparkSession.createDataFrame(sure, "levels array<int>, probability double")
    judged = pairs.join(F.broadcast(known_sure), "levels").where(F.col("probability") >= least)
    best = judged.groupBy("row", "new_id").agg(F.max(F.struct("probability", "match_id")).alias("best"))
    return best.select("new_id", "best.match_id", "best.probability")
