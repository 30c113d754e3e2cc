"""Point tables and distances derived from impact records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.geo import EARTH_RADIUS_KM, haversine_km
from lodestar.functions.numbers import is_finite, text_to_double
from lodestar.operators.records import COORDINATES

# Schema of the flat point table.
POINT_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_distance(
    df: DataFrame,
    lat1: str | Column,
    lon1: str | Column,
    lat2: str | Column,
    lon2: str | Column,
    radius_km: float = EARTH_RADIUS_KM,
    name: str = "distance",
) -> DataFrame:
    """``df`` plus the great-circle distance in km between two points per row."""
    return df.withColumn(name, haversine_km(_col(lat1), _col(lon1), _col(lat2), _col(lon2), radius_km))


def with_place(records: DataFrame, lat: str = "reclat", lon: str = "reclong") -> DataFrame:
    """The records with a usable place, plus its ``lat`` and ``lon`` as numbers.

    Both texts must read as finite numbers within [-90, 90] and [-180, 180].
    """
    # Adding zero turns a negative zero into a plain one.
    placed = records.withColumns(
        {"lat": text_to_double(F.col(lat), strict=False) + 0.0, "lon": text_to_double(F.col(lon), strict=False) + 0.0}
    )
    usable = is_finite(F.col("lat")) & is_finite(F.col("lon"))
    return placed.where(usable & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def record_distances(
    records: DataFrame,
    coordinates: str | Column = COORDINATES,
    lat: str = "reclat",
    lon: str = "reclong",
    columns: Sequence[str] = ("id", "name"),
    strict: bool = True,
) -> DataFrame:
    """Distance in km between each record's two copies of its location.

    Point 1 is ``reclat``/``reclong`` read as doubles, point 2 the
    ``[longitude, latitude]`` coordinate array. One row per record:
    ``columns`` then ``distance`` (null when any value is missing).
    """
    coords = _col(coordinates)
    lat1 = text_to_double(F.col(lat), strict=strict, what=lat)
    lon1 = text_to_double(F.col(lon), strict=strict, what=lon)
    distance = haversine_km(lat1, lon1, F.get(coords, 1), F.get(coords, 0))
    return records.select(*columns, distance.alias("distance"))


def extract_points(
    records: DataFrame,
    geo_type: str | Column = "geolocation.type",
    coordinates: str | Column = COORDINATES,
    point: str | Column | None = "geolocation",
) -> DataFrame:
    """The nested locations as a flat point table: ``type, longitude, latitude``.

    A record gives a point when the point is present and the first two
    coordinates exist and are non-null; later elements are ignored and
    ``type`` passes through unchanged. No deduplication, no range check.
    """
    coords = _col(coordinates)
    lon = F.get(coords, 0)
    lat = F.get(coords, 1)
    usable = lon.isNotNull() & lat.isNotNull()
    if point is not None:
        usable = _col(point).isNotNull() & usable
    return records.where(usable).select(
        _col(geo_type).cast("string").alias("type"),
        lon.cast("double").alias("longitude"),
        lat.cast("double").alias("latitude"),
    )


def points_frame(spark: SparkSession, rows: Iterable[tuple[str, float, float]]) -> DataFrame:
    """A point table from ``(type, longitude, latitude)`` tuples."""
    return spark.createDataFrame(list(rows), POINT_SCHEMA)


def append_points(points: DataFrame, extra: DataFrame | Iterable[tuple[str, float, float]]) -> DataFrame:
    """``points`` followed by ``extra``, matched by column name, duplicates kept.

    ``extra`` is a point DataFrame or ``(type, longitude, latitude)`` tuples.
    """
    if not isinstance(extra, DataFrame):
        extra = points_frame(points.sparkSession, extra)
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in POINT_SCHEMA.fields]
    return points.select(*columns).unionByName(extra.select(*columns))
