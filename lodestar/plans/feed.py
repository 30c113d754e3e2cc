"""Queries over the delivered JSON export files: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators.geo import with_place
from lodestar.operators.nearest import nearest_known
from lodestar.plans.tables import impact_feed_files, impact_records
from lodestar.sources import json_records
from lodestar.storage import materialize


def parse_impact_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of the latest delivery of each file name, when that delivery is valid."""
    return json_records.parse_feed(impact_feed_files(spark, root))


def malformed_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery whose body is not one complete JSON array of objects."""
    return json_records.malformed_deliveries(impact_feed_files(spark, root))


def infer_feed_schema(spark: SparkSession, root: str) -> DataFrame:
    """Leaf fields of the delivered records with their inferred types."""
    return json_records.infer_feed_schema(impact_feed_files(spark, root))


def nearest_known_impacts(spark: SparkSession, root: str) -> DataFrame:
    """Every newly delivered record with its nearest catalogued impact: ``file_name, id, name, nearest_id, distance``."""
    new = materialize(with_place(parse_impact_feed(spark, root)).select("file_name", "id", "name", "lat", "lon"))
    return nearest_known(new, with_place(impact_records(spark, root)))
