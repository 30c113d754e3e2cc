"""Loading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` as a stream of the files it gains."""
    # The pattern matches the table alone, be it one file or a folder of files.
    return spark.readStream.schema(table(spark, root, name).schema).parquet(f"{root.rstrip('/')}/{name}[.]parquet")


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """The corpus as one ``line`` per row, every row counted (repeats included)."""
    return table(spark, root, "corpus_lines").select("line")


def impact_records(spark: SparkSession, root: str) -> DataFrame:
    """The catalogued impact records."""
    return table(spark, root, "impact_records")


def impact_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """The deliveries of JSON export files, one row per delivery."""
    return table(spark, root, "impact_feed_files")


def extra_points(spark: SparkSession, root: str) -> DataFrame:
    """Additional points to add to the point table."""
    return table(spark, root, "extra_points").select(
        F.col("type").cast("string"), F.col("longitude").cast("double"), F.col("latitude").cast("double")
    )
