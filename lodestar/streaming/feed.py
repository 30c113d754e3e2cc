"""Incremental ingestion of delivered JSON array files with Structured Streaming.

Files landing in a folder are read whole, one row per file, validated with
the same rules as the batch reader, and flattened into records; invalid
files go to a quarantine stream. Spark's file source picks up each new file
once, and the file sink commits each micro-batch exactly once, so a restarted
query resumes from its checkpoint without duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.sources.json_records import checked_bodies, flatten_records, latest_deliveries
from lodestar.sources.text import relative_file_name


def landed_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``file_name, body``: each file under ``folder`` once, as it lands.

    ``file_name`` is relative to ``folder``.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(relative_file_name(folder).alias("file_name"), F.col("value").alias("body"))


def record_stream(files: DataFrame) -> DataFrame:
    """Records of every valid landed file, with the batch reader's columns."""
    return flatten_records(checked_bodies(files))


def quarantine_stream(files: DataFrame) -> DataFrame:
    """``file_name`` of every landed file that is not one JSON array of objects."""
    return checked_bodies(files).where(~F.col("valid")).select("file_name")


def start_to_parquet(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    name: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append ``stream`` to the Parquet folder ``output`` with exactly-once commits.

    ``available_now`` processes what has landed and stops, for scheduled runs.
    """
    writer = stream.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


def checked_arrivals(arrivals: DataFrame) -> DataFrame:
    """Each arrival ``file_name, arrival_id, arrived_at, body`` checked: its ``records``, or the ``body`` if invalid."""
    checked = checked_bodies(arrivals)
    return checked.select(
        "file_name", "arrival_id", "arrived_at", "records", F.when(~F.col("valid"), F.col("body")).alias("body"), "valid"
    )


def current_records(stored: DataFrame) -> DataFrame:
    """Records of each file name's latest arrival, none where that arrival is invalid or empty.

    ``stored`` is a table of :func:`checked_arrivals`. Since the latest arrival
    is chosen when the table is read, it does not matter in which order or
    in how many portions arrivals were stored.
    """
    latest = latest_deliveries(stored, received_at="arrived_at", delivery_id="arrival_id")
    return flatten_records(latest.where("valid"), keep=("arrival_id",))
