"""The history of records that are delivered again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.sources.json_records import checked_bodies, flatten_records


def record_history(arrivals: DataFrame) -> DataFrame:
    """Every version of the records of each file, and the time it held.

    ``arrivals`` has the columns ``file_name, arrival_id, arrived_at, body``;
    each file's arrivals count in order of ``arrived_at``, then
    ``arrival_id``. A version holds from the first arrival with exactly this
    record, ``from_arrival_id`` at ``valid_from``, until the file's next
    arrival without it, ``to_arrival_id`` at ``valid_to``, which are null
    while it still holds. A record that comes back unchanged has one row for
    each time it held. Repeats within an arrival count once, and an arrival
    whose body is no JSON array of objects holds no records.
    """
    file = ["file_name"]
    stamp = ["arrived_at", "arrival_id"]
    # Arrivals are numbered without their bodies, so a file that lands very often stays cheap.
    order = Window.partitionBy(*file).orderBy(*stamp)
    numbered = arrivals.select(*file, *stamp).distinct().select(
        *[F.col(c).alias(f"_{c}") for c in (*file, *stamp)],
        F.row_number().over(order).alias("n"),
        F.struct(F.lead("arrival_id").over(order).alias("id"), F.lead("arrived_at").over(order).alias("at")).alias("next"),
    )
    records = flatten_records(checked_bodies(arrivals), keep=tuple(stamp)).distinct()
    version = [c for c in records.columns if c not in stamp]
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*file, *stamp)]
    held = records.join(numbered, same[0] & same[1] & same[2])
    # While a version holds without a break, its arrivals' numbers grow as fast as its own count.
    run = F.col("n") - F.row_number().over(Window.partitionBy(*version).orderBy("n"))
    return (
        held.withColumn("run", run)
        .groupBy(*version, "run")
        .agg(F.min(F.struct("n", *stamp)).alias("first"), F.max(F.struct("n", "next")).alias("last"))
        .select(
            *version,
            F.col("first.arrival_id").alias("from_arrival_id"),
            F.col("first.arrived_at").alias("valid_from"),
            F.col("last.next.id").alias("to_arrival_id"),
            F.col("last.next.at").alias("valid_to"),
        )
    )
