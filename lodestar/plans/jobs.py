"""Batch jobs that compute several analyses and write each as a table.

Outputs are written whole into a new folder per run,
``<output_root>/<output>/run=<run id>``, and the catalog table ``<output>``
is then pointed at it. A rerun therefore replaces what readers of the table
see and never appends to it, and no earlier files are deleted: the previous
run's folder stays as it was until its owner removes it. Tables are always
created as external tables over those folders, and an existing one is moved
to the new folder with a single catalog update. The outputs of one run are
written by several concurrent Spark jobs, and tables are moved only once
every output has been written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.numbers import text_to_double
from lodestar.operators import geo, phrases, quantiles, records, text
from lodestar.operators.closest_pairs import closest_pairs
from lodestar.operators.fields import find_fields
from lodestar.operators.history import record_history
from lodestar.operators.matching import match_records
from lodestar.plans.tables import corpus_lines, extra_points, impact_feed_files, impact_records, table, table_stream
from lodestar.sources import json_records
from lodestar.storage import materialize
from lodestar.streaming import feed as stream_feed
from lodestar.streaming import words as stream_words


def new_run_id() -> str:
    """A sortable, unique name for one run of a job."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def default_output_root(spark: SparkSession, job: str) -> str:
    """``<spark.sql.warehouse.dir>/<job>``, the session's shared table location."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{job}"


def _point_table(spark: SparkSession, name: str, location: str, database: str | None) -> None:
    """Point the external table ``name`` at ``location``, creating it if needed.

    An existing table whose columns match is moved with one catalog update
    (``ALTER TABLE ... SET LOCATION``), so readers never find it missing; a
    table whose columns changed is dropped and created again. A managed
    table of that name is never touched.
    """
    qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
    identifier = f"{database}.{name}" if database else name
    if spark.catalog.tableExists(name, database):
        existing = spark.catalog.getTable(identifier)
        if (existing.tableType or "").upper() != "EXTERNAL":
            raise RuntimeError(f"table {qualified} exists and is not an external table; not replacing it")
        if spark.table(identifier).schema == spark.read.parquet(location).schema:
            escaped = location.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{escaped}'")
            spark.catalog.refreshTable(identifier)
            return
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(identifier, path=location, source="parquet")


def publish(
    spark: SparkSession,
    outputs: dict[str, DataFrame | Callable[[], DataFrame]],
    output_root: str,
    run_id: str | None = None,
    database: str | None = None,
    concurrent_writes: int = 4,
) -> DataFrame:
    """Write each output to a fresh folder, point its table there, report row counts.

    An output may be given as a function that builds its DataFrame, for
    operators that run Spark jobs while planning (closest pairs searching
    for its distance bound, schema inference merging element schemas); it
    is then built inside its writer thread, overlapping with other outputs.

    Returns ``output, row_count``; rows are counted by an observation on the
    write itself, so no second job reads the output back. Up to
    ``concurrent_writes`` outputs are written at the same time: they are
    independent jobs, so Spark's scheduler runs their stages side by side
    and small outputs no longer wait for each other's fixed job overhead.
    Tables are pointed at their new folders only after every write has
    succeeded, one after another, so a failed run changes no table.
    """
    run_id = run_id or new_run_id()
    locations = {name: f"{output_root.rstrip('/')}/{name}/run={run_id}" for name in outputs}

    def write(name: str) -> int:
        rows = Observation(f"{name}_rows")
        output = outputs[name]
        df = output if isinstance(output, DataFrame) else output()
        df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(
            locations[name]
        )
        return int(rows.get["n"])

    # Outputs built by a function plan with Spark jobs of their own and tend
    # to take longest, so they are started first.
    order = sorted(outputs, key=lambda name: isinstance(outputs[name], DataFrame))
    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        counts = dict(zip(order, pool.map(write, order)))
    for name in outputs:
        _point_table(spark, name, locations[name], database)
    return spark.createDataFrame([(name, counts[name]) for name in outputs], "output string, row_count bigint")


def text_statistics_job(
    spark: SparkSession,
    root: str,
    output_root: str | None = None,
    database: str | None = None,
    concurrent_writes: int = 4,
) -> DataFrame:
    """Read the whole corpus and write its five analyses as tables.

    Writes ``top_words``, ``longest_words``, ``average_word_length``,
    ``anagram_groups`` and ``frequent_bigrams`` with default parameters.
    The corpus is scanned and tokenized once: word and bigram counts come
    from one aggregation and are materialized, and all five analyses read
    those counts.
    """
    counted = text.word_and_bigram_counts(corpus_lines(spark, root))
    # Only frequent bigrams are reported, so rarer ones are not kept.
    both = materialize(counted.where(F.col("next").isNull() | (F.col("count") > 10)))
    counts = both.where(F.col("next").isNull()).select("word", "count")
    bigrams = both.where(F.col("next").isNotNull()).select(
        F.concat_ws(" ", "word", "next").alias("bigram"), "count"
    )
    outputs = {
        "top_words": text.top_words_from_counts(counts),
        "longest_words": text.longest_words_from_vocabulary(counts.select("word")),
        "average_word_length": text.average_word_length_from_counts(counts),
        "anagram_groups": text.anagram_groups_from_counts(counts),
        "frequent_bigrams": bigrams.where(F.col("count") > 10),
    }
    root_folder = output_root or default_output_root(spark, "text_statistics_job")
    return publish(spark, outputs, root_folder, database=database, concurrent_writes=concurrent_writes)


def impact_records_job(
    spark: SparkSession,
    root: str,
    output_root: str | None = None,
    database: str | None = None,
    concurrent_writes: int = 4,
) -> DataFrame:
    """Read the delivered JSON export files and write the record analyses as tables.

    Every body is checked once; the latest delivery of each file name, if valid,
    gives the records. Writes the inferred schema, the quarantine of invalid
    deliveries, the mean mass (text that is not a number is skipped, so one
    bad value cannot stop the job), fall counts, missing coordinates,
    coordinate mismatches, the closest pairs and the point table with the
    extra points.
    """
    deliveries = impact_feed_files(spark, root)
    # The materialized check keeps the parsed records but not the raw bodies,
    # so the largest column is never written out a second time; schema
    # inference reads the bodies it needs from the source by delivery id.
    checked = materialize(
        json_records.checked_bodies(deliveries).select("feed_id", "file_name", "received_at", "valid", "records")
    )
    latest_valid = json_records.latest_deliveries(checked).where(F.col("valid"))
    parsed = materialize(json_records.flatten_records(latest_valid))
    latest_bodies = deliveries.join(latest_valid.select("feed_id"), "feed_id", "left_semi")
    points = geo.extract_points(parsed, geo_type="geo_type", coordinates="coordinates", point=None)
    outputs = {
        "infer_feed_schema": lambda: json_records.infer_body_schema(latest_bodies),
        "malformed_feed_files": checked.where(~F.col("valid")).select("feed_id", "file_name", "received_at"),
        "average_mass_lenient": records.average_mass(parsed, strict=False),
        "fall_counts": records.category_counts(parsed, "fall"),
        "missing_coordinates": records.missing_coordinates(parsed, coordinates="coordinates"),
        "coordinate_mismatches": records.coordinate_mismatches(parsed, coordinates="coordinates"),
        "closest_pairs": lambda: closest_pairs(parsed),
        "append_points": geo.append_points(points, extra_points(spark, root)),
    }
    root_folder = output_root or default_output_root(spark, "impact_records_job")
    return publish(spark, outputs, root_folder, database=database, concurrent_writes=concurrent_writes)


def clean_records_job(
    spark: SparkSession, root: str, output_root: str | None = None, database: str | None = None
) -> DataFrame:
    """Turn the catalogued records into a typed table without repeats, and set aside those that cannot be trusted.

    Writes ``clean_records`` and ``refused_records``, which holds every
    refused record unchanged with all its ``reasons``. Returns the clean
    records of this run.
    """
    judged = records.with_refusals(impact_records(spark, root))
    outputs = {
        "clean_records": records.typed_records(judged.where(F.size("reasons") == 0)),
        "refused_records": judged.where(F.size("reasons") > 0),
    }
    root_folder, run_id = output_root or default_output_root(spark, "clean_records_job"), new_run_id()
    publish(spark, outputs, root_folder, run_id, database)
    return spark.read.parquet(f"{root_folder.rstrip('/')}/clean_records/run={run_id}")


def find_fields_job(
    spark: SparkSession,
    root: str,
    output_root: str | None = None,
    database: str | None = None,
    step_km: float = 5.0,
) -> DataFrame:
    """Group the catalogued records into find fields, chains of places at most ``step_km`` apart.

    Writes ``find_fields``, one row per field of at least two places, and
    ``field_records``, every record of a field unchanged with the field's
    ``south_lat`` and ``south_lon``. Returns the fields of this run.
    """
    fields, members = find_fields(geo.with_place(impact_records(spark, root)), step_km)
    outputs = {"find_fields": fields, "field_records": members.drop("lat", "lon")}
    root_folder, run_id = output_root or default_output_root(spark, "find_fields_job"), new_run_id()
    publish(spark, outputs, root_folder, run_id, database)
    return spark.read.parquet(f"{root_folder.rstrip('/')}/find_fields/run={run_id}")


def class_mass_quantiles_job(
    spark: SparkSession, root: str, output_root: str | None = None, database: str | None = None
) -> DataFrame:
    """Follow the masses of each class month by month: ``recclass, month, n_masses, q10, q50, q90``.

    A record belongs to the month (UTC) in which its file's latest delivery was
    received. Writes ``class_mass_summaries``, one small summary per class
    and month. The quantiles, over all masses up to the end of the month,
    are derived from that table alone.
    """
    checked = json_records.checked_bodies(json_records.latest_deliveries(impact_feed_files(spark, root)))
    rows = json_records.flatten_records(checked, keep=("received_at",))
    # Timestamps are shown in the session's time zone, so the month is taken after a shift to UTC.
    month = F.date_format(F.to_utc_timestamp("received_at", F.current_timezone()), "yyyy-MM")
    summaries = quantiles.summarize(rows, "recclass", month, text_to_double(F.col("mass"), strict=False))
    root_folder, run_id = output_root or default_output_root(spark, "class_mass_quantiles_job"), new_run_id()
    publish(spark, {"class_mass_summaries": summaries}, root_folder, run_id, database)
    stored = spark.read.parquet(f"{root_folder.rstrip('/')}/class_mass_summaries/run={run_id}")
    found = quantiles.quantiles_to_date(stored, "recclass", {"q10": 0.1, "q50": 0.5, "q90": 0.9})
    return found.withColumnsRenamed({"period": "month", "n": "n_masses"})


def record_history_job(
    spark: SparkSession, root: str, output_root: str | None = None, database: str | None = None
) -> DataFrame:
    """Keep every version of the records in files that land again, with the time it held.

    Writes ``record_history``, from which the records of any past moment can
    be restored: those with ``valid_from`` up to it and ``valid_to`` after
    it or null. Returns the history of this run.
    """
    history = record_history(table(spark, root, "impact_feed_arrivals"))
    root_folder, run_id = output_root or default_output_root(spark, "record_history_job"), new_run_id()
    publish(spark, {"record_history": history}, root_folder, run_id, database)
    return spark.read.parquet(f"{root_folder.rstrip('/')}/record_history/run={run_id}")


def phrase_search_job(
    spark: SparkSession, root: str, wanted: DataFrame, output_root: str | None = None, database: str | None = None
) -> DataFrame:
    """Index where every word of the corpus stands, and find all occurrences of the ``wanted`` phrases.

    ``wanted`` has one column, ``phrase``: cleaned words joined by one space.
    Writes ``word_index``, which later searches can read without the corpus.
    Returns ``phrase, n_occurrences, n_lines, n_files``.
    """
    root_folder, run_id = output_root or default_output_root(spark, "phrase_search_job"), new_run_id()
    publish(spark, {"word_index": phrases.word_index(table(spark, root, "corpus_lines"))}, root_folder, run_id, database)
    index = spark.read.parquet(f"{root_folder.rstrip('/')}/word_index/run={run_id}")
    return phrases.find_phrases(index, wanted)


def match_catalogues_job(
    spark: SparkSession, root: str, catalogue: DataFrame, output_root: str | None = None, database: str | None = None
) -> DataFrame:
    """Find which records of a second ``catalogue`` are catalogued impacts: ``new_id, match_id, probability``.

    See :func:`lodestar.operators.matching.match_records` for the columns of
    ``catalogue``. Catalogued records without an id or a usable place take no
    part. Writes ``catalogue_matches`` and returns those of this run.
    """
    known = geo.with_place(impact_records(spark, root).where(F.col("id").isNotNull()))
    root_folder, run_id = output_root or default_output_root(spark, "match_catalogues_job"), new_run_id()
    publish(spark, {"catalogue_matches": match_records(catalogue, known)}, root_folder, run_id, database)
    return spark.read.parquet(f"{root_folder.rstrip('/')}/catalogue_matches/run={run_id}")


def incremental_feed_records(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Read file arrivals as a stream and return the records of each file name's latest arrival.

    Every arrival is checked and stored once under ``<output_root>/arrivals``;
    the folder ``valid=false`` there is the quarantine. A later call with the
    same ``output_root`` continues where the last one stopped. Without one,
    the stream starts afresh in a new folder.
    """
    folder = output_root or f"{default_output_root(spark, 'incremental_feed_records')}/{new_run_id()}"
    checked = stream_feed.checked_arrivals(table_stream(spark, root, "impact_feed_arrivals"))
    stored = f"{folder.rstrip('/')}/arrivals"
    stream_feed.start_to_parquet(
        checked, stored, f"{folder.rstrip('/')}/progress", available_now=True, partition_by=("valid",)
    ).awaitTermination()
    return stream_feed.current_records(spark.read.schema(checked.schema).parquet(stored))


def incremental_word_counts(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Read the corpus lines as a stream and return how often each word occurs: ``word, count``.

    A line that is delivered again counts once. A later call with the same
    ``output_root`` counts only what has arrived since; without one, the
    stream starts afresh in a new folder.
    """
    folder = output_root or f"{default_output_root(spark, 'incremental_word_counts')}/{new_run_id()}"
    stream_words.start_word_counts(table_stream(spark, root, "corpus_lines"), folder, available_now=True).awaitTermination()
    return stream_words.current_counts(spark, folder)
