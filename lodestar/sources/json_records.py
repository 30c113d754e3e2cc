"""Impact records delivered as JSON array files.

A delivery is one JSON document: an array of record objects. Deliveries may
be truncated, empty (``[]``), use CRLF line ends, escape non-ASCII text, carry
masses as numbers, add unknown keys, or arrive again later under the same
file name. This module

* checks that a body is exactly one JSON array whose elements are all
  objects (white space around it allowed), so invalid files are quarantined
  instead of failing the job or producing null rows;
* keeps the latest delivery of each file name;
* flattens valid bodies into one row per record with a declared schema;
* infers the schema of the bodies by scanning every element.

Everything runs in Spark's JSON parser; bodies never pass through Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.sources.text import read_whole_files

# Record keys read as text columns, in output order.
TEXT_FIELDS = ("id", "name", "recclass", "mass", "fall", "year", "reclat", "reclong")

# Declared schema of one record object.
RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
    + [
        T.StructField(
            "geolocation",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                ]
            ),
        )
    ]
)

# Columns of a parsed record row.
PARSED_COLUMNS = ("file_name", *TEXT_FIELDS, "geo_type", "coordinates")

# Strict JSON: no single-quoted strings and no NaN or Infinity literals.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number as the value of a text field. Quotes within JSON strings are escaped, so this matches no part of one.
_NUMBER_AS_TEXT = (
    '("(?:' + "|".join((*TEXT_FIELDS, "type")) + ')"[ \t\r\n]*:[ \t\r\n]*)'
    "(-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n,}])"
)


def with_literal_numbers(json: Column) -> Column:
    """The JSON text with the numbers of text fields in quotes.

    Spark's parser would write ``1.50`` as ``1.5`` and cut long numbers; as
    strings they keep every digit.
    """
    return F.regexp_replace(json, _NUMBER_AS_TEXT, '$1"$2"')


def parsed_record(json: Column) -> Column:
    """One record object as a struct of the declared schema."""
    return F.from_json(with_literal_numbers(json), RECORD_SCHEMA, JSON_OPTIONS)


def checked_bodies(deliveries: DataFrame, body: str = "body") -> DataFrame:
    """``deliveries`` plus ``records`` (the parsed elements) and ``valid`` (boolean).

    Spark's JSON functions read the first value of a text and ignore what
    follows it, so the body is checked in two wrapped forms: ``[body,0]``
    must hold exactly two values, and ``[body]`` exactly one, which must be
    an array of non-null objects. Together these hold only when nothing but
    white space follows the array. ``records`` is null exactly for invalid
    bodies.

    The parse is bound to one generated column so that later filters on
    ``valid`` cannot be pushed below it and parse the body a second time.
    """
    text = F.col(body)
    sealed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    wrapped = F.when(
        sealed,
        F.from_json(
            F.concat(F.lit("["), with_literal_numbers(text), F.lit("]")), T.ArrayType(T.ArrayType(RECORD_SCHEMA)), JSON_OPTIONS
        ),
    )
    bound = deliveries.select("*", F.explode_outer(F.array(wrapped)).alias("_wrapped"))
    elements = F.get(F.col("_wrapped"), 0)
    whole = F.coalesce(
        (F.size(F.col("_wrapped")) == 1)
        & elements.isNotNull()
        & (F.size(F.array_compact(elements)) == F.size(elements)),
        F.lit(False),
    )
    return (
        bound.withColumn("records", F.when(whole, elements))
        .drop("_wrapped")
        .withColumn("valid", F.col("records").isNotNull())
    )


def latest_deliveries(
    deliveries: DataFrame,
    file_name: str = "file_name",
    received_at: str = "received_at",
    delivery_id: str = "feed_id",
) -> DataFrame:
    """The latest delivery of each file name: greatest ``received_at``, then ``feed_id``.

    The latest key per file is found by an aggregation over the small key
    columns (combined map-side, so a file delivered very often costs no
    more), then the deliveries are semi-joined on their unique id; bodies
    are never moved to one task per file name.
    """
    latest = deliveries.groupBy(file_name).agg(
        F.max(F.struct(F.col(received_at), F.col(delivery_id))).alias("latest")
    )
    keys = latest.select(F.col(f"latest.{delivery_id}").alias(delivery_id))
    return deliveries.join(keys, delivery_id, "left_semi")


def flatten_records(checked: DataFrame, file_name: str = "file_name", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each valid body, with :data:`PARSED_COLUMNS`; columns to ``keep`` follow the file name.

    Invalid bodies have null ``records`` and valid ones hold no null
    element, so the outer explode followed by a null filter keeps exactly
    the elements; the filter sits on the generated column and is never
    pushed below the parse.
    """
    rows = checked.select(
        F.col(file_name).alias("file_name"), *keep, F.explode_outer("records").alias("r")
    ).where(F.col("r").isNotNull())
    return flatten_elements(rows, ("file_name", *keep))


def flatten_elements(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns to ``keep`` and the fields of each parsed record ``r``."""
    return rows.select(
        *keep,
        *[F.col(f"r.{name}").alias(name) for name in TEXT_FIELDS],
        F.col("r.geolocation.type").alias("geo_type"),
        F.col("r.geolocation.coordinates").alias("coordinates"),
    )


def parse_feed(deliveries: DataFrame) -> DataFrame:
    """Records of the latest delivery of each file name, when that delivery is valid."""
    return flatten_records(checked_bodies(latest_deliveries(deliveries)))


def malformed_deliveries(
    deliveries: DataFrame, columns: tuple[str, ...] = ("feed_id", "file_name", "received_at")
) -> DataFrame:
    """Every delivery whose body is not one complete JSON array of objects."""
    return checked_bodies(deliveries).where(~F.col("valid")).select(*columns)


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Records of every valid JSON array file under ``path``.

    Same columns and value rules as :func:`parse_feed`; ``file_name`` is the
    file's path relative to ``path``. Invalid files give no rows; list them
    with :func:`quarantined_files`.
    """
    return flatten_records(checked_bodies(read_whole_files(spark, path)))


def quarantined_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` of every file under ``path`` that is not a JSON array of objects."""
    return checked_bodies(read_whole_files(spark, path)).where(~F.col("valid")).select("file_name")


def read_json_records(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, mode: str = "FAILFAST"
) -> DataFrame:
    """Spark's multi-line JSON reader: one row per element of each top-level array.

    Fails on a malformed file by default; pass ``mode="PERMISSIVE"`` to get
    Spark's corrupt-record handling instead. Use :func:`read_record_files`
    for deliveries that must be validated and quarantined.
    """
    reader = spark.read.option("multiLine", "true").option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


# Variant type names and the JSON inference types they stand for. A variant
# mixing types (VARIANT) becomes a string, as in Spark's JSON inference, and so
# does a path whose values are all null (VOID).
_VARIANT_TYPES = {
    "OBJECT<": "STRUCT<",
    "VOID": "STRING",
    "VARIANT": "STRING",
    "TINYINT": "BIGINT",
    "SMALLINT": "BIGINT",
    "INT": "BIGINT",
    "FLOAT": "DOUBLE",
}
_TYPE_TOKEN = re.compile(r"(`(?:[^`]|``)*`)|(^|: |ARRAY<)(OBJECT<|VOID|VARIANT|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\s*\d+\))")


def _as_json_inference_ddl(variant_schema: str) -> str:
    """Translate a merged variant schema into the DDL of the inferred JSON schema."""

    def replace(match: re.Match) -> str:
        if match.group(1):  # a quoted name, whatever it looks like
            return match.group(1)
        token = match.group(3)
        if token.startswith("DECIMAL"):
            return match.group(2) + "DOUBLE"
        return match.group(2) + _VARIANT_TYPES.get(token, token)

    return _TYPE_TOKEN.sub(replace, variant_schema)


def _leaf_types(data_type: T.DataType, prefix: str = ""):
    for field in data_type.fields:
        path = f"{prefix}.{field.name}" if prefix else field.name
        if isinstance(field.dataType, T.StructType):
            yield from _leaf_types(field.dataType, path)
        else:
            yield path, field.dataType.simpleString()


def _merged_type(one: str, other: str) -> str:
    """The type that JSON inference gives to values of both types."""
    if one == other:
        return one
    if {one, other} == {"bigint", "double"}:
        return "double"
    if one.startswith("array<") and other.startswith("array<"):
        return f"array<{_merged_type(one[6:-1], other[6:-1])}>"
    return "string"


def infer_body_schema(valid_bodies: DataFrame, body: str = "body") -> DataFrame:
    """Leaf fields of every element of every body with their inferred types: ``path, data_type``.

    Every element is scanned (no sampling). Each element's schema is taken
    as a variant and merged by one aggregation, combined map-side; only the
    merged schema, one short string, reaches the driver. Types follow JSON
    inference: ``string`` if any value is a string (or types conflict),
    ``bigint`` if all numbers are integers, ``double`` if any has a fraction
    or exponent, ``boolean``, and ``array<T>``; all-null paths are
    ``string``. Nested objects give dotted paths; arrays are leaves.
    """
    spark = valid_bodies.sparkSession
    elements = valid_bodies.select(F.explode(F.from_json(F.col(body), "array<string>")).alias("e"))
    refused = F.col("e").isNotNull() & F.expr("try_parse_json(e)").isNull()
    merged = elements.agg(
        F.expr("schema_of_variant_agg(try_parse_json(e))").alias("s"), F.count_if(refused).alias("refused")
    ).first()
    rows = []
    if merged is not None and merged["s"] and merged["s"].startswith("OBJECT<"):
        struct = T.DataType.fromDDL(_as_json_inference_ddl(merged["s"]))
        rows = list(_leaf_types(struct))
    if merged is not None and merged["refused"]:
        # Objects that repeat a key are no variants; the JSON reader infers them, repeats included.
        texts = elements.where(refused).select("e").rdd.map(lambda row: row[0])
        types: dict[str, str] = {}
        for path, kind in [*rows, *_leaf_types(spark.read.json(texts).schema)]:
            types[path] = _merged_type(types.get(path, kind), kind)
        rows = list(types.items())
    return spark.createDataFrame(rows, "path string, data_type string")


def infer_feed_schema(deliveries: DataFrame) -> DataFrame:
    """:func:`infer_body_schema` over the latest delivery of each file name, when that delivery is valid."""
    checked = checked_bodies(latest_deliveries(deliveries))
    return infer_body_schema(checked.where(F.col("valid")))


def infer_file_schema(spark: SparkSession, path: str) -> DataFrame:
    """:func:`infer_body_schema` over every valid JSON array file under ``path``."""
    checked = checked_bodies(read_whole_files(spark, path))
    return infer_body_schema(checked.where(F.col("valid")))
