"""Dealing documents into shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.storage import store

#: Most bytes of text in a shard.
SHARD_BYTES = 16 << 20
_MOST_BITS = 60


def _prefix(bits: Column | int) -> Column:
    """The first bits of the hash, as a number."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.call_function("shiftrightunsigned", F.col("hash"), (F.lit(64) - bits).cast("int"))


def directory(sizes: DataFrame, limit: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """The shard of every hash prefix: ``(cell, shard, depth, shard_bytes)``, and the cells' number of bits.

    ``sizes`` has one row ``(hash, bytes)`` per document. Only buckets above
    the limit are split on another bit, until every one fits or holds a
    single document. The documents are counted once per cell of a fine
    prefix, and the buckets of all depths are sums of cells, so the directory
    grows with the number of shards and not with the documents.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = max(math.ceil(math.log2(max(total / limit, 1))), 0) + 3
    while True:
        cells = store(
            sizes.groupBy(_prefix(bits).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("docs"))
        )
        if bits >= _MOST_BITS or cells.rows.where((F.col("bytes") > limit) & (F.col("docs") > 1)).isEmpty():
            break
        cells.drop()
        bits = min(bits + 4, _MOST_BITS)
    shard = F.call_function("shiftright", F.col("cell"), F.lit(bits) - F.col("depth"))
    depths = cells.rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn("prefix", shard)
    buckets = depths.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("docs"))
    fits = buckets.where((F.col("shard_bytes") <= limit) | (F.col("docs") == 1) | (F.col("depth") == bits))
    # A letter in front keeps the bits a text wherever shard names become folder names.
    name = F.concat(F.lit("b"), F.when(F.col("depth") > 0, F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))).otherwise(""))
    entry = F.struct("depth", name.alias("shard"), "shard_bytes")
    chosen = depths.select("cell", "depth", "prefix").join(fits, ["depth", "prefix"]).groupBy("cell").agg(F.min(entry).alias("e"))
    return chosen.select("cell", "e.shard", "e.depth", "e.shard_bytes"), bits


def _spread_copies(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with a ``_hash`` of key and text, in which rows that repeat both differ by their number.

    Copies are counted per part of the input and numbered within each part,
    so no task ever holds all copies of a row. Which copy gets which number
    changes nothing, as they are equal in key and text.
    """
    hashed = docs.select("*", F.xxhash64(key, text).alias("_hash"), F.spark_partition_id().alias("_part"))
    rows = store(hashed.withColumn("_row", F.monotonically_increasing_id())).rows
    counts = rows.groupBy("_hash", "_part").agg(F.count(F.lit(1)).alias("n"))
    same, earlier = Window.partitionBy("_hash"), Window.partitionBy("_hash").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_hash", "_part", F.sum("n").over(same).alias("copies"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("_hash", "_part").orderBy("_row"))
    numbers = rows.select("_hash", "_part", "_row").join(counts.where("copies > 1").drop("copies"), ["_hash", "_part"])
    numbers = store(numbers.select("_row", (F.col("before") + within).alias("_copy")).where("_copy > 1")).rows
    spread = F.when(F.col("_copy").isNotNull(), F.xxhash64("_hash", "_copy")).otherwise(F.col("_hash"))
    return rows.join(numbers, "_row", "left").withColumn("_hash", spread).drop("_row", "_part", "_copy")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add to every document its ``shard``, the hash bits it is filed under after a ``b``, and ``shard_bytes``.

    A shard holds at most ``limit`` bytes of text, unless a single document
    is larger. A document's shard follows from the keys and texts of the
    table alone, not from the order or the partitions of its rows. Rows that
    repeat a key and text spread over the shards like any others. Null keys
    and null texts are filed too, the latter with no bytes; an empty table
    has no shards. Columns named like the new ones are replaced.
    """
    plain = docs.drop("shard", "shard_bytes")
    filed = _spread_copies(plain, key, text)
    sizes = filed.select(F.col("_hash").alias("hash"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"))
    entries, bits = directory(sizes, limit)
    cell = F.call_function("shiftrightunsigned", F.col("_hash"), F.lit(64 - bits))
    return filed.withColumn("_cell", cell).join(entries, F.col("_cell") == F.col("cell")).select(*plain.columns, "shard", "shard_bytes")


def write_shards(assigned: DataFrame, folder: str) -> DataFrame:
    """Write every shard as one Parquet file, in a folder named after its hash bits, and read the files back.

    ``folder`` must be new. Columns and rows are those of ``assigned``.
    """
    writer = assigned.repartition("shard").write.partitionBy("shard").option("compression", "zstd")
    writer.mode("errorifexists").parquet(folder)
    return assigned.sparkSession.read.schema(assigned.schema).parquet(folder).select(assigned.columns)
