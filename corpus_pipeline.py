"""The training-corpus pipeline: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import decontamination, lines, pieces, quality, simhash
from lodestar.llm.queries import tokenizer_file
from lodestar.plans.tables import table
from lodestar.storage import materialize


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = quality.fit(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality.score(model, "text") >= quality.ACCEPT)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document has, exactly or nearly."""
    return lines.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.without_items(docs, table(spark, sf_dir, "benchmark"))


def with_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add every document's piece ids and the text that they decode to."""
    return pieces.encode_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("piece encoding", with_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send the ``documents`` table through all stages, storing each stage's result."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
