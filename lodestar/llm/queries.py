"""Ready-made queries over a folder of Parquet tables, each taking ``(spark, root)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import decontamination, jaccard, lines, pieces, quality, ranked, sharding, simhash, suffixes, topk, toxicity, warc
from lodestar.llm.labelled import held_out
from lodestar.plans.tables import table
from lodestar.storage import materialize, scratch_root


def tokenizer_file() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, by a model fitted on labelled rows that are not held out."""
    docs = table(spark, root, "documents")
    score = quality.score(quality.fit(docs, table(spark, root, "labels")), "text")
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPT).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, by a model fitted on labelled rows that are not held out."""
    docs = table(spark, root, "documents")
    score = toxicity.score(toxicity.fit(docs, table(spark, root, "labels")), "text")
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))


def most_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the greatest inner product for every twentieth embedding."""
    return topk.top_k(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its WARC record gives it back after writing, normalising and reading the archives."""
    folder = f"{scratch_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(warc.with_references(table(spark, root, "pages")), f"{folder}/whole")
    index = materialize(warc.normalise(spark, f"{folder}/whole", f"{folder}/records"))
    return warc.read_records(index).select(
        F.col("key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's piece ids, and the text that decoding them gives."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return pieces.encode_documents(docs, tokenizer_file()).drop("text")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines left that no earlier document has, exactly or nearly."""
    return lines.dedup_lines(table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document as the shard files give it back, with the shard it is filed in."""
    shards = sharding.assign_shards(table(spark, root, "documents"))
    return sharding.write_shards(shards, f"{scratch_root(spark)}/shards-{uuid.uuid4().hex}")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the passage."""
    return decontamination.find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when passages of earlier documents are removed, and a digest of the rest."""
    return suffixes.remove_repeats(table(spark, root, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans.starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked.best_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of shingles and its group of documents with mostly equal shingles."""
    return jaccard.similar_sets(table(spark, root, "documents"))
