"""Labelled rows for fitting document classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on.
SAMPLE_ROWS = 16000


def held_out(key: str) -> Column:
    """Whether a document is kept for measuring: a fixed quarter by the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, text, label)`` of at most ``SAMPLE_ROWS`` labelled documents, none of them held out.

    The sample is fixed by a hash of the keys. It is small by that bound, so
    its keys are sent to all executors and the documents are read once,
    without a shuffle. Null labels and keys are left out.
    """
    rows = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(key))
    chosen = rows.select(key, F.col(label).cast("int").alias("label")).orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS)
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)


def for_fitting(rows: int) -> np.ndarray:
    """Marks four fifths of the rows for fitting; the others calibrate."""
    return np.random.default_rng(7).random(rows) < 0.8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
