"""Word counts that stay current while lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators.text import tokenize, word_frequencies

COUNTS_SCHEMA = "word string, count bigint"


def counted_words(lines: DataFrame, identity: tuple[str, ...] = ("source", "line_no", "line")) -> DataFrame:
    """Streaming ``word, count`` over all lines so far; a line delivered again counts once.

    Lines are the same when equal in the columns of ``identity``. Spark keeps
    one key per distinct line and one count per distinct word as stored
    state, so a repetition is recognised however late it comes.
    """
    # A 256-bit hash stands for the identity, which keeps the stored state small for long lines.
    keyed = lines.select("line", F.unhex(F.sha2(F.to_json(F.struct(*identity)), 256)).alias("delivered"))
    return word_frequencies(tokenize(keyed.dropDuplicates(["delivered"])))


def start_word_counts(lines: DataFrame, folder: str, available_now: bool = False) -> StreamingQuery:
    """Keep the counts of :func:`counted_words` in ``folder``, with the stream's progress and state.

    Each portion appends the new totals of the words that it holds. A stream
    started again with the same ``folder`` continues where the last one
    stopped. Where it repeats a portion, the same totals are stored twice,
    which :func:`current_counts` does not mind. With ``available_now`` it
    counts what has arrived and stops.
    """
    updates = f"{folder.rstrip('/')}/updates"

    def append(changed: DataFrame, _: int) -> None:
        changed.write.mode("append").parquet(updates)

    writer = counted_words(lines).writeStream.outputMode("update").foreachBatch(append)
    writer = writer.option("checkpointLocation", f"{folder.rstrip('/')}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every word with its latest total. Totals only grow, so the latest is the greatest."""
    updates = spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder.rstrip('/')}/updates")
    return updates.groupBy("word").agg(F.max("count").alias("count"))
