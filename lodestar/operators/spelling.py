"""Rare words that are probably typing errors of frequent ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.storage import materialize

# Shorter words are not reported: too many short words are one letter apart.
LEAST_LENGTH = 4


def _variants(word: Column) -> Column:
    """Hashes of the word and of all that is left when one of its code points is deleted."""
    without = lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.xxhash64(without(i)))
    return F.array_distinct(F.concat(F.array(F.xxhash64(word)), shorter))


def _one_error_apart(word: Column, other: Column) -> Column:
    """Whether inserting, deleting or replacing a code point, or swapping two neighbours, turns one word into the other."""
    part = lambda start, length: F.substring(word, start, length)
    swapped = lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), part(i + 2, F.length(word)))
    apart = F.levenshtein(word, other)
    same_length = F.length(word) == F.length(other)
    neighbours = F.exists(F.sequence(F.lit(1), F.length(word) - 1), lambda i: swapped(i) == other)
    return F.when(apart == 1, True).when((apart == 2) & same_length & (F.length(word) > 1), neighbours).otherwise(False)


def likely_misspellings(counts: DataFrame, ratio: int = 100) -> DataFrame:
    """Words one typing error away from a word at least ``ratio`` times as frequent.

    ``counts`` holds distinct words with their ``count``. Words of at least four
    code points without digits are reported, once each: ``word, count,
    suggestion, suggestion_count``. The suggestion is the most frequent such
    word, the first in code point order among equals.

    Two words one error apart have a deletion variant in common, so an
    equi-join on variants finds them without comparing all words. Only
    words frequent enough to be suggestions are on its other side, and words
    much longer than all of these get no variants.
    """
    counts = materialize(counts.select("word", "count"))
    frequent = counts.where(F.col("count") >= ratio).select(F.col("word").alias("suggestion"), F.col("count").alias("suggestion_count"))
    lengths = frequent.select(F.explode(F.array(*[F.length("suggestion") + d for d in (-1, 0, 1)])).alias("length")).distinct()
    doubtful = counts.where((F.length("word") >= LEAST_LENGTH) & ~F.col("word").rlike("[0-9]"))
    doubtful = doubtful.join(lengths, F.length("word") == F.col("length"), "left_semi")
    left = doubtful.select("word", "count", F.explode(_variants(F.col("word"))).alias("variant"))
    right = frequent.select("suggestion", "suggestion_count", F.explode(_variants(F.col("suggestion"))).alias("variant"))
    met = left.join(right, "variant").where(F.col("suggestion_count") >= F.col("count") * ratio)
    met = met.where(_one_error_apart(F.col("word"), F.col("suggestion")))
    best = F.min(F.struct((-F.col("suggestion_count")).alias("order"), "suggestion")).alias("best")
    found = met.groupBy("word", "count").agg(best)
    return found.select("word", "count", F.col("best.suggestion").alias("suggestion"), (-F.col("best.order")).alias("suggestion_count"))
