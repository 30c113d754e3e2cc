"""Corpus analyses over a DataFrame of text lines.

Each operator takes a DataFrame with one string column of lines (``line`` by
default) or of words (``word``) and returns a new DataFrame. All work is
expressed with built-in Spark functions so Catalyst plans it: word counts use
a partial (map-side) aggregation, so a very frequent word is combined inside
each task before the shuffle; top-k results use ``orderBy().limit()``, which
Spark executes as a per-partition top-k merge instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import DELETED_PUNCTUATION, letter_signature, neighbour_pairs, words_of
from lodestar.storage import materialize


def tokenize(lines: DataFrame, column: str = "line", strip: str = DELETED_PUNCTUATION) -> DataFrame:
    """One row per word occurrence: ``word``.

    Repeated lines count each time; see :mod:`lodestar.functions.text` for
    the cleaning rules. ``strip`` lists the characters deleted before
    splitting.
    """
    return lines.select(F.explode(words_of(F.col(column), strip)).alias("word"))


def word_frequencies(words: DataFrame, column: str = "word") -> DataFrame:
    """One row per distinct word with its number of occurrences: ``word, count``."""
    return words.groupBy(F.col(column).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def _ranked(top: DataFrame, *order) -> DataFrame:
    """Number the rows of an already limited result 1, 2, ... in ``order``."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return top.select(rank.alias("rank"), "*").orderBy("rank")


def top_words(words: DataFrame, k: int = 10, column: str = "word") -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, count``.

    Ties are broken by word ascending in code point order, so the result is
    unique.
    """
    return top_words_from_counts(word_frequencies(words, column), k)


def top_words_from_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_words` over an existing ``word, count`` table."""
    order = (F.col("count").desc(), F.col("word").asc())
    return _ranked(counts.select("word", "count").orderBy(*order).limit(k), *order)


def longest_words(words: DataFrame, k: int = 10, column: str = "word") -> DataFrame:
    """The ``k`` longest distinct words: ``rank, word, length``.

    Repeats are removed before ranking. Length counts Unicode code points.
    Ties are broken by word ascending.
    """
    return longest_words_from_vocabulary(words.select(F.col(column).alias("word")).distinct(), k)


def longest_words_from_vocabulary(vocabulary: DataFrame, k: int = 10) -> DataFrame:
    """:func:`longest_words` over a table that already holds each word once."""
    sized = vocabulary.select("word", F.length("word").cast("bigint").alias("length"))
    order = (F.col("length").desc(), F.col("word").asc())
    return _ranked(sized.orderBy(*order).limit(k), *order)


def average_word_length(words: DataFrame, column: str = "word") -> DataFrame:
    """Mean code points per word occurrence: one row ``avg_length``, null without words."""
    n = F.count(F.col(column))
    total = F.sum(F.length(F.col(column)))
    return words.agg(F.when(n > 0, total / n).cast("double").alias("avg_length"))


def average_word_length_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`average_word_length` over a ``word, count`` table (exact integer sums)."""
    n = F.sum("count")
    total = F.sum(F.length("word") * F.col("count"))
    return counts.agg(F.when(n > 0, total / n).cast("double").alias("avg_length"))


def word_lengths(words: DataFrame, column: str = "word") -> DataFrame:
    """Distribution of word lengths: ``length, n_occurrences, n_distinct``, shortest first.

    Length counts Unicode code points. Words are counted first (combined
    map-side, so a very frequent word is one row per task), then the counts
    are grouped by length, which leaves one small row per length.
    """
    return word_lengths_from_counts(word_frequencies(words, column))


def word_lengths_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`word_lengths` over a ``word, count`` table."""
    by_length = counts.groupBy(F.length("word").cast("bigint").alias("length")).agg(
        F.sum("count").cast("bigint").alias("n_occurrences"), F.count(F.lit(1)).alias("n_distinct")
    )
    return by_length.orderBy("length")


def anagram_groups(
    words: DataFrame, min_occurrences: int = 2, min_distinct: int = 1, column: str = "word"
) -> DataFrame:
    """Word occurrences grouped by their sorted letters.

    Columns ``signature, n_occurrences, n_distinct, members``, where
    ``members`` is ``array<struct<word, n>>`` sorted by word. Occurrences are
    counted with repeats, so a word occurring twice forms a group on its own
    with the default ``min_occurrences=2``; ``min_distinct=2`` keeps only
    sets of different words (true anagrams).
    """
    return anagram_groups_from_counts(word_frequencies(words, column), min_occurrences, min_distinct)


def anagram_groups_from_counts(
    counts: DataFrame, min_occurrences: int = 2, min_distinct: int = 1
) -> DataFrame:
    """:func:`anagram_groups` over a ``word, count`` table.

    Grouping distinct words rather than occurrences keeps every group's
    buffer as small as its output row, however often a word repeats.
    """
    grouped = (
        counts.select(
            letter_signature(F.col("word")).alias("signature"),
            F.struct(F.col("word"), F.col("count").cast("bigint").alias("n")).alias("member"),
        )
        .groupBy("signature")
        .agg(
            F.sum("member.n").cast("bigint").alias("n_occurrences"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
            F.array_sort(F.collect_list("member")).alias("members"),
        )
    )
    return grouped.where(
        (F.col("n_occurrences") >= min_occurrences) & (F.col("n_distinct") >= min_distinct)
    )


def bigram_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Occurrences of every pair of neighbouring words within a line: ``bigram, count``.

    Pairs overlap and keep their order, cross sentence ends but never line
    ends. Each line's words are computed once in their own projection, and
    the pair is grouped as two columns and joined with one space only once
    per distinct pair; words hold no spaces, so the join is one-to-one.
    """
    words = lines.select(words_of(F.col(column)).alias("words"))
    pairs = words.select(F.explode(neighbour_pairs(F.col("words"))).alias("p"))
    counted = pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(F.concat_ws(" ", "first", "second").alias("bigram"), "count")


def frequent_bigrams(lines: DataFrame, more_than: int = 10, column: str = "line") -> DataFrame:
    """Bigrams occurring strictly more than ``more_than`` times: ``bigram, count``."""
    return bigram_counts(lines, column).where(F.col("count") > more_than)


def word_and_bigram_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Word counts and bigram counts from a single pass over the lines.

    Columns ``word, next, count``: a row with null ``next`` counts the word,
    a row with a ``next`` counts the bigram ``word next``. Each line is
    tokenized once, each word is paired with the word after it (or null at
    the line's end), and one grouping-sets aggregation counts words and
    pairs with a single shuffle, combined map-side.
    """
    words = lines.select(words_of(F.col(column)).alias("w"))
    following = F.concat(F.slice("w", 2, F.size("w")), F.array(F.lit(None).cast("string")))
    positions = (
        words.select(F.explode(F.arrays_zip(F.col("w").alias("word"), following.alias("next"))).alias("p"))
        .select("p.word", "p.next")
        .where(F.col("word").isNotNull())
    )
    counted = positions.groupingSets([["word"], ["word", "next"]], "word", "next").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("level")
    )
    return counted.where((F.col("level") == 1) | F.col("next").isNotNull()).select("word", "next", "count")


def corpus_summary(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row of corpus totals.

    ``n_lines, n_lines_without_words, n_words, n_distinct_words,
    n_code_points, avg_word_length``. A line without words contributes one
    null word through ``explode_outer``, so line and word totals come from a
    single aggregation; the distinct count groups by word with partial
    aggregation, which also absorbs very frequent words.
    """
    exploded = lines.select(F.posexplode_outer(words_of(F.col(column))).alias("pos", "word"))
    n_words = F.count("word")
    n_code_points = F.coalesce(F.sum(F.length("word")), F.lit(0)).cast("bigint")
    return exploded.agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("n_lines"),
        F.count(F.when(F.col("word").isNull(), 1)).alias("n_lines_without_words"),
        n_words.alias("n_words"),
        F.countDistinct("word").alias("n_distinct_words"),
        n_code_points.alias("n_code_points"),
        F.when(n_words > 0, F.sum(F.length("word")) / n_words).cast("double").alias("avg_word_length"),
    )


def file_keywords(lines: DataFrame, k: int = 10, file: str = "source", column: str = "line") -> DataFrame:
    """The ``k`` words that best set each file apart: ``<file>, rank, word, count, n_files, score``.

    A word scores its occurrences in the file times the natural logarithm of
    the number of files over the number of files with that word, rounded to
    6 decimals; ties are broken by word ascending. Only files with at least
    one word count. The corpus is tokenized once; its counts per file and
    word are combined inside each task and stored, and the ranking keeps ``k``
    words per task before its shuffle, so a file that holds much of the
    corpus never meets whole in one task.
    """
    words = lines.select(file, F.explode(words_of(F.col(column))).alias("word"))
    counts = materialize(words.groupBy(file, "word").agg(F.count(F.lit(1)).alias("count")))
    n = counts.select(file).distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    scored = counts.join(spread, "word").withColumn(
        "score", F.round(F.col("count") * F.log(F.lit(float(n)) / F.col("n_files")), 6)
    )
    rank = F.row_number().over(Window.partitionBy(file).orderBy(F.col("score").desc(), F.col("word").asc()))
    return (
        scored.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(file, F.col("rank").cast("bigint").alias("rank"), "word", "count", "n_files", "score")
    )
