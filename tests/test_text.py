"""Corpus operators on hand-made lines and against a plain-Python tokenizer."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from lodestar.operators import text

# Made-up corpus lines.
LINES = [
    "Listen, silent! Enlist.",
    "  The cat; the act?",
    "",
    "e.g. 3.14 don't well-known a:b",
    "one,two , three",
    "?!",
    "Été",
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(line,) for line in LINES], "line string")


def python_words(line: str) -> list[str]:
    """Plain-Python tokenizer: delete , . ? ! ;  lowercase, split on ASCII white space."""
    cleaned = line.translate({ord(c): None for c in ",.?!;"}).lower()
    return [w for w in re.split(r"[ \t\n\x0b\f\r]+", cleaned) if w]


def test_tokenize_fixture(lines):
    words = [r.word for r in text.tokenize(lines).collect()]
    assert words == (
        "listen silent enlist the cat the act eg 314 don't well-known a:b onetwo three été".split()
    )


def test_top_words_breaks_ties_by_word(lines):
    rows = [tuple(r) for r in text.top_words(text.tokenize(lines), k=3).collect()]
    assert rows == [(1, "the", 2), (2, "314", 1), (3, "a:b", 1)]


def test_longest_words_deduplicates_first(spark):
    words = spark.createDataFrame([("abcdef",), ("abcdef",), ("zz",), ("yy",), ("a",)], "word string")
    rows = [tuple(r) for r in text.longest_words(words, k=3).collect()]
    assert rows == [(1, "abcdef", 6), (2, "yy", 2), (3, "zz", 2)]


def test_longest_words_fixture(lines):
    rows = [tuple(r) for r in text.longest_words(text.tokenize(lines), k=3).collect()]
    assert rows == [(1, "well-known", 10), (2, "enlist", 6), (3, "listen", 6)]


def test_average_word_length(lines):
    value = text.average_word_length(text.tokenize(lines)).first()["avg_length"]
    assert value == pytest.approx(67 / 15)


def test_average_word_length_without_words_is_null(spark):
    empty = spark.createDataFrame([("",), ("?!",)], "line string")
    assert text.average_word_length(text.tokenize(empty)).collect()[0]["avg_length"] is None


def test_word_lengths(lines):
    words = text.tokenize(lines)
    expected = Counter(len(w) for line in LINES for w in python_words(line))
    distinct = Counter(len(w) for w in {w for line in LINES for w in python_words(line)})
    rows = [tuple(r) for r in text.word_lengths(words).collect()]
    assert rows == [(n, expected[n], distinct[n]) for n in sorted(expected)]


def test_anagram_groups_count_occurrences(lines):
    rows = {r.signature: r for r in text.anagram_groups(text.tokenize(lines)).collect()}
    assert set(rows) == {"act", "eht", "eilnst"}
    assert [(m.word, m.n) for m in rows["eilnst"].members] == [("enlist", 1), ("listen", 1), ("silent", 1)]
    assert (rows["eht"].n_occurrences, rows["eht"].n_distinct) == (2, 1)
    true_groups = text.anagram_groups(text.tokenize(lines), min_distinct=2).collect()
    assert {r.signature for r in true_groups} == {"act", "eilnst"}


def test_anagram_signature_sorts_code_points(spark):
    words = spark.createDataFrame([("b😀a",), ("😀ab",)], "word string")
    (row,) = text.anagram_groups(words).collect()
    assert row.signature == "ab😀"
    assert row.n_distinct == 2


def test_bigrams_stay_within_lines(lines):
    rows = dict(text.bigram_counts(lines).collect())
    assert len(rows) == 10 and set(rows.values()) == {1}
    assert "cat the" in rows and "onetwo three" in rows and "enlist the" not in rows


def test_frequent_bigrams_threshold_is_strict(spark):
    df = spark.createDataFrame([("a b",)] * 10 + [("c d",)] * 11, "line string")
    assert [tuple(r) for r in text.frequent_bigrams(df).collect()] == [("c d", 11)]


def test_whitespace_rules(spark):
    # made-up text with a vertical tab, a no-break space and an emoji
    df = spark.createDataFrame([("x\x0by a b 😀z\tq",)], "line string")
    assert [r.word for r in text.tokenize(df).collect()] == ["x", "y", "a b", "😀z", "q"]
    lengths = [r.length for r in text.longest_words(text.tokenize(df)).collect()]
    assert lengths[0] == 3


def test_unicode_lowercase_matches_python(spark):
    samples = ["ΟΔΟΣ ΣΑΣ Σ", "İSTANBUL", "ΑΣ' ΑΣΑ", "ÉTÉ Straße"]
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [r.word for r in text.tokenize(df).collect()]
    assert got == [w for s in samples for w in python_words(s)]


def test_corpus_summary(lines):
    row = text.corpus_summary(lines).first().asDict()
    assert row == {
        "n_lines": 7,
        "n_lines_without_words": 2,
        "n_words": 15,
        "n_distinct_words": 14,
        "n_code_points": 67,
        "avg_word_length": pytest.approx(67 / 15),
    }


def test_whole_corpus_matches_python(spark, data_root):
    """Word and bigram counts of the odd corpus equal a plain-Python count."""
    lines_df = spark.read.parquet(f"{data_root}/odd/corpus_lines.parquet").select("line")
    all_lines = [r.line for r in lines_df.collect()]
    words = Counter(w for line in all_lines for w in python_words(line))
    bigrams = Counter()
    for line in all_lines:
        t = python_words(line)
        bigrams.update(f"{a} {b}" for a, b in zip(t, t[1:]))
    assert dict(text.word_frequencies(text.tokenize(lines_df)).collect()) == dict(words)
    counted = dict(text.bigram_counts(lines_df).collect())
    assert counted == dict(bigrams)
    assert sum(counted.values()) == sum(max(len(python_words(x)) - 1, 0) for x in all_lines)
    frequent = dict(text.frequent_bigrams(lines_df).collect())
    assert frequent == {k: v for k, v in counted.items() if v > 10}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    lines_df = spark.read.parquet(f"{data_root}/sf0.001/corpus_lines.parquet").select("line")
    one = text.word_frequencies(text.tokenize(lines_df.coalesce(1)))
    many = text.word_frequencies(text.tokenize(lines_df.repartition(13)))
    assert sorted(one.collect()) == sorted(many.collect())


def test_single_pass_counts_equal_separate_counts(spark, data_root):
    lines_df = spark.read.parquet(f"{data_root}/odd/corpus_lines.parquet").select("line")
    both = text.word_and_bigram_counts(lines_df)
    words = {r.word: r["count"] for r in both.where("next is null").collect()}
    pairs = {f"{r.word} {r.next}": r["count"] for r in both.where("next is not null").collect()}
    assert words == dict(text.word_frequencies(text.tokenize(lines_df)).collect())
    assert pairs == dict(text.bigram_counts(lines_df).collect())


def test_tokenize_with_other_deleted_characters(spark):
    df = spark.createDataFrame([("a-b c,d",)], "line string")
    assert [r.word for r in text.tokenize(df, strip="-").collect()] == ["ab", "c,d"]


def test_file_keywords_rank_rare_words_first(spark):
    lines = spark.createDataFrame([("a", "the cat. the CAT"), ("a", "dog"), ("b", "the dog"), ("c", " ")], "source string, line string")
    rows = text.file_keywords(lines, k=2).orderBy("source", "rank").collect()
    assert [tuple(r) for r in rows] == [
        ("a", 1, "cat", 2, 1, 1.386294), ("a", 2, "dog", 1, 2, 0.0),
        ("b", 1, "dog", 1, 2, 0.0), ("b", 2, "the", 1, 2, 0.0),
    ]
