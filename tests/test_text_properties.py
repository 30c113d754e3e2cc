"""Tokenizing agrees with Unicode's default lowercasing and the ASCII white-space split."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from lodestar.operators import text

# Letters, Greek sigmas in every position, case-ignorable marks, every kind of white space.
ALPHABET = "aAbBzZΣσςΑαΟοΩω'’‘․״:·́­ʰ \t\x0b\n\r\x0c\xa0,.?!;İéÉ😀-0"

# Unicode character properties of the alphabet, from the Unicode Character
# Database. Cased: the letters of categories Ll, Lu and Lt plus U+02B0 MODIFIER
# LETTER SMALL H (Other_Lowercase). Case_Ignorable: U+0027 ' U+2019 ’ U+2018 ‘
# U+2024 ․ (word-break MidNumLet or Single_Quote), U+05F4 ״ U+003A : U+00B7 ·
# (MidLetter), U+0301 (Mn), U+00AD (Cf) and U+02B0 (Lm). U+02B0 is both.
CASED = set("aAbBzZΣσςΑαΟοΩωİéÉʰ")
CASE_IGNORABLE = set("'’‘․״:·́­ʰ")


def _final_sigma(s: str, i: int) -> bool:
    """Unicode's Final_Sigma condition for the capital sigma at ``s[i]``.

    Before it: a cased letter followed by zero or more case-ignorable
    characters. After it: not zero or more case-ignorable characters
    followed by a cased letter. A character that is both may play either part.
    """
    before = False
    for c in reversed(s[:i]):
        if c in CASED:
            before = True
            break
        if c not in CASE_IGNORABLE:
            break
    after = False
    for c in s[i + 1 :]:
        if c in CASED:
            after = True
            break
        if c not in CASE_IGNORABLE:
            break
    return before and not after


def unicode_lower(s: str) -> str:
    """Unicode's default full lowercasing: per-character mappings plus Final_Sigma."""
    return "".join(("ς" if _final_sigma(s, i) else "σ") if c == "Σ" else c.lower() for i, c in enumerate(s))


def expected_words(line: str) -> list[str]:
    cleaned = unicode_lower(line.translate({ord(c): None for c in ",.?!;"}))
    return [w for w in re.split(r"[ \t\n\x0b\f\r]+", cleaned) if w]


def python_words(line: str) -> list[str]:
    cleaned = line.translate({ord(c): None for c in ",.?!;"}).lower()
    return [w for w in re.split(r"[ \t\n\x0b\f\r]+", cleaned) if w]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40))
@example(lines=["ʰΣ", "aΣʰ", "aʰΣ", "ΣʰΣ", "a'Σ", "a-Σ", "İΣ b"])
def test_tokenize_matches_unicode_lowercasing(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = [r.word for r in text.tokenize(df.orderBy("i")).collect()]
    assert got == [w for line in lines for w in expected_words(line)]
    # Python's str.lower skips case-ignorable characters without asking whether
    # they are also cased; on lines without such a character it must agree.
    for line in lines:
        if not set(line) & CASED & CASE_IGNORABLE:
            assert python_words(line) == expected_words(line)


def test_cased_and_case_ignorable_modifier_letter(spark):
    # U+02B0 is a cased letter, so a sigma right after it is final and one
    # right before it is not.
    df = spark.createDataFrame([("ʰΣ",), ("aΣʰ",)], "line string")
    assert [r.word for r in text.tokenize(df).collect()] == ["ʰς", "aσʰ"]


def test_words_do_not_depend_on_the_case_mapping_library(spark):
    # Every capital sigma is mapped before lowercasing, so Spark's ICU and JVM
    # case mappings give the same words.
    lines = ["ʰΣ", "aΣʰ", "ΟΔΟΣ ΣΟΦΙΑ", "a'Σ b", "İstanbul ΣΣ", "Σ"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string").orderBy("i")
    key = "spark.sql.icu.caseMappings.enabled"
    previous = spark.conf.get(key)
    try:
        results = []
        for enabled in ("true", "false"):
            spark.conf.set(key, enabled)
            results.append([r.word for r in text.tokenize(df).collect()])
    finally:
        spark.conf.set(key, previous)
    assert results[0] == results[1] == [w for line in lines for w in expected_words(line)]
