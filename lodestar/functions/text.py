"""Column expressions that turn raw text lines into cleaned, lowercase words.

Every function here returns a native Spark ``Column``; nothing runs in Python
per row, so the expressions stay inside whole-stage code generation.

Cleaning rules, in order:

1. delete the characters ``, . ? ! ;`` (they vanish, they do not become
   spaces: ``one,two`` gives ``onetwo`` and ``3.14`` gives ``314``);
2. lowercase with Unicode's default case mapping;
3. split on runs of ASCII white space (space, tab, LF, VT, FF, CR);
4. drop empty strings.

No-break space is not ASCII white space, so it stays inside a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from a line before it is split into words.
DELETED_PUNCTUATION = ",.?!;"

# Java regular expression for one run of ASCII white space:
# space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# Unicode's Final_Sigma condition: a capital sigma preceded by a cased letter
# (optionally followed by case-ignorable characters) and not followed by one.
# Spark's lower() (with its default ICU case mappings) applies a final-sigma
# rule of its own that treats characters both cased and case-ignorable, such
# as U+02B0 MODIFIER LETTER SMALL H, as ignorable. So every capital sigma is
# mapped before lowercasing: ς where this condition holds, σ everywhere else.
#
# Cased: the Lowercase, Uppercase and Titlecase letters.
_CASED = "[\\p{IsLowercase}\\p{IsUppercase}\\p{IsTitlecase}]"
# Case_Ignorable: general categories Mn, Me, Cf, Lm and Sk, and the word-break
# classes MidLetter (: · · ՟ ״ ‧ ︓ ﹕ ：), MidNumLet (. ‘ ’ ․ ﹒ ＇ ．) and
# Single_Quote (').
_CASE_IGNORABLE = (
    "[\\p{Mn}\\p{Me}\\p{Cf}\\p{Lm}\\p{Sk}"
    "\\u003A\\u00B7\\u0387\\u055F\\u05F4\\u2027\\uFE13\\uFE55\\uFF1A"
    "\\u002E\\u2018\\u2019\\u2024\\uFE52\\uFF07\\uFF0E"
    "\\u0027]"
)
FINAL_SIGMA = f"({_CASED}{_CASE_IGNORABLE}*)Σ(?!{_CASE_IGNORABLE}*{_CASED})"


def unicode_lower(text: Column) -> Column:
    """Lowercase ``text`` with Unicode's default (full) case mapping.

    Spark's ``lower`` already applies the full mappings such as ``İ`` to
    ``i̇``; the only context-dependent rule, the word-final sigma, is applied
    here by mapping each capital sigma itself, and only on values that
    contain one.
    """
    return F.lower(F.when(text.contains("Σ"), _sigmas_mapped(text)).otherwise(text))


def _sigmas_mapped(text: Column) -> Column:
    """``text`` with each capital sigma replaced by ς when final and σ otherwise."""
    return F.translate(F.regexp_replace(text, FINAL_SIGMA, "$1ς"), "Σ", "σ")


def cleaned_text(line: Column, strip: str = DELETED_PUNCTUATION) -> Column:
    """The line with the characters of ``strip`` removed, lowercased.

    Deleting punctuation never adds or removes a capital sigma, so the
    final-sigma branch is chosen on the raw line.
    """
    stripped = F.translate(line, strip, "")
    return F.lower(F.when(line.contains("Σ"), _sigmas_mapped(stripped)).otherwise(stripped))


def words_of(line: Column, strip: str = DELETED_PUNCTUATION) -> Column:
    """``array<string>`` of the cleaned words of one line, in line order."""
    return F.array_remove(F.split(cleaned_text(line, strip), ASCII_WHITESPACE_RUN), "")


def letter_signature(word: Column) -> Column:
    """The word's code points sorted ascending and joined again.

    Digits, apostrophes, hyphens and other symbols are part of the
    signature. ``split(word, "")`` yields one element per code point and
    binary string order equals code point order for single code points.
    """
    return F.array_join(F.array_sort(F.split(word, "")), "")


def neighbour_pairs(words: Column) -> Column:
    """``array<struct<first, second>>`` of each word with the word after it.

    Lines with fewer than two words give an empty array.
    """
    n = F.size(words)
    pairs = F.arrays_zip(
        F.slice(words, 1, n - 1).alias("first"),
        F.slice(words, 2, n - 1).alias("second"),
    )
    return F.when(n >= 2, pairs).otherwise(F.array().cast(pairs_type()))


def pairs_type() -> str:
    """DDL of the array returned by :func:`neighbour_pairs`."""
    return "array<struct<first:string,second:string>>"
