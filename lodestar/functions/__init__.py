"""Native Spark column expressions shared by the operators."""

from lodestar.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from lodestar.functions.text import (
    ASCII_WHITESPACE_RUN,
    DELETED_PUNCTUATION,
    cleaned_text,
    letter_signature,
    neighbour_pairs,
    unicode_lower,
    words_of,
)

__all__ = [
    "ASCII_WHITESPACE_RUN",
    "DELETED_PUNCTUATION",
    "EARTH_RADIUS_KM",
    "cleaned_text",
    "haversine_km",
    "letter_signature",
    "neighbour_pairs",
    "unicode_lower",
    "unit_vector",
    "words_of",
]
