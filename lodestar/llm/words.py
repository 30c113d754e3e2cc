"""Splitting batches of texts into tokens and hashing them with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: Byte classes: 0 white space, 1 letters and digits (all of UTF-8 beyond ASCII), 2 other signs.
_CLASS = np.full(256, 2, np.uint8)
_CLASS[list(b" \t\n\v\f\r\0")] = 0
_CLASS[[b for b in range(256) if b > 127 or chr(b).isalnum()]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _MIX
    return hashes ^ (hashes >> np.uint64(32))


class Tokens(NamedTuple):
    """Tokens of a batch of texts, in order."""

    doc: np.ndarray  #: position of the token's text in the batch
    hash: np.ndarray  #: hash of the token with A-Z in lower case
    stem: np.ndarray  #: hash of its first four bytes in lower case, shared by words that begin alike
    upper: np.ndarray  #: whether the token begins with two capitals or is one capital sign


def slices(texts: list[str | None], size: int = 1 << 20) -> Iterator[slice]:
    """Neighbouring texts of about ``size`` characters together, to bound the arrays made from them."""
    start = held = 0
    for at, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield slice(start, at + 1)
            start, held = at + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def tokens(texts: list[str | None]) -> Tokens:
    """The runs of letters and digits, and the runs of other signs, of every text."""
    data = [(t or "").encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    raw = np.frombuffer(b"".join(data), np.uint8)
    kind = _CLASS[raw]
    edge = np.flatnonzero(np.diff(kind, prepend=np.uint8(0)))
    edge = edge[kind[edge] > 0]
    if not len(edge):
        return Tokens(*(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, bool)))
    ends = np.flatnonzero(np.diff(kind, append=np.uint8(0))) + 1
    ends = ends[kind[ends - 1] > 0]
    # A polynomial over the token's bytes: position weights restart at each token.
    place = np.arange(len(raw))
    place[edge[0] :] -= np.repeat(edge, np.diff(edge, append=len(raw)))
    weight = np.cumprod(np.full(64, _PRIME))
    values = (_LOWER[raw].astype(np.uint64) + np.uint64(1)) * weight[place & 63]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
    capital = (raw > 64) & (raw < 91)
    bounds = np.cumsum([len(d) for d in data])
    second = np.minimum(edge + 1, len(raw) - 1)
    whole, stem = sums[ends] - sums[edge], sums[np.minimum(edge + 4, ends)] - sums[edge]
    doc = np.searchsorted(bounds, edge, "right")
    return Tokens(doc, _mixed(whole), _mixed(stem + _PRIME), capital[edge] & (capital[second] | (ends - edge == 1)))


def hash_of(word: str) -> int:
    """The hash that :func:`tokens` gives one word."""
    return int(tokens([word]).hash[0])
