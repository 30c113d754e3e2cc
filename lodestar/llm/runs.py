"""Runs of periodic text, found with a suffix automaton and link-cut access."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.words import slices

#: A run repeats its period at least so often, and has at least so many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Neighbouring words that are hashed together when stretches without a run are ruled out.
_GRAM = 5
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class SuffixPaths:
    """The suffix links of a text as a link-cut tree whose paths know where they last occurred.

    The states of the text's suffix automaton are the nodes, and the path from
    a prefix's state to the root holds everything that ends there. Each such
    path is recoloured with its end when the prefix is visited, so the paths
    of one colour are the preferred paths of a link-cut tree: they are kept in
    splay trees ordered by depth, whose topmost nodes hold the colours.
    """

    def __init__(self, text: list[int]):
        length, link, follow, ends, last = [0], [-1], [{}], [], 0
        for symbol in text:
            state = len(length)
            length.append(length[last] + 1)
            link.append(0)
            follow.append({})
            at = last
            while at >= 0 and symbol not in follow[at]:
                follow[at][symbol] = state
                at = link[at]
            if at >= 0:
                met = follow[at][symbol]
                if length[met] > length[at] + 1:
                    split = len(length)
                    length.append(length[at] + 1)
                    link.append(link[met])
                    follow.append(dict(follow[met]))
                    while at >= 0 and follow[at].get(symbol) == met:
                        follow[at][symbol] = split
                        at = link[at]
                    link[met] = met = split
                link[state] = met
            last = state
            ends.append(state)
        self.length, self.parent, self.ends = length, link, ends
        self.shallow, self.deep = [-1] * len(length), [-1] * len(length)
        self.colour = [-1] * len(length)

    def _splay(self, node: int) -> None:
        """Bring a node to the top of its path's splay tree, with the path's colour."""
        parent, shallow, deep = self.parent, self.shallow, self.deep
        while True:
            above = parent[node]
            if above < 0 or (shallow[above] != node and deep[above] != node):
                return
            top = parent[above]
            inner = top >= 0 and (shallow[top] == above or deep[top] == above)
            self.colour[node] = self.colour[top if inner else above]
            for turned in ((above if (shallow[top] == above) == (shallow[above] == node) else node, node) if inner else (node,)):
                self._rotate(turned)

    def _rotate(self, node: int) -> None:
        parent, shallow, deep = self.parent, self.shallow, self.deep
        above = parent[node]
        top = parent[above]
        near, far = (shallow, deep) if shallow[above] == node else (deep, shallow)
        near[above] = moved = far[node]
        if moved >= 0:
            parent[moved] = above
        far[node], parent[above], parent[node] = above, node, top
        if top >= 0:
            if shallow[top] == above:
                shallow[top] = node
            elif deep[top] == above:
                deep[top] = node

    def visit(self, end: int) -> Iterator[tuple[int, int]]:
        """Everything that ends at ``end``, grouped by where it ended last: ``(earlier end, longest length)``.

        Afterwards all of it has ended last at ``end``.
        """
        parent, deep, colour = self.parent, self.deep, self.colour
        node, below = self.ends[end], -1
        while node >= 0:
            self._splay(node)
            earlier, cut = colour[node], deep[node]
            if earlier >= 0:
                yield earlier, self.length[node]
            if cut >= 0:
                colour[cut] = earlier
            deep[node] = below
            below, node = node, parent[node]
        colour[below] = end


def runs_of(text: list[int]) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a sequence, by start and period.

    What ends at a word and ended last ``period`` words before, over at least
    so many words, is a square. It is extended to both sides as far as words
    a period apart are equal.
    """
    paths, found, known = SuffixPaths(text), [], {}
    for end in range(len(text)):
        for earlier, length in paths.visit(end):
            period = end - earlier
            if length + period < max(LEAST_WORDS, LEAST_PERIODS * period) or known.get(period, -1) >= end:
                continue
            start, stop = end - length - period + 1, end + 1
            while start > 0 and text[start - 1] == text[start - 1 + period]:
                start -= 1
            while stop < len(text) and text[stop] == text[stop - period]:
                stop += 1
            known[period] = stop - 1
            found.append((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(texts: list[list[bytes]]) -> list[tuple[int, int, int]]:
    """The stretches ``(text, start, stop)`` outside of which no run lies.

    Every word of a run is part of five neighbouring words that stand in the
    same text again, a period away. So runs lie in stretches of such words,
    and where even the nearest repetition is too far away for the stretch to
    hold four periods, it holds no run.
    """
    sizes = np.array([len(words) for words in texts])
    total = int(sizes.sum())
    if total < LEAST_WORDS:
        return []
    doc = np.repeat(np.arange(len(texts)), sizes)
    hashes = np.fromiter((hash(w) for words in texts for w in words), np.int64, total).view(np.uint64)
    with np.errstate(over="ignore"):
        gram = doc[: total - _GRAM + 1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for k in range(_GRAM):
            gram = (gram ^ hashes[k : total - _GRAM + 1 + k]) * np.uint64(0xD6E8FEB86659FD93 + 2 * k)
            gram ^= gram >> np.uint64(29)
    whole = np.flatnonzero(doc[: total - _GRAM + 1] == doc[_GRAM - 1 :])
    order = whole[np.argsort(gram[whole], kind="stable")]
    same = np.flatnonzero(gram[order[1:]] == gram[order[:-1]])
    gap = np.full(total, total, np.int64)
    apart = order[same + 1] - order[same]
    np.minimum.at(gap, order[same], apart)
    np.minimum.at(gap, order[same + 1], apart)
    starts = np.flatnonzero(gap < total)
    if not len(starts):
        return []
    new = np.flatnonzero((np.diff(starts) > _GRAM) | (np.diff(doc[starts]) > 0)) + 1
    first, last = starts[np.r_[0, new]], starts[np.r_[new - 1, len(starts) - 1]] + _GRAM
    nearest = np.minimum.reduceat(gap[starts], np.r_[0, new])
    kept = (last - first >= LEAST_WORDS) & (last - first >= LEAST_PERIODS * nearest)
    offset = np.concatenate(([0], np.cumsum(sizes)))
    return [(d, a - offset[d], b - offset[d]) for d, a, b in zip(doc[first[kept]].tolist(), first[kept].tolist(), last[kept].tolist())]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run holds after its first period, joined by one space."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def with_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with each run reduced to one period.

    Words are separated by ASCII white space and compared exactly. A run is a
    stretch with a smallest period ``q`` and at least ``max(6, 4 q)`` words
    that no neighbouring word extends. Returns one row per input row: the
    key, ``runs`` (``start``, ``length`` and ``period`` in words, by start and
    period) and ``collapsed``, the words left when each run keeps its first
    period only, joined by one space. Null, empty and blank texts have no
    runs and an empty ``collapsed``. Very long texts are searched whole, in
    memory that grows with their longest repetitive stretch. Keys may be
    null or repeat; repeated rows stay repeated, other columns are ignored,
    and an empty table gives no rows.
    """

    @F.pandas_udf(f"struct<runs:{_RUNS},collapsed:string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            runs, kept = [], []
            for part in slices(texts):
                split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts[part]]
                found: list[list[tuple[int, int, int]]] = [[] for _ in split]
                for at, start, stop in _stretches(split):
                    numbers: dict[bytes, int] = {}
                    stretch = [numbers.setdefault(w, len(numbers)) for w in split[at][start:stop]]
                    found[at] += [(start + s, length, period) for s, length, period in runs_of(stretch)]
                runs += [[dict(zip(("start", "length", "period"), map(int, run))) for run in rs] for rs in found]
                kept += [_collapsed(words, rs) for words, rs in zip(split, found)]
            yield pd.DataFrame({"runs": runs, "collapsed": kept})

    return docs.select(F.col(key), search(F.col(text)).alias("found")).select(key, "found.*")


def run_summary(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """A table of :func:`with_runs` in brief: the most repetitive run, and digests of all runs and the collapsed text.

    The most repetitive run is that of the greatest length per period, then
    the smallest start and period; its ``exponent_milli`` is that quotient in
    thousandths, rounded down.
    """
    order = lambda r: F.struct((r.length / r.period).alias("times"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))
    best = F.array_max(F.transform("runs", order))
    line = lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))
    return docs.withColumn("best", best).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
