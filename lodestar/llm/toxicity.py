"""A toxicity classifier: boosted trees over a few dense features of each document."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.labelled import labelled_sample, sigmoid
from lodestar.llm.words import hash_of, slices, tokens
from lodestar.storage import store

#: Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split()
#: A lexicon entry must occur in this many toxic documents, and this much more often in them than in others.
LEAST_DOCUMENTS, LEAST_LOG_ODDS = 10, 3.0
#: Most lexicon entries; the strongest are kept.
LEXICON_SIZE = 2000
#: Documents with at least this score count as toxic.
TOXIC = 0.3
_NEAR = 6
_BINS, _DEPTH, _TREES, _RATE = 32, 3, 60, 0.2


def _mixed_signs(texts: list[str | None]) -> np.ndarray:
    """Per text: shares of capitals, of signs, and of digits or signs between two letters."""
    out = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        if len(raw):
            capital = (raw > 64) & (raw < 91)
            letter = capital | ((raw > 96) & (raw < 123)) | (raw > 127)
            sign = ~letter & (raw > 32)
            hidden = letter[:-2] & sign[1:-1] & letter[2:] if len(raw) > 2 else sign[:0]
            out[row] = capital.mean(), sign.mean(), hidden.sum() / len(raw)
    return out


def features(texts: list[str | None], words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Dense features of every text, given the lexicon's sorted hashes and their weights.

    They are the number, density and greatest weight of lexicon words, how
    many of them stand near a pronoun that addresses the reader, and the
    shares of capitals, of signs and of signs hidden inside words.
    """
    people = np.array([hash_of(w) for w in SECOND_PERSON], np.uint64)
    out = np.zeros((len(texts), 8))
    for part in slices(texts):
        found, rows = tokens(texts[part]), part.stop - part.start
        weight = np.zeros(len(found.doc))
        if len(words):
            for hashes in (found.hash, found.stem):
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                weight = np.maximum(weight, np.where(words[at] == hashes, weights[at], 0))
        hits = np.flatnonzero(weight)
        addressed = np.flatnonzero(np.isin(found.hash, people))
        gap = np.full(len(hits), _NEAR + 1)
        if len(addressed):
            for side in (0, 1):
                other = addressed[np.clip(np.searchsorted(addressed, hits) - side, 0, len(addressed) - 1)]
                gap = np.where(found.doc[other] == found.doc[hits], np.minimum(gap, np.abs(other - hits)), gap)
        total = np.bincount(found.doc, minlength=rows)
        count = np.bincount(found.doc[hits], minlength=rows)
        greatest = np.zeros(rows)
        np.maximum.at(greatest, found.doc[hits], weight[hits])
        near = np.bincount(found.doc[hits[gap <= _NEAR]], minlength=rows)
        dense = np.stack((count, count / np.maximum(total, 1), greatest, near, np.log1p(total)), axis=1)
        out[part] = np.hstack((dense, _mixed_signs(texts[part])))
    return out


class Tree(NamedTuple):
    """A complete binary tree: one test per inner node, one value per leaf."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def values(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(_DEPTH):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.feature[node]] > self.limit[node])
        return self.value[node - len(self.feature)]


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, limits: list[np.ndarray], bins: np.ndarray) -> Tree:
    """One tree on the loss's first and second derivatives, by histograms of the binned features."""
    inner = 2**_DEPTH - 1
    tree = Tree(np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1))
    node = np.zeros(len(x), np.int64)
    for at in range(inner):
        rows = np.flatnonzero(node == at)
        best = 1e-6
        for f, edges in enumerate(limits):
            sums = [np.bincount(bins[rows, f], w[rows], len(edges) + 1).cumsum() for w in (slope, curve)]
            (g, h), (g_all, h_all) = (s[:-1] for s in sums), (s[-1] for s in sums)
            gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
            if len(gain) and gain.max() > best:
                best = gain.max()
                tree.feature[at], tree.limit[at] = f, edges[gain.argmax()]
        node[rows] = 2 * at + 1 + (x[rows, tree.feature[at]] > tree.limit[at])
    leaf = node - inner
    tree.value[:] = -_RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
    return tree


def _isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps ``(raw, probability)`` closest to the labels: equal scores are pooled, and neighbours that fall."""
    values, place = np.unique(raw, return_inverse=True)
    pools: list[list[float]] = []
    for value, total, count in zip(values, np.bincount(place, labels), np.bincount(place), strict=True):
        pools.append([total, count, value, value])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            total, count, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + count, pools[-1][2], high]
    knots = [(edge, total / count) for total, count, low, high in pools for edge in (low, high)]
    return tuple(np.array(k) for k in zip(*knots, strict=True))


class ToxicityModel(NamedTuple):
    """The lexicon with its weights, the trees, and the calibration steps."""

    words: np.ndarray
    weights: np.ndarray
    trees: list[Tree]
    base: float
    knots: tuple[np.ndarray, np.ndarray]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of toxicity of every text, empty ones included."""
        x = features(texts, self.words, self.weights)
        return np.interp(self.base + sum((t.values(x) for t in self.trees), np.zeros(len(x))), *self.knots)


def _lexicon(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words and word beginnings that mark toxic documents, with their log odds."""

    def occurring(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, labels = batch["text"].tolist(), batch["label"].to_numpy()
            for part in slices(texts):
                found = tokens(texts[part])
                both = np.concatenate((found.hash, found.stem)).view(np.int64)
                rows = pd.DataFrame({"doc": np.tile(found.doc, 2), "word": both}).drop_duplicates()
                yield pd.DataFrame({"word": rows["word"], "label": labels[part][rows["doc"]]})

    totals = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1)).first()
    toxic, other = F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1)
    odds = F.log((F.col("toxic") + 0.5) / (totals[0] + 1)) - F.log((F.col("other") + 0.5) / (totals[1] + 1))
    strongest = (
        sample.mapInPandas(occurring, "word long, label int")
        .groupBy("word")
        .agg(toxic.alias("toxic"), other.alias("other"))
        .where(F.col("toxic") >= LEAST_DOCUMENTS)
        .select("word", odds.alias("odds"), (odds * F.sqrt("toxic")).alias("strength"))
        .where((F.col("odds") >= LEAST_LOG_ODDS) & (F.col("strength") >= 15))
        .orderBy(F.desc("strength"), "word")
        .limit(LEXICON_SIZE)
        .toPandas()
    )
    words = strongest["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], strongest["odds"].to_numpy(np.float64)[order]


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn the lexicon and the trees from a bounded sample of labelled documents.

    The lexicon and the trees are fitted on four fifths of the sample and
    calibrated on the rest. Without any labelled rows every document scores zero.
    """
    sample = store(labelled_sample(docs, labels, label, key, text))
    # Calibration rows are new to the lexicon too, as scored documents are.
    few = sample.rows.count() < 50
    fits = F.lit(few) | (F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(5)) > 0)
    words, weights = _lexicon(sample.rows.where(fits))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(features(texts.tolist(), words, weights)))

    rows = sample.rows.select(key, "label", fits.alias("fits"), measured("text").alias("x")).toPandas().sort_values(key)
    sample.drop()
    if rows.empty:
        return ToxicityModel(words, weights, [], 0.0, (np.zeros(1), np.zeros(1)))
    x, y = np.stack(rows["x"]), rows["label"].to_numpy(np.float64)
    fitting = rows["fits"].to_numpy(bool)
    fitted, truth = x[fitting], y[fitting]
    limits = [np.unique(np.quantile(c, np.linspace(0, 1, _BINS + 1)[:-1])) for c in fitted.T]
    bins = np.stack([np.searchsorted(edges, c) for edges, c in zip(limits, fitted.T, strict=True)], axis=1)
    rate = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
    base, trees = float(np.log(rate / (1 - rate))), []
    raw = np.full(len(truth), base)
    for _ in range(_TREES):
        chance = sigmoid(raw)
        trees.append(_grow(fitted, chance - truth, chance * (1 - chance), limits, bins))
        raw += trees[-1].values(fitted)
    rest = fitting if fitting.all() else ~fitting
    return ToxicityModel(words, weights, trees, base, _isotonic(base + sum(t.values(x[rest]) for t in trees), y[rest]))


def score(model: ToxicityModel, text: str) -> Column:
    """The column of toxicity scores, 0 to 1, of the text column; nulls score like empty texts."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(batch.tolist()), dtype="float64")

    return scored(text)
