"""A document quality classifier on random-indexing word vectors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.labelled import for_fitting, labelled_sample, sigmoid
from lodestar.llm.words import slices, tokens
from lodestar.storage import store

#: Words share this many vectors, by their hash; the last two stand for shouted and for repeated words.
VECTORS = 1 << 14
DIMENSIONS = 64
HIDDEN = 24
#: Documents with at least this score are accepted.
ACCEPT = 0.7


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """A sparse random vector for every word slot: the places of its four non-zero parts, and their signs."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMENSIONS, (4, VECTORS)), rng.choice([-1.0, 1.0], (4, VECTORS))


def _slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The text position and the vector slot of every token."""
    found = tokens(texts)
    slot = (found.hash % np.uint64(VECTORS - 2)).astype(np.int64)
    slot[found.upper] = VECTORS - 2
    again = np.flatnonzero((found.hash[1:] == found.hash[:-1]) & (found.doc[1:] == found.doc[:-1])) + 1
    slot[again] = VECTORS - 1
    return found.doc, slot


def _contexts(texts: list[str | None]) -> np.ndarray:
    """For every slot the sum of its neighbours' index vectors."""
    sums = np.zeros(VECTORS * DIMENSIONS)
    places, signs = _index_vectors()
    for part in slices(texts):
        doc, slot = _slots(texts[part])
        near = np.flatnonzero(doc[1:] == doc[:-1])
        for word, other in ((slot[near], slot[near + 1]), (slot[near + 1], slot[near])):
            for place, sign in zip(places, signs, strict=True):
                sums += np.bincount(word * DIMENSIONS + place[other], sign[other], len(sums))
    return sums.reshape(VECTORS, DIMENSIONS)


def _pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of every text; zeros for texts without words."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for part in slices(texts, 1 << 18):
        doc, slot = _slots(texts[part])
        bounds = np.flatnonzero(np.diff(doc, prepend=-1, append=-1))
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            out[part.start + doc[start]] = vectors[slot[start:end]].mean(axis=0)
    return out


class QualityModel(NamedTuple):
    """Word vectors, the network's weights, and the temperature of its probabilities."""

    vectors: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.weights
        return np.tanh((pooled - self.center) / self.spread @ first + bias) @ second + last

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of good quality of every text, empty ones included."""
        return sigmoid(self.logits(_pooled(texts, self.vectors)) / self.temperature)


def _train(inputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fit the two layers by Adam on the logistic loss, in small batches."""
    rng = np.random.default_rng(3)
    weights = [rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    weights[2] = rng.normal(0, HIDDEN**-0.5, HIDDEN)
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, 2001):
        rows = rng.integers(0, len(inputs), 256)
        x = inputs[rows]
        hidden = np.tanh(x @ weights[0] + weights[1])
        error = (sigmoid(hidden @ weights[2] + weights[3]) - labels[rows]) / len(rows)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        for i, slope in enumerate((x.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
            slope = slope + 1e-4 * weights[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope**2
            rate = 0.01 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            weights[i] = weights[i] - rate * mean[i] / (np.sqrt(square[i]) + 1e-8)
    return tuple(weights)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Learn word vectors and the network from a bounded sample of labelled documents.

    A word's vector is the sum of its neighbours' random index vectors over
    the sample. The network is fitted on four fifths of the sample, and the
    temperature is the one that gives the rest the smallest logistic loss.
    Without any labelled rows every document scores one half.
    """
    sample = store(labelled_sample(docs, labels, label, key, text))

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = sum((_contexts(batch["text"].tolist()) for batch in batches), np.zeros((VECTORS, DIMENSIONS)))
        yield pd.DataFrame({"sums": [sums.astype(np.float32).tobytes()]})

    vectors = np.zeros((VECTORS, DIMENSIONS), np.float32)
    for row in sample.rows.select("text").coalesce(6).mapInPandas(contexts, "sums binary").collect():
        vectors += np.frombuffer(row.sums, np.float32).reshape(vectors.shape)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    @F.pandas_udf("array<float>")
    def pooled(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_pooled(texts.tolist(), vectors)))

    rows = sample.rows.select(key, "label", pooled("text").alias("x")).toPandas().sort_values(key)
    sample.drop()
    if rows.empty:
        weights = (np.zeros((DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1))
        return QualityModel(vectors, np.zeros(DIMENSIONS), np.ones(DIMENSIONS), weights, 1.0)
    x, y = np.stack(rows["x"]).astype(np.float64), rows["label"].to_numpy(np.float64)
    center, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    fitting = for_fitting(len(x)) | (len(x) < 50)
    model = QualityModel(vectors, center, spread, _train((x[fitting] - center) / spread, y[fitting]), 1.0)
    rest = fitting if fitting.all() else ~fitting
    logits, truth = model.logits(x[rest]), y[rest]
    loss = lambda t: -np.log(np.maximum(np.where(truth > 0, sigmoid(logits / t), sigmoid(-logits / t)), 1e-12)).mean()
    return model._replace(temperature=min(np.geomspace(0.25, 8, 60), key=loss))


def score(model: QualityModel, text: str) -> Column:
    """The column of quality scores, 0 to 1, of the text column; nulls score like empty texts."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(batch.tolist()), dtype="float64")

    return scored(text)
