"""Ranked search for words: the best documents for each of many queries, found by range maxima."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.storage import store

#: Runs of ASCII letters, digits and everything beyond ASCII.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Queries of at most about so many characters are sent to the tasks together.
BLOCK_CHARS = 1 << 22
#: A block of the index holds at most about so many postings.
BLOCK_POSTINGS = 1 << 20
#: Intervals that are split together.
WIDTH = 128


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included, with A-Z in lower case."""
    return TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


class Block:
    """Posting lists of some documents, with a sparse table of range maxima over each list.

    Lists lie one after another in one array, in which ``bounds`` marks their
    ends. ``tables[k][i]`` is the place of the greatest impact among the
    ``2**k`` postings from ``i`` on; ranges never leave a list.
    """

    def __init__(self, docs: np.ndarray, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((doc, term))
        self.docs, self.doc, self.impact = docs, doc[order], impact[order]
        counts = np.bincount(term, minlength=n_terms)
        self.bounds = np.concatenate(([0], np.cumsum(counts)))
        self.place = term[order].astype(np.int64) * (len(docs) + 1) + self.doc
        self.tables = [np.arange(len(order), dtype=np.int32)]
        for k in range(int(counts.max(initial=1)).bit_length() - 1):
            one = self.tables[-1][: len(order) - (2 << k) + 1]
            other = self.tables[-1][1 << k :][: len(one)]
            self.tables.append(np.where(self.impact[other] > self.impact[one], other, one))

    def _greatest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greatest impact in each range of postings, and its place; 0 in empty ranges."""
        impact, place = np.zeros(low.shape, np.int64), np.zeros(low.shape, np.int64)
        level = np.frexp(np.maximum(high - low, 0).astype(np.float64))[1] - 1
        for k in range(int(level.max(initial=-1)) + 1):
            at = np.nonzero(level == k)
            one, other = self.tables[k][low[at]], self.tables[k][high[at] - (1 << k)]
            best = np.where(self.impact[other] > self.impact[one], other, one)
            impact[at], place[at] = self.impact[best], best
        return impact, place

    def search(self, terms: np.ndarray, times: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """``best`` (rows of score and document, best first) with this block's documents, cut to the ``k`` best.

        An interval of documents cannot score more than the sum of its range
        maxima. The most promising intervals are split first, each at the
        document with the greatest single impact, whose score is then exact.
        """
        low, high = self.bounds[terms][None, :], self.bounds[terms + 1][None, :]
        impact, place = self._greatest(low, high)
        limit = (impact * times).sum(axis=1)
        while len(limit):
            least = best[-1, 0] if len(best) == k else 1
            promising = limit >= least
            low, high, impact, place, limit = (x[promising] for x in (low, high, impact, place, limit))
            if not len(limit):
                break
            first = np.argpartition(-limit, WIDTH)[:WIDTH] if len(limit) > WIDTH else np.arange(len(limit))
            rest = np.ones(len(limit), bool)
            rest[first] = False
            a, b = low[first], high[first]
            greatest = (impact[first] * times).argmax(axis=1)
            doc = self.doc[place[first, greatest]].astype(np.int64)
            cut = np.searchsorted(self.place, terms[None, :] * (len(self.docs) + 1) + doc[:, None])
            here = cut < b
            here[here] = self.doc[cut[here]] == np.broadcast_to(doc[:, None], here.shape)[here]
            score = np.where(here, self.impact[np.minimum(cut, len(self.impact) - 1)], 0) @ times
            best = np.concatenate((best, np.stack((score, self.docs[doc]), axis=1)))
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
            halves = np.concatenate((a, cut + here)), np.concatenate((cut, b))
            bound, at = self._greatest(*halves)
            low, high = np.concatenate((low[rest], halves[0])), np.concatenate((high[rest], halves[1]))
            impact, place = np.concatenate((impact[rest], bound)), np.concatenate((place[rest], at))
            limit = np.concatenate((limit[rest], (bound * times).sum(axis=1)))
        return best


def _postings(docs: DataFrame, key: str, text: str, number: dict[bytes, int]) -> DataFrame:
    """``(doc, n_terms, terms, counts)`` of every document: all its terms counted, and those of the queries listed."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for value in batch["text"]:
                words = terms_of(value)
                wanted = np.array([at for word in words if (at := number.get(word)) is not None], np.int32)
                found, times = np.unique(wanted, return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                counts.append(times.astype(np.int32))
            yield pd.DataFrame({"doc": batch["doc"], "n_terms": sizes, "terms": terms, "counts": counts})

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    return rows.mapInPandas(count, "doc long, n_terms long, terms array<int>, counts array<int>")


def _block_results(postings: DataFrame, queries: list, n_docs: int, all_terms: int, weight: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best documents per query in each task's share of the postings."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [np.zeros((0, 2), np.int64) for _ in queries]
        held: list[pd.DataFrame] = []

        def use(parts: list[pd.DataFrame]) -> None:
            rows = pd.concat(parts).sort_values("doc")
            sizes = rows["terms"].map(len).to_numpy()
            if not sizes.sum():
                return
            term, times = np.concatenate(rows["terms"].to_list()), np.concatenate(rows["counts"].to_list()).astype(np.int64)
            # The length norm in whole percent; Python's integers cannot overflow here.
            norm = np.array([75 + 25 * int(n) * n_docs // all_terms for n in rows["n_terms"]], np.int64)
            doc = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)
            impact = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[doc]))
            block = Block(rows["doc"].to_numpy(np.int64), term, doc, impact, len(weight))
            for at, (_, terms, repeats) in enumerate(queries):
                if len(terms):
                    best[at] = block.search(terms, repeats, best[at], k)

        waiting = 0
        for batch in batches:
            held.append(batch)
            waiting += int(batch["terms"].map(len).sum())
            if waiting >= BLOCK_POSTINGS:
                use(held)
                held, waiting = [], 0
        if held:
            use(held)
        rows = [(at, int(doc), int(score)) for at, found in enumerate(best) for score, doc in found if score > 0]
        yield pd.DataFrame(rows, columns=["query", "doc", "score"])

    return postings.mapInPandas(search, "query int, doc long, score long")


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each query best: ``(item, rank, key, score)``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. A term weighs ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` for ``N``
    documents with any term, of which ``df`` hold it; occurrences count less the
    more there are and the longer the document is. Scores are whole numbers;
    equal ones are ranked by key, and documents without any of the terms never
    appear. All documents count towards ``N``, ``df`` and the mean length.

    Keys have to be whole numbers; rows with a null key are left out, and
    repeated rows are ranked each on its own. Null and empty texts match
    nothing, nor do such queries. Repeated queries are answered repeatedly.
    Texts of any length are read whole, other columns are ignored, and an
    empty table gives no rows. Queries are sent to the tasks in blocks of
    bounded size, with one pass over the documents per block.
    """
    wanted = queries.select(F.col(item).alias("item"), F.col(item_text).alias("wanted")).where(F.length("wanted") > 0)
    spark, item_type = docs.sparkSession, dict(wanted.dtypes)["item"]
    blocks = (wanted.agg(F.sum(F.length("wanted"))).first()[0] or 0) // BLOCK_CHARS + 1
    answers = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item", "wanted"), F.lit(blocks)) == block).collect()
        number: dict[bytes, int] = {}
        asked = []
        for row in rows:
            terms, times = np.unique([number.setdefault(t, len(number)) for t in terms_of(row["wanted"])], return_counts=True)
            asked.append((row["item"], terms.astype(np.int64), times.astype(np.int64)))
        postings = store(_postings(docs, key, text, number)).rows
        total = postings.where(F.col("n_terms") > 0).agg(F.count(F.lit(1)).alias("n"), F.sum("n_terms").alias("terms")).first()
        held = np.zeros(len(number), np.int64)
        for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * total["n"] + 2) / (2 * int(n) + 1))) for n in held], np.int64)
        found = _block_results(postings, asked, total["n"], total["terms"] or 1, weight, k)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc")))
        found = found.withColumn("rank", rank).where(F.col("rank") <= k)
        names = spark.createDataFrame([(at, row["item"]) for at, row in enumerate(rows)], f"query int, item {item_type}")
        answer = found.join(names, "query").select(F.col("item").alias(item), "rank", F.col("doc").alias(key), "score")
        answers = answer if answers is None else answers.union(answer)
    return answers
