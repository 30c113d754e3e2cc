"""Exact join of documents whose word shingles are alike, by pivots in the metric space of Jaccard distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.components import connected_components
from lodestar.storage import store

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Documents are linked when they share so many hundredths of their shingles.
PERCENT = 80
#: The triangle inequality bounds the similarity of a document to the pivot of a partner: 1 - 2 (1 - 0.8).
_REACH = 2 * PERCENT - 100
#: Shingles of the documents that one task joins at a time.
TASK_SHINGLES = 2_000_000


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The hashes of a text's distinct word shingles, in order.

    A-Z are lower-cased and words are runs of anything but ASCII white
    space. Fewer words than a shingle are one shingle; no words give none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(t) for t in tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    mixed = np.full(len(tokens) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _node(shingle_set: bytes) -> int:
    """A hash that names a set of shingles, as a signed number."""
    return xxhash.xxh3_64_intdigest(shingle_set) - (1 << 63)


def _hashed(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``(key, n, node, first)``: the size and hash of the shingle set, and its first shingles in order of hashes.

    Of two linked sets, each lacks at most a fifth of the other. So their
    first common shingles are among the first fifth of each set and as many
    more; a twentieth more is kept.
    """

    @F.pandas_udf("struct<n:bigint,node:bigint,first:array<bigint>>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch]
            yield pd.DataFrame({
                "n": [len(s) for s in sets],
                "node": [_node(s.tobytes()) for s in sets],
                "first": [s[: len(s) * (100 - PERCENT) // 100 + len(s) // 20 + 1].view(np.int64) for s in sets],
            })

    return docs.select(F.col(key).alias("key"), described(F.col(text)).alias("set")).select("key", "set.*")


def _regions(sets: DataFrame) -> DataFrame:
    """``(pivot, node, n)``: the pivots of every set that can have a partner, such that linked sets have one in common.

    For every shingle, the smallest of the sets that begin with it is a
    pivot. Sets that share too few of their first shingles with others are
    dropped, which rules out nearly all sets without a partner.
    """
    needed = 1 + F.floor(F.ceil(F.col("n") * PERCENT / 100) / 20)
    same = Window.partitionBy("shingle")
    pivot, other = F.min("node").over(same).alias("pivot"), F.max("node").over(same).alias("other")

    def met(rows: DataFrame) -> DataFrame:
        both = rows.select("node", "n", "shingle", pivot, other).where(F.col("pivot") != F.col("other"))
        return store(both.drop("other")).rows

    shared = met(sets.select("node", "n", F.explode("first").alias("shingle")))
    for _ in range(2):
        counts = shared.groupBy("node", "n").agg(F.count(F.lit(1)).alias("shared"))
        shared = met(shared.join(counts.where(F.col("shared") >= needed).select("node"), "node", "left_semi"))
    # What two linked sets share is spread over no more pivots than either has, so the
    # pivot with most of it holds at least such a part of what is needed.
    counts = shared.groupBy("pivot", "node", "n").agg(F.count(F.lit(1)).alias("shared"))
    pivots = F.count(F.lit(1)).over(Window.partitionBy("node"))
    kept = counts.withColumn("pivots", pivots).where(F.col("shared") * F.col("pivots") >= needed)
    members = F.count(F.lit(1)).over(Window.partitionBy("pivot"))
    return kept.select("pivot", "node", "n", members.alias("members")).where(F.col("members") > 1).drop("members")


class Overlaps:
    """Counts what one set shares with each of many."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        _, number = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.numbers = np.split(number, np.cumsum(self.sizes)[:-1])
        self.owner = owner[np.argsort(number, kind="stable")]
        held = np.bincount(number)
        self.bounds = np.concatenate(([0], np.cumsum(held)))
        self.common = np.bincount(np.repeat(np.arange(len(sets)), self.sizes), held[number] > 1, len(sets)).astype(np.int64)

    def may_be_linked(self, one: int) -> bool:
        """Whether any other set could be linked to set ``one``, as no two can share what only one set holds."""
        shared = np.minimum(self.common, self.common[one])
        possible = 100 * shared >= PERCENT * (self.sizes + self.sizes[one] - shared)
        possible[one] = False
        return bool(possible.any())

    def alike(self, one: int) -> tuple[np.ndarray, np.ndarray]:
        """The sets linked to set ``one``, and those that may be linked to a set which is."""
        low, high = self.bounds[self.numbers[one]], self.bounds[self.numbers[one] + 1]
        counts = high - low
        places = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        shared = np.bincount(self.owner[places], minlength=len(self.sizes))
        either = self.sizes + self.sizes[one] - shared
        return np.flatnonzero(100 * shared >= PERCENT * either), np.flatnonzero(100 * shared >= _REACH * either)


def linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which similar ones chain together.

    Sets that are linked to an earlier pivot belong to its region, and others
    become pivots, which are compared with all sets. Linked sets of two
    regions are each within two steps of the other's pivot, so besides the
    pivots only such boundary sets are compared, once each and only while
    their regions are apart.
    """
    overlaps, links = Overlaps(sets), []
    region, root, near = np.full(len(sets), -1), list(range(len(sets))), {}

    def top(one: int) -> int:
        while root[one] != one:
            root[one] = one = root[root[one]]
        return one

    def link(one: int, others: np.ndarray) -> None:
        for other in others.tolist():
            if (a := top(one)) != (b := top(other)):
                root[b] = a
                links.append((one, other))

    compared = np.zeros(len(sets), bool)
    for pivot in range(len(sets)):
        if region[pivot] < 0:
            compared[pivot] = True
            if overlaps.may_be_linked(pivot):
                close, near[pivot] = overlaps.alike(pivot)
                region[close[region[close] < 0]] = pivot
                link(pivot, close)
    for pivot, reached in near.items():
        for one in reached[~compared[reached] & (region[reached] != pivot)].tolist():
            if top(one) != top(pivot):
                link(one, overlaps.alike(one)[0])
                compared[one] = True
    return links


def _joined(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``(left, right)`` among the sets of each region and part, joined in one task each."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        pairs = linked([np.frombuffer(s, np.uint64) for s in rows["set"]]) if len(rows) > 1 else []
        nodes = rows["node"].to_numpy()
        left, right = np.array(pairs, np.int64).reshape(-1, 2).T
        return pd.DataFrame({"left": nodes[left], "right": nodes[right]})

    tasks = regions.join(sets, "node").groupBy("pivot", "part", "other_part")
    return tasks.applyInPandas(join, "left bigint, right bigint")


def _similarity(one: str, other: str) -> Column:
    """Hundredths that two sets share, as a fraction of their union."""

    @F.pandas_udf("double")
    def shared(left: pd.Series, right: pd.Series) -> pd.Series:
        pairs = ((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left, right))
        common = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in pairs]
        return pd.Series([100 * c / (both - c) for c, both in common], dtype="float64")

    return shared(F.col(one), F.col(other))


def _cut_large(regions: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of large regions to their pivots, and what remains to be compared, in parts that fit a task.

    Sets near the pivot are linked through it. Each of the others is compared
    with all that the triangle inequality lets it be linked to: ``part``
    numbers the shares of the others, ``other_part`` those of all sets.
    """
    pivots = sets.select(F.col("node").alias("pivot"), F.col("set").alias("pivot_set"))
    measured = regions.join(sets, "node").join(pivots, "pivot")
    measured = store(measured.select("pivot", "node", "n", _similarity("set", "pivot_set").alias("likeness"))).rows
    near = F.col("likeness") >= PERCENT
    links = measured.where(near & (F.col("node") != F.col("pivot"))).select(F.col("pivot").alias("left"), F.col("node").alias("right"))
    others = measured.where(~near).groupBy("pivot").agg(F.max("likeness").alias("nearest"))
    window = measured.join(others, "pivot").where(F.col("likeness") <= F.col("nearest") + (100 - PERCENT) + 1e-6)
    parts = window.groupBy("pivot").agg(F.ceil(2 * F.sum("n") / TASK_SHINGLES).cast("int").alias("parts"))
    dealt = store(window.join(parts, "pivot").withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))).rows
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    compared = dealt.where(~near).select("pivot", "node", "n", F.col("own").alias("part"), every.alias("other_part"))
    return links, compared.union(dealt.select("pivot", "node", "n", every.alias("part"), F.col("own").alias("other_part")))


def similar_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents that share at least 80 % of their word shingles, directly or through others.

    Returns one row per input row: the key, ``n_shingles`` (its distinct
    shingles) and ``component_id``, the smallest key that links lead to,
    itself included. No link is missed. Documents of equal shingles are
    compared once. Null, empty and blank texts have no shingles and are
    linked with nothing; repeated rows stay repeated; rows with a null key
    are never linked and have a null component. Very long texts count whole,
    other columns are ignored, and an empty table gives no rows.
    """
    hashed = store(_hashed(docs, key, text, words)).rows
    full = hashed.where(F.col("key").isNotNull() & (F.col("n") > 0))
    distinct = store(full.groupBy("node").agg(F.min("key").alias("low"), F.first("n").alias("n"), F.first("first").alias("first"))).rows
    regions = store(_regions(distinct)).rows

    wanted = regions.select("node").distinct().join(distinct.select("node", "low"), "node")

    @F.pandas_udf("binary")
    def whole(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, nodes in batches:
            found = [shingles(t, words).tobytes() for t in texts]
            # Where a key repeats, only the text that belongs to the set counts.
            yield pd.Series([s if _node(s) == node else None for s, node in zip(found, nodes)], dtype=object)

    chosen = hashed.join(wanted, "node").where(F.col("key") == F.col("low")).select("key", "node").distinct()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
    sets = texts.select("node", whole("text", "node").alias("set")).where(F.col("set").isNotNull())
    sets = store(sets.groupBy("node").agg(F.first("set").alias("set"))).rows

    sizes = regions.groupBy("pivot").agg(F.sum("n").alias("total"))
    large = sizes.where(F.col("total") > TASK_SHINGLES).select("pivot")
    one = F.lit(0).alias("part"), F.lit(0).alias("other_part")
    small = regions.join(large, "pivot", "left_anti").select("pivot", "node", "n", *one)
    links = _joined(small, sets)
    if not large.isEmpty():
        direct, rest = _cut_large(regions.join(large, "pivot", "left_semi"), sets)
        links = links.union(direct).union(_joined(rest, sets))

    grouped = connected_components(links, "left", "right").rows
    rooted = distinct.join(grouped, "node", "left").select("node", "low", F.coalesce("root", "node").alias("root"))
    rooted = store(rooted).rows
    labels = rooted.join(rooted.groupBy("root").agg(F.min("low").alias("component_id")), "root").select("node", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key"))
    result = hashed.join(labels, "node", "left").withColumn("component_id", F.when(F.col("key").isNotNull(), component))
    return result.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id")
