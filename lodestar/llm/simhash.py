"""Near-duplicate documents by SimHash fingerprints, linked by ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.components import connected_components
from lodestar.storage import store

#: Fingerprints link when they differ in at most this many of their 64 bits.
MAX_DISTANCE = 3
#: Words in a shingle.
SHINGLE_WORDS = 3
_SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    A-Z are lower-cased and words are runs of anything but ASCII white
    space. Every shingle counts as often as it occurs; a text with fewer
    words than a shingle is one shingle, and a text without words (or null)
    has fingerprint zero. A bit is set if it is set in over half of the
    shingles' XXH64 hashes.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(tokens) - words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(words, len(tokens)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in spans), np.uint64, last)
    counts = np.zeros(64, np.int64)
    for chunk in np.array_split(hashes.astype(">u8"), last // 65536 + 1):
        counts += np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> Column:
    """The column of fingerprints of the text column ``text`` of ``docs``."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return hashed(docs[text])


def _flips(bits: range, count: int) -> list[int]:
    """All 64-bit masks with exactly ``count`` of the given bits set, as signed numbers."""
    masks = (sum(1 << b for b in chosen) for chosen in combinations(bits, count))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _literal(masks: list[int]) -> Column:
    return F.expr("array(" + ",".join(f"{m}L" if m > -(1 << 63) else "shiftleft(1L, 63)" for m in masks) + ")")


_LOW, _HIGH = range(32), range(32, 64)


def _odd(value: Column) -> Column:
    return F.bit_count(value) % 2 == 1


def _with_possible_neighbour(prints: DataFrame) -> DataFrame:
    """Drop the fingerprints that cannot have a neighbour within three bits.

    Of two fingerprints that differ in at most three bits, one 32-bit half
    differs in at most one. Halves that differ in one bit have different
    parities, so it is enough that odd halves also emit their variants of one
    flipped bit. Among very many fingerprints, halves also meet by chance,
    mostly two at a time; these are compared at once.
    """
    keys = None
    for half, mask in ((_LOW, 0xFFFFFFFF), (_HIGH, -(1 << 32))):
        own = F.col("print").bitwiseAND(F.lit(mask).cast("long"))
        near = F.when(_odd(own), _literal([0, *_flips(half, 1)])).otherwise(_literal([0]))
        rows = prints.select("print", own.alias("own"), F.explode(near).alias("flip")).select(
            F.col("own").bitwiseXOR(F.col("flip")).alias("key"), F.lit(half.start).alias("half"), "print"
        )
        keys = rows if keys is None else keys.union(rows)
    met = keys.groupBy("half", "key").agg(F.min("print").alias("low"), F.max("print").alias("high"), F.count(F.lit(1)).alias("n"))
    near = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= MAX_DISTANCE
    met = met.where((F.col("low") != F.col("high")) & ((F.col("n") > 2) | near)).select("half", "key")
    return keys.join(met, ["half", "key"], "left_semi").select("print").distinct()


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``(hub, print)`` that connect all distinct fingerprints within three bits.

    The ball around every fingerprint is hashed: the fingerprint itself and
    its variants within half the distance go to the variants' groups. Two
    fingerprints that differ in three bits meet where one has flipped two of
    them and the other has flipped one. They have different parities, and two
    of the three bits lie in the same half of the fingerprint, so only odd
    fingerprints need the variants of two bits, and only those within a half.

    A group holds one fingerprint at most for each variant, which bounds its
    size. Whoever reached a group with at most one flip is within three bits
    of all others in it, so links to one such hub stand for all pairs there;
    groups that were only reached with two flips link nobody.
    """
    one = [0, *_flips(range(64), 1)]
    two = [*one, *_flips(_LOW, 2), *_flips(_HIGH, 2)]
    flips = F.when(_odd(F.col("print")), _literal(two)).otherwise(_literal(one))
    # A fingerprint becomes hundreds of rows, so even few of them are spread over many tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = prints.repartition(tasks, "print").select("print", F.explode(flips).alias("flip"))
    groups = (
        variants.select(
            F.col("print").bitwiseXOR(F.col("flip")).alias("variant"),
            "print",
            F.when(F.bit_count("flip") <= 1, F.col("print")).alias("near"),
        )
        .groupBy("variant")
        .agg(F.collect_list("print").alias("members"), F.min("near").alias("hub"))
    )
    met = groups.where((F.size("members") > 1) & F.col("hub").isNotNull())
    links = met.select("hub", F.explode("members").alias("print")).where(F.col("hub") != F.col("print"))
    distance = F.bit_count(F.col("hub").bitwiseXOR(F.col("print")))
    return links.distinct().where(distance <= MAX_DISTANCE)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked within three bits.

    Returns one row per input row: the key, its ``fingerprint`` (16 lowercase
    hex digits) and its ``component_id``, the smallest key that can be
    reached over links, itself included. Null and empty texts have
    fingerprint zero and are linked like any others; repeated rows stay
    repeated; a null key is never a component's smallest key unless all keys
    in it are null. Other columns are ignored. An empty table gives no rows.
    """
    hashed = store(docs.select(F.col(key), with_fingerprint(docs, text, words).alias("print"))).rows
    smallest = hashed.groupBy("print").agg(F.min(key).alias("low"))
    links = near_fingerprints(_with_possible_neighbour(hashed.select("print").distinct()))
    grouped = connected_components(links, "hub", "print").rows
    member = smallest.join(grouped, F.col("print") == F.col("node"), "left").select(
        "print", "low", F.coalesce("root", "print").alias("root")
    )
    member = store(member).rows
    least = member.groupBy("root").agg(F.min("low").alias("component_id"))
    labels = member.join(least, "root").select("print", "component_id")
    return hashed.join(labels, "print").select(
        key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest key of each near-duplicate group.

    All columns are kept. Rows that repeat the smallest key all stay, and
    rows with a null key stay, as nothing tells them apart.
    """
    groups = near_duplicates(docs, key, text).where(F.col(key) != F.col("component_id"))
    return docs.join(groups.select(key).distinct(), key, "left_anti")
