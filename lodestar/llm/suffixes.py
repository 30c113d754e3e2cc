"""Removing passages that documents share with earlier ones, by a family of suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.words import slices
from lodestar.storage import store

#: A passage counts as shared from this many bytes on.
LENGTH = 50
#: Bytes of an anchor, the part of a string by which equal strings find each other.
_ANCHOR = 16
_CHOICES = LENGTH - _ANCHOR + 1
#: Bytes beside an anchor that equal strings share on at least one of its sides.
_SIDE = (LENGTH - _ANCHOR) // 2
#: Buckets into which anchors are dealt.
_BUCKETS = 1024
#: A run on its way to its bucket, see :func:`segments`. Known repeats have their number of strings below zero.
_RUN = np.dtype([("content", "<i8"), ("left", "<u4"), ("right", "<u4"), ("doc_id", "<i8"), ("start", "<i4"), ("strings", "<i4")])
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64((1 << 30) - 1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes ^ (hashes >> np.uint64(32))


def _sliding(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbouring values, in a logarithmic number of steps."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if width < size else values


def segments(texts: list[bytes]) -> pd.DataFrame:
    """Cut the 50-byte strings of all texts into runs that share an anchor.

    The anchor of a string is its 16-byte part with the smallest hash, so
    equal strings have equal anchors wherever they stand. One row per run:
    ``doc`` (the text's position), ``start`` of the first string, ``strings``
    in the run, the anchor's ``bucket`` and the hash ``content`` over all bytes
    of the run. ``left`` and ``right`` are hashes of the anchor with the 17
    bytes before or after it. Every string of the run holds one of these two
    parts, so runs that share a string agree in one of the hashes.
    """
    raw = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1)
    if len(raw) < LENGTH:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("doc", "start", "strings", "bucket", "content", "left", "right")})
    hashes, width = raw, 1
    while width < _ANCHOR:
        hashes = hashes[:-width] * np.uint64(pow(int(_PRIME), width, 1 << 64)) + hashes[width:]
        width *= 2
    hashes = _mixed(hashes)
    chosen = _sliding((hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), _CHOICES) & _PLACE
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    inside = np.ones(len(chosen) + LENGTH, bool)
    for back in range(1, LENGTH):
        last = bounds[1:-1] - back
        inside[last[last >= 0]] = False
    valid = np.flatnonzero(inside[: len(chosen)])
    if not len(valid):
        return segments([])
    fresh = np.flatnonzero((np.diff(valid, prepend=-2) != 1) | (np.diff(chosen[valid].astype(np.int64), prepend=-1) != 0))
    first = valid[fresh]
    strings = np.diff(fresh, append=len(valid))
    weights = np.cumprod(np.full(len(raw), _PRIME))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(raw * weights)))
    inverse = np.cumprod(np.full(len(raw), _INVERSE))
    between = lambda a, b: (sums[b] - sums[a]) * inverse[a]
    content = _mixed(between(first, first + strings + LENGTH - 1) + strings.astype(np.uint64))
    anchor = chosen[first].astype(np.int64)
    # A part that no string of the run holds meets nothing: its place is taken by a hash of the whole run.
    before = np.maximum(anchor - _SIDE, first)
    left = np.where(first <= anchor - _SIDE, _mixed(between(before, anchor + _ANCHOR)), content)
    after = np.minimum(anchor + _ANCHOR + _SIDE, first + strings + LENGTH - 1)
    right = np.where(first + strings > anchor - _SIDE, _mixed(between(anchor, after)), content)
    doc = np.searchsorted(bounds, first, "right") - 1
    return pd.DataFrame(
        {
            "doc": doc,
            "start": (first - bounds[doc]).astype(np.int32),
            "strings": strings.astype(np.int32),
            "bucket": (hashes[anchor] >> np.uint64(32)).astype(np.uint16) % _BUCKETS,
            "content": content.view(np.int64),
            "left": (left >> np.uint64(32)).astype(np.uint32),
            "right": (right >> np.uint64(32)).astype(np.uint32),
        }
    )


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as its maximal runs; touching intervals become one."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    cut = np.flatnonzero(starts[1:] > reach[:-1])
    return starts[np.concatenate(([0], cut + 1))], reach[np.concatenate((cut, [len(reach) - 1]))]


class SuffixIndex:
    """Sorted suffixes, cut to 50 bytes, in levels of geometrically growing size.

    Every new batch is sorted into a suffix array of its own and scanned
    against the levels in order. Then levels of about equal size are merged,
    so a suffix is merged a logarithmic number of times.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    @staticmethod
    def _array(suffixes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct suffixes in order, each one's smallest owner, and where each input went."""
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        fresh = np.concatenate(([True], ranked[1:] != ranked[:-1]))
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(fresh) - 1
        return ranked[fresh], np.minimum.reduceat(owners[order], np.flatnonzero(fresh)), place

    def add(self, suffixes: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Index a batch; returns for each suffix whether a smaller owner has it too.

        Batches come in the order of their owners.
        """
        if not len(suffixes):
            return np.zeros(0, bool)
        array, least, place = self._array(suffixes, owners)
        earliest = least.copy()
        for known, known_owners in self.levels:
            at = np.minimum(np.searchsorted(known, array), len(known) - 1)
            earliest = np.where(known[at] == array, np.minimum(earliest, known_owners[at]), earliest)
        self.levels.append((array, least))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, b), (c, d) = self.levels.pop(-2), self.levels.pop()
            self.levels.append(self._array(np.concatenate((a, c)), np.concatenate((b, d)))[:2])
        return earliest[place] < owners


def _packed(buckets: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """Runs as one row per bucket; the first bytes of all runs come first, then the second ones, as these compress better."""
    order = np.argsort(buckets, kind="stable")
    runs = np.zeros(len(order), _RUN)
    for name, values in columns.items():
        runs[name] = values[order]
    found, first = np.unique(buckets[order], return_index=True)
    parts = np.split(runs.view(np.uint8).reshape(-1, _RUN.itemsize), first[1:])
    return pd.DataFrame({"bucket": found, "runs": [part.T.tobytes() for part in parts[: len(found)]]})


def _unpacked(runs: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(runs, np.uint8).reshape(_RUN.itemsize, -1).T).view(_RUN)[:, 0]


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments of a batch of documents, and the passages already known to be repeats.

    Of equal segments in a batch only the one in the smallest document goes
    on, so a passage that very many documents share leaves each task a few
    times only. The others are repeats and only have an interval.
    """
    for batch in batches:
        batch = batch.sort_values("doc_id", kind="stable")
        texts, ids = [t.encode("utf-8", "surrogatepass") for t in batch["text"]], batch["doc_id"].to_numpy(np.int64)
        parts = []
        for part in slices(texts):
            found = segments(texts[part])
            parts.append(found.assign(doc=found["doc"] + part.start))
        if not parts:
            continue
        found = pd.concat(parts, ignore_index=True)
        del parts, texts
        owner, start, strings = ids[found["doc"]], found["start"].to_numpy(), found["strings"].to_numpy()
        _, first, place = np.unique(found["content"].to_numpy(), return_index=True, return_inverse=True)
        repeat = owner[first[place]] < owner
        kept = found[~repeat]
        hashes = {name: kept[name].to_numpy() for name in ("content", "left", "right")}
        yield _packed(kept["bucket"].to_numpy(), doc_id=owner[~repeat], start=start[~repeat], strings=strings[~repeat], **hashes)
        if repeat.any():
            # One line for all documents, far enough apart that none touch.
            shift = found["doc"].to_numpy()[repeat] << 32
            starts, ends = merged(shift + start[repeat], shift + start[repeat] + strings[repeat] + LENGTH - 1)
            docs = starts >> 32
            yield _packed(docs % _BUCKETS, doc_id=ids[docs], start=starts - (docs << 32), strings=starts - ends + LENGTH - 1)


def _judged(bucket: pd.DataFrame) -> pd.DataFrame:
    """The runs of a bucket that repeat a smaller document's, as ``known``, and those that may share strings with others."""
    runs = np.concatenate([_unpacked(r) for r in bucket["runs"]])
    runs = runs[np.argsort(runs["doc_id"], kind="stable")]
    settled, runs = runs[runs["strings"] < 0], runs[runs["strings"] > 0]
    settled["strings"] *= -1
    _, first, place = np.unique(runs["content"], return_index=True, return_inverse=True)
    known = runs["doc_id"][first[place]] < runs["doc_id"]
    settled, runs = np.concatenate((settled, runs[known])), runs[~known]
    shared = np.zeros(len(runs), bool)
    for side in ("left", "right"):
        _, first, place = np.unique(runs[side], return_index=True, return_inverse=True)
        last = np.zeros(len(first), np.int64)
        np.maximum.at(last, place, np.arange(len(runs)))
        shared |= (runs["doc_id"][first] < runs["doc_id"][last])[place]
    found = np.concatenate((settled, runs[shared]))
    return pd.DataFrame({name: found[name] for name in ("doc_id", "start", "strings")}).assign(
        bucket=bucket["bucket"].iloc[0], known=np.arange(len(found)) < len(settled)
    )


def _indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats among segments that share anchors but differ elsewhere; documents come in order."""
    index = SuffixIndex()
    for batch in batches:
        if batch.empty:
            continue
        raw = np.frombuffer(b"".join(batch["passage"]), np.uint8)
        strings = batch["strings"].to_numpy()
        row = np.repeat(np.arange(len(batch)), strings)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        offset = np.cumsum(strings + LENGTH - 1) - (strings + LENGTH - 1)
        # A last byte of one keeps zero bytes at the end of a suffix apart from padding.
        suffixes = np.ones((len(row), LENGTH + 1), np.uint8)
        suffixes[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(raw, LENGTH)[offset[row] + nth]
        hit = index.add(suffixes.view(f"S{LENGTH + 1}")[:, 0], batch["doc_id"].to_numpy()[row])
        shift = row[hit] << 32
        starts, ends = merged(shift + nth[hit], shift + nth[hit] + LENGTH)
        at = starts >> 32
        begin = batch["start"].to_numpy()[at] + starts - (at << 32)
        yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[at], "start": begin, "strings": ends - starts - LENGTH + 1})


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted segments."""
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"], strict=True):
            raw = text.encode("utf-8", "surrogatepass")
            rows += [(w["bucket"], doc, w["start"], w["strings"], raw[w["start"] : w["start"] + w["strings"] + LENGTH - 1]) for w in wanted]
        for at in range(0, len(rows), 10000):
            yield pd.DataFrame(rows[at : at + 10000], columns=["bucket", "doc_id", "start", "strings", "passage"])


def repeats(docs: DataFrame) -> DataFrame:
    """Runs of 50-byte strings that also start in a smaller document, as ``known``, and those that may hold such strings.

    ``docs`` has the columns ``doc_id`` and ``text``, neither of them null.
    Strings are dealt out by their anchors. Equal segments are settled by
    their hashes. Those that differ but have an anchor and the bytes on one
    side of it in common go, with their bytes, to the suffix index of their
    bucket. An anchor alone is so short that in a large corpus nearly every
    segment shares it with others.
    """
    runs = docs.mapInPandas(_runs, "bucket int, runs binary")
    return runs.groupBy("bucket").applyInPandas(_judged, "bucket int, doc_id long, start int, strings int, known boolean")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller key.

    Texts count as UTF-8 and null as empty; strings never cross documents,
    and are judged on the texts as they came. Returns one row per input row:
    the key, ``n_bytes``, the removed ``spans`` (arrays of starts and ends,
    in bytes) and the ``kept`` bytes. Keys are whole numbers and belong to one text
    each, though rows may be repeated; rows with a null key are left whole.
    """
    whole = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = whole.where(F.col("doc_id").isNotNull())
    found = store(repeats(keyed)).rows
    wanted = found.where(~F.col("known")).groupBy("doc_id").agg(F.collect_set(F.struct("bucket", "start", "strings")).alias("wanted"))
    passages = keyed.join(wanted, "doc_id").mapInPandas(
        _passages, "bucket int, doc_id long, start int, strings int, passage binary"
    )
    indexed = passages.repartition("bucket").sortWithinPartitions("doc_id").mapInPandas(_indexed, "doc_id long, start int, strings int")
    runs = found.where("known").select("doc_id", "start", "strings").union(indexed)
    spans = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))

    @F.pandas_udf("starts array<int>, ends array<int>, kept binary")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for one, found in zip(texts, runs, strict=True):
            raw = one.encode("utf-8", "surrogatepass")
            pairs = np.array([(r["start"], r["strings"]) for r in found] if found is not None else [], np.int64).reshape(-1, 2)
            starts, ends = merged(pairs[:, 0], pairs.sum(axis=1) + LENGTH - 1)
            edges = [0, *np.stack((starts, ends), axis=1).ravel().tolist(), len(raw)]
            out.append((starts, ends, b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
        return pd.DataFrame(out, columns=["starts", "ends", "kept"])

    joined = keyed.join(spans, "doc_id", "left").union(
        whole.where(F.col("doc_id").isNull()).withColumn("runs", F.lit(None).cast(spans.schema["runs"].dataType))
    )
    return joined.select(
        F.col("doc_id").alias(key), F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "runs").alias("cut")
    ).select(key, "n_bytes", F.struct("cut.starts", "cut.ends").alias("spans"), "cut.kept")
