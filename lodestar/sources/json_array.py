"""One huge JSON array file, read by many tasks.

Spark reads a multi-line JSON file in a single task. Here the file is cut into
byte ranges instead. Whether a range begins inside a string, and how deeply
nested, depends on everything before it, so every range is first summed up for
both cases; the sums in order give the true beginning of each. Then each task
returns the elements that begin in its range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.json_records import flatten_elements, parsed_record
from lodestar.storage import file_system

#: Bytes of the file that one task reads.
RANGE_BYTES = 32 << 20
_QUOTE, _BACKSLASH = ord('"'), ord("\\")
_WHITE = b" \t\r\n"
_NESTING = np.zeros(256, np.int8)
_NESTING[[ord("["), ord("{")]] = 1
_NESTING[[ord("]"), ord("}")]] = -1


def brackets(data: bytes, slashes_before: int = 0) -> tuple[np.ndarray, np.ndarray, int]:
    """The places of all brackets and braces, whether an odd number of quotes stands before each, and all quotes.

    Quotes after an odd number of backslashes are escaped and don't count;
    ``slashes_before`` backslashes stand right before ``data``.
    """
    raw = np.frombuffer(data, np.uint8)
    quotes, slashes = np.flatnonzero(raw == _QUOTE), np.flatnonzero(raw == _BACKSLASH)
    if len(slashes) or slashes_before:
        slashes = np.concatenate((np.arange(-slashes_before, 0), slashes))
        first = np.maximum.accumulate(np.where(np.diff(slashes, prepend=slashes[0] - 2) > 1, np.arange(len(slashes)), 0))
        odd = slashes[(np.arange(len(slashes)) - first) % 2 == 0]
        quotes = quotes[~np.isin(quotes - 1, odd)]
    places = np.flatnonzero(_NESTING[raw])
    return places, np.searchsorted(quotes, places) % 2 == 1, len(quotes)


def _read(store: fs.FileSystem, path: str, start: int, stop: int) -> tuple[bytes, int]:
    """Bytes of the file, and the number of backslashes right before them."""
    with store.open_input_file(path) as file:
        slashes = 0
        while slashes < start and file.read_at(1, start - slashes - 1) == b"\\":
            slashes += 1
        return file.read_at(stop - start, start), slashes


def elements(data: bytes, slashes: int, length: int, inside: bool, depth: int) -> list[tuple[int, int]] | None:
    """The places of the objects of the outer array that begin within the first ``length`` bytes.

    ``data`` goes on beyond these; None if the last object does not end in it.
    """
    places, odd, _ = brackets(data, slashes)
    places = places[odd == inside]
    step = _NESTING[np.frombuffer(data, np.uint8)[places]]
    after = depth + np.cumsum(step, dtype=np.int64)
    starts = places[(step > 0) & (after == 2) & (places < length)]
    ends = places[(step < 0) & (after == 1)] + 1
    ends = ends[np.searchsorted(ends, starts[0]) :][: len(starts)] if len(starts) else ends[:0]
    return list(zip(starts.tolist(), ends.tolist())) if len(ends) == len(starts) else None


def read_elements(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The text of every object in the JSON array file ``path``: one ``element`` per row.

    The file must hold one array of objects. Unbalanced brackets or quotes, and
    anything but a comma between the elements of a range, fail the query.
    Only single elements and ranges have to fit in memory.
    """
    store, plain = file_system(path)
    size = store.get_file_info(plain).size
    count = max(1, -(-size // range_bytes))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, plain = file_system(path)
        for batch in batches:
            for part in batch["id"]:
                data, slashes = _read(store, plain, part * range_bytes, min(size, (part + 1) * range_bytes))
                places, odd, quotes = brackets(data, slashes)
                step = _NESTING[np.frombuffer(data, np.uint8)[places]].astype(np.int64)
                yield pd.DataFrame({"id": [part], "quotes": [quotes], "outside": [step[~odd].sum()], "inside": [step[odd].sum()]})

    ranges = spark.range(0, count, 1, count)
    sums = ranges.mapInPandas(summed, "id long, quotes long, outside long, inside long").toPandas().sort_values("id")
    begins = [(False, 0)]
    for quotes, outside, inside in zip(sums["quotes"], sums["outside"], sums["inside"]):
        within, depth = begins[-1]
        begins.append((within ^ bool(quotes % 2), depth + int(inside if within else outside)))
    if begins.pop() != (False, 0):
        raise ValueError(f"{path} is not one complete JSON array")

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, plain = file_system(path)
        for batch in batches:
            for part in batch["id"]:
                start, length = part * range_bytes, min(range_bytes, size - part * range_bytes)
                stop, places = start + length, None
                while places is None:
                    data, slashes = _read(store, plain, start, stop)
                    places = elements(data, slashes, length, *begins[part])
                    if places is None and stop >= size:
                        raise ValueError(f"{path} is not an array of objects")
                    stop = min(size, stop + range_bytes)
                gaps = [data[a:b] for (_, a), (b, _) in zip(places, places[1:])]
                opened = data[: places[0][0]].strip(_WHITE) if places else data.strip(_WHITE)[:1]
                if part == 0 and opened not in (b"[", b"") or any(g.strip(_WHITE) != b"," for g in gaps):
                    raise ValueError(f"{path} is not an array of objects")
                yield pd.DataFrame({"element": [data[a:b].decode("utf-8") for a, b in places]}, dtype=object)

    return ranges.mapInPandas(found, "element string")


def read_record_array(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of one JSON array file of any size, with the columns and value rules of the other record readers.

    An element that is not valid JSON fails the query.
    """
    rows = read_elements(spark, path, range_bytes)
    broken = F.raise_error(F.concat(F.lit("not a JSON object: "), F.substring("element", 1, 200)))
    whole = F.when(F.json_object_keys("element").isNotNull(), F.col("element")).otherwise(broken.cast("string"))
    return flatten_elements(rows.select(parsed_record(whole).alias("r")))
