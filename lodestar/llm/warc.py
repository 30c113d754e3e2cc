"""Writing pages as WARC archives, normalising their compression, and reading them back."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.storage import file_system

#: Payloads of at least this many bytes are stored once; repeats refer to the first.
LEAST_SHARED_BYTES = 1000
_CHUNK = 1 << 20
_LINE = "\r\n"


def with_references(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``(key, url, html, digest, refers_to)`` of every page.

    ``refers_to`` is the largest key among the pages with the same payload,
    and null where the page is that one or its payload is small. Null html is
    an empty payload. Only keys and digests are shuffled to find it, combined
    within each task first.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col("url"), body.alias("html"), F.sha1(body.cast("binary")).alias("digest"))
    large = F.octet_length("html") >= LEAST_SHARED_BYTES
    shared = rows.where(large).groupBy("digest").agg(F.max("key").alias("newest"), F.count(F.lit(1)).alias("pages"))
    shared = shared.where("pages > 1").select(F.col("digest").alias("same"), "newest")
    refers = F.when(F.col("newest") != F.col("key"), F.col("newest")).alias("refers_to")
    return rows.join(shared, large & (F.col("digest") == F.col("same")), "left").select("key", "url", "html", "digest", refers)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one WARC record per row of :func:`with_references` as gzip archives under ``folder``.

    Spark's text writer compresses each file as one stream. A record ends
    with two line breaks, which is the writer's line separator, so the files
    are whole WARC archives on any file system that Spark can write to.
    """
    revisit = F.col("refers_to").isNotNull()
    kind = F.when(revisit, "revisit").otherwise("response")
    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit(_LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])), size, F.lit(_LINE * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    record = F.concat_ws(
        _LINE,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
        F.concat(F.lit(_LINE), block),
    )
    writer = pages.select(record.alias("value")).write.option("lineSep", _LINE * 2).option("compression", "gzip")
    writer.mode("errorifexists").text(folder)


class Record(NamedTuple):
    """One WARC record: its header fields, names in lower case, and its block."""

    header: dict[str, str]
    block: bytes
    raw: bytes


def records(chunks: Iterator[bytes]) -> Iterator[Record]:
    """Split an uncompressed WARC stream into records, holding one record at a time.

    Raises ``ValueError`` where a record is cut off or has no length.
    """
    held = bytearray()
    chunks = iter(chunks)

    def more() -> bool:
        chunk = next(chunks, None)
        held.extend(chunk or b"")
        return chunk is not None

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0 and more():
            pass
        if not held:
            return
        lines = bytes(held[: max(end, 0)]).decode("utf-8", "surrogateescape").split(_LINE)
        header = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        if end < 0 or not header.get("content-length", "").isdigit():
            raise ValueError("not a whole WARC record")
        stop = end + 4 + int(header["content-length"])
        while len(held) < stop + 4 and more():
            pass
        if held[stop : stop + 4] != b"\r\n\r\n":
            raise ValueError("a WARC record is cut off")
        raw = bytes(held[: stop + 4])
        del held[: stop + 4]
        yield Record(header, raw[end + 4 : stop], raw)


def _inflated(source: BinaryIO) -> Iterator[bytes]:
    """Inflate a gzip file of one or many members in bounded pieces."""
    inflate = zlib.decompressobj(31)
    data = source.read(_CHUNK)
    while data:
        yield inflate.decompress(data, _CHUNK)
        if inflate.eof:
            data = inflate.unused_data or source.read(_CHUNK)
            inflate = zlib.decompressobj(31)
        else:
            data = inflate.unconsumed_tail or source.read(_CHUNK)


def normalise_archive(path: str, folder: str) -> list[tuple[str, int, int, str]]:
    """Rewrite one gzip archive with a gzip member of its own for every record.

    The file is inflated once, as a stream. The new archive and its sidecar
    index, a ``.idx`` file with one line ``offset length record-id`` per
    record, get names of their own in each attempt, so a repeated or
    speculative task never meets half-written files. Returns the index.
    """
    store, source = file_system(path)
    target, place = file_system(folder)
    name = f"{posixpath.basename(source).split('.')[0]}-{uuid.uuid4().hex}"
    target.create_dir(place, recursive=True)
    index, offset = [], 0
    with store.open_input_stream(source, compression=None) as raw, target.open_output_stream(f"{place}/{name}.warc.gz", compression=None) as out:
        for record in records(_inflated(raw)):
            squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = squeeze.compress(record.raw) + squeeze.flush()
            out.write(member)
            index.append((f"{folder}/{name}.warc.gz", offset, len(member), record.header.get("warc-record-id", "")))
            offset += len(member)
    with target.open_output_stream(f"{place}/{name}.idx", compression=None) as out:
        out.write("".join(f"{at} {size} {record_id}\n" for _, at, size, record_id in index).encode())
    return index


def normalise(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Normalise all archives under ``archives`` into ``folder``, one task per few files.

    Returns the offset index ``(path, offset, length, record_id)`` of all
    records; computing it writes the files.
    """

    def rewritten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                yield pd.DataFrame(normalise_archive(path, folder), columns=["path", "offset", "length", "record_id"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archives).select("path")
    return files.mapInPandas(rewritten, "path string, offset long, length long, record_id string")


def _page(urn: str | None) -> str | None:
    return urn[len("<urn:page:") : -1] or None if urn else None


def read_records(index: DataFrame) -> DataFrame:
    """Read records at their offsets: ``(key, payload_bytes, payload_digest, record_type, refers_to, payload)``.

    Keys are text. The digest of a stored payload is computed anew and must
    match its header; a revisit gives the full payload's length and digest
    from its headers and has a null payload.
    """

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, entries in batch.groupby("path"):
                store, source = file_system(path)
                rows, held = [], 0
                with store.open_input_file(source) as archive:
                    for entry in entries.sort_values("offset").itertuples():
                        archive.seek(entry.offset)
                        (record,) = records(iter([zlib.decompress(archive.read(entry.length), 31)]))
                        head, _, payload = record.block.partition(b"\r\n\r\n")
                        kind, digest = record.header["warc-type"], record.header["warc-payload-digest"].removeprefix("sha1:")
                        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"the payload of {entry.record_id} does not match its digest")
                        size = int(head.rpartition(b":")[2])
                        refers = _page(record.header.get("warc-refers-to"))
                        rows.append((_page(entry.record_id), size, digest, kind, refers, payload if kind == "response" else None))
                        held += len(payload)
                        if held > 16 * _CHUNK:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    names = ["key", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    schema = "key string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
    return index.mapInPandas(parsed, schema)
