"""WARC archives: what was written comes back, whatever the compression."""

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from lodestar.llm import warc


def test_round_trip(spark, tmp_path):
    big = "é\r\n\r\nWARC/1.1\r\n" * 200
    rows = [(1, "http://a/ b\nc", big), (2, "http://b", big), (3, None, big), (4, "u", "x" * 999), (5, "u", "x" * 999), (6, "u", None), (7, "u", ""), (8, "u", "y" * 200000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    warc.write_archives(warc.with_references(pages), f"{tmp_path}/a b")
    index = warc.normalise(spark, f"{tmp_path}/a b", f"{tmp_path}/new").persist()
    found = {int(r.key): r for r in warc.read_records(index).collect()}
    index.unpersist()
    assert sorted(found) == list(range(1, 9))
    for key, _, html in rows:
        payload = (html or "").encode()
        row = found[key]
        revisit = key in (1, 2)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "3") if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)
    sidecars = "".join(p.read_text() for p in (tmp_path / "new").glob("*.idx"))
    assert len(sidecars.splitlines()) == 8


def test_members_and_damage():
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    two = gzip.compress(record) + gzip.compress(record * 2)
    assert [r.block for r in warc.records(warc._inflated(io.BytesIO(two)))] == [b"abc"] * 3
    assert list(warc.records(iter([]))) == []
    for bad in (record[:-5], b"WARC/1.1\r\n\r\n", b"x"):
        with pytest.raises(ValueError):
            list(warc.records(iter([bad])))
