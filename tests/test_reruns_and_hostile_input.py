"""Reruns see replaced input, and awkward text, keys, folders and ids give right results."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from lodestar.functions.text import unicode_lower
from lodestar.operators.closest_pairs import closest_pairs
from lodestar.sources import json_records
from lodestar.sources.text import read_whole_files


def test_final_sigma_after_many_ignorable_characters(spark):
    text = spark.createDataFrame([("Α" + "'" * 500 + "Σ ΣΑΣ'Σ",)], "t string")
    assert text.select(unicode_lower(F.col("t"))).first()[0] == "α" + "'" * 500 + "ς σασ'ς"


def test_schema_covers_repeated_keys_and_odd_names(spark):
    body = '[{"a":1,"a":2.5,"b":true,"note: INT":1},{"c":"x"}]'
    rows = json_records.infer_body_schema(spark.createDataFrame([(body,)], "body string")).collect()
    assert dict(rows) == {"a": "double", "b": "boolean", "note: INT": "bigint", "c": "string"}
    plain = spark.createDataFrame([('[{"note: INT":1}]',)], "body string")
    assert dict(json_records.infer_body_schema(plain).collect()) == {"note: INT": "bigint"}


def test_relative_names_for_awkward_folders(spark, tmp_path, monkeypatch):
    folder = tmp_path / "a b+c%20 é"
    (folder / "in ner").mkdir(parents=True)
    (folder / "in ner" / "x+y %é.json").write_text("[]")
    for spelled in (str(folder), f"file:{folder}", f"{folder}/"):
        assert [r.file_name for r in read_whole_files(spark, spelled).collect()] == ["in ner/x+y %é.json"]


def test_one_id_at_many_places(spark):
    """Made-up points: one id at 20,000 places of a small area, with a few others among them."""
    rng = random.Random(4)
    rows = [("7" if i % 4000 else str(i + 100), "n", str(rng.random() / 5), str(rng.random() / 5)) for i in range(20000)]
    table = spark.createDataFrame(rows, "id string, name string, reclat string, reclong string")
    others = [r for r in rows if r[0] != "7"]
    found = closest_pairs(table, k=3).collect()
    near = sorted(
        (float(a[2]) - float(b[2])) ** 2 + (float(a[3]) - float(b[3])) ** 2 for a in others for b in rows if a[0] != b[0]
    )
    assert [round(r.distance / 111.1949, 4) for r in found] == [round(d**0.5, 4) for d in near[:3]]
