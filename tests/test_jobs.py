"""The two batch jobs write whole outputs and a rerun replaces them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestar.plans import jobs


def test_failed_output_changes_no_table(spark, tmp_path):
    out = str(tmp_path / "failing")
    good = spark.range(5).withColumnRenamed("id", "n")
    bad = spark.range(5).select(F.raise_error(F.lit("output cannot be computed")).alias("n"))
    with pytest.raises(Exception, match="output cannot be computed"):
        jobs.publish(spark, {"publish_good": good, "publish_bad": lambda: bad}, out)
    assert not spark.catalog.tableExists("publish_good")
    report = dict(jobs.publish(spark, {"publish_good": good, "publish_other": lambda: good}, out).collect())
    assert report == {"publish_good": 5, "publish_other": 5}
    assert sorted(r.n for r in spark.table("publish_good").collect()) == [0, 1, 2, 3, 4]


def test_rerun_moves_the_table_to_the_new_run(spark, tmp_path):
    out = str(tmp_path / "swap")
    jobs.publish(spark, {"publish_swap": spark.range(3)}, out, run_id="first")
    jobs.publish(spark, {"publish_swap": spark.range(5)}, out, run_id="second")
    assert spark.table("publish_swap").count() == 5
    location = spark.sql("DESCRIBE TABLE EXTENDED publish_swap").where("col_name = 'Location'").first().data_type
    assert location.rstrip("/").endswith("publish_swap/run=second")
    jobs.publish(spark, {"publish_swap": spark.range(2).selectExpr("cast(id as string) as label")}, out, run_id="third")
    assert [tuple(r) for r in spark.table("publish_swap").orderBy("label").collect()] == [("0",), ("1",)]


def test_clean_records_job_gives_every_reason(spark, tmp_path):
    """Made-up records: one clean, one equal to it once typed, and some with faults."""
    rows = [
        ("1", "Ae", "L5", " 2.50", "fell ", "1999-01-01", "10", "20", ([20.0, 10.05],)),
        ("1", "Ae", "L5", "2.5", "Fell", "1999", "10.0", "2e1", None),
        ("2", None, None, None, None, None, None, None, None),
        ("3", "Be", "L5", "12 g", "Seen", "19999", "91", "NaN", None),
        ("4", "Ce", "L5", "1", "Found", "2001", "10", "20", ([20.2, 10.0],)),
        ("5", "De", "L5", "inf", "\u00a0FOUND\n", "2001\n", "", "-180", ([None, 10.0],)),
    ]
    columns = "id string, name string, recclass string, mass string, fall string, year string, reclat string, reclong string, geolocation struct<coordinates: array<double>>"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "impact_records.parquet"))
    for _ in range(2):
        clean = jobs.clean_records_job(spark, str(tmp_path), output_root=str(tmp_path / "out"))
        assert sorted(map(tuple, clean.collect())) == [
            ("1", "Ae", "L5", 2.5, "Fell", 1999, 10.0, 20.0),
            ("2", None, None, None, None, None, None, None),
        ]
        refused = spark.table("refused_records")
        assert refused.columns[:-1] == [c.split()[0] for c in columns.split(", ")]
        assert {r.id: len(r.reasons) for r in refused.collect()} == {"3": 5, "4": 1, "5": 3}
