"""Every query over training data, and the whole pipeline, on a small folder of tables with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodestar.llm import queries

DOCUMENTS = [
    queries.near_duplicate_documents,
    queries.document_quality,
    queries.document_toxicity,
    queries.documents_without_repeated_lines,
    queries.document_shards,
    queries.shared_passages,
    queries.linked_documents,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: good and junk ones, copies, a leaked benchmark item, nulls, empty texts and repeated rows."""
    rng, root = random.Random(41), str(tmp_path_factory.mktemp("tables"))
    words = lambda n: " ".join("".join(rng.choices("aeioutrnsl", k=rng.randrange(2, 9))) for _ in range(n))
    item = words(30)
    texts = [words(60) + "\n" + words(40) for _ in range(80)]
    junk = [" ".join(["$$$ ###"] * 40) + words(5) for _ in range(30)]
    docs = list(enumerate([*texts, *junk, texts[0], texts[1] + " end", words(20) + " " + item + " " + words(20), None, ""]))
    labels = [(i, int(i < 80), int(i % 7 == 0)) for i in range(110)]
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in docs] + [(5, texts[5], "en", None, len(texts[5]))]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([*labels, (114, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item), (2, None), (3, "")], "item_id long, text string"),
        "pages": ([(1, "u", "<p>" * 400), (2, "u", "<p>" * 400), (3, None, None), (4, "u", "")], "page_id long, url string, html string"),
        "embeddings": ([(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(40)] + [(40, None), (41, [None] * 8)], "vec_id long, embedding array<float>"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("query", DOCUMENTS, ids=lambda q: q.__name__)
def test_every_row_of_documents_is_returned(spark, folder, query):
    ids = [r.doc_id for r in query(spark, folder).select("doc_id").collect()]
    assert sorted(ids) == sorted([*range(115), 5])


def test_copies_and_leaks_are_found(spark, folder):
    for query in (queries.near_duplicate_documents, queries.linked_documents):
        group = {r.doc_id: r.component_id for r in query(spark, folder).collect()}
        assert group[110] == 0 and group[2] == 2
    assert [r.doc_id for r in queries.benchmark_leaks(spark, folder).collect()] == [112]
    best = queries.documents_for_items(spark, folder).where("rank = 1").collect()
    assert [(r.item_id, r.doc_id) for r in best] == [(1, 112)]


def test_pages_and_vectors(spark, folder):
    pages = {r.page_id: (r.record_type, r.refers_to) for r in queries.archived_pages(spark, folder).collect()}
    assert pages == {1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None)}
    found = queries.most_similar_vectors(spark, folder).groupBy("query_id").agg(F.max("rank").alias("n")).collect()
    assert sorted(map(tuple, found)) == [(0, 20), (20, 20)]


def test_pipeline(spark, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # Junk and the leaked item are gone. The copy of document 0 has lost all its lines, and of the
    # documents without text, which are near-duplicates of each other, the first one stays.
    assert set(rows) == {*range(80), 110} and rows[110].text == ""
    assert all("$" not in r.text for r in rows.values())
