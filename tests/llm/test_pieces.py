"""Piece encoding against the model's own library, and against trying every split."""

import os
import random

import pytest
import sentencepiece

from lodestar.llm.pieces import Encoder, Vocabulary, decoded, encode_documents, read_vocabulary, ship_model


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


TEXTS = [
    "", " ", "  two  spaces ", "Hello world, 1234.5!!\n\n\tif x == y:\r\n", "naïve Ünïcode 你好 😀 \u0007 \u200b", "<s> <0x41> </s>",
    "a" * 300, "internationalization " * 30, "=" * 90 + "-" * 70, "ééé\u0301 ﬁ", "supercalifragilisticexpialidocious" * 4,
]


def test_same_ids_as_the_library(path):
    model, encoder = sentencepiece.SentencePieceProcessor(model_file=path), Encoder(read_vocabulary(path))
    rng = random.Random(8)
    pieces = [model.id_to_piece(i).replace("\u2581", " ") for i in range(259, 32000)]
    texts = TEXTS + ["".join(rng.choices(pieces, k=40)) for _ in range(300)]
    texts += ["".join(rng.choices("etaoinshrdlu ETA.,'", k=200)) for _ in range(100)]
    ids = [i.tolist() for i in encoder.encode(texts)]
    for text, got in zip(texts, ids, strict=True):
        assert got == model.encode(text), text
        assert encoder.decode(got) == text


def test_unigram_scores():
    """The pieces and scores are made up for the test."""
    rng = random.Random(9)
    pieces = ["<unk>", "\u2581", *"abc", *{"".join(rng.choices("abc", k=rng.randrange(2, 5))) for _ in range(25)}]
    scores = [-rng.random() * len(p) ** 0.5 - 0.01 for p in pieces]
    encoder = Encoder(Vocabulary(pieces, scores, False))

    def best(text):
        if not text:
            return 0.0
        return max(scores[pieces.index(text[:n])] + best(text[n:]) for n in range(1, 5) if text[:n] in pieces)

    for text in ("".join(rng.choices("abc", k=9)) for _ in range(50)):
        ids = encoder.encode([text])[0].tolist()
        assert encoder.decode(ids) == text
        assert sum(scores[i] for i in ids) == pytest.approx(best("\u2581" + text))


def test_documents(spark, path):
    docs = spark.createDataFrame([(1, "A b"), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: (r.piece_ids, r.decoded_text) for r in encode_documents(docs, path).collect()}
    assert rows[2] == (None, None) and rows[3] == ([], "") and rows[1][1] == "A b"


def test_clashing_columns_and_stored_ids(spark, path):
    docs = spark.createDataFrame([(1, "A b", "x", 5), (1, "A b", None, None)], "row long, text string, coded string, piece_ids int")
    rows = encode_documents(docs, path)
    assert rows.columns == ["row", "text", "coded", "piece_ids", "decoded_text"]
    again = rows.select("coded", "decoded_text", decoded(ship_model(spark, path), "piece_ids").alias("again")).collect()
    assert sorted(map(tuple, again), key=str) == [("x", "A b", "A b"), (None, "A b", "A b")]
    assert encode_documents(docs.limit(0), path).count() == 0
