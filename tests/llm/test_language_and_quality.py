"""Classifiers: held-out accuracy on the test tables, and decoding against every possible labelling."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from docshelf.llm import language, quality
from tests.llm.helpers import ODD, by_id, documents

ENGLISH = "the house is on the hill and the people think that this weather will be with them"
GERMAN = "das Haus steht auf dem Berg und die Leute denken dass dieses Wetter bei ihnen bleibt"
RUSSIAN = "дом стоит на горе и люди думают что эта погода останется с ними"


def small_model(spark):
    rows = [(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, RUSSIAN, "ru"), (4, "no label", None)]
    return language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_decoding_is_the_best_labelling():
    rng = np.random.default_rng(1)
    sizes = np.array([1, 5, 3])
    starts = np.array([0, 1, 6])
    scores = rng.normal(size=(9, 3)) * 3
    got = language.decode(scores, starts, sizes, 2.0)
    for start, size in zip(starts, sizes):
        def worth(labels):
            return sum(scores[start + i][x] for i, x in enumerate(labels)) - 2.0 * sum(
                a != b for a, b in zip(labels, labels[1:]))

        best = max(product(range(3), repeat=int(size)), key=worth)
        assert tuple(got[start:start + size]) == best


def test_mixed_text_has_spans(spark):
    text = f"{ENGLISH}. {GERMAN}! {RUSSIAN}"
    row = by_id(language.identify(documents(spark, [(1, text)]), small_model(spark)))[1]
    assert [s.lang for s in row.spans] == ["en", "de", "ru"]
    assert [text[s.start:s.end] for s in row.spans] == [ENGLISH, GERMAN, RUSSIAN]


def test_language_odd_rows(spark):
    docs = documents(spark, ODD)
    found = language.identify(docs, small_model(spark))
    assert found.count() == len(ODD)
    got = by_id(found)
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[4].lang_pred == "en"
    assert got[1].score == 0 and got[1].spans == []
    assert language.identify(docs.limit(0), small_model(spark)).count() == 0
    untrained = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, untrained).collect()} == {"und"}


def test_long_text_is_scored_in_pieces(monkeypatch, spark):
    texts = [ENGLISH * 3, None, GERMAN * 2, "x" * 300]
    monkeypatch.setattr(language, "BLOCK_CHARS", 100)
    pieces = [p for block in language.blocks(texts) for p in block]
    for number, text in enumerate(texts):
        own = [(start, piece) for n, start, piece in pieces if n == number]
        assert "".join(piece for _, piece in own) == (text or "")
        assert all(text[start:start + len(piece)] == piece for start, piece in own)


def test_held_out_languages(spark, tables):
    found = language.document_languages(spark, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    right = found.filter("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_held_out_quality(spark, tables):
    found = quality.document_quality(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = found.filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_quality_odd_rows(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(4, 1), (6, 0), (None, 1), (7, None)], "doc_id long, label int")
    model = quality.train(docs, labels)
    rows = quality.score(docs, model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    got = {r.doc_id: r.score for r in rows}
    assert got[4] > got[6]
    assert quality.score(docs.limit(0), model).count() == 0
    blank = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.score(docs, blank).collect()} == {0.5}


def test_terms_do_not_depend_on_neighbouring_texts():
    classes = quality.character_classes()
    texts = ["same", "same same", None, "A!! b", "b"]
    together = quality.term_counts(texts, classes)
    assert (together == np.concatenate([quality.term_counts([t], classes) for t in texts])).all()


def test_more_languages_than_a_byte_holds():
    scores = np.full((900, 300), -5.0)
    scores[np.arange(900), np.arange(900) // 3] = 0.0
    labels = language.decode(scores, np.arange(0, 900, 3), np.full(300, 3), 2.0)
    assert labels.tolist() == [i // 3 for i in range(900)]
