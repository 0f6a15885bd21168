"""Stages of the corpus pipeline on small documents invented here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, rest string, size long, copies long, id long, _lang string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(100, 60)
    texts = {
        1: prose(1, 80), 2: prose(1, 80), 3: prose(3, 40) + " \ufffd \x1a1 " + shared, 4: shared + " " + prose(4, 40),
        5: None, 6: "", 7: "123 456", 8: prose(8, 50),
    }
    rows = [(k, t, "ab"[k % 2], "en", len(t or ""), f"rest {k}", -k, -k, -k, f"lang {k}") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def unchanged(rows) -> bool:
    return all((r.rest, r.size, r.copies, r.id, r._lang) == (f"rest {r.doc_id}", *[-r.doc_id] * 3, f"lang {r.doc_id}") for r in rows)


def test_each_stage_keeps_the_other_documents_and_all_columns(spark, docs):
    known = corpus_pipeline.known_language(spark, docs, "")
    distinct = corpus_pipeline.one_of_each(spark, docs, "")
    shorter = corpus_pipeline.without_repeats(spark, docs, "")
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    for out in (known, distinct, shorter, mixed):
        assert out.columns == docs.columns and unchanged(out.collect())
    assert {r.doc_id for r in known.collect()} == {1, 2, 3, 4, 8}
    assert {r.doc_id for r in distinct.collect()} == {1, 3, 4, 5, 6, 7, 8}
    texts = {r.doc_id: r.text for r in shorter.collect()}
    assert set(texts) == {3, 4, 5, 6, 7, 8}
    assert texts[3].startswith(prose(3, 40) + " \ufffd \x1a1") and prose(100, 60) not in texts[3]


def test_stages_take_an_empty_table(spark, docs):
    none = docs.where("false")
    for _, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, none, "").collect() == []
