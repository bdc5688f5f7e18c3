"""Stages of the corpus pipeline on odd tables. The texts are made up for the tests."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, dropped_id int, kept string"
WORDS = "ward nurse chart fever pulse renal acute blood tests after night daily stable".split()


def prose(seed, n=40):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i)) for i in range(6)] + [(6, prose(1)), (1, prose(1)), (1, prose(1)), (7, None), (8, "12 34 !"), (9, "")]
    return spark.createDataFrame([(i, t, None, "web", len(t or ""), 5, "x") for i, t in rows], SCHEMA)


def test_documents_of_unknown_language_stay(spark, docs):
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in found.collect()) == [0, 1, 1, 1, 2, 3, 4, 5, 6]


def test_one_row_of_each_group_stays(spark, docs):
    found = corpus_pipeline.drop_near_duplicates(spark, docs.filter("doc_id < 7"), "")
    assert found.columns == docs.columns
    assert sorted(r["doc_id"] for r in found.collect()) == [0, 1, 2, 3, 4, 5]


def test_stages_on_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert stage(spark, docs.limit(0), "").count() == 0
