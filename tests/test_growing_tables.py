"""Work that must stay spread out and bounded as tables grow. The messages and vectors are made up for the tests."""

import os

import numpy as np

from wardstat.operators import models, neighbours
from wardstat.operators.sampling import stratified_split
from wardstat.operators.tfidf import fit_vocabulary, term_counts, term_totals
from wardstat.plans.language import language_detector
from wardstat.sources.tables import SCHEMAS


def test_equal_vectors_share_one_search(spark, monkeypatch):
    rng = np.random.default_rng(5)
    different = rng.normal(size=(40, 3))
    vectors = different[rng.integers(0, 40, 600)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, v array<double>")
    searched, search = [], neighbours._search_cells
    monkeypatch.setattr(neighbours, "_search_cells", lambda asked, held, *rest: searched.append(held.count()) or search(asked, held, *rest))
    found = neighbours.knn_self_join(table, "id", "v", k=3, max_pivots=5, group_rows=10).collect()
    assert searched == [len(np.unique(vectors, axis=0))]
    distances = ((vectors[:, None] - vectors[None]) ** 2).sum(-1)
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :3]
    assert {(r.query_id, r.rank, r.id) for r in found} == {(i, n + 1, j) for i, row in enumerate(nearest.tolist()) for n, j in enumerate(row)}


def test_holdout_rows_are_dealt_over_the_cores(spark, tmp_path):
    rows = spark.range(4500).selectExpr("id", "id % 3 AS label")
    split = stratified_split(rows, ["id"], "label")
    split.write.parquet(f"{tmp_path}/split")
    assert sum(name.endswith(".parquet") for name in os.listdir(f"{tmp_path}/split")) == spark.sparkContext.defaultParallelism
    assert split.where("is_test").count() == 900


def test_term_totals_match_counts_by_document(spark):
    texts = ["the ward was clean the ward was calm", "clean ward", "", None, "calm"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    totals = {r.term: (r.total, r.df) for r in term_totals(docs, "text").collect()}
    assert totals["ward"] == (3, 2) and totals["the ward"] == (2, 1)
    known = fit_vocabulary(term_counts(docs, ["id"], "text"), 100).collect()
    assert {r.term: r.df for r in known} == {term: df for term, (_, df) in totals.items()}


def test_training_rows_fill_several_tasks(spark):
    rows = spark.range(100_000).selectExpr("id AS features", "id % 2 AS label", "repeat('x', 10) AS text")
    dealt = models.fit_input(rows, 100_000)
    assert dealt.columns == ["features", "label"]
    assert dealt.rdd.getNumPartitions() >= 3


def test_language_training_stores_no_ngram_counts(spark, tmp_path):
    texts = {"en": "where is the ward", "ca": "on és la sala"}
    names = SCHEMAS["chats"].fieldNames()
    rows = [{"id": i, "lang": lang, "user_input": f"{texts[lang]} {i}"} for i, lang in enumerate(["en", "ca"] * 20)]
    chats = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS["chats"])
    stored = []
    keep, models.fit_input = models.fit_input, lambda *args, **kwargs: stored.append(args) or keep(*args, **kwargs)
    try:
        found = language_detector(spark, chats, str(tmp_path)).collect()
    finally:
        models.fit_input = keep
    assert not stored
    assert {(r.id % 2, r.detected_lang) for r in found} == {(0, "en"), (1, "ca")}
