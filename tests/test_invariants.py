"""Invariants of the sampled, clustered, projected, streamed and trained results."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from wardstat.operators.clustering import dbscan, weighted_points
from wardstat.operators.neighbours import knn_join
from wardstat.plans import chats, language, notes, risk, segments, sentiment, survey, vitals
from wardstat.plans.forecast import vitals_forecast
from wardstat.sources.tables import read_table
from wardstat.streaming import chat_streams


@pytest.fixture(scope="module")
def mid():
    return os.path.join(data_root(), "sf0.01")


def _converged(points: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None):
    weights = np.ones(len(points)) if weights is None else weights
    ks = sorted(set(labels))
    centres = np.array([np.average(points[labels == k], axis=0, weights=weights[labels == k]) for k in ks])
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(points)), [ks.index(k) for k in labels]]
    assert np.all(own <= d.min(axis=1) + 1e-6)
    return len(ks)


def test_patient_kmeans_is_converged(spark, mid, tmp_path):
    feats = segments.read_segment_features(spark, mid)
    got = segments.patient_kmeans(spark, feats, str(tmp_path)).join(feats, "hadm_id").toPandas()
    pts = got[["age_scaled", "gender_scaled"]].to_numpy()
    assert _converged(pts, got["cluster"].to_numpy()) == 4
    assert got.groupby(["age_scaled", "gender_scaled"])["cluster"].nunique().max() == 1


def test_note_clusters_are_converged(spark, mid, tmp_path):
    vec = read_table(spark, mid, "note_vectors")
    got = notes.note_clusters(spark, vec, str(tmp_path)).join(vec, "row_id").toPandas()
    pts = np.stack(got["embedding"].to_numpy()).astype(np.float64)
    assert _converged(pts, got["cluster"].to_numpy()) == 5


def _brute_dbscan(pts: np.ndarray, w: np.ndarray, eps: float, min_size: int) -> np.ndarray:
    d2 = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2)
    near = d2 <= eps * eps
    core = (near * w[None, :]).sum(axis=1) >= min_size
    comp = -np.ones(len(pts), dtype=int)
    c = 0
    for i in range(len(pts)):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for m in np.nonzero(near[j] & core)[0]:
                    if comp[m] < 0:
                        comp[m] = c
                        stack.append(m)
            c += 1
    for i in range(len(pts)):
        if not core[i]:
            cand = np.nonzero(near[i] & core)[0]
            if len(cand):
                comp[i] = comp[cand[np.argmin(d2[i, cand])]]
    return comp


@pytest.mark.parametrize("small_graph_edges", [2_000_000, 0])
def test_density_clusters_match_brute_force(spark, monkeypatch, small_graph_edges):
    from wardstat.operators import clustering

    monkeypatch.setattr(clustering, "SMALL_GRAPH_EDGES", small_graph_edges)
    rng = np.random.default_rng(7)
    blob = np.r_[rng.normal(0, 0.03, (60, 2)), rng.normal(1, 0.03, (40, 2)), rng.uniform(-2, 3, (25, 2))]
    blob = np.r_[blob, blob[:30]]  # repeated points count once each
    df = spark.createDataFrame([(float(x), float(y)) for x, y in blob], "x double, y double")
    pts = weighted_points(df, ["x", "y"])
    got = dbscan(pts, ["x", "y"], 0.1, 20).toPandas()
    ref = _brute_dbscan(got[["x", "y"]].to_numpy(), spark.createDataFrame(got[["x", "y"]]).join(pts, ["x", "y"]).toPandas()
                        .set_index(["x", "y"]).loc[list(map(tuple, got[["x", "y"]].to_numpy()))]["weight"].to_numpy(), 0.1, 20)
    mapping = {}
    for a, b in zip(got["cluster"], ref):
        assert (a == -1) == (b == -1)
        if a >= 0:
            assert mapping.setdefault(a, b) == b
    assert len(set(mapping.values())) == len(mapping) >= 2


def _pca_ref(x: np.ndarray):
    c = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(c.T @ c / len(x))
    axes = vecs[:, np.argsort(vals)[::-1][:2]].T
    for a in axes:
        if a[np.argmax(np.abs(a))] < 0:
            a *= -1
    return c @ axes.T


def test_note_projection_matches_numpy(spark, mid):
    vec = read_table(spark, mid, "note_vectors").where(F.col("embedding").isNotNull())
    got = notes.note_projection(vec).join(vec, "row_id").orderBy("row_id").toPandas()
    ref = _pca_ref(np.stack(got["embedding"].to_numpy()).astype(np.float64))
    scale = np.abs(ref).max()
    assert np.allclose(got[["pc1", "pc2"]].to_numpy(), ref, atol=1e-6 * scale)


def test_knn_join_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    corpus = rng.normal(size=(300, 8))
    corpus[5] = corpus[4]  # an exact duplicate
    queries = rng.normal(size=(40, 8))
    c = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(corpus)], "id long, v array<double>")
    q = spark.createDataFrame([(1000 + i, v.tolist()) for i, v in enumerate(queries)], "id long, v array<double>")
    got = knn_join(q, c, "id", "v", k=3, max_pivots=9, group_rows=50).orderBy("query_id", "rank").toPandas()
    d = ((queries[:, None, :] - corpus[None, :, :]) ** 2).sum(axis=2)
    want = [(1000 + i, r + 1, int(j)) for i in range(40) for r, j in enumerate(np.lexsort((np.arange(300), d[i]))[:3])]
    assert list(zip(got["query_id"], got["rank"], got["id"])) == want


def test_holdouts(spark, mid):
    adm = read_table(spark, mid, "admissions")
    a = risk.patient_holdout_split(adm).toPandas().sort_values("subject_id")
    b = risk.patient_holdout_split(adm.repartition(5)).toPandas().sort_values("subject_id")
    assert a["is_test"].tolist() == b["is_test"].tolist() and 0.1 < a["is_test"].mean() < 0.3
    fb = survey.labelled_feedback(read_table(spark, mid, "survey"))
    split = survey.stratified_holdout(fb).toPandas()
    for _, g in split.groupby("sentiment"):
        assert abs(g["is_test"].sum() - 0.2 * len(g)) <= 1


def test_note_sample(spark, mid):
    nt = read_table(spark, mid, "notes")
    a = notes.note_sample(nt, 100).toPandas()
    b = notes.note_sample(nt.repartition(3), 100).toPandas()
    assert len(a) == 100 and a["row_id"].is_unique and sorted(a["row_id"]) == sorted(b["row_id"])
    assert notes.note_sample(nt, 10**6).count() == nt.count()


def test_relational_plans_have_no_python(spark, mid):
    for df in (chats.chat_sentiment_counts(read_table(spark, mid, "chats")),
               vitals.vitals_windows(read_table(spark, mid, "vitals")),
               risk.read_risk_dataset(spark, mid)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_results_survive_repartition(spark, mid):
    ch = read_table(spark, mid, "chats")
    a = sorted(chats.top_words(ch).collect())
    b = sorted(chats.top_words(ch.repartition(11)).collect())
    assert a == b


def test_streams_restart_and_equal_batch(spark, mid, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = chat_streams.stream_sentiment_totals(spark, chat_streams.chat_stream(spark, mid), out, ckpt)
    again = chat_streams.stream_sentiment_totals(spark, chat_streams.chat_stream(spark, mid), out, ckpt)
    batch = chats.chat_sentiment_counts(read_table(spark, mid, "chats")).drop("rank")
    assert sorted(first.collect()) == sorted(again.collect()) == sorted(batch.collect())


def test_stream_triage_exactly_once_across_new_files(spark, mid, tmp_path):
    src = tmp_path / "src"
    ch = read_table(spark, mid, "chats")
    ch.where(F.col("id") % 2 == 0).write.mode("append").parquet(str(src))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def stream():
        return chat_streams.chat_stream(spark, str(src), name="*")

    chat_streams.stream_message_triage(spark, stream(), out, ckpt)
    ch.write.mode("append").parquet(str(src))  # every row again, plus the odd ids
    got = chat_streams.stream_message_triage(spark, stream(), out, ckpt)
    assert got.count() == got.select("id").distinct().count()
    want = chats.conform_chats(ch).where(F.trim(F.coalesce("user_input", F.lit(""))) != "").count()
    assert got.count() == want


def test_chat_models_meet_quality(spark, mid, tmp_path):
    ch = read_table(spark, mid, "chats")
    scored = sentiment.chat_sentiment_model(spark, ch, str(tmp_path / "s")).toPandas()
    probs = scored[["p_negative", "p_neutral", "p_positive"]].sum(axis=1)
    assert np.allclose(probs, 1, atol=1e-6)
    report = spark.read.parquet(str(tmp_path / "s" / "report")).toPandas().set_index("class")
    assert report.loc["weighted avg", "f1"] > 0.5
    langs = language.language_detector(spark, ch, str(tmp_path / "l")).toPandas()
    conf = chats.conform_chats(ch).select("id", "lang_norm").toPandas()
    test = langs[langs["is_test"]].merge(conf, on="id")
    assert (test["detected_lang"] == test["lang_norm"]).mean() >= 0.95


def test_forecast_beats_mean(spark, mid, tmp_path):
    vt = read_table(spark, mid, "vitals")
    out = vitals_forecast(spark, vt, str(tmp_path)).toPandas()
    assert np.isfinite(np.stack(out["next"].to_numpy())).all()
    m = spark.read.parquet(str(tmp_path / "holdout_metrics")).collect()[0]
    assert m.r2 > 0.7


def test_saved_sentiment_model_reloads(spark, mid, tmp_path):
    from pyspark.ml import PipelineModel

    sv = read_table(spark, mid, "survey")
    sentiment.sentiment_training(spark, sv, str(tmp_path))
    model = PipelineModel.load(str(tmp_path / "model"))
    saved = spark.read.parquet(str(tmp_path / "holdout_predictions"))
    again = sentiment.predict_classes(model, saved.drop("predicted")).select(*survey.KEY, "predicted")
    assert saved.count() > 0
    assert sorted(again.collect()) == sorted(saved.select(*survey.KEY, "predicted").collect())
    report = spark.read.parquet(str(tmp_path / "report")).toPandas().set_index("class")
    assert report.loc["weighted avg", "support"] == saved.count()



def test_daily_stream_with_lateness_bound(spark, mid, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = chat_streams.daily_counts_stream(chat_streams.chat_stream(spark, mid), "3650 days").writeStream.outputMode(
        "append").format("parquet").option("path", out)
    chat_streams.run_available(q, ckpt)
    bounded = {r.date: r["count"] for r in spark.read.parquet(out).collect()}
    batch = {r.date: r["count"] for r in chat_streams.stream_daily_chat_counts(
        spark, chat_streams.chat_stream(spark, mid), str(tmp_path / "o2"), str(tmp_path / "c2")).collect()}
    assert set(bounded) <= set(batch) and all(bounded[d] <= batch[d] for d in bounded)
