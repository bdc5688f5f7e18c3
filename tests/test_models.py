"""Trained models: reported metrics recompute from stored predictions and meet their bars."""

import os

import numpy as np
import pandas as pd
import pytest

from conftest import data_root
from wardstat.plans import multimodal, risk, risk_models, stay_models, stays
from wardstat.sources.tables import read_table


@pytest.fixture(scope="module")
def mid():
    return os.path.join(data_root(), "sf0.01")


def _auc(scores: np.ndarray, labels: np.ndarray) -> float:
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_diabetes_models(spark, mid, tmp_path):
    path = str(tmp_path)
    metrics = risk_models.train_risk_models(spark, risk.read_risk_dataset(spark, mid), path).toPandas().set_index("model")
    for name in risk_models.MODEL_NAMES:
        p = spark.read.parquet(f"{path}/predictions/{name}").toPandas()
        t, y = p["label"].to_numpy().astype(int), p["predicted"].to_numpy()
        assert metrics.loc[name, "n_test"] == len(p)
        assert metrics.loc[name, "accuracy"] == pytest.approx((t == y).mean())
        tp, fp, fn = ((t == 1) & (y == 1)).sum(), ((t == 0) & (y == 1)).sum(), ((t == 1) & (y == 0)).sum()
        assert metrics.loc[name, "f1"] == pytest.approx(2 * tp / (2 * tp + fp + fn))
        assert metrics.loc[name, "auc"] == pytest.approx(_auc(p["score"].to_numpy(), t))
        assert metrics.loc[name, "auc"] > 0.6
    imp = risk_models.feature_importance(spark, path).toPandas()
    for name, g in imp.groupby("model"):
        assert g["rank"].tolist() == list(range(1, len(g) + 1))
    boosted = imp[imp["model"] == "boosted_trees"]
    assert (boosted["importance"] >= 0).all() and boosted["importance"].sum() <= 1 + 1e-9
    assert boosted.iloc[0]["feature"] == "glucose"


def test_stay_models(spark, mid, tmp_path):
    path = str(tmp_path)
    ds = stays.los_dataset(read_table(spark, mid, "admissions"), read_table(spark, mid, "patients"))
    metrics = stay_models.train_stay_models(spark, ds, path).toPandas().set_index("model")
    n_holdout = spark.read.parquet(f"{path}/split").where("is_test").count()
    for name in ("linear", "forest"):
        p = spark.read.parquet(f"{path}/predictions/{name}").toPandas()
        e = p["label"] - p["prediction"]
        assert metrics.loc[name, "n_test"] == n_holdout == len(p)
        assert metrics.loc[name, "mae"] == pytest.approx(e.abs().mean())
        assert metrics.loc[name, "rmse"] == pytest.approx(np.sqrt((e**2).mean()))
        sst = ((p["label"] - p["label"].mean()) ** 2).sum()
        assert metrics.loc[name, "r2"] == pytest.approx(1 - (e**2).sum() / sst)
    assert metrics.loc["forest", "r2"] > 0.02


def test_multimodal_models(spark, mid, tmp_path):
    ds = multimodal.multimodal_dataset(*[read_table(spark, mid, n) for n in ("notes", "note_vectors", "vitals")])
    scored = multimodal.train_multimodal(spark, ds, str(tmp_path)).toPandas()
    truth = ds.select("patient_id", "risk").toPandas()
    assert len(scored) == 2 * len(truth)
    probs = scored[list(multimodal.RISK_CLASSES)].sum(axis=1)
    assert np.allclose(probs, 1, atol=1e-6)
    merged = scored.merge(truth, on="patient_id")
    for name, g in merged[merged["is_test"] & merged["risk"].notna()].groupby("model"):
        majority = g["risk"].value_counts(normalize=True).max()
        assert (g["predicted"] == g["risk"]).mean() >= majority + 0.1
    assert pd.notna(spark.read.parquet(str(tmp_path / "auc" / "forest")).toPandas()["auc"]).all()
