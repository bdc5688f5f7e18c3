"""The network fit: right gradients, counted rows, and the round that does best on rows held back."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from wardstat.operators.networks import fit_network, loss_sums
from wardstat.plans import risk_models

SIZES = [2, 5, 4, 2]
N_WEIGHTS = 15 + 24 + 10


def _block(seed: int, n: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    x, held = rng.normal(size=(n, 2)), rng.random(n) < 0.25
    count = rng.integers(1, 4, n)
    return np.column_stack([x, count * ~held, count * held, x[:, 0] * x[:, 1] > 0]).astype(float)


def test_gradient_is_the_slope_of_the_loss():
    blocks, weights = [_block(1, 700), _block(2, 3)], np.random.default_rng(3).normal(size=N_WEIGHTS)
    sums = loss_sums(blocks, weights, SIZES)
    for i in range(N_WEIGHTS):
        nudge = np.eye(N_WEIGHTS)[i] * 1e-5
        slope = (loss_sums(blocks, weights + nudge, SIZES)[-4] - loss_sums(blocks, weights - nudge, SIZES)[-4]) / 2e-5
        assert sums[i] == pytest.approx(slope, abs=1e-4)


def test_counted_rows_equal_repeated_rows():
    block, weights = _block(4, 300), np.random.default_rng(5).normal(size=N_WEIGHTS)
    repeated = np.repeat(block, block[:, 2:4].sum(axis=1).astype(int), axis=0)
    repeated[:, 2:4] = repeated[:, 2:4] > 0
    assert np.allclose(loss_sums([block], weights, SIZES), loss_sums([repeated], weights, SIZES))


def test_fitted_network_learns_a_bent_border(spark):
    rows = spark.createDataFrame(_block(6, 2000).tolist(), "x double, y double, fitted double, kept double, label double")
    rows = rows.select(
        array_to_vector(F.array("x", "y")).alias("features"), "label", (F.col("fitted") + F.col("kept")).alias("n"),
        (F.col("kept") > 0).alias("held"),
    ).repartition(3)
    network = MultilayerPerceptronClassifier(layers=SIZES, maxIter=60, seed=1)
    right = fit_network(network, rows, "n", "held").transform(rows).where("prediction = label").count()
    assert right > 1800


def test_admissions_of_a_patient_are_one_training_row(spark):
    labs = ", ".join(f"{lab} double" for lab in risk_models.RISK_LABS)
    rows = [(1, 1.0, 5.0, None, 1.0, 1.0, 1.0)] * 3 + [(2, 1.0, 5.0, None, 1.0, 1.0, 1.0), (1, 1.0, 6.0, None, 1.0, 1.0, 1.0)]
    found = risk_models.training_rows(spark.createDataFrame(rows, f"subject_id long, label double, {labs}")).collect()
    assert sorted((r["subject_id"], r["glucose"], r["n"]) for r in found) == [(1, 5.0, 3.0), (1, 6.0, 1.0), (2, 5.0, 1.0)]
    assert len({r["held"] for r in found if r["subject_id"] == 1}) == 1
