"""Next-reading forecaster for vital signs: a robust linear autoregression on ten readings.

Windows come from ``vitals_windows``; channels are min-max scaled with bounds fitted on training patients
(about 80%). One linear model per channel predicts the next reading from all sixty scaled inputs. Each
patient's latest window is then forecast and returned to original units.

Readings carry rare tenfold spikes. A reading above ``SPIKE`` times the median of its channel in the window is no
measurement: as an input it counts as missing, which the median stands for, and as the truth of a holdout window
it isn't scored, as nobody can foresee it. Spikes among the training targets are weighed down by the
fit itself (Huber's loss).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators import models as M
from wardstat.operators.metrics import multi_output_regression
from wardstat.operators.robust import huber_fit
from wardstat.operators.sampling import split_by_key
from wardstat.operators.scaling import fit_minmax, stats_table
from wardstat.plans.vitals import CHANNELS, WINDOW, complete_readings, latest_window, vitals_windows
from wardstat.session import fitted_dir, path_exists
from wardstat.sources.sinks import write_and_read
from wardstat.sources.tables import read_table

SEED = 42
SPIKE = 3


def _channel(i: int) -> Column:
    return F.transform("seq", lambda reading: reading[i])


def _median(values: Column) -> Column:
    """Median of the ``WINDOW`` values of a channel."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.lit((WINDOW - 1) // 2)) + F.get(ordered, F.lit(WINDOW // 2))) / 2


def window_features(lo: list[float], span: list[float]) -> Column:
    """The scaled readings of ``seq``, channel by channel, with the median in place of spikes."""

    def steady(i: int) -> Column:
        scaled = lambda x: (x - lo[i]) / span[i]
        return C.let(_median(_channel(i)), lambda m: F.transform(_channel(i), lambda x: scaled(F.when(x > SPIKE * m, m).otherwise(x))))

    return F.concat(*[steady(i) for i in range(len(CHANNELS))])


def foreseeable(target: str = "target") -> Column:
    """The target reading with null for spikes."""
    return F.array(*[F.when(F.col(target)[i] <= SPIKE * _median(_channel(i)), F.col(target)[i]) for i in range(len(CHANNELS))])


def vitals_forecast(spark: SparkSession, vitals: DataFrame, path: str) -> DataFrame:
    """Forecast of every patient's next reading (with at least ten complete readings).

    The windows, scaling bounds, model weights, holdout predictions and metrics are written to ``path``.
    """
    wins = split_by_key(vitals_windows(vitals), ["patient_id"], 0.2, SEED)
    wins = write_and_read(spark, wins, f"{path}/windows")
    train_patients = wins.where(~F.col("is_test")).select("patient_id").distinct()
    bounds = fit_minmax(complete_readings(vitals).join(train_patients, "patient_id", "left_semi"), list(CHANNELS))
    stats_table(spark, bounds).coalesce(1).write.mode("overwrite").parquet(f"{path}/bounds")
    lo = [float(bounds[c]["min"] or 0) for c in CHANNELS]
    span = [float(bounds[c]["max"] or 0) - low or 1.0 for c, low in zip(CHANNELS, lo)]

    scaled_target = F.array(*[(F.col("target")[i] - lo[i]) / span[i] for i in range(len(CHANNELS))])
    train = wins.where(~F.col("is_test")).select(window_features(lo, span).alias("features"), scaled_target.alias("targets"))
    # To begin with, each channel is forecast by the mean of its own readings.
    start = np.column_stack([np.kron(np.eye(len(CHANNELS)), np.full(WINDOW, 1 / WINDOW)), np.zeros(len(CHANNELS))])
    weights = huber_fit(M.fit_input(train, wins.count(), columns=["features", "targets"]), start)
    table = [(c, i, float(w)) for c, of in zip(CHANNELS, weights) for i, w in enumerate(of)]
    spark.createDataFrame(table, "channel string, input int, weight double").coalesce(1).write.mode("overwrite").parquet(f"{path}/model")

    def predict(windows: DataFrame) -> DataFrame:
        def forecast(features: Column, i: int) -> Column:
            parts = F.zip_with(features, F.array(*map(F.lit, weights[i][:-1].tolist())), lambda x, w: x * w)
            return lo[i] + span[i] * F.aggregate(parts, F.lit(float(weights[i][-1])), lambda a, b: a + b)

        following = C.let(window_features(lo, span), lambda x: F.array(*[forecast(x, i) for i in range(len(CHANNELS))]))
        return windows.withColumn("next", following)

    test = wins.where(F.col("is_test")).withColumn("truth", foreseeable())
    test = write_and_read(spark, predict(test).select("patient_id", "position", "target", "truth", "next"), f"{path}/holdout_predictions")
    metrics = multi_output_regression(test, F.col("next"), F.col("truth"), len(CHANNELS))
    metrics.write.mode("overwrite").parquet(f"{path}/holdout_metrics")
    latest = split_by_key(latest_window(vitals), ["patient_id"], 0.2, SEED)
    return predict(latest).select("patient_id", "is_test", "next")


def vitals_forecast_query(spark: SparkSession, root: str) -> DataFrame:
    return vitals_forecast(spark, read_table(spark, root, "vitals"), fitted_dir(spark, "vitals_forecast", root, "vitals"))


def forecast_preview(predictions: DataFrame, n: int = 200) -> DataFrame:
    """True and forecast channels side by side for the first ``n`` holdout windows."""
    top = predictions.orderBy("patient_id", "position").limit(n)
    cols = [F.col("target")[i].alias(f"true_{c}") for i, c in enumerate(CHANNELS)]
    cols += [F.col("next")[i].alias(f"pred_{c}") for i, c in enumerate(CHANNELS)]
    return top.select("patient_id", "position", *cols)


def forecast_preview_query(spark: SparkSession, root: str) -> DataFrame:
    """Preview of the forecaster's holdout; trains it first unless it was trained on the table as it is now."""
    path = fitted_dir(spark, "vitals_forecast", root, "vitals")
    if not path_exists(spark, f"{path}/holdout_metrics/_SUCCESS"):
        vitals_forecast(spark, read_table(spark, root, "vitals"), path)
    return forecast_preview(spark.read.parquet(f"{path}/holdout_predictions"))
