"""Diabetes classifiers on the five lab means, and their feature importances.

Training rows are the admissions of ``diabetes_risk_dataset``. The holdout
is drawn per patient and stratified by the label, so no patient's
admissions fall on both sides. Medians, means and deviations are fitted
on training rows only and saved inside each model's pipeline.

Flag and lab means belong to the patient, so a patient's admissions are
equal rows to the models. They are fitted as one row that counts as often
as the patient was admitted.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.operators import models as M
from wardstat.operators.metrics import binary_metrics, roc_auc
from wardstat.operators.networks import fit_network
from wardstat.operators.sampling import split_by_key, stratified_split
from wardstat.operators.scaling import fit_impute_standard, stats_table
from wardstat.plans.risk import RISK_LABS, RISK_TABLES, read_risk_dataset
from wardstat.session import fitted_dir, path_exists
from wardstat.sources.sinks import write_and_read

MODEL_NAMES = ("logistic", "boosted_trees", "mlp")
SEED = 42
# L-BFGS iterations of the network, of which the best on held back patients counts.
MLP_ITERATIONS = 300
HELD_SHARE = 0.2
# Fewer rows aren't worth a task of their own in each of the many passes.
MIN_TASK_ROWS = 10_000


def split_patients(dataset: DataFrame, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """Add ``is_test``: 20% of patients per label class, all their admissions together."""
    patients = dataset.select("subject_id", "is_diabetes").distinct()
    sides = stratified_split(patients, ["subject_id"], "is_diabetes", test_size, seed)
    return dataset.join(sides.select("subject_id", "is_test"), "subject_id")


def estimators(n_train: int) -> dict:
    # L2 strength 1 per training row, as a unit-weight ridge penalty of C = 1.
    return {
        "logistic": LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="n", maxIter=1000, regParam=1.0 / max(1, n_train),
            standardization=False,
        ),
        "boosted_trees": GBTClassifier(
            featuresCol="features", labelCol="label", weightCol="n", maxIter=200, stepSize=0.05, maxDepth=5,
            subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=SEED,
        ),
        "mlp": MultilayerPerceptronClassifier(
            featuresCol="features", labelCol="label", layers=[len(RISK_LABS), 64, 32, 2], maxIter=MLP_ITERATIONS, seed=SEED,
        ),
    }


def training_rows(train: DataFrame) -> DataFrame:
    """Equal admissions of a patient as one row, with their number ``n``; ``held`` marks the patients that judge the network's rounds."""
    rows = train.groupBy("subject_id", "label", *RISK_LABS).agg(F.count(F.lit(1)).cast("double").alias("n"))
    return split_by_key(rows, ["subject_id"], HELD_SHARE, SEED + 1, "held")


def train_risk_models(spark: SparkSession, dataset: DataFrame, path: str) -> DataFrame:
    """Fit the three classifiers, save them, write holdout predictions; return metrics per model."""
    rows = split_patients(dataset).withColumn("label", F.col("is_diabetes").cast("double"))
    rows = write_and_read(spark, rows, f"{path}/split")
    train = rows.where(~F.col("is_test"))
    stats = fit_impute_standard(train, list(RISK_LABS))
    stats_table(spark, stats).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
    prep = [M.scaling_stage(stats, suffix="_z"), M.assembler([f"{c}_z" for c in RISK_LABS])]
    distinct = training_rows(train)
    size = distinct.agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("admissions")).first()
    # One task per core where that leaves enough rows to each.
    per_task = min(M.ROWS_PER_PARTITION, max(MIN_TASK_ROWS, -(-size["rows"] // spark.sparkContext.defaultParallelism)))
    features = M.fit_input(distinct, size["rows"], M.chain(*prep), ["features", "label", "n", "held"], per_task)
    results = []
    for name, est in estimators(int(size["admissions"] or 0)).items():
        fitted = fit_network(est, features, "n", "held") if name == "mlp" else est.fit(features)
        model = M.save_and_load(M.chain(*prep, fitted), f"{path}/models/{name}")
        scored = M.probabilities(model.transform(rows.where(F.col("is_test"))), ["p0", "p1"])
        preds = scored.select(
            F.lit(name).alias("model"), "hadm_id", "subject_id", "label", F.col("p1").alias("score"),
            (F.col("p1") >= 0.5).cast("int").alias("predicted"),
        )
        preds = write_and_read(spark, preds, f"{path}/predictions/{name}")
        auc = roc_auc(preds, "score", "label").first()["auc"]
        results.append(binary_metrics(preds, "label", "predicted").select(
            F.lit(name).alias("model"), "n_test", "accuracy", "f1", "weighted_f1",
            F.lit(auc).cast("double").alias("auc"),
        ))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return write_and_read(spark, out, f"{path}/metrics")


def diabetes_risk_training_query(spark: SparkSession, root: str) -> DataFrame:
    return train_risk_models(spark, read_risk_dataset(spark, root), fitted_dir(spark, "risk_models", root, *RISK_TABLES))


def feature_importance(spark: SparkSession, path: str, top: int = 20) -> DataFrame:
    """Top features of the saved boosted-trees and logistic models, by absolute importance."""
    rows = []
    names = list(RISK_LABS)
    gbt = PipelineModel.load(f"{path}/models/boosted_trees").stages[-1]
    rows += [("boosted_trees", n, float(v)) for n, v in zip(names, gbt.featureImportances.toArray())]
    lr = PipelineModel.load(f"{path}/models/logistic").stages[-1]
    rows += [("logistic", n, float(v)) for n, v in zip(names, lr.coefficients.toArray())]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.desc(F.abs("importance")), F.asc("feature"))
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("model", "rank", "feature", "importance")


def risk_feature_importance_query(spark: SparkSession, root: str) -> DataFrame:
    path = fitted_dir(spark, "risk_models", root, *RISK_TABLES)
    if not path_exists(spark, f"{path}/metrics/_SUCCESS"):
        train_risk_models(spark, read_risk_dataset(spark, root), path)
    return feature_importance(spark, path)
