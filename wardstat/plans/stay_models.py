"""Length-of-stay regressors: least squares and a 200-tree forest.

Rows are those of ``los_dataset``; the holdout is about 20% of patients
(every admission of a patient on one side). Category indicators, the
gender-missing flag and the scaler are fitted on training rows only and
saved inside each model's pipeline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators import models as M
from wardstat.operators.metrics import regression_metrics
from wardstat.operators.sampling import split_by_key
from wardstat.plans.stays import los_dataset
from wardstat.session import dataset_dir
from wardstat.sources.sinks import write_and_read
from wardstat.sources.tables import read_table

SEED = 42
FOREST_TREES = 200
FOREST_DEPTH = 4
# Smallest leaf, so trees average many stays instead of memorising a few.
FOREST_MIN_LEAF = 20


def feature_stages() -> list:
    """Gender fill and flag, one-hot categories (unseen gives zeros), scaled numbers."""
    fill = SQLTransformer(
        statement=(
            "SELECT *, CAST(COALESCE(gender, 0) AS DOUBLE) AS gender_filled, "
            "CAST(gender IS NULL AS DOUBLE) AS gender_missing, CAST(age AS DOUBLE) AS age_d FROM __THIS__"
        )
    )
    index = StringIndexer(
        inputCols=["ethnicity", "admission_type"], outputCols=["eth_i", "type_i"],
        handleInvalid="keep", stringOrderType="alphabetAsc",
    )
    # The indexer puts unseen values last; dropping that slot gives them all zeros.
    onehot = OneHotEncoder(inputCols=["eth_i", "type_i"], outputCols=["eth_v", "type_v"], dropLast=True, handleInvalid="error")
    numeric = VectorAssembler(inputCols=["age_d", "gender_filled"], outputCol="num")
    scale = StandardScaler(inputCol="num", outputCol="num_z", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["num_z", "gender_missing", "eth_v", "type_v"], outputCol="features")
    return [fill, index, onehot, numeric, scale, features]


def train_stay_models(spark: SparkSession, dataset: DataFrame, path: str) -> DataFrame:
    """Fit both regressors, save them, write holdout predictions; return holdout metrics."""
    rows = split_by_key(dataset, ["subject_id"], 0.2, SEED).withColumn("label", F.col("los_days"))
    rows = write_and_read(spark, rows, f"{path}/split")
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    prep = Pipeline(stages=feature_stages()).fit(train)
    M.save(prep, f"{path}/features")
    feats = M.fit_input(train, train.count(), prep)
    models = {
        "linear": LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, solver="normal"),
        "forest": RandomForestRegressor(
            featuresCol="features", labelCol="label", numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH,
            featureSubsetStrategy="all", minInstancesPerNode=FOREST_MIN_LEAF, seed=SEED,
        ),
    }
    out = []
    for name, est in models.items():
        model = M.save_and_load(M.chain(*prep.stages, est.fit(feats)), f"{path}/models/{name}")
        preds = model.transform(test).select(
            F.lit(name).alias("model"), "hadm_id", "subject_id", "label", "prediction"
        )
        preds = write_and_read(spark, preds, f"{path}/predictions/{name}")
        out.append(regression_metrics(preds, "prediction", "label").select(F.lit(name).alias("model"), "*"))
    result = out[0].unionByName(out[1])
    return result.select("model", F.col("n_test").cast("bigint"), "mae", "rmse", "r2")


def los_regression_query(spark: SparkSession, root: str) -> DataFrame:
    ds = los_dataset(read_table(spark, root, "admissions"), read_table(spark, root, "patients"))
    return train_stay_models(spark, ds, dataset_dir(spark, "stay_models", root))
