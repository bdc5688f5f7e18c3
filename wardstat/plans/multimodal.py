"""Per-patient multimodal table: mean note vector, vital statistics and modal risk.

All three parts are per-patient aggregates built before they meet, then
joined on the patient key (an inner join of vectors and vitals).
"""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.columns import argmax
from wardstat.operators import models as M
from wardstat.operators.metrics import classification_report, roc_auc
from wardstat.operators.sampling import stratified_split

from wardstat.plans.notes import mean_note_embedding
from wardstat.plans.vitals import SUMMARY_NAMES, modal_risk, vitals_summary
from wardstat.session import dataset_dir
from wardstat.sources.sinks import write_and_read
from wardstat.sources.tables import read_table

STAT_COLUMNS = [f"{name}_{stat}" for name in SUMMARY_NAMES for stat in ("mean", "std", "min", "max")]


def multimodal_dataset(notes: DataFrame, vectors: DataFrame, vitals: DataFrame) -> DataFrame:
    emb = mean_note_embedding(notes, vectors).withColumnRenamed("subject_id", "patient_id")
    stats = vitals_summary(vitals)
    risk = modal_risk(vitals)
    out = emb.join(stats, "patient_id").join(risk, "patient_id", "left")
    return out.select("patient_id", "n_vectors", "embedding", *STAT_COLUMNS, F.col("risk").cast("int"))


def multimodal_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the multimodal table, returning it as written."""
    df = multimodal_dataset(*[read_table(spark, root, n) for n in ("notes", "note_vectors", "vitals")])
    return write_and_read(spark, df, f"{dataset_dir(spark, 'multimodal', root)}/table")


def multimodal_dataset_query(spark: SparkSession, root: str) -> DataFrame:
    return multimodal_dataset_job(spark, root)


# Multimodal table, in plain SQL.
MULTIMODAL_DATASET_SQL = """
  with j as (
    select n.subject_id, v.row_id, v.embedding from note_vectors v join notes n on v.row_id = n.row_id
    where v.embedding is not null
  ), e as (select subject_id, row_id, unnest(embedding) as x, generate_subscripts(embedding, 1) as i from j),
  m as (select subject_id, i, avg(cast(x as double)) as x from e group by 1, 2),
  c as (select subject_id, count(*) as n_vectors from j group by 1),
  emb as (
    select c.subject_id as patient_id, c.n_vectors, list(m.x order by m.i) as embedding
    from c join m on c.subject_id = m.subject_id group by c.subject_id, c.n_vectors
  ),
  d as (select distinct * from vitals),
  stats as (select patient_id, {aggs} from d group by patient_id),
  r as (
    select patient_id, cast(case lower(regexp_replace(risk_category, '^\\s+|\\s+$', '', 'g'))
        when 'low risk' then 0 when 'medium risk' then 1 when 'high risk' then 2 end as integer) as risk
    from d
  ), rc as (select patient_id, risk, count(*) as n from r where risk is not null group by 1, 2),
  best as (select patient_id, risk, row_number() over (partition by patient_id order by n desc, risk asc) as k from rc)
  select emb.patient_id, emb.n_vectors, emb.embedding, {cols}, b.risk
  from emb join stats s on emb.patient_id = s.patient_id
  left join best b on emb.patient_id = b.patient_id and b.k = 1
""".format(
    aggs=", ".join(
        f"avg({src}) as {name}_mean, stddev_samp({src}) as {name}_std, min({src}) as {name}_min, max({src}) as {name}_max"
        for name, src in SUMMARY_NAMES.items()
    ),
    cols=", ".join(f"s.{c}" for c in STAT_COLUMNS),
)


# ------------------------------------------------------------------ risk models

RISK_CLASSES = ("p_low", "p_medium", "p_high")
SEED = 42


def multimodal_features(df: DataFrame) -> DataFrame:
    """``raw``: the mean note vector followed by the 24 statistics, nulls as 0."""
    stats = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in STAT_COLUMNS])
    emb = F.transform(F.coalesce("embedding", F.array().cast("array<double>")), lambda x: F.coalesce(x, F.lit(0.0)))
    return df.withColumn("raw", F.concat(emb, stats))


def train_multimodal(spark: SparkSession, dataset: DataFrame, path: str) -> DataFrame:
    """Forest and network risk classifiers; probabilities for every patient of the table.

    The holdout is 20% of each risk class. Both models share a scaler
    fitted on training rows; the per-class report and one-vs-rest AUC of
    the holdout are written next to the models.
    """
    rows = multimodal_features(dataset)
    labelled = stratified_split(rows.where(F.col("risk").isNotNull()), ["patient_id"], "risk", 0.2, SEED)
    sides = labelled.select("patient_id", "is_test")
    rows = rows.join(sides, "patient_id", "left").withColumn("is_test", F.coalesce("is_test", F.lit(False)))
    rows = write_and_read(spark, rows.withColumn("label", F.col("risk").cast("double")), f"{path}/split")
    train = rows.where(F.col("label").isNotNull() & ~F.col("is_test"))
    vec = train.withColumn("vec", array_to_vector("raw"))
    scaler = StandardScaler(inputCol="vec", outputCol="features", withMean=True, withStd=True).fit(vec)
    first = train.select("raw").first()
    dim = len(first["raw"]) if first else 0
    feats = M.fit_input(vec.select("vec", "label"), vec.count(), M.chain(scaler))
    estimators = {
        "forest": RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=200, maxDepth=8, seed=SEED),
        "mlp": MultilayerPerceptronClassifier(
            featuresCol="features", labelCol="label", layers=[dim, 256, 64, 3], maxIter=100, seed=SEED
        ),
    }
    scored_all = []
    all_rows = rows.withColumn("vec", array_to_vector("raw"))
    for name, est in estimators.items():
        fitted = est.fit(feats)
        model = M.save_and_load(M.chain(scaler, fitted), f"{path}/models/{name}")
        scored = M.probabilities(model.transform(all_rows), list(RISK_CLASSES)).select(
            F.lit(name).alias("model"), "patient_id", "is_test", *RISK_CLASSES, "label"
        ).withColumn("predicted", argmax(F.array(*RISK_CLASSES)))
        scored = write_and_read(spark, scored, f"{path}/scores/{name}")
        test = scored.where(F.col("is_test") & F.col("label").isNotNull()).withColumn("truth", F.col("label").cast("int"))
        report = classification_report(
            test.select(F.col("truth").cast("string").alias("t"), F.col("predicted").cast("string").alias("p")),
            "t", "p", ["0", "1", "2"],
        )
        report.write.mode("overwrite").parquet(f"{path}/reports/{name}")
        aucs = [
            (c, roc_auc(test.select(F.col(RISK_CLASSES[c]).alias("score"), (F.col("truth") == c).alias("label"))).first()["auc"])
            for c in range(3)
        ]
        spark.createDataFrame(aucs, "risk int, auc double").write.mode("overwrite").parquet(f"{path}/auc/{name}")
        scored_all.append(scored.drop("label"))
    out = scored_all[0].unionByName(scored_all[1])
    return out.select("model", "patient_id", "is_test", *RISK_CLASSES, F.col("predicted").cast("int"))


def multimodal_risk_training_query(spark: SparkSession, root: str) -> DataFrame:
    return train_multimodal(spark, multimodal_dataset_job(spark, root), dataset_dir(spark, "multimodal_models", root))
