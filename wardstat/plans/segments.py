"""Patient segmentation on scaled age and gender, per admission.

The two features take at most 121 x 2 distinct values, so k-means, the
density clustering and the projection are fitted on weighted distinct
points and joined back to the admissions on the feature values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators.clustering import dbscan, kmeans_on_columns, weighted_points
from wardstat.operators.projection import fit_pca, project
from wardstat.operators.scaling import apply_standard, fit_standard
from wardstat.session import dataset_dir
from wardstat.sources.tables import read_table

FEATURES = ("age_scaled", "gender_scaled")


def segment_features(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Age by calendar year (clipped to 0..120) and gender code, nulls as 0, standardised."""
    pats = patients.select(
        "subject_id", C.parse_timestamp("dob").alias("dob"), C.gender_code("gender").alias("gender")
    )
    adm = admissions.select("hadm_id", "subject_id", C.parse_timestamp("admittime").alias("admit"))
    raw = adm.join(pats, "subject_id", "left").select(
        "hadm_id",
        F.coalesce(C.age_by_year(F.col("admit"), F.col("dob")), F.lit(0)).cast("int").alias("age"),
        F.coalesce("gender", F.lit(0)).cast("int").alias("gender"),
    )
    stats = fit_standard(raw, ["age", "gender"])
    scaled = apply_standard(raw, stats, suffix="_scaled")
    return scaled.select("hadm_id", "age", "gender", "age_scaled", "gender_scaled")


def read_segment_features(spark: SparkSession, root: str) -> DataFrame:
    return segment_features(read_table(spark, root, "admissions"), read_table(spark, root, "patients"))


def segment_features_query(spark: SparkSession, root: str) -> DataFrame:
    return read_segment_features(spark, root)


def patient_kmeans(spark: SparkSession, features: DataFrame, path: str, k: int = 4, seed: int = 42) -> DataFrame:
    """k-means segments of admissions; centres with sizes are written to ``path``."""
    assigned, centres = kmeans_on_columns(features, list(FEATURES), k, seed)
    centres.write.mode("overwrite").parquet(f"{path}/centres")
    return features.join(assigned, list(FEATURES)).select("hadm_id", "cluster")


def patient_kmeans_query(spark: SparkSession, root: str) -> DataFrame:
    return patient_kmeans(spark, read_segment_features(spark, root), dataset_dir(spark, "patient_kmeans", root))


def density_segments(features: DataFrame, eps: float = 0.1, min_size: int = 50) -> DataFrame:
    """Dense admission groups (cluster 0, 1, ...) and noise (-1)."""
    pts = weighted_points(features, list(FEATURES))
    labelled = dbscan(pts, list(FEATURES), eps, min_size)
    return features.join(labelled, list(FEATURES)).select("hadm_id", "cluster")


def density_segments_query(spark: SparkSession, root: str) -> DataFrame:
    return density_segments(read_segment_features(spark, root))


def segment_projection(features: DataFrame) -> DataFrame:
    vec = F.array(*[F.col(c) for c in FEATURES])
    model = fit_pca(features, vec, len(FEATURES), 2)
    return project(features, vec, model).select("hadm_id", "pc1", "pc2")


def segment_projection_query(spark: SparkSession, root: str) -> DataFrame:
    return segment_projection(read_segment_features(spark, root))


# Segmentation features, in plain SQL.
SEGMENT_FEATURES_SQL = """
  with a as (
    select a.hadm_id,
      coalesce(try_strptime(a.admittime, '%Y-%m-%d %H:%M:%S'), try_strptime(a.admittime, '%d-%m-%Y %H:%M')) as admit,
      coalesce(try_strptime(p.dob, '%Y-%m-%d %H:%M:%S'), try_strptime(p.dob, '%d-%m-%Y %H:%M')) as dob,
      case p.gender when 'M' then 0 when 'F' then 1 end as g
    from admissions a left join patients p on a.subject_id = p.subject_id
  ), r as (
    select hadm_id,
      cast(coalesce(case when year(admit) - year(dob) < 0 then 0 when year(admit) - year(dob) > 120 then 120
                    else year(admit) - year(dob) end, 0) as integer) as age,
      cast(coalesce(g, 0) as integer) as gender
    from a
  ), s as (
    select avg(age) as ma, coalesce(nullif(stddev_pop(age), 0), 1) as sa,
           avg(gender) as mg, coalesce(nullif(stddev_pop(gender), 0), 1) as sg from r
  )
  select hadm_id, age, gender, (age - ma) / sa as age_scaled, (gender - mg) / sg as gender_scaled from r, s
"""
