"""Diabetes-risk cohort: condition flags, lab summaries, the feature table and its scaling.

Every per-patient aggregate is computed before it is joined back to the
admissions, and all joins are on ``subject_id``, so the plan shuffles each
input once on that key. The lab dictionary is a fixed-size table and is
broadcast behind a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators.sampling import split_by_key
from wardstat.operators.scaling import apply_standard, category_numbers, fit_impute_standard, one_hot, stats_table
from wardstat.session import dataset_dir
from wardstat.sources.joins import bounded_broadcast
from wardstat.sources.tables import CLINICAL_TABLES, distinct_rows, read_table

DIABETES_PREFIX = "250"
# Lab names (trimmed, case-folded) that feed the diabetes model.
RISK_LABS = ("glucose", "creatinine", "hemoglobin", "potassium", "sodium")
# Largest lab dictionary that is broadcast instead of shuffled.
MAX_LAB_ITEMS = 100_000


def condition_flags(diagnoses: DataFrame, prefix: str = DIABETES_PREFIX) -> DataFrame:
    """1 per diagnosed patient with any code starting with ``prefix``, else 0."""
    return diagnoses.groupBy("subject_id").agg(
        F.max(C.has_prefix("icd9_code", prefix)).cast("int").alias("has_condition")
    )


def condition_flags_query(spark: SparkSession, root: str) -> DataFrame:
    return condition_flags(read_table(spark, root, "diagnoses"))


def labelled_labs(lab_events: DataFrame, lab_items: DataFrame, labs: Sequence[str] | None = None) -> DataFrame:
    """Distinct lab rows with a numeric value, named by trimmed lower-case label; only those of ``labs``, if given.

    Copies of a row are equal, so what isn't wanted goes before they are folded and never reaches the shuffle.
    """
    items = lab_items.select("itemid", F.lower(C.strip("label")).alias("lab"))
    if labs is not None:
        items = items.where(F.col("lab").isin(*labs))
    events = lab_events.where(F.col("valuenum").isNotNull()).select("row_id", "subject_id", "itemid", "valuenum")
    named = events.join(bounded_broadcast(items, MAX_LAB_ITEMS), "itemid", "inner")
    return distinct_rows(named, "lab_events").select("subject_id", "lab", "valuenum")


def lab_stats(lab_events: DataFrame, lab_items: DataFrame) -> DataFrame:
    """Count, mean, min and max of numeric results per (patient, lab name)."""
    return labelled_labs(lab_events, lab_items).groupBy("subject_id", "lab").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("valuenum").alias("mean_value"),
        F.min("valuenum").alias("min_value"),
        F.max("valuenum").alias("max_value"),
    )


def lab_stats_query(spark: SparkSession, root: str) -> DataFrame:
    return lab_stats(read_table(spark, root, "lab_events"), read_table(spark, root, "lab_items"))


def lab_means(lab_events: DataFrame, lab_items: DataFrame, labs: Sequence[str] = RISK_LABS) -> DataFrame:
    """One column per requested lab holding the patient's mean; absent labs are null.

    The pivot values are given, so Spark needs no extra pass to find them
    and every requested column exists even if no row matches.
    """
    rows = labelled_labs(lab_events, lab_items, labs)
    return rows.groupBy("subject_id").pivot("lab", list(labs)).agg(F.avg("valuenum"))


def diabetes_risk_dataset(
    admissions: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    lab_events: DataFrame,
    lab_items: DataFrame,
    prefix: str = DIABETES_PREFIX,
    labs: Sequence[str] = RISK_LABS,
) -> DataFrame:
    """One row per admission with the patient's diabetes flag and lab means."""
    flags = condition_flags(diagnoses, prefix).withColumnRenamed("has_condition", "is_diabetes")
    means = lab_means(lab_events, lab_items, labs)
    base = admissions.select("hadm_id", "subject_id", "admission_type").join(
        patients.select("subject_id", "gender"), "subject_id", "left"
    )
    out = base.join(flags, "subject_id", "left").join(means, "subject_id", "left")
    return out.select(
        "hadm_id",
        "subject_id",
        "gender",
        "admission_type",
        F.coalesce("is_diabetes", F.lit(0)).cast("int").alias("is_diabetes"),
        *[F.col(lab).cast("double").alias(lab) for lab in labs],
    )


RISK_TABLES = ("admissions", "patients", "diagnoses", "lab_events", "lab_items")


def read_risk_dataset(spark: SparkSession, root: str) -> DataFrame:
    return diabetes_risk_dataset(*[read_table(spark, root, n) for n in RISK_TABLES])


def diabetes_risk_dataset_query(spark: SparkSession, root: str) -> DataFrame:
    return read_risk_dataset(spark, root)


def risk_feature_scaling(spark: SparkSession, dataset: DataFrame, path: str, labs: Sequence[str] = RISK_LABS) -> DataFrame:
    """Median-fill then standardise the lab columns over all admissions.

    The fitted medians, means and deviations are written as a table so new
    rows can be scaled the same way.
    """
    stats = fit_impute_standard(dataset, list(labs))
    stats_table(spark, stats).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
    return apply_standard(dataset, stats).select("hadm_id", *labs)


def risk_feature_scaling_query(spark: SparkSession, root: str) -> DataFrame:
    return risk_feature_scaling(spark, read_risk_dataset(spark, root), dataset_dir(spark, "risk_scaling", root))


def admission_one_hot(admissions: DataFrame) -> DataFrame:
    """Indicator arrays over the sorted distinct ethnicities and admission types."""
    for col in ("ethnicity", "admission_type"):
        admissions = one_hot(admissions, col, category_numbers(admissions, col), f"{col}_vec")
    return admissions.select("hadm_id", "ethnicity_vec", "admission_type_vec")


def admission_one_hot_query(spark: SparkSession, root: str) -> DataFrame:
    return admission_one_hot(read_table(spark, root, "admissions"))


def table_profile(spark: SparkSession, root: str, tables: Sequence[str] = CLINICAL_TABLES) -> DataFrame:
    """Stored rows and distinct non-null first-column values of every table."""
    parts = []
    for name in tables:
        df = read_table(spark, root, name)
        key = df.columns[0]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_distinct")).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "n_rows", "n_distinct"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clinical_table_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return table_profile(spark, root)


def patient_holdout_split(admissions: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Patients on one side each, drawn by a seeded hash of ``subject_id``."""
    patients = admissions.select("subject_id").distinct()
    return split_by_key(patients, ["subject_id"], test_size, seed)


def patient_holdout_split_query(spark: SparkSession, root: str) -> DataFrame:
    return patient_holdout_split(read_table(spark, root, "admissions"))


# ------------------------------------------------------------------ SQL statements

# Diabetes flag per diagnosed patient, in plain SQL.
CONDITION_FLAGS_SQL = """
  select subject_id, cast(max(case when starts_with(icd9_code, '250') then 1 else 0 end) as integer) as has_condition
  from diagnoses group by subject_id
"""

_LABS = """
  with le as (select distinct * from lab_events),
  lab as (
    select le.subject_id, lower(regexp_replace(li.label, '^\\s+|\\s+$', '', 'g')) as lab, le.valuenum
    from le join lab_items li on le.itemid = li.itemid where le.valuenum is not null
  )
"""

# Numeric lab summary per patient and lab name, in plain SQL.
LAB_STATS_SQL = (
    _LABS
    + """
  select subject_id, lab, count(*) as n, avg(valuenum) as mean_value, min(valuenum) as min_value, max(valuenum) as max_value
  from lab group by 1, 2
"""
)

_RISK = (
    _LABS
    + """
  , flags as (
    select subject_id, max(case when starts_with(icd9_code, '250') then 1 else 0 end) as f from diagnoses group by 1
  ), means as (
    select subject_id,
      avg(valuenum) filter (where lab = 'glucose') as glucose,
      avg(valuenum) filter (where lab = 'creatinine') as creatinine,
      avg(valuenum) filter (where lab = 'hemoglobin') as hemoglobin,
      avg(valuenum) filter (where lab = 'potassium') as potassium,
      avg(valuenum) filter (where lab = 'sodium') as sodium
    from lab group by 1
  ), ds as (
    select a.hadm_id, a.subject_id, p.gender, a.admission_type, cast(coalesce(f.f, 0) as integer) as is_diabetes,
      m.glucose, m.creatinine, m.hemoglobin, m.potassium, m.sodium
    from admissions a left join patients p on a.subject_id = p.subject_id
    left join flags f on a.subject_id = f.subject_id
    left join means m on a.subject_id = m.subject_id
  )
"""
)

# Diabetes-risk feature table, in plain SQL.
DIABETES_RISK_DATASET_SQL = _RISK + "  select * from ds\n"

# Median-filled, standardised lab features, in plain SQL.
RISK_FEATURE_SCALING_SQL = (
    _RISK
    + """
  , med as (select {meds} from ds)
  , filled as (select ds.hadm_id, {fills} from ds, med)
  , mom as (select {moms} from filled)
  select hadm_id, {zs} from filled, mom
""".format(
        meds=", ".join(f"coalesce(median({c}), 0) as m_{c}" for c in RISK_LABS),
        fills=", ".join(f"coalesce({c}, m_{c}) as {c}" for c in RISK_LABS),
        moms=", ".join(f"avg({c}) as a_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) as s_{c}" for c in RISK_LABS),
        zs=", ".join(f"({c} - a_{c}) / s_{c} as {c}" for c in RISK_LABS),
    )
)

# Per-table row and key counts, in plain SQL.
CLINICAL_TABLE_PROFILE_SQL = " union all ".join(
    f"select '{t}' as table_name, '{k}' as key_column, count(*) as n_rows, count(distinct {k}) as n_distinct from {t}"
    for t, k in [
        ("patients", "subject_id"), ("admissions", "hadm_id"), ("diagnoses", "row_id"),
        ("prescriptions", "row_id"), ("lab_items", "itemid"), ("lab_events", "row_id"), ("notes", "row_id"),
        ("note_vectors", "row_id"), ("vitals", "patient_id"), ("survey", "facility_id"), ("chats", "id"),
        ("portal_events", "event_id"),
    ]
)

# Indicator arrays over sorted categories, in plain SQL.
ADMISSION_ONE_HOT_SQL = """
  with e as (select list(distinct ethnicity order by ethnicity) as cats from admissions where ethnicity is not null),
  t as (select list(distinct admission_type order by admission_type) as cats from admissions where admission_type is not null)
  select a.hadm_id,
    list_transform(e.cats, lambda c: cast(coalesce(a.ethnicity = c, false) as integer)) as ethnicity_vec,
    list_transform(t.cats, lambda c: cast(coalesce(a.admission_type = c, false) as integer)) as admission_type_vec
  from admissions a, e, t
"""

# Seeded patient holdout (key hash of '42:subject_id' below 0.2 of its range), in plain SQL.
PATIENT_HOLDOUT_SPLIT_SQL = """
  select subject_id,
    ('0x' || substr(md5('42:' || cast(subject_id as varchar)), 1, 15))::bigint / 1152921504606846976.0 < 0.2 as is_test
  from (select distinct subject_id from admissions)
"""
