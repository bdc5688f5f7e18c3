"""Declared schemas of the clinical, survey and portal tables.

Tables are read with these schemas instead of inferring them, so a code
such as ``0389`` stays text and naive times stay wall-clock timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("subject_id", L), ("gender", S), ("dob", S), ("dod", S), ("expire_flag", I)
    ),
    "admissions": _schema(
        ("hadm_id", L), ("subject_id", L), ("admittime", S), ("dischtime", S),
        ("admission_type", S), ("insurance", S), ("ethnicity", S), ("diagnosis", S),
        ("hospital_expire_flag", I),
    ),
    "diagnoses": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd9_code", S)
    ),
    "prescriptions": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("startdate", TS), ("enddate", TS),
        ("drug_type", S), ("drug", S), ("dose_val_rx", S), ("dose_unit_rx", S), ("route", S),
    ),
    "lab_items": _schema(
        ("itemid", L), ("label", S), ("fluid", S), ("category", S), ("loinc_code", S)
    ),
    "lab_events": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("itemid", L), ("charttime", TS),
        ("value", S), ("valuenum", D), ("valueuom", S), ("flag", S),
    ),
    "notes": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("chartdate", TS), ("category", S),
        ("description", S), ("iserror", I), ("text", S),
    ),
    "note_vectors": _schema(("row_id", L), ("embedding", T.ArrayType(T.FloatType()))),
    "vitals": _schema(
        ("patient_id", L), ("time", TS), ("heart_rate", D), ("respiratory_rate", D),
        ("body_temperature", D), ("oxygen_saturation", D), ("systolic_bp", D),
        ("diastolic_bp", D), ("risk_category", S),
    ),
    "survey": _schema(
        ("facility_id", S), ("facility_name", S), ("city", S), ("state", S), ("year", I),
        ("measure_id", S), ("question", S), ("answer", S), ("answer_percent", S),
        ("star_rating", S),
    ),
    "chats": _schema(
        ("id", L), ("user_id", L), ("timestamp", S), ("lang", S), ("sentiment", S),
        ("reply", S), ("user_input", S),
    ),
    "portal_events": _schema(
        ("event_id", L), ("user_id", L), ("username", S), ("action", S), ("role", S),
        ("session_id", L), ("ts", TS),
    ),
}

# The columns that identify a stored row; rows equal in them are delivery copies.
ROW_KEYS: dict[str, list[str]] = {
    "patients": ["subject_id"],
    "admissions": ["hadm_id"],
    "diagnoses": ["row_id"],
    "prescriptions": ["row_id"],
    "lab_items": ["itemid"],
    "lab_events": ["row_id"],
    "notes": ["row_id"],
    "note_vectors": ["row_id"],
    "survey": ["facility_id", "measure_id", "year"],
    "chats": ["id"],
    "portal_events": ["event_id"],
}

CLINICAL_TABLES = list(SCHEMAS)

# Tables beside the clinical and portal ones: the text encoder, and X-ray pictures with their classifier.
SCHEMAS |= {
    "word_pieces": _schema(("piece", S), ("vector", T.ArrayType(T.FloatType()))),
    "xray_images": _schema(("image_id", L), ("split", S), ("label", S), ("height", I), ("width", I), ("pixels", T.ArrayType(I))),
    "xray_classifier": _schema(("class", S), ("bias", D), ("weights", T.ArrayType(D))),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Drop delivery copies: one row per row key, or per full row without one."""
    keys = ROW_KEYS.get(table)
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()
