"""Conforming raw tables at ingest: headers, aliases, guessed columns, fills, logs.

Exports arrive with header variants (case, blanks, long names) and logs
arrive with missing files, missing columns or a legacy column layout.
These helpers map all of them onto the declared names once, so the jobs
only see one schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.session import path_exists

# Raw vital-sign headers and the names they conform to.
VITALS_ALIASES = {
    "Patient ID": "patient_id",
    "Timestamp": "time",
    "Heart Rate": "heart_rate",
    "Respiratory Rate": "respiratory_rate",
    "Body Temperature": "body_temperature",
    "Oxygen Saturation": "oxygen_saturation",
    "Systolic Blood Pressure": "systolic_bp",
    "Diastolic Blood Pressure": "diastolic_bp",
    "Risk Category": "risk_category",
}
# Raw survey headers and the names they conform to.
SURVEY_ALIASES = {
    "Facility ID": "facility_id",
    "Facility Name": "facility_name",
    "City": "city",
    "State": "state",
    "Year": "year",
    "HCAHPS Measure ID": "measure_id",
    "HCAHPS Question": "question",
    "HCAHPS Answer Description": "answer",
    "HCAHPS Answer Percent": "answer_percent",
    "Patient Survey Star Rating": "star_rating",
}
# Keywords that mark a free-text column and a label column, in the order they are tried.
TEXT_KEYWORDS = ("text", "review", "feedback", "comment", "response", "description")
LABEL_KEYWORDS = ("sentiment", "rating", "score", "label", "category")

# The interaction log and its legacy layout (same five fields, other names and order).
LOG_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("timestamp", "lang", "sentiment", "reply", "user_input")]
)
LEGACY_LOG_ALIASES = {
    "user_text": "user_input",
    "detected_lang": "lang",
    "bot_reply": "reply",
}


def normalize_headers(df: DataFrame, case: str = "lower") -> DataFrame:
    """Strip and case-fold every column name (``lower`` or ``upper``)."""
    fold = str.lower if case == "lower" else str.upper
    return df.toDF(*[fold(c.strip()) for c in df.columns])


def rename_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename columns found under an alias; other columns are left as they are."""
    present = {a: n for a, n in aliases.items() if a in df.columns}
    return df.withColumnsRenamed(present) if present else df


def detect_text_label(df: DataFrame) -> DataFrame:
    """Name the text and label columns ``text`` and ``sentiment`` when they are absent.

    The first column whose lower-cased name contains a text keyword becomes
    ``text``; likewise for the label. Raises when no text column is found.
    """
    out = df
    lower = {c: c.lower() for c in df.columns}
    if "text" not in df.columns:
        hit = next((c for c in df.columns if any(k in lower[c] for k in TEXT_KEYWORDS)), None)
        if hit is None:
            raise ValueError(f"no text column among {df.columns}")
        out = out.withColumnRenamed(hit, "text")
    if "sentiment" not in out.columns:
        hit = next((c for c in out.columns if c != "text" and any(k in c.lower() for k in LABEL_KEYWORDS)), None)
        if hit is not None:
            out = out.withColumnRenamed(hit, "sentiment")
    return out


def lookup_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (a semi join; keys are never duplicated)."""
    return df.join(keys, on, "left_semi")


def fill_missing(df: DataFrame, defaults: Mapping[str, object], types: Mapping[str, str] | None = None) -> DataFrame:
    """Fill nulls with constants; columns that are absent are added as null first."""
    out = df
    for c in defaults:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast((types or {}).get(c, "string")))
    return out.na.fill(dict(defaults))


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; missing columns become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_log(spark: SparkSession, path: str, schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    """The interaction log at ``path``: empty when absent, missing columns as null."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    found = spark.read.parquet(path)
    return empty.unionByName(found.select(*[c for c in found.columns if c in schema.names]), allowMissingColumns=True)


def repair_log(df: DataFrame, names: Sequence[str] = tuple(LOG_SCHEMA.names), aliases: Mapping[str, str] = LEGACY_LOG_ALIASES) -> DataFrame:
    """Conform a log whose header is wrong.

    Known aliases are renamed first; if all expected names are then present
    the log is only reordered. Otherwise the first five columns are taken
    and renamed by position; fewer than five columns give an empty log.
    """
    renamed = rename_aliases(df, aliases)
    if all(n in renamed.columns for n in names):
        return renamed.select(*names)
    if len(df.columns) < len(names):
        return df.sparkSession.createDataFrame([], LOG_SCHEMA)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(df.columns[: len(names)], names)])


def save_vectors(df: DataFrame, path: str) -> str:
    """Persist (id, embedding, payload...) rows as Parquet."""
    df.write.mode("overwrite").parquet(path)
    return path


def load_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
