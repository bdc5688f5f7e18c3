"""Fitted column transforms: median imputation, standard and min-max scaling.

Fitting reduces a table to a few numbers per column (medians, means,
deviations, bounds), which are small and bounded by the number of
columns. They are kept as plain dictionaries, saved as one-row-per-column
tables, and applied as literals so the transform stays a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.operators.aggregates import exact_median


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null values (None when all are null)."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("_p")
    ).select("_p.feature", "_p.value")
    med = {r["feature"]: r["median"] for r in exact_median(long, ["feature"], "value").collect()}
    return {c: med.get(c) for c in cols}


def fit_standard(df: DataFrame, cols: Sequence[str], fill: dict[str, float] | None = None) -> dict[str, dict]:
    """Mean and population std per column, after filling nulls with ``fill``."""
    fill = fill or {}
    aggs = []
    for c in cols:
        v = F.coalesce(F.col(c).cast("double"), F.lit(fill[c])) if c in fill else F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std")]
    row = df.agg(*aggs).first()
    return {c: {"mean": row[f"{c}__mean"], "std": row[f"{c}__std"], "fill": fill.get(c)} for c in cols}


def apply_standard(df: DataFrame, stats: dict[str, dict], suffix: str = "") -> DataFrame:
    """(x - mean) / std with fitted statistics; a zero (or undefined) std divides by 1."""
    out = df
    for c, s in stats.items():
        x = F.col(c).cast("double")
        if s.get("fill") is not None:
            x = F.coalesce(x, F.lit(float(s["fill"])))
        mean = float(s["mean"]) if s["mean"] is not None else 0.0
        std = float(s["std"]) if s["std"] not in (None, 0.0) else 1.0
        out = out.withColumn(c + suffix, (x - F.lit(mean)) / F.lit(std))
    return out


def fit_impute_standard(df: DataFrame, cols: Sequence[str]) -> dict[str, dict]:
    """Median fill (0 for an all-null column), then standard-scaling statistics."""
    med = column_medians(df, cols)
    fill = {c: (float(m) if m is not None else 0.0) for c, m in med.items()}
    return fit_standard(df, cols, fill)


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> dict[str, dict]:
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    return {c: {"min": row[f"{c}__min"], "max": row[f"{c}__max"]} for c in cols}


def apply_minmax(df: DataFrame, bounds: dict[str, dict]) -> DataFrame:
    """(x - min) / (max - min), and 0 for a constant column."""
    out = df
    for c, b in bounds.items():
        lo, hi = float(b["min"]), float(b["max"])
        span = hi - lo
        out = out.withColumn(c, (F.col(c) - F.lit(lo)) / F.lit(span) if span != 0 else F.lit(0.0))
    return out


def invert_minmax(df: DataFrame, bounds: dict[str, dict]) -> DataFrame:
    out = df
    for c, b in bounds.items():
        lo, hi = float(b["min"]), float(b["max"])
        out = out.withColumn(c, F.col(c) * F.lit(hi - lo) + F.lit(lo))
    return out


def stats_table(spark: SparkSession, stats: dict[str, dict]) -> DataFrame:
    """Fitted statistics as a table: one row per column and statistic."""
    rows = [(c, k, None if v is None else float(v)) for c, s in stats.items() for k, v in s.items()]
    return spark.createDataFrame(rows, "feature string, stat string, value double")


def stats_from_table(table: DataFrame) -> dict[str, dict]:
    out: dict[str, dict] = {}
    for r in table.collect():
        out.setdefault(r["feature"], {})[r["stat"]] = r["value"]
    return out


def category_numbers(df: DataFrame, col: str) -> DataFrame:
    """``(col, number)``: the distinct non-null values in code point order, numbered from 0.

    This table is the fitted state of the encoders below: write it to encode later rows alike. Only the distinct
    values are sorted together, not the rows.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return values.select(col, (F.row_number().over(Window.orderBy(col)) - 1).alias("number"))


def encode_labels(df: DataFrame, col: str, numbers: DataFrame, alias: str) -> DataFrame:
    """Add the number of each row's value; null for null and unseen values."""
    return df.join(numbers.select(col, F.col("number").alias(alias)), col, "left")


def decode_labels(df: DataFrame, number: str, numbers: DataFrame, alias: str) -> DataFrame:
    """Add the value that a number stands for: the inverse of ``encode_labels``."""
    value = next(c for c in numbers.columns if c != "number")
    return df.join(numbers.select(F.col("number").alias(number), F.col(value).alias(alias)), number, "left")


def one_hot(df: DataFrame, col: str, numbers: DataFrame, alias: str) -> DataFrame:
    """Add a 0/1 array with an entry per category; a null or unseen value gives all zeros."""
    size = numbers.count()
    place = F.col("_place")
    zeros = lambda n: F.array_repeat(F.lit(0), n)
    marked = F.concat(zeros(place), F.array(F.lit(1)), zeros(F.lit(size - 1) - place))
    return encode_labels(df, col, numbers, "_place").withColumn(alias, F.when(place.isNull(), zeros(F.lit(size))).otherwise(marked)).drop("_place")
