"""Grouped statistics built from partial (map-side) aggregates.

Each operator here keeps its per-group state bounded, so a key that holds
a third of all rows still aggregates in partial form on every task before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Quantile sketch accuracy used to bracket a median before the exact pass.
SKETCH_ACCURACY = 10_000
BRACKET = 5.0 / SKETCH_ACCURACY


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    alias: str = "median",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Exact median per group: the mean of the two middle values for an even count.

    A plain ``median`` keeps every distinct value of a group in one task. For
    a group that holds a large share of a big table that does not fit, so the
    median is found in two passes over the rows with bounded state:

    1. A quantile sketch brackets the middle ranks: the values at quantiles
       0.5 - d and 0.5 + d, where d exceeds the sketch's rank error. The same
       pass computes the count and any ``extra`` aggregates of the group.
    2. Each row is tagged below, inside or above the bracket and counted per
       (group, tag, value inside the bracket). The middle values are picked
       by a running count over the few distinct values inside the bracket.

    Groups whose values are all null get no row; callers join as needed.
    """
    keys = list(group_cols) or ["_all"]
    v = F.col(value_col).cast("double")
    rows = df if group_cols else df.withColumn("_all", F.lit(0))
    rows = rows.where(v.isNotNull() & ~F.isnan(v))
    bounds = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(v, [0.5 - BRACKET, 0.5 + BRACKET], SKETCH_ACCURACY).alias("_q"),
        *extra,
    )
    extra_names = [c for c in bounds.columns if c not in (*keys, "_n", "_q")]
    bounds = bounds.select(*keys, "_n", *extra_names, F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    # One bounds row per group; adaptive execution broadcasts it when small.
    tagged = rows.select(*keys, v.alias("_v")).join(bounds.select(*keys, "_lo", "_hi"), keys, "inner")
    tag = F.when(F.col("_v") < F.col("_lo"), 0).when(F.col("_v") > F.col("_hi"), 2).otherwise(1)
    counts = tagged.groupBy(*keys, tag.alias("_tag"), F.when(tag == 1, F.col("_v")).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    below = counts.where(F.col("_tag") == 0).select(*keys, F.col("_c").alias("_below"))
    inside = counts.where(F.col("_tag") == 1).join(below, keys, "left").join(bounds.select(*keys, "_n"), keys)
    inside = inside.withColumn("_below", F.coalesce("_below", F.lit(0)))
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    run = inside.withColumn("_upto", F.col("_below") + F.sum("_c").over(w))
    run = run.withColumn("_from", F.col("_upto") - F.col("_c") + 1)
    # 1-based ranks of the two middle values.
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    picked = run.groupBy(*keys).agg(
        F.max(F.when((F.col("_from") <= k1) & (k1 <= F.col("_upto")), F.col("_v"))).alias("_m1"),
        F.max(F.when((F.col("_from") <= k2) & (k2 <= F.col("_upto")), F.col("_v"))).alias("_m2"),
    )
    out = picked.select(*keys, ((F.col("_m1") + F.col("_m2")) / 2).alias(alias))
    if extra_names:
        out = out.join(bounds.select(*keys, *extra_names), keys)
    return out.select(*list(group_cols), *extra_names, alias)


def ranked_counts(df: DataFrame, col: str, n_alias: str = "n") -> DataFrame:
    """Rows per value, most frequent first, ties by value; rank from 1.

    The rank window runs over the aggregated table, one row per distinct
    value of a label column, never over the raw rows.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(n_alias))
    w = Window.orderBy(F.desc(n_alias), F.asc(col))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), col, n_alias)


def modal_value(df: DataFrame, key: str, col: str, alias: str | None = None) -> DataFrame:
    """Most frequent non-null value per key; the lowest value wins ties.

    Keys with only null values get null. Uses two partial aggregations and
    a struct minimum instead of a window over each key's rows.
    """
    alias = alias or col
    counts = df.groupBy(key, col).agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(key).agg(
        F.min(
            F.when(F.col(col).isNotNull(), F.struct((-F.col("_c")).alias("nc"), F.col(col).alias("v")))
        ).alias("_b")
    )
    return best.select(key, F.col("_b.v").alias(alias))


def vector_mean(df: DataFrame, key: str, col: str, alias: str = "embedding") -> DataFrame:
    """Element-wise mean of array vectors per key, in double, with the count.

    ``Summarizer`` keeps a fixed-size running state per key, so this is a
    partial aggregate even for very large keys.
    """
    vec = df.where(F.col(col).isNotNull()).select(
        key, array_to_vector(F.col(col)).alias("_vec")
    )
    agg = vec.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_vectors"), Summarizer.mean(F.col("_vec")).alias("_mean")
    )
    return agg.select(key, "n_vectors", vector_to_array("_mean").alias(alias))


def channel_stats(df: DataFrame, key: str, channels: dict[str, str]) -> DataFrame:
    """Mean, sample std, min and max per channel, named ``{name}_{stat}``.

    ``channels`` maps the output name to the source column. Nulls are
    skipped per channel; a single value gives a null std.
    """
    aggs = []
    for name, source in channels.items():
        c = F.col(source)
        aggs += [
            F.avg(c).alias(f"{name}_mean"),
            F.stddev_samp(c).alias(f"{name}_std"),
            F.min(c).alias(f"{name}_min"),
            F.max(c).alias(f"{name}_max"),
        ]
    out = df.groupBy(key).agg(*aggs)
    # stddev_samp of one value is NaN under the legacy rule; keep it null.
    for name in channels:
        out = out.withColumn(f"{name}_std", F.when(F.isnan(f"{name}_std"), None).otherwise(F.col(f"{name}_std")))
    return out
