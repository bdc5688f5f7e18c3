"""Reproducible samples and holdout splits driven by a seeded key hash.

Draws depend only on the seed and the key, never on row order or
partitioning, so reruns give the same rows on any cluster layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.columns import HASH_SPACE, key_hash, unit_draw
from wardstat.sources.joins import spread

DEFAULT_SEED = 42
# Hash-range buckets used to rank a class without a window over the whole class.
RANK_BUCKETS = 1024


def sample_n(df: DataFrame, keys: Sequence[str], n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, each equally likely.

    Rows are ordered by their seeded hash (ties by key) and the first n are
    kept: Spark keeps n rows per task and merges those, so the cost is a
    scan plus a merge of n rows per task.
    """
    h = key_hash(seed, *keys)
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(n).drop("_h")


def split_by_key(
    df: DataFrame, keys: Sequence[str], test_size: float = 0.2, seed: int = DEFAULT_SEED, alias: str = "is_test"
) -> DataFrame:
    """Holdout flag from a seeded uniform draw per key: every row of a key shares a side.

    The share is ``test_size`` in expectation; it needs no shuffle.
    """
    return df.withColumn(alias, unit_draw(seed, *keys) < F.lit(test_size))


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    test_size: float = 0.2,
    seed: int = DEFAULT_SEED,
    alias: str = "is_test",
) -> DataFrame:
    """Exact per-class holdout: the ``round(test_size * c)`` lowest-hash rows of each class.

    A window over a whole class would put the class on one task, so rows are
    first bucketed by hash range. Counts per (class, bucket) give each bucket
    its rank offset; rows are then ranked inside their bucket only.
    """
    width = HASH_SPACE // RANK_BUCKETS
    rows = df.withColumn("_h", key_hash(seed, *keys)).withColumn("_b", (F.col("_h") / F.lit(width)).cast("long"))
    counts = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_class = Window.partitionBy(label)
    running = per_class.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        label,
        "_b",
        F.coalesce(F.sum("_c").over(running), F.lit(0)).alias("_off"),
        F.sum("_c").over(per_class).alias("_total"),
    )
    # The rows may be small for their number: deal them out over all cores. A class has one offset per bucket: broadcast.
    ranked = spread(rows, label, "_b").join(F.broadcast(offsets), [label, "_b"], "inner")
    local = Window.partitionBy(label, "_b").orderBy("_h", *keys)
    ranked = ranked.withColumn("_rank", F.col("_off") + F.row_number().over(local))
    n_test = F.round(F.col("_total") * F.lit(test_size), 0)
    return ranked.withColumn(alias, F.col("_rank") <= n_test).drop("_h", "_b", "_off", "_total", "_rank")
