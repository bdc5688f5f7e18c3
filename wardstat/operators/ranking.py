"""Global row positions without a single-partition window.

``Window.orderBy`` with no partition key sorts the whole table in one task.
Here the leading order column is cut at quantile points into buckets;
bucket sizes give each bucket its offset (a running sum over at most
``buckets`` rows) and rows are numbered only inside their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def global_positions(
    df: DataFrame,
    lead: str,
    descending: bool,
    ties: Sequence = (),
    alias: str = "position",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Add 1-based positions by ``lead`` (descending or not), then ``ties``.

    ``lead`` must be numeric, a date or a timestamp. Nulls come last when
    descending and first otherwise, as in Spark's default ordering.
    """
    kind = dict(df.dtypes)[lead]
    if kind.startswith("timestamp"):
        key = F.unix_micros(F.col(lead).cast("timestamp")).cast("double")
    elif kind == "date":
        key = F.unix_date(F.col(lead)).cast("double")
    else:
        key = F.col(lead).cast("double")
    key = -key if descending else key
    rows = df.withColumn("_k", key)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = rows.agg(F.percentile_approx("_k", probs, 10_000).alias("q")).first()["q"] or []
    cuts = sorted(set(cuts))
    inner = F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: c < F.col("_k"))) if cuts else F.lit(0)
    null_bucket = F.lit(len(cuts) + 1) if descending else F.lit(-1)
    rows = rows.withColumn("_b", F.when(F.col("_k").isNull(), null_bucket).otherwise(inner))
    sizes = rows.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes.select(
        "_b", F.coalesce(F.sum("_c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    order = [F.desc(lead) if descending else F.asc(lead), *ties]
    local = Window.partitionBy("_b").orderBy(*order)
    ranked = rows.join(offsets, "_b").withColumn(alias, (F.col("_off") + F.row_number().over(local)).cast("int"))
    return ranked.drop("_k", "_b", "_off")
