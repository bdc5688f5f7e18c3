"""Ordered per-key sequences without putting a whole key on one task.

A plain ``Window.partitionBy(key)`` sorts every row of a key in one task;
one patient holding a large share of the readings would then run alone.
Here positions are computed in two levels (time slabs, then rows inside a
slab), and fixed-length windows are cut from bounded chunks of a series
that overlap by the window length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of a time slab used to rank a series: one hour.
SLAB_MICROS = 3_600 * 1_000_000
# Rows per chunk when cutting a long series into windows.
CHUNK_ROWS = 50_000


def with_positions(
    df: DataFrame, key: str, time_col: str, tie_cols: Sequence[str] = (), slab_micros: int = SLAB_MICROS
) -> DataFrame:
    """Add ``position`` (1-based, by time then ``tie_cols``) and ``total`` per key.

    Rows are counted per (key, slab); a running sum over that small table
    gives each slab its offset, and rows are ranked only inside their slab.
    """
    micros = F.unix_micros(F.col(time_col).cast("timestamp"))
    rows = df.withColumn("_slab", F.floor(micros / F.lit(slab_micros)))
    counts = rows.groupBy(key, "_slab").agg(F.count(F.lit(1)).alias("_c"))
    per_key = Window.partitionBy(key)
    offsets = counts.select(
        key,
        "_slab",
        F.coalesce(F.sum("_c").over(per_key.orderBy("_slab").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(per_key).alias("total"),
    )
    ranked = rows.join(offsets, [key, "_slab"], "inner")
    local = Window.partitionBy(key, "_slab").orderBy(time_col, *tie_cols)
    return ranked.withColumn("position", (F.col("_off") + F.row_number().over(local)).cast("int")).drop(
        "_slab", "_off"
    )


def sliding_windows(
    positioned: DataFrame, key: str, value_col: str, length: int = 10, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """For each row at position p > length, the values of rows p-length .. p-1 as ``seq``.

    The series is cut into chunks of ``chunk_rows`` positions; the last
    ``length`` rows of each chunk are copied into the next one, so every
    window is complete inside one chunk and no task holds more than
    ``chunk_rows + length`` rows of a key.
    """
    chunk = F.floor((F.col("position") - 1) / F.lit(chunk_rows))
    base = positioned.withColumn("_chunk", chunk).withColumn("_own", F.lit(True))
    tail = base.where((F.col("position") - 1) % F.lit(chunk_rows) >= F.lit(chunk_rows - length))
    carried = tail.withColumn("_chunk", F.col("_chunk") + 1).withColumn("_own", F.lit(False))
    both = base.unionByName(carried)
    w = Window.partitionBy(key, "_chunk").orderBy("position").rowsBetween(-length, -1)
    out = both.withColumn("seq", F.collect_list(value_col).over(w))
    return out.where(F.col("_own") & (F.col("position") > length)).drop("_chunk", "_own")


def latest_rows(df: DataFrame, key: str, time_col: str, value_col: str, tie_cols: Sequence[str] = (), length: int = 10) -> DataFrame:
    """The last ``length`` values of each key with at least that many rows, oldest first, and its last time.

    Spark drops all but a key's last rows within each task before it shuffles them, so long keys stay small.
    """
    back = F.row_number().over(Window.partitionBy(key).orderBy(*[F.desc(c) for c in (time_col, *tie_cols)]))
    last = df.withColumn("_back", back).where(F.col("_back") <= length)
    grouped = last.groupBy(key).agg(
        F.max(time_col).alias("end_time"), F.sort_array(F.collect_list(F.struct((-F.col("_back")).alias("_order"), value_col))).alias("_s")
    )
    return grouped.where(F.size("_s") == length).select(key, "end_time", F.transform("_s", lambda s: s[value_col]).alias("seq"))
