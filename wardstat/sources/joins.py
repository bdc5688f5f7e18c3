"""Join helpers that broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it to a shuffle join.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for the
    dictionary-like tables it is meant for.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, *cols: str, per_task_rows: int | None = None, n_rows: int | None = None) -> DataFrame:
    """Repartition ``df`` over at least the cluster's parallelism before CPU-heavy work.

    Adaptive execution merges small shuffle outputs into few partitions,
    which is right for light rows but leaves expanding or compute-heavy
    steps (combinations, distance blocks) on one task. An explicit
    partition count is kept as given. With ``n_rows`` and
    ``per_task_rows`` the count also grows with the data.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    if n_rows is not None and per_task_rows:
        n = max(n, -(-n_rows // per_task_rows))
    return df.repartition(n, *cols) if cols else df.repartition(n)
