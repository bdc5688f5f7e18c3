"""Linear models that a few wild targets don't pull away: Huber's loss by reweighted normal equations.

Each pass weighs a row down where its residual exceeds the usual spread and solves the weighted normal
equations. These are sums over rows, so tasks add up their own and only the sums travel, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Residuals beyond this many standard deviations are weighed down; 95% efficient where errors are normal.
BEND = 1.345
#: Mean square of a standard normal value bent at ``BEND``.
BENT_SQUARE = 0.7102
#: The spread is estimated anew in the first passes and then held, so that the rest settle.
SPREAD_PASSES, MAX_PASSES, SETTLED = 8, 50, 1e-5


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _pass(rows: DataFrame, weights: np.ndarray, spreads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums over all rows: per target the weighted normal equations and the bent squares of residuals, with the row count."""
    outputs, inputs = weights.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, sides, squares = np.zeros((outputs, inputs, inputs)), np.zeros((outputs, inputs)), np.zeros(outputs + 1)
        for batch in batches:
            x = np.column_stack([_matrix(batch.column("features"), batch.num_rows), np.ones(batch.num_rows)])
            y = _matrix(batch.column("targets"), batch.num_rows)
            off = np.abs(y - x @ weights.T) / spreads
            trust = np.minimum(1, BEND / np.maximum(off, BEND))
            for k in range(outputs):
                weighted = x * trust[:, k : k + 1]
                products[k] += weighted.T @ x
                sides[k] += weighted.T @ y[:, k]
            squares += [*(np.minimum(off, BEND) ** 2).sum(axis=0), len(x)]
        sums = np.concatenate([products.ravel(), sides.ravel(), squares])
        yield pa.record_batch([pa.array(np.arange(len(sums)), pa.int32()), pa.array(sums)], ["place", "total"])

    totals = np.zeros(outputs * inputs * (inputs + 1) + outputs + 1)
    for row in rows.mapInArrow(run, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        totals[row["place"]] = row["total"]
    products, sides, squares = np.split(totals, [outputs * inputs**2, outputs * inputs * (inputs + 1)])
    return products.reshape(outputs, inputs, inputs), sides.reshape(outputs, inputs), squares


def huber_fit(rows: DataFrame, start: np.ndarray) -> np.ndarray:
    """Weights ``(targets, features + 1)``, the last one being the constant.

    ``rows`` has the arrays ``features`` and ``targets`` of doubles without nulls, and is read once a pass. ``start`` holds
    weights of a plausible model; without rows they are returned.
    """
    guess = [F.aggregate(F.zip_with("features", F.array(*map(F.lit, w[:-1].tolist())), lambda x, c: x * c), F.lit(float(w[-1])), lambda a, b: a + b) for w in start]
    misses = rows.agg(*[F.percentile_approx(F.abs(F.col("targets")[k] - g), 0.5, 10_000).alias(str(k)) for k, g in enumerate(guess)]).first()
    if misses[0] is None:
        return start
    weights, spreads = start, np.maximum(np.array(misses, float) / 0.6745, 1e-9)
    for i in range(MAX_PASSES):
        products, sides, squares = _pass(rows, weights, spreads)
        fitted = np.array([np.linalg.lstsq(a, b, rcond=None)[0] for a, b in zip(products, sides)])
        if i < SPREAD_PASSES:
            spreads = np.maximum(spreads * np.sqrt(squares[:-1] / squares[-1] / BENT_SQUARE), 1e-9)
        moved, weights = np.abs(fitted - weights).max(), fitted
        if i >= SPREAD_PASSES and moved < SETTLED:
            break
    return weights
