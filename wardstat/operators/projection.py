"""Principal-component projection of vector columns.

The fit is one aggregate: every Arrow batch is reduced in NumPy to its
count, sum and d x d scatter matrix, and those are summed across tasks.
Only the d x d matrix reaches the driver, where NumPy finds its
eigenvectors; the projection is then a projection of literals on each row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _vec(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("array<double>")


def fit_pca(df: DataFrame, vec_col: str | Column, dim: int, k: int = 2) -> dict:
    """Means and the top ``k`` principal axes (unit, sign-fixed) of an array column.

    Axes are ordered by decreasing variance; each axis's entry of largest
    absolute value is made positive, so the result does not depend on the
    solver's sign choice.
    """
    v = df.select(_vec(vec_col).alias("_v")).where(F.col("_v").isNotNull())

    def moments(batches):
        # One row per Arrow batch: count, sum and uncentred scatter matrix.
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["_v"].to_numpy()).astype(np.float64)
            yield pd.DataFrame({"n": [len(x)], "s": [x.sum(axis=0)], "ss": [(x.T @ x).ravel()]})

    parts = v.mapInPandas(moments, "n long, s array<double>, ss array<double>")
    row = parts.agg(
        F.sum("n").alias("n"),
        Summarizer.sum(array_to_vector("s")).alias("s"),
        Summarizer.sum(array_to_vector("ss")).alias("ss"),
    ).first()
    n = row["n"] or 0
    if n == 0:
        mean, cov = np.zeros(dim), np.zeros((dim, dim))
    else:
        mean = row["s"].toArray() / n
        cov = row["ss"].toArray().reshape(dim, dim) / n - np.outer(mean, mean)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    axes = vectors[:, order].T.copy()
    for a in axes:
        # Of entries that tie for the largest, the first decides: rounding must not choose the sign.
        if a[np.argmax(np.abs(a) >= np.abs(a).max() - 1e-9)] < 0:
            a *= -1
    return {"mean": mean.tolist(), "axes": axes.tolist(), "variance": values[order].tolist()}


def project(df: DataFrame, vec_col: str | Column, model: dict, names: tuple[str, ...] = ("pc1", "pc2")) -> DataFrame:
    """Add one column per axis: the centred vector's coordinate along it."""
    mean = model["mean"]
    out = df
    v = _vec(vec_col)
    for name, axis in zip(names, model["axes"]):
        terms = [(v[i] - F.lit(float(mean[i]))) * F.lit(float(axis[i])) for i in range(len(mean))]
        out = out.withColumn(name, sum(terms[1:], terms[0]))
    return out
