"""Helpers shared by the MLlib training jobs.

Fitted preprocessing (fills, scaling) is turned into a ``SQLTransformer``
with literal statistics, so a saved ``PipelineModel`` carries everything
needed to score new rows the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scaling_stage(stats: dict[str, dict], suffix: str = "_z") -> SQLTransformer:
    """SELECT with each column filled and standardised by fitted literals."""
    parts = []
    for c, s in stats.items():
        x = f"CAST(`{c}` AS DOUBLE)"
        if s.get("fill") is not None:
            x = f"COALESCE({x}, {float(s['fill'])!r})"
        mean = float(s["mean"]) if s.get("mean") is not None else 0.0
        std = float(s["std"]) if s.get("std") not in (None, 0.0) else 1.0
        parts.append(f"({x} - ({mean!r})) / ({std!r}) AS `{c}{suffix}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def assembler(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep")


def chain(*stages) -> PipelineModel:
    """A pipeline of already fitted stages."""
    return PipelineModel(stages=list(stages))


def probabilities(df: DataFrame, names: Sequence[str], col: str = "probability") -> DataFrame:
    arr = vector_to_array(F.col(col))
    return df.select("*", *[arr[i].alias(n) for i, n in enumerate(names)])


def save(model, path: str) -> None:
    model.write().overwrite().save(path)


def save_and_load(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted pipeline and score with the copy read back.

    The saved copy is what later runs use, and it carries no training
    summary: such a summary holds a reference to the session, which cannot
    be shipped to tasks once the session has recorded observed metrics.
    """
    save(model, path)
    return PipelineModel.load(path)


# Rows per partition of a training set: iterative fitters run many small
# jobs, so the input is sized to the data instead of the shuffle default.
ROWS_PER_PARTITION = 40_000


def fit_input(
    df: DataFrame, n_rows: int, prep: PipelineModel | None = None, columns: Sequence[str] = ("features", "label"),
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Training input repartitioned to its size and checkpointed for the many fitting passes.

    Features are made by ``prep`` after the rows have moved, as they are wider than the rows, and only
    ``columns`` are kept.
    """
    from wardstat.session import checkpoint_dir

    parts = max(1, -(-n_rows // rows_per_partition))
    checkpoint_dir(df.sparkSession)
    dealt = df.repartition(parts)
    return (prep.transform(dealt) if prep else dealt).select(*columns).checkpoint()
