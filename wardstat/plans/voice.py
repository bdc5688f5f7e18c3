"""Voice loudness for the emotion meter: a 0-100 level per recorded audio frame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardstat.functions.columns import signal_energy


def voice_levels(frames: DataFrame, id_col: str = "id", samples_col: str = "samples") -> DataFrame:
    """min(100, floor(100 x L2 norm of the samples)) per frame; an empty frame gives 0."""
    return frames.select(id_col, signal_energy(samples_col).alias("level"))
