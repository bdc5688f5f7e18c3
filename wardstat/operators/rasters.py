"""Grey pictures as pixel arrays: resampling and scoring of whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pixels that are resampled at once.
BLOCK_PIXELS = 4_000_000


def cell_shares(length: int, size: int) -> np.ndarray:
    """How much of each of ``length`` pixels falls into each of ``size`` equal cells; every cell's shares add up to 1."""
    edges = np.arange(size + 1) * length / size
    pixels = np.arange(length)
    covered = np.minimum(edges[1:, None], pixels + 1) - np.maximum(edges[:-1, None], pixels)
    return np.clip(covered, 0, None) * size / length


def resample(pictures: np.ndarray, size: int) -> np.ndarray:
    """Pictures ``(n, height, width)`` as ``(n, size, size)``: each new pixel is the mean of the area it covers."""
    rows, columns = (cell_shares(n, size) for n in pictures.shape[1:])
    return rows @ pictures @ columns.T


def linear_picture_scores(pictures: DataFrame, weights: np.ndarray, biases: np.ndarray, size: int) -> DataFrame:
    """``pictures`` with ``scores``: per class, weights times the picture in ``size`` x ``size`` pixels of 0 to 1, plus bias.

    ``pictures`` has ``height``, ``width`` and ``pixels`` (0 to 255, row by row). ``scores`` is null for damaged
    pictures: pixels that are missing, out of range, or not height times width many.
    """
    shared = pictures.sparkSession.sparkContext.broadcast((weights, biases))
    count = F.col("height").cast("long") * F.col("width")
    sound = (F.size("pixels") == count) & (count > 0) & ~F.exists("pixels", lambda p: p.isNull() | ~p.between(0, 255))

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        weights, biases = shared.value
        for heights, widths, pixels in batches:
            heights, widths = (x.fill_null(0).to_numpy(zero_copy_only=False) for x in (heights, widths))
            good = pixels.is_valid().to_numpy(zero_copy_only=False)
            scores = np.zeros((len(pixels), len(biases)))
            for height, width in {(h, w) for h, w, g in zip(heights.tolist(), widths.tolist(), good) if g}:
                places = np.flatnonzero(good & (heights == height) & (widths == width))
                step = max(1, BLOCK_PIXELS // (height * width))
                for start in range(0, len(places), step):
                    some = places[start : start + step]
                    block = pixels.take(pa.array(some)).flatten().to_numpy().reshape(len(some), height, width)
                    scores[some] = resample(block / 255.0, size).reshape(len(some), -1) @ weights.T + biases
            offsets = pa.array(np.arange(len(pixels) + 1) * len(biases), pa.int32())
            yield pa.ListArray.from_arrays(offsets, pa.array(scores.ravel()), mask=pa.array(~good))

    return pictures.withColumn("scores", score("height", "width", F.when(sound, F.col("pixels"))))
