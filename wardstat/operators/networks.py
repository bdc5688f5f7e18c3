"""Small networks fitted over many rows: MLlib's multilayer perceptron, with the gradients summed by NumPy in the tasks.

Every round of the fit passes over all rows. They stay packed in blocks of floats where Spark cached them; only the
weights go out to the tasks, and only summed gradients come back. The result is MLlib's own model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that go through the layers together; their values stay in the processor's cache.
STEP = 256
#: Past moves that shape the next direction, and past losses that the latest is held against.
MEMORY = 10
#: A step must lower the loss by this share of what the slope promises, and leave at most this share of the slope.
ENOUGH, FLATTER = 1e-4, 0.9
#: Steps tried along one direction.
MAX_TRIES = 20


def _layers(weights: np.ndarray, sizes: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of MLlib's weight vector: per layer the matrix (inputs, outputs) and the constants."""
    out, at = [], 0
    for n_in, n_out in zip(sizes, sizes[1:]):
        end = at + n_in * n_out
        out.append((weights[at:end].reshape(n_in, n_out), weights[end : end + n_out]))
        at = end + n_out
    return out


def loss_sums(blocks: Iterable[np.ndarray], weights: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """Sums over rows: the gradient, then the cross entropy of fitted and of held back rows, then the weight of both.

    A row of a block holds the features, its weight as a fitted and as a held back row, and its class. Hidden layers are
    sigmoid, the last is softmax. Rows are worked on in the precision of their block and summed in doubles.
    """
    sums = np.zeros(len(weights) + 4)
    slopes = _layers(sums[:-4], sizes)
    for block in blocks:
        layers = _layers(weights.astype(block.dtype), sizes)
        for start in range(0, len(block), STEP):
            rows = block[start : start + STEP]
            weight, place = rows[:, -3:-1], (np.arange(len(rows)), rows[:, -1].astype(int))
            values = [rows[:, :-3]]
            for matrix, constants in layers[:-1]:
                z = values[-1] @ matrix
                z += constants
                # Beyond this bound a sigmoid is as good as 0, and exp would overflow.
                np.exp(np.minimum(np.negative(z, out=z), 80, out=z), out=z)
                z += 1
                values.append(np.reciprocal(z, out=z))
            z = values[-1] @ layers[-1][0] + layers[-1][1]
            z -= z.max(axis=1, keepdims=True)
            total = np.exp(z).sum(axis=1)
            sums[-4:-2] += (np.log(total) - z[place]) @ weight
            sums[-2:] += weight.sum(axis=0)
            off = np.exp(z) / total[:, None]
            off[place] -= 1
            off *= weight[:, :1]
            for k in range(len(layers) - 1, -1, -1):
                slopes[k][0][:] += values[k].T @ off
                slopes[k][1][:] += off.sum(axis=0)
                if k:
                    off = off @ layers[k][0].T
                    off *= values[k]
                    off *= 1 - values[k]
    return sums


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray, float]], start: np.ndarray, rounds: int, tolerance: float
) -> np.ndarray:
    """L-BFGS on ``loss``, which returns value, gradient and the value on rows held back; weights of the round best on those.

    It ends after ``rounds``, or once the loss moves by less than ``tolerance`` of its first value.
    """
    at, (value, slope, held) = start, loss(start)
    best, lowest = at, held
    first, values, moves = value, [value], []
    for _ in range(rounds):
        if np.linalg.norm(slope) <= max(tolerance * value, 1e-8):
            break
        way, shares = -slope, []
        for moved, turned in reversed(moves):
            shares.append(moved @ way / (moved @ turned))
            way = way - shares[-1] * turned
        if moves:
            moved, turned = moves[-1]
            way = way * (moved @ turned / (turned @ turned))
        for (moved, turned), share in zip(moves, reversed(shares)):
            way = way + (share - turned @ way / (moved @ turned)) * moved
        fall = slope @ way
        low, high, step = 0.0, np.inf, 1.0 if moves else 1 / np.linalg.norm(slope)
        for _ in range(MAX_TRIES):
            new_value, new_slope, held = loss(at + step * way)
            if not new_value <= value + ENOUGH * step * fall:
                high = step
            elif new_slope @ way < FLATTER * fall:
                low = step
            else:
                break
            step = (low + high) / 2 if high < np.inf else 2 * low
        else:
            break
        moves = [*moves, (step * way, new_slope - slope)][-MEMORY:]
        at, value, slope = at + step * way, new_value, new_slope
        if held <= lowest:
            best, lowest = at, held
        values = [*values, value][-MEMORY:]
        if abs(value - max(values)) <= tolerance * first:
            break
    return best


def _packed(rows: DataFrame, features: str, label: str, weight: str, held: str) -> RDD:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float32)
            yield pa.record_batch([pa.array([values.tobytes()], pa.binary()), pa.array([batch.num_rows])], ["block", "n"])

    fitted, kept = [F.when(side, F.col(weight)).otherwise(0).cast("double") for side in (~F.col(held), F.col(held))]
    row = F.concat(vector_to_array(features), F.array(fitted, kept, F.col(label).cast("double")))
    return rows.select(row).mapInArrow(pack, "block binary, n long").rdd.map(
        lambda r: np.frombuffer(r["block"], np.float32).reshape(r["n"], -1)
    )


def fit_network(
    network: MultilayerPerceptronClassifier, rows: DataFrame, weight: str, held: str
) -> MultilayerPerceptronClassificationModel:
    """Fit ``network`` to rows that count ``weight`` times each, from the start that its seed gives.

    Rows where ``held`` is true don't shape the weights. They tell which round to keep, as a network with more weights
    than rows learns the rows by heart in the end. Without such rows the last round counts.
    """
    sizes, one = network.getLayers(), rows.limit(1)
    start = network.copy({network.maxIter: 0}).fit(one).weights.toArray()
    blocks = _packed(rows, network.getFeaturesCol(), network.getLabelCol(), weight, held)
    # One task per core: a pass is short, so starting more tasks would take longer than the sums.
    blocks = blocks.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray, float]:
        sums = blocks.mapPartitions(lambda part: [loss_sums(part, weights, sizes)]).reduce(np.add)
        fitted, kept = sums[-2] or 1, sums[-1] or 1
        return sums[-4] / fitted, sums[:-4] / fitted, sums[-3] / kept

    weights = minimise(loss, start, network.getMaxIter(), network.getTol())
    blocks.unpersist()
    return network.copy({network.maxIter: 0, network.initialWeights: Vectors.dense(weights)}).fit(one)
