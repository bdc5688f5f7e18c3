"""Hard negatives for contrastive training, by a vertical scan of the vectors.

Each component x counts as floor(256 * x), so scores are integer inner products and ties are real
ties. Vectors are held by dimension. For an anchor, the dimensions are read in descending order of
its own magnitudes; after each few, the least and greatest contribution that the unread dimensions
can still make bounds every row's score, and rows that can't reach the wanted range of scores
leave the candidate set. What is left at the end has exact scores.

The first scan finds an anchor's positives, the best other rows of its label. Each positive opens a
window of scores, a stated share of its own, and a second scan finds the best rows of other
labels within the windows. Anchors are a query set: they are read in blocks of ``ANCHORS``, one after
the other, and each block meets all rows. A task keeps only the best few rows of each anchor.

Rows with a null id, label or vector, or with a null or non-finite component, take no part.
Of rows that repeat an id, the greatest counts. Missing components of shorter vectors count as 0;
components beyond ``LARGEST`` after scaling count as that. Equal scores are ranked by id. An empty
table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.llm.corpus import ragged, scratch_table

SCALE = 256
LARGEST = 2**26
ANCHORS = 8192
BLOCK_VALUES = 1 << 20
#: Dimensions that are read between two looks at the bounds.
STEP = 8


def typed_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, embedding)`` of the rows that may take part, one per id."""
    rows = vectors.select(
        vectors["vec_id"].cast("long").alias("vec_id"), vectors["label"].cast("long").alias("label"),
        vectors["embedding"].cast("array<double>").alias("embedding"),
    ).dropna()
    if rows.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return rows
    best = rows.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("best"))
    return best.select("vec_id", "best.*")


def scaled(batch: pa.RecordBatch | pa.Table, dims: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and a matrix of scaled vectors, without rows that hold a null or non-finite component."""
    column = batch.column("embedding")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    dims = int(lengths.max(initial=0)) if dims is None else dims
    matrix = np.zeros((len(lengths), dims))
    rows, places = np.repeat(np.arange(len(lengths)), lengths), ragged(np.zeros(len(lengths), np.int64), lengths)
    good = np.ones(len(lengths), bool)
    good[rows[~np.isfinite(values)]] = False
    inside = places < dims
    matrix[rows[inside], places[inside]] = values[inside]
    matrix = np.clip(np.floor(SCALE * matrix[good]), -LARGEST, LARGEST)
    return batch.column("vec_id").to_numpy()[good], batch.column("label").to_numpy()[good], matrix


class VerticalBlock:
    """Rows held by dimension, with the least and greatest value of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray, peak: float):
        self.ids, self.labels = ids, labels
        peak = max(peak, np.abs(matrix).max(initial=0))
        exact_in_single = matrix.shape[1] * peak * peak < 2**24
        self.columns = np.ascontiguousarray(matrix.T, np.float32 if exact_in_single else np.float64)
        self.low, self.high = matrix.min(axis=0), matrix.max(axis=0)

    def scores_within(self, anchor: np.ndarray, rows: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` with an inner product with ``anchor`` from ``low`` to ``high``, and these products."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        order = order[: np.count_nonzero(anchor)]
        ends = anchor[order] * self.low[order], anchor[order] * self.high[order]
        least, most = (np.concatenate([np.cumsum(end(*ends)[::-1])[::-1], [0]]) for end in (np.minimum, np.maximum))
        weights = anchor.astype(self.columns.dtype)
        scores = np.zeros(len(rows), self.columns.dtype)
        for start in range(0, len(order), STEP):
            read = order[start : start + STEP]
            scores += weights[read] @ self.columns[np.ix_(read, rows)]
            left = min(start + STEP, len(order))
            alive = (scores >= low - most[left]) & (scores <= high - least[left])
            rows, scores = rows[alive], scores[alive]
            if not len(rows):
                break
        inside = (scores >= low) & (scores <= high)
        return rows[inside], scores[inside].astype(np.int64)


def _blocks(batches: Iterable[pa.RecordBatch], anchors: np.ndarray) -> Iterator[VerticalBlock]:
    dims, peak = anchors.shape[1], np.abs(anchors).max(initial=0)
    size = max(1, BLOCK_VALUES // max(dims, 1))
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            ids, labels, matrix = scaled(batch.slice(start, size), dims)
            if len(ids):
                yield VerticalBlock(ids, labels, matrix, peak)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by id."""
    return np.lexsort((ids, -scores))[:k]


def _found_rows(pools: list[tuple[np.ndarray, np.ndarray]], anchor_ids: np.ndarray) -> pa.RecordBatch:
    scores, ids = (np.concatenate([pool[i] for pool in pools]) if pools else np.zeros(0, np.int64) for i in (0, 1))
    owners = np.repeat(anchor_ids, [len(pool[0]) for pool in pools])
    return pa.record_batch([pa.array(x, pa.int64()) for x in (owners, ids, scores)], ["anchor_id", "found_id", "score"])


FOUND = "anchor_id long, found_id long, score long"


def _positives_in(rows: DataFrame, shared, k: int) -> DataFrame:
    """Per task and anchor, the ``k`` best other rows of the same label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, matrix = shared.value
        pools = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        for block in _blocks(batches, matrix):
            for i, anchor in enumerate(matrix):
                same = np.flatnonzero((block.labels == labels[i]) & (block.ids != ids[i]))
                scores, found = pools[i]
                least = scores[k - 1] if len(scores) >= k else -np.inf
                places, new = block.scores_within(anchor, same, least, np.inf)
                if len(places):
                    scores, found = np.concatenate([scores, new]), np.concatenate([found, block.ids[places]])
                    top = _best(scores, found, k)
                    pools[i] = scores[top], found[top]
        yield _found_rows(pools, ids)

    return rows.mapInArrow(run, FOUND)


def _negatives_in(rows: DataFrame, shared, k: int) -> DataFrame:
    """Per task and anchor, the rows of other labels that are among the ``k`` best of any of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, matrix, windows = shared.value
        pools = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        needed = [[low for low, _ in of] for of in windows]
        for block in _blocks(batches, matrix):
            for i, anchor in enumerate(matrix):
                if not windows[i]:
                    continue
                others = np.flatnonzero(block.labels != labels[i])
                places, new = block.scores_within(anchor, others, min(needed[i]), max(high for _, high in windows[i]))
                if not len(places):
                    continue
                scores, found = np.concatenate([pools[i][0], new]), np.concatenate([pools[i][1], block.ids[places]])
                order = _best(scores, found, len(scores))
                kept = np.zeros(len(order), bool)
                for j, (low, high) in enumerate(windows[i]):
                    inside = np.flatnonzero((scores[order] >= low) & (scores[order] <= high))[:k]
                    kept[inside] = True
                    if len(inside) == k:
                        needed[i][j] = scores[order[inside[-1]]]
                pools[i] = scores[order[kept]], found[order[kept]]
        yield _found_rows(pools, ids)

    return rows.mapInArrow(run, FOUND)


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``low`` to ``high`` percent of the positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on ``vec_id``.
    """
    context = vectors.sparkSession.sparkContext
    rows = typed_vectors(vectors)
    anchors = rows.filter(is_anchor)
    blocks = anchors.count() // ANCHORS + 1
    results = []
    for block in range(blocks):
        ids, labels, matrix = scaled(anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow())
        near = _first(_positives_in(rows, context.broadcast((ids, labels, matrix)), positives), ["anchor_id"], positives)
        near = scratch_table(near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        windows = {i: set() for i in ids.tolist()}
        for row in near.select("anchor_id", "positive_score").distinct().collect():
            window = -(-low * row["positive_score"] // 100), high * row["positive_score"] // 100
            if window[0] <= window[1]:
                windows[row["anchor_id"]].add(window)
        shared = context.broadcast((ids, labels, matrix, [sorted(windows[i]) for i in ids.tolist()]))
        share = 100 * F.col("score")
        fitting = _negatives_in(rows, shared, negatives).join(near, "anchor_id").filter(
            (share >= low * F.col("positive_score")) & (share <= high * F.col("positive_score"))
        )
        results.append(scratch_table(_first(fitting, ["anchor_id", "positive_id"], negatives), "negatives"))
    found = results[0]
    for other in results[1:]:
        found = found.unionByName(other)
    return found.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
