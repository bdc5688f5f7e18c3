"""Exact k-nearest neighbours (squared Euclidean) of query vectors in a corpus.

The search works on different vectors: rows with equal vectors share one search, and each vector
stands for the lowest of its ids. No task holds more than a bounded number of vectors, and cells
that can't hold a neighbour are skipped without losing exactness:

1. A few pivots (vectors drawn by a seeded hash, at most ``max_pivots``) divide the corpus into
   cells: a vector belongs to its nearest pivot.
2. Each query is searched in its own cell. Its k-th distance there bounds the k-th distance overall.
3. A query goes on to another cell only if the cell's radius and the plane halfway between the two
   pivots leave room for a neighbour within that bound.
4. Queries and members of a cell meet in groups of about ``group_rows`` each. A matrix product
   finds the candidates; their distances are then computed from the exact differences.

Ties are broken by the lower id. In a self-join a vector is never its own neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.functions.columns import key_hash
from wardstat.session import checkpoint_dir

MAX_PIVOTS = 64
GROUP_ROWS = 65_536
# A corpus up to this size is searched as one cell.
ONE_CELL_ROWS = 4096
# Queries and members of one matrix product, and pairs measured exactly at a time.
QUERY_STEP, MEMBER_STEP, PAIR_STEP = 512, 4096, 100_000
SLACK = 1e-9


def knn_self_join(
    df: DataFrame,
    id_col: str,
    vec_col: str,
    k: int = 3,
    seed: int = 42,
    max_pivots: int = MAX_PIVOTS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Rows (query_id, rank, neighbour id, squared distance) for every vector among the others."""
    return knn_join(df, df, id_col, vec_col, k, True, seed, max_pivots, group_rows)


def knn_join(
    queries: DataFrame,
    corpus: DataFrame,
    id_col: str,
    vec_col: str,
    k: int = 3,
    exclude_same_id: bool = False,
    seed: int = 42,
    max_pivots: int = MAX_PIVOTS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """The ``k`` nearest corpus vectors of every query vector (query_id, rank, id, distance).

    With ``exclude_same_id`` a corpus row never matches the query with the
    same id (a vector is not its own neighbour).
    """
    spark = corpus.sparkSession
    checkpoint_dir(spark)
    floats = all(df.schema[vec_col].dataType == T.ArrayType(T.FloatType()) for df in (queries, corpus))
    held, members = _different_vectors(corpus, id_col, vec_col, "float" if floats else "double")
    asked, askers = (held, members) if queries is corpus else _different_vectors(queries, id_col, vec_col, "float" if floats else "double")
    n = held.count()
    if n == 0:
        return spark.createDataFrame([], KNN_RESULT)
    # One more than asked for, as the query itself may be among them.
    want = k + int(exclude_same_id)
    n_pivots = 1 if n <= min(group_rows, ONE_CELL_ROWS) else min(max_pivots, math.ceil(math.sqrt(n)))
    drawn = held.orderBy(key_hash(seed, "id"), "id").limit(n_pivots).collect()
    pivots = np.array([r["vec"] for r in drawn], dtype=np.float64)
    near = _search_cells(asked, held, pivots, want, seed, group_rows)

    # Of equal vectors only the lowest ids can be among the nearest.
    by_id = Window.partitionBy("rep").orderBy("id")
    lowest = members.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= want).select("rep", "id")
    best = near.join(lowest, "rep").withColumn("_n", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id")))
    best = best.where(F.col("_n") <= want).groupBy("query").agg(F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("best"))
    found = askers.select(F.col("id").alias("query_id"), F.col("rep").alias("query")).join(best, "query")
    others = F.filter("best", lambda x: x["id"] != F.col("query_id")) if exclude_same_id else F.col("best")
    ranked = found.select("query_id", F.posexplode(F.slice(others, 1, k)).alias("_at", "_hit"))
    return ranked.select("query_id", (F.col("_at") + 1).cast("int").alias("rank"), "_hit.id", "_hit.distance")


def _different_vectors(df: DataFrame, id_col: str, vec_col: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """Each different vector with its lowest id (id, vec), and every row's id with that id (id, rep)."""
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast(f"array<{kind}>").alias("vec"))
    # A vector with a missing or infinite component has no distance to any other.
    rows = rows.where(F.col("vec").isNotNull() & F.forall("vec", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    held = rows.groupBy("vec").agg(F.min("id").alias("id")).select("id", "vec").checkpoint()
    return held, rows.join(held.select(F.col("id").alias("rep"), "vec"), "vec").select("id", "rep").checkpoint()


def _search_cells(asked: DataFrame, held: DataFrame, pivots: np.ndarray, want: int, seed: int, group_rows: int) -> DataFrame:
    """The ``want`` nearest of the different vectors ``held`` for each of ``asked``: (query, rep, distance)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                d = _sq_dists(_matrix(batch.column("vec")), pivots)
                cell = d.argmin(axis=1)
                home = np.sqrt(d[np.arange(len(d)), cell])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(home)], ["id", "vec", "cell", "home"])

    schema = T.StructType([*held.schema.fields, T.StructField("cell", T.IntegerType()), T.StructField("home", T.DoubleType())])
    members = held.mapInArrow(place, schema).checkpoint()
    queries = (members if asked is held else asked.mapInArrow(place, schema).checkpoint()).withColumn("bound", F.lit(float("inf")))
    cells = {r["cell"]: (r["n"], r["radius"]) for r in members.groupBy("cell").agg(F.count("*").alias("n"), F.max("home").alias("radius")).collect()}
    sizes = {c: n for c, (n, _) in cells.items()}
    first = _meet(queries, members, sizes, want, seed, group_rows)
    if len(pivots) == 1 and sizes[0] <= group_rows:
        return first
    first = _nearest_of(first, want).checkpoint()

    radius = np.array([cells[c][1] if c in cells else -np.inf for c in range(len(pivots))])
    apart = np.sqrt(_sq_dists(pivots, pivots))

    def onward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other cells that may hold a neighbour of each query."""
        for batch in batches:
            if len(batch):
                d = _sq_dists(_matrix(batch.column("vec")), pivots)
                cell, bound = (batch.column(c).to_numpy() for c in ("cell", "bound"))
                own = d[np.arange(len(d)), cell]
                with np.errstate(divide="ignore", invalid="ignore"):
                    plane = np.nan_to_num((d - own[:, None]) / (2 * apart[cell]), nan=0.0)
                least = np.maximum(np.sqrt(d) - radius, plane)
                open_cells = least <= (np.sqrt(bound) + SLACK * (1 + np.sqrt(d.max(axis=1))))[:, None]
                open_cells[np.arange(len(d)), cell] = False
                ends = np.concatenate([[0], np.cumsum(open_cells.sum(axis=1))]).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(open_cells)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vec"), batch.column("bound"), listed], ["id", "vec", "bound", "cells"])

    last = first.groupBy("query").agg(F.count("*").alias("_n"), F.max("distance").alias("_d"))
    bounded = queries.drop("bound", "home").join(last, queries["id"] == last["query"], "left").select(
        "id", "vec", "cell", F.when(F.col("_n") >= want, F.col("_d")).otherwise(float("inf")).alias("bound")
    )
    schema = T.StructType([*held.schema.fields, T.StructField("bound", T.DoubleType()), T.StructField("cells", T.ArrayType(T.IntegerType()))])
    going = bounded.mapInArrow(onward, schema).where(F.size("cells") > 0).checkpoint()
    second = _meet(going.select("id", "vec", "bound", F.explode("cells").alias("cell")), members, sizes, want, seed, group_rows)
    return _nearest_of(first.unionByName(second), want)


def _nearest_of(found: DataFrame, want: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("distance", "rep")
    return found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= want).drop("_n")


def _meet(queries: DataFrame, members: DataFrame, sizes: dict[int, int], want: int, seed: int, group_rows: int) -> DataFrame:
    """Search each query (id, vec, bound, cell) among the members of its cell, in groups of bounded size."""
    asked = {r["cell"]: r["count"] for r in queries.groupBy("cell").count().collect()}
    parts = {c: (math.ceil(n / group_rows), math.ceil(sizes[c] / group_rows)) for c, n in asked.items() if c in sizes}
    if not parts:
        return queries.sparkSession.createDataFrame([], FOUND)
    # One row per cell, and there are at most as many as pivots: broadcast.
    table = F.broadcast(queries.sparkSession.createDataFrame([(c, q, m) for c, (q, m) in parts.items()], "cell int, _q int, _m int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda n: F.pmod(key_hash(seed + 1, "id"), F.col(n)).cast("int")
    left = queries.join(table, "cell").select("id", "vec", "bound", "cell", one("_q").alias("q"), every("_m").alias("m"))
    right = members.join(table, "cell").select("id", "vec", F.lit(None).cast("double").alias("bound"), "cell", every("_q").alias("q"), one("_m").alias("m"))
    n_groups = sum(q * m for q, m in parts.values())
    tasks = max(queries.sparkSession.sparkContext.defaultParallelism, n_groups)
    return left.unionByName(right).repartition(tasks, "cell", "q", "m").groupBy("cell", "q", "m").applyInArrow(
        lambda group: _search_group(group, want), FOUND
    )


def _search_group(group: pa.Table, want: int) -> pa.Table:
    """The ``want`` nearest members (rows without a bound) of each query, none beyond the query's bound."""
    bound = group.column("bound").to_numpy()
    is_query = ~np.isnan(bound)
    ids = group.column("id").to_numpy()
    vectors = _matrix(group.column("vec"))
    q, m, bound = vectors[is_query], vectors[~is_query], bound[is_query]
    q_ids, m_ids = ids[is_query], ids[~is_query]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(q) and len(m):
        norms = np.einsum("ij,ij->i", m, m)
        # |m|^2 - 2qm in one product; with |q|^2 it is the squared distance, but for rounding.
        extended = np.column_stack([m, norms])
        rounding = 8 * (m.shape[1] + 4) * np.finfo(np.float64).eps
        for s in range(0, len(q), QUERY_STEP):
            x = q[s : s + QUERY_STEP]
            own = np.einsum("ij,ij->i", x, x)
            slack = rounding * (own + norms.max())
            limit = bound[s : s + QUERY_STEP].copy()
            row, hit, dist = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            turned = np.column_stack([-2 * x, np.ones(len(x))])
            for t in range(0, len(m), MEMBER_STEP):
                near = turned @ extended[t : t + MEMBER_STEP].T
                top = limit - own + slack
                if np.isinf(limit).any() and near.shape[1] >= want:
                    top = np.minimum(top, np.partition(near, want - 1, axis=1)[:, want - 1] + 2 * slack)
                r, c = np.nonzero(near <= top[:, None])
                if not len(r):
                    continue
                c += t
                d = np.concatenate([_pair_dists(x[r[a : a + PAIR_STEP]], m[c[a : a + PAIR_STEP]]) for a in range(0, len(r), PAIR_STEP)])
                row, hit, dist = np.concatenate([row, r]), np.concatenate([hit, c]), np.concatenate([dist, d])
                order = np.lexsort((m_ids[hit], dist, row))
                row, hit, dist = row[order], hit[order], dist[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                full = place == want - 1
                limit[row[full]] = np.minimum(limit[row[full]], dist[full])
                row, hit, dist = (z[place < want] for z in (row, hit, dist))
            found.append((q_ids[s + row], m_ids[hit], dist))
    return pa.table(dict(zip(("query", "rep", "distance"), map(np.concatenate, zip(*found)))))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        rows = column.to_numpy()
    else:
        rows = column.to_numpy(zero_copy_only=False)
    return np.stack(rows).astype(np.float64) if len(rows) else np.empty((0, 0))


def _pair_dists(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    diff = x - y
    return np.einsum("ij,ij->i", diff, diff)


def _sq_dists(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between rows of x and rows of y (exact differences, chunked)."""
    out = np.empty((x.shape[0], y.shape[0]), dtype=np.float64)
    step = max(1, 4_000_000 // max(1, y.shape[0] * max(1, y.shape[1])))
    for s in range(0, x.shape[0], step):
        diff = x[s:s + step, None, :] - y[None, :, :]
        out[s:s + step] = np.einsum("ijk,ijk->ij", diff, diff)
    return out


FOUND = "query long, rep long, distance double"
KNN_RESULT = "query_id long, rank int, id long, distance double"
