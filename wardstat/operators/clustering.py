"""k-means on weighted distinct points, and density clustering on a grid.

Both collapse repeated points to one weighted row first: segmentation
features take few distinct values however many admissions there are, so
the iterative work runs on that small table and results are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.session import checkpoint_dir

# Largest core-point graph labelled inside one task; bigger graphs use propagation rounds.
SMALL_GRAPH_EDGES = 2_000_000

# Lloyd steps end by themselves; this only stops a run that rounding keeps in a circle.
MAX_STEPS = 2_000


def weighted_points(df: DataFrame, coords: Sequence[str]) -> DataFrame:
    """Distinct coordinate tuples with the number of rows at each (``weight``)."""
    return df.groupBy(*coords).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_kmeans(points: DataFrame, features: str, k: int, seed: int = 42, weight: str | None = None, max_iter: int = 50):
    """MLlib k-means (k-means|| start, Lloyd steps) to a near fixed point."""
    km = KMeans(k=k, seed=seed, featuresCol=features, predictionCol="cluster", maxIter=max_iter, tol=1e-9)
    if weight:
        km = km.setWeightCol(weight)
    return km.fit(points)


def _nearest(x, centres: list[list[float]]):
    """Index of the nearest centre (lowest index on ties) of array column ``x``."""
    d = [
        F.aggregate(
            F.zip_with(x, F.array(*[F.lit(float(v)) for v in c]), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0), lambda acc, y: acc + y,
        )
        for c in centres
    ]
    best, best_v = F.lit(0), d[0]
    for i, v in enumerate(d[1:], start=1):
        better = v < best_v
        best = F.when(better, F.lit(i)).otherwise(best)
        best_v = F.when(better, v).otherwise(best_v)
    return best.cast("int")


def _distance(x, centres: list[list[float]]):
    """Squared distance of array column ``x`` to the nearest centre."""
    to = [F.aggregate(F.zip_with(x, F.array(*map(F.lit, c)), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, y: acc + y) for c in centres]
    return F.least(*to) if len(to) > 1 else to[0]


def polish_kmeans(points: DataFrame, vec: str, weight: str | None, centres: list[list[float]], max_steps: int = MAX_STEPS):
    """Exact Lloyd steps until the centres stop changing.

    Each step assigns every point to its nearest centre and recomputes the
    centres as (weighted) member means, so the final state is a fixed
    point: centres are their members' means. A cluster that lost all its points starts
    again at the point farthest from any centre; only where there are fewer different points than
    clusters do some go. Centres are k x d numbers held as literals.
    """
    w = F.col(weight) if weight else F.lit(1.0)
    dim = len(centres[0])
    rows = points.select(vec, w.alias("_w"))
    for _ in range(max_steps):
        labelled = rows.withColumn("cluster", _nearest(F.col(vec), centres))
        sums = labelled.groupBy("cluster").agg(
            F.sum("_w").alias("_n"), *[F.sum(F.col(vec)[i] * F.col("_w")).alias(f"s{i}") for i in range(dim)]
        ).orderBy("cluster").collect()
        new = [[r[f"s{i}"] / r["_n"] for i in range(dim)] for r in sums]
        if len(new) == len(centres) and all(
            abs(a - b) <= 1e-12 * max(1.0, abs(b)) for c1, c2 in zip(new, centres) for a, b in zip(c1, c2)
        ):
            return new
        for _ in range(len(centres) - len(new)):
            far = rows.select(vec, _distance(F.col(vec), new).alias("_d")).orderBy(F.desc("_d"), vec).first()
            if far["_d"] > 0:
                new.append([float(x) for x in far[vec]])
        centres = new
    raise RuntimeError(f"the centres still move after {max_steps} steps")


def _fit_and_assign(pts: DataFrame, id_cols: Sequence[str], k: int, seed: int, weight: str | None):
    # The fit makes many passes: cut the lineage once so each pass reads the points only.
    checkpoint_dir(pts.sparkSession)
    pts = pts.checkpoint()
    model = fit_kmeans(pts.withColumn("_f", array_to_vector("_x")), "_f", k, seed, weight=weight)
    centres = polish_kmeans(pts, "_x", weight, [list(map(float, c)) for c in model.clusterCenters()])
    assigned = pts.withColumn("cluster", _nearest(F.col("_x"), centres))
    w = F.col(weight) if weight else F.lit(1)
    sizes = assigned.groupBy("cluster").agg(F.sum(w).cast("bigint").alias("size"))
    centre_rows = pts.sparkSession.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    return assigned.select(*id_cols, "cluster"), centre_rows.join(sizes, "cluster", "left")


def kmeans_on_columns(df: DataFrame, coords: Sequence[str], k: int, seed: int = 42):
    """Cluster rows by ``coords`` via their weighted distinct points.

    Returns (cluster of each distinct point, centres with sizes). Equal
    points always share a cluster.
    """
    pts = weighted_points(df, coords).withColumn("_x", F.array(*[F.col(c).cast("double") for c in coords]))
    return _fit_and_assign(pts, list(coords), k, seed, "weight")


def kmeans_on_vectors(df: DataFrame, id_col: str, vec_col: str, k: int, seed: int = 42):
    """Cluster array vectors; returns (id, cluster) and centres with sizes."""
    pts = df.where(F.col(vec_col).isNotNull()).select(id_col, F.col(vec_col).cast("array<double>").alias("_x"))
    return _fit_and_assign(pts, [id_col], k, seed, None)


def dbscan(
    points: DataFrame, coords: Sequence[str], eps: float, min_size: int, weight: str = "weight", max_rounds: int = 10_000
) -> DataFrame:
    """Density clusters of weighted distinct points: cluster id, or -1 for noise.

    A point is core when the weight within ``eps`` (itself included) is at
    least ``min_size``. Core points within ``eps`` are linked and labelled by
    connected components: union-find inside one task when the core graph
    has at most ``SMALL_GRAPH_EDGES`` edges (checked), otherwise min-label
    propagation with pointer jumping, checkpointed every round.
    A non-core point within ``eps`` of a core point takes the cluster of its
    nearest core point. Neighbours are found by joining grid cells of side
    ``eps`` with their adjacent cells, so only nearby pairs are compared.
    """
    dims = list(coords)
    pts = points.select(*dims, F.col(weight).alias("w"), F.xxhash64(*dims).alias("pid"))
    for c in dims:
        pts = pts.withColumn(f"_g_{c}", F.floor(F.col(c) / F.lit(eps)).cast("long"))
    offsets = [()]
    for _ in dims:
        offsets = [o + (d,) for o in offsets for d in (-1, 0, 1)]
    shifted = pts.select(
        "pid", *dims, "w",
        F.explode(F.array(*[F.struct(*[(F.col(f"_g_{c}") + F.lit(o[i])).alias(f"_g_{c}") for i, c in enumerate(dims)]) for o in offsets])).alias("_cell"),
    ).select("pid", *dims, "w", *[F.col(f"_cell._g_{c}").alias(f"_g_{c}") for c in dims])
    left = shifted.select(F.col("pid").alias("a"), *[F.col(c).alias(f"a_{c}") for c in dims], *[f"_g_{c}" for c in dims])
    right = pts.select(F.col("pid").alias("b"), *[F.col(c).alias(f"b_{c}") for c in dims], F.col("w").alias("bw"), *[f"_g_{c}" for c in dims])
    d2 = sum(((F.col(f"a_{c}") - F.col(f"b_{c}")) ** 2 for c in dims), F.lit(0.0))
    pairs = left.join(right, [f"_g_{c}" for c in dims]).withColumn("d2", d2).where(F.col("d2") <= F.lit(eps * eps))
    pairs = pairs.select("a", "b", "bw", "d2")
    checkpoint_dir(points.sparkSession)
    pairs = pairs.checkpoint()
    density = pairs.groupBy("a").agg(F.sum("bw").alias("_dens"))
    core = density.where(F.col("_dens") >= F.lit(min_size)).select(F.col("a").alias("pid"))
    core_edges = pairs.join(core, pairs.a == core.pid, "left_semi").join(
        core.withColumnRenamed("pid", "b"), "b", "left_semi"
    ).select("a", "b")
    n_edges = core_edges.count()
    if n_edges <= SMALL_GRAPH_EDGES:
        labels = _components_in_one_task(core_edges)
    else:
        labels = _components_by_propagation(core_edges, core, max_rounds)
    border = pairs.join(core.withColumnRenamed("pid", "b"), "b", "left_semi").join(
        core.withColumnRenamed("pid", "a"), "a", "left_anti"
    ).join(labels.withColumnRenamed("pid", "b"), "b").groupBy("a").agg(
        F.min(F.struct("d2", "comp")).alias("_best")
    ).select(F.col("a").alias("pid"), F.col("_best.comp").alias("comp"))
    comps = labels.unionByName(border)
    numbering = comps.select("comp").distinct().select(
        "comp", (F.dense_rank().over(Window.orderBy("comp")) - 1).cast("int").alias("cluster")
    )
    labelled = comps.join(numbering, "comp").select("pid", "cluster")
    return pts.join(labelled, "pid", "left").select(*dims, F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"))


def _components_in_one_task(edges: DataFrame) -> DataFrame:
    """Connected components of a graph known to have few edges, by union-find in one task."""

    def label(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = pd.unique(np.concatenate([pdf["a"].to_numpy(np.int64), pdf["b"].to_numpy(np.int64)]))
        index = {v: i for i, v in enumerate(nodes)}
        parent = list(range(len(nodes)))

        def find(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for a, b in zip(pdf["a"].to_numpy(np.int64), pdf["b"].to_numpy(np.int64)):
            ra, rb = find(index[a]), find(index[b])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        roots = np.array([find(i) for i in range(len(nodes))])
        smallest = pd.Series(nodes).groupby(roots).transform("min").to_numpy()
        return pd.DataFrame({"pid": nodes.astype(np.int64), "comp": smallest.astype(np.int64)})

    # Every core point has its self-edge, so the edges name every node.
    return edges.select("a", "b").withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(label, "pid long, comp long").checkpoint()


def _components_by_propagation(edges: DataFrame, core: DataFrame, max_rounds: int) -> DataFrame:
    """Connected components by min-label propagation with pointer jumping, checkpointed each round.

    Rounds grow with the log of the component diameter, not the diameter.
    """
    labels = core.select("pid", F.col("pid").alias("comp"))
    for _ in range(max_rounds):
        step = edges.join(labels.withColumnRenamed("pid", "b"), "b").groupBy("a").agg(
            F.min("comp").alias("comp")
        ).withColumnRenamed("a", "pid")
        jump = step.join(step.select(F.col("pid").alias("comp"), F.col("comp").alias("_up")), "comp", "left")
        nxt = jump.select("pid", F.least("comp", F.coalesce("_up", "comp")).alias("comp")).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("comp", "old"), "pid").where(F.col("comp") != F.col("old")).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    return labels
