"""Category encoders and k-means beyond the easy cases."""

import numpy as np
from pyspark.sql import functions as F

from wardstat.operators.clustering import polish_kmeans
from wardstat.operators.scaling import category_numbers, decode_labels, encode_labels, one_hot


def test_more_categories_than_a_list_would_hold(spark):
    rows = spark.range(30_000).select("id", F.concat(F.lit("ward "), F.col("id") % 15_000).alias("ward"))
    numbers = category_numbers(rows, "ward")
    assert numbers.agg(F.count("*"), F.min("number"), F.max("number"), F.count_distinct("number")).first()[:] == (15_000, 0, 14_999, 15_000)
    coded = encode_labels(rows, "ward", numbers, "code")
    assert decode_labels(coded, "code", numbers, "back").where("back = ward").count() == 30_000


def test_unseen_and_null_values_are_all_zeros(spark):
    seen = spark.createDataFrame([("b",), ("B",), (None,), ("é",), ("b",)], "kind string")
    later = spark.createDataFrame([(1, "b"), (2, None), (3, "new"), (4, "é"), (5, "B")], "id int, kind string")
    found = {r["id"]: r["hot"] for r in one_hot(later, "kind", category_numbers(seen, "kind"), "hot").collect()}
    assert found == {1: [0, 1, 0], 2: [0, 0, 0], 3: [0, 0, 0], 4: [0, 0, 1], 5: [1, 0, 0]}
    nothing = category_numbers(seen.where("kind is null"), "kind")
    assert [r["hot"] for r in one_hot(later, "kind", nothing, "hot").collect()] == [[]] * 5


def test_a_cluster_that_lost_its_points_starts_again(spark):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(c, 0.1, (40, 2)) for c in ((0, 0), (5, 0), (0, 5))])
    table = spark.createDataFrame([(p,) for p in points.tolist()], "x array<double>")
    centres = polish_kmeans(table, "x", None, [[0.0, 0.0], [90.0, 90.0], [95.0, 95.0]])
    assert sorted(np.round(centres).tolist()) == [[0, 0], [0, 5], [5, 0]]
    same = spark.createDataFrame([([1.0, 2.0],)] * 9, "x array<double>")
    assert polish_kmeans(same, "x", None, [[0.0, 0.0], [9.0, 9.0]]) == [[1.0, 2.0]]
