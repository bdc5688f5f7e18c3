"""Frequent itemsets (up to three items) and association rules from baskets.

Levels are mined Apriori-style. Combinations are generated inside each
basket row with array functions over the basket's frequent items only,
and counted with partial aggregation. The frequent itemsets of each level
are few whatever the number of baskets: at most E[C(basket size, k)] / s
of them for support s. So they are broadcast (behind a size check) to
prune the next level and to look up rule statistics.

Support thresholds are compared exactly on integer counts.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.session import checkpoint_dir
from wardstat.sources.joins import bounded_broadcast, spread

MAX_BROADCAST_ITEMSETS = 2_000_000
# Baskets per task when generating combinations.
BASKETS_PER_TASK = 20_000


def _meets(freq: Column, n: int, min_support: float) -> Column:
    """freq >= min_support * n, decided on integers."""
    frac = Fraction(str(min_support))
    return freq.cast("decimal(38,0)") * F.lit(frac.denominator) >= F.lit(frac.numerator * n).cast("decimal(38,0)")


def _pairs(items: Column) -> Column:
    n = F.size(items)
    return F.when(
        n >= 2,
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), n - 1),
                lambda i: F.transform(F.sequence(i + 1, n), lambda j: F.array(F.element_at(items, i), F.element_at(items, j))),
            )
        ),
    ).otherwise(F.array().cast("array<array<string>>"))


def _triples(items: Column) -> Column:
    n = F.size(items)
    return F.when(
        n >= 3,
        F.flatten(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), n - 2),
                    lambda i: F.transform(
                        F.sequence(i + 1, n - 1),
                        lambda j: F.transform(
                            F.sequence(j + 1, n),
                            lambda m: F.array(F.element_at(items, i), F.element_at(items, j), F.element_at(items, m)),
                        ),
                    ),
                )
            )
        ),
    ).otherwise(F.array().cast("array<array<string>>"))


def frequent_itemsets(
    baskets: DataFrame, key: str, items_col: str = "items", min_support: float = 0.005, max_size: int = 3
) -> DataFrame:
    """Every itemset of 1 to ``max_size`` (<= 3) items with support >= ``min_support``.

    ``baskets`` holds one sorted array of distinct items per ``key``. Output:
    items (sorted), size, freq, support.
    """
    spark = baskets.sparkSession
    b = baskets.select(F.col(key).alias("_bid"), F.col(items_col).alias("items")).where(F.size("items") > 0)
    n = b.count()
    if n == 0:
        return spark.createDataFrame([], "items array<string>, size int, freq bigint, support double")

    checkpoint_dir(spark)
    singles = b.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    # Each level is materialised once: the next level prunes with it and the union reads it.
    l1 = singles.where(_meets(F.col("freq"), n, min_support)).checkpoint()
    levels = [l1.select(F.array("item").alias("items"), F.lit(1).alias("size"), "freq")]
    if max_size >= 2:
        l1_items = bounded_broadcast(l1.select("item"), MAX_BROADCAST_ITEMSETS)
        # Keep only frequent items in each basket (order is kept: sorted).
        exploded = b.select("_bid", F.explode("items").alias("item"))
        kept = exploded.join(l1_items, "item", "left_semi").groupBy("_bid").agg(
            F.array_sort(F.collect_list("item")).alias("items")
        )
        # Pairs and triples multiply rows inside each basket: spread baskets over all cores.
        kept = spread(kept, "_bid", per_task_rows=BASKETS_PER_TASK, n_rows=n).checkpoint()
        pairs = kept.select(F.explode(_pairs(F.col("items"))).alias("items")).groupBy("items").agg(
            F.count(F.lit(1)).alias("freq")
        )
        l2 = pairs.where(_meets(F.col("freq"), n, min_support)).select("items", F.lit(2).alias("size"), "freq").checkpoint()
        levels.append(l2)
        if max_size >= 3:
            l2_keys = bounded_broadcast(l2.select(F.col("items")[0].alias("a"), F.col("items")[1].alias("b")), MAX_BROADCAST_ITEMSETS)
            # Frequent pairs present in each basket, grouped by their first item: a triple
            # (x, y, z) needs (x, y) and (x, z) frequent, so only pairs of such y, z are tried.
            present = kept.select("_bid", F.explode(_pairs(F.col("items"))).alias("p")).select(
                "_bid", F.col("p")[0].alias("a"), F.col("p")[1].alias("b")
            ).join(l2_keys, ["a", "b"], "left_semi")
            heads = present.groupBy("_bid", "a").agg(F.array_sort(F.collect_list("b")).alias("tails"))
            heads = spread(heads, "_bid", per_task_rows=BASKETS_PER_TASK, n_rows=n)
            cand = heads.select("a", F.explode(_pairs(F.col("tails"))).alias("t")).select(
                F.col("a").alias("x"), F.col("t")[0].alias("y"), F.col("t")[1].alias("z")
            )
            # The remaining two-item subset must be frequent too.
            cand = cand.join(l2_keys.withColumnRenamed("a", "y").withColumnRenamed("b", "z"), ["y", "z"], "left_semi")
            triples = cand.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("freq"))
            l3 = triples.where(_meets(F.col("freq"), n, min_support)).select(
                F.array("x", "y", "z").alias("items"), F.lit(3).alias("size"), "freq"
            ).checkpoint()
            levels.append(l3)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("items", F.col("size").cast("int"), F.col("freq").cast("bigint"), (F.col("freq") / F.lit(float(n))).alias("support"))


def _splits(items: Column) -> Column:
    """(antecedent, consequent) pairs of every split of a 2- or 3-item set."""
    a, b, c = items[0], items[1], items[2]

    def rule(x, y):
        return F.struct(x.alias("antecedent"), y.alias("consequent"))

    two = F.array(rule(F.array(a), F.array(b)), rule(F.array(b), F.array(a)))
    three = F.array(
        rule(F.array(a), F.array(b, c)), rule(F.array(b), F.array(a, c)), rule(F.array(c), F.array(a, b)),
        rule(F.array(a, b), F.array(c)), rule(F.array(a, c), F.array(b)), rule(F.array(b, c), F.array(a)),
    )
    return F.when(F.size(items) == 2, two).when(F.size(items) == 3, three)


def association_rules(itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0) -> DataFrame:
    """All rules from itemsets of size 2 or 3 with lift >= ``min_lift`` (decided on counts)."""
    counts = bounded_broadcast(itemsets.select("items", "freq"), MAX_BROADCAST_ITEMSETS)
    rules = itemsets.where(F.col("size") >= 2).select(F.col("freq").alias("f_u"), F.explode(_splits(F.col("items"))).alias("r"))
    rules = rules.select("f_u", "r.antecedent", "r.consequent")
    rules = rules.join(counts.withColumnRenamed("items", "antecedent").withColumnRenamed("freq", "f_a"), "antecedent")
    rules = rules.join(counts.withColumnRenamed("items", "consequent").withColumnRenamed("freq", "f_c"), "consequent")
    frac = Fraction(str(min_lift))
    dec = "decimal(38,0)"
    keep = F.col("f_u").cast(dec) * F.lit(n_baskets * frac.denominator).cast(dec) >= (
        F.col("f_a").cast(dec) * F.col("f_c").cast(dec) * F.lit(frac.numerator).cast(dec)
    )
    n = float(n_baskets)
    s_u, s_a, s_c = F.col("f_u") / n, F.col("f_a") / n, F.col("f_c") / n
    conf = F.col("f_u") / F.col("f_a")
    return rules.where(keep).select(
        "antecedent",
        "consequent",
        s_u.alias("support"),
        conf.alias("confidence"),
        (F.col("f_u") * n / (F.col("f_a") * F.col("f_c"))).alias("lift"),
        (s_u - s_a * s_c).alias("leverage"),
        F.when(F.col("f_u") == F.col("f_a"), F.lit(float("inf"))).otherwise((1 - s_c) / (1 - conf)).alias("conviction"),
    )


def top_rules(rules: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rules of highest lift, then confidence, then antecedent and consequent."""
    order = [F.desc("lift"), F.desc("confidence"), F.asc("antecedent"), F.asc("consequent")]
    top = rules.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")
