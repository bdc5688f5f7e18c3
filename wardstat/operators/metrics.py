"""Evaluation: regression errors, exact ROC AUC, confusion matrices and class reports.

Every metric is a small aggregate over (truth, prediction) rows. The AUC
needs a running count over sorted scores; it is computed over distinct
scores split into quantile buckets, so no single task sorts all scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUC_BUCKETS = 256


def multi_output_regression(df: DataFrame, pred: Column, truth: Column, k: int) -> DataFrame:
    """n, MAE, RMSE and R² averaged over ``k`` outputs held in arrays.

    MAE and MSE are averaged over outputs with equal weight and RMSE is the
    root of that mean MSE. R² per output is 1 - SSE/SST; an output with
    SST = 0 scores 1 when SSE = 0, else 0. Null truths aren't scored. No rows gives null metrics.
    """
    rows = df.select(pred.alias("_p"), truth.alias("_t"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        e = rows["_t"][i] - rows["_p"][i]
        aggs += [
            F.avg(F.abs(e)).alias(f"mae{i}"),
            F.avg(e * e).alias(f"mse{i}"),
            F.sum(e * e).alias(f"sse{i}"),
            (F.var_pop(rows["_t"][i]) * F.count(rows["_t"][i])).alias(f"sst{i}"),
        ]
    per = rows.agg(*aggs)
    r2 = [
        F.when(F.col(f"sst{i}") == 0, F.when(F.col(f"sse{i}") == 0, 1.0).otherwise(0.0)).otherwise(
            1 - F.col(f"sse{i}") / F.col(f"sst{i}")
        )
        for i in range(k)
    ]
    has = F.col("n") > 0
    return per.select(
        "n",
        F.when(has, sum(F.col(f"mae{i}") for i in range(k)) / k).alias("mae"),
        F.when(has, F.sqrt(sum(F.col(f"mse{i}") for i in range(k)) / k)).alias("rmse"),
        F.when(has, sum(r2) / k).alias("r2"),
    )


def regression_metrics(df: DataFrame, pred: str = "prediction", truth: str = "label") -> DataFrame:
    """n_test, MAE, RMSE and R² (1 - SSE/SST) of one output."""
    out = multi_output_regression(df, F.array(F.col(pred).cast("double")), F.array(F.col(truth).cast("double")), 1)
    return out.select(F.col("n").alias("n_test"), "mae", "rmse", "r2")


def roc_auc(df: DataFrame, score: str = "score", label: str = "label", buckets: int = AUC_BUCKETS) -> DataFrame:
    """n_pos, n_neg and the exact AUC: P(positive scores above negative), ties half.

    Rows are reduced to (distinct score, positives, negatives). Quantile cut
    points of the distinct scores split them into ``buckets`` ranges; the
    negatives below each score are a bucket offset (a running sum over the
    bucket table) plus a running sum inside the score's own bucket.
    """
    is_pos = F.col(label).cast("boolean")
    per = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(score).alias("_s")).agg(
        F.sum(F.when(is_pos, 1).otherwise(0)).alias("_pos"), F.sum(F.when(is_pos, 0).otherwise(1)).alias("_neg")
    )
    probs = [i / buckets for i in range(1, buckets)]
    cuts = per.agg(F.percentile_approx("_s", probs, 10_000).alias("q")).first()["q"] or []
    cuts = sorted(set(cuts))
    bucket = F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda b: b < F.col("_s"))) if cuts else F.lit(0)
    per = per.withColumn("_b", bucket)
    totals = per.groupBy("_b").agg(F.sum("_neg").alias("_bneg"))
    offsets = totals.select(
        "_b", F.coalesce(F.sum("_bneg").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    ranked = per.join(offsets, "_b")
    inner = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("_below", F.col("_off") + F.coalesce(F.sum("_neg").over(inner), F.lit(0)))
    agg = ranked.agg(
        F.sum("_pos").cast("bigint").alias("n_pos"),
        F.sum("_neg").cast("bigint").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_wins"),
    )
    return agg.select(
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def confusion_matrix(df: DataFrame, truth: str, pred: str, classes: Sequence, truth_alias: str = "truth",
                     pred_alias: str = "predicted") -> DataFrame:
    """Counts for every (truth, prediction) pair of ``classes``, zeros included."""
    counts = df.groupBy(F.col(truth).alias(truth_alias), F.col(pred).alias(pred_alias)).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid_pairs = [F.struct(F.lit(t).alias(truth_alias), F.lit(p).alias(pred_alias)) for t in classes for p in classes]
    grid = df.sparkSession.range(1).select(F.explode(F.array(*grid_pairs)).alias("_g")).select("_g.*")
    return grid.join(counts, [truth_alias, pred_alias], "left").select(
        truth_alias, pred_alias, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def report_from_confusion(cm: DataFrame, classes: Sequence[str], truth: str = "truth", pred: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted averages.

    An undefined ratio (zero denominator) is 0.
    """
    per = cm.groupBy().agg(
        *[F.sum(F.when((F.col(truth) == c) & (F.col(pred) == c), F.col("n")).otherwise(0)).alias(f"tp{i}") for i, c in enumerate(classes)],
        *[F.sum(F.when(F.col(truth) == c, F.col("n")).otherwise(0)).alias(f"sup{i}") for i, c in enumerate(classes)],
        *[F.sum(F.when(F.col(pred) == c, F.col("n")).otherwise(0)).alias(f"pp{i}") for i, c in enumerate(classes)],
    )

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    rows = []
    for i, c in enumerate(classes):
        tp, sup, pp = F.col(f"tp{i}"), F.col(f"sup{i}"), F.col(f"pp{i}")
        p, r = ratio(tp, pp), ratio(tp, sup)
        f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        rows.append(F.struct(F.lit(c).alias("class"), p.alias("precision"), r.alias("recall"), f1.alias("f1"), sup.cast("bigint").alias("support")))
    exploded = per.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
    total = exploded.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("s"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    avgs = total.select(
        F.explode(
            F.array(
                F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                         F.col("mf").alias("f1"), F.col("s").cast("bigint").alias("support")),
                F.struct(F.lit("weighted avg").alias("class"), ratio(F.col("wp"), F.col("s")).alias("precision"),
                         ratio(F.col("wr"), F.col("s")).alias("recall"), ratio(F.col("wf"), F.col("s")).alias("f1"),
                         F.col("s").cast("bigint").alias("support")),
            )
        ).alias("_r")
    ).select("_r.*")
    return exploded.unionByName(avgs)


def classification_report(df: DataFrame, truth: str, pred: str, classes: Sequence[str]) -> DataFrame:
    return report_from_confusion(confusion_matrix(df, truth, pred, classes), classes)


def binary_metrics(df: DataFrame, truth: str = "label", pred: str = "predicted") -> DataFrame:
    """n_test, accuracy, F1 of class 1 and support-weighted F1 of a 0/1 classifier."""
    t, p = F.col(truth).cast("int"), F.col(pred).cast("int")
    c = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(((t == 1) & (p == 1)).cast("int")).alias("tp"),
        F.sum(((t == 0) & (p == 1)).cast("int")).alias("fp"),
        F.sum(((t == 1) & (p == 0)).cast("int")).alias("fn"),
        F.sum(((t == 0) & (p == 0)).cast("int")).alias("tn"),
    )

    def f1(tp, fp, fn):
        return F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(F.lit(0.0))

    f1_pos = f1(F.col("tp"), F.col("fp"), F.col("fn"))
    f1_neg = f1(F.col("tn"), F.col("fn"), F.col("fp"))
    sup_pos, sup_neg = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    return c.select(
        F.col("n").cast("bigint").alias("n_test"),
        F.when(F.col("n") > 0, (F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
        f1_pos.alias("f1"),
        F.when(F.col("n") > 0, (f1_pos * sup_pos + f1_neg * sup_neg) / F.col("n")).alias("weighted_f1"),
    )
