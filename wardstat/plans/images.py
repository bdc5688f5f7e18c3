"""Chest X-ray evaluation: labelled image folders or pixel tables, scoring and a report.

``evaluate_pictures`` scores a table of grey pictures with a linear classifier, and counts damaged
pictures beside the report. The other functions read image files. These live under ``root/{train,val,test}/{class}/``; the label is the
index of the class folder in sorted order. Spark's image source decodes
the files (BGR bytes); each Arrow batch is then resized to the model's
input size with bilinear interpolation in NumPy, turned to RGB and scaled
to [0, 1]. Scoring runs the caller's model through ``predict_batch_udf``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.operators.metrics import classification_report, confusion_matrix
from wardstat.operators.rasters import linear_picture_scores
from wardstat.session import dataset_dir
from wardstat.sources.sinks import write_and_read
from wardstat.sources.tables import read_table

SIZE = 224
CLASSES = ("NORMAL", "PNEUMONIA")


def read_labeled_images(spark: SparkSession, root: str, split: str, classes: Sequence[str] = CLASSES) -> DataFrame:
    """(path, label, height, width, channels, data) for the images of one split folder."""
    images = spark.read.format("image").option("dropInvalid", True).load(f"{root.rstrip('/')}/{split}/*/*")
    folder = F.regexp_extract(F.col("image.origin"), r"/([^/]+)/[^/]+$", 1)
    index = F.array_position(F.array(*[F.lit(c) for c in sorted(classes)]), folder) - 1
    return images.select(
        F.col("image.origin").alias("path"),
        index.cast("int").alias("label"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"),
        F.col("image.data").alias("data"),
    ).where(F.col("label") >= 0)


def _resize_bilinear(img: np.ndarray, size: int) -> np.ndarray:
    h, w, _ = img.shape
    ys = (np.arange(size) + 0.5) * h / size - 0.5
    xs = (np.arange(size) + 0.5) * w / size - 0.5
    y0 = np.clip(np.floor(ys).astype(int), 0, h - 1)
    x0 = np.clip(np.floor(xs).astype(int), 0, w - 1)
    y1, x1 = np.clip(y0 + 1, 0, h - 1), np.clip(x0 + 1, 0, w - 1)
    wy = np.clip(ys - y0, 0, 1)[:, None, None]
    wx = np.clip(xs - x0, 0, 1)[None, :, None]
    top = img[y0][:, x0] * (1 - wx) + img[y0][:, x1] * wx
    bottom = img[y1][:, x0] * (1 - wx) + img[y1][:, x1] * wx
    return top * (1 - wy) + bottom * wy


def prepare_images(images: DataFrame, size: int = SIZE) -> DataFrame:
    """(path, label, pixels): RGB values in [0, 1], ``size`` x ``size`` x 3, flattened."""

    def run(batches):
        for pdf in batches:
            out = []
            for data, h, w, c in zip(pdf["data"], pdf["height"], pdf["width"], pdf["channels"]):
                img = np.frombuffer(data, dtype=np.uint8).reshape(h, w, c).astype(np.float32)
                if c == 1:
                    img = np.repeat(img, 3, axis=2)
                img = img[:, :, 2::-1] if c >= 3 else img  # BGR(A) to RGB
                out.append((_resize_bilinear(img, size) / 255.0).astype(np.float32).ravel())
            yield pd.DataFrame({"path": pdf["path"], "label": pdf["label"], "pixels": out})

    return images.mapInPandas(run, "path string, label int, pixels array<float>")


def evaluate_images(
    spark: SparkSession,
    root: str,
    make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]],
    classes: Sequence[str] = CLASSES,
    size: int = SIZE,
    batch_size: int = 32,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Score the test folder; return (predictions, class report, confusion matrix).

    ``make_predict_fn`` returns a function from a (n, size*size*3) float
    array to (n, classes) scores; it is built once per Python worker.
    """
    names = sorted(classes)
    predict = predict_batch_udf(
        make_predict_fn, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
        input_tensor_shapes=[[size * size * 3]],
    )
    pixels = prepare_images(read_labeled_images(spark, root, "test", classes), size)
    scored = pixels.withColumn("scores", predict(F.col("pixels"))).drop("pixels")
    pick = (F.array_position(F.col("scores"), F.array_max("scores")) - 1).cast("int")
    name = F.array(*[F.lit(c) for c in names])
    preds = scored.select(
        "path", F.element_at(name, F.col("label") + 1).alias("truth"), F.element_at(name, pick + 1).alias("predicted"), "scores"
    )
    return preds, classification_report(preds, "truth", "predicted", names), confusion_matrix(preds, "truth", "predicted", names)


def score_pictures(pictures: DataFrame, classifier: DataFrame) -> DataFrame:
    """``(image_id, truth, predicted, scores)``; the best class wins, the first by name if several do.

    ``classifier`` has a row per class: ``class``, ``bias`` and ``weights`` for a square picture. Damaged
    pictures have a null prediction.
    """
    classes = sorted(classifier.collect(), key=lambda r: r["class"])
    weights = np.array([r["weights"] for r in classes], float)
    size = round(weights.shape[1] ** 0.5)
    scored = linear_picture_scores(pictures, weights, np.array([r["bias"] for r in classes], float), size)
    names = F.array(*[F.lit(r["class"]) for r in classes])
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    return scored.select("image_id", F.col("label").alias("truth"), F.try_element_at(names, best).alias("predicted"), "scores")


def picture_report(scored: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Precision, recall, F1 and support per class over sound pictures, and how many of each class were damaged."""
    report = classification_report(scored.where("predicted is not null"), "truth", "predicted", sorted(classes))
    damaged = scored.where("predicted is null").groupBy(F.col("truth").alias("class")).agg(F.count(F.lit(1)).alias("damaged"))
    total = F.coalesce(F.sum("damaged"), F.lit(0)).alias("damaged")
    averages = damaged.agg(total).select(F.explode(F.array(F.lit("macro avg"), F.lit("weighted avg"))).alias("class"), "damaged")
    return report.join(damaged.unionByName(averages), "class", "left").select(*report.columns, F.coalesce("damaged", F.lit(0)).alias("damaged"))


def chest_xray_evaluation_query(spark: SparkSession, root: str) -> DataFrame:
    """Report on the test pictures; their scores and the confusion matrix are written beside it."""
    pictures = read_table(spark, root, "xray_images").where("split = 'test'")
    out = dataset_dir(spark, "chest_xray_evaluation", root)
    scored = write_and_read(spark, score_pictures(pictures, read_table(spark, root, "xray_classifier")), f"{out}/scores")
    confusion_matrix(scored.where("predicted is not null"), "truth", "predicted", sorted(CLASSES)).write.mode("overwrite").parquet(f"{out}/confusion")
    return picture_report(scored)
