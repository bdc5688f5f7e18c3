"""Text sentiment models: word and word-pair TF-IDF with class-balanced logistic regression.

The vocabulary and document frequencies are fitted with table operations
on the training rows only; they then become MLlib stages, so the saved
``PipelineModel`` holds the cleaning, the vocabulary, the weights and the
classifier, and reproduces predictions on new text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, SQLTransformer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators import models as M
from wardstat.operators.metrics import classification_report
from wardstat.operators.sampling import stratified_split
from wardstat.operators.tfidf import most_frequent, term_totals, tfidf_stages
from wardstat.plans.chats import conform_chats
from wardstat.plans.survey import CLASSES, KEY, VOCABULARY_SIZE, class_weights, survey_feedback
from wardstat.session import dataset_dir, fitted_dir, path_exists
from wardstat.sources.sinks import write_and_read
from wardstat.sources.tables import read_table

SEED = 42
# Cleaning as SQL expressions: lower-case, and drop all but white space and letters. Survey texts keep a-z; messages
# keep the letters and combining marks of every script.
CLEAN_SQL = r"regexp_replace(regexp_replace(lower(text), '(?U)[^a-z\\s]', ''), '(?U)^\\s+|\\s+$', '')"
CLEAN_MESSAGE_SQL = r"regexp_replace(regexp_replace(lower(text), '(?U)[^\\p{L}\\p{M}\\s]', ''), '(?U)^\\s+|\\s+$', '')"


def train_text_model(
    spark: SparkSession,
    labelled: DataFrame,
    keys: Sequence[str],
    path: str,
    classes: Sequence[str] = CLASSES,
    vocab_size: int = VOCABULARY_SIZE,
    clean_sql: str = CLEAN_SQL,
    stop_words: Sequence[str] = (),
) -> tuple[PipelineModel, DataFrame]:
    """Fit on ``labelled`` (keys, text, sentiment); return the model and the split rows.

    The holdout is 20% of each class. Class weights are n / (k x count) of
    the training rows; the L2 penalty matches C = 1 on the weighted loss.
    """
    split = stratified_split(labelled, list(keys), "sentiment", 0.2, SEED)
    split = write_and_read(spark, split, f"{path}/split")
    train = split.where(~F.col("is_test"))
    clean = SQLTransformer(statement=f"SELECT *, {clean_sql} AS clean FROM __THIS__")
    cleaned = clean.transform(train)
    n_docs = train.count()
    vocab = most_frequent(term_totals(cleaned, "clean", stop_words), vocab_size).collect()
    stages = [clean, *tfidf_stages(vocab, n_docs, "clean", "features", stop_words=stop_words)]
    weights = class_weights(train).select("sentiment", F.col("weight").alias("w"))
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("sentiment")) - 1
    # One weight row per class: broadcast.
    weighted = train.join(F.broadcast(weights), "sentiment").withColumn("label", index.cast("double"))
    fit_rows = M.fit_input(weighted, n_docs, M.chain(*stages), ["features", "label", "w"])
    total_w = fit_rows.agg(F.sum("w")).first()[0] or 1.0
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="w", family="multinomial", maxIter=1000,
        regParam=1.0 / total_w, standardization=False,
    ).fit(fit_rows)
    model = M.save_and_load(M.chain(*stages, lr), f"{path}/model")
    return model, split


def predict_classes(model: PipelineModel, rows: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    names = [f"p_{c}" for c in classes]
    scored = M.probabilities(model.transform(rows), names)
    pick = F.element_at(F.array(*[F.lit(c) for c in classes]), C.argmax(F.array(*names)) + 1)
    return scored.withColumn("predicted", pick)


def holdout_report(spark: SparkSession, model: PipelineModel, split: DataFrame, path: str) -> DataFrame:
    test = predict_classes(model, split.where(F.col("is_test")))
    preds = write_and_read(spark, test.select(*[c for c in split.columns if c != "clean"], "predicted"), f"{path}/holdout_predictions")
    report = classification_report(preds, "sentiment", "predicted", CLASSES)
    return write_and_read(spark, report, f"{path}/report")


def survey_training_rows(survey: DataFrame) -> DataFrame:
    fb = survey_feedback(survey)
    return fb.where(F.col("sentiment").isNotNull() & (F.col("text") != ""))


def sentiment_training(spark: SparkSession, survey: DataFrame, path: str) -> DataFrame:
    """Per-class holdout precision, recall, F1 and support, plus macro and weighted means."""
    model, split = train_text_model(spark, survey_training_rows(survey), KEY, path)
    return holdout_report(spark, model, split, path)


def sentiment_training_query(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_training(spark, read_table(spark, root, "survey"), fitted_dir(spark, "sentiment_model", root, "survey"))


def top_terms(spark: SparkSession, model: PipelineModel, n: int = 15, classes: Sequence[str] = CLASSES) -> DataFrame:
    """The n largest and n smallest coefficients of each class, with their terms."""
    vocab = next(s for s in model.stages if hasattr(s, "vocabulary")).vocabulary
    lr = model.stages[-1]
    coef = lr.coefficientMatrix.toArray()
    rows = [(classes[i], vocab[j], float(coef[i, j])) for i in range(coef.shape[0]) for j in range(coef.shape[1])]
    df = spark.createDataFrame(rows, "class string, term string, coefficient double")
    top = Window.partitionBy("class").orderBy(F.desc("coefficient"), F.asc("term"))
    bottom = Window.partitionBy("class").orderBy(F.asc("coefficient"), F.asc("term"))
    hi = df.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= n).withColumn("direction", F.lit("top"))
    lo = df.withColumn("rank", F.row_number().over(bottom)).where(F.col("rank") <= n).withColumn("direction", F.lit("bottom"))
    return hi.unionByName(lo).select("class", "direction", F.col("rank").cast("int"), "term", "coefficient")


def sentiment_top_terms_query(spark: SparkSession, root: str) -> DataFrame:
    path = fitted_dir(spark, "sentiment_model", root, "survey")
    if not path_exists(spark, f"{path}/report/_SUCCESS"):
        sentiment_training(spark, read_table(spark, root, "survey"), path)
    return top_terms(spark, PipelineModel.load(f"{path}/model"))


# ------------------------------------------------------------------ chat messages


def train_message_model(spark: SparkSession, chats: DataFrame, path: str, stop_words: Sequence[str] = ()) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Train on chats with a recorded sentiment; return the model, the split rows and every non-blank message."""
    conf = conform_chats(chats).where(~C.is_blank("user_input"))
    rows = conf.select("id", F.col("user_input").alias("text"), F.col("sentiment_norm").alias("sentiment"))
    labelled = rows.where(F.col("sentiment").isin(*CLASSES))
    model, split = train_text_model(spark, labelled, ["id"], path, clean_sql=CLEAN_MESSAGE_SQL, stop_words=stop_words)
    holdout_report(spark, model, split, path)
    return model, split, rows.drop("sentiment")


def chat_sentiment_model(spark: SparkSession, chats: DataFrame, path: str) -> DataFrame:
    """Train on chats with a recorded sentiment and score every non-blank message."""
    model, split, rows = train_message_model(spark, chats, path)
    sides = split.select("id", "is_test")
    scored = predict_classes(model, rows.join(sides, "id", "left"))
    return scored.select(
        "id", "predicted", *[f"p_{c}" for c in CLASSES], F.coalesce("is_test", F.lit(False)).alias("is_test")
    )


def chat_sentiment_model_query(spark: SparkSession, root: str) -> DataFrame:
    return chat_sentiment_model(spark, read_table(spark, root, "chats"), dataset_dir(spark, "chat_sentiment_model", root))


def english_stop_words() -> list[str]:
    """Spark's English stop words, as they look after cleaning."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return sorted({part for w in words for part in (w.lower(), w.lower().replace("'", ""))} - {""})


def explain_messages(model: PipelineModel, rows: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """``(id, term, predicted, weight, coefficient)``: what each message says to the model.

    One row per vocabulary term of a message, with its TF-IDF weight there and the coefficient of the
    predicted class. Messages without such terms have none.
    """
    vocabulary = next(s for s in model.stages if hasattr(s, "vocabulary")).vocabulary
    scales = next(s for s in model.stages if isinstance(s, ElementwiseProduct)).getScalingVec().toArray()
    coefficients = model.stages[-1].coefficientMatrix.toArray()
    known = rows.sparkSession.createDataFrame(
        [(t, float(scales[j]), [float(c) for c in coefficients[:, j]]) for j, t in enumerate(vocabulary)], "term string, scale double, coefficients array<double>"
    )
    scored = predict_classes(model, rows, classes).select("id", "predicted", F.explode("_terms").alias("term"))
    # The vocabulary is bounded by the model: broadcast.
    held = scored.groupBy("id", "predicted", "term").count().join(F.broadcast(known), "term")
    weight = F.col("count") * F.col("scale")
    length = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("id")))
    place = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("predicted")).cast("int")
    return held.select("id", "term", "predicted", (weight / length).alias("weight"), F.element_at("coefficients", place).alias("coefficient"))


def message_sentiment_terms_query(spark: SparkSession, root: str) -> DataFrame:
    """Explain the predicted sentiment of every message by its terms, stop words left out."""
    path = dataset_dir(spark, "message_terms_model", root)
    model, _, rows = train_message_model(spark, read_table(spark, root, "chats"), path, english_stop_words())
    return explain_messages(model, rows)
