"""Language identification of chat messages from script and character n-grams.

A message written in Devanagari, Tamil, Telugu or Malayalam script is
labelled by its script. Others (Latin script) are labelled by a
multinomial naive Bayes model over hashed character 1-, 2- and 3-grams,
trained on messages whose recorded language is supported. Blank messages
are English by rule.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators import models as M
from wardstat.operators.sampling import stratified_split
from wardstat.plans.chats import conform_chats
from wardstat.session import dataset_dir
from wardstat.sources.sinks import write_and_read
from wardstat.sources.tables import read_table

# Languages the identifier can return, in label-index order.
LANGUAGES = ("ca", "en", "hi", "ml", "ta", "te")
# Unicode blocks of the scripts that name their language outright.
SCRIPT_BLOCKS = {
    "hi": "\u0900-\u097F",
    "ta": "\u0B80-\u0BFF",
    "te": "\u0C00-\u0C7F",
    "ml": "\u0D00-\u0D7F",
}


def script_language(text: str):
    """The language whose script has the most letters in ``text``; null for none."""
    counts = [
        (F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), f"[^{block}]", "")), lang)
        for lang, block in SCRIPT_BLOCKS.items()
    ]
    best_n, best = counts[0][0], F.lit(counts[0][1])
    for n, lang in counts[1:]:
        better = n > best_n
        best = F.when(better, F.lit(lang)).otherwise(best)
        best_n = F.when(better, n).otherwise(best_n)
    return F.when(best_n > 0, best)


SEED = 42
HASH_FEATURES = 1 << 16


def language_stages() -> list:
    chars = SQLTransformer(statement="SELECT *, split(lower(coalesce(text, '')), '') AS _c1 FROM __THIS__")
    bi = NGram(n=2, inputCol="_c1", outputCol="_c2")
    tri = NGram(n=3, inputCol="_c1", outputCol="_c3")
    grams = SQLTransformer(statement="SELECT *, concat(_c1, _c2, _c3) AS _grams FROM __THIS__")
    tf = HashingTF(inputCol="_grams", outputCol="features", numFeatures=HASH_FEATURES)
    return [chars, bi, tri, grams, tf]


def language_detector(spark: SparkSession, chats: DataFrame, path: str) -> DataFrame:
    """Train on messages with a supported recorded language; label every message."""
    conf = conform_chats(chats)
    rows = conf.select("id", F.col("user_input").alias("text"), F.col("lang_norm").alias("lang"), C.is_blank("user_input").alias("blank"))
    labelled = rows.where(~F.col("blank") & F.col("lang").isin(*LANGUAGES))
    split = write_and_read(spark, stratified_split(labelled, ["id"], "lang", 0.2, SEED), f"{path}/split")
    index = (F.array_position(F.array(*[F.lit(x) for x in LANGUAGES]), F.col("lang")) - 1).cast("double")
    prep = M.chain(*language_stages())
    train = split.where(~F.col("is_test")).withColumn("label", index)
    # Naive Bayes reads its rows once: the n-gram counts, far wider than the messages, are never stored or moved.
    fit_rows = prep.transform(train).select("features", "label")
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0).fit(fit_rows)
    model = M.save_and_load(M.chain(*language_stages(), nb), f"{path}/model")
    sides = split.select("id", "is_test")
    scored = model.transform(rows.join(sides, "id", "left"))
    name = F.element_at(F.array(*[F.lit(x) for x in LANGUAGES]), F.col("prediction").cast("int") + 1)
    return scored.select(
        "id",
        F.when(F.col("blank"), F.lit("en")).otherwise(F.coalesce(script_language("text"), name)).alias("detected_lang"),
        F.coalesce("is_test", F.lit(False)).alias("is_test"),
    )


def language_detector_query(spark: SparkSession, root: str) -> DataFrame:
    return language_detector(spark, read_table(spark, root, "chats"), dataset_dir(spark, "language_model", root))
