"""TF-IDF over words and adjacent word pairs, as table operations and as MLlib stages.

Counting is a partial aggregate per (document, term). The vocabulary is
the ``max_features`` terms of highest total count (ties by term), a table
whose size is fixed by the parameter, so it is broadcast. Weights are
``count x (ln((1 + N) / (1 + df)) + 1)`` scaled to unit length per document.

The same vocabulary and inverse document frequencies also build MLlib
stages (``CountVectorizerModel``, ``ElementwiseProduct``, ``Normalizer``)
so a saved pipeline reproduces the weights on new text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.columns import with_bigrams, without, word_tokens


def term_counts(docs: DataFrame, keys: Sequence[str], text: str, stop_words: Sequence[str] = ()) -> DataFrame:
    """(keys..., term, tf) for unigrams and bigrams of each document; stop words go before pairs are formed."""
    terms = docs.select(*keys, F.explode(with_bigrams(without(word_tokens(text), stop_words))).alias("term"))
    return terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_totals(docs: DataFrame, text: str, stop_words: Sequence[str] = ()) -> DataFrame:
    """(term, total, df) over all documents, one a row. A task holds its different terms, however many documents it reads."""
    terms = F.col("_terms")
    each = F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(1).alias("total"), F.lit(0).alias("df")))
    once = F.transform(F.array_distinct(terms), lambda t: F.struct(t.alias("term"), F.lit(0).alias("total"), F.lit(1).alias("df")))
    split = docs.select(with_bigrams(without(word_tokens(text), stop_words)).alias("_terms"))
    return split.select(F.inline(F.concat(each, once))).groupBy("term").agg(F.sum("total").alias("total"), F.sum("df").alias("df"))


def fit_vocabulary(counts: DataFrame, max_features: int, min_df: int = 1) -> DataFrame:
    """(term, index, df) of the ``max_features`` most frequent terms, ties by term."""
    return most_frequent(counts.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df")), max_features, min_df)


def most_frequent(totals: DataFrame, max_features: int, min_df: int = 1) -> DataFrame:
    """Like ``fit_vocabulary``, from (term, total, df)."""
    totals = totals.where(F.col("df") >= min_df)
    order = [F.desc("total"), F.asc("term")]
    top = totals.orderBy(*order).limit(max_features)
    return top.select("term", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("index"), "df")


def idf(df_col, n_docs: int):
    return F.log((F.lit(1.0 + n_docs)) / (1 + df_col)) + 1


def tfidf_weights(counts: DataFrame, vocab: DataFrame, keys: Sequence[str], n_docs: int) -> DataFrame:
    """Unit-length TF-IDF weights per (document, vocabulary term)."""
    # The vocabulary has at most max_features rows: broadcast.
    w = counts.join(F.broadcast(vocab.select("term", "df")), "term").withColumn(
        "weight", F.col("tf") * idf(F.col("df"), n_docs)
    )
    norms = w.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"))
    return w.join(norms, list(keys)).select(*keys, "term", (F.col("weight") / F.col("_norm")).alias("weight")).where(
        F.col("weight") > 0
    )


def tfidf_stages(vocab_rows: list, n_docs: int, text: str, features: str = "features", clean_sql: str | None = None, stop_words: Sequence[str] = ()):
    """MLlib stages reproducing the weights: clean, tokenise, count, scale, normalise.

    ``vocab_rows`` are (term, index, df) rows of a fitted vocabulary (at
    most ``max_features`` of them, collected once when fitting).
    """
    rows = sorted(vocab_rows, key=lambda r: r["index"])
    terms = [r["term"] for r in rows]
    weights = [math.log((1.0 + n_docs) / (1.0 + r["df"])) + 1.0 for r in rows]
    select_clean = clean_sql or f"`{text}`"
    stopped = ", ".join("'" + w.replace("'", "\\'") + "'" for w in stop_words)
    keep = f"filter(all_tok, t -> t NOT IN ({stopped}))" if stop_words else "all_tok"
    # Tokens and word pairs in SQL, so the saved pipeline carries the cleaning and the stop words.
    tokenize = SQLTransformer(
        statement=(
            "SELECT *, CASE WHEN size(tok) > 1 THEN concat(tok, zip_with(slice(tok, 1, size(tok) - 1), "
            "slice(tok, 2, size(tok) - 1), (a, b) -> concat_ws(' ', a, b))) ELSE tok END AS _terms FROM "
            f"(SELECT *, {keep} AS tok FROM "
            f"(SELECT *, regexp_extract_all(lower(coalesce({select_clean}, '')), '(?U)\\\\b\\\\w\\\\w+\\\\b', 0) AS all_tok FROM __THIS__))"
        )
    )
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="_terms", outputCol="_tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=features)
    return [tokenize, cv, scale, norm]


def tfidf_pipeline(vocab_rows: list, n_docs: int, text: str, features: str = "features", clean_sql: str | None = None) -> PipelineModel:
    """The fitted TF-IDF stages as one pipeline model."""
    return PipelineModel(stages=tfidf_stages(vocab_rows, n_docs, text, features, clean_sql))
