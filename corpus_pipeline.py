"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps, with the
columns of ``documents``; the last returns packed pieces. Between stages the rows are
written as Parquet and read again, so a lost executor never costs more than one stage.

Documents with a null text or without a letter go in the first stage. Rows equal in id and text are one document.
An empty table gives no rows; columns of other jobs pass through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.corpus import read_documents, scratch_table
from wardstat.llm.decontamination import leaked_items, read_benchmark
from wardstat.llm.language import UNKNOWN, fit_language_model, identify_language
from wardstat.llm.near_dedup import near_duplicates
from wardstat.llm.packing import pack_documents
from wardstat.llm.secrets import find_secrets, redact_secrets
from wardstat.llm.tokens import tokenizer_path

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language; ``lang`` stays as it was.

    Where no document tells its language there is none to be clear about, and all with letters stay.
    """
    if docs.filter("lang is not null and text is not null").isEmpty():
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    named = docs.withColumn("__row", F.struct(*docs.columns)).select("__row", "text")
    known = identify_language(named, fit_language_model(docs))
    return known.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("__row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    dropped = near_duplicates(docs).filter("not kept")
    return docs.alias("docs").join(dropped.alias("dropped"), F.expr("docs.doc_id <=> dropped.doc_id"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return docs.filter(F.size(leaked_items(docs["text"], read_benchmark(spark, sf_dir))) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows."""
    masked = redact_secrets(find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of an input folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
