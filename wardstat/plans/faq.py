"""FAQ retrieval: the nearest FAQ questions for each incoming question, joined into a prompt.

Questions and FAQ entries are embedded with the same encoder, matched by
exact nearest-neighbour search, and each question's answers are joined
by newlines in rank order into the context of a prompt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.embedding import hashed_embedding
from wardstat.operators.neighbours import knn_join

PROMPT = "Answer the patient using the context.\nContext:\n%s\nQuestion: %s\nAnswer:"


def retrieve_context(questions: DataFrame, faq: DataFrame, k: int = 3) -> DataFrame:
    """Per question id: ids of the ``k`` nearest different FAQ questions, their answers and the prompt.

    ``questions`` has (id, question); ``faq`` has (id, question, answer). A FAQ question with
    several answers goes by its smallest id and brings them all. Each distinct question
    text is searched once.
    """
    faq = faq.groupBy("question").agg(F.min("id").alias("id"), F.array_join(F.sort_array(F.collect_set("answer")), "\n").alias("answer"))
    texts = questions.select("question").where(F.col("question").isNotNull()).distinct().select(F.xxhash64("question").alias("id"), "question")
    q_vec = hashed_embedding(texts, "id", "question")
    f_vec = hashed_embedding(faq, "id", "question")
    hits = knn_join(q_vec, f_vec, "id", "embedding", k)
    answers = hits.join(faq.select(F.col("id").alias("faq_id"), "answer"), hits["id"] == F.col("faq_id"))
    grouped = answers.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "faq_id", "answer"))).alias("_hits")
    )
    joined = grouped.select(
        F.col("query_id").alias("text_id"),
        F.transform("_hits", lambda h: h["faq_id"]).alias("faq_ids"),
        F.array_join(F.transform("_hits", lambda h: h["answer"]), "\n").alias("context"),
    )
    out = questions.select("id", "question").join(joined, F.xxhash64("question") == F.col("text_id"), "left")
    return out.select(
        "id", "question", "faq_ids", "context", F.format_string(PROMPT, F.coalesce("context", F.lit("")), "question").alias("prompt")
    )
