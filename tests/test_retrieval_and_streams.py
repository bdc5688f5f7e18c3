"""FAQ retrieval, chat streams over growing tables, and fitted state that must not depend on chance.

The chat messages and FAQ entries are made up for the tests.
"""

import numpy as np

from wardstat.operators.projection import fit_pca
from wardstat.plans.faq import retrieve_context
from wardstat.sources.conform import detect_text_label
from wardstat.sources.tables import SCHEMAS
from wardstat.streaming import chat_streams


def test_three_different_faq_questions(spark):
    topics = ["visiting hours ward", "parking garage fee", "blood test results", "pharmacy opening time"]
    faq = spark.createDataFrame([(10 * i + j, q, f"answer {i}{j}") for i, q in enumerate(topics) for j in range(3)], "id long, question string, answer string")
    asked = spark.createDataFrame([(1, "parking garage fee"), (2, "parking garage fee"), (3, "blood test results")], "id long, question string")
    found = {r.id: r for r in retrieve_context(asked, faq).collect()}
    assert [found[i].faq_ids[0] for i in (1, 2, 3)] == [10, 10, 20]
    assert all(len(set(r.faq_ids)) == 3 for r in found.values())
    assert found[1].context.startswith("answer 10\nanswer 11\nanswer 12")


def chats(spark, ids):
    names = SCHEMAS["chats"].fieldNames()
    row = {"timestamp": "2026-03-01 10:00:00", "sentiment": "Positive", "user_input": "thank you"}
    return spark.createDataFrame([tuple({**row, "id": i}.get(c) for c in names) for i in ids], SCHEMAS["chats"])


def test_streams_follow_a_table_of_many_files(spark, tmp_path):
    root, table = str(tmp_path), str(tmp_path / "chats.parquet")
    jobs = (chat_streams.stream_sentiment_totals_query, chat_streams.stream_daily_chat_counts_query)
    chats(spark, []).write.parquet(table)
    assert [job(spark, root).count() for job in jobs] == [0, 0]
    chats(spark, range(10)).repartition(3).write.mode("append").parquet(table)
    first = [job(spark, root) for job in jobs]
    assert [df.first()[1] for df in first] == [10, 10]
    chats(spark, range(8, 15)).write.mode("append").parquet(table)
    assert [job(spark, root).first()[1] for job in jobs] == [15, 15]
    assert [df.first()[1] for df in first] == [10, 10]
    assert chat_streams.stream_message_triage_query(spark, root).count() == 15


def test_axis_signs_do_not_depend_on_partitions(spark):
    x = np.random.default_rng(0).normal(size=500)
    rows = [([float(a), float(a + 0.1 * b)],) for a, b in zip((x - x.mean()) / x.std(), x[::-1])]
    table = spark.createDataFrame(rows, "v array<double>")
    signs = {tuple(np.sign(np.round(fit_pca(table.repartition(n), "v", 2)["axes"], 6)).ravel()) for n in range(1, 9)}
    assert len(signs) == 1


def test_first_matching_column_is_the_text(spark):
    found = detect_text_label(spark.createDataFrame([("fine", 1)], "comment string, text_id int"))
    assert found.columns[0] == "text"
