"""Explained message sentiment, replies and the repaired log. All messages are made up for the tests."""

import os

import pytest

from conftest import data_root
from wardstat.plans import chats, replies, sentiment
from wardstat.sources.tables import read_table


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def test_terms_explain_the_predicted_sentiment(spark, root):
    found = sentiment.message_sentiment_terms_query(spark, root).toPandas()
    assert not found.duplicated(["id", "term"]).any() and (found["weight"] > 0).all()
    assert ((found["weight"] ** 2).groupby(found["id"]).sum() - 1).abs().max() < 1e-6
    assert found.groupby(["predicted", "term"])["coefficient"].nunique().max() == 1
    assert found["term"].nunique() <= 5000
    assert not found["term"].str.split().map(lambda ws: {"the", "and", "was"} & set(ws)).any()
    told = read_table(spark, root, "chats").dropDuplicates(["id"]).toPandas()
    told["sentiment"] = told["sentiment"].str.strip().str.lower()
    both = found.drop_duplicates("id").merge(told[told["sentiment"].isin(sentiment.CLASSES)], on="id")
    assert (both["predicted"] == both["sentiment"]).mean() >= 0.75
    assert len(both) > 100


def test_messages_keep_the_letters_of_every_script(spark):
    rows = spark.createDataFrame([(1, "Nice! மருத்துவர் நன்றி... 5 दवा", )], "id int, text string")
    cleaned = rows.selectExpr(f"{sentiment.CLEAN_MESSAGE_SQL} AS clean").first()["clean"]
    assert cleaned == "nice மருத்துவர் நன்றி  दवा"


def test_message_model_scores_other_scripts(spark, root, tmp_path):
    found = sentiment.chat_sentiment_model(spark, read_table(spark, root, "chats"), str(tmp_path))
    report = {r["class"]: r for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    assert report["weighted avg"]["f1"] > 0.75
    held = spark.read.parquet(str(tmp_path / "holdout_predictions"))
    hit = held.selectExpr("avg(cast(predicted = sentiment as int)) as hit", "avg(cast(text rlike '[\\\\u0900-\\\\u0DFF]' as int)) as other").first()
    assert hit["hit"] >= 0.75 and hit["other"] > 0
    assert found.where("abs(p_negative + p_neutral + p_positive - 1) > 1e-6").count() == 0


def test_reply_wordings_come_from_the_caller(spark, root):
    survey = read_table(spark, root, "survey")
    found = replies.feedback_replies(survey, {"thanks": "Merci, {facility}", "ask_more": "  "}).toPandas()
    assert set(found.loc[found["reply_kind"] == "ask_more", "reply"]) == {replies.REPLIES["ask_more"]}
    assert found.loc[found["reply_kind"] == "thanks", "reply"].str.startswith("Merci, ").all()
    assert found["reply"].str.strip().ne("").all() and found["reply"].notna().all()


def test_logs_with_other_headers(spark):
    right = spark.createDataFrame([("thanks", "en ", "x", " Positive", None, "2025-07-01 10:00:00")] * 2, "reply string, lang string, extra string, sentiment string, user_input string, timestamp string")
    assert [tuple(r)[1:] for r in chats.chat_log_repair(right).collect()] == [("en", "positive", "thanks", None)]
    assert chats.chat_log_repair(right.select("reply", "lang", "extra", "user_input")).count() == 0
