"""Header, alias, guessed-column, fill, union and log helpers on rows built here."""

from wardstat.sources import conform as K
from wardstat.sources.sinks import read_csv, write_csv


def test_headers_and_aliases(spark):
    df = spark.createDataFrame([(1, 2.0)], "` Patient ID ` long, `Heart Rate` double")
    df = df.toDF(" Patient ID ", "Heart Rate")
    fixed = K.rename_aliases(df.toDF(*[c.strip() for c in df.columns]), K.VITALS_ALIASES)
    assert fixed.columns == ["patient_id", "heart_rate"]
    assert K.normalize_headers(df).columns == ["patient id", "heart rate"]


def test_detect_text_label(spark):
    df = spark.createDataFrame([("great", "positive", 5)], "Review_Text string, Sentiment_Label string, score int")
    assert K.detect_text_label(df).columns == ["text", "sentiment", "score"]


def test_fill_union_lookup(spark):
    a = spark.createDataFrame([(1, None)], "id long, lang string")
    b = spark.createDataFrame([(2, "x", "hi")], "id long, reply string, lang string")
    both = K.union_tables(a, b, a)
    assert both.count() == 3 and set(both.columns) == {"id", "lang", "reply"}
    filled = K.fill_missing(a, {"lang": "unknown", "sentiment": "neutral", "reply": ""})
    assert filled.collect()[0].asDict() == {"id": 1, "lang": "unknown", "sentiment": "neutral", "reply": ""}
    keys = spark.createDataFrame([(2,), (2,)], "id long")
    assert [r.id for r in K.lookup_keys(both, keys, "id").collect()] == [2]


def test_read_and_repair_logs(spark, tmp_path):
    assert K.read_log(spark, str(tmp_path / "none")).count() == 0
    spark.createDataFrame([("2026-01-01 10:00:00", "en")], "timestamp string, lang string").write.parquet(str(tmp_path / "log"))
    log = K.read_log(spark, str(tmp_path / "log")).collect()[0]
    assert log.lang == "en" and log.reply is None
    legacy = spark.createDataFrame([("t", "hello", "en", "neutral", "hi")], "timestamp string, user_text string, detected_lang string, sentiment string, bot_reply string")
    assert K.repair_log(legacy).collect()[0].asDict() == {"timestamp": "t", "lang": "en", "sentiment": "neutral", "reply": "hi", "user_input": "hello"}
    odd = spark.createDataFrame([("t", "en", "neutral", "r", "u", "x")], "a string, b string, c string, d string, e string, f string")
    assert K.repair_log(odd).columns == list(K.LOG_SCHEMA.names)
    short = spark.createDataFrame([("t", "en")], "a string, b string")
    assert K.repair_log(short).count() == 0


def test_csv_round_trip(spark, tmp_path):
    # Made-up chat lines for the test: a quoted comma, a quoted newline and Tamil text.
    rows = [("2026-01-01 10:00:00", "en", "neutral", "ok, thanks", 'He said "wait"\nthen left'), ("01-01-2026 10:05", "ta", "positive", "", "நன்றி")]
    df = spark.createDataFrame(rows, K.LOG_SCHEMA)
    path = write_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, path, K.LOG_SCHEMA)
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(want)
