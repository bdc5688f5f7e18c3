"""Edge cases of the column rules and small operators, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators import itemsets as I
from wardstat.operators.aggregates import exact_median, modal_value
from wardstat.operators.metrics import roc_auc
from wardstat.plans import chats, portal, risk, stays, vitals


def test_age_rules(spark):
    rows = [
        ("2000-02-29 00:00:00", "2001-02-28 00:00:00"),
        ("2000-02-29 00:00:00", "2001-03-01 00:00:00"),
        ("2000-12-31 00:00:00", "2020-01-01 00:00:00"),
        ("1700-01-01 00:00:00", "2020-01-01 00:00:00"),
        ("2022-01-01 00:00:00", "2020-01-01 00:00:00"),
        (None, "2020-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "dob string, at string").select(
        C.parse_timestamp("dob").alias("dob"), C.parse_timestamp("at").alias("at")
    )
    got = df.select(C.age_exact(F.col("at"), F.col("dob")).alias("a"), C.age_by_year(F.col("at"), F.col("dob")).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(0, 1), (1, 1), (19, 20), (120, 120), (None, 0), (None, None)]


def test_time_formats(spark):
    rows = [("2150-03-01 10:00:00",), ("01-03-2150 10:00",), ("2150-02-30 10:00:00",), ("NaT",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(C.parse_timestamp("t")).collect()]
    assert got[0] == got[1] == dt.datetime(2150, 3, 1, 10, 0)
    assert got[2:] == [None, None, None, None]


def test_stay_length_and_drops(spark):
    adm = spark.createDataFrame(
        [(1, 10, "2150-01-01 00:00:00", "2150-01-02 12:00:00", "A", "E"),
         (2, 10, "2150-01-01 00:00:00", "2150-01-01 00:00:00", "A", "E"),
         (3, 10, "2150-01-02 00:00:00", "2150-01-01 00:00:00", "A", "E"),
         (4, 10, "garbage", "2150-01-01 00:00:00", "A", "E"),
         (5, 99, "2150-01-01 00:00:00", "2150-01-03 00:00:00", "A", "E")],
        "hadm_id long, subject_id long, admittime string, dischtime string, ethnicity string, admission_type string",
    )
    pat = spark.createDataFrame([(10, "U", "2100-06-01 00:00:00")], "subject_id long, gender string, dob string")
    got = stays.los_dataset(adm, pat).collect()
    assert [(r.hadm_id, r.los_days, r.gender, r.age) for r in got] == [(1, 1.5, None, 49)]


def test_answer_labels(spark):
    rows = [("Sometimes", "5"), ("do not know", "5"), ("usually", "1"), ("rated 10", "5"), ("yes, not always", "1"),
            ("other", "3.5"), ("other", None), ("other", "Not Available"), ("other", "NaN")]
    df = spark.createDataFrame(rows, "answer string, star string")
    got = [r[0] for r in df.select(C.answer_sentiment("answer", "star")).collect()]
    assert got == [0, 0, 1, 0, 2, 1, 0, 1, 0]


def test_star_labels(spark):
    df = spark.createDataFrame([("4",), ("3",), ("3.5",), (None,), ("NaN",), (" 5 ",), ("Not Applicable",)], "s string")
    got = [r[0] for r in df.select(C.star_sentiment("s")).collect()]
    assert got == ["positive", "neutral", "negative", None, None, "positive", None]


def test_keyword_sentiment(spark):
    df = spark.createDataFrame([("good but RUDE",), ("unhelpful",), ("fine",), (None,), ("badge",)], "t string")
    got = [r[0] for r in df.select(C.keyword_sentiment("t")).collect()]
    assert got == ["negative", "positive", "neutral", "neutral", "negative"]


def test_text_profiles(spark):
    df = spark.createDataFrame([("BP: 120/80.",), ("Café \tnote\n",), (None,), ("   ",)], "t string")
    got = df.select(C.clean_text("t", "notes").alias("n"), C.clean_text("t", "survey").alias("s")).collect()
    assert (got[0].n, got[0].s) == ("bp 120 80.", "bp")
    assert got[1].n == "caf note"
    assert got[2].n is None and got[3].n == ""


def test_condition_flag_prefixes(spark):
    dx = spark.createDataFrame(
        [(1, "25000"), (2, "0250"), (3, "V250"), (4, None), (5, None), (5, "25091")], "subject_id long, icd9_code string"
    )
    got = {r.subject_id: r.has_condition for r in risk.condition_flags(dx).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1}


def test_lab_names_merge_case_and_blanks(spark):
    items = spark.createDataFrame([(1, "Glucose"), (2, " GLUCOSE "), (3, "Potassium, Whole Blood")], "itemid long, label string")
    ev = spark.createDataFrame(
        [(1, 7, 1, 90.0), (2, 7, 2, 110.0), (2, 7, 2, 110.0), (3, 7, 3, 4.0), (4, 7, 9, 5.0)],
        "row_id long, subject_id long, itemid long, valuenum double",
    )
    means = risk.lab_means(ev, items).collect()[0]
    assert means["glucose"] == 100.0 and means["sodium"] is None and means["potassium"] is None


def test_exact_median_even_odd_and_groups(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", 5.0), ("a", None), ("b", 1.0), ("b", 9.0), ("b", 4.0), ("c", None)], "g string, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    assert got == {"a": 3.5, "b": 4.0}


def test_exact_median_large_group_matches_sort(spark):
    vals = [float((i * 7919) % 1000) for i in range(20001)]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(7)
    got = exact_median(df, [], "v", "m").collect()[0].m
    assert got == sorted(vals)[len(vals) // 2]


def test_modal_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (1, 2), (1, 0), (2, None), (3, 1)], "k long, r int")
    got = {r.k: r.r for r in modal_value(df, "k", "r").collect()}
    assert got == {1: 0, 2: None, 3: 1}


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.5, True), (0.5, False), (0.5, True), (0.5, False)], "score double, label boolean")
    assert roc_auc(df).collect()[0].auc == 0.5
    df2 = spark.createDataFrame([(0.9, True), (0.1, False), (0.4, True), (0.4, False)], "score double, label boolean")
    r = roc_auc(df2).collect()[0]
    assert (r.n_pos, r.n_neg, r.auc) == (2, 2, 0.875)


def test_itemsets_of_one_basket(spark):
    baskets = spark.createDataFrame([(1, ["a", "b", "c"])], "hadm_id long, items array<string>")
    sets = I.frequent_itemsets(baskets, "hadm_id", "items", 0.005, 3)
    assert sets.count() == 7
    rules = I.association_rules(sets, 1).collect()
    assert len(rules) == 12 and all(r.lift == 1.0 for r in rules)
    assert all(r.conviction == float("inf") for r in rules)


def test_vitals_windows_counts(spark):
    def rows(pid, n):
        base = dt.datetime(2026, 1, 1)
        return [(pid, base + dt.timedelta(minutes=5 * i), 60.0 + i, 12.0, 37.0, 98.0, 120.0, 80.0, "Low Risk") for i in range(n)]

    data = rows(1, 10) + rows(2, 11) + rows(3, 20) + [(3, dt.datetime(2026, 1, 2), None, 1.0, 1.0, 1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(data, "patient_id long, time timestamp, heart_rate double, respiratory_rate double, "
                                     "body_temperature double, oxygen_saturation double, systolic_bp double, diastolic_bp double, "
                                     "risk_category string")
    counts = {r.patient_id: r.n for r in vitals.vitals_windows(df).groupBy("patient_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {2: 1, 3: 10}
    last = {r.patient_id: r for r in vitals.latest_window(df).collect()}
    assert set(last) == {1, 2, 3} and [s[0] for s in last[3].seq] == [70.0 + i for i in range(10)]


def test_window_chunks_match_one_chunk(spark):
    from wardstat.operators.windows import sliding_windows, with_positions

    base = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([(1, base + dt.timedelta(seconds=37 * i), float(i)) for i in range(500)], "k long, t timestamp, v double")
    pos = with_positions(df, "k", "t", slab_micros=600 * 1_000_000)
    small = sliding_windows(pos, "k", "v", 10, chunk_rows=23).select("position", "seq").orderBy("position").collect()
    whole = sliding_windows(pos, "k", "v", 10, chunk_rows=10_000).select("position", "seq").orderBy("position").collect()
    assert small == whole and len(small) == 490
    assert small[0].seq == [float(i) for i in range(10)]


def test_calendar_always_31_days(spark):
    rows = [(1, "2026-05-30 12:00:00"), (2, "2026-05-31 12:00:00"), (3, "2026-07-01 00:00:00"), (3, "2026-07-01 00:00:00")]
    df = spark.createDataFrame(rows, "id long, timestamp string").select(
        "id", F.lit(None).cast("long").alias("user_id"), "timestamp", *[F.lit(None).cast("string").alias(c) for c in ("lang", "sentiment", "reply", "user_input")]
    )
    got = chats.daily_activity(df, dt.date(2026, 6, 30), 30).collect()
    assert len(got) == 31 and sum(r["count"] for r in got) == 1


def test_users_and_sessions(spark):
    ts = dt.datetime(2026, 1, 1)
    ev = spark.createDataFrame(
        [(1, 5, "amy", "register", None, None, ts), (2, 6, "amy", "register", "nurse", None, ts + dt.timedelta(1)),
         (3, 7, "AMY", "register", "doctor", None, ts + dt.timedelta(2)), (4, 5, "amy", "login", None, 100, ts + dt.timedelta(3)),
         (5, 7, "AMY", "login", None, 101, ts + dt.timedelta(3)), (6, 7, "AMY", "logout", None, 101, ts + dt.timedelta(2)),
         (7, 7, "AMY", "logout", None, 102, ts + dt.timedelta(4))],
        "event_id long, user_id long, username string, action string, role string, session_id long, ts timestamp",
    )
    users = {r.username: (r.id, r.role) for r in portal.merge_new_users(ev).collect()}
    assert users == {"amy": (5, "patient"), "AMY": (7, "doctor")}
    sessions = {r.session_id: r for r in portal.build_sessions(ev).collect()}
    assert set(sessions) == {100, 101}
    assert sessions[100].logout_time is None and sessions[101].logout_time == ts + dt.timedelta(2)


def test_sessions_in_batches_equal_one_batch(spark, tmp_path):
    ts = dt.datetime(2026, 1, 1)
    rows = [(1, 5, "a", "login", None, 1, ts), (2, 5, "a", "logout", None, 2, ts), (3, 5, "a", "logout", None, 1, ts + dt.timedelta(1)),
            (4, 5, "a", "login", None, 2, ts + dt.timedelta(2))]
    schema = "event_id long, user_id long, username string, action string, role string, session_id long, ts timestamp"
    whole = sorted(portal.build_sessions(spark.createDataFrame(rows, schema)).collect())
    state = str(tmp_path / "state")
    portal.update_sessions(spark, spark.createDataFrame(rows[:2], schema), state)
    portal.update_sessions(spark, spark.createDataFrame(rows[2:3], schema), state)
    last = portal.update_sessions(spark, spark.createDataFrame(rows[3:], schema), state)
    assert sorted(last.collect()) == whole


def test_user_upsert_keeps_present_rows(spark, tmp_path):
    ts = dt.datetime(2026, 1, 1)
    schema = "event_id long, user_id long, username string, action string, role string, session_id long, ts timestamp"
    first = spark.createDataFrame([(1, 5, "amy", "register", "nurse", None, ts)], schema)
    later = spark.createDataFrame([(2, 9, "amy", "register", "admin", None, ts + dt.timedelta(1)),
                                   (3, 6, "bob", "register", None, None, ts + dt.timedelta(1))], schema)
    path = str(tmp_path / "users")
    portal.upsert_users(spark, first, path)
    portal.upsert_users(spark, later, path)
    again = portal.upsert_users(spark, later, path)
    assert sorted((r.username, r.id, r.role) for r in again.collect()) == [("amy", 5, "nurse"), ("bob", 6, "patient")]


@pytest.mark.parametrize("pattern,expected", [("wait|rude", {1, 2}), ("", {1, 2, 3}), ("காத்திருப்பு", {3})])
def test_explorer_filters(spark, pattern, expected):
    # Messages made up for the test.
    rows = [(1, "negative", "They were RUDE"), (2, "neutral", "long Wait"), (3, "negative", "வரிசையில் காத்திருப்பு"),
            (4, "positive", "rude"), (5, "negative", None)]
    df = spark.createDataFrame(rows, "id long, sentiment string, user_input string").select(
        "id", F.lit(None).cast("long").alias("user_id"), F.lit("2026-01-01 00:00:00").alias("timestamp"), F.lit("en").alias("lang"),
        "sentiment", F.lit("").alias("reply"), "user_input",
    )
    got = {r.id for r in chats.explore_feedback(df, ["negative", "neutral"], pattern).collect()}
    assert got == (expected | ({5} if pattern == "" else set()))


def test_global_positions_match_a_full_sort(spark):
    from wardstat.operators.ranking import global_positions

    rows = [(i, float((i * 37) % 101) if i % 13 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(5)
    got = [r.id for r in global_positions(df, "v", True, [F.asc("id")], buckets=16).orderBy("position").collect()]
    want = [i for i, _ in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))]
    assert got == want
    asc = [r.id for r in global_positions(df, "v", False, [F.asc("id")], buckets=16).orderBy("position").collect()]
    assert asc == [i for i, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))]


def test_small_column_rules(spark):
    df = spark.createDataFrame(
        [("Positive", dt.datetime(2026, 1, 2, 3, 4, 5, 600000), [0.6, 0.8], 0.5, [0.2, 0.7, 0.7], "TA "),
         ("2", dt.datetime(2026, 1, 2), [], 0.49, [0.9, 0.1, 0.0], "ca"),
         ("neg-ish", dt.datetime(2026, 1, 2), [3.0], None, [0.1, 0.1, 0.8], None)],
        "s string, t timestamp, samples array<double>, p double, scores array<double>, lang string",
    )
    got = df.select(
        C.normalize_sentiment("s").alias("s"), C.format_timestamp("t", "iso").alias("iso"), C.format_timestamp("t", "day").alias("day"),
        C.signal_energy("samples").alias("level"), C.decide("p").alias("d"), C.argmax(F.col("scores")).alias("k"),
        C.clamp_language("lang").alias("lang"), C.emotion_score(C.normalize_label("s", "unknown")).alias("score"),
    ).collect()
    assert [r.s for r in got] == ["positive", "positive", "negative"]
    assert got[0].iso == "2026-01-02T03:04:05.600000" and got[1].day == "2026-01-02"
    assert [r.level for r in got] == [100, 0, 100] and [r.d for r in got] == [1, 0, None]
    assert [r.k for r in got] == [1, 0, 2] and [r.lang for r in got] == ["ta", "en", "en"]
    assert [r.score for r in got] == [90, 50, 50]
