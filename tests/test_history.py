"""Next events and timelines against brute force, with ties, overlaps and one very long key."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wardstat.operators.following import next_event
from wardstat.plans.history import patient_timeline, readmissions

START = datetime(2026, 1, 1)


def moment(rng):
    return START + timedelta(hours=rng.randint(0, 300))


@pytest.mark.parametrize("later", [False, True])
def test_next_event_equals_brute_force(spark, later):
    rng = random.Random(5)
    patient = lambda: rng.choice([1] * 6 + [2, 3, 4, None])
    rows = [(i, patient(), rng.choice([moment(rng)] * 9 + [None])) for i in range(400)]
    events = [(patient(), rng.choice([moment(rng)] * 9 + [None]), rng.randint(0, 99), f"e{i}") for i in range(300)]
    events = list({e[:3]: e for e in events}.values())
    found = next_event(
        spark.createDataFrame(rows, "id int, patient int, at timestamp").repartition(7), "at",
        spark.createDataFrame(events, "patient int, time timestamp, number int, name string"), "time", ["patient"], "number", later,
    )
    expected = {}
    for i, who, at in rows:
        after = [(t, n, name) for p, t, n, name in events if at and who and p == who and t and (t > at if later else t >= at)]
        expected[i] = min(after, default=None)
    assert {r["id"]: r["next"] and tuple(r["next"]) for r in found.collect()} == expected


def test_overlapping_stays_are_not_readmissions(spark):
    day = lambda n: str(START + timedelta(days=n))
    rows = [
        (1, 7, day(0), day(10)), (2, 7, day(5), day(12)), (4, 7, day(10), None), (3, 7, day(10), "NaT"), (5, 7, day(60), day(61)),
        (6, 7, day(50), day(50)), (7, 8, None, day(3)), (8, 8, day(1), day(2)),
    ]
    found = readmissions(spark.createDataFrame(rows, "hadm_id long, subject_id long, admittime string, dischtime string"))
    assert {tuple(r)[0:1] + tuple(r)[3:] for r in found.collect()} == {
        (1, 3, 0.0, True), (2, 6, 38.0, False), (5, None, None, False), (8, None, None, False),
    }


def test_one_patient_with_a_third_of_all_events(spark):
    rng = random.Random(6)
    rows = [(1 if i % 3 == 0 else rng.randint(2, 50), moment(rng), rng.choice(["lab", "note"]), i) for i in range(6000)]
    events = spark.createDataFrame([(*r, None, None) for r in rows], "subject_id long, ts timestamp, kind string, source_id long, hadm_id long, detail string")
    found = patient_timeline(events.orderBy(F.rand(1)))
    expected = {}
    for row in sorted(rows):
        expected[row] = expected.get(row[0], 0) + 1
        expected[row[0]] = expected[row]
    assert {(r["subject_id"], r["ts"], r["kind"], r["source_id"]): r["position"] for r in found.collect()} == {k: v for k, v in expected.items() if isinstance(k, tuple)}
