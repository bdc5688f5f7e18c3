"""High-risk episodes over a stream: any arrival order, late readings, restarts, days that join."""

import os
import random
from datetime import datetime, timedelta

from compare import assert_same, duck

from conftest import data_root
from wardstat.sources.tables import SCHEMAS
from wardstat.streaming.risk_episodes import STREAM_RISK_EPISODES_SQL, stream_risk_episodes_query

START = datetime(2026, 3, 1, 20)
RISKS = ["High Risk", " high risk ", "High Risk", "Low Risk", "Medium Risk", "Unknown", None]


def write_readings(spark, rows, table):
    names = SCHEMAS["vitals"].fieldNames()
    data = [tuple({"patient_id": p, "time": t, "risk_category": r}.get(c) for c in names) for p, t, r in rows]
    spark.createDataFrame(data, SCHEMAS["vitals"]).coalesce(1).write.mode("append").parquet(table)


def episodes(rows):
    """Episodes of the readings so far, one patient and time after the other."""
    high = {}
    for patient, time, risk in rows:
        if risk and risk.strip().lower() in ("low risk", "medium risk", "high risk"):
            times = high.setdefault(patient, {})
            times[time] = times.get(time, False) or risk.strip().lower() == "high risk"
    found = []
    for patient, times in high.items():
        run = []
        for time in sorted(times):
            run = run + [time] if times[time] else []
            if run[:-1]:
                found.pop()
            if run:
                found.append((patient, run[0], run[-1], len(run), time == max(times)))
    return sorted(found)


def test_late_readings_change_episodes_across_restarts(spark, tmp_path):
    rng = random.Random(4)
    steady = [(9, START + timedelta(hours=6 * i), "High Risk") for i in range(14)]
    rows = steady + [(rng.randint(1, 6), START + timedelta(minutes=37 * rng.randint(0, 160)), rng.choice(RISKS)) for _ in range(500)]
    split = [(9, START + timedelta(hours=39), "Low Risk"), (9, START + timedelta(hours=99), "Medium Risk")]
    rng.shuffle(rows)
    batches = [[], rows[:150], rows[150:170], rows[100:400], rows[400:], rows[:30], split]
    table, seen = str(tmp_path / "vitals.parquet"), []
    for batch in batches:
        write_readings(spark, batch, table)
        seen += batch
        assert sorted(map(tuple, stream_risk_episodes_query(spark, str(tmp_path)).collect())) == episodes(seen)
    assert [n for patient, _, _, n, _ in episodes(seen) if patient == 9] == [7, 7]


def test_equals_sql(spark):
    for scale in ("odd", "sf0.01"):
        root = os.path.join(data_root(), scale)
        assert_same(stream_risk_episodes_query(spark, root), duck(root), STREAM_RISK_EPISODES_SQL)
