"""Jobs that keep something between runs: they follow their tables, and what was read before stays readable.

All names and readings are made up for the tests.
"""

from datetime import datetime, timedelta

import numpy as np

from wardstat.operators.robust import BEND, huber_fit
from wardstat.plans import forecast, portal
from wardstat.session import fitted_dir
from wardstat.sources.tables import SCHEMAS
from wardstat.sources.versions import VersionedTable

START = datetime(2026, 2, 1)


def events(spark, rows):
    names = SCHEMAS["portal_events"].fieldNames()
    return spark.createDataFrame([tuple(dict(zip(("event_id", "user_id", "username", "action", "session_id", "ts"), r)).get(c) for c in names) for r in rows], SCHEMAS["portal_events"])


def test_later_events_update_users_and_sessions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(portal, "MAX_BATCHES", 2)
    root, table = str(tmp_path), str(tmp_path / "portal_events.parquet")
    hour = lambda n: START + timedelta(hours=n)
    batches = [
        [(1, 5, "amy", "register", None, hour(0)), (2, 5, "amy", "login", 50, hour(1)), (3, 6, "bob", "logout", 60, hour(9))],
        [(4, 7, "amy", "register", None, hour(2)), (5, 5, "amy", "logout", 50, hour(3)), (6, 6, "bob", "register", None, hour(4))],
        [(7, 6, "bob", "login", 60, hour(5)), (8, 5, "amy", "logout", 50, hour(8))],
        [(9, 5, "amy", "login", 51, hour(9))],
    ]
    sessions = [
        {50: (hour(1), None)}, {50: (hour(1), hour(3))}, {50: (hour(1), hour(8)), 60: (hour(5), hour(9))},
        {50: (hour(1), hour(8)), 60: (hour(5), hour(9)), 51: (hour(9), None)},
    ]
    users = [{("amy", 5)}, {("amy", 5), ("bob", 6)}, {("amy", 5), ("bob", 6)}, {("amy", 5), ("bob", 6)}]
    kept = []
    for batch in batches:
        events(spark, batch).write.mode("overwrite").parquet(table)
        kept.append((portal.merge_new_users_query(spark, root), portal.build_sessions_query(spark, root)))
    for (found_users, found_sessions), expected_users, expected_sessions in zip(kept, users, sessions):
        assert [(r.username, r.id) for r in found_users.orderBy("username").collect()] == sorted(expected_users)
        assert {r.session_id: (r.login_time, r.logout_time) for r in found_sessions.collect()} == expected_sessions


def test_unfinished_version_does_not_count(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), portal.USER_SCHEMA)
    assert table.read().count() == 0
    one = spark.createDataFrame([(1, "amy", "nurse", START)], portal.USER_SCHEMA)
    table.add(one)
    # A run that was stopped while it wrote its list.
    (tmp_path / "versions" / "00000002").mkdir()
    assert table.versions() == [1] and table.read().count() == 1
    assert table.add(one).count() == 2
    assert table.versions() == [1, 3] and table.read(1).count() == 1
    assert table.add(one, replace=True).count() == 1


def test_preview_follows_the_vitals_table(spark, tmp_path):
    root, table = str(tmp_path), str(tmp_path / "vitals.parquet")
    rng = np.random.default_rng(3)

    def write(patients):
        rows = [(p, START + timedelta(minutes=5 * i), *(60 + 10 * rng.random(6)).tolist(), "Low Risk") for p in patients for i in range(14)]
        spark.createDataFrame(rows, SCHEMAS["vitals"]).write.mode("overwrite").parquet(table)

    shown = []
    for patients in (range(1, 30), range(100, 130)):
        write(patients)
        shown.append({r.patient_id for r in forecast.forecast_preview_query(spark, root).collect()})
        assert shown[-1] and shown[-1] <= set(patients)
        assert fitted_dir(spark, "x", root, "vitals") == fitted_dir(spark, "x", root, "vitals")


def test_robust_fit_ignores_wild_targets(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 3))
    true = np.array([[1.0, -2.0, 0.5, 3.0], [0.0, 0.0, 4.0, -1.0]])
    y = np.column_stack([x, np.ones(len(x))]) @ true.T + 0.1 * rng.normal(size=(900, 2))
    y[::15] += 1000
    rows = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "features array<double>, targets array<double>").repartition(5)
    found = huber_fit(rows, np.zeros((2, 4)))
    np.testing.assert_allclose(found, true, atol=0.03)
    # At the minimum of Huber's loss the bent residuals are orthogonal to every input.
    design = np.column_stack([x, np.ones(len(x))])
    off = y - design @ found.T
    for k in range(2):
        spread = np.median(np.abs(off[:, k])) / 0.6745
        loss = lambda w: np.where(np.abs(e := (y[:, k] - design @ w) / spread) < BEND, e**2 / 2, BEND * np.abs(e) - BEND**2 / 2).sum()
        assert all(loss(found[k]) <= loss(found[k] + 0.05 * step) for step in np.vstack([np.eye(4), -np.eye(4)]))
    assert (huber_fit(rows.limit(0), true) == true).all()
