"""Portal accounts and sessions from the event log.

Both jobs are merges of an event batch into a stored table, written so
that merging the events in any number of batches gives the same result:
users keep their first registration, sessions their earliest login and
latest logout. The stored tables keep their versions, so what was read before a
merge stays readable after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.operators.ranking import global_positions
from wardstat.session import dataset_dir
from wardstat.sources.tables import read_table
from wardstat.sources.versions import VersionedTable

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SESSION_STATE_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("login", T.StructType([
            T.StructField("ts", T.TimestampType()),
            T.StructField("event_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
        ])),
        T.StructField("logout_time", T.TimestampType()),
    ]
)


# Batches of session state that are kept apart before they are merged into one.
MAX_BATCHES = 16


def merge_new_users(events: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Users from the first register event of each username (case-sensitive).

    Ordering is by ``ts`` then ``event_id``; the first event per name is a
    struct minimum, a partial aggregate. Names already in ``existing`` are
    not added again; a null role becomes ``patient``.
    """
    first = (
        events.where(F.col("action") == "register")
        .groupBy("username")
        .agg(F.min(F.struct("ts", "event_id", "user_id", "role")).alias("_f"))
        .select(
            F.col("_f.user_id").alias("id"),
            "username",
            F.coalesce(F.col("_f.role"), F.lit("patient")).alias("role"),
            F.col("_f.ts").alias("created_at"),
        )
    )
    if existing is None:
        return first
    return first.join(existing.select("username"), "username", "left_anti").select(*USER_SCHEMA.names)


def upsert_users(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Add unseen usernames to the user table at ``path``; present rows are never rewritten."""
    table = VersionedTable(spark, path, USER_SCHEMA)
    return table.add(merge_new_users(events, table.read()))


def merge_new_users_query(spark: SparkSession, root: str) -> DataFrame:
    """Merge the events of an input folder into its user table, which later runs find and add to."""
    return upsert_users(spark, read_table(spark, root, "portal_events"), dataset_dir(spark, "users", root))


def user_directory(users: DataFrame) -> DataFrame:
    """Users newest first, ties by id; ``position`` from 1. No credential columns exist.

    Positions are numbered in quantile buckets of ``created_at``, so the
    user table is never sorted in a single task.
    """
    ranked = global_positions(users, "created_at", True, [F.asc("id")])
    return ranked.select("position", "id", "username", "role", "created_at")


def user_directory_query(spark: SparkSession, root: str) -> DataFrame:
    return user_directory(merge_new_users(read_table(spark, root, "portal_events")))


# ------------------------------------------------------------------ sessions


def session_state(events: DataFrame) -> DataFrame:
    """Per session id: the earliest login (with its user) and the latest logout."""
    ev = events.where(F.col("session_id").isNotNull())
    login = F.when(F.col("action") == "login", F.struct("ts", "event_id", "user_id"))
    logout = F.when(F.col("action") == "logout", F.col("ts"))
    return ev.groupBy("session_id").agg(F.min(login).alias("login"), F.max(logout).alias("logout_time"))


def merge_session_state(*states: DataFrame) -> DataFrame:
    parts = states[0]
    for state in states[1:]:
        parts = parts.unionByName(state)
    return parts.groupBy("session_id").agg(F.min("login").alias("login"), F.max("logout_time").alias("logout_time"))


def sessions_from_state(state: DataFrame) -> DataFrame:
    """Sessions with a login; logouts of sessions never logged in are left out."""
    return state.where(F.col("login").isNotNull()).select(
        "session_id",
        F.col("login.user_id").alias("user_id"),
        F.col("login.ts").alias("login_time"),
        "logout_time",
    )


def build_sessions(events: DataFrame) -> DataFrame:
    return sessions_from_state(session_state(events))


def update_sessions(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Fold an event batch into the session state at ``path`` and return the sessions.

    State keeps logouts that arrive before their login, so a later batch with the login still closes the
    session. A batch is added as it is, and a session's parts are merged when the state is read; once there are
    ``MAX_BATCHES`` of them, the merged state takes their place.
    """
    table = VersionedTable(spark, path, SESSION_STATE_SCHEMA)
    new = session_state(events)
    if len(table.folders()) >= MAX_BATCHES:
        state = table.add(merge_session_state(table.read(), new), replace=True)
    else:
        state = table.add(new)
    return sessions_from_state(merge_session_state(state))


def build_sessions_query(spark: SparkSession, root: str) -> DataFrame:
    """Fold the events of an input folder into its sessions, which later runs find and update."""
    return update_sessions(spark, read_table(spark, root, "portal_events"), dataset_dir(spark, "sessions", root))


# ------------------------------------------------------------------ SQL statements

_USERS = """
  with reg as (
    select *, row_number() over (partition by username order by ts, event_id) as k
    from portal_events where action = 'register'
  ), users as (
    select user_id as id, username, coalesce(role, 'patient') as role, ts as created_at from reg where k = 1
  )
"""

# Merged user table in plain SQL.
MERGE_NEW_USERS_SQL = _USERS + "  select * from users\n"

# User directory, newest first, in plain SQL.
USER_DIRECTORY_SQL = (
    _USERS
    + """
  select cast(row_number() over (order by created_at desc, id asc) as integer) as position,
    id, username, role, created_at from users
"""
)

# Sessions from login and logout events, in plain SQL.
BUILD_SESSIONS_SQL = """
  with li as (
    select session_id, user_id, ts,
      row_number() over (partition by session_id order by ts, event_id) as k
    from portal_events where action = 'login' and session_id is not null
  ), lo as (
    select session_id, max(ts) as logout_time from portal_events
    where action = 'logout' and session_id is not null group by 1
  )
  select li.session_id, li.user_id, li.ts as login_time, lo.logout_time
  from li left join lo using (session_id) where li.k = 1
"""
