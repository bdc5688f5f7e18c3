"""High-risk episodes of patients, followed over the stream of vital signs.

An episode is a longest unbroken run of high-risk times among a patient's counted times. A late reading
may begin, extend, join or split episodes, so every counted time has to be kept. The state is keyed by
patient and day: it holds the day's times in order, and a reading touches its own day only,
however long the patient's history or however many readings one patient sends.

When a day changes, its runs of high times go to an append-only log with the day's revision number.
Reading the log takes the last revision of each day and joins runs across midnights, which needs
one row per patient and day.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from wardstat.functions import columns as C
from wardstat.session import list_children
from wardstat.streaming.runs import ROCKSDB, STATE_STORE, job_paths, run_available, table_stream

RISKS = ("low risk", "medium risk", "high risk")
RUN = "struct<start: long, last: long, n: long>"
DAY_SCHEMA = f"patient_id long, day date, revision long, first_time long, last_time long, runs array<{RUN}>"


class DayRuns(StatefulProcessor):
    """Keeps one patient's times of one day and tells the day's runs of high times when they change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.day = handle.getValueState("day", "revision long, times array<long>, high array<boolean>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        revision, times, high = self.day.get() if self.day.exists() else (0, [], [])
        before = dict(zip(times, high))
        after = dict(before)
        for row in rows:
            after[row.time] = after.get(row.time, False) or row.high
        if after == before:
            return
        ordered = sorted(after.items())
        self.day.update((revision + 1, [t for t, _ in ordered], [h for _, h in ordered]))
        stretches = ([t for t, _ in of] for is_high, of in groupby(ordered, key=lambda x: x[1]) if is_high)
        runs = [Row(start=of[0], last=of[-1], n=len(of)) for of in stretches]
        yield Row(patient_id=key[0], day=key[1], revision=revision + 1, first_time=ordered[0][0], last_time=ordered[-1][0], runs=runs)

    def close(self) -> None:
        pass


def counted_times(vitals: DataFrame) -> DataFrame:
    """``(patient_id, day, time, high)`` of the readings with a known risk, time in microseconds."""
    risk = F.lower(C.strip("risk_category"))
    return vitals.where(risk.isin(*RISKS)).select(
        "patient_id", F.to_date("time").alias("day"), F.unix_micros("time").alias("time"), (risk == "high risk").alias("high")
    )


def join_days(log: DataFrame) -> DataFrame:
    """Episodes from the log of day runs: one row per patient and first high time."""
    latest = log.groupBy("patient_id", "day").agg(F.max_by(F.struct("first_time", "last_time", "runs"), "revision").alias("d")).select("patient_id", "day", "d.*")
    of_patient = Window.partitionBy("patient_id")
    by_day = of_patient.orderBy("day")
    last_run = F.try_element_at("runs", F.lit(-1))
    ends_high = F.coalesce(last_run["last"] == F.col("last_time"), F.lit(False))
    begins_high = F.coalesce(F.get("runs", F.lit(0))["start"] == F.col("first_time"), F.lit(False))
    days = latest.withColumn("joined", begins_high & F.lag(ends_high, 1, False).over(by_day))
    # A day that is one run from the day before on opens no episode; the next day looks further back.
    opened = F.when(~(F.col("joined") & (F.size("runs") == 1)), last_run["start"])
    days = days.withColumn("opened", opened).select(
        "patient_id", "runs", "joined", F.max("last_time").over(of_patient).alias("newest"),
        F.last("opened", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("origin"),
    )
    runs = days.select("patient_id", "newest", "joined", "origin", F.posexplode("runs").alias("pos", "run"))
    start = F.when(F.col("joined") & (F.col("pos") == 0), F.col("origin")).otherwise(F.col("run.start"))
    episodes = runs.groupBy("patient_id", start.alias("start")).agg(
        F.max("run.last").alias("last"), F.sum("run.n").alias("n_times"), F.max("newest").alias("newest")
    )
    return episodes.select(
        "patient_id", F.timestamp_micros("start").alias("start_time"), F.timestamp_micros("last").alias("last_time"), "n_times",
        (F.col("last") == F.col("newest")).alias("ongoing"),
    )


def stream_risk_episodes(spark: SparkSession, vitals: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Follow the readings that have arrived since the last run, and return all episodes as they now stand."""
    keyed = counted_times(vitals).groupBy("patient_id", "day")
    changes = keyed.transformWithState(DayRuns(), outputStructType=DAY_SCHEMA, outputMode="Append", timeMode="None")
    stored = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # keyed state needs this store
    try:
        run_available(changes.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    finally:
        spark.conf.set(STATE_STORE, stored)
    log = spark.read.schema(DAY_SCHEMA).parquet(out) if list_children(spark, out) else spark.createDataFrame([], DAY_SCHEMA)
    return join_days(log)


def stream_risk_episodes_query(spark: SparkSession, root: str) -> DataFrame:
    out, checkpoint = job_paths(spark, "stream_risk_episodes", root)
    return stream_risk_episodes(spark, table_stream(spark, root, "vitals"), out, checkpoint)


# High-risk episodes over all readings at once, in plain SQL.
STREAM_RISK_EPISODES_SQL = """
  with r as (
    select patient_id, "time", lower(regexp_replace(risk_category, '^\\s+|\\s+$', '', 'g')) as risk from vitals
  ), t as (
    select patient_id, "time", bool_or(risk = 'high risk') as high from r
    where risk in ('low risk', 'medium risk', 'high risk') group by 1, 2
  ), g as (
    select *, sum(case when high then 0 else 1 end) over (partition by patient_id order by "time") as lows,
      max("time") over (partition by patient_id) as newest
    from t
  )
  select patient_id, min("time") as start_time, max("time") as last_time, count(*) as n_times, max("time") = any_value(newest) as ongoing
  from g where high group by patient_id, lows
"""
