"""Patient histories: readmissions, follow-up of abnormal lab results, and one timeline of all events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators.following import next_event
from wardstat.operators.windows import with_positions
from wardstat.sources.joins import bounded_broadcast
from wardstat.sources.tables import distinct_rows, read_table, read_tables

READMITTED_DAYS = 30
DAY_MICROS = 86_400 * 1_000_000
MAX_LAB_ITEMS = 100_000


def readmissions(admissions: DataFrame, within_days: int = READMITTED_DAYS) -> DataFrame:
    """Each hospital stay with the patient's next admission and whether it came within ``within_days`` of discharge.

    A stay has valid times and a discharge after its admission. The next admission begins at or after
    the discharge; one that begins during the stay isn't a readmission.
    """
    timed = admissions.select("hadm_id", "subject_id", C.parse_timestamp("admittime").alias("admit"), C.parse_timestamp("dischtime").alias("dischtime"))
    stays = timed.where(F.col("dischtime") > F.col("admit")).select("hadm_id", "subject_id", "dischtime")
    found = next_event(stays, "dischtime", timed.select("subject_id", "admit", "hadm_id"), "admit", ["subject_id"], "hadm_id")
    days = C.seconds_between(F.col("dischtime"), F.col("next.admit")) / 86_400
    return found.select(
        "hadm_id", "subject_id", "dischtime", F.col("next.hadm_id").alias("next_hadm_id"), days.alias("days_to_next"),
        F.coalesce(days <= within_days, F.lit(False)).alias("readmitted"),
    )


def readmissions_query(spark: SparkSession, root: str) -> DataFrame:
    return readmissions(read_table(spark, root, "admissions"))


def lab_followup(lab_events: DataFrame) -> DataFrame:
    """Each abnormal lab result with the next later result of the same test, and whether that one was normal.

    Copies of a row are folded among the abnormal results only: as a follow-up, a copy is the same result.
    """
    abnormal = F.coalesce(F.lower(C.strip("flag")) == "abnormal", F.lit(False))
    results = lab_events.select("row_id", "subject_id", "itemid", "charttime", abnormal.alias("abnormal"))
    asked = distinct_rows(results.where("abnormal").drop("abnormal"), "lab_events")
    found = next_event(asked, "charttime", results, "charttime", ["subject_id", "itemid"], "row_id", later=True)
    return found.select(
        "row_id", "subject_id", "itemid", "charttime", F.col("next.row_id").alias("followup_row_id"),
        (C.seconds_between(F.col("charttime"), F.col("next.charttime")) / 3600).alias("hours_to_followup"), (~F.col("next.abnormal")).alias("resolved"),
    )


def lab_followup_query(spark: SparkSession, root: str) -> DataFrame:
    return lab_followup(read_table(spark, root, "lab_events"))


def patient_events(admissions: DataFrame, prescriptions: DataFrame, lab_events: DataFrame, lab_items: DataFrame, notes: DataFrame) -> DataFrame:
    """All events with a time, in one form: ``(subject_id, ts, kind, source_id, hadm_id, detail)``."""

    def events(table: DataFrame, kind: str, ts, source_id: str, detail) -> DataFrame:
        return table.select("subject_id", ts.alias("ts"), F.lit(kind).alias("kind"), F.col(source_id).alias("source_id"), "hadm_id", detail.alias("detail")).where("ts is not null")

    drugs = distinct_rows(prescriptions.where("startdate is not null").select("row_id", "subject_id", "hadm_id", "startdate", "drug"), "prescriptions")
    labs = distinct_rows(lab_events.where("charttime is not null").select("row_id", "subject_id", "hadm_id", "itemid", "charttime"), "lab_events")
    labs = labs.join(bounded_broadcast(lab_items.select("itemid", "label"), MAX_LAB_ITEMS), "itemid", "left")
    parts = [
        events(admissions, "admit", C.parse_timestamp("admittime"), "hadm_id", F.col("admission_type")),
        events(admissions, "discharge", C.parse_timestamp("dischtime"), "hadm_id", F.lit(None).cast("string")),
        events(drugs, "drug", F.col("startdate"), "row_id", F.col("drug")),
        events(labs, "lab", F.col("charttime"), "row_id", F.col("label")),
        events(notes, "note", F.col("chartdate"), "row_id", F.col("category")),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def patient_timeline(events: DataFrame) -> DataFrame:
    """``patient_events`` numbered per patient in order of time, then kind and source row.

    Each day of a patient is ordered by itself and starts where the days before ended, so one patient with very
    many events is spread over tasks.
    """
    placed = with_positions(events, "subject_id", "ts", ["kind", "source_id"], DAY_MICROS)
    return placed.select("subject_id", F.col("position").cast("bigint").alias("position"), "ts", "kind", "source_id", "hadm_id", "detail")


def patient_timeline_query(spark: SparkSession, root: str) -> DataFrame:
    return patient_timeline(patient_events(*read_tables(spark, root, "admissions", "prescriptions", "lab_events", "lab_items", "notes")))


# ------------------------------------------------------------------ SQL statements

_TIMED = """
  with a as (
    select *, coalesce(try_strptime(admittime, '%Y-%m-%d %H:%M:%S'), try_strptime(admittime, '%d-%m-%Y %H:%M')) as admit,
      coalesce(try_strptime(dischtime, '%Y-%m-%d %H:%M:%S'), try_strptime(dischtime, '%d-%m-%Y %H:%M')) as disch
    from admissions
  )
"""

# Readmissions over all pairs of a patient's admissions, in plain SQL.
READMISSIONS_SQL = (
    _TIMED
    + """
  , p as (
    select s.hadm_id, s.subject_id, s.disch, n.hadm_id as next_id, n.admit as next_admit,
      row_number() over (partition by s.hadm_id order by n.admit, n.hadm_id) as k
    from a s left join a n on s.subject_id = n.subject_id and n.admit >= s.disch
    where s.disch > s.admit
  )
  select hadm_id, subject_id, disch as dischtime, next_id as next_hadm_id,
    (epoch_us(next_admit) - epoch_us(disch)) / 86400000000.0 as days_to_next,
    coalesce((epoch_us(next_admit) - epoch_us(disch)) / 86400000000.0 <= 30, false) as readmitted
  from p where k = 1
"""
)

# Follow-up of abnormal lab results over all pairs of one patient's test, in plain SQL.
LAB_FOLLOWUP_SQL = """
  with l as (select distinct row_id, subject_id, itemid, charttime, coalesce(lower(trim(flag)) = 'abnormal', false) as bad from lab_events),
  p as (
    select a.*, n.row_id as next_id, n.charttime as next_time, n.bad as next_bad,
      row_number() over (partition by a.row_id order by n.charttime, n.row_id) as k
    from l a left join l n on a.subject_id = n.subject_id and a.itemid = n.itemid and n.charttime > a.charttime
    where a.bad
  )
  select row_id, subject_id, itemid, charttime, next_id as followup_row_id,
    (epoch_us(next_time) - epoch_us(charttime)) / 3600000000.0 as hours_to_followup, not next_bad as resolved
  from p where k = 1
"""

# All events of every patient in order of time, in plain SQL.
PATIENT_TIMELINE_SQL = (
    _TIMED
    + """
  , e as (
    select subject_id, admit as ts, 'admit' as kind, hadm_id as source_id, hadm_id, admission_type as detail from a
    union all select subject_id, disch, 'discharge', hadm_id, hadm_id, null from a
    union all select distinct subject_id, startdate, 'drug', row_id, hadm_id, drug from prescriptions
    union all select distinct l.subject_id, l.charttime, 'lab', l.row_id, l.hadm_id, i.label from lab_events l left join lab_items i using (itemid)
    union all select subject_id, chartdate, 'note', row_id, hadm_id, category from notes
  )
  select subject_id, row_number() over (partition by subject_id order by ts, kind, source_id) as position, ts, kind, source_id, hadm_id, detail
  from e where ts is not null
"""
)
