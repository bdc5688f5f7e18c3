"""Vital-sign readings: conforming, series checks, upsampling, windows and summaries.

Readings are conformed once (copies dropped, incomplete readings dropped,
risk label coded). Sequence jobs use the slab-and-chunk window operators,
so a patient with a very long series is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators.aggregates import channel_stats, modal_value
from wardstat.operators.scaling import apply_minmax, fit_minmax, stats_table
from wardstat.operators.windows import latest_rows, sliding_windows, with_positions
from wardstat.session import dataset_dir
from wardstat.sources.sinks import write_and_read
from wardstat.sources.tables import read_table

CHANNELS = ("heart_rate", "respiratory_rate", "body_temperature", "oxygen_saturation", "systolic_bp", "diastolic_bp")
# Output names of the per-patient statistics, by source channel.
SUMMARY_NAMES = {
    "heart_rate": "heart_rate",
    "respiratory_rate": "respiratory_rate",
    "temperature": "body_temperature",
    "spo2": "oxygen_saturation",
    "systolic_bp": "systolic_bp",
    "diastolic_bp": "diastolic_bp",
}
# Gaussian jitter (standard deviation) per channel for snapshot expansion.
JITTER_SIGMA = {
    "heart_rate": 3.0,
    "respiratory_rate": 0.8,
    "body_temperature": 0.08,
    "oxygen_saturation": 0.4,
    "systolic_bp": 2.0,
    "diastolic_bp": 1.5,
}
WINDOW = 10


def complete_readings(vitals: DataFrame) -> DataFrame:
    """Distinct readings with all six channels present, plus the coded risk."""
    rows = vitals.dropDuplicates()
    complete = rows.na.drop(subset=list(CHANNELS))
    return complete.select("patient_id", "time", *CHANNELS, C.risk_code("risk_category").alias("risk"))


def conform_vitals(spark: SparkSession, vitals: DataFrame, path: str) -> DataFrame:
    """Write the conformed readings and a report of repeated and incomplete rows dropped.

    The three counts are observed during the single write.
    """
    stored, distinct, kept = Observation("stored"), Observation("distinct"), Observation("kept")
    rows = vitals.observe(stored, F.count(F.lit(1)).alias("n")).dropDuplicates()
    rows = rows.observe(distinct, F.count(F.lit(1)).alias("n")).na.drop(subset=list(CHANNELS))
    rows = rows.observe(kept, F.count(F.lit(1)).alias("n"))
    out = rows.select("patient_id", "time", *CHANNELS, C.risk_code("risk_category").alias("risk"))
    table = write_and_read(spark, out, f"{path}/readings")
    n_stored, n_distinct, n_kept = stored.get["n"], distinct.get["n"], kept.get["n"]
    spark.createDataFrame(
        [(n_stored, n_stored - n_distinct, n_distinct - n_kept, n_kept)],
        "n_stored long, n_repeated long, n_incomplete long, n_kept long",
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/report")
    return table


def vitals_conform_query(spark: SparkSession, root: str) -> DataFrame:
    return conform_vitals(spark, read_table(spark, root, "vitals"), dataset_dir(spark, "vitals_conform", root))


def series_check(vitals: DataFrame) -> DataFrame:
    """Patients, the fewest readings of any patient, and whether every patient has two or more."""
    per = vitals.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(
        F.count(F.lit(1)).alias("n_patients"), F.min("_n").alias("min_readings")
    ).select(
        F.col("n_patients").cast("bigint"),
        F.col("min_readings").cast("bigint"),
        F.coalesce(F.col("min_readings") > 1, F.lit(False)).alias("is_time_series"),
    )


def vitals_series_check_query(spark: SparkSession, root: str) -> DataFrame:
    return series_check(read_table(spark, root, "vitals"))


def expand_snapshots(
    vitals: DataFrame, n: int = 20, minutes: int = 5, sigma: dict[str, float] | None = None, seed: int = 42
) -> DataFrame:
    """Each distinct reading becomes ``n`` readings ``minutes`` apart.

    With ``sigma`` each copy gets Gaussian noise around the snapshot (not
    cumulative), drawn by Box-Muller from seeded hashes of the reading and
    step, so reruns repeat it exactly. Nulls stay null.
    """
    rows = vitals.dropDuplicates()
    steps = rows.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("step")
    ) if n > 0 else rows.select("*", F.lit(None).cast("int").alias("step")).where(F.lit(False))
    out = steps.select(
        "patient_id",
        F.col("time").alias("source_time"),
        F.col("step").cast("int"),
        (F.col("time") + F.make_dt_interval(mins=F.col("step") * minutes)).alias("time"),
        *[_jitter(c, sigma, seed) for c in CHANNELS],
        "risk_category",
    )
    return out


def _jitter(channel: str, sigma: dict[str, float] | None, seed: int):
    if not sigma or channel not in sigma:
        return F.col(channel)
    keys = ["patient_id", "time", "step"]
    u1 = (C.key_hash(f"{seed}:{channel}:u", *keys) + 1) / F.lit(float(C.HASH_SPACE + 1))
    u2 = C.unit_draw(f"{seed}:{channel}:v", *keys)
    z = F.sqrt(-2 * F.log(u1)) * F.cos(2 * 3.141592653589793 * u2)
    return (F.col(channel) + z * F.lit(sigma[channel])).alias(channel)


def vitals_snapshot_expansion_query(spark: SparkSession, root: str) -> DataFrame:
    return expand_snapshots(read_table(spark, root, "vitals"))


def positioned_readings(vitals: DataFrame) -> DataFrame:
    """Complete readings with ``position`` and ``total`` per patient and a ``reading`` array."""
    comp = complete_readings(vitals).withColumn("reading", F.array(*CHANNELS))
    return with_positions(comp, "patient_id", "time", CHANNELS)


def vitals_windows(vitals: DataFrame, length: int = WINDOW) -> DataFrame:
    """Training windows: the previous ``length`` readings and the current one as target."""
    win = sliding_windows(positioned_readings(vitals), "patient_id", "reading", length)
    return win.select("patient_id", "time", "position", "seq", F.col("reading").alias("target"))


def vitals_windows_query(spark: SparkSession, root: str) -> DataFrame:
    return vitals_windows(read_table(spark, root, "vitals"))


def latest_window(vitals: DataFrame, length: int = WINDOW) -> DataFrame:
    """Each patient's last ``length`` complete readings, oldest first, and the last time."""
    readings = complete_readings(vitals).withColumn("reading", F.array(*CHANNELS))
    return latest_rows(readings, "patient_id", "time", "reading", CHANNELS, length)


def latest_vitals_window_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_window(read_table(spark, root, "vitals"))


def minmax_scaling(spark: SparkSession, vitals: DataFrame, path: str) -> DataFrame:
    """Scale each channel to [0, 1] over all complete readings; bounds written for inverting."""
    comp = complete_readings(vitals)
    bounds = fit_minmax(comp, list(CHANNELS))
    stats_table(spark, bounds).coalesce(1).write.mode("overwrite").parquet(f"{path}/bounds")
    return apply_minmax(comp, bounds).select("patient_id", "time", *CHANNELS)


def vitals_minmax_scaling_query(spark: SparkSession, root: str) -> DataFrame:
    return minmax_scaling(spark, read_table(spark, root, "vitals"), dataset_dir(spark, "vitals_minmax", root))


def vitals_summary(vitals: DataFrame) -> DataFrame:
    """Mean, sample std, min and max of each channel per patient (24 columns)."""
    return channel_stats(vitals.dropDuplicates(), "patient_id", SUMMARY_NAMES)


def vitals_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return vitals_summary(read_table(spark, root, "vitals"))


def modal_risk(vitals: DataFrame) -> DataFrame:
    """Most frequent coded risk per patient, lowest code on ties, null when none."""
    coded = vitals.dropDuplicates().select("patient_id", C.risk_code("risk_category").alias("risk"))
    return modal_value(coded, "patient_id", "risk")


def modal_risk_query(spark: SparkSession, root: str) -> DataFrame:
    return modal_risk(read_table(spark, root, "vitals"))


def naive_forecast_metrics(vitals: DataFrame) -> DataFrame:
    """MAE, RMSE and R² of predicting each window's target by its last input reading."""
    from wardstat.operators.metrics import multi_output_regression

    win = vitals_windows(vitals)
    return multi_output_regression(win, F.element_at("seq", -1), F.col("target"), len(CHANNELS))


def naive_forecast_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    return naive_forecast_metrics(read_table(spark, root, "vitals"))


def risk_rule_auc(vitals: DataFrame) -> DataFrame:
    """Exact AUC of mean heart rate for high risk (2) against low and medium (0, 1)."""
    from wardstat.operators.metrics import roc_auc

    scores = vitals_summary(vitals).select("patient_id", F.col("heart_rate_mean").alias("score"))
    labels = modal_risk(vitals)
    rows = scores.join(labels, "patient_id").where(F.col("risk").isNotNull() & F.col("score").isNotNull())
    return roc_auc(rows.select("score", (F.col("risk") == 2).alias("label")))


def risk_rule_auc_query(spark: SparkSession, root: str) -> DataFrame:
    return risk_rule_auc(read_table(spark, root, "vitals"))


# ------------------------------------------------------------------ SQL statements

_COMPLETE = """
  with d as (select distinct * from vitals),
  comp as (
    select patient_id, "time", {ch},
      cast(case lower(regexp_replace(risk_category, '^\\s+|\\s+$', '', 'g'))
        when 'low risk' then 0 when 'medium risk' then 1 when 'high risk' then 2 end as integer) as risk
    from d where {nn}
  )
""".format(ch=", ".join(CHANNELS), nn=" and ".join(f"{c} is not null" for c in CHANNELS))

# Conformed readings, in plain SQL.
VITALS_CONFORM_SQL = _COMPLETE + "  select * from comp\n"

# Series check over stored readings, in plain SQL.
VITALS_SERIES_CHECK_SQL = """
  with p as (select patient_id, count(*) as n from vitals group by 1)
  select count(*) as n_patients, min(n) as min_readings, coalesce(min(n) > 1, false) as is_time_series from p
"""

# Twenty readings per distinct snapshot, in plain SQL.
VITALS_SNAPSHOT_EXPANSION_SQL = """
  with d as (select distinct * from vitals), s as (select unnest(range(20)) as step)
  select d.patient_id, d."time" as source_time, cast(s.step as integer) as step,
    d."time" + to_minutes(cast(5 * s.step as bigint)) as "time",
    {ch}, d.risk_category
  from d, s
""".format(ch=", ".join(f"d.{c}" for c in CHANNELS))

_ORDERED = (
    _COMPLETE
    + """
  , pos as (
    select *, [{ch}] as reading,
      row_number() over (partition by patient_id order by "time", {ch}) as position,
      count(*) over (partition by patient_id) as total
    from comp
  )
""".format(ch=", ".join(CHANNELS))
)

# Ten-reading training windows, in plain SQL.
VITALS_WINDOWS_SQL = (
    _ORDERED
    + """
  , w as (
    select patient_id, "time", cast(position as integer) as position,
      list(reading) over (partition by patient_id order by position rows between 10 preceding and 1 preceding) as seq,
      reading as target
    from pos
  )
  select * from w where position > 10
"""
)

# Last ten complete readings per patient, in plain SQL.
LATEST_VITALS_WINDOW_SQL = (
    _ORDERED
    + """
  select patient_id, max("time") as end_time, list(reading order by position) as seq
  from pos where total >= 10 and position > total - 10 group by patient_id
"""
)

# Min-max scaled complete readings, in plain SQL.
VITALS_MINMAX_SCALING_SQL = (
    _COMPLETE
    + """
  , b as (select {mm} from comp)
  select patient_id, "time", {sc} from comp, b
""".format(
        mm=", ".join(f"min({c}) as lo_{c}, max({c}) as hi_{c}" for c in CHANNELS),
        sc=", ".join(
            f"case when hi_{c} = lo_{c} then 0.0 else ({c} - lo_{c}) / (hi_{c} - lo_{c}) end as {c}" for c in CHANNELS
        ),
    )
)

# Per-patient vital statistics, in plain SQL.
VITALS_SUMMARY_SQL = """
  with d as (select distinct * from vitals)
  select patient_id, {aggs} from d group by patient_id
""".format(
    aggs=", ".join(
        f"avg({src}) as {name}_mean, stddev_samp({src}) as {name}_std, min({src}) as {name}_min, max({src}) as {name}_max"
        for name, src in SUMMARY_NAMES.items()
    )
)

_MODAL = """
  with d as (select distinct * from vitals),
  r as (
    select patient_id, cast(case lower(regexp_replace(risk_category, '^\\s+|\\s+$', '', 'g'))
        when 'low risk' then 0 when 'medium risk' then 1 when 'high risk' then 2 end as integer) as risk
    from d
  ), c as (select patient_id, risk, count(*) as n from r where risk is not null group by 1, 2),
  best as (select patient_id, risk, row_number() over (partition by patient_id order by n desc, risk asc) as k from c),
  modal as (
    select p.patient_id, b.risk from (select distinct patient_id from d) p
    left join best b on p.patient_id = b.patient_id and b.k = 1
  )
"""

# Modal coded risk per patient, in plain SQL.
MODAL_RISK_SQL = _MODAL + "  select * from modal\n"

# Last-value forecast metrics over all windows, in plain SQL.
NAIVE_FORECAST_METRICS_SQL = (
    _ORDERED
    + """
  , w as (
    select t.reading as truth, p.reading as pred
    from pos t join pos p on t.patient_id = p.patient_id and p.position = t.position - 1
    where t.position > 10
  ), per as (
    select {per} , count(*) as n from w
  ), r2 as (
    select n, {r2s}, {maes}, {mses} from per
  )
  select n,
    case when n = 0 then null else ({mae_sum}) / 6 end as mae,
    case when n = 0 then null else sqrt(({mse_sum}) / 6) end as rmse,
    case when n = 0 then null else ({r2_sum}) / 6 end as r2
  from r2
""".format(
        per=", ".join(
            f"avg(abs(truth[{i}] - pred[{i}])) as mae{i}, avg((truth[{i}] - pred[{i}]) ^ 2) as mse{i}, "
            f"sum((truth[{i}] - pred[{i}]) ^ 2) as sse{i}, var_pop(truth[{i}]) * count(*) as sst{i}"
            for i in range(1, 7)
        ),
        r2s=", ".join(
            f"case when sst{i} = 0 then (case when sse{i} = 0 then 1.0 else 0.0 end) else 1 - sse{i} / sst{i} end as r2_{i}"
            for i in range(1, 7)
        ),
        maes=", ".join(f"mae{i}" for i in range(1, 7)),
        mses=", ".join(f"mse{i}" for i in range(1, 7)),
        mae_sum=" + ".join(f"mae{i}" for i in range(1, 7)),
        mse_sum=" + ".join(f"mse{i}" for i in range(1, 7)),
        r2_sum=" + ".join(f"r2_{i}" for i in range(1, 7)),
    )
)

# Exact AUC of mean heart rate for high risk, over all pairs, in plain SQL.
RISK_RULE_AUC_SQL = (
    _MODAL
    + """
  , s as (select patient_id, avg(heart_rate) as score from d group by 1),
  x as (select s.score, m.risk = 2 as pos from s join modal m using (patient_id) where m.risk is not null and s.score is not null),
  np as (select count(*) filter (where pos) as n_pos, count(*) filter (where not pos) as n_neg from x),
  pairs as (
    select sum(case when p.score > q.score then 1.0 when p.score = q.score then 0.5 else 0.0 end) as wins
    from x p join x q on p.pos and not q.pos
  )
  select n_pos, n_neg, case when n_pos = 0 or n_neg = 0 then null else wins / (n_pos * n_neg) end as auc from np, pairs
"""
)
