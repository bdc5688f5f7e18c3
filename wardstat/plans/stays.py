"""Length of stay: the modelling table, a per-type summary and regressors.

``los_dataset`` keeps admissions with a positive stay and a valid age and
describes each by age, gender, ethnicity and admission type. The join to
patients is on ``subject_id``; both sides are shuffled once on that key (or
the patient side is broadcast when adaptive execution sees it is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators.aggregates import exact_median
from wardstat.session import dataset_dir
from wardstat.sources.sinks import write_and_read
from wardstat.sources.tables import read_table


def los_frame(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Every admission with its parsed times, age, gender code and stay length."""
    pats = patients.select(
        "subject_id", C.parse_timestamp("dob").alias("dob"), C.gender_code("gender").alias("gender")
    )
    adm = admissions.select(
        "hadm_id",
        "subject_id",
        "ethnicity",
        "admission_type",
        C.parse_timestamp("admittime").alias("admit"),
        C.parse_timestamp("dischtime").alias("discharge"),
    )
    joined = adm.join(pats, "subject_id", "left")
    return joined.select(
        "hadm_id",
        "subject_id",
        C.age_exact(F.col("admit"), F.col("dob")).alias("age"),
        "gender",
        "ethnicity",
        "admission_type",
        C.los_days(F.col("admit"), F.col("discharge")).alias("los_days"),
    )


def keep_valid_stays(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("los_days").isNotNull() & (F.col("los_days") > 0) & F.col("age").isNotNull())


def los_dataset(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per admission with a positive stay and a known age."""
    return keep_valid_stays(los_frame(admissions, patients))


def los_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Build, count the dropped admissions, and write the length-of-stay table.

    The counts come from observed metrics of the same write, so reporting
    them costs no extra pass over the data.
    """
    frame = los_frame(read_table(spark, root, "admissions"), read_table(spark, root, "patients"))
    seen, kept = Observation("los_all"), Observation("los_kept")
    observed = keep_valid_stays(frame.observe(seen, F.count(F.lit(1)).alias("n"))).observe(
        kept, F.count(F.lit(1)).alias("n")
    )
    out = dataset_dir(spark, "los_dataset", root)
    table = write_and_read(spark, observed, f"{out}/table")
    n_all, n_kept = seen.get["n"], kept.get["n"]
    report = spark.createDataFrame(
        [(n_all, n_kept, n_all - n_kept)], "n_admissions long, n_kept long, n_dropped long"
    )
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    return table


def los_by_admission_type(dataset: DataFrame) -> DataFrame:
    """Count, mean and exact median stay per admission type as stored."""
    rows = dataset.where(F.col("admission_type").isNotNull())
    extra = [F.count(F.lit(1)).alias("n"), F.avg("los_days").alias("mean_los")]
    return exact_median(rows, ["admission_type"], "los_days", "median_los", extra)


def los_by_admission_type_query(spark: SparkSession, root: str) -> DataFrame:
    ds = los_dataset(read_table(spark, root, "admissions"), read_table(spark, root, "patients"))
    return los_by_admission_type(ds)


def los_dataset_query(spark: SparkSession, root: str) -> DataFrame:
    return los_dataset_job(spark, root)


_PARSED = """
  with adm as (
    select a.hadm_id, a.subject_id, a.ethnicity, a.admission_type,
      coalesce(try_strptime(a.admittime, '%Y-%m-%d %H:%M:%S'), try_strptime(a.admittime, '%d-%m-%Y %H:%M')) as admit,
      coalesce(try_strptime(a.dischtime, '%Y-%m-%d %H:%M:%S'), try_strptime(a.dischtime, '%d-%m-%Y %H:%M')) as disch,
      coalesce(try_strptime(p.dob, '%Y-%m-%d %H:%M:%S'), try_strptime(p.dob, '%d-%m-%Y %H:%M')) as dob,
      case p.gender when 'M' then 0 when 'F' then 1 end as gender
    from admissions a left join patients p on a.subject_id = p.subject_id
  ), aged as (
    select *, year(admit) - year(dob)
      - case when month(admit) < month(dob) or (month(admit) = month(dob) and day(admit) < day(dob)) then 1 else 0 end as yrs,
      (epoch_us(disch) - epoch_us(admit)) / 86400000000.0 as los_days
    from adm
  ), ds as (
    select hadm_id, subject_id,
      cast(case when yrs < 0 then null when yrs > 120 then 120 else yrs end as integer) as age,
      cast(gender as integer) as gender, ethnicity, admission_type, los_days
    from aged
  )
"""

# Length-of-stay table in plain SQL, as an independent statement of the rules.
LOS_DATASET_SQL = (
    _PARSED
    + """
  select * from ds where los_days is not null and los_days > 0 and age is not null
"""
)

# Per-type stay summary in plain SQL.
LOS_BY_ADMISSION_TYPE_SQL = (
    _PARSED
    + """
  select admission_type, count(*) as n, avg(los_days) as mean_los, median(los_days) as median_los
  from ds where los_days is not null and los_days > 0 and age is not null and admission_type is not null
  group by admission_type
"""
)
