"""Association mining over admissions: baskets, frequent itemsets, rules, top rules.

A basket holds one item per distinct diagnosis code (``dx:``) and per
distinct drug name (``rx:``, trimmed and lower-cased) of an admission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators import itemsets as I
from wardstat.session import dataset_dir
from wardstat.sources.sinks import write_and_read
from wardstat.sources.tables import distinct_rows, read_table

MIN_SUPPORT = 0.005
MAX_SIZE = 3


def admission_baskets(diagnoses: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """One sorted array of distinct prefixed items per admission with any item."""
    dx = distinct_rows(diagnoses, "diagnoses").select("hadm_id", C.strip("icd9_code").alias("v")).where(
        F.col("v").isNotNull() & (F.col("v") != "")
    ).select("hadm_id", F.concat(F.lit("dx:"), "v").alias("item"))
    rx = distinct_rows(prescriptions, "prescriptions").select("hadm_id", F.lower(C.strip("drug")).alias("v")).where(
        F.col("v").isNotNull() & (F.col("v") != "")
    ).select("hadm_id", F.concat(F.lit("rx:"), "v").alias("item"))
    items = dx.unionByName(rx).distinct()
    return items.groupBy("hadm_id").agg(F.array_sort(F.collect_list("item")).alias("items")).select(
        "hadm_id", "items", F.size("items").cast("int").alias("n_items")
    )


def basket_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the basket table once per input folder; later steps read it."""
    df = admission_baskets(read_table(spark, root, "diagnoses"), read_table(spark, root, "prescriptions"))
    return write_and_read(spark, df, f"{dataset_dir(spark, 'baskets', root)}/baskets")


def admission_baskets_query(spark: SparkSession, root: str) -> DataFrame:
    return basket_table(spark, root)


def mined(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the itemset and rule tables; return both as written."""
    baskets = basket_table(spark, root)
    out = dataset_dir(spark, "rules", root)
    sets = write_and_read(spark, I.frequent_itemsets(baskets, "hadm_id", "items", MIN_SUPPORT, MAX_SIZE), f"{out}/itemsets")
    n = baskets.count()
    rules = write_and_read(spark, I.association_rules(sets, n), f"{out}/rules")
    return sets, rules


def frequent_itemsets_query(spark: SparkSession, root: str) -> DataFrame:
    baskets = basket_table(spark, root)
    sets = I.frequent_itemsets(baskets, "hadm_id", "items", MIN_SUPPORT, MAX_SIZE)
    return write_and_read(spark, sets, f"{dataset_dir(spark, 'rules', root)}/itemsets")


def association_rules_query(spark: SparkSession, root: str) -> DataFrame:
    return mined(spark, root)[1]


def top_rules_query(spark: SparkSession, root: str) -> DataFrame:
    rules = mined(spark, root)[1]
    return I.top_rules(rules).select("rank", "antecedent", "consequent", "support", "confidence", "lift")


# ------------------------------------------------------------------ SQL statements

_BASKETS = """
  with dx as (
    select distinct hadm_id, 'dx:' || regexp_replace(icd9_code, '^\\s+|\\s+$', '', 'g') as item
    from diagnoses where icd9_code is not null and regexp_replace(icd9_code, '^\\s+|\\s+$', '', 'g') <> ''
  ), rx as (
    select distinct hadm_id, 'rx:' || lower(regexp_replace(drug, '^\\s+|\\s+$', '', 'g')) as item
    from prescriptions where drug is not null and regexp_replace(drug, '^\\s+|\\s+$', '', 'g') <> ''
  ), bi as (select distinct * from (select * from dx union all select * from rx)),
  nb as (select count(distinct hadm_id) as n from bi)
"""

# Admission baskets, in plain SQL.
ADMISSION_BASKETS_SQL = (
    _BASKETS
    + """
  select hadm_id, list_sort(list(item)) as items, cast(count(*) as integer) as n_items from bi group by hadm_id
"""
)

_SETS = (
    _BASKETS
    + """
  , s1 as (select [item] as items, 1 as size, count(*) as freq from bi group by item)
  , f1 as (select items[1] as item from s1, nb where freq * 1000 >= 5 * n)
  , bf as (select bi.* from bi join f1 using (item))
  , s2 as (
    select [a.item, b.item] as items, 2 as size, count(*) as freq
    from bf a join bf b on a.hadm_id = b.hadm_id and a.item < b.item group by a.item, b.item
  )
  , s3 as (
    select [a.item, b.item, c.item] as items, 3 as size, count(*) as freq
    from bf a join bf b on a.hadm_id = b.hadm_id and a.item < b.item
    join bf c on a.hadm_id = c.hadm_id and b.item < c.item group by a.item, b.item, c.item
  )
  , sets as (
    select items, cast(size as integer) as size, freq, freq / n as support
    from (select * from s1 union all select * from s2 union all select * from s3), nb
    where freq * 1000 >= 5 * n
  )
"""
)

# Frequent itemsets of up to three items, in plain SQL.
FREQUENT_ITEMSETS_SQL = _SETS + "  select * from sets\n"

_RULES = (
    _SETS
    + """
  , splits as (
    select freq as f_u, [items[1]] as antecedent, [items[2]] as consequent from sets where size = 2
    union all select freq, [items[2]], [items[1]] from sets where size = 2
    union all select freq, [items[1]], [items[2], items[3]] from sets where size = 3
    union all select freq, [items[2]], [items[1], items[3]] from sets where size = 3
    union all select freq, [items[3]], [items[1], items[2]] from sets where size = 3
    union all select freq, [items[1], items[2]], [items[3]] from sets where size = 3
    union all select freq, [items[1], items[3]], [items[2]] from sets where size = 3
    union all select freq, [items[2], items[3]], [items[1]] from sets where size = 3
  ), rules as (
    select s.antecedent, s.consequent, s.f_u / n as support, s.f_u / a.freq as confidence,
      s.f_u * n / (a.freq * c.freq) as lift,
      s.f_u / n - (a.freq / n) * (c.freq / n) as leverage,
      case when s.f_u = a.freq then 'Infinity'::double else (1 - c.freq / n) / (1 - s.f_u / a.freq) end as conviction
    from splits s join sets a on a.items = s.antecedent join sets c on c.items = s.consequent, nb
    where cast(s.f_u as hugeint) * n >= cast(a.freq as hugeint) * c.freq
  )
"""
)

# Association rules with lift of at least 1, in plain SQL.
ASSOCIATION_RULES_SQL = _RULES + "  select * from rules\n"

# Ten rules of highest lift, in plain SQL.
TOP_RULES_SQL = (
    _RULES
    + """
  , top as (select * from rules order by lift desc, confidence desc, antecedent asc, consequent asc limit 10)
  select cast(row_number() over (order by lift desc, confidence desc, antecedent asc, consequent asc) as integer) as rank,
    antecedent, consequent, support, confidence, lift from top
"""
)
