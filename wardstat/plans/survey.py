"""Patient survey: rule labels, feedback pairs, facility medians, splits and TF-IDF.

Survey rows equal in (facility_id, measure_id, year) are delivery copies
and count once. Two labels exist per row: the answer-wording rule
(``survey_labels``) and the star rating (``survey_feedback``); their
agreement is reported as a confusion matrix and a class report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators.aggregates import exact_median
from wardstat.operators.metrics import confusion_matrix, report_from_confusion
from wardstat.operators.sampling import stratified_split
from wardstat.operators.tfidf import fit_vocabulary, term_counts, tfidf_weights
from wardstat.session import dataset_dir
from wardstat.sources.sinks import write_and_read
from wardstat.sources.tables import distinct_rows, read_table

KEY = ["facility_id", "year", "measure_id"]
CLASSES = ["negative", "neutral", "positive"]
VOCABULARY_SIZE = 5000


def survey_labels(survey: DataFrame) -> DataFrame:
    """Every distinct row with its ``text_input`` and the wording-rule label 0/1/2."""
    rows = distinct_rows(survey, "survey")
    return rows.select(
        "*",
        F.concat_ws(" -- ", C.strip("question"), C.strip("answer")).alias("text_input"),
        C.answer_sentiment("answer", "star_rating").alias("sentiment"),
    )


def survey_labels_job(spark: SparkSession, root: str) -> DataFrame:
    df = survey_labels(read_table(spark, root, "survey"))
    return write_and_read(spark, df, f"{dataset_dir(spark, 'survey_labels', root)}/table")


def survey_labels_query(spark: SparkSession, root: str) -> DataFrame:
    return survey_labels_job(spark, root)


def survey_feedback(survey: DataFrame) -> DataFrame:
    """(text, sentiment) per distinct row: question and answer text, star-rating label."""
    rows = distinct_rows(survey, "survey")
    return rows.select(
        *KEY,
        C.collapse_spaces(F.concat_ws(" ", "question", "answer")).alias("text"),
        C.star_sentiment("star_rating").alias("sentiment"),
    )


def survey_feedback_query(spark: SparkSession, root: str) -> DataFrame:
    return survey_feedback(read_table(spark, root, "survey"))


def labelled_feedback(survey: DataFrame) -> DataFrame:
    return survey_feedback(survey).where(F.col("sentiment").isNotNull())


def facility_median_rating(survey: DataFrame) -> DataFrame:
    """Exact median numeric star rating per facility; null when it has none."""
    rows = distinct_rows(survey, "survey").select("facility_id", C.to_numeric("star_rating").alias("star"))
    med = exact_median(rows, ["facility_id"], "star", "median_star")
    return rows.select("facility_id").distinct().join(med, "facility_id", "left")


def facility_median_rating_query(spark: SparkSession, root: str) -> DataFrame:
    return facility_median_rating(read_table(spark, root, "survey"))


def class_weights(labelled: DataFrame, label: str = "sentiment") -> DataFrame:
    """Balanced weights n / (k x count) per class."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    # One row per class: the totals window runs over that tiny table only.
    everything = Window.partitionBy()
    n, k = F.sum("count").over(everything), F.count(F.lit(1)).over(everything)
    return counts.select(label, "count", (n / (k * F.col("count"))).alias("weight"))


def class_weights_query(spark: SparkSession, root: str) -> DataFrame:
    return class_weights(labelled_feedback(read_table(spark, root, "survey")))


def stratified_holdout(labelled: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    split = stratified_split(labelled, KEY, "sentiment", test_size, seed)
    return split.select(*KEY, "sentiment", "is_test")


def stratified_holdout_query(spark: SparkSession, root: str) -> DataFrame:
    return stratified_holdout(labelled_feedback(read_table(spark, root, "survey")))


def label_pairs(survey: DataFrame) -> DataFrame:
    """(star_label, rule_label) per distinct row with a star label."""
    rows = distinct_rows(survey, "survey")
    return rows.select(
        C.star_sentiment("star_rating").alias("star_label"),
        C.sentiment_name(C.answer_sentiment("answer", "star_rating")).alias("rule_label"),
    ).where(F.col("star_label").isNotNull())


def survey_label_agreement(survey: DataFrame) -> DataFrame:
    return confusion_matrix(label_pairs(survey), "star_label", "rule_label", CLASSES, "star_label", "rule_label")


def survey_label_agreement_query(spark: SparkSession, root: str) -> DataFrame:
    return survey_label_agreement(read_table(spark, root, "survey"))


def survey_label_report(survey: DataFrame) -> DataFrame:
    return report_from_confusion(survey_label_agreement(survey), CLASSES, "star_label", "rule_label")


def survey_label_report_query(spark: SparkSession, root: str) -> DataFrame:
    return survey_label_report(read_table(spark, root, "survey"))


def feedback_tfidf(survey: DataFrame, max_features: int = VOCABULARY_SIZE) -> DataFrame:
    """TF-IDF of words and word pairs of every non-empty feedback text."""
    docs = survey_feedback(survey).where(F.col("text") != "")
    n_docs = docs.count()
    counts = term_counts(docs, KEY, "text")
    vocab = fit_vocabulary(counts, max_features)
    return tfidf_weights(counts, vocab, KEY, n_docs).select(*KEY, "term", "weight")


def feedback_tfidf_query(spark: SparkSession, root: str) -> DataFrame:
    return feedback_tfidf(read_table(spark, root, "survey"))


# ------------------------------------------------------------------ SQL statements

_DISTINCT = """
  with s as (select distinct on (facility_id, measure_id, year) * from survey)
"""

_RULE = """
    case
      when {a} like '%always%' or {a} like '%yes%' or {a} like '%excellent%' or {a} like '%very good%'
        or {a} like '%4%' or {a} like '%5%' then 2
      when {a} like '%never%' or {a} like '%no%' or {a} like '%poor%' or {a} like '%fair%'
        or {a} like '%sometimes%' or {a} like '%1%' or {a} like '%2%' then 0
      when {a} like '%usually%' or {a} like '%3%' or {a} like '%neutral%' then 1
      when star_rating is null or lower(trim(star_rating)) = 'nan' then 0
      when try_cast(trim(star_rating) as double) is null then 1
      when try_cast(trim(star_rating) as double) >= 4 then 2
      when try_cast(trim(star_rating) as double) >= 3 then 1
      else 0 end
""".format(a="coalesce(lower(regexp_replace(answer, '^\\s+|\\s+$', '', 'g')), '')")

_STAR = """
    case when try_cast(trim(star_rating) as double) is null or isnan(try_cast(trim(star_rating) as double)) then null
      when try_cast(trim(star_rating) as double) >= 4 then 'positive'
      when try_cast(trim(star_rating) as double) = 3 then 'neutral'
      else 'negative' end
"""

# Rule-labelled survey rows, in plain SQL.
SURVEY_LABELS_SQL = (
    _DISTINCT
    + f"""
  select facility_id, facility_name, city, state, year, measure_id, question, answer, answer_percent, star_rating,
    concat_ws(' -- ', regexp_replace(question, '^\\s+|\\s+$', '', 'g'), regexp_replace(answer, '^\\s+|\\s+$', '', 'g')) as text_input,
    cast({_RULE} as integer) as sentiment
  from s
"""
)

_FEEDBACK = (
    _DISTINCT
    + f"""
  , fb as (
    select facility_id, year, measure_id,
      regexp_replace(regexp_replace(concat_ws(' ', question, answer), '\\s+', ' ', 'g'), '^ | $', '', 'g') as text,
      {_STAR} as sentiment
    from s
  )
"""
)

# Feedback pairs labelled by star rating, in plain SQL.
SURVEY_FEEDBACK_SQL = _FEEDBACK + "  select * from fb\n"

# Exact median star rating per facility, in plain SQL.
FACILITY_MEDIAN_RATING_SQL = (
    _DISTINCT
    + """
  select facility_id,
    median(case when isnan(try_cast(trim(star_rating) as double)) then null else try_cast(trim(star_rating) as double) end)
      as median_star
  from s group by facility_id
"""
)

# Balanced class weights of labelled feedback, in plain SQL.
CLASS_WEIGHTS_SQL = (
    _FEEDBACK
    + """
  , c as (select sentiment, count(*) as count from fb where sentiment is not null group by 1)
  select sentiment, count, (select sum(count) from c) / ((select count(*) from c) * count) as weight from c
"""
)

_PAIRS = (
    _DISTINCT
    + f"""
  , p as (
    select {_STAR} as star_label,
      case cast({_RULE} as integer) when 0 then 'negative' when 1 then 'neutral' when 2 then 'positive' end as rule_label
    from s
  ), grid as (
    select a.v as star_label, b.v as rule_label
    from (select unnest(['negative', 'neutral', 'positive']) as v) a, (select unnest(['negative', 'neutral', 'positive']) as v) b
  ), cm as (
    select g.star_label, g.rule_label, count(p.star_label) as n
    from grid g left join p on p.star_label = g.star_label and p.rule_label = g.rule_label
    group by 1, 2
  )
"""
)

# Wording rule against star labels as a confusion matrix, in plain SQL.
SURVEY_LABEL_AGREEMENT_SQL = _PAIRS + "  select * from cm\n"

# Precision, recall and F1 of the wording rule, in plain SQL.
SURVEY_LABEL_REPORT_SQL = (
    _PAIRS
    + """
  , per as (
    select c.v as class,
      sum(n) filter (where star_label = c.v and rule_label = c.v) as tp,
      sum(n) filter (where star_label = c.v) as support,
      sum(n) filter (where rule_label = c.v) as pred
    from cm, (select unnest(['negative', 'neutral', 'positive']) as v) c group by c.v
  ), m as (
    select class, case when pred > 0 then tp / pred else 0 end as precision,
      case when support > 0 then tp / support else 0 end as recall, support from per
  ), f as (
    select class, precision, recall,
      case when precision + recall > 0 then 2 * precision * recall / (precision + recall) else 0 end as f1, support from m
  )
  select class, precision, recall, f1, cast(support as bigint) as support from f
  union all select 'macro avg', avg(precision), avg(recall), avg(f1), cast(sum(support) as bigint) from f
  union all select 'weighted avg',
    case when sum(support) > 0 then sum(precision * support) / sum(support) else 0 end,
    case when sum(support) > 0 then sum(recall * support) / sum(support) else 0 end,
    case when sum(support) > 0 then sum(f1 * support) / sum(support) else 0 end,
    cast(sum(support) as bigint) from f
"""
)

# TF-IDF of feedback words and word pairs with a 5,000-term vocabulary, in plain SQL.
FEEDBACK_TFIDF_SQL = (
    _FEEDBACK
    + """
  , docs as (select facility_id, year, measure_id, regexp_extract_all(lower(text), '\\b\\w\\w+\\b') as tok from fb where text <> '')
  , nd as (select count(*) as n from docs)
  , terms as (
    select facility_id, year, measure_id, unnest(tok) as term from docs
    union all
    select facility_id, year, measure_id, unnest(list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1]))
    from docs where len(tok) > 1
  )
  , tc as (select facility_id, year, measure_id, term, count(*) as tf from terms group by 1, 2, 3, 4)
  , tot as (select term, sum(tf) as total, count(*) as df from tc group by 1)
  , vocab as (select term, df from tot order by total desc, term asc limit 5000)
  , w as (
    select tc.facility_id, tc.year, tc.measure_id, tc.term, tc.tf * (ln((1 + n) / (1 + v.df)) + 1) as weight
    from tc join vocab v using (term), nd
  )
  , norm as (select facility_id, year, measure_id, sqrt(sum(weight * weight)) as z from w group by 1, 2, 3)
  select w.facility_id, w.year, w.measure_id, w.term, w.weight / z as weight
  from w join norm using (facility_id, year, measure_id) where w.weight > 0
"""
)

# Exact per-class holdout of labelled feedback by seeded key hash, in plain SQL.
STRATIFIED_HOLDOUT_SQL = (
    _FEEDBACK
    + """
  , lab as (
    select *, ('0x' || substr(md5('42:' || facility_id || ':' || cast(year as varchar) || ':' || measure_id), 1, 15))::bigint as h
    from fb where sentiment is not null
  ), r as (
    select *, row_number() over (partition by sentiment order by h, facility_id, year, measure_id) as k,
      count(*) over (partition by sentiment) as c
    from lab
  )
  select facility_id, year, measure_id, sentiment, k <= round(0.2 * c) as is_test from r
"""
)
