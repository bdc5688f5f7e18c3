"""Portal chat log: ingest, activity, sentiment mix, exploration and word counts.

All jobs start from ``conform_chats``: delivery copies (equal ``id``) are
dropped once, the three timestamp renderings are parsed, and labels are
normalised. Top-N reports use ``orderBy(...).limit(n)``, which Spark runs as
a per-partition top-N followed by a merge of at most N rows per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.operators.aggregates import ranked_counts
from wardstat.session import dataset_dir
from wardstat.sources.conform import repair_log
from wardstat.sources.sinks import write_and_read, write_csv
from wardstat.sources.tables import distinct_rows, read_table, table_path

AS_OF = dt.date(2026, 6, 30)


def conform_chats(chats: DataFrame) -> DataFrame:
    """Distinct chat rows with ``ts`` parsed and normalised label columns added."""
    return distinct_rows(chats, "chats").select(
        "*",
        C.parse_timestamp("timestamp", C.CHAT_TIME_FORMATS).alias("ts"),
        C.normalize_label("lang", "unknown").alias("lang_norm"),
        C.normalize_label("sentiment", "unknown").alias("sentiment_norm"),
    )


def read_chats(spark: SparkSession, root: str) -> DataFrame:
    return conform_chats(read_table(spark, root, "chats"))


# ------------------------------------------------------------------ ingest


def ingest_frame(chats: DataFrame) -> DataFrame:
    """The conformed log: defaults filled, one row per id, dated by ``ts``."""
    conf = conform_chats(chats)
    return conf.select(
        "id",
        "user_id",
        "ts",
        F.to_date("ts").alias("log_date"),
        C.normalize_label("lang", "unknown").alias("lang"),
        C.normalize_label("sentiment", "neutral").alias("sentiment"),
        F.coalesce("reply", F.lit("")).alias("reply"),
        "user_input",
    )


def chat_log_ingest(spark: SparkSession, chats: DataFrame, path: str) -> DataFrame:
    """Write the conformed log partitioned by ``log_date``; undated rows go to quarantine.

    Both writes overwrite, so a rerun after a stop replaces its own output
    and never adds rows twice.
    """
    log = ingest_frame(chats)
    # Contiguous date ranges per task keep one file per date and task; the id in
    # the range key splits a very busy date over several tasks.
    n = spark.sparkContext.defaultParallelism
    dated = log.where(F.col("ts").isNotNull()).repartitionByRange(n, "log_date", "id")
    dated = write_and_read(spark, dated, f"{path}/log", ["log_date"])
    undated = write_and_read(spark, log.where(F.col("ts").isNull()), f"{path}/quarantine")
    return dated.select(*log.columns).unionByName(undated.select(*log.columns))


def chat_log_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return chat_log_ingest(spark, read_table(spark, root, "chats"), dataset_dir(spark, "chat_log", root))


def chat_log_repair(log: DataFrame) -> DataFrame:
    """An old chat log with the right column names and conformed values, so that it can join the portal's log.

    Messages that were logged twice are equal in every stored column and count once; rows that only
    become equal here all stay. A time in no known format is null.
    """
    rows = repair_log(log.dropDuplicates())
    return rows.select(
        C.parse_timestamp("timestamp", C.CHAT_TIME_FORMATS).alias("ts"),
        C.normalize_label("lang", "unknown").alias("lang"),
        C.normalize_label("sentiment", "neutral").alias("sentiment"),
        F.coalesce("reply", F.lit("")).alias("reply"),
        "user_input",
    )


def chat_log_repair_query(spark: SparkSession, root: str) -> DataFrame:
    """Repair the log kept before the portal; the result is written to a new place. Its header is read as it is."""
    log = spark.read.parquet(table_path(root, "legacy_chats"))
    return write_and_read(spark, chat_log_repair(log), f"{dataset_dir(spark, 'legacy_log', root)}/log")


# ------------------------------------------------------------------ activity


def daily_activity(chats: DataFrame, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    """Chats per date from ``as_of - days`` to ``as_of``, zero-count days included.

    Counts are aggregated per date first; the calendar has ``days + 1`` rows
    and is joined to that small aggregate.
    """
    start = as_of - dt.timedelta(days=days)
    # Copies are equal, so other days go before the copies are folded.
    dated = chats.select("id", F.to_date(C.parse_timestamp("timestamp", C.CHAT_TIME_FORMATS)).alias("date"))
    counts = (
        distinct_rows(dated.where(F.col("date").between(F.lit(start), F.lit(as_of))), "chats")
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spark = chats.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(as_of), F.expr("interval 1 day"))).alias("date")
    )
    return calendar.join(counts, "date", "left").select(
        "date", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def chat_daily_activity_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_activity(read_table(spark, root, "chats"))


def newest(chats: DataFrame, n: int) -> DataFrame:
    """The ``n`` conformed chats with the latest ``ts`` (ties by id), ranked from 1."""
    top = conform_chats(chats).where(F.col("ts").isNotNull()).orderBy(F.desc("ts"), F.asc("id")).limit(n)
    w = Window.orderBy(F.desc("ts"), F.asc("id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def recent_sentiment_mix(chats: DataFrame, n: int = 200) -> DataFrame:
    return newest(chats, n).groupBy(F.col("sentiment_norm").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("n")
    )


def recent_sentiment_mix_query(spark: SparkSession, root: str) -> DataFrame:
    return recent_sentiment_mix(read_table(spark, root, "chats"))


def recent_chats(chats: DataFrame, users: DataFrame, n: int = 500) -> DataFrame:
    """Newest ``n`` chats with the author's username; chats of unknown users kept.

    ``users`` is the merged user table. A user id registered under two names
    resolves to the earliest registration, so a chat never appears twice.
    """
    names = users.groupBy("id").agg(
        F.min(F.struct("created_at", "username")).alias("_first")
    ).select(F.col("id").alias("user_id"), F.col("_first.username").alias("username"))
    top = newest(chats, n)
    # ``top`` has at most n rows, a bound fixed by the caller: its ids are broadcast
    # to cut the user table down to those accounts before the outer join.
    wanted = F.broadcast(top.select("user_id").where(F.col("user_id").isNotNull()).distinct())
    joined = top.join(names.join(wanted, "user_id", "left_semi"), "user_id", "left")
    return joined.select(
        "rank", "id", "user_id", "username", "ts", "lang", "sentiment", "reply", "user_input"
    )


def recent_chats_query(spark: SparkSession, root: str) -> DataFrame:
    from wardstat.plans.portal import merge_new_users

    users = merge_new_users(read_table(spark, root, "portal_events"))
    return recent_chats(read_table(spark, root, "chats"), users)


def chat_language_counts(chats: DataFrame) -> DataFrame:
    return ranked_counts(conform_chats(chats).select(F.col("lang_norm").alias("lang")), "lang")


def chat_language_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return chat_language_counts(read_table(spark, root, "chats"))


def chat_sentiment_counts(chats: DataFrame) -> DataFrame:
    return ranked_counts(conform_chats(chats).select(F.col("sentiment_norm").alias("sentiment")), "sentiment")


def chat_sentiment_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return chat_sentiment_counts(read_table(spark, root, "chats"))


# ------------------------------------------------------------------ feedback


EXPLORER_SENTIMENTS = ("negative", "neutral")
EXPLORER_PATTERN = "wait|rude|காத்திருப்பு"


def explore_feedback(
    chats: DataFrame, sentiments: Sequence[str] = EXPLORER_SENTIMENTS, pattern: str = EXPLORER_PATTERN
) -> DataFrame:
    """Rows whose sentiment is listed and whose text matches ``pattern`` (any case).

    An empty ``sentiments`` list keeps every sentiment; a blank pattern keeps
    every row. Matching is a Unicode-aware, case-insensitive regex search.
    """
    rows = conform_chats(chats)
    if sentiments:
        rows = rows.where(F.col("sentiment_norm").isin(*sentiments))
    if pattern.strip():
        rows = rows.where(F.coalesce(F.col("user_input").rlike("(?iu)" + pattern), F.lit(False)))
    return rows.select("id", F.col("sentiment_norm").alias("sentiment"), "user_input")


def feedback_explorer(spark: SparkSession, chats: DataFrame, path: str) -> DataFrame:
    """Filter, export the matches as CSV, and write their counts per sentiment."""
    matches = write_and_read(spark, explore_feedback(chats), f"{path}/matches")
    write_csv(matches, f"{path}/csv")
    counts = matches.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    counts.write.mode("overwrite").parquet(f"{path}/distribution")
    return matches


def feedback_explorer_query(spark: SparkSession, root: str) -> DataFrame:
    return feedback_explorer(spark, read_table(spark, root, "chats"), dataset_dir(spark, "feedback_explorer", root))


def top_words(chats: DataFrame, n: int = 20, min_length: int = 3) -> DataFrame:
    """The ``n`` most frequent words per sentiment, ties by word.

    Words are lower-cased runs of Unicode letters and combining marks. The
    ``row_number() <= n`` filter lets Spark keep only n rows per sentiment on
    each task before the final shuffle.
    """
    rows = conform_chats(chats)
    words = rows.select(
        F.col("sentiment_norm").alias("sentiment"),
        F.explode(F.regexp_extract_all(F.lower("user_input"), F.lit(r"[\p{L}\p{M}]+"), 0)).alias("word"),
    ).where(F.length("word") >= min_length)
    counts = words.groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("sentiment").orderBy(F.desc("n"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("sentiment", F.col("rank").cast("int"), "word", "n")


def feedback_top_words_query(spark: SparkSession, root: str) -> DataFrame:
    return top_words(read_table(spark, root, "chats"))


def emotion_scores(chats: DataFrame) -> DataFrame:
    rows = conform_chats(chats)
    return rows.select("id", F.col("sentiment_norm").alias("sentiment"), C.emotion_score("sentiment_norm").alias("score"))


def emotion_scores_query(spark: SparkSession, root: str) -> DataFrame:
    return emotion_scores(read_table(spark, root, "chats"))


def keyword_sentiment(chats: DataFrame) -> DataFrame:
    rows = distinct_rows(chats, "chats")
    return rows.select("id", C.keyword_sentiment("user_input").alias("keyword_sentiment"))


def keyword_sentiment_query(spark: SparkSession, root: str) -> DataFrame:
    return keyword_sentiment(read_table(spark, root, "chats"))


# ------------------------------------------------------------------ SQL statements

CHATS_SQL = """
  with c as (select distinct * from chats),
  chats_conf as (
    select *,
      coalesce(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%f'),
               try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
               try_strptime("timestamp", '%d-%m-%Y %H:%M')) as ts,
      coalesce(nullif(lower(regexp_replace(lang, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') as lang_norm,
      coalesce(nullif(lower(regexp_replace(sentiment, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') as sentiment_norm
    from c
  )
"""

# Conformed chat log in plain SQL.
CHAT_LOG_INGEST_SQL = (
    CHATS_SQL
    + """
  select id, user_id, ts, cast(ts as date) as log_date, lang_norm as lang,
    coalesce(nullif(lower(regexp_replace(sentiment, '^\\s+|\\s+$', '', 'g')), ''), 'neutral') as sentiment,
    coalesce(reply, '') as reply, user_input
  from chats_conf
"""
)

# The old chat log, repaired, in plain SQL.
CHAT_LOG_REPAIR_SQL = """
  with l as (select distinct * from legacy_chats)
  select coalesce(try_strptime(field_1, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(field_1, '%Y-%m-%d %H:%M:%S'), try_strptime(field_1, '%d-%m-%Y %H:%M')) as ts,
    coalesce(nullif(lower(regexp_replace(field_2, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') as lang,
    coalesce(nullif(lower(regexp_replace(field_3, '^\\s+|\\s+$', '', 'g')), ''), 'neutral') as sentiment,
    coalesce(field_4, '') as reply, field_5 as user_input
  from l
"""

# Daily chat counts over the 31 days ending on 2026-06-30, in plain SQL.
CHAT_DAILY_ACTIVITY_SQL = (
    CHATS_SQL
    + """
  , cal as (select cast(unnest(generate_series(date '2026-05-31', date '2026-06-30', interval 1 day)) as date) as date)
  select cal.date, count(c.id) as count
  from cal left join chats_conf c on cast(c.ts as date) = cal.date
  group by cal.date
"""
)

# Sentiment mix of the newest 200 chats, in plain SQL.
RECENT_SENTIMENT_MIX_SQL = (
    CHATS_SQL
    + """
  , top as (select * from chats_conf where ts is not null order by ts desc, id asc limit 200)
  select sentiment_norm as sentiment, count(*) as n from top group by 1
"""
)

# Chats per normalised language, ranked, in plain SQL.
CHAT_LANGUAGE_COUNTS_SQL = (
    CHATS_SQL
    + """
  , g as (select lang_norm as lang, count(*) as n from chats_conf group by 1)
  select cast(row_number() over (order by n desc, lang asc) as integer) as rank, lang, n from g
"""
)

# Chats per normalised sentiment, ranked, in plain SQL.
CHAT_SENTIMENT_COUNTS_SQL = (
    CHATS_SQL
    + """
  , g as (select sentiment_norm as sentiment, count(*) as n from chats_conf group by 1)
  select cast(row_number() over (order by n desc, sentiment asc) as integer) as rank, sentiment, n from g
"""
)

# Chats matching the explorer filter, in plain SQL.
FEEDBACK_EXPLORER_SQL = (
    CHATS_SQL
    + """
  select id, sentiment_norm as sentiment, user_input from chats_conf
  where sentiment_norm in ('negative', 'neutral')
    and coalesce(regexp_matches(user_input, 'wait|rude|காத்திருப்பு', 'i'), false)
"""
)

# Twenty most frequent words per sentiment, in plain SQL.
FEEDBACK_TOP_WORDS_SQL = (
    CHATS_SQL
    + """
  , w as (select sentiment_norm as sentiment, unnest(regexp_extract_all(lower(user_input), '[\\p{L}\\p{M}]+')) as word
          from chats_conf)
  , g as (select sentiment, word, count(*) as n from w where length(word) >= 3 group by 1, 2)
  , r as (select *, row_number() over (partition by sentiment order by n desc, word asc) as rank from g)
  select sentiment, cast(rank as integer) as rank, word, n from r where rank <= 20
"""
)

# Gauge score per chat, in plain SQL.
EMOTION_SCORES_SQL = (
    CHATS_SQL
    + """
  select id, sentiment_norm as sentiment,
    cast(case sentiment_norm when 'negative' then 20 when 'positive' then 90 else 50 end as integer) as score
  from chats_conf
"""
)

_KEYWORDS = """
    case when user_input is null then 'neutral'
      when {neg} then 'negative'
      when {pos} then 'positive'
      else 'neutral' end
""".format(
    neg=" or ".join(f"contains(lower(user_input), '{w}')" for w in C.NEGATIVE_WORDS),
    pos=" or ".join(f"contains(lower(user_input), '{w}')" for w in C.POSITIVE_WORDS),
)

# Keyword sentiment per chat, in plain SQL.
KEYWORD_SENTIMENT_SQL = (
    CHATS_SQL
    + f"""
  select id, {_KEYWORDS} as keyword_sentiment from chats_conf
"""
)

# Newest 500 chats with usernames, in plain SQL.
RECENT_CHATS_SQL = (
    CHATS_SQL
    + """
  , reg as (
    select *, row_number() over (partition by username order by ts, event_id) as k
    from portal_events where action = 'register'
  ), users as (select user_id as id, username, ts as created_at from reg where k = 1)
  , names as (
    select id, username from (select *, row_number() over (partition by id order by created_at, username) as j from users) where j = 1
  )
  , top as (select * from chats_conf where ts is not null order by ts desc, id asc limit 500)
  select cast(row_number() over (order by t.ts desc, t.id asc) as integer) as rank, t.id, t.user_id, n.username,
    t.ts, t.lang, t.sentiment, t.reply, t.user_input
  from top t left join names n on t.user_id = n.id
"""
)
