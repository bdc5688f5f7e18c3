"""Chat-log streams: running sentiment totals, daily counts and message triage.

Each stream reuses the batch transforms. Delivery copies (equal ``id``) are
dropped with streaming de-duplication, whose state keeps every id seen;
the session should use the RocksDB state store so that state lives on
disk. No watermark is set by default: a late row still counts on its own
date. ``daily_counts_stream`` takes an optional lateness bound instead.

Sinks are restartable. Aggregates run in complete mode and each batch
overwrites its result table (idempotent per batch); triage results go to
a checkpointed file sink, which writes each row exactly once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.plans.triage import attach_reply, default_templates, triage_columns
from wardstat.session import list_children
from wardstat.streaming.runs import job_paths, run_available, table_stream

def chat_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None, name: str = "chats") -> DataFrame:
    """The chat table under ``folder`` as a stream; ``name`` is its file or folder without the ending."""
    return table_stream(spark, folder, "chats", files_per_trigger, name)


def _unique(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["id"])


def _write_each_batch(path: str):
    """Write the totals of each batch to a folder of its own, so that tables read before stay readable."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{batch_id}")

    return write


def _latest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The totals that the last batch wrote; an empty table before the first one."""
    batches = [int(name) for name in list_children(spark, path) if name.isdigit()]
    return spark.read.schema(schema).parquet(f"{path}/{max(batches)}") if batches else spark.createDataFrame([], schema)


def sentiment_totals_stream(stream: DataFrame) -> DataFrame:
    rows = _unique(stream).select(C.normalize_label("sentiment", "unknown").alias("sentiment"))
    return rows.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))


def stream_sentiment_totals(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running totals per normalised sentiment; the table at ``out`` holds the latest totals."""
    builder = sentiment_totals_stream(stream).writeStream.outputMode("complete").foreachBatch(_write_each_batch(out))
    run_available(builder, checkpoint)
    return _latest_batch(spark, out, "sentiment string, n long")


def daily_counts_stream(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Distinct chats per calendar day of ``ts``.

    Without ``lateness`` every late row still counts on its own day and the
    per-day state is kept. With it (for example ``"2 days"``) a watermark
    bounds the state: copies are only recognised within that delay and rows
    later than it are dropped, so totals may then differ from the batch form.
    """
    ts = C.parse_timestamp("timestamp", C.CHAT_TIME_FORMATS)
    if lateness is None:
        rows = _unique(stream).select(F.to_date(ts).alias("date")).where(F.col("date").isNotNull())
        return rows.groupBy("date").agg(F.count(F.lit(1)).alias("count"))
    timed = stream.select("id", ts.alias("ts")).where(F.col("ts").isNotNull()).withWatermark("ts", lateness)
    days = timed.dropDuplicatesWithinWatermark(["id"]).groupBy(F.window("ts", "1 day")).agg(F.count(F.lit(1)).alias("count"))
    return days.select(F.to_date(F.col("window.start")).alias("date"), "count")


def stream_daily_chat_counts(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Chats per calendar day of ``ts``, late rows included; latest counts at ``out``."""
    builder = daily_counts_stream(stream).writeStream.outputMode("complete").foreachBatch(_write_each_batch(out))
    run_available(builder, checkpoint)
    return _latest_batch(spark, out, "date date, count long")


def triage_stream(stream: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Triage and reply for each distinct non-blank message: the interaction-log row.

    The reply templates are a small static table joined to the stream.
    """
    rows = _unique(stream.where(~C.is_blank("user_input")))
    rows = rows.withColumn("ts", C.parse_timestamp("timestamp", C.CHAT_TIME_FORMATS))
    spark = stream.sparkSession
    tri = attach_reply(triage_columns(rows), templates if templates is not None else default_templates(spark))
    return tri.select(
        "id", "input_lang", F.col("triage_sentiment").alias("sentiment"), "template_lang",
        F.col("triage_reply").alias("reply"), "ts", "user_input",
    )


TRIAGE_LOG_SCHEMA = (
    "id long, input_lang string, sentiment string, template_lang string, reply string, ts timestamp, user_input string"
)


def stream_message_triage(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, templates: DataFrame | None = None
) -> DataFrame:
    """Triage, answer and log every non-blank message once into the file sink at ``out``."""
    builder = triage_stream(stream, templates).writeStream.outputMode("append").format("parquet").option("path", out)
    run_available(builder, checkpoint)
    logged = spark.read.schema(TRIAGE_LOG_SCHEMA).parquet(out) if list_children(spark, out) else spark.createDataFrame([], TRIAGE_LOG_SCHEMA)
    return logged.select("id", "input_lang", "sentiment")


def stream_sentiment_totals_query(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = job_paths(spark, "stream_sentiment_totals", root)
    return stream_sentiment_totals(spark, chat_stream(spark, root), out, ckpt)


def stream_daily_chat_counts_query(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = job_paths(spark, "stream_daily_chat_counts", root)
    return stream_daily_chat_counts(spark, chat_stream(spark, root), out, ckpt)


def stream_message_triage_query(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = job_paths(spark, "stream_message_triage", root)
    return stream_message_triage(spark, chat_stream(spark, root), out, ckpt)


# Sentiment totals, in plain SQL.
STREAM_SENTIMENT_TOTALS_SQL = """
  with c as (select distinct * from chats)
  select coalesce(nullif(lower(regexp_replace(sentiment, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') as sentiment, count(*) as n
  from c group by 1
"""

# Daily chat counts over the whole log, in plain SQL.
STREAM_DAILY_CHAT_COUNTS_SQL = """
  with c as (select distinct * from chats),
  d as (
    select cast(coalesce(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%f'), try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
                         try_strptime("timestamp", '%d-%m-%Y %H:%M')) as date) as date from c
  )
  select date, count(*) as count from d where date is not null group by 1
"""

# Triage of non-blank messages, in plain SQL.
STREAM_MESSAGE_TRIAGE_SQL = """
  with c as (select distinct * from chats where user_input is not null and regexp_replace(user_input, '^\\s+|\\s+$', '', 'g') <> '')
  select id,
    case when lower(regexp_replace(lang, '^\\s+|\\s+$', '', 'g')) in ('ta', 'hi', 'te', 'ml')
      then lower(regexp_replace(lang, '^\\s+|\\s+$', '', 'g')) else 'en' end as input_lang,
    case when {neg} then 'negative' when {pos} then 'positive' else 'neutral' end as sentiment
  from c
""".format(
    neg=" or ".join(f"contains(lower(user_input), '{w}')" for w in C.NEGATIVE_WORDS),
    pos=" or ".join(f"contains(lower(user_input), '{w}')" for w in C.POSITIVE_WORDS),
)
