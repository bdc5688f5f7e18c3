"""Message triage: language, keyword sentiment, reply template, interaction log, translation routes.

Triage works on a whole table (or a stream) of messages at once: the
language is clamped to those with reply templates, the sentiment comes
from keyword lists, and the reply is a broadcast lookup in the caller's
template table (a handful of rows per language). Translation sends each
distinct (text, source, target) once to the caller's translator in Arrow
batches and joins the results back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import columns as C
from wardstat.session import dataset_dir, path_exists
from wardstat.sources.joins import bounded_broadcast
from wardstat.sources.tables import distinct_rows, read_table

TEMPLATE_LANGUAGES = ("ta", "hi", "te", "ml", "en")
# Translation pairs with a model available: English to and from each reply language.
LANGUAGE_PAIRS = (("en", "hi"), ("hi", "en"), ("en", "ta"), ("ta", "en"), ("en", "te"), ("te", "en"), ("en", "ml"), ("ml", "en"))
DEFAULT_REPLY = "Thank you for your message. A member of our team will get back to you."
MAX_TEMPLATES = 10_000

# English reply templates by sentiment; other languages come from the caller.
ENGLISH_TEMPLATES = {
    "negative": "We are sorry to hear this. A staff member will contact you shortly.",
    "neutral": "Thank you for your message. How else can we help you today?",
    "positive": "Thank you for the kind words. We are glad you had a good experience.",
}

LOG_SCHEMA = "id long, ts timestamp, lang string, sentiment string, reply string, user_input string"
LOG_COLUMNS = ["id", "ts", "lang", "sentiment", "reply", "user_input"]


def default_templates(spark: SparkSession) -> DataFrame:
    """The English templates as a (lang, sentiment, reply) table."""
    return spark.createDataFrame([("en", s, r) for s, r in ENGLISH_TEMPLATES.items()], "lang string, sentiment string, reply string")


def triage_columns(messages: DataFrame) -> DataFrame:
    """Add input_lang, sentiment and template_lang to conformed chat rows."""
    blank = C.is_blank("user_input")
    lang = C.clamp_language("lang")
    return messages.select(
        "*",
        F.when(blank, F.lit("unknown")).otherwise(lang).alias("input_lang"),
        F.when(blank, F.lit("neutral")).otherwise(C.keyword_sentiment("user_input")).alias("triage_sentiment"),
    ).withColumn(
        "template_lang",
        F.when(F.col("input_lang").isin(*TEMPLATE_LANGUAGES), F.col("input_lang")).otherwise(F.lit("en")),
    )


def attach_reply(triaged: DataFrame, templates: DataFrame) -> DataFrame:
    """Reply from (template_lang, sentiment), else the English one, else the default reply."""
    t = bounded_broadcast(templates.select("lang", "sentiment", "reply"), MAX_TEMPLATES)
    local = t.select(F.col("lang").alias("template_lang"), F.col("sentiment").alias("triage_sentiment"), F.col("reply").alias("_r1"))
    english = t.where(F.col("lang") == "en").select(F.col("sentiment").alias("triage_sentiment"), F.col("reply").alias("_r2"))
    out = triaged.join(local, ["template_lang", "triage_sentiment"], "left").join(english, "triage_sentiment", "left")
    return out.withColumn("triage_reply", F.coalesce("_r1", "_r2", F.lit(DEFAULT_REPLY))).drop("_r1", "_r2")


def triage(chats: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """One triaged row per distinct chat id, with the reply attached."""
    spark = chats.sparkSession
    rows = distinct_rows(chats, "chats").withColumn("ts", C.parse_timestamp("timestamp", C.CHAT_TIME_FORMATS))
    return attach_reply(triage_columns(rows), templates if templates is not None else default_templates(spark))


def log_rows(triaged: DataFrame) -> DataFrame:
    """Interaction-log rows with defaults: lang unknown, sentiment neutral, reply empty."""
    return triaged.select(
        "id",
        "ts",
        F.coalesce(F.col("input_lang"), F.lit("unknown")).alias("lang"),
        F.coalesce(F.col("triage_sentiment"), F.lit("neutral")).alias("sentiment"),
        F.coalesce(F.col("triage_reply"), F.lit("")).alias("reply"),
        "user_input",
    )


def append_log(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append log rows whose id is not yet in the log, so each message is logged once."""
    if path_exists(spark, f"{path}/_SUCCESS"):
        existing = spark.read.schema(LOG_SCHEMA).parquet(path).select("id")
        rows = rows.join(existing, "id", "left_anti")
    rows.select(*LOG_COLUMNS).write.mode("append").parquet(path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def message_triage(spark: SparkSession, chats: DataFrame, log_path: str, templates: DataFrame | None = None) -> DataFrame:
    triaged = triage(chats, templates)
    append_log(spark, log_rows(triaged), log_path)
    return triaged.select("id", "input_lang", F.col("triage_sentiment").alias("sentiment"), "template_lang")


def message_triage_query(spark: SparkSession, root: str) -> DataFrame:
    return message_triage(spark, read_table(spark, root, "chats"), f"{dataset_dir(spark, 'interaction_log', root)}/log")


# ------------------------------------------------------------------ translation


def route(src, tgt, pairs: Iterable[tuple[str, str]] = LANGUAGE_PAIRS, pivot: str = "en"):
    """same, direct, via_en (through the pivot) or unchanged, for a source and target language."""
    keys = sorted({f"{a}>{b}" for a, b in pairs})

    def has(a, b):
        return F.array_contains(F.array(*map(F.lit, keys)), F.concat_ws(">", a, b))

    return (
        F.when(src.isNull() | tgt.isNull(), F.lit("unchanged"))
        .when(src == tgt, F.lit("same"))
        .when(has(src, tgt), F.lit("direct"))
        .when(has(src, F.lit(pivot)) & has(F.lit(pivot), tgt), F.lit("via_en"))
        .otherwise(F.lit("unchanged"))
    )


def translation_routes(chats: DataFrame, pairs: Sequence[tuple[str, str]] = LANGUAGE_PAIRS) -> DataFrame:
    rows = distinct_rows(chats, "chats").select("id", F.lower(C.strip("lang")).alias("src"))
    return rows.select(
        "id", "src", route(F.col("src"), F.lit("en"), pairs).alias("to_en"), route(F.lit("en"), F.col("src"), pairs).alias("reply_route")
    )


def translation_routes_query(spark: SparkSession, root: str) -> DataFrame:
    return translation_routes(read_table(spark, root, "chats"))


Translator = Callable[[pd.Series, str, str], pd.Series]


def tag_translator(texts: pd.Series, src: str, tgt: str) -> pd.Series:
    """Stand-in translator: marks the text with its language pair.

    No translation model ships with the library; pass a real one (for
    example a sequence-to-sequence model loaded once per worker) to
    ``message_translation``.
    """
    return texts.map(lambda t: None if t is None else f"[{src}>{tgt}] {t}")


def translate_texts(rows: DataFrame, text: str, src: str, tgt: str, translator: Translator, pairs=LANGUAGE_PAIRS, pivot: str = "en") -> DataFrame:
    """Translate each distinct (text, src, tgt) once, via the pivot where needed, and join back.

    Work is grouped by language pair inside each Arrow batch; the
    translator sees one pair and a batch of texts at a time.
    """
    r = route(F.col(src), F.col(tgt), pairs, pivot)
    distinct = rows.select(F.col(text).alias("_t"), F.col(src).alias("_s"), F.col(tgt).alias("_g"), r.alias("_route")).distinct()

    def run(batches):
        for pdf in batches:
            out = pdf["_t"].copy()
            for (s, g, how), idx in pdf.groupby(["_s", "_g", "_route"], dropna=False).groups.items():
                part = pdf.loc[idx, "_t"]
                if how == "direct":
                    out.loc[idx] = translator(part, s, g).to_numpy()
                elif how == "via_en":
                    out.loc[idx] = translator(translator(part, s, pivot), pivot, g).to_numpy()
            yield pdf.assign(_out=out)

    done = distinct.mapInPandas(run, "_t string, _s string, _g string, _route string, _out string")
    keys = [rows[text].eqNullSafe(done["_t"]), rows[src].eqNullSafe(done["_s"]), rows[tgt].eqNullSafe(done["_g"])]
    return rows.join(done, keys, "left").drop("_t", "_s", "_g")


def message_translation(chats: DataFrame, translator: Translator = tag_translator, templates: DataFrame | None = None) -> DataFrame:
    """English text of each message, and its reply translated back to the user's language."""
    triaged = triage(chats, templates).withColumn("src", F.lower(C.strip("lang")))
    triaged = triaged.withColumn("_en", F.lit("en"))
    to_en = translate_texts(triaged, "user_input", "src", "_en", translator)
    to_en = to_en.withColumnRenamed("_out", "user_input_en").withColumnRenamed("_route", "to_en")
    back = translate_texts(to_en, "triage_reply", "_en", "src", translator)
    back = back.withColumnRenamed("_out", "reply_local").withColumnRenamed("_route", "reply_route")
    return back.select("id", "src", "to_en", "user_input_en", "reply_route", F.coalesce("reply_local", "triage_reply").alias("reply"))


def message_translation_query(spark: SparkSession, root: str) -> DataFrame:
    return message_translation(read_table(spark, root, "chats"))


# ------------------------------------------------------------------ SQL statements

# Keyword triage per chat, in plain SQL.
MESSAGE_TRIAGE_SQL = """
  with c as (select distinct * from chats),
  t as (
    select id,
      case when user_input is null or regexp_replace(user_input, '^\\s+|\\s+$', '', 'g') = '' then 'unknown'
        when lower(regexp_replace(lang, '^\\s+|\\s+$', '', 'g')) in ('ta', 'hi', 'te', 'ml')
          then lower(regexp_replace(lang, '^\\s+|\\s+$', '', 'g'))
        else 'en' end as input_lang,
      case when user_input is null or regexp_replace(user_input, '^\\s+|\\s+$', '', 'g') = '' then 'neutral'
        when {neg} then 'negative' when {pos} then 'positive' else 'neutral' end as sentiment
    from c
  )
  select id, input_lang, sentiment,
    case when input_lang in ('ta', 'hi', 'te', 'ml', 'en') then input_lang else 'en' end as template_lang
  from t
""".format(
    neg=" or ".join(f"contains(lower(user_input), '{w}')" for w in C.NEGATIVE_WORDS),
    pos=" or ".join(f"contains(lower(user_input), '{w}')" for w in C.POSITIVE_WORDS),
)

# Translation routes per chat, in plain SQL.
TRANSLATION_ROUTES_SQL = """
  with c as (select distinct id, lower(regexp_replace(lang, '^\\s+|\\s+$', '', 'g')) as src from chats)
  select id, src,
    case when src = 'en' then 'same' when src in ('hi', 'ta', 'te', 'ml') then 'direct' else 'unchanged' end as to_en,
    case when src = 'en' then 'same' when src in ('hi', 'ta', 'te', 'ml') then 'direct' else 'unchanged' end as reply_route
  from c
"""
