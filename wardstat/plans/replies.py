"""Replies to survey responses, with an offer of help where a low-rated facility has an unhappy patient."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.plans.survey import FACILITY_MEDIAN_RATING_SQL, KEY, SURVEY_LABELS_SQL, facility_median_rating, survey_labels
from wardstat.sources.tables import read_table

#: Facilities with a median rating below this are low-rated.
LOW_RATING = 3
#: English wordings. ``{facility}`` and ``{rating}`` stand for the facility's name and median rating.
REPLIES = {
    "patient_relations": "We are sorry about your experience. {facility} has a median rating of {rating} stars, which is not good enough. "
    "Our patient relations office will gladly contact you, or you can send us the complaint form.",
    "ask_more": "We are sorry to hear this. Would you tell us more about what went wrong?",
    "offer_help": "Thank you for your answer. Is there anything we can help you with?",
    "thanks": "Thank you for the kind words. We are glad you had a good experience.",
}


def feedback_replies(survey: DataFrame, replies: Mapping[str, str] | None = None) -> DataFrame:
    """One reply per survey response, by its sentiment and the facility's median rating.

    ``replies`` replaces English wordings by kind; blank ones are ignored.
    """
    wordings = REPLIES | {kind: text for kind, text in (replies or {}).items() if text and text.strip()}
    rows = survey_labels(survey).join(facility_median_rating(survey), "facility_id", "left")
    kind = (
        F.when(F.col("sentiment") == 2, "thanks")
        .when(F.col("sentiment") == 1, "offer_help")
        .when(F.col("median_star") < LOW_RATING, "patient_relations")
        .otherwise("ask_more")
    )
    wording = F.create_map(*[F.lit(x) for pair in wordings.items() for x in pair])[F.col("reply_kind")]
    filled = F.replace(wording, F.lit("{rating}"), F.coalesce(F.col("median_star").cast("string"), F.lit("")))
    return rows.withColumn("reply_kind", kind).select(
        *KEY, "sentiment", "median_star", "reply_kind", F.replace(filled, F.lit("{facility}"), F.col("facility_name")).alias("reply")
    )


def feedback_replies_query(spark: SparkSession, root: str) -> DataFrame:
    return feedback_replies(read_table(spark, root, "survey"))


# Replies in plain SQL, from the statements of the labels and the medians.
FEEDBACK_REPLIES_SQL = f"""
  with l as ({SURVEY_LABELS_SQL}), m as ({FACILITY_MEDIAN_RATING_SQL}),
  k as (
    select l.*, m.median_star,
      case when sentiment = 2 then 'thanks' when sentiment = 1 then 'offer_help' when median_star < 3 then 'patient_relations' else 'ask_more' end as reply_kind
    from l left join m using (facility_id)
  )
  select facility_id, year, measure_id, sentiment, median_star, reply_kind,
    case reply_kind when 'thanks' then '{REPLIES["thanks"]}' when 'offer_help' then '{REPLIES["offer_help"]}' when 'ask_more' then '{REPLIES["ask_more"]}'
      else replace(replace('{REPLIES["patient_relations"]}', '{{rating}}', cast(median_star as varchar)), '{{facility}}', facility_name) end as reply
  from k
"""
