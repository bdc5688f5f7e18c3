"""Column expressions shared by the jobs.

All of them are Catalyst expressions, so they run inside whole-stage code
generation on whole tables; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text renderings of times found in the exports, tried in this order.
CLINICAL_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm")
CHAT_TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm")

HASH_SPACE = 16**15  # key_hash values lie in [0, 16^15)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text basics


def strip(c: str | Column) -> Column:
    """Remove outer white space of any kind (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def normalize_label(c: str | Column, default: str) -> Column:
    """Trim and lower-case a label; null or blank becomes ``default``."""
    v = F.lower(strip(c))
    return F.when(v.isNull() | (v == ""), F.lit(default)).otherwise(v)


def is_blank(c: str | Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col(c).isNull() | (strip(c) == "")


def collapse_spaces(c: str | Column) -> Column:
    """Collapse every run of Unicode white space to one space and strip."""
    return strip(F.regexp_replace(col(c), r"(?U)\s+", " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


# ---------------------------------------------------------------- numbers


def to_numeric(c: str | Column) -> Column:
    """Text to double after trimming; unparseable text and NaN become null."""
    v = strip(c).try_cast("double")
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def clip(c: Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Clip to [lower, upper] keeping null as null."""
    out = c
    if lower is not None:
        out = F.when(out < lower, F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(out > upper, F.lit(upper)).otherwise(out)
    return out


# ---------------------------------------------------------------- times


def parse_timestamp(c: str | Column, formats: Sequence[str] = CLINICAL_TIME_FORMATS) -> Column:
    """First format that parses the whole text wins; anything else is null."""
    return F.coalesce(*[F.try_to_timestamp(col(c), F.lit(f)) for f in formats])


# Renderings of a timestamp: to the second, the calendar day, and ISO with microseconds.
TIME_RENDERINGS = {"second": "yyyy-MM-dd HH:mm:ss", "day": "yyyy-MM-dd", "iso": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def format_timestamp(c: str | Column, style: str = "second") -> Column:
    return F.date_format(col(c), TIME_RENDERINGS[style])


def seconds_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) / 1_000_000 - F.unix_micros(start) / 1_000_000


def los_days(admit: Column, discharge: Column) -> Column:
    """Stay length in fractional days (seconds / 86,400)."""
    return (F.unix_micros(discharge) - F.unix_micros(admit)) / F.lit(86_400_000_000.0)


def age_exact(at: Column, dob: Column, cap: int = 120) -> Column:
    """Whole years from ``dob`` to ``at``; negative becomes null, capped at ``cap``.

    The year difference loses one when ``at``'s (month, day) precedes the
    birthday's, so a 29 February birth turns one year older on 1 March.
    """
    before = (F.month(at) < F.month(dob)) | (
        (F.month(at) == F.month(dob)) & (F.dayofmonth(at) < F.dayofmonth(dob))
    )
    years = F.year(at) - F.year(dob) - F.when(before, 1).otherwise(0)
    return F.when(years < 0, F.lit(None)).when(years > cap, F.lit(cap)).otherwise(years).cast("int")


def age_by_year(at: Column, dob: Column, cap: int = 120) -> Column:
    """Calendar-year difference clipped to [0, cap]; null stays null."""
    return clip(F.year(at) - F.year(dob), 0, cap).cast("int")


# ---------------------------------------------------------------- codes


def has_prefix(c: str | Column, prefix: str) -> Column:
    """1 when the code starts with ``prefix`` exactly, else 0 (null gives 0)."""
    return F.coalesce(col(c).startswith(prefix), F.lit(False)).cast("int")


def recode(c: str | Column, mapping: Mapping[str, object], default: object = None) -> Column:
    """Map values through a literal table; unmatched values give ``default``."""
    pairs: list[Column] = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    looked_up = F.try_element_at(F.create_map(*pairs), col(c))
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))


def gender_code(c: str | Column) -> Column:
    """M gives 0, F gives 1, anything else null."""
    return recode(c, {"M": 0, "F": 1}).cast("int")


# Risk labels as recorded, after trimming and lower-casing, and their codes.
RISK_CODES = {"low risk": 0, "medium risk": 1, "high risk": 2}


def risk_code(c: str | Column) -> Column:
    return recode(F.lower(strip(c)), RISK_CODES).cast("int")


# ---------------------------------------------------------------- sentiment rules


def contains_any(text: Column, words: Iterable[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


# Keyword lists of the portal's message classifier.
NEGATIVE_WORDS = ("rude", "dirty", "ignored", "pain", "worst", "bad")
POSITIVE_WORDS = ("good", "great", "thank", "excellent", "helpful")


def keyword_sentiment(
    c: str | Column,
    negative: Sequence[str] = NEGATIVE_WORDS,
    positive: Sequence[str] = POSITIVE_WORDS,
) -> Column:
    """Substring match on lower-cased text; negative wins; default neutral."""
    lc = F.lower(col(c))
    return (
        F.when(lc.isNull(), F.lit("neutral"))
        .when(contains_any(lc, negative), F.lit("negative"))
        .when(contains_any(lc, positive), F.lit("positive"))
        .otherwise(F.lit("neutral"))
    )


# Answer wording of the survey labeller, in the order the rules are tried.
ANSWER_POSITIVE = ("always", "yes", "excellent", "very good", "4", "5")
ANSWER_NEGATIVE = ("never", "no", "poor", "fair", "sometimes", "1", "2")
ANSWER_NEUTRAL = ("usually", "3", "neutral")


def answer_sentiment(answer: str | Column, star: str | Column) -> Column:
    """0/1/2 from answer substrings, then from the star rating text.

    A null or ``NaN`` star gives 0 and any other non-numeric star gives 1,
    which is how the rule reads a missing versus an unreadable rating.
    """
    a = F.coalesce(strip(F.lower(col(answer))), F.lit(""))
    raw = strip(col(star))
    num = raw.try_cast("double")
    missing = raw.isNull() | F.isnan(num)
    by_star = (
        F.when(missing, F.lit(0))
        .when(num.isNull(), F.lit(1))
        .when(num >= 4, F.lit(2))
        .when(num >= 3, F.lit(1))
        .otherwise(F.lit(0))
    )
    return (
        F.when(contains_any(a, ANSWER_POSITIVE), F.lit(2))
        .when(contains_any(a, ANSWER_NEGATIVE), F.lit(0))
        .when(contains_any(a, ANSWER_NEUTRAL), F.lit(1))
        .otherwise(by_star)
        .cast("int")
    )


def star_sentiment(star: str | Column) -> Column:
    """>= 4 positive, exactly 3 neutral, other numbers negative, else null."""
    num = to_numeric(star)
    return (
        F.when(num.isNull(), F.lit(None).cast("string"))
        .when(num >= 4, F.lit("positive"))
        .when(num == 3, F.lit("neutral"))
        .otherwise(F.lit("negative"))
    )


SENTIMENT_NAMES = {0: "negative", 1: "neutral", 2: "positive"}


def sentiment_name(code: str | Column) -> Column:
    return recode(col(code).cast("string"), {str(k): v for k, v in SENTIMENT_NAMES.items()})


def normalize_sentiment(c: str | Column) -> Column:
    """0/1/2 or text containing neg, pos, neu (tried in that order); else neutral."""
    lc = F.lower(strip(col(c)))
    return (
        F.when(lc.isin("0"), F.lit("negative"))
        .when(lc.isin("1"), F.lit("neutral"))
        .when(lc.isin("2"), F.lit("positive"))
        .when(lc.contains("neg"), F.lit("negative"))
        .when(lc.contains("pos"), F.lit("positive"))
        .when(lc.contains("neu"), F.lit("neutral"))
        .otherwise(F.lit("neutral"))
    )


# Languages with their own reply templates and translation models.
REPLY_LANGUAGES = ("ta", "hi", "te", "ml")


def clamp_language(c: str | Column, allowed: Sequence[str] = REPLY_LANGUAGES) -> Column:
    """Keep a supported language code; every other value becomes en."""
    v = F.lower(strip(col(c)))
    return F.when(v.isin(*allowed), v).otherwise(F.lit("en"))


# Gauge scores of the emotion meter by recorded sentiment.
EMOTION_SCORES = {"negative": 20, "neutral": 50, "positive": 90}


def emotion_score(c: str | Column) -> Column:
    return recode(c, EMOTION_SCORES, 50).cast("int")


def signal_energy(samples: str | Column) -> Column:
    """0-100 loudness: min(100, floor(100 x L2 norm)) of an audio frame."""
    sq = F.aggregate(
        col(samples), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    level = F.floor(F.sqrt(sq) * 100)
    return F.when(level > 100, F.lit(100)).otherwise(level).cast("int")


# ---------------------------------------------------------------- text cleaning

# Cleaning profiles: (lower-case, character class to act on, replacement, collapse).
TEXT_PROFILES = {
    "notes": (True, r"(?U)[^a-z0-9\s.,]", " ", True),
    "survey": (True, r"(?U)[^a-z\s]", "", False),
    "query": (True, r"(?U)[^a-z\s]", "", True),
    "message": (True, r"(?U)[^a-z\s]", " ", True),
    "whitespace": (False, None, None, True),
}


def clean_text(c: str | Column, profile: str) -> Column:
    """Normalise text by a named profile; every profile strips outer space."""
    lower, pattern, repl, collapse = TEXT_PROFILES[profile]
    out = col(c)
    if lower:
        out = F.lower(out)
    if pattern is not None:
        out = F.regexp_replace(out, pattern, repl)
    return collapse_spaces(out) if collapse else strip(out)


def word_tokens(c: str | Column) -> Column:
    """Lower-cased runs of two or more Unicode word characters."""
    return F.regexp_extract_all(F.lower(col(c)), F.lit(r"(?U)\b\w\w+\b"), 0)


def without(tokens: Column, words: Sequence[str]) -> Column:
    """Tokens other than ``words``."""
    return F.filter(tokens, lambda t: ~t.isin(*words)) if words else tokens


def with_bigrams(tokens: Column) -> Column:
    """Tokens followed by adjacent token pairs joined by a space."""
    pairs = F.zip_with(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return F.when(F.size(tokens) > 1, F.concat(tokens, pairs)).otherwise(tokens)


# ---------------------------------------------------------------- hashing


def key_hash(seed: int | str, *keys: str | Column) -> Column:
    """Seeded 60-bit hash of a key: the first 15 hex digits of md5('seed:key').

    It depends only on the seed and the key values, never on row order or
    partitioning, so draws made from it are reproducible.
    """
    parts = [F.lit(f"{seed}")] + [F.coalesce(col(k).cast("string"), F.lit("\u0000")) for k in keys]
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def unit_draw(seed: int | str, *keys: str | Column) -> Column:
    """Uniform draw in [0, 1) from ``key_hash``."""
    return key_hash(seed, *keys) / F.lit(float(HASH_SPACE))


# ---------------------------------------------------------------- vectors


def sq_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two arrays, in double."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def decide(probability: str | Column, threshold: float = 0.5) -> Column:
    """1 when the positive-class probability reaches ``threshold``, else 0."""
    return (col(probability) >= F.lit(threshold)).cast("int")


def argmax(scores: Column) -> Column:
    """Index of the largest entry (lowest index on ties), from 0."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
