"""Personal data in texts: known forms, and identifiers that stand where known forms stand.

All of it is SQL expressions and joins. Known forms are e-mail and IP addresses, card numbers that pass
Luhn's test, and international phone numbers. They are the seeds of a search for identifiers of no
known form, such as local phone numbers or account numbers:

* The one and the two words before an entity are its patterns. Every pattern links the values that follow it.
* A pattern is as reliable as what follows it: the sum of its values' beliefs over all its occurrences in the
  corpus, those before ordinary words included. A known form has belief 1, any other number that of the most
  reliable pattern before it. Both are rated in turn, ``ROUNDS`` times.
* Numbers of ``MIN_DIGITS`` digits or more that follow a reliable pattern are reported as ``context``.

Patterns that couldn't become reliable even if all their values were believed are left out
before the rounds, so the graph stays small although words such as "the" precede many numbers.

Spans are in code points, end exclusive. A null text has none. Repeated rows have equal spans, and
copies of a text don't make a pattern reliable, as it takes ``MIN_VALUES`` different values. An empty table gives
no rows. Columns of ``docs`` named like the result's are replaced, all others stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.corpus import read_documents, scratch_table
from wardstat.llm.spans import SPAN, matches_with_gaps
from wardstat.sources.joins import bounded_broadcast

#: Possessive quantifiers and the conditions on the first character keep long runs of letters or digits from being tried at each start.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: A number of any grouping, with up to three capitals before it.
NUMBER = r"(?<![\p{L}0-9_@.+/&-])\(?[A-Z]{0,3}[0-9](?:[\x20()./-]{0,2}[0-9])++(?![\p{L}0-9_@])"
MIN_DIGITS, MAX_DIGITS = 6, 20
#: The words before an entity, each of up to 24 characters; a label such as ``id=`` may touch it.
BEFORE = r"(?<!\S)(?:(\S{1,24})\s{1,4})?(\S{1,24})(?:\s{1,4}|(?<=[:=#]))$"
BEFORE_CHARS = 64
ROUNDS, RELIABLE, MIN_VALUES = 3, 0.6, 5
MAX_BROADCAST = 200_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _known(text: Column, kind: str) -> Column:
    return F.filter(matches_with_gaps(text, PATTERNS[kind]), lambda m: _valid(kind, m["match"]))


def _numbers(text: Column) -> Column:
    return F.filter(matches_with_gaps(text, NUMBER), lambda m: F.length(_digits(m["match"])).between(MIN_DIGITS, MAX_DIGITS))


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def _patterns(gap: Column) -> Column:
    """The last word and the last two words of the text before an entity, in lower case."""
    near = F.lower(F.substring(gap, -BEFORE_CHARS, BEFORE_CHARS))
    first, last = F.regexp_extract(near, BEFORE, 1), F.regexp_extract(near, BEFORE, 2)
    both = F.array(last, F.when(first != "", F.concat(first, F.lit(" "), last)))
    return F.filter(both, lambda p: p.isNotNull() & (p != ""))


def _values(matches: Column, known: bool) -> Column:
    return F.transform(
        matches, lambda m: F.struct(_patterns(m["gap"]).alias("patterns"), F.lower(m["match"]).alias("value"), F.lit(float(known)).alias("known"))
    )


def reliable_patterns(docs: DataFrame) -> DataFrame:
    """``(pattern, precision)`` of the words after which numbers count as personal data."""
    text = docs["text"].cast("string")
    seen = docs.select(F.explode(F.concat(*(_values(_known(text, k), True) for k in PATTERNS), _values(_numbers(text), False))).alias("v"))
    links = seen.select(F.explode("v.patterns").alias("pattern"), "v.value", "v.known")
    # A known form may match as a number too: both rows are one value, which is known.
    links = scratch_table(links.groupBy("pattern", "value").agg(F.max("known").alias("known"), F.count("*").alias("n")), "pattern_links")
    linked = links.groupBy("pattern").agg(F.count("*").alias("values"), F.sum("n").alias("n")).filter(F.col("values") >= MIN_VALUES)
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    pairs = F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    all_words = docs.filter(text.isNotNull()).select(F.explode(F.concat(words, pairs)).alias("pattern"))
    totals = all_words.join(bounded_broadcast(linked.select("pattern"), MAX_BROADCAST), "pattern").groupBy("pattern").agg(F.count("*").alias("total"))
    hopeful = linked.join(totals, "pattern", "left").select("pattern", F.greatest("n", F.coalesce("total", F.lit(0))).alias("total"), "n")
    graph = scratch_table(links.join(hopeful.filter(F.col("n") >= RELIABLE * F.col("total")).drop("n"), "pattern"), "pattern_graph")
    beliefs = graph.groupBy("value").agg(F.max("known").alias("belief"))
    for _ in range(ROUNDS):
        rated = graph.join(beliefs, "value").groupBy("pattern").agg(
            (F.sum(F.col("n") * F.col("belief")) / F.max("total")).alias("precision"), F.sum((F.col("belief") >= RELIABLE).cast("int")).alias("values")
        )
        beliefs = graph.join(rated, "pattern").groupBy("value").agg(F.greatest(F.max("known"), F.max("precision")).alias("belief"))
    return rated.filter((F.col("precision") >= RELIABLE) & (F.col("values") >= MIN_VALUES)).select("pattern", "precision")


def find_personal_data(docs: DataFrame, patterns: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``known_spans`` and ``context_spans``: arrays of (start, kind, end), by kind and start.

    ``patterns`` come from ``reliable_patterns``, by default of ``docs`` itself. Numbers that overlap
    a known form aren't reported again.
    """
    patterns = scratch_table(reliable_patterns(docs) if patterns is None else patterns, "patterns")
    text = docs["text"].cast("string")
    key = F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(text).alias("text"))
    known = F.concat(*(_spans(_known(text, kind), kind) for kind in PATTERNS))
    kept = [docs[c] for c in docs.columns if c not in ("known_spans", "context_spans")]
    numbers = docs.select(key.alias("__key"), F.explode(_numbers(text)).alias("m")).select(
        "__key", F.struct(F.col("m.start").alias("start"), F.lit("context").alias("kind"), F.col("m.end").alias("end")).alias("span"),
        F.explode(_patterns(F.col("m.gap"))).alias("pattern"),
    )
    found = numbers.join(bounded_broadcast(patterns.select("pattern"), MAX_BROADCAST), "pattern")
    found = found.groupBy("__key").agg(F.sort_array(F.collect_set("span")).alias("__found"))
    apart = lambda t: ~F.exists("known_spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    spanned = docs.select(*kept, key.alias("__key"), known.alias("known_spans")).join(found, "__key", "left")
    none = F.array().cast(f"array<{SPAN}>")
    return spanned.withColumn("context_spans", F.filter(F.coalesce("__found", none), apart)).drop("__key", "__found")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the known forms."""
    found = find_personal_data(read_documents(spark, root).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, PATTERNS), F.sha2(_listed(F.col("known_spans")), 256).alias("base_sha256"),
        _listed(F.concat("known_spans", "context_spans")).alias("spans"),
    )
