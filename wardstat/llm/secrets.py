"""Secrets in texts: known patterns, and a battery of randomness tests on long tokens.

All of it is SQL expressions. Known patterns are assignments to names such as
``password``, access-key ids and long hexadecimal runs. Other keys show by their
randomness: each long token with a digit is tested in its inferred encoding for
uniform use of the alphabet (chi-squared), for runs above and below the middle
digit, and for serial correlation, and the three p-values are combined by Fisher's
method. Plain words of the corpus, which no key generator made, get the same
tests. Per length class, the share of them that pass says how many false finds a
cut would let in, and the lowest cut that keeps these under ``FALSE_RATE`` holds.

Where a class has too few plain words to tell, tokens of 40 characters or more are held
to a fixed cut, so that keys show in the smallest corpus too. Shorter ones are left alone
there: names joined from words pass too often at that length, whatever the cut.

Spans are in code points, end exclusive. A null text has none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.corpus import read_documents

#: An assigned value counts from ``MIN_ASSIGNED`` characters on.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
MIN_ASSIGNED = 6
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
FALSE_RATE = 0.01
LEVELS = 40
#: With fewer plain words than this, no share of them can be shown to be under ``FALSE_RATE``.
LEAST_WORDS = 99
#: Of 3000 names joined from common words and numbers, under 1% of those with 40 to 79 characters reach this level.
FIXED_CUT, FIXED_FROM = 38, 3
#: Length classes are powers of two times 5 characters; this one is beyond any text.
LONGEST = 30
SPAN = "struct<start: int, kind: string, end: int>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, match)."""
    entry = "struct<start: int, end: int, match: string>"
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = lambda done, gap: F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(gap)
    add = lambda done, x: F.concat(
        done, F.array(_let(start(done, x["gap"]), lambda s: F.struct(s.alias("start"), (s + F.length(x["match"])).alias("end"), x["match"].alias("match"))))
    )
    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    none = F.array().cast(f"array<{entry}>")
    return F.when(text.rlike(pattern), F.aggregate(pairs, none, lambda done, x: add(done, x).cast(f"array<{entry}>"))).otherwise(none)


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def _tail(z: Column) -> Column:
    """The normal distribution's upper tail, to about two digits."""
    return 1 / (1 + F.exp(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), 1.5976 * z + 0.07056 * z * z * z))))


def _randomness(token: Column, alphabet: str) -> Column:
    """Combined p-value of the three tests, if the token's characters were drawn at random."""
    k, middle = len(alphabet), len(alphabet) // 2
    letters = F.array(*map(F.lit, alphabet))

    def battery(digits: Column) -> Column:
        n = F.size(digits).cast("double")
        total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
        squares = total(F.transform(letters, lambda c: F.pow(F.length(token) - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)).cast("double")))
        chi = F.greatest(squares * k / n - n, F.lit(0.0)) / (k - 1)
        v = 2 / (9 * (k - 1))
        uneven = _tail((F.pow(chi, F.lit(1 / 3)) - (1 - v)) / v**0.5)
        high = total(F.transform(digits, lambda d: (d >= middle).cast("double")))
        pairs = F.zip_with(F.slice(digits, F.lit(1), F.size(digits) - 1), F.slice(digits, F.lit(2), F.size(digits) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        runs = 1 + total(F.transform(pairs, lambda p: ((p["a"] >= middle) != (p["b"] >= middle)).cast("double")))
        expected = 2 * high * (n - high) / n + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
        centre, variance = (k - 1) / 2, (k * k - 1) / 12
        product = total(F.transform(pairs, lambda p: ((p["a"] - centre) * (p["b"] - centre)).cast("double")))
        tests = [uneven, 2 * _tail(F.abs(runs - expected) / spread), 2 * _tail(F.abs(product) / (variance * F.sqrt(n - 1)))]
        joined = -sum((F.ln(F.greatest(p, F.lit(1e-12))) for p in tests), F.lit(0.0))
        return _let(joined, lambda s: F.exp(-s) * (1 + s + s * s / 2))

    digits = F.transform(F.split(F.rtrim(F.translate(token, "-_=", "+/ ")), ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    return _let(digits, battery)


def _tested_tokens(text: Column) -> Column:
    """Long tokens with their p-value, length class, and whether they are plain words."""
    def tested(m: Column) -> Column:
        token = m["match"]
        lower = F.lower(token)
        p = (
            F.when(lower.rlike("^[0-9a-f]+$"), _randomness(lower, ALPHABETS["hex"]))
            .when(token.rlike("^[A-Z2-7]+=*$"), _randomness(token, ALPHABETS["base32"]))
            .otherwise(_randomness(token, ALPHABETS["base64"]))
        )
        return F.struct(
            m["start"].alias("start"), m["end"].alias("end"), p.alias("p"),
            F.floor(F.log2(F.length(token) / 5.0)).cast("int").alias("size"), (~token.rlike("[0-9]")).alias("plain"),
        )

    return F.transform(_matches(text, TOKEN), tested)


def _level(p: Column) -> Column:
    """p-values on a log scale: 0 for the least random, ``LEVELS`` for p near 1."""
    return F.greatest(F.lit(0), LEVELS + F.floor(F.log2(F.greatest(p, F.lit(1e-12))))).cast("int")


def random_token_cuts(docs: DataFrame) -> DataFrame:
    """Per length class the least level at which a token counts as a key.

    All tokens of the corpus are counted by class and level before anything is joined,
    so the result has a few rows whatever the input.
    """
    tokens = docs.select(F.explode(_tested_tokens(docs["text"].cast("string"))).alias("t")).select("t.size", "t.plain", _level(F.col("t.p")).alias("level"))
    counts = tokens.groupBy("size", "level").agg(
        F.sum(F.col("plain").cast("long")).alias("words"), F.sum((~F.col("plain")).cast("long")).alias("keys")
    )
    # Longer words pass less easily, so each word speaks for its own class and the longer ones.
    words = counts.select(F.explode(F.sequence("size", F.lit(LONGEST))).alias("size"), "level", "words", F.lit(0).alias("keys"))
    counts = words.unionByName(counts.select("size", "level", F.lit(0).alias("words"), "keys")).groupBy("size", "level").agg(
        F.sum("words").alias("words"), F.sum("keys").alias("keys")
    )
    size = Window.partitionBy("size")
    above = size.orderBy(F.desc("level"))
    rated = counts.select(
        "size", "level",
        F.sum("keys").over(above).alias("found"), F.sum("keys").over(size).alias("tested"),
        F.sum("words").over(size).alias("known"),
        ((F.sum("words").over(above) + 1) / (F.sum("words").over(size) + 1)).alias("passing"),
    )
    good = F.col("passing") * F.col("tested") <= FALSE_RATE * F.col("found")
    fixed = (F.col("known") < LEAST_WORDS) & (F.col("size") >= FIXED_FROM)
    cut = F.when(fixed, FIXED_CUT).when(good, F.col("level"))
    return rated.groupBy("size").agg(F.min(cut).alias("cut")).filter("cut is not null")


def find_secrets(docs: DataFrame, cuts: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``base_spans`` and ``random_spans``: arrays of (start, kind, end), sorted.

    ``cuts`` come from ``random_token_cuts``, by default of ``docs`` itself. Random tokens
    that overlap a known pattern aren't reported again.
    """
    cuts = random_token_cuts(docs) if cuts is None else cuts
    pairs = [F.struct(F.lit(r["size"]).alias("size"), F.lit(r["cut"]).alias("cut")) for r in cuts.collect()]
    levels = F.map_from_entries(F.array(*pairs).cast("array<struct<size: int, cut: int>>"))
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    assigned = F.filter(_matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 2)) >= MIN_ASSIGNED)
    order = {"assign": 0, "access": 1, "hex": 2}
    found = docs.select(
        *(docs[c] for c in docs.columns if c not in ("base_spans", "random_spans")),
        F.concat(_spans(assigned, "assign"), _spans(_matches(text, ACCESS), "access"), _spans(_matches(text, HEX), "hex")).alias("__base"),
        _tested_tokens(text).alias("__tokens"),
    )
    rank = lambda s: F.when(s["kind"] == "assign", order["assign"]).when(s["kind"] == "access", order["access"]).otherwise(order["hex"])
    by_start = F.transform(
        F.array_sort(F.transform("__base", lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")),
    )
    is_key = lambda t: (~t["plain"]) & (_level(t["p"]) >= F.coalesce(levels[t["size"]], F.lit(LEVELS + 1)))
    apart = lambda t: ~F.exists("__base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    return found.select(
        *(c for c in found.columns if not c.startswith("__")),
        by_start.alias("base_spans"),
        _spans(F.filter("__tokens", lambda t: is_key(t) & apart(t)), "random").alias("random_spans"),
    )


def redact_secrets(found: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Result of ``find_secrets`` with each secret in ``text`` replaced, and without the span columns."""
    spans = F.array_sort(F.concat("base_spans", "random_spans"))
    state = "struct<done: int, parts: array<string>>"
    text = F.col("text")
    step = lambda a, s: F.when(s["end"] <= a["done"], a).otherwise(
        F.struct(
            s["end"].alias("done"),
            F.when(s["start"] < a["done"], a["parts"])
            .otherwise(F.concat(a["parts"], F.array(F.substring(text, a["done"] + 1, s["start"] - a["done"]), F.lit(mask))))
            .alias("parts"),
        ).cast(state)
    )
    start = F.struct(F.lit(0).alias("done"), F.array().cast("array<string>").alias("parts")).cast(state)
    cleaned = F.aggregate(spans, start, step, lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["done"] + 1, F.length(text))))
    redacted = F.when(F.size(spans) > 0, cleaned).otherwise(text)
    return found.withColumn("text", redacted).drop("base_spans", "random_spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_query(spark: SparkSession, root: str) -> DataFrame:
    """Secret spans of every document, with counts and a digest of the known patterns."""
    found = find_secrets(read_documents(spark, root).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("base_spans", "random_spans"))).alias("spans"),
    )
