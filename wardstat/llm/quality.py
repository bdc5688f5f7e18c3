"""Quality rules: plain counts per text, and an n-gram model's perplexity.

The model is interpolated modified Kneser-Ney of order 4 over code points; white space
and control characters count as one. It grows with the corpus and is never gathered:

1. Texts are written in blocks, and each block lists its n-grams with their counts.
2. Spark adds the counts up and estimates every n-gram's probability by joins and windows.
3. Each block is joined with the probabilities of its own n-grams, and its texts are scored.
   The texts lie in a table bucketed by block, so that they stay where they are in this join.

As the scored texts are those that the model has learnt, each n-gram is rated as if it
had occurred once less. Otherwise random strings would predict themselves.

Documents of a language whose perplexity lies far outside the middle half of
that language's documents are rejected: far below are repeated or templated texts,
far above are texts that aren't prose. Texts with the same least hash of an 8-word
window, as copies and most near copies have, count once there, and the band has a
least width: copied texts don't close it around themselves. Null languages form a
group of their own. Null texts have no words and fail the base rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.corpus import byte_blocks, read_documents, scratch_table, text_bytes
from wardstat.llm.hashing import RangeHasher, mix
from wardstat.session import run_dir

#: The code points of an n-gram, and the bits of each.
POINTS, BITS = ("a", "b", "c", "d"), 21
#: Bytes of text that share one list of n-grams.
SHARED_BYTES = 16 << 20
#: Bytes of text in a bucket, about; a task scores one bucket.
BUCKET_BYTES = 64 << 20
#: Distance of the band from the quartiles, in interquartile ranges.
FENCE = 3.0
#: Least interquartile range in bits a character: about that of the documents of one language and style.
LEAST_SPREAD = 0.04
#: The fewer words, the more perplexity varies by chance: at this many the band is wider by the root of two.
SHORT_WORDS = 100
MIN_WORDS = 20
MAX_REPEATED = 30
WINDOW = 8
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _code_points(raw: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Code points of the UTF-8 characters that start at ``heads``."""
    points = raw[heads].astype(np.int64)
    wide = np.flatnonzero(points >= 0xC0)
    if len(wide):
        lead, at = points[wide], heads[wide]
        size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
        value = lead & (0x7F >> size)
        for i in (1, 2, 3):
            more = raw[np.minimum(at + i, len(raw) - 1)] & 0x3F
            value = np.where(i < size, (value << 6) | more, value)
        points[wide] = value
    return np.where(points <= 32, 32, points)


def _grams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each n-gram within one text its hash, its code points in two halves, and the text."""
    heads = np.flatnonzero((raw & 0xC0) != 0x80)
    points = _code_points(raw, heads)
    text = np.searchsorted(offsets, heads, "right") - 1
    n = max(len(points) - len(POINTS) + 1, 0)
    inside = np.flatnonzero(text[:n] == text[len(POINTS) - 1 :])
    pairs = (points[:-1] << BITS) | points[1:]
    head, tail = pairs[inside], pairs[inside + 2]
    gram = mix(head.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(tail.astype(np.uint64)))
    return gram.view(np.int64), head, tail, text[inside]


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with the number of their block."""
    block, size = TaskContext.get().partitionId() << 32, 0
    for batch in byte_blocks(batches):
        yield batch.append_column("block", pa.array(np.full(len(batch), block)))
        size += len(text_bytes(batch.column("text"))[0])
        if size >= SHARED_BYTES:
            block, size = block + 1, 0


def _write_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, lang, text) with their ``block``, written once into a table bucketed by it.

    Spark reads a bucketed table as if it were shuffled already. With fewer buckets than shuffle partitions it would shuffle it again.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    path = run_dir(spark, "quality_texts")
    name = "quality_texts_" + path.rsplit("-", 1)[1]
    blocks = docs.mapInArrow(_in_blocks, "doc_id long, lang string, text string, block long")
    blocks.write.format("parquet").options(path=path, compression="zstd").bucketBy(buckets, "block").saveAsTable(name)
    texts = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files are the reader's
    return texts


def _add_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """One entry per n-gram of several lists (hash, halves, count)."""
    gram, head, tail, n = map(np.concatenate, zip(*parts))
    order = np.argsort(gram)
    first = np.flatnonzero(np.diff(gram[order], prepend=~gram[order[:1]]))
    return gram[order[first]], head[order[first]], tail[order[first]], np.add.reduceat(n[order], first) if len(first) else n


def _find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` hashes in sorted ``known`` ones that hold them all. Hashes lie evenly: their leading bits tell the place but for a few steps."""
    bits = len(known).bit_length() + 2
    lead = lambda hashes: (hashes >> (64 - bits)) + (1 << (bits - 1))
    sizes = np.bincount(lead(known), minlength=1 << bits)
    at = (np.cumsum(sizes) - sizes)[lead(wanted)]
    late = np.flatnonzero(known[at] < wanted)
    while len(late):
        at[late] += 1
        late = late[known[at[late]] < wanted[late]]
    return at


def _count_grams(gram: np.ndarray, head: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry per n-gram (hash, halves, count), by hash."""
    known = np.sort(gram)
    known = known[np.diff(known, prepend=~known[:1]) != 0]
    at = _find(known, gram)
    halves = np.empty((2, len(known)), np.int64)
    halves[0, at], halves[1, at] = head, tail
    return known, *halves, np.bincount(at, minlength=len(known))


def _list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of each block with their counts; a block that two tasks read has two lists."""
    names = ["block", "gram", "head", "tail", "n"]
    listed = lambda block, found: pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(found[0]), block), *found)], names)
    current, total = None, None
    for batch in byte_blocks(batches):
        blocks = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, stop in zip(edges[:-1], edges[1:]):
            found = _count_grams(*_grams(*text_bytes(batch.column("text").slice(start, stop - start)))[:3])
            if total is not None and current != blocks[start]:
                yield listed(current, total)
                total = None
            current, total = blocks[start], found if total is None else _add_up([total, found])
    if total is not None:
        yield listed(current, total)


def fit_perplexity_model(grams: DataFrame) -> DataFrame:
    """``gram`` and ``bits``, the negative log2 of the probability of its last character, from counts (gram, head, tail, n)."""
    halves = [F.min(x).alias(x) for x in ("head", "tail")]
    counts = scratch_table(grams.groupBy("gram").agg(F.sum("n").alias("n"), *halves), "quality_grams")
    low = (1 << BITS) - 1
    split = [F.shiftright("head", BITS), F.col("head").bitwiseAND(low), F.shiftright("tail", BITS), F.col("tail").bitwiseAND(low)]
    tables = [counts.select("gram", "n", *(x.alias(p) for x, p in zip(split, POINTS)))]
    for i in range(1, len(POINTS)):
        tables.append(tables[-1].groupBy(*POINTS[i:]).agg(F.count("*").alias("n")))
    lower = None
    for i in reversed(range(len(POINTS))):
        table = tables[i]
        sizes = table.agg(F.count("*"), F.sum("n"), *(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
        n = [max(x, 1) for x in sizes[2:]]
        y = n[0] / (n[0] + 2 * n[1])
        discounts = [max(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k) for k in (1, 2, 3)]

        def taken(count: Column) -> Column:
            off = F.when(count <= 0, 0.0).when(count == 1, discounts[0]).when(count == 2, discounts[1]).otherwise(discounts[2])
            return F.least(off, count.cast("double"))

        if lower is None:
            every = table.agg(F.sum(taken(F.col("n")))).first()[0]
            table = table.withColumns({"total": F.lit(sizes[1]), "free": F.lit(every), "lower": F.lit(1 / max(sizes[0], 1))})
            table = table.withColumn("lower_less", F.col("lower"))
        else:
            context = Window.partitionBy(*POINTS[i:-1])
            table = table.withColumns({"total": F.sum("n").over(context), "free": F.sum(taken(F.col("n"))).over(context)})
            table = table.join(lower, list(POINTS[i + 1 :]))
        count, total, free = F.col("n"), F.col("total"), F.col("free")
        full = (count - taken(count) + free * F.col("lower")) / total
        below = F.when(count == 1, F.col("lower_less")).otherwise(F.col("lower"))
        less = (count - 1 - taken(count - 1) + (free - taken(count) + taken(count - 1)) * below) / (total - 1)
        less = F.when(total > 1, less).otherwise(below)
        lower = table.select(*(["gram"] if i == 0 else POINTS[i:]), full.alias("lower"), less.alias("lower_less"))
    return lower.select("gram", (-F.log2("lower_less")).alias("bits"))


def _repeated_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """True for each word in a window of ``WINDOW`` words that its text holds twice or more; and each text's least window hash."""
    covered, least = np.zeros(len(starts) + 1, np.int64), np.full(n_texts, ~np.uint64(0))
    if len(starts) < WINDOW:
        return covered[:-1] > 0, least
    words = RangeHasher(raw).ranges(starts, ends)
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = mix(windows * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n])
    inside = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
    np.minimum.at(least, text[inside], windows[inside])
    windows = mix(windows + text[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = inside[np.argsort(windows[inside], kind="stable")]
    same = windows[order][1:] == windows[order][:-1]
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW, -1)
    return np.cumsum(covered[:-1]) > 0, least


def measure_texts(texts: pa.Array, known: np.ndarray, bits: np.ndarray) -> dict[str, np.ndarray]:
    """The counts and log2-perplexity of each text (``texts``: from ``large_text``), given the sorted n-grams and their bits."""
    raw, offsets = text_bytes(texts)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    word = ~SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    before, after = np.concatenate([[False], word[:-1]]), np.concatenate([word[1:], [False]])
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    text = np.searchsorted(offsets, starts, "right") - 1
    n = len(texts)
    repeated, least = _repeated_words(raw, starts, ends, text, n)
    duplicates = np.zeros(n, np.int64)
    data = raw.tobytes()
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        lines = [line for line in data[a:b].split(b"\n") if line and not line.isspace()]
        duplicates[i] = len(lines) - len(set(lines))
    grams, _, _, of = _grams(raw, offsets)
    scored = np.bincount(of, minlength=n)
    mean = np.bincount(of, bits[_find(known, grams)], minlength=n) / np.maximum(scored, 1)
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": per_text(word & ((raw & 0xC0) != 0x80)),
        "n_symbols": per_text(SYMBOL[raw]),
        "n_dup_lines": duplicates,
        "n_repeat_words": np.bincount(text[repeated], minlength=n),
        "log_perplexity": np.where(scored > 0, mean, np.nan),
        "sketch": least.view(np.int64),
    }


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity")


def _measure_block(rows: pa.Table, rated: pa.Table) -> pa.Table:
    """Measures of a block's texts, with the bits of its n-grams."""
    gram, bits = (rated.column(c).to_numpy() for c in ("gram", "bits"))
    order = np.argsort(gram)
    gram, bits = gram[order], bits[order]
    measured = []
    for block in byte_blocks(rows.to_batches()):
        found = measure_texts(block.column("text"), gram, bits)
        columns = [block.column("doc_id"), block.column("lang"), *(pa.array(x, from_pandas=True) for x in found.values())]
        measured.append(pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", *found]))
    return pa.Table.from_batches(measured)


def rate_quality(docs: DataFrame, fence: float = FENCE) -> DataFrame:
    """Per row ``doc_id``, ``lang``, the counts, ``log_perplexity``, ``base_failed`` and ``kept``."""
    typed = docs.select(docs["doc_id"].cast("long"), docs["lang"].cast("string"), docs["text"].cast("string"))
    texts = _write_blocks(typed)
    listed = texts.select("block", "text").mapInArrow(_list_grams, "block long, gram long, head long, tail long, n long")
    grams = scratch_table(listed, "quality_block_grams")
    rated = grams.select("block", "gram").join(fit_perplexity_model(grams), "gram").select("block", "gram", "bits")
    counts = ", ".join(f"{c} long" for c in MEASURES[:-1])
    schema = f"doc_id long, lang string, {counts}, log_perplexity double, sketch long"
    rows = texts.groupBy("block").cogroup(rated.groupBy("block")).applyInArrow(_measure_block, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = scratch_table(rows.withColumn("base_failed", failed), "quality")
    quartiles = (
        rows.filter(~F.col("base_failed"))
        .groupBy(F.col("lang").alias("of_lang"), "sketch")
        .agg(F.min("log_perplexity").alias("log_perplexity"))
        .groupBy("of_lang")
        .agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 1000).alias("q"))
    )
    low, high = F.col("q")[0], F.col("q")[1]
    width = fence * F.greatest(high - low, F.lit(LEAST_SPREAD)) * F.sqrt(1 + F.lit(SHORT_WORDS) / F.greatest("n_words", F.lit(1)))
    inside = F.coalesce(F.col("log_perplexity").between(low - width, high + width), F.lit(True))
    return (
        rows.join(quartiles, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
        .withColumn("kept", ~F.col("base_failed") & inside)
        .drop("of_lang", "q", "sketch")
    )


def quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    rated = rate_quality(read_documents(spark, root))
    return rated.select("doc_id", *MEASURES[:-1], "base_failed", "kept", "log_perplexity")
