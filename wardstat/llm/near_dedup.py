"""Near-duplicate documents from bottom-k sketches, with every link confirmed on the full sets.

A document is the set of its distinct 5-word shingles; two are linked from a Jaccard
similarity of 0.75 on. One hash function gives each set a sketch, its ``K`` least values.

* Documents with equal sets are one class, which its smallest id stands for.
* Inverted lists of the retained values show which classes overlap. Linked sets share many
  retained values, so it's enough to list each class under its rarest ones (prefix
  filtering). Lines and passages that many documents hold are therefore seldom listed.
* In every list, each class meets the list's smallest id, and the pair that meets most
  often is checked for each class: one pair per class, however large a group of copies is.
* Classes that met the same smallest id are a family. Each is written as its differences from
  what most of the family holds. Two linked members either share a difference, or both are
  linked to the member with the fewest differences; so a family needs one pair per member
  and the few pairs that share a difference, and both follow exactly from the differences.
* Where a list still holds classes of two families that no link joins, those of the smaller
  family are guests of the larger: compared once with its head, they take part in it like
  members. The number of comparisons doesn't depend on how many members the larger one has.

A linked pair of long sets escapes with a chance below 1 in 10^6. Texts that are null or have no
words have an empty set and no links. Rows that repeat a ``doc_id`` are folded into one
(``corpus.one_text_per_id``); a null id counts as the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.components import connected_components
from wardstat.llm.corpus import byte_blocks, large_text, one_text_per_id, read_documents, scratch_table, text_bytes
from wardstat.llm.hashing import RangeHasher, mix

WORDS, SIMILAR = 5, 75
K = 64
#: Bytes of text whose sets are made at once; their arrays take many times as much.
BLOCK = 1 << 19
#: Standard errors by which the overlap of linked sketches may fall short: a chance of about 1 in 10^6.
ERRORS = 4.9
NO_ID = -(1 << 63)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text end to end, and the text each belongs to."""
    raw, offsets = text_bytes(texts)
    raw = LOWER[raw]
    word = np.zeros(len(raw) + 2, bool)
    word[1:-1] = ~SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    words = RangeHasher(raw).ranges(starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    counts = np.bincount(text, minlength=len(texts))
    first = np.cumsum(counts) - counts
    size = np.minimum(counts, WORDS)
    heads = np.flatnonzero(np.arange(len(words)) - first[text] <= (counts - size)[text])
    hashes, of = size[text[heads]].astype(np.uint64), text[heads]
    for i in range(WORDS):
        more = i < size[of]
        hashes[more] = mix(hashes[more] * np.uint64(0x9E3779B97F4A7C15) + words[heads[more] + i])
    values = hashes.view(np.int64)
    order = np.lexsort((values, of))
    values, of = values[order], of[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    return values[new], of[new]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in byte_blocks(batches, size=BLOCK):
        values, of = shingle_sets(block.column("text"))
        counts = np.bincount(of, minlength=block.num_rows)
        first = np.cumsum(counts) - counts
        kept = np.arange(len(values)) - first[of] < K
        bounds = np.concatenate([[0], np.cumsum(np.minimum(counts, K))]).astype(np.int32)
        sums = np.zeros((2, block.num_rows), np.uint64)
        for total, x in zip(sums, (values.view(np.uint64), mix(values.view(np.uint64) + np.uint64(1)))):
            np.add.at(total, of, x)
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id"), pa.array(counts), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(values[kept])),
            ],
            ["doc_id", "n_shingles", "low", "high", "sketch"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of both texts' full sets, and the values that only one of them has."""
    for block in byte_blocks(batches, size=BLOCK):
        ours, of = shingle_sets(block.column("text"))
        theirs, other = shingle_sets(large_text(block.column("other")))
        values, row = np.concatenate([ours, theirs]), np.concatenate([of, other])
        order = np.lexsort((values, row))
        values, row = values[order], row[order]
        twice = np.zeros(len(values) + 1, bool)
        twice[1:-1] = (values[1:] == values[:-1]) & (row[1:] == row[:-1])
        single = ~(twice[1:] | twice[:-1])
        bounds = np.concatenate([[0], np.cumsum(np.bincount(row[single], minlength=block.num_rows))]).astype(np.int32)
        sizes = [pa.array(np.bincount(x, minlength=block.num_rows)) for x in (of, other)]
        differences = pa.ListArray.from_arrays(pa.array(bounds), pa.array(values[single]))
        yield pa.RecordBatch.from_arrays(
            [block.column("a"), block.column("b"), *sizes, differences], ["a", "b", "n_a", "n_b", "differences"]
        )


def _compared(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) with the sizes of their sets and the values that only one of both has.

    The pairs are written first: Spark then knows how small they are, and moves only texts that a pair names.
    """
    pairs = scratch_table(pairs, "pairs")
    first, second = docs.withColumnsRenamed({"doc_id": "a"}), docs.withColumnsRenamed({"doc_id": "b", "text": "other"})
    texts = pairs.join(first, "a").join(second.join(pairs.select("b"), "b", "left_semi"), "b")
    return texts.mapInArrow(_compare, "a long, b long, n_a long, n_b long, differences array<long>")


def _linked(pairs: DataFrame, apart: Column) -> DataFrame:
    """The pairs whose sets, of ``n_a`` and ``n_b`` values, are similar enough if ``apart`` values are in only one of them."""
    both = F.col("n_a") + F.col("n_b")
    return pairs.filter(100 * (both - apart) >= SIMILAR * (both + apart)).select("a", "b")


def _least_shared(n: Column) -> Column:
    """Retained values that a set of ``n`` shingles shares with any set it is linked to, at least.

    Of the K least values of both sets' union, three quarters are common on average. The
    smaller the union, the less this varies; small sets are known in full.
    """
    mean = K * SIMILAR / 100
    error = F.sqrt(mean * (1 - SIMILAR / 100) * F.greatest(1 - F.lit(mean) / n, F.lit(0.0)))
    return F.least(F.ceil(n * SIMILAR / 100), F.floor(mean - ERRORS * error))


def _inverted_lists(classes: DataFrame) -> DataFrame:
    """``(value, doc_id, n_shingles)``: each class under its rarest retained values, without those that no other class has."""
    values = classes.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("held")).filter("held > 1")
    hits = values.join(common, "value").groupBy("doc_id", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("held", "value"))).alias("hits"))
    n = F.col("n_shingles")
    prefix = F.least(n, F.lit(K)) - _least_shared(n) + 1
    room = F.greatest(prefix - (F.least(n, F.lit(K)) - F.size("hits")), F.lit(0)).cast("int")
    return hits.select("doc_id", "n_shingles", F.explode(F.slice("hits", F.lit(1), room)).alias("hit")).select("hit.value", "doc_id", "n_shingles")


def _first_pairs(lists: DataFrame) -> DataFrame:
    """For each class the smaller id ``b`` that heads most of its lists."""
    heads = lists.groupBy("value").agg(F.min("doc_id").alias("head"))
    met = lists.join(heads, "value").filter("doc_id != head").groupBy("doc_id", "head").agg(F.count("*").alias("lists"))
    return met.groupBy(F.col("doc_id").alias("a")).agg(F.max_by("head", F.struct("lists", -F.col("head"))).alias("b"))


def _peculiar(first: DataFrame) -> DataFrame:
    """``(head, turned)``: the differences from a head that over half of its family shows, and so are peculiar to the head."""
    size = first.groupBy("b").agg((F.count("*") + 1).alias("members"))
    shown = first.select("b", "differences").join(size, "b").select(F.col("b").alias("head"), "members", F.explode("differences").alias("value"))
    held = shown.groupBy("head", "value").agg(F.count("*").alias("held"), F.first("members").alias("members"))
    return held.filter("2 * held > members").groupBy("head").agg(F.collect_list("value").alias("turned"))


def _families(compared: DataFrame, peculiar: DataFrame) -> DataFrame:
    """``(head, doc_id, n, differences)``: classes compared with the same head, and how each differs from what most of its family holds.

    ``compared`` has the differences from the head; the ``peculiar`` ones are turned round for every member.
    """
    met = compared.select(F.col("b").alias("head"), F.col("a").alias("doc_id"), F.col("n_a").alias("n"), "differences")
    heads = compared.select(F.col("b").alias("head"), F.col("b").alias("doc_id"), F.col("n_b").alias("n")).distinct()
    none = F.array().cast("array<long>")
    turn = F.coalesce("turned", none)
    return met.unionByName(heads.withColumn("differences", none)).join(peculiar, "head", "left").select(
        "head", "doc_id", "n", F.concat(F.array_except("differences", turn), F.array_except(turn, "differences")).alias("differences")
    )


def _central_links(families: DataFrame) -> DataFrame:
    """Links of each family's members to the one with the fewest differences.

    Two members without a common difference are linked if their weights add up to little enough.
    A member's weight is 3 for each value it adds and 4 for each it lacks, or half of 7 for
    each difference less its size, but for a constant. Both are then linked to the member of least weight.
    """
    weight = F.struct(7 * F.size("differences") - F.col("n"), "doc_id")
    centres = families.groupBy("head").agg(F.min_by(F.struct("doc_id", "n", "differences"), weight).alias("centre"))
    pairs = families.join(centres, "head").filter("doc_id != centre.doc_id").select(
        F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b"), F.col("n").alias("n_a"), F.col("centre.n").alias("n_b"),
        (F.size("differences") + F.size("centre.differences") - 2 * F.size(F.array_intersect("differences", "centre.differences"))).alias("apart"),
    )
    return _linked(pairs, F.col("apart"))


def _related_links(families: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between members of a family that share differences and that ``groups`` doesn't join yet.

    Linked sets share at least a fourteenth of the sum of their weights (7 for each difference,
    less the size). They differ in at most a third of either one's size, and share the rest of its
    differences. So it's enough to list a member under its rarest differences, and to keep the pairs
    that can share enough from there on.
    """
    placed = families.join(groups, "doc_id", "left").select(
        "head", "doc_id", "n", F.size("differences").alias("differ"), F.coalesce("component", "doc_id").alias("known"), "differences"
    )
    values = placed.select("head", "doc_id", "known", F.explode("differences").alias("value"))
    held = values.groupBy("head", "value").agg(F.count("*").alias("held"), F.min("known").alias("least"), F.max("known").alias("most"))
    rare = values.join(held.filter("least != most"), ["head", "value"]).groupBy("head", "doc_id").agg(
        F.sort_array(F.collect_list(F.struct("held", "value"))).alias("hits")
    )
    weight = 7 * F.col("differ") - F.col("n")
    lightest = placed.groupBy("head").agg(F.min(weight).alias("lightest"))
    needed = F.greatest(F.lit(1), F.ceil((weight + F.col("lightest")) / 14), F.ceil(F.col("differ") - F.col("n") / 3))
    room = F.greatest(F.size("hits") - needed + 1, F.lit(0)).cast("int")
    lists = rare.join(placed.drop("differences"), ["head", "doc_id"]).join(lightest, "head").select(
        "head", "doc_id", "n", "known", weight.alias("weight"), F.size("hits").alias("hits"), F.posexplode(F.slice("hits", F.lit(1), room)).alias("at", "hit")
    ).withColumns({"value": F.col("hit.value"), "left": F.col("hits") - F.col("at")})
    x, y = lists.alias("x"), lists.alias("y")
    same = (F.col("x.head") == F.col("y.head")) & (F.col("x.value") == F.col("y.value")) & (F.col("x.known") > F.col("y.known"))
    enough = 14 * F.least("x.left", "y.left") >= F.col("x.weight") + F.col("y.weight")
    pairs = x.join(y, same & enough & _sizes_allow(F.col("x.n"), F.col("y.n"))).select(
        "x.head", F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")
    ).distinct()
    side = lambda name: families.select("head", F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("differences").alias(f"of_{name}"))
    both = pairs.join(side("a"), ["head", "a"]).join(side("b"), ["head", "b"])
    return _linked(both, F.size("of_a") + F.size("of_b") - 2 * F.size(F.array_intersect("of_a", "of_b")))


def _sizes_allow(n: Column, m: Column) -> Column:
    return (100 * n >= SIMILAR * m) & (100 * m >= SIMILAR * n)


def _guests(lists: DataFrame, first: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of a class and the head of a larger family that it shares a list with, unless ``groups`` joins them or sizes forbid a link.

    One comparison with the head places a class among all of the family's members, however many these are.
    """
    heads = first.select(F.col("a").alias("doc_id"), F.col("b").alias("head"))
    size = first.groupBy(F.col("b").alias("head")).agg(F.count("*").alias("members"))
    placed = lists.join(groups, "doc_id", "left").join(heads, "doc_id", "left").select(
        "value", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("known"), F.coalesce("head", "doc_id").alias("head")
    ).join(size, "head", "left").withColumn("rank", F.struct(F.coalesce("members", F.lit(0)), "head"))
    placed = scratch_table(placed, "placed")
    ends = [f(c).alias(f"{name}_{c}") for c in ("known", "n_shingles") for name, f in (("least", F.min), ("most", F.max))]
    present = placed.groupBy("value", F.col("rank").alias("host")).agg(*ends)
    n = F.col("n_shingles")
    possible = (
        (F.col("host") > F.col("rank")) & (F.col("host.head") != F.col("doc_id"))
        & ((F.col("least_known") != F.col("known")) | (F.col("most_known") != F.col("known")))
        & (100 * n >= SIMILAR * F.col("least_n_shingles")) & (100 * F.col("most_n_shingles") >= SIMILAR * n)
    )
    mixed = present.groupBy("value").agg(F.count("*").alias("families")).filter("families > 1").select("value")
    x, y = placed.join(mixed, "value").alias("x"), present.alias("y")
    return x.join(y, (F.col("x.value") == F.col("y.value")) & possible).select(F.col("doc_id").alias("a"), F.col("host.head").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document ``n_shingles``, its ``component_id`` and whether it is ``kept``: the component's smallest id."""
    docs = one_text_per_id(docs).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    sketches = scratch_table(
        docs.mapInArrow(_sketches, "doc_id long, n_shingles long, low long, high long, sketch array<long>"), "sketches"
    )
    same = ["low", "high", "n_shingles"]
    firsts = sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    classes = firsts.select(F.col("class_id").alias("doc_id")).join(sketches.select("doc_id", "n_shingles", "sketch"), "doc_id")
    lists = scratch_table(_inverted_lists(classes), "sketch_lists")
    first = scratch_table(_compared(_first_pairs(lists), docs), "first_pairs")
    peculiar = scratch_table(_peculiar(first), "peculiar")
    families = scratch_table(_families(first, peculiar), "families")
    links = _linked(first, F.size("differences")).unionByName(_central_links(families))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    guests = scratch_table(_compared(_guests(lists, first, groups), docs), "guests")
    families = scratch_table(_families(first.unionByName(guests), peculiar), "families")
    links = links.unionByName(_central_links(families)).unionByName(_related_links(families, groups))
    found = connected_components(links).withColumnRenamed("node", "class_id")
    component: Column = F.coalesce("component", "class_id", "doc_id")
    named = lambda c: F.nullif(c, F.lit(NO_ID))
    return (
        sketches.select("doc_id", *same).join(firsts, same, "left").join(found, "class_id", "left")
        .select(
            named(F.col("doc_id")).alias("doc_id"), "n_shingles", named(component).alias("component_id"),
            (F.col("doc_id") == component).alias("kept"),
        )
    )


def near_dedup_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_documents(spark, root))
