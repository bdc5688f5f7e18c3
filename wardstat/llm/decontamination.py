"""Benchmark items in documents, found with a bounded number of edits.

Texts are compared in lower case with single spaces. An item of n characters may differ in
n / 20 of them. If it is cut into one piece more than that, at least one piece must
occur unchanged (pigeonhole). One automaton finds all pieces of all items in a pass over
a text; Myers' bit-parallel distance then checks the surroundings of each find.

The items are a query set: they are read in blocks of at most ``BLOCK_ITEMS``, which bounds
what is broadcast, and every block is searched in all documents. Null or blank items and
texts match nothing. Items too short to be cut match as whole words. Repeated items are
reported once.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.corpus import read_documents

CHARS_PER_EDIT = 20
BLOCK_ITEMS = 20_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces around and between words."""
    return " ".join(["", *(text or "").lower().split(), ""])


def least_distance(pattern: str, text: str, most: int) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any substring of ``text`` up to ``most``, and that substring's end; else (most + 1, -1)."""
    size, masks = len(pattern), {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << size - 1
    up, down, distance = full, 0, size
    best, end = most + 1, -1
    for i, c in enumerate(text):
        eq = masks.get(c, 0)
        x = eq | down
        d = ((((x & up) + up) ^ up) | x) & full
        h_up, h_down = (down | ~(d | up)) & full, up & d
        if h_up & top:
            distance += 1
        elif h_down & top:
            distance -= 1
        h_up, h_down = h_up << 1 & full, h_down << 1 & full
        up, down = (h_down | ~(d | h_up)) & full, h_up & d
        if distance < best:
            best, end = distance, i + 1
            if not best:
                break
    return best, end


class ItemSearch:
    """Finds items, given as ``{item_id: text}``, in texts."""

    def __init__(self, items: dict[int, str]):
        self.items, pieces = {}, {}
        for item, text in items.items():
            text = plain(text)
            edits = len(text.strip()) // CHARS_PER_EDIT
            if edits:
                text = text.strip()
            if text.strip():
                self.items[item] = (text, edits)
                for k in range(edits + 1):
                    start, end = len(text) * k // (edits + 1), len(text) * (k + 1) // (edits + 1)
                    pieces.setdefault(text[start:end], []).append((item, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """The items in a text with their edit distance."""
        found, tried = {}, {}
        if not self.items or not text:
            return found
        text = plain(text)
        for end, (length, places) in self.pieces.iter(text):
            for item, offset in places:
                pattern, edits = self.items[item]
                start = end + 1 - length - offset
                if found.get(item, 1) == 0 or tried.get(item) == start:
                    continue
                tried[item] = start
                near = text[max(start - edits, 0) : start + len(pattern) + edits]
                distance = 0 if pattern in near else least_distance(pattern, near, edits)[0]
                if distance <= edits:
                    found[item] = min(distance, found.get(item, distance))
        return found


def item_blocks(benchmark: DataFrame, size: int = BLOCK_ITEMS) -> Iterator[dict[int, str]]:
    """The items (``item_id``, ``text``) in blocks of about ``size``."""
    blocks = benchmark.count() // size + 1
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text")
        yield {row["item_id"]: row["text"] for row in rows.toLocalIterator() if row["item_id"] is not None}


def _items_in(text: Column, shared: Broadcast) -> Column:
    entry = pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])

    @F.arrow_udf("array<struct<item_id: long, distance: int>>")
    def search(texts: pa.Array) -> pa.Array:
        items = ItemSearch(shared.value)
        rows = (items.find(t.as_py()) for t in texts)
        return pa.array([[{"item_id": i, "distance": d} for i, d in sorted(row.items())] for row in rows], pa.list_(entry))

    return search(text.cast("string"))


def leaked_items(text: Column, benchmark: DataFrame) -> Column:
    """Array of (item_id, distance) of the benchmark items in ``text``."""
    context = benchmark.sparkSession.sparkContext
    return F.concat(*(_items_in(text, context.broadcast(items)) for items in item_blocks(benchmark)))


def read_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")


def decontamination_query(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with the edit distance."""
    docs = read_documents(spark, root)
    found = docs.select("doc_id", leaked_items(docs["text"], read_benchmark(spark, root)).alias("items"))
    return found.select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.item_id", "item.distance")
