"""Removal of repeated substrings: every byte of a 100-byte string that also starts earlier goes.

The corpus' suffix array would hold one entry per byte. Here a window of 100
bytes is found by its anchor, the 48-byte string in it with the least hash, so equal
windows have equal anchors. An anchor serves a run of about 27 windows.

1. Tasks list anchors with a hash of all bytes that their windows cover. Where that
   hash is known from an earlier place, the whole run repeats. Where only the anchor
   is, some of its windows may repeat, mostly at the edges of copied passages.
2. The windows of these open runs are sorted, text block by text block, by deep-shallow
   suffix sorting. Of equal windows in a block the first is compared with those of
   other blocks by a 96-bit hash.
3. Repeated windows go back to their documents, which are cut and hashed.

A block reports a string once however often it holds it, so that strings in a third of
all documents put only one row per block into one task. "Earlier" is a smaller ``doc_id``
(null first), or an earlier start in the same text. Null texts are empty; rows that
repeat a ``doc_id`` are folded into one (``corpus.one_text_per_id``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.corpus import BLOCK_BYTES, byte_blocks, one_text_per_id, ragged, read_documents, scratch_table, text_bytes
from wardstat.llm.hashing import RangeHasher, mix
from wardstat.llm.suffixes import sort_substrings

LENGTH, ANCHOR = 100, 48
NO_ID = -(1 << 63)
PLACE = (1 << 24) - 1
REPEATED, OPEN, UNKNOWN = 2, 1, 0


def _pieces(block: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Bytes, row offsets, ids, and the position of the first byte in its text; very long texts come in overlapping parts."""
    raw, offsets = text_bytes(block.column("text"))
    ids = block.column("doc_id").to_numpy(zero_copy_only=False)
    if len(raw) <= PLACE:
        yield raw, offsets, ids, 0
        return
    for start in range(0, len(raw), BLOCK_BYTES):
        part = raw[start : start + BLOCK_BYTES + LENGTH - 1]
        yield part, np.array([0, len(part)]), ids, start


def _anchored_runs(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, anchor's hash, hash of all their bytes."""
    starts = ragged(offsets[:-1], np.maximum(np.diff(offsets) - LENGTH + 1, 0))
    if not len(starts):
        return (starts,) * 4
    hasher = RangeHasher(raw)
    place = np.arange(len(raw) - ANCHOR + 1)
    hashes = hasher.ranges(place, place + ANCHOR)
    least = (hashes & np.uint64(~PLACE & (1 << 64) - 1)) | place.astype(np.uint64)
    width, step = 1, LENGTH - ANCHOR + 1
    while width < step:
        shift = min(width, step - width)
        least = np.minimum(least[:-shift], least[shift:])
        width += shift
    anchors = (least[starts] & np.uint64(PLACE)).astype(np.int64)
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    heads = np.flatnonzero(fresh)
    first, size = starts[heads], np.diff(np.append(heads, len(starts)))
    inside = (anchors[heads] - first).astype(np.uint64)
    return first, size, hashes[anchors[heads]], mix(hasher.ranges(first, first + size - 1 + LENGTH) + inside)


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchored runs with what the block alone says of them, as ``sized``: 4 * size + state; neighbouring repeated runs are joined."""
    for batch in byte_blocks(batches):
        for raw, offsets, ids, shift in _pieces(batch.sort_by("doc_id")):
            first, size, anchor, content = _anchored_runs(raw, offsets)
            if not len(first):
                continue
            state = np.full(len(first), REPEATED, np.int8)
            new = np.unique(content, return_index=True)[1]
            new = new[np.argsort(anchor[new], kind="stable")]
            known = np.zeros(len(new), bool)
            known[2:] = anchor[new][2:] == anchor[new][:-2]
            state[new] = np.where(known, OPEN, UNKNOWN)
            row = np.searchsorted(offsets, first, "right") - 1
            joined = np.zeros(len(first), bool)
            joined[1:] = (state[1:] == REPEATED) & (state[:-1] == REPEATED) & (row[1:] == row[:-1])
            heads = np.flatnonzero(~joined)
            size = np.add.reduceat(size, heads)
            first, state, row, anchor, content = (x[heads] for x in (first, state, row, anchor, content))
            spread = state != UNKNOWN
            anchor[spread] = mix(first[spread].astype(np.uint64) + ids[row[spread]].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                    pa.array(ids[row]), pa.array(first - offsets[row] + shift), pa.array((size * 4 + state).astype(np.int32)),
                ],
                ["anchor", "content", "doc_id", "first", "sized"],
            )


def _runs_of(column: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window in the block's bytes, and number of windows, of the runs listed for each row."""
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    runs = column.flatten()
    first, size = (runs.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    return first + np.repeat(offsets[:-1], counts), size


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of the open runs: first ones of their kind with their hash, others as repeated, with ``-1 - first``."""
    for block in byte_blocks(batches):
        block = block.sort_by("doc_id")
        raw, offsets = text_bytes(block.column("text"))
        starts = np.sort(ragged(*_runs_of(block.column("runs"), offsets)))
        order, group = sort_substrings(raw, starts, LENGTH)
        repeated = np.zeros(len(starts), bool)
        repeated[order] = group != np.arange(len(group))
        hasher, middle = RangeHasher(raw), starts + LENGTH // 2
        low = hasher.ranges(starts, starts + LENGTH)
        high = mix(hasher.ranges(starts, middle) * np.uint64(0x9E3779B97F4A7C15) + hasher.ranges(middle, starts + LENGTH))
        row = np.searchsorted(offsets, starts, "right") - 1
        ids = block.column("doc_id").to_numpy(zero_copy_only=False)[row]
        low[repeated] = mix(starts[repeated].astype(np.uint64) + ids[repeated].astype(np.uint64))
        first = starts - offsets[row]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(low.view(np.int64)), pa.array((high >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(ids),
                pa.array(np.where(repeated, -1 - first, first)),
            ],
            ["low", "high", "doc_id", "first"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in byte_blocks(batches):
        raw, offsets = text_bytes(block.column("text"))
        first, size = _runs_of(block.column("runs"), offsets)
        edges = np.bincount(first, minlength=len(raw) + 1) - np.bincount(first + size - 1 + LENGTH, minlength=len(raw) + 1)
        gone = np.cumsum(edges)[:-1] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[offsets[:-1][offsets[:-1] < len(raw)]] = gone[offsets[:-1][offsets[:-1] < len(raw)]]
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        kept, bounds = raw[~gone].tobytes(), np.concatenate([[0], np.cumsum(~gone)])[offsets].tolist()
        texts = [kept[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id"), pa.array(np.diff(offsets)), pa.array(total(gone)), pa.array(total(begins)),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary()),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Per document its size, the bytes and spans removed, and the bytes kept (``kept``, binary) with their SHA-256."""
    docs = one_text_per_id(docs).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    listed = docs.mapInArrow(_list_runs, "anchor long, content long, doc_id long, first long, sized int")
    anchor = Window.partitionBy("anchor")
    seen = F.lag("content").over(anchor.orderBy("content", "doc_id", "first")).eqNullSafe(F.col("content"))
    differ = F.min("content").over(anchor) != F.max("content").over(anchor)
    listed_as = F.col("sized") % 4
    state = F.when(listed_as > UNKNOWN, listed_as).when(seen, REPEATED).when(differ, OPEN).otherwise(UNKNOWN)
    runs = scratch_table(
        listed.select("doc_id", "first", F.floor(F.col("sized") / 4).cast("int").alias("size"), state.cast("int").alias("state")).filter(F.col("state") > UNKNOWN), "repeated_runs"
    )
    gathered = lambda rows: rows.groupBy("doc_id").agg(F.collect_list(F.struct("first", "size")).alias("runs"))
    windows = (
        docs.join(gathered(runs.filter(F.col("state") == OPEN)), "doc_id", "left")
        .filter("runs is not null")
        .mapInArrow(_open_windows, "low long, high int, doc_id long, first long")
    )
    place = F.row_number().over(Window.partitionBy("low", "high").orderBy("doc_id", "first"))
    again = windows.withColumn("place", place).filter("first < 0 or place > 1").select(
        "doc_id", F.when(F.col("first") < 0, -1 - F.col("first")).otherwise(F.col("first")).alias("first"), F.lit(1).alias("size")
    )
    repeated = runs.filter(F.col("state") == REPEATED).select("doc_id", "first", "size").unionByName(again)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = docs.join(gathered(repeated), "doc_id", "left").mapInArrow(_cut, schema)
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def substring_dedup_query(spark: SparkSession, root: str) -> DataFrame:
    """What substring deduplication removes from every document."""
    return remove_repeated_substrings(read_documents(spark, root)).drop("kept")
