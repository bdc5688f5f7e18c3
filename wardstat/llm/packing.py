"""Packing of documents into training sequences of several context sizes.

A document is encoded and cut into full windows of the largest context; the
rest goes to the smallest context that holds it. Windows are then filled from
the longest rest down: what a window lacks comes from the longest shorter rests
that fit, and the last gap is closed by cutting one. So every window is exactly
full. What remains at the end of a task is cut at powers of two, which are valid
sequence lengths of their own. Sequences of one length are dealt into step
groups that hold equally many ids, so that all training steps cost alike.

Null texts count as empty and give the end id alone. Repeated rows are packed as
often as they occur. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wardstat.llm.corpus import byte_blocks, ragged, read_documents, texts_of
from wardstat.llm.tokens import encode_with_end, tokenizer_path

CONTEXTS = (256, 512, 1024, 2048)
END_ID = 1
STEP_TOKENS = 1 << 16
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step_id long, ids array<int>"
)

Piece = tuple[int, int, int]


def fill_windows(counts: list[int], contexts: tuple[int, ...] = CONTEXTS) -> Iterator[tuple[int, list[Piece]]]:
    """Sequences for documents of ``counts`` ids each, as ``(length, pieces)``.

    A piece is ``(length, document, start)``. The lengths of a sequence's pieces add up
    to its own, which is one of ``contexts`` or, for the last ids, a power of two.
    """
    largest = contexts[-1]
    rests: list[Piece] = []
    for doc, n in enumerate(counts):
        whole = n - n % largest
        for start in range(0, whole, largest):
            yield largest, [(largest, doc, start)]
        if n > whole:
            rests.append((n - whole, doc, whole))
    rests.sort()
    left: list[Piece] = []
    while rests:
        pieces = [rests.pop()]
        size = next(c for c in contexts if c >= pieces[0][0])
        gap = size - pieces[0][0]
        while gap and rests:
            fits = bisect_right(rests, (gap, len(counts), 0))
            length, doc, start = rests.pop(max(0, fits - 1))
            taken = min(length, gap)
            pieces.append((taken, doc, start))
            if length > taken:
                insort(rests, (length - taken, doc, start + taken))
            gap -= taken
        if gap:
            left = pieces
        else:
            yield size, pieces
    while left:
        size = 1 << (sum(p[0] for p in left).bit_length() - 1)
        pieces, room = [], size
        while room:
            length, doc, start = left.pop(0)
            taken = min(length, room)
            pieces.append((taken, doc, start))
            if length > taken:
                left.insert(0, (length - taken, doc, start + taken))
            room -= taken
        yield size, pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = END_ID,
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = STEP_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of all documents with their sequence, place in it, context size and step group.

    Each task packs the documents it reads, block by block, so no ids are shuffled and
    memory stays bounded. ``with_ids=False`` leaves the ids themselves out of the result.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 32
        sequence, filled = 0, Counter()
        for block in byte_blocks(batches):
            ids, offsets = encode_with_end(tokenizer_file, block.column("text"), end_id)
            counts = np.diff(offsets)
            rows = []
            for size, pieces in fill_windows(counts.tolist(), contexts):
                step = filled[size] * size // step_tokens
                filled[size] += 1
                offset = 0
                for length, doc, start in pieces:
                    rows.append((doc, start, length, base + sequence, offset, size, base + (size.bit_length() << 26) + step))
                    offset += length
                sequence += 1
            doc, start, length, seq, offset, size, step = np.array(rows, np.int64).T
            at = offsets[doc] + start
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            columns = [
                block.column("doc_id").take(pa.array(doc)), start, length, np.array(sums, np.int64), counts[doc], seq, offset,
                size.astype(np.int32), step,
            ]
            if with_ids:
                bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids[ragged(at, length)])))
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    schema = SCHEMA if with_ids else SCHEMA.removesuffix(", ids array<int>")
    names = [column.split()[0] for column in schema.split(", ")]
    return texts_of(docs).mapInArrow(pack, schema)


def packing_query(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 ids and return the pieces."""
    return pack_documents(read_documents(spark, root), tokenizer_path("word_bpe_49k.json"), with_ids=False)
