"""Text vectors from a word-piece encoder.

A text becomes a row of pieces: each word is cut from the left into the longest pieces of the
vocabulary, where pieces inside a word are stored with ``##`` in front. A word that can't be cut to its end
is one unknown piece. The row starts and ends with a mark and is cut at ``max_tokens``; the vector
is the mean over the row. The vocabulary is held as a prefix tree, so one walk
finds the longest piece at a place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TOKENS = 128
#: Longer words count as unknown.
MAX_WORD = 100
#: A vocabulary is part of a model; this bounds what is sent to the tasks.
MAX_PIECES = 250_000
START, END, UNKNOWN, INSIDE = "[CLS]", "[SEP]", "[UNK]", "##"
TOKEN = re.compile("[a-z0-9]+|[.,]")


class PrefixTree:
    """Pieces by their characters; ``None`` in a node holds the number of the piece that ends there."""

    def __init__(self, pieces: dict[str, int]):
        self.root: dict = {}
        for piece, number in pieces.items():
            node = self.root
            for c in piece:
                node = node.setdefault(c, {})
            node[None] = number

    def longest(self, text: str, start: int) -> tuple[int | None, int]:
        """The longest piece in ``text`` from ``start`` on, and where it ends."""
        node, found, end = self.root, None, start
        for i in range(start, len(text)):
            node = node.get(text[i])
            if node is None:
                break
            if None in node:
                found, end = node[None], i + 1
        return found, end


class PieceCutter:
    """Turns texts into piece numbers, and remembers the words it has cut."""

    def __init__(self, pieces: list[str]):
        numbers = {p: i for i, p in enumerate(pieces)}
        self.start, self.end, self.unknown = (numbers[mark] for mark in (START, END, UNKNOWN))
        self.heads = PrefixTree({p: i for p, i in numbers.items() if not p.startswith(INSIDE)})
        self.tails = PrefixTree({p[len(INSIDE) :]: i for p, i in numbers.items() if p.startswith(INSIDE)})
        self.known: dict[str, list[int]] = {}

    def word(self, word: str) -> list[int]:
        pieces, at, tree = [], 0, self.heads
        while at < len(word) <= MAX_WORD:
            piece, at = tree.longest(word, at)
            if piece is None:
                return [self.unknown]
            pieces.append(piece)
            tree = self.tails
        return pieces or [self.unknown]

    def text(self, text: str | None, max_tokens: int = MAX_TOKENS) -> list[int]:
        """Piece numbers with both marks; none for a text without words."""
        found: list[int] = []
        for match in TOKEN.finditer((text or "").lower()):
            word = match[0]
            if word not in self.known:
                if len(self.known) >= MAX_PIECES:
                    self.known.clear()
                self.known[word] = self.word(word)
            found += self.known[word]
            if len(found) >= max_tokens - 2:
                break
        return [self.start, *found[: max_tokens - 2], self.end] if found else []


def piece_embedding(df: DataFrame, id_col: str, text_col: str, encoder: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``(id, embedding)`` of every row; null for a text without a letter, digit, period or comma.

    ``encoder`` has one row per piece: ``piece`` and its ``vector``.
    """
    rows = encoder.select("piece", "vector").limit(MAX_PIECES + 1).collect()
    if len(rows) > MAX_PIECES:
        raise ValueError(f"the vocabulary has more than {MAX_PIECES} pieces")
    rows.sort(key=lambda r: r["piece"])
    shared = df.sparkSession.sparkContext.broadcast(([r["piece"] for r in rows], np.array([r["vector"] for r in rows], np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, vectors = shared.value
        cutter = PieceCutter(pieces)
        for batch in batches:
            cut = [cutter.text(t.as_py(), max_tokens) for t in batch.column(1)]
            counts = np.array([len(c) for c in cut], np.int64)
            sums = np.zeros((len(cut), vectors.shape[1]))
            np.add.at(sums, np.repeat(np.arange(len(cut)), counts), vectors[np.array([p for c in cut for p in c], np.int64)])
            means = (sums / np.maximum(counts, 1)[:, None]).astype(np.float32)
            offsets = pa.array(np.arange(len(cut) + 1) * vectors.shape[1], pa.int32())
            column = pa.ListArray.from_arrays(offsets, pa.array(means.ravel()), mask=pa.array(counts == 0))
            yield pa.record_batch([batch.column(0), column], [id_col, "embedding"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {kind}, embedding array<float>")
