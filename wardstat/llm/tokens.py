"""Token ids of whole texts with a public tokenizer file, fast on repeated words.

Both kinds of tokenizer used here split a text before every run of white
space, and between a letter and a digit or sign, so the pieces between such points can be
encoded on their own. A block of texts is cut there without copying, each distinct piece is encoded once, and
the ids are put together again with NumPy. Results equal those of encoding
every text by itself.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardstat.llm.corpus import ragged, text_bytes

MAX_KNOWN_PIECES = 1_000_000
#: Pieces given to the tokenizer at once: what it returns for each takes many times the memory of its ids.
LEARNED_AT_ONCE = 2_000
ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
#: Digits and signs. An apostrophe stays with its word: both tokenizers know endings such as ``'s``.
AFTER_LETTER = (np.arange(256) > 32) & (np.arange(256) < 127) & ~LETTER & (np.arange(256) != ord("'"))
#: White space outside ASCII: texts with it are encoded in one piece.
WIDE_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the ``TOKENIZER_DIR`` variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes blocks of texts and remembers the ids of the pieces it has met.

    A worker keeps its encoder while it does other work, so pieces and ids lie in Arrow and
    NumPy arrays, which take a fraction of the memory of Python objects.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        ids, lengths = [self.ids], [self.lengths]
        for start in range(0, len(pieces), LEARNED_AT_ONCE):
            part = pieces.slice(start, LEARNED_AT_ONCE).to_numpy(zero_copy_only=False).tolist()
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        self.known = pa.concat_arrays([self.known, pieces])
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each (``texts``: from ``large_text``)."""
        raw, offsets = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        space = ASCII_SPACE[raw]
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-1] = (space[1:] & ~space[:-1]) | (AFTER_LETTER[raw[1:]] & LETTER[raw[:-1]])
        for i in np.flatnonzero(pc.match_substring_regex(texts, WIDE_SPACE).to_numpy(zero_copy_only=False)):
            cut[offsets[i] : offsets[i + 1]] = False
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(raw))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary
        if len(self.known) + len(distinct) > MAX_KNOWN_PIECES:
            self._forget()
        met = pc.index_in(self.known, value_set=distinct).fill_null(-1).to_numpy()
        places = np.full(len(distinct), -1)
        places[met[met >= 0]] = np.flatnonzero(met >= 0)
        new = np.flatnonzero(places < 0)
        places[new] = len(self.known) + np.arange(len(new))
        self._learn(distinct.take(pa.array(new)))
        rows = places[coded.indices.to_numpy()]
        lengths = self.lengths[rows]
        ids = self.ids[ragged(self.starts[rows], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(before[np.searchsorted(bounds, offsets)])


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker and file, so that later tasks profit from known pieces."""
    return PieceEncoder(path)


def encode_with_end(path: str, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``PieceEncoder.encode``, with ``end_id`` after each text; returns ids and row offsets."""
    ids, counts = piece_encoder(path).encode(texts)
    offsets = np.concatenate([[0], np.cumsum(counts + 1)])
    out = np.full(offsets[-1], end_id, np.int32)
    out[ragged(offsets[:-1], counts)] = ids
    return out, offsets
