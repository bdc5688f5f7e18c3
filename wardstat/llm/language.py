"""Language identification with multinomial naive Bayes over hashed character n-grams.

Counts of n-grams per language come from all labelled texts; tasks add them up
in arrays before anything is shuffled. The log-probability matrix has a fixed
number of buckets per language, so it can be broadcast, and whole texts are
scored block by block in NumPy.

A text that is null or has no letter gets ``und`` and score 0, as does every
text if there is nothing to learn from. Texts without a label aren't learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.corpus import byte_blocks, read_documents, text_bytes

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
#: Bytes of text scored at once; the weights found for them take many times as much.
BLOCK = 1 << 19
UNKNOWN = "und"
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that nothing is learned from, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts, with one space for any ASCII non-letter, and the offsets."""
    raw, offsets = text_bytes(pc.utf8_lower(texts))
    codes = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).copy()
    codes[(codes < 97) | ((codes > 122) & (codes < 128))] = 32
    heads = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return codes, heads[offsets]


def _ngrams(codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per order the bucket of the n-gram at each position, and which ones lie within one text."""
    for n in ORDERS:
        mixed = np.full(len(codes), n * 0x165667B1, np.uint32)
        inside = np.ones(len(codes), bool)
        for i in range(n):
            mixed[: len(codes) - i] += codes[i:] * FACTORS[i]
            mixed ^= mixed >> np.uint32(15)
            if i:
                inside[np.maximum(offsets[1:] - i, offsets[:-1])[np.diff(offsets) > 0]] = False
        mixed *= np.uint32(0x2C1B3C6D)
        yield (mixed >> np.uint32(17)).astype(np.int32), inside


@dataclass
class LanguageModel:
    """``weights``: per bucket and language the log-probability, less the bucket's mean."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        codes, offsets = _characters(texts)
        rows = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False))
        if not len(rows) or not self.languages:
            return names, scores
        sums = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets))
        for buckets, inside in _ngrams(codes, offsets):
            found = self.weights[buckets]
            found[~inside] = 0
            sums[filled] += np.add.reduceat(found, offsets[filled], axis=0)
        sums = sums[rows] + self.priors
        best = sums.argmax(axis=1)
        scores[rows] = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        for row, k in zip(rows, best):
            names[row] = self.languages[k]
        return names, scores


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows where both are present."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in byte_blocks(batches, size=BLOCK):
            codes, offsets = _characters(block.column("text"))
            coded = block.column("lang").dictionary_encode()
            names, label = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            of_char = np.repeat(label, np.diff(offsets)).astype(np.int64) * BUCKETS
            grams = np.zeros(len(names) * BUCKETS, np.int64)
            for buckets, inside in _ngrams(codes, offsets):
                grams += np.bincount((of_char + buckets)[inside], minlength=len(grams))
            for k, name in enumerate(names):
                total = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                total[:-1] += grams[k * BUCKETS : (k + 1) * BUCKETS]
                total[-1] += int((label == k).sum())
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])

    rows = labelled.select("text", "lang").dropna().mapInArrow(count, "lang string, bucket long, n long")
    counts = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    grams = table[:-1] + SMOOTHING
    logs = np.log(grams / grams.sum(axis=0))
    return LanguageModel(languages, np.log(table[-1] / table[-1].sum()), (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for block in byte_blocks([pa.RecordBatch.from_arrays([texts], ["text"])], size=BLOCK):
            found, score = shared.value.predict(block.column(0))
            names += found
            scores.append(score)
        scores = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    kept = [docs[c] for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict(docs["text"].cast("string")).alias("__language")).select(
        *(c for c in docs.columns if c not in ("lang_pred", "score")), "__language.*"
    )


def language_query(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those that aren't held out."""
    docs = read_documents(spark, root)
    model = fit_language_model(docs.filter(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
