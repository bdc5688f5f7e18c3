"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. Both start
with the same trained dictionary of the ordinary language, so that common text costs the same
with either; each then holds the words that its class uses much more often than the other. A
window of a toxic text gets shorter with the toxic dictionary. How much, over all windows of a
text, a logistic regression turns into a probability.

The labelled texts to learn from are a random sample of at most ``SAMPLE`` rows with at most
``SAMPLE_BYTES`` each; scoring covers whole texts. A word counts once per text and only where it
stands between other neighbours than before, so copies of a text add nothing. With no labels, or
those of one class, every text gets that class' share as its score. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.corpus import read_documents
from wardstat.llm.hashing import mix
from wardstat.llm.language import held_out

SAMPLE, SAMPLE_BYTES = 8000, 1 << 16
WIDTH, STEP = 64, 48
COMMON_BYTES, LEVEL = 4096, 3
#: Standard errors by which a word must be more frequent in a class to count as its own.
DISTINCT = 6.0
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Texts whose words are counted together; it bounds memory, not the result.
TEXTS_AT_ONCE = 250
THRESHOLD = 0.3


def _windows(text: str | None) -> list[bytes]:
    data = (text or "").lower().encode()
    return [data[i : i + WIDTH] for i in range(0, max(len(data) - WIDTH + STEP, 1), STEP)]


def _own_words(texts: list[str], toxic: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Words of toxic and of ordinary texts, the most telling last."""
    known, seen, used = {b"": 0}, np.zeros(1, np.uint64), []
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        rows = [
            np.array([known.setdefault(w, len(known)) for w in text.lower().encode().split()] + [0], np.uint64)
            for text in texts[start : start + TEXTS_AT_ONCE]
        ]
        of, words = start + np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
        places = mix(mix(np.roll(words, 1) * SPREAD + words) * SPREAD + np.roll(words, -1))
        places, first = np.unique(places, return_index=True)
        new = seen[np.minimum(np.searchsorted(seen, places), len(seen) - 1)] != places
        seen = np.sort(np.concatenate([seen, places[new]]), kind="stable")
        first = first[new & (words[first] > 0)]
        used.append(np.unique(of[first] << 32 | words[first].astype(np.int64)))
    used = np.concatenate(used)
    label, used = toxic[used >> 32], used & 0xFFFFFFFF
    in_toxic, in_any = (np.bincount(u, minlength=len(known)) for u in (used[label], used))
    share = toxic.mean()
    gap = (in_toxic - in_any * share) / np.sqrt(np.maximum(in_any, 1) * share * (1 - share))
    excess = {word: gap[i] if in_any[i] >= 5 else 0.0 for word, i in known.items() if i}
    ranked = sorted(excess, key=lambda w: (abs(excess[w]), w))
    return [w for w in ranked if excess[w] > DISTINCT], [w for w in ranked if excess[w] < -DISTINCT]


def _common_part(windows: list[bytes]) -> bytes:
    """A trained dictionary of ordinary windows, or the windows themselves if they are too few to train one."""
    try:
        return zstandard.train_dictionary(COMMON_BYTES, windows, k=16, d=6, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(windows)[-COMMON_BYTES:]


@dataclass
class ToxicityModel:
    """``dictionaries``: ordinary and toxic; ``weights``: of the regression, the constant first."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text: largest and second largest gain, mean of gains above noise, log of the number of windows."""
        ordinary, toxic = (
            zstandard.ZstdCompressor(
                level=LEVEL, write_content_size=False,
                dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            )
            for d in self.dictionaries
        )
        rows = []
        for text in texts:
            gains = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in _windows(text)], float)
            top = np.sort(gains)[::-1]
            rows.append((1.0, top[0], top[1] if len(top) > 1 else 0.0, np.maximum(gains - 3, 0).mean(), np.log(len(gains))))
        return np.array(rows).reshape(-1, 5)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _regression(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curve, x.T @ (y - p) - ridge * weights)
    return weights


def fit_toxicity_model(labelled: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``sample`` rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1)."""
    rows = labelled.filter("text is not null and toxic is not null").filter(F.octet_length("text") <= SAMPLE_BYTES)
    picked = rows.orderBy(F.xxhash64("doc_id"), "doc_id").select("text", F.col("toxic") == 1).limit(sample).toPandas()
    texts, toxic = picked.iloc[:, 0].tolist(), picked.iloc[:, 1].to_numpy(bool)
    share = toxic.mean() if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel((b" " * 8, b" " * 8), np.array([30.0 if share else -30.0, 0, 0, 0, 0]))
    common = _common_part([w for text, label in zip(texts, toxic) if not label for w in _windows(text)[:: len(texts) // 1000 + 1]])
    own, ordinary = _own_words(texts, toxic)
    model = ToxicityModel(tuple(b" ".join([common, *words, b""]) for words in (ordinary, own)), np.zeros(5))
    model.weights = _regression(model.features(texts), toxic.astype(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic; it replaces a column of this name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(t.as_py() for t in texts))

    return docs.withColumn("score", score(docs["text"].cast("string")))


def toxicity_query(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from labels of those that aren't held out."""
    docs = read_documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").select("doc_id", "toxic").filter(~held_out())
    chosen = labels.filter("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    model = fit_toxicity_model(docs.join(F.broadcast(chosen), "doc_id"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
