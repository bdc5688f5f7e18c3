"""Text embeddings computed on executors.

``hashed_embedding`` is a lexical encoder written as column expressions:
every token gets a fixed pseudo-random sign vector (bit j of one seeded
64-bit hash gives the sign of dimension j), a window of up to
``max_tokens`` tokens is mean-pooled over its real tokens only (no
padding), and a text's vector is the mean of its windows, so the whole
text counts. The result is L2-normalised.

``model_embedding`` runs a caller-supplied batch encoder through
``predict_batch_udf`` with the same window-and-pool rule; the encoder is
loaded once per Python worker and fed Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.functions.columns import word_tokens

MAX_TOKENS = 128
DIM = 32


def hashed_embedding(df: DataFrame, id_col: str, text_col: str, dim: int = DIM, max_tokens: int = MAX_TOKENS,
                     seed: int = 42, alias: str = "embedding") -> DataFrame:
    """(id, embedding) for every row with at least one token; others get no row."""
    if dim > 64:
        raise ValueError("hashed_embedding supports at most 64 dimensions")
    toks = df.select(id_col, F.posexplode(word_tokens(text_col)).alias("pos", "tok"))
    h = F.xxhash64(F.lit(seed), F.col("tok"))
    comps = [(F.shiftrightunsigned(h, j).bitwiseAND(F.lit(1)) * 2 - 1).cast("double").alias(f"_e{j}") for j in range(dim)]
    per_token = toks.select(id_col, F.floor(F.col("pos") / max_tokens).alias("_w"), *comps)
    windows = per_token.groupBy(id_col, "_w").agg(*[F.avg(f"_e{j}").alias(f"_e{j}") for j in range(dim)])
    texts = windows.groupBy(id_col).agg(*[F.avg(f"_e{j}").alias(f"_e{j}") for j in range(dim)])
    vec = F.array(*[F.col(f"_e{j}") for j in range(dim)])
    return texts.select(id_col, _unit(vec).alias(alias))


def _unit(vec: Column) -> Column:
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(vec, lambda x: x / norm)).otherwise(vec)


def model_embedding(
    df: DataFrame,
    id_col: str,
    text_col: str,
    make_encoder: Callable[[], Callable[[np.ndarray], np.ndarray]],
    dim: int,
    max_tokens: int = MAX_TOKENS,
    batch_size: int = 64,
    alias: str = "embedding",
) -> DataFrame:
    """Embed text windows with a caller's encoder and mean-pool the windows per row.

    ``make_encoder`` returns a function from an array of window texts to a
    (n, dim) array; it is called once per worker. Windows hold up to
    ``max_tokens`` whitespace tokens, so no text is cut short.
    """
    encode = predict_batch_udf(make_encoder, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size, input_tensor_shapes=None)
    toks = df.select(id_col, F.posexplode(F.split(F.trim(F.col(text_col)), r"\s+")).alias("pos", "tok")).where(F.col("tok") != "")
    windows = toks.groupBy(id_col, F.floor(F.col("pos") / max_tokens).alias("_w")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "tok"))), lambda s: s["tok"]), " ").alias("_text")
    )
    vecs = windows.withColumn("_v", encode(F.col("_text")))
    exploded = vecs.select(id_col, F.posexplode("_v").alias("_j", "_x"))
    means = exploded.groupBy(id_col, "_j").agg(F.avg("_x").alias("_x"))
    return means.groupBy(id_col).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_j", "_x"))), lambda s: s["_x"]).alias(alias)
    )
