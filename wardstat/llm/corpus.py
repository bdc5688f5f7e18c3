"""What the corpus jobs share: the document table, blocks of Arrow rows, scratch tables.

A document is a row ``(doc_id long, text string)``; other columns are ignored
or passed through. The jobs that join on the id need it to be a key, so
``one_text_per_id`` first folds rows that repeat an id. A null id counts as an
id like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.session import run_dir

BLOCK_BYTES = 3 << 20


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of an input folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, typed."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))


def one_text_per_id(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with one row per id; of several texts the greatest one counts.

    The check reads the id column alone; texts are only shuffled when some id repeats.
    """
    docs = texts_of(docs)
    repeated = docs.groupBy("doc_id").count().filter("count > 1")
    return docs if repeated.isEmpty() else docs.groupBy("doc_id").agg(F.max("text").alias("text"))


def scratch_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, which also cuts its lineage."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def large_text(column: pa.Array) -> pa.Array:
    """A text column with 64-bit offsets and nulls as empty texts."""
    return column.cast(pa.large_string()).fill_null("")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a ``large_text`` column end to end, and the offsets of its rows."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of text each; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, large_text(batch.column(at)))
        ends = text_bytes(batch.column(at))[1][1:]
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, in order."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shift + np.arange(total)
