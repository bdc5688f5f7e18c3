"""Token ids of a corpus in ORC files, ordered by document.

Each document is one row; ORC packs its ids with integer run-length encoding.
Row indexes and a Bloom filter on ``doc_id`` let a reader skip the stripes that
can't hold a wanted document, and stripes are read in parallel. A row also holds
its position within the rows that its writing task handled (``part``,
``part_start``), from which the position in the whole corpus follows.

Null texts count as empty: such a document holds the end id alone. Rows that
repeat a ``doc_id`` are folded into one (see ``corpus.one_text_per_id``); an empty
table gives an empty store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.corpus import byte_blocks, one_text_per_id, read_documents
from wardstat.llm.tokens import encode_with_end, tokenizer_path
from wardstat.session import run_dir

END_ID = 2
SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text and write the ids to ``path`` in ascending ``doc_id`` order.

    Texts are range-partitioned before they are encoded, as text is smaller than its ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for block in byte_blocks(batches):
            ids, offsets = encode_with_end(tokenizer_file, block.column("text"), end_id)
            n = block.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(np.full(n, part, np.int32)),
                    pa.array(written + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                ],
                ["doc_id", "part", "part_start", "n_tokens", "ids"],
            )
            written += int(offsets[-1])

    ordered = one_text_per_id(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(encode, SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .orc(path)
    )


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored rows with ``start``, the number of ids before each document in the corpus.

    With ``doc_ids`` only these documents are read; the filter reaches the ORC reader,
    which skips files, stripes and row groups by their statistics and Bloom filters.
    """
    stored = spark.read.schema(SCHEMA).orc(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("base"))
    if doc_ids is not None:
        stored = stored.filter(F.col("doc_id").isin(doc_ids))
    # One small row for each task that wrote, so the ids themselves stay where they were read.
    return stored.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def token_digests(stored: DataFrame) -> DataFrame:
    """Per document its place, size and the CRC-32 of its ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")
            bounds = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return stored.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_store_query(spark: SparkSession, root: str) -> DataFrame:
    """Store the ids of all documents and return the digest of what the files hold."""
    path = run_dir(spark, "token_store")
    write_token_store(read_documents(spark, root), path, tokenizer_path("byte_bpe_50k.json"))
    return token_digests(read_token_store(spark, path))
