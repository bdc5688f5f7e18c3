"""Shards that each match the corpus mixture, by proportional stratified interleaving.

Within each source the rows get a seeded random rank; ``(rank - 1/2) / rows of the
source`` spreads every source evenly over 0 to 1. Sorted by that fraction, any
stretch of the corpus holds each source in its overall proportion, so shards are
equal cuts of the sorted rows: their row counts differ by at most one, and so
does each source's share from its expected count, about.

No rank needs a whole source, or the whole corpus, in one task: rows are ranked in
small buckets, and the counts of the buckets before give the offset.

Rows with a null source form a source of their own; repeated rows are dealt like any
others; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.corpus import read_documents

SHARDS = 24
SEED = 20
BUCKET_ROWS = 512


def _ranked(rows: DataFrame, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Add the 1-based rank of each row in its group by (bucket, order), and the group's size ``<name>_of``."""
    rows = rows.withColumn("bucket", bucket)
    counts = rows.groupBy(*group, "bucket").agg(F.count("*").alias("rows"))
    of_group = Window.partitionBy(*group)
    before = of_group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *(F.col(c).alias(f"of_{c}") for c in [*group, "bucket"]),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
        F.sum("rows").over(of_group).alias(f"{name}_of"),
    )
    same = F.col("bucket") == F.col("of_bucket")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    in_bucket = Window.partitionBy(*group, "bucket").orderBy(*order)
    return (
        rows.withColumn("in_bucket", F.row_number().over(in_bucket))
        .join(offsets, same)
        .withColumn(name, F.col("before") + F.col("in_bucket"))
        .drop("bucket", "before", "in_bucket", *(f"of_{c}" for c in [*group, "bucket"]))
    )


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """All columns of ``docs`` in a struct ``row``, with ``shard`` and the gapless ``slot`` in it.

    ``docs`` needs ``doc_id`` and ``source``. The same rows and seed give the same shards.
    """
    total = docs.count()
    rows = docs.select(
        F.struct("*").alias("row"),
        docs["source"].alias("source"),
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(F.lit(seed), docs["doc_id"]).alias("shuffle"),
    )
    buckets = total // BUCKET_ROWS + 1
    ranked = _ranked(rows, ["source"], F.pmod("shuffle", F.lit(buckets)), ["shuffle", "doc_id"], "rank")
    ranked = ranked.withColumn("fraction", (F.col("rank") - 0.5) / F.col("rank_of"))
    wide = total // (4 * BUCKET_ROWS) + 1
    placed = _ranked(
        ranked.withColumn("all", F.lit(0)), ["all"], F.floor(F.col("fraction") * wide),
        ["fraction", "source", "shuffle", "doc_id"], "place",
    )
    place = F.col("place") - 1
    shard = F.floor(place * shards / F.lit(max(total, 1)))
    return placed.select("row", place.alias("place"), shard.alias("shard")).select(
        "row",
        F.col("shard").cast("int").alias("shard"),
        (F.col("place") - F.ceil(F.col("shard") * total / F.lit(shards))).cast("long").alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write the documents to one folder per shard, ordered by slot."""
    dealt = assign_shards(docs, shards, seed).select("row.*", "shard", "slot")
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharding_query(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    docs = read_documents(spark, root)
    text = F.coalesce(docs["text"], F.lit(""))
    sized = docs.select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(sized).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
