"""Writing job outputs.

Jobs write whole tables with ``overwrite`` so a rerun after a stop replaces
its own output instead of adding rows, then hand back a DataFrame read
from the written files, which also cuts the lineage of long plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    only_written_partitions: bool = False,
) -> str:
    """Write Parquet; with ``only_written_partitions`` an overwrite replaces just the partitions written."""
    writer = df.write.mode(mode)
    if partition_by:
        overwrite = "dynamic" if only_written_partitions else "static"
        writer = writer.option("partitionOverwriteMode", overwrite).partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back with its schema."""
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """CSV export with header, UTF-8, every field quoted, white space kept.

    With every field quoted, empty text and null are both written as
    ``""``; ``read_csv`` reads them back as null.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema, multiline: bool = True) -> DataFrame:
    """Header CSV read with a declared schema; quoted newlines and doubled quotes kept."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
