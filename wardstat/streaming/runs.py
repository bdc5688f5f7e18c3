"""Reading tables as streams and running restartable stream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardstat.session import dataset_dir, is_folder
from wardstat.sources.tables import SCHEMAS, table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, root: str, table: str, files_per_trigger: int | None = None, name: str | None = None) -> DataFrame:
    """A table under ``root`` read as a stream, with the declared schema.

    A table stored as a folder is read with whatever files arrive in it; a single file is
    found by its name, which may be a glob.
    """
    name = name or table
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(root, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def job_paths(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    """Output and checkpoint of a job, the same for every run over an input folder, so that a run goes on where the last one ended."""
    base = dataset_dir(spark, job, root)
    return f"{base}/out", f"{base}/checkpoint"


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
