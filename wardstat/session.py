"""Session settings and shared output locations.

Every job in this package is a function of DataFrames; this module only
builds a session with the settings the jobs assume (UTC clock, adaptive
execution) and names the shared folders that jobs write into.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "wardstat.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "wardstat",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Times are naive in the data, so the session clock is UTC and a parsed
    timestamp keeps its wall-clock value. Adaptive execution coalesces small
    shuffle partitions and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Keep small shuffles on several cores: row-heavy steps (regexes, hashing,
        # combinations) are CPU-bound even when their input is a few megabytes.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Streaming de-duplication keeps every id seen: keep that state on disk.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    It comes from ``spark.checkpoint.dir`` (or the context's own setting).
    Jobs never invent a machine-local folder; a session without one is a
    configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def output_dir(spark: SparkSession, job: str) -> str:
    """Folder for a job's written tables.

    ``wardstat.output.dir`` names the shared output root; without it the
    output goes under the checkpoint folder, which is shared by definition.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/wardstat-output"
    return f"{root.rstrip('/')}/{job}"


def dataset_dir(spark: SparkSession, job: str, root: str) -> str:
    """Output folder of a job for one input folder and library version, stable across reruns.

    The version is part of the path, so outputs written by another version
    of the jobs (models, tables) are never picked up as if they were current.
    """
    from wardstat import __version__

    slug = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:12]
    return output_dir(spark, f"{job}/v{__version__}-{slug}")


def fitted_dir(spark: SparkSession, job: str, root: str, *tables: str) -> str:
    """Like ``dataset_dir``, and for the present files of the input tables: what was fitted before a table changed isn't found again.

    The files are told apart by path, size and time of change, which Spark lists without reading them.
    """
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    state = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("hash")).first()
    return f"{dataset_dir(spark, job, root)}/{state['n']}-{(state['hash'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (its tables stay for inspection)."""
    return f"{output_dir(spark, job)}/run-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
