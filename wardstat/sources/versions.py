"""Tables that grow by batches and keep their earlier versions readable.

A version is a list of data folders, none of which is ever written again. A batch goes to a new folder first; then the
list of the new version is written beside the others. Only a list that was written to its end counts, so a stopped run
leaves the version before it in force, and whoever reads a version goes on reading the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardstat.session import list_children, path_exists


class VersionedTable:
    """The table under ``path``; it needn't exist yet."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _list(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}"

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        started = sorted(int(name) for name in list_children(self.spark, f"{self.path}/versions") if name.isdigit())
        return [v for v in started if path_exists(self.spark, f"{self._list(v)}/_SUCCESS")]

    def folders(self, version: int | None = None) -> list[str]:
        """Data folders of a version, by default the newest."""
        versions = self.versions()
        if not versions:
            return []
        rows = self.spark.read.schema("folder string").json(self._list(versions[-1] if version is None else version)).collect()
        return sorted(r["folder"] for r in rows)

    def read(self, version: int | None = None) -> DataFrame:
        folders = [f"{self.path}/{name}" for name in self.folders(version)]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame, replace: bool = False) -> DataFrame:
        """Write ``rows`` as a new version, beside the rows of the newest one or in their place, and return it.

        Two runs that add at the same time write the same version number; the second one fails and can be
        repeated.
        """
        kept = [] if replace else self.folders()
        versions = [int(name) for name in list_children(self.spark, f"{self.path}/versions") if name.isdigit()]
        version = max(versions, default=0) + 1
        folder = f"data-{version:08d}-{uuid.uuid4().hex[:8]}"
        rows.select(*self.schema.names).write.parquet(f"{self.path}/{folder}")
        names = self.spark.createDataFrame([(name,) for name in [*kept, folder]], "folder string")
        names.coalesce(1).write.json(self._list(version))
        return self.read(version)
