"""Catalog tables for the Bronze, Silver and Gold layers.

Each write of a layer table makes a new version, a Parquet folder
``<root>/<name>/version=<time>``, and points the catalog's table at it.  Results
that are still open keep reading the version they began with, and a stop during a
write leaves the earlier version in place: a version counts once Spark has
marked it complete.  Old versions are never deleted here; remove them when no
reader needs them any more.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import unsorted_partitions
from shelfwise.sources.tables import hadoop_path


class LayerStore:
    """Where layer tables live: a root folder and an optional database."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 database: str | None = None) -> None:
        self.spark = spark
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        self.root = (root or warehouse).rstrip("/")
        self.database = database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def of_dataset(self, purpose: str, data_dir: str) -> LayerStore:
        """A store below this one for tables that go on growing from one dataset folder."""
        key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
        return LayerStore(self.spark, f"{self.root}/{purpose}-{key}", self.database)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`" if self.database else f"`{table}`"

    def versions(self, table: str) -> list[str]:
        """Folders of the table's complete versions, oldest first."""
        folder = hadoop_path(self.spark, f"{self.root}/{table}")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        found = [f.getPath() for f in files.listStatus(folder) if f.getPath().getName().startswith("version=")]
        return sorted(p.toString() for p in found if files.exists(hadoop_path(self.spark, f"{p.toString()}/_SUCCESS")))

    def new_version(self, table: str) -> str:
        """A folder for the next version, which counts once Spark has written it completely."""
        return f"{self.root}/{table}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def exists(self, table: str) -> bool:
        """True when a complete version is stored, by this session or an earlier one."""
        return bool(self.versions(table))

    def read(self, table: str) -> DataFrame:
        """The newest complete version; later writes don't change what this result reads."""
        versions = self.versions(table)
        if not versions:
            raise AnalysisException(f"table {table} has not been written under {self.root}")
        return self.spark.read.parquet(versions[-1])

    def write(self, df: DataFrame, table: str, mode: str = "overwrite",
              partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as a new version of the table, or append to the newest one; return a fresh scan.

        The scan reads the stored files, so later steps start from the table
        instead of recomputing the lineage that produced it.
        """
        versions = self.versions(table)
        append = mode == "append" and bool(versions)
        target = versions[-1] if append else self.new_version(table)
        writer = df.write.mode("append" if append else "errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with unsorted_partitions(self.spark):
            writer.parquet(target)
        self._register(table, target)
        return self.read(table)

    def _register(self, table: str, folder: str) -> None:
        """Point the catalog's table at a version, for SQL users; its files stay where they are."""
        name = self.name(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(name.replace("`", ""), path=folder, source="parquet")
        if self.spark.read.parquet(folder).columns and any(c.isPartition for c in self.spark.catalog.listColumns(name.replace("`", ""))):
            self.spark.catalog.recoverPartitions(name)
