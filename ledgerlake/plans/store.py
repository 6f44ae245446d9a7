"""Path-based Parquet store for the bronze, silver, gold and audit layers.

A table lives at ``<root>/<layer>/<table>``. Writes replace a table whole;
Spark's commit protocol writes the ``_SUCCESS`` marker only after every task
committed, so a table without it was stopped part-way and is never read as
input by a later layer.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold", "audit")
COMPRESSION = "zstd"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or was not completely written."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from the session (``spark.checkpoint.dir``). Only a local session
    without that setting gets a fresh temporary folder of its own; a cluster
    session without it is an error, since machine-local folders are not
    visible to every executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder for one run's output."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written to a fresh folder and read back, so that later steps neither
    compute it again nor depend on one executor."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


class Store:
    """Layered Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Next audit log_id once known; a store object has one writer.
        self._next_log_id: int | None = None

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def is_complete(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table) + "/_SUCCESS")

    def complete_parts(self, layer: str, table: str) -> list[str]:
        """Names of the completely written folders inside a table's folder."""
        pattern, fs = _hadoop_path(self.spark, self.path(layer, table) + "/*/_SUCCESS")
        return sorted(s.getPath().getParent().getName() for s in fs.globStatus(pattern) or [])

    def write(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite") -> str:
        """Write a table whole (or append), returning its path."""
        target = self.path(layer, table)
        df.write.mode(mode).parquet(target, compression=COMPRESSION)
        return target

    def register(self, layer: str, table: str, schema_prefix: str = "") -> str:
        """Expose a completely written table in the session catalog as
        ``<prefix><layer>.<table>`` (an external Parquet table over the stored
        folder), creating the layer schema when absent. An existing table of
        that name is only refreshed, never dropped. Returns the name."""
        if not self.is_complete(layer, table):
            raise IncompleteTableError(f"{layer}.{table} is missing or incomplete")
        schema = f"{schema_prefix}{layer}"
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{self.root}/{layer}'")
        name = f"{schema}.{table}"
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(name, path=self.path(layer, table), source="parquet")
        return name

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a completely written table; missing or partial tables raise."""
        if not self.is_complete(layer, table):
            raise IncompleteTableError(f"{layer}.{table} is missing or incomplete")
        return self.spark.read.parquet(self.path(layer, table))
