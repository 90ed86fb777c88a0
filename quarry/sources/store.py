"""A folder of writable pipeline tables with idempotent appends.

Appends are keyed: rows whose key already exists are skipped, so a rerun of
a job (or a retried task) never adds a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """The table, or None before its first finished append.  Looked up through Hadoop's
        file system API, so the store works on any storage Spark can write to."""
        done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/_SUCCESS")
        fs = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return self.spark.read.parquet(self.path(name)) if fs.exists(done) else None

    def append(self, name: str, rows: DataFrame, keys: list[str]) -> int:
        """Append rows whose key is not in the table yet; returns how many."""
        current = self.read(name)
        new = rows if current is None else rows.join(current.select(*keys), keys, "left_anti")
        new = new.persist()
        try:
            n = new.count()
            if n or current is None:
                new.write.mode("append").parquet(self.path(name))
            return n
        finally:
            new.unpersist()
