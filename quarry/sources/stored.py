"""Tables that several jobs derive from the same inputs, written once for all of them."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.streaming.core import shared_dir


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Changes when one of the tables changes: its place, size, number of files or time of change."""
    facts = []
    for path in paths:
        at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        total = fs.getContentSummary(at)
        facts.append((path, total.getLength(), total.getFileCount(), fs.getFileStatus(at).getModificationTime()))
    return hashlib.sha256(repr(facts).encode()).hexdigest()[:24]


def stored_once(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``build`` makes from ``inputs``, read from the shared checkpoint folder if an earlier job left it there.

    It is written under a name of its own and then renamed, so other jobs see all of it or nothing."""
    path = f"{shared_dir(spark)}/{name}-{fingerprint(spark, inputs)}"
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = jvm.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm.Path(path)):
        new = f"{path}-{uuid.uuid4().hex}"
        build().write.parquet(new)
        if not fs.exists(jvm.Path(path)):
            fs.rename(jvm.Path(new), jvm.Path(path))
    return spark.read.parquet(path)
