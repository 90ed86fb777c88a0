"""Shuffle large numpy tables by key without a Spark row for each of their records.

A map task sorts the records of one slice of text by bucket and emits one binary
row per bucket.  Spark shuffles these rows, and a reduce task gets all records
of its keys as one array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def packed_rows(records: np.ndarray, buckets: int) -> pa.RecordBatch | None:
    """Rows (bucket, records) for a structured array whose field ``key`` is an evenly spread 64-bit hash."""
    if not len(records):
        return None
    bucket = (records["key"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    ends = np.append(starts[1:], len(bucket))
    records = records[order]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[starts].astype(np.int32)), pa.array([records[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
        names=["bucket", "records"])


def by_number(rows: DataFrame, n: int, column: str) -> DataFrame:
    """Shuffle the rows to ``n`` partitions, each to the one that ``column`` numbers from 0.

    Hashes of so few numbers would leave a third of the partitions empty and send the rows of several numbers to others."""
    return rows.repartitionById(n, column)


def reduce_packed(rows: DataFrame, dtype: np.dtype, function: Callable[[np.ndarray], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to all records of each shuffle partition; equal keys are in the same partition."""
    n = partitions(rows)

    def run(batches):
        parts = [np.frombuffer(r.as_buffer(), dtype) for batch in batches for r in batch.column(0)]
        if parts:
            yield from function(np.concatenate(parts))
    return by_number(rows, n, "bucket").select("records").mapInArrow(run, schema)
