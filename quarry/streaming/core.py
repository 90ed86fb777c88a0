"""Structured Streaming plumbing: table sources, exactly-once epoch sinks, work folders.

Stateful results (per-key aggregates) are emitted in update mode through
``foreachBatch``: every micro-batch writes its updated keys to a folder named
after its epoch id, overwriting that folder if the epoch is replayed after a
failure.  With the query checkpoint this gives exactly-once output across
stops and restarts, and the current table is "the row of the newest epoch per
key", a plain aggregation over the written folders.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.tables import apply_query_conf, table_path
from quarry.session import checkpoint_dir

# Partition column of epoch folders (a leading underscore would hide the folders).
EPOCH_COL = "sink_epoch"
DAY_COL = "sink_day"


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A pipeline table as a streaming source of its (append-only) files."""
    apply_query_conf(spark)
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    # A table stored as a single file: watch its folder, admitting only that file.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the cluster's shared checkpoint folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster spark.checkpoint.dir must name shared storage; only a local
    session without that setting gets a private folder of its own."""
    base = checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming jobs")
        base = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def epoch_writer(out_path: str):
    """foreachBatch function: write the batch to <out>/sink_epoch=<id>, replay-safe."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/{EPOCH_COL}={epoch_id}")
    return write


def new_rows_writer(out_path: str, key: str, event_time: str):
    """foreachBatch function: write the batch's rows whose key no earlier epoch has, replay-safe.

    Repeats of a row share its event time, so only the stored rows of the batch's own days are compared, however old they are.
    The rows of a day are brought together before they are written, or else every task would write a small file for every day;
    a day with very many rows is still split between tasks."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.dropDuplicates([key]).withColumn(DAY_COL, F.to_date(event_time)).persist()
        try:
            days = [r[0] for r in rows.select(DAY_COL).distinct().collect()]
            stored = read_epochs(batch.sparkSession, out_path, rows.schema).filter((F.col(EPOCH_COL) < epoch_id) & F.col(DAY_COL).isin(days))
            new = rows.join(stored.select(key), key, "left_anti").select(rows.columns)
            new.hint("rebalance", F.col(DAY_COL)).write.mode("overwrite").partitionBy(DAY_COL).parquet(f"{out_path}/{EPOCH_COL}={epoch_id}")
        finally:
            rows.unpersist()
    return write


def start_stream(df: DataFrame, writer, checkpoint: str, available_now: bool = True, processing_time: str = "30 seconds") -> StreamingQuery:
    """Run a stream into a foreachBatch function."""
    w = df.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)).start()


def read_epochs(spark: SparkSession, out_path: str, schema) -> DataFrame:
    """All epoch folders of a sink (an empty table when nothing was written)."""
    try:
        full = T.StructType(list(schema.fields) + [T.StructField(EPOCH_COL, T.LongType())])
        return spark.read.schema(full).parquet(out_path)
    except AnalysisException:
        return spark.createDataFrame([], T.StructType(list(schema.fields) + [
            T.StructField(EPOCH_COL, T.LongType())]))


def latest_per_key(spark: SparkSession, out_path: str, keys: list[str], schema) -> DataFrame:
    """Current table: per key, the row written by the newest epoch."""
    df = read_epochs(spark, out_path, schema)
    cols = [c for c in df.columns if c not in keys and c != EPOCH_COL]
    latest = F.max_by(F.struct(*cols), F.col(EPOCH_COL))
    return df.groupBy(*keys).agg(latest.alias("__row")).select(*keys, "__row.*")


def all_epochs(spark: SparkSession, out_path: str, schema) -> DataFrame:
    return read_epochs(spark, out_path, schema).drop(EPOCH_COL)


def start_update_stream(agg: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Run an aggregating stream in update mode into epoch folders."""
    w = (agg.writeStream.outputMode("update").foreachBatch(epoch_writer(out_path))
            .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "30 seconds")
    return w.start()


def start_append_stream(df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Run a stream into epoch folders (append semantics, replay-safe)."""
    w = df.writeStream.foreachBatch(epoch_writer(out_path)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "30 seconds")
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
