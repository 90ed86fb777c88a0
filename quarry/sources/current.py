"""The pipeline tables as the write jobs have left them.

A job's input is the base folder plus everything earlier jobs added to the
store, each row in its newest state, without the rows of deleted runs.  Base
files are never rewritten: state changes and deletions are small tables that
are joined when a table is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.store import TableStore
from quarry.sources.tables import Tables

# States of a run in the order it passes them; decides between changes of one moment.
RUN_STATES = ("CREATED", "RUNNING", "RAW_LOADED", "STAGING_CREATED", "COMPLETED", "FAILED")


def with_newest(rows: DataFrame, changes: DataFrame, key: str, order: Column, columns: list[str]) -> DataFrame:
    """``rows`` with ``columns`` taken from the last change of each key, where there is one."""
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("__new"))
    new = F.col("__new")
    return rows.join(newest, key, "left").select(*[
        F.when(new.isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in rows.columns])


def with_survivors(rows: DataFrame, merged: DataFrame | None, *columns: str) -> DataFrame:
    """``rows`` with the survivor in place of each merged entity in ``columns``."""
    if merged is None:
        return rows
    for column in columns:
        to = merged.select(F.col("entity_id").alias("__merged"), F.col("survivor_id").alias("__survivor"))
        rows = rows.join(to, F.col(column) == F.col("__merged"), "left").select(
            *(F.coalesce("__survivor", c).alias(c) if c == column else c for c in rows.columns))
    return rows


class CurrentTables(Tables):
    """Like ``Tables``, over a base folder and the store that jobs write to."""

    def __init__(self, spark: SparkSession, base_dir: str, store_root: str):
        super().__init__(spark, base_dir)
        self.store = TableStore(spark, store_root)

    def __getattr__(self, name: str) -> DataFrame:
        rows = super().__getattr__(name)
        added, deleted = self.store.read(name), self.store.read("deleted_runs")
        if added is not None:
            rows = rows.unionByName(added, allowMissingColumns=True)
        if deleted is not None and "run_id" in rows.columns:
            rows = rows.join(deleted.select("run_id"), "run_id", "left_anti")
        return rows

    @property
    def file_uploads(self) -> DataFrame:
        files, deleted = self.__getattr__("file_uploads"), self.store.read("deleted_files")
        return files if deleted is None else files.join(deleted.select("file_id"), "file_id", "left_anti").select(files.columns)

    @property
    def raw_records(self) -> DataFrame:
        """Rows of deleted files stay, without their link to the file."""
        rows, deleted = self.__getattr__("raw_records"), self.store.read("deleted_files")
        if deleted is None:
            return rows
        gone = deleted.select(F.col("file_id").alias("gone_id"))
        return rows.join(gone, F.col("file_id") == F.col("gone_id"), "left").select(
            *(F.when(F.col("gone_id").isNull(), F.col(c)).alias(c) if c == "file_id" else F.col(c) for c in rows.columns))

    @property
    def ingestion_runs(self) -> DataFrame:
        runs = self.__getattr__("ingestion_runs")
        events, counts = self.store.read("run_state_changes"), self.store.read("run_counts")
        if events is not None:
            place = F.array_position(F.array(*[F.lit(s) for s in RUN_STATES]), F.col("state"))
            runs = with_newest(runs, events.withColumnRenamed("reason", "error_message"), "run_id",
                               F.struct("changed_at", place), ["state", "error_message"])
            ended = events.filter(F.col("state").isin("COMPLETED", "FAILED")).withColumnRenamed("changed_at", "completed_at")
            runs = with_newest(runs, ended, "run_id", F.col("completed_at"), ["completed_at"])
        if counts is not None:
            runs = with_newest(runs, counts, "run_id", F.col("record_count"), ["file_count", "record_count"])
        return runs

    @property
    def staging_entities(self) -> DataFrame:
        rows = self.__getattr__("staging_entities")
        columns = ["state", "normalization_status", "normalization_run_id", "normalized_at", "normalization_error"]
        for name in ("staging_normalization", "staging_retry_results"):
            changes = self.store.read(name)
            if changes is not None:
                rows = with_newest(rows, changes, "staging_id", F.col("changed_at"), columns)
        return rows

    @property
    def mapping_errors(self) -> DataFrame:
        rows, updates = self.__getattr__("mapping_errors"), self.store.read("mapping_error_updates")
        if updates is None:
            return rows
        return with_newest(rows, updates, "error_id", F.col("retried_at"),
                           ["status", "resolved_at", "resolved_by", "error_message"])

    def survivors(self) -> DataFrame | None:
        """(entity_id, survivor_id) of every entity merged so far."""
        merged = self.store.read("merged_entities")
        return None if merged is None else merged.groupBy("entity_id").agg(F.max_by("survivor_id", "merged_at").alias("survivor_id"))

    @property
    def entity(self) -> DataFrame:
        rows, changes, merged = self.__getattr__("entity"), self.store.read("entity_changes"), self.survivors()
        if changes is not None:
            rows = with_newest(rows, changes, "entity_id", F.col("updated_at"), ["version_number", "updated_at"])
        if merged is None:
            return rows
        gone = merged.select("entity_id", F.lit(True).alias("__gone"))
        changed = {"is_deleted": F.col("is_deleted") | F.col("__gone").isNotNull(),
                   "parent_entity_id": F.when(F.col("parent_entity_id") != F.col("entity_id"), F.col("parent_entity_id"))}
        return with_survivors(rows, merged, "parent_entity_id").join(gone, "entity_id", "left").select(
            *(changed[c].alias(c) if c in changed else c for c in rows.columns))

    @property
    def entity_attribute(self) -> DataFrame:
        rows, ended = self.__getattr__("entity_attribute"), self.store.read("ended_attributes")
        if ended is not None:
            rows = rows.join(ended, "attribute_id", "left").select(*(F.coalesce(c, "ended_on").alias(c) if c == "effective_to" else c for c in rows.columns))
        return with_survivors(rows, self.survivors(), "entity_id")

    @property
    def entity_signal(self) -> DataFrame:
        return with_survivors(self.__getattr__("entity_signal"), self.survivors(), "entity_id")

    @property
    def entity_relationship(self) -> DataFrame:
        return with_survivors(self.__getattr__("entity_relationship"), self.survivors(), "source_entity_id", "target_entity_id")
