"""Staging (raw -> staging, one-to-one and idempotent), deletion, snapshots, checksums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.checksum import row_checksum, simple_payload, simple_payload_md5
from quarry.functions.payload import source_record_id
from quarry.operators.lineage import all_missing

STAGEABLE_STATES = ("RAW_LOADED", "STAGING_CREATED", "COMPLETED")
READY_FOR_MAPPING = "READY_FOR_MAPPING"


def _classified(raw: DataFrame, runs: DataFrame, staging: DataFrame) -> DataFrame:
    """Raw rows of stageable runs with 'already staged' and 'source mismatch' flags."""
    r = runs.filter(F.col("state").isin(*STAGEABLE_STATES)).select(
        "run_id", F.col("source_system_id").alias("run_source_id"))
    staged = staging.select("raw_record_id").distinct().withColumn("already", F.lit(True))
    return (raw.join(r, "run_id", "inner")
               .join(staged, "raw_record_id", "left")
               .withColumn("already", F.coalesce("already", F.lit(False)))
               .withColumn("mismatch", ~F.col("already") &
                           ~F.col("source_system_id").eqNullSafe(F.col("run_source_id"))))


def stage_rows(raw: DataFrame, runs: DataFrame, staging: DataFrame) -> DataFrame:
    """New staging rows a pass creates (raw rows not yet staged, source matching)."""
    c = _classified(raw, runs, staging).filter(~F.col("already") & ~F.col("mismatch"))
    return c.select("raw_record_id", "run_id", "tenant_id", "source_system_id",
                    F.col("raw_data").alias("entity_data"), F.lit(READY_FOR_MAPPING).alias("state"),
                    all_missing(F.col("raw_data")).alias("all_missing"))


def staging_quality_summary(raw: DataFrame, runs: DataFrame, staging: DataFrame) -> DataFrame:
    c = _classified(raw, runs, staging)
    create = ~F.col("already") & ~F.col("mismatch")
    return (c.withColumn("create", create)
             .groupBy("run_id")
             .agg(F.count_if("create").alias("created"),
                  F.count_if("already").alias("skipped_already_staged"),
                  F.count_if("mismatch").alias("skipped_source_mismatch"),
                  F.count_if(F.col("create") & all_missing(F.col("raw_data"))).alias("rows_all_missing")))


def run_delete_plan(runs: DataFrame, files: DataFrame, raw: DataFrame, staging: DataFrame,
                    run_ids: DataFrame) -> DataFrame:
    """Per existing run of ``run_ids``: whether it is deleted and how many rows go."""
    listed = runs.join(run_ids, "run_id", "left_semi").select("run_id", "state")

    def counted(df: DataFrame, name: str) -> DataFrame:
        return (df.join(listed.select("run_id"), "run_id", "left_semi")
                  .groupBy("run_id").agg(F.count(F.lit(1)).alias(name)))

    j = (listed.join(counted(files, "n_files"), "run_id", "left")
               .join(counted(raw, "n_raw"), "run_id", "left")
               .join(counted(staging, "n_stg"), "run_id", "left"))
    deleted = F.col("state") != "RUNNING"

    def removed(c):
        return F.when(deleted, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint")

    return j.select("run_id", deleted.alias("deleted"), removed("n_files").alias("files_removed"),
                    removed("n_raw").alias("raw_removed"), removed("n_stg").alias("staging_removed"))


def snapshot_diff(raw: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """INSERT / UPDATE / DELETE by source record id between two loads."""
    rows = (raw.filter(F.col("run_id").isin(run_a, run_b))
               .select("run_id", "checksum_md5", "created_at", "row_index", "raw_record_id",
                       source_record_id(F.col("raw_data"), F.col("row_index")).alias("source_record_id")))
    last = F.max_by("checksum_md5", F.struct("created_at", "row_index", "raw_record_id"))
    a = rows.filter(F.col("run_id") == run_a).groupBy("source_record_id").agg(last.alias("old_checksum"))
    b = rows.filter(F.col("run_id") == run_b).groupBy("source_record_id").agg(last.alias("new_checksum"))
    j = a.join(b, "source_record_id", "full_outer")
    change = (F.when(F.col("old_checksum").isNull(), "INSERT")
               .when(F.col("new_checksum").isNull(), "DELETE")
               .when(F.col("old_checksum") != F.col("new_checksum"), "UPDATE"))
    if run_a == run_b:
        change = F.lit(None).cast("string")
    return (j.withColumn("change_type", change).filter(F.col("change_type").isNotNull())
             .select("source_record_id", "change_type", "old_checksum", "new_checksum"))


def checksum_audit(raw: DataFrame) -> DataFrame:
    """Raw rows whose stored checksum differs from the recomputed canonical MD5.

    Flat payloads of printable-ASCII strings and nulls (most rows) are hashed
    on the JVM; only the rest go through the Python JSON writer.  The two
    branches are separate scans so the Python helper sees only its rows."""
    rows = raw.select("raw_record_id", "checksum_md5", "raw_data",
                      simple_payload(F.col("raw_data")).alias("__simple"))
    fast = rows.filter(F.col("__simple")).select(
        "raw_record_id", "checksum_md5", simple_payload_md5(F.col("raw_data")).alias("computed_md5"))
    slow = rows.filter(~F.col("__simple")).select(
        "raw_record_id", "checksum_md5", row_checksum(F.col("raw_data")).alias("computed_md5"))
    c = fast.unionByName(slow)
    return c.filter(F.col("computed_md5").isNull() | (F.col("computed_md5") != F.col("checksum_md5")))
