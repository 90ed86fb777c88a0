"""Ingestion-run operators: metadata decoding, run typing, lockouts, listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.metadata import decode_run_metadata, normalize_entity_type, supported_entities
from quarry.operators.sequence import sequence_within_groups

LOCKOUT_STREAK = 5
OPEN_STATES = ("CREATED", "RUNNING")


def decoded_runs(runs: DataFrame) -> DataFrame:
    """Runs with the packed triggered_by metadata decoded into columns."""
    meta = decode_run_metadata(F.col("triggered_by"))
    return runs.select("*", *[c.alias(name) for name, c in meta.items()])


def run_type_resolve(runs: DataFrame) -> DataFrame:
    """INITIAL_LOAD or DELTA_LOAD per run, an explicit run_type overriding.

    A run is a delta load when an earlier run (by created_at, run_id) of the
    same tenant and source completed.  Computed as the earliest COMPLETED run
    per (tenant, source), one aggregate plus a join, so a source with a huge
    history needs no per-source sort."""
    d = decoded_runs(runs)
    first_done = (runs.filter(F.col("state") == "COMPLETED")
                      .groupBy("tenant_id", "source_system_id")
                      .agg(F.min(F.struct("created_at", "run_id")).alias("first_done")))
    j = d.join(first_done, ["tenant_id", "source_system_id"], "left")
    me = F.struct("created_at", "run_id")
    derived = F.when(F.col("first_done").isNotNull() & (F.col("first_done") < me),
                     F.lit("DELTA_LOAD")).otherwise(F.lit("INITIAL_LOAD"))
    recorded = F.col("run_type")
    return j.select(
        "run_id", recorded.alias("recorded"), derived.alias("derived"),
        F.coalesce(recorded, derived).alias("resolved"),
        F.when(recorded.isNotNull(), "OVERRIDE")
         .when(derived == "DELTA_LOAD", "PRIOR_COMPLETED").otherwise("FIRST_LOAD").alias("reason"))


def entity_type_resolve(runs: DataFrame, sources: DataFrame) -> DataFrame:
    """Entity type of each run from its hint and its source's supported entities."""
    d = decoded_runs(runs).select("run_id", "source_system_id",
                                  normalize_entity_type(F.col("entity")).alias("hint"))
    src = sources.select("source_system_id", supported_entities(F.col("config_json")).alias("supported"))
    j = d.join(src, "source_system_id", "left").withColumn(
        "supported", F.coalesce("supported", F.array().cast("array<string>")))
    hint_ok = F.col("hint").isNotNull() & ((F.size("supported") == 0) |
                                           F.array_contains("supported", F.col("hint")))
    sole = F.size("supported") == 1
    return j.select(
        "run_id", "hint", "supported",
        F.when(hint_ok, F.col("hint")).when(sole, F.col("supported")[0]).alias("entity_type"),
        F.when(hint_ok, "HINT").when(sole, "SOLE_SUPPORTED").otherwise("UNRESOLVED").alias("reason"))


def failure_lockout(runs: DataFrame, streak: int = LOCKOUT_STREAK) -> DataFrame:
    """Streaks of >= ``streak`` consecutive FAILED runs per source.

    Gaps and islands without a per-source window: a run's position among all
    closed runs of its source minus its position among the source's failed
    runs is constant along a streak.  Both positions come from range-sliced
    sequencing, so a connector that fails all year is spread over many tasks."""
    closed = runs.filter(~F.col("state").isin(*OPEN_STATES)).select(
        "source_system_id", "run_id", "created_at", "state")
    keys, order = ["source_system_id"], ["created_at", "run_id"]
    all_pos = sequence_within_groups(closed, keys, order).withColumnRenamed("seq", "pos_all")
    failed = all_pos.filter(F.col("state") == "FAILED")
    both = sequence_within_groups(failed, keys, order).withColumn("island", F.col("pos_all") - F.col("seq"))
    streaks = (both.groupBy("source_system_id", "island")
                   .agg(F.min_by("run_id", F.col("seq")).alias("first_run_id"),
                        F.min("created_at").alias("first_failed_at"),
                        F.min("seq").alias("first_seq"),
                        F.count(F.lit(1)).alias("streak_length"))
                   .filter(F.col("streak_length") >= streak))
    nth = both.select("source_system_id", "island", "seq", F.col("created_at").alias("locked_at"))
    return (streaks.join(nth, (streaks["source_system_id"] == nth["source_system_id"]) &
                         (streaks["island"] == nth["island"]) &
                         (nth["seq"] == streaks["first_seq"] + (streak - 1)), "inner")
                   .select(streaks["source_system_id"], "first_run_id", "first_failed_at", "locked_at",
                           "streak_length"))


def default_run_pick(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Per tenant: newest run with raw rows, else the newest run."""
    with_rows = raw.select("run_id").distinct().withColumn("has_rows", F.lit(True))
    j = runs.join(with_rows, "run_id", "left").withColumn("has_rows", F.coalesce("has_rows", F.lit(False)))
    best = F.max_by(F.struct("run_id", "has_rows"), F.struct("has_rows", "created_at", "run_id"))
    return (j.groupBy("tenant_id").agg(best.alias("b"))
             .select("tenant_id", "b.run_id", "b.has_rows"))


def run_listing(runs: DataFrame, files: DataFrame, file_dups: DataFrame, file_hist: DataFrame,
                sources: DataFrame, tenants: DataFrame) -> DataFrame:
    """Runs with decoded metadata, duration and per-run file facts.

    ``file_dups`` / ``file_hist`` are the per-file outputs of
    file_duplicate_origin and file_history."""
    d = decoded_runs(runs)
    per_file = (files.select("file_id", "run_id")
                .join(file_dups.select("file_id", "is_duplicate"), "file_id", "left")
                .join(file_hist.select("file_id", "is_deleted"), "file_id", "left"))
    facts = (per_file.groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("file_rows"),
                  F.count_if(F.coalesce("is_duplicate", F.lit(False))).alias("duplicate_files"),
                  F.count_if(F.coalesce("is_deleted", F.lit(False))).alias("deleted_files")))
    duration = F.expr("(unix_micros(completed_at) - unix_micros(started_at)) div 1000000")
    return (d.join(facts, "run_id", "left")
             .join(sources.select("source_system_id", "source_name"), "source_system_id", "left")
             .join(tenants.select("tenant_id", "tenant_name"), "tenant_id", "left")
             .select("run_id", "tenant_name", "source_name", "state", "session_id", "entity",
                     "run_type", "trigger_type", "initiated_by",
                     duration.cast("bigint").alias("duration_seconds"),
                     F.coalesce("file_rows", F.lit(0)).cast("bigint").alias("file_rows"),
                     F.coalesce("duplicate_files", F.lit(0)).cast("bigint").alias("duplicate_files"),
                     F.coalesce("deleted_files", F.lit(0)).cast("bigint").alias("deleted_files")))


# Fixed explanations of a run's raw/staging reconciliation, first match wins.
NOTE_FAILED = "Run failed — staging may be incomplete."
NOTE_RUNNING = "Pipeline still running — counts may change."
NOTE_FEWER_STAGING = "Fewer staging rows: pipeline stopped before staging or partial failure."
NOTE_MORE_STAGING = "Unexpected: more staging than raw (contact support)."
NOTE_NO_RAW = "No raw records yet for this run."
NOTE_ALIGNED = "1:1 lineage — each raw row has one staging row."


def lineage_summary(runs: DataFrame, raw: DataFrame, staging: DataFrame,
                    sources: DataFrame, tenants: DataFrame) -> DataFrame:
    raw_n = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("raw_count"))
    stg_n = staging.groupBy("run_id").agg(F.count(F.lit(1)).alias("staging_count"))
    j = (runs.join(raw_n, "run_id", "left").join(stg_n, "run_id", "left")
             .join(sources.select("source_system_id", "source_name"), "source_system_id", "left")
             .join(tenants.select("tenant_id", "tenant_name"), "tenant_id", "left")
             .withColumn("raw_count", F.coalesce("raw_count", F.lit(0)).cast("bigint"))
             .withColumn("staging_count", F.coalesce("staging_count", F.lit(0)).cast("bigint")))
    r, s, st = F.col("raw_count"), F.col("staging_count"), F.col("state")
    note = (F.when(st == "FAILED", NOTE_FAILED)
             .when(st.isin("RUNNING", "CREATED"), NOTE_RUNNING)
             .when(r > s, NOTE_FEWER_STAGING)
             .when(r < s, NOTE_MORE_STAGING)
             .when(r == 0, NOTE_NO_RAW)
             .otherwise(NOTE_ALIGNED))
    return j.select("run_id", "tenant_name", "source_name", "state", "raw_count", "staging_count",
                    ((r == s) & (r > 0)).alias("counts_aligned"), note.alias("pipeline_note"))
