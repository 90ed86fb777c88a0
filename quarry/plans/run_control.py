"""Jobs around single runs and files: may a run start, cancel runs, delete files, and one load from file to canonical record."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import landing as LD
from quarry.operators import staging as S
from quarry.operators.runs import entity_type_resolve
from quarry.plans.jobs import JOB_ACTOR, fixed, normalize_job, stable_id
from quarry.sources.current import CurrentTables
from quarry.sources.store import TableStore
from quarry.sources.tables import Tables
from quarry.streaming.core import work_dir

CANCELLABLE = ("RUNNING", "RAW_LOADED", "STAGING_CREATED")


def of_tenant(rows: DataFrame, tenant_id: str) -> DataFrame:
    return rows if tenant_id == "platform" else rows.filter(F.col("tenant_id") == tenant_id)


def listed(rows: DataFrame, key: str, ids: list[str] | None) -> DataFrame:
    """Rows with one of the ids; all rows if there is no list."""
    return rows if ids is None else rows.join(rows.sparkSession.createDataFrame([(i,) for i in ids], f"{key} string"), key, "left_semi")


def run_start_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """What keeps each created run from starting: no active source of its tenant, no files, no entity type."""
    t = Tables(spark, base_dir)
    active = t.source_systems.filter("is_active").select("source_system_id", "tenant_id", F.lit(True).alias("has_source"))
    files = t.file_uploads.groupBy("run_id").agg(F.count("*").alias("file_count"))
    created = t.ingestion_runs.filter(F.col("state") == "CREATED")
    types = entity_type_resolve(created, t.source_systems).select("run_id", "entity_type")
    rows = (created.drop("file_count").join(active, ["source_system_id", "tenant_id"], "left").join(files, "run_id", "left").join(types, "run_id", "left")
                   .withColumn("file_count", F.coalesce("file_count", F.lit(0))))
    problems = F.array_compact(F.array(F.when(F.col("has_source").isNull(), "NO_ACTIVE_SOURCE"), F.when(F.col("file_count") == 0, "NO_FILES"),
                                       F.when(F.col("entity_type").isNull(), "NO_ENTITY_TYPE")))
    return rows.select("run_id", "tenant_id", "source_system_id", "entity_type", "file_count", problems.alias("problems"), (F.size(problems) == 0).alias("can_start"))


def mapping_error_list(spark: SparkSession, base_dir: str, tenant_id: str = "platform",
                       statuses: tuple[str, ...] = ("OPEN", "RETRIED", "RESOLVED", "IGNORED")) -> DataFrame:
    """Mapping errors in the chosen statuses, newest first, with the run and source they came from."""
    t = Tables(spark, base_dir)
    errors = of_tenant(t.mapping_errors, tenant_id).filter(F.col("status").isin(*statuses))
    staged = t.staging_entities.select("staging_id", "run_id", "source_system_id", "state")
    return (errors.join(staged, "staging_id", "left").join(t.source_systems.select("source_system_id", "source_name"), "source_system_id", "left")
                  .select("error_id", "staging_id", "run_id", "source_system_id", "source_name", "state", "status", "error_type", "source_field", "source_value", "created_at")
                  .orderBy(F.desc("created_at"), "error_id"))


# ---------------------------------------------------------------------------
# Audited changes
# ---------------------------------------------------------------------------

def audit_rows(rows: DataFrame, table: str, entity_id: str, operation: str, old: Column, new: Column, at: Column, *key: Column) -> DataFrame:
    """One audit row per row, with an id that the same change gets again."""
    return rows.select(stable_id(F.lit(operation), F.col(entity_id), *key).alias("audit_id"), "tenant_id", F.lit(table).alias("entity_name"),
                       F.col(entity_id).alias("entity_id"), F.lit(operation).alias("operation_type"), old.alias("old_value"), new.alias("new_value"),
                       F.lit(JOB_ACTOR).alias("performed_by"), at.alias("performed_at"))


def planned(store: TableStore, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """The rows that a job decided on, written before it changes anything: a job that was stopped finds them again."""
    if store.read(name) is None:
        rows().write.mode("overwrite").parquet(store.path(name))
    return store.read(name)


def next_number(store: TableStore, job: str) -> int:
    """The number of the job's unfinished call, or else a new one."""
    calls = store.read("job_calls")
    begun, done = (0, 0) if calls is None else calls.filter(F.col("job") == job).agg(
        F.coalesce(F.max("number"), F.lit(0)), F.coalesce(F.max(F.when(F.col("finished"), F.col("number"))), F.lit(0))).first()
    number = begun if begun > done else begun + 1
    mark(store, job, number, finished=False)
    return number


def mark(store: TableStore, job: str, number: int, finished: bool) -> None:
    row = store.spark.createDataFrame([(job, number, finished)], "job string, number long, finished boolean")
    store.append("job_calls", row, ["job", "number", "finished"])


def cancel_runs_job(spark: SparkSession, base_dir: str, store_root: str, tenant_id: str = "platform", run_ids: list[str] | None = None) -> DataFrame:
    """Set the listed runs that are under way to FAILED, with an audit row each; all other runs are refused."""
    t = CurrentTables(spark, base_dir, store_root)
    number = next_number(t.store, "cancel_runs")
    plan = planned(t.store, f"cancel_runs_{number}", lambda: listed(of_tenant(t.ingestion_runs, tenant_id), "run_id", run_ids).select(
        "run_id", "tenant_id", F.col("state").alias("old_state"), F.col("state").isin(*CANCELLABLE).alias("cancelled"), F.current_timestamp().alias("changed_at")))
    gone = plan.filter("cancelled")
    state = lambda value: F.to_json(F.struct(value.alias("state")))
    t.store.append("audit_log", audit_rows(gone, "ingestion_runs", "run_id", "CANCEL", state(F.col("old_state")), state(F.lit("FAILED")), F.col("changed_at"), F.lit(number)), ["audit_id"])
    t.store.append("run_state_changes", gone.select("run_id", F.lit("FAILED").alias("state"), F.lit("Cancelled by user").alias("reason"), "changed_at"), ["run_id", "state", "changed_at"])
    mark(t.store, "cancel_runs", number, finished=True)
    return plan.drop("changed_at")


def delete_files_job(spark: SparkSession, base_dir: str, store_root: str, tenant_id: str = "platform", file_ids: list[str] | None = None) -> DataFrame:
    """Take the listed files out of the upload manifest; their landed rows stay, without the link to the file.

    The audit trail keeps each file's row as it was, without its content."""
    t = CurrentTables(spark, base_dir, store_root)
    number = next_number(t.store, "delete_files")

    def plan_rows():
        files = listed(of_tenant(t.file_uploads, tenant_id), "file_id", file_ids)
        rows = t.raw_records.filter(F.col("file_id").isNotNull()).groupBy("file_id").agg(F.count("*").alias("raw_detached"))
        old = F.to_json(F.struct(*(c for c in files.columns if c != "content")))
        return (files.withColumn("old_value", old).join(rows, "file_id", "left")
                     .select("file_id", "tenant_id", "run_id", "original_filename", F.coalesce("raw_detached", F.lit(0)).alias("raw_detached"), "old_value",
                             F.current_timestamp().alias("deleted_at")))
    plan = planned(t.store, f"delete_files_{number}", plan_rows)
    t.store.append("audit_log", audit_rows(plan, "file_uploads", "file_id", "DELETE", F.col("old_value"), F.lit(None).cast("string"), F.col("deleted_at")), ["audit_id"])
    t.store.append("deleted_files", plan.select("file_id", "deleted_at"), ["file_id"])
    mark(t.store, "delete_files", number, finished=True)
    return plan.drop("old_value", "deleted_at")


# ---------------------------------------------------------------------------
# One load from file to canonical record
# ---------------------------------------------------------------------------

# States that a run passes on its way, from the state it is in.
TO_LOADED = {"CREATED": ["RUNNING", "RAW_LOADED"], "RUNNING": ["RAW_LOADED"], "RAW_LOADED": []}
TO_FAILED = {"CREATED": ["RUNNING", "FAILED"], "RUNNING": ["FAILED"], "RAW_LOADED": ["FAILED"]}
TO_COMPLETED = {"RAW_LOADED": ["STAGING_CREATED", "COMPLETED"], "STAGING_CREATED": ["COMPLETED"]}


def steps_from(ways: dict[str, list[str]]) -> Column:
    """The steps (old, new) from a run's state on its way."""
    pairs = lambda start, way: F.array(*(F.struct(F.lit(a).alias("old"), F.lit(b).alias("new")) for a, b in zip([start, *way], way)))
    none = F.array().cast("array<struct<old:string,new:string>>")
    return F.coalesce(*(F.when(F.col("state") == start, pairs(start, way)) for start, way in ways.items() if way), none)


def move_runs(store: TableStore, moves: DataFrame) -> None:
    """Record each step (run_id, tenant_id, place, step, reason, changed_at), a microsecond after the one before, with an audit row."""
    steps = moves.withColumn("at", F.timestamp_micros(F.unix_micros("changed_at") + F.col("place")))
    state = lambda value: F.to_json(F.struct(F.col(value).alias("state")))
    store.append("audit_log", audit_rows(steps, "ingestion_runs", "run_id", "UPDATE", state("step.old"), state("step.new"), F.col("at"), F.col("at")), ["audit_id"])
    store.append("run_state_changes", steps.select("run_id", F.col("step.new").alias("state"), "reason", F.col("at").alias("changed_at")), ["run_id", "state", "changed_at"])


def with_steps(runs: DataFrame, steps: Column, reason: Column) -> DataFrame:
    """One row per step of each run, at the present time."""
    return runs.select("run_id", "tenant_id", reason.cast("string").alias("reason"), F.current_timestamp().alias("changed_at"), F.posexplode(steps).alias("place", "step"))


def load_to_canonical_job(spark: SparkSession, base_dir: str, store_root: str) -> DataFrame:
    """Land the pending files of open runs, stage their rows, normalize all that is ready, and count per run.

    Each stage first writes the rows it decided on, then adds those that are not in the tables yet.  A call after a stop goes on
    with them, so nothing is lost, repeated or counted anew.  Returns the runs whose state or rows changed."""
    t = CurrentTables(spark, base_dir, store_root)
    store = t.store
    number = next_number(store, "load")
    name = lambda part: f"load_{number}_{part}"
    now = F.current_timestamp()

    open_runs = fixed(t.ingestion_runs.filter(F.col("state").isin(*TO_LOADED)))
    uploads = LD.pending_files(t.file_uploads).join(open_runs, "run_id", "left_semi")
    parsed = planned(store, name("parsed"), lambda: LD.parse_pending(uploads))
    # Once they are parsed, it only matters which files are pending; their text is not read again.
    files = fixed(uploads.select("file_id", "run_id", "uploaded_at", F.lit("").alias("content")))
    moves = planned(store, name("loaded_runs"), lambda: with_steps(
        open_runs.join(LD.session_load_rollup(files, open_runs, parsed).select("run_id", "fails"), "run_id"),
        F.when(F.col("fails"), steps_from(TO_FAILED)).otherwise(steps_from(TO_LOADED)), F.when(F.col("fails"), "No file of the run could be parsed.")))
    landed = planned(store, name("landed"), lambda: LD.land_rows(files, open_runs, t.raw_records, parsed)
                     .join(t.raw_records.select("file_id", "row_index"), ["file_id", "row_index"], "left_anti")
                     .select(stable_id(F.col("file_id"), F.col("row_index")).alias("raw_record_id"), "tenant_id", "run_id", "file_id", "source_system_id",
                             "row_index", "raw_data", "checksum_md5", now.alias("created_at")))
    rejected = parsed.filter((F.col("kind") == "file") & F.col("reason").isNotNull()).select("file_id", "reason", now.alias("rejected_at"))
    store.append("file_rejections", rejected, ["file_id"])
    store.append("raw_records", landed, ["file_id", "row_index"])
    move_runs(store, moves)

    staged = planned(store, name("staged"), lambda: S.stage_rows(t.raw_records, t.ingestion_runs, t.staging_entities).select(
        stable_id(F.col("raw_record_id")).alias("staging_id"), "tenant_id", "run_id", "raw_record_id", "source_system_id", "entity_data", "state", now.alias("created_at")))
    more_moves = planned(store, name("completed_runs"), lambda: with_steps(t.ingestion_runs, steps_from(TO_COMPLETED), F.lit(None)))
    store.append("staging_entities", staged, ["raw_record_id"])
    move_runs(store, more_moves)

    normalize_job(spark, base_dir, store_root, pass_label=name("pass"), before_writing=lambda rows: planned(store, name("ready"), lambda: rows))
    ready = store.read(name("ready"))
    outcomes = store.read("staging_normalization").select("staging_id", F.col("state").alias("outcome"))

    count = lambda rows, column: rows.groupBy("run_id").agg(F.count("*").alias(column))
    done = ready.join(outcomes, "staging_id").groupBy("run_id").agg(
        F.count_if(F.col("outcome") == "READY_FOR_DQ").alias("normalized"), F.count_if(F.col("outcome") != "READY_FOR_DQ").alias("failed"))
    counts = (count(landed, "landed").join(count(staged, "staged"), "run_id", "full").join(done, "run_id", "full")
              .join(moves.unionByName(more_moves).select("run_id").distinct(), "run_id", "full"))
    report = planned(store, name("report"), lambda: counts.join(t.ingestion_runs.select("run_id", "tenant_id", "state"), "run_id").select(
        "run_id", "tenant_id", "state", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("landed", "staged", "normalized", "failed"))))
    mark(store, "load", number, finished=True)
    return report


# ---------------------------------------------------------------------------
# The same jobs with a store of their own, which show what they do and leave the tables alone
# ---------------------------------------------------------------------------

def load_to_canonical(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_to_canonical_job(spark, base_dir, work_dir(spark, "load"))


def cancel_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return cancel_runs_job(spark, base_dir, work_dir(spark, "cancel-runs"))


def delete_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return delete_files_job(spark, base_dir, work_dir(spark, "delete-files"))
