"""Audit trail operators: dedup, search, history, diffs, state checks, rate windows.

The audit feed is at-least-once: an event may arrive twice (identical rows
sharing audit_id) and late.  Every operator first keeps one row per audit_id
and orders by performed_at (event time), never by arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.patterns import clean_ip
from quarry.functions.payload import flatten_rows, parse_object, variant_json
from quarry.functions.text import ustrip
from quarry.operators.sequence import group_sizes, sequence_within_groups

OPERATION_TYPES = ("INSERT", "UPDATE", "DELETE", "MERGE", "UPLOAD", "CANCEL",
                   "PROCESS_RAW", "PROCESS_ERROR")
# Operation buckets of the audit dashboard.
INSERT_OPS = ("INSERT", "UPLOAD")
UPDATE_OPS = ("UPDATE", "PROCESS_RAW", "PROCESS_ERROR")
DELETE_OPS = ("DELETE", "MERGE", "CANCEL")

# Allowed ingestion run state changes (from -> to).
ALLOWED_TRANSITIONS = (
    ("CREATED", "RUNNING"),
    ("RUNNING", "RUNNING"), ("RUNNING", "RAW_LOADED"), ("RUNNING", "FAILED"),
    ("RAW_LOADED", "RUNNING"), ("RAW_LOADED", "STAGING_CREATED"), ("RAW_LOADED", "FAILED"),
    ("STAGING_CREATED", "COMPLETED"), ("STAGING_CREATED", "FAILED"),
)
TERMINAL_STATES = ("COMPLETED", "FAILED")
SEARCH_MAX = 150
PAGE_MAX = 500


def dedup_audit(audit: DataFrame) -> DataFrame:
    """One row per audit_id (repeats of an event are identical rows)."""
    return audit.dropDuplicates(["audit_id"])


def clamp_page(skip, limit) -> tuple[int, int]:
    skip = max(0, int(skip or 0))
    limit = min(PAGE_MAX, max(1, int(limit if limit is not None else 50)))
    return skip, limit


def clean_search_text(q: str | None) -> str | None:
    if q is None:
        return None
    q = q.strip()[:SEARCH_MAX]
    return q or None


def literal_search(columns: list[Column], q: str) -> Column:
    """Case-insensitive literal substring match over several columns."""
    needle = q.lower()
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.lower(c).contains(needle), F.lit(False))
    return cond


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row."""
    return df.join(F.broadcast(scalar), on=F.lit(True), how="left")


def audit_search(audit: DataFrame, tenants: DataFrame, tenant_id: str | None = "platform",
                 operation_type: str | None = None, entity_name: str | None = None,
                 q: str | None = None, skip: int = 0, limit: int = 50) -> DataFrame:
    """One page of the events that pass all filters, newest first.

    Repeats of an event are equal, so they are dropped after the filters, when few rows are left."""
    rows = audit
    if tenant_id and tenant_id != "platform":
        rows = rows.filter(F.col("tenant_id") == tenant_id)
    op = (operation_type or "").strip().upper()
    if op in OPERATION_TYPES:
        rows = rows.filter(F.col("operation_type") == op)
    if entity_name is not None and entity_name.strip():
        rows = rows.filter(F.col("entity_name") == entity_name.strip())
    q = clean_search_text(q)
    if q:
        rows = rows.filter(literal_search(
            [F.col(c) for c in ("audit_id", "entity_id", "entity_name", "performed_by",
                                "source_ip", "trace_id")], q))
    rows = dedup_audit(rows)
    skip, limit = clamp_page(skip, limit)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    page = (rows.orderBy(F.col("performed_at").desc(), F.col("audit_id"))
                .offset(skip).limit(limit))
    names = tenants.select("tenant_id", "tenant_name")
    page = page.join(names, "tenant_id", "left")
    return with_scalar(page, total).select(
        "audit_id", "tenant_name", "entity_name", "entity_id", "operation_type",
        "performed_by", "performed_at", "total")


def entity_history(audit: DataFrame) -> DataFrame:
    """Numbered change history per audited entity (version 1 = oldest).

    Numbering uses range-partitioned slices, so one entity with a huge
    history is spread over many tasks instead of one."""
    rows = dedup_audit(audit).select("audit_id", "entity_name", "entity_id", "operation_type", "performed_at")
    keys, order = ["entity_name", "entity_id"], ["performed_at", "audit_id"]
    seq = group_sizes(sequence_within_groups(rows, keys, order), keys, "changes")
    return seq.select("audit_id", "entity_name", "entity_id", "operation_type", "performed_at",
                      F.col("seq").cast("int").alias("version"),
                      (F.col("seq") == F.col("changes")).alias("is_latest"), "changes")


def json_diff(audit: DataFrame) -> DataFrame:
    """Added / removed / changed dotted paths between old and new snapshots.

    Both sides become one row per leaf, at any depth of nesting, and meet in one
    aggregation per event and path, which also drops repeats of an event."""
    rows = audit.filter(F.col("old_value").isNotNull() | F.col("new_value").isNotNull())
    snapshots = rows.select("audit_id", F.inline(F.array(F.struct(F.lit(True).alias("is_new"), F.col("new_value").alias("snapshot")),
                                                         F.struct(F.lit(False).alias("is_new"), F.col("old_value").alias("snapshot")))))
    leaves = flatten_rows(snapshots, "snapshot", ["audit_id", "is_new"]).select("audit_id", "is_new", "path", variant_json(F.col("value")).alias("json"))
    sides = leaves.groupBy("audit_id", "path").agg(F.max(F.when(~F.col("is_new"), F.col("json"))).alias("old_json"),
                                                   F.max(F.when(F.col("is_new"), F.col("json"))).alias("new_json"))
    change = F.when(F.col("old_json").isNull(), "ADDED").when(F.col("new_json").isNull(), "REMOVED").otherwise("CHANGED")
    return (sides.filter(~F.col("old_json").eqNullSafe(F.col("new_json")))
                 .select("audit_id", "path", change.alias("change_type"), "old_json", "new_json"))


def run_state_events(audit: DataFrame) -> DataFrame:
    """Run state-change events: ingestion_runs rows whose new_value has a string 'state'."""
    return run_state_events_of(dedup_audit(audit.filter(F.col("entity_name") == "ingestion_runs")))


def run_state_events_of(rows: DataFrame) -> DataFrame:
    """State events of already deduplicated audit rows (batch or stream)."""
    snap = parse_object(F.col("new_value"))
    state_v = snap["state"]
    return (rows
            .filter(F.col("entity_name") == "ingestion_runs")
            .select("audit_id", F.col("entity_id").alias("run_id"), "performed_at",
                    F.when(F.schema_of_variant(state_v) == "STRING",
                           F.variant_get(state_v, "$", "string")).alias("state"))
            .filter(F.col("state").isNotNull()))


def _allowed(from_state: Column, to_state: Column) -> Column:
    cond = F.lit(False)
    for a, b in ALLOWED_TRANSITIONS:
        cond = cond | ((from_state == a) & (to_state == b))
    return cond


def run_state_transitions(audit: DataFrame) -> DataFrame:
    ev = run_state_events(audit)
    w = Window.partitionBy("run_id").orderBy("performed_at", "audit_id")
    return (ev.withColumn("from_state", F.lag("state").over(w))
              .filter(F.col("from_state").isNotNull())
              .select("audit_id", "run_id", "from_state", F.col("state").alias("to_state"),
                      "performed_at", _allowed(F.col("from_state"), F.col("state")).alias("allowed")))


def current_state_from_events(ev: DataFrame) -> DataFrame:
    """Per run: last state, last RUNNING time, last terminal time, event count.
    Pure aggregation (partial aggregation before the shuffle, skew-safe)."""
    order = F.struct("performed_at", "audit_id")
    return (ev.groupBy("run_id")
              .agg(F.max_by("state", order).alias("state"),
                   F.max(F.when(F.col("state") == "RUNNING", F.col("performed_at"))).alias("started_at"),
                   F.max(F.when(F.col("state").isin(*TERMINAL_STATES), F.col("performed_at"))).alias("completed_at"),
                   F.count(F.lit(1)).alias("events")))


def run_current_state(audit: DataFrame) -> DataFrame:
    return current_state_from_events(run_state_events(audit))


def audit_operation_buckets(audit: DataFrame) -> DataFrame:
    op = F.col("operation_type")
    return (dedup_audit(audit).groupBy("tenant_id")
            .agg(F.count_if(op.isin(*INSERT_OPS)).alias("inserts"),
                 F.count_if(op.isin(*UPDATE_OPS)).alias("updates"),
                 F.count_if(op.isin(*DELETE_OPS)).alias("deletes"),
                 F.count(F.lit(1)).alias("total")))


def over_limit_windows(audit: DataFrame, limit: int = 20) -> DataFrame:
    """(client, clock minute) pairs with more than ``limit`` audited requests."""
    return (dedup_audit(audit.filter(F.col("source_ip").isNotNull()))
            .groupBy("source_ip", F.date_trunc("minute", "performed_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events"))
            .filter(F.col("events") > limit))


def clean_audit_row(rows: DataFrame) -> DataFrame:
    """Blank actor reads as 'system'; malformed client addresses become null."""
    actor = F.when(F.col("performed_by").isNull() | (ustrip(F.col("performed_by")) == ""),
                   F.lit("system")).otherwise(F.col("performed_by"))
    return rows.select("audit_id", "tenant_id", "entity_name", "entity_id", "operation_type",
                       "old_value", "new_value", actor.alias("performed_by"), "performed_at",
                       clean_ip(F.col("source_ip")).alias("source_ip"), "trace_id")


def audit_feed_dedup(audit: DataFrame) -> DataFrame:
    return clean_audit_row(dedup_audit(audit))


def run_state_history(audit: DataFrame) -> DataFrame:
    """Every run's state timeline: one row per state event with the time the
    run entered it and the time it left it (the next event), null while it is
    the current state.  Late and repeated events take their place by
    performed_at; numbering is slice-parallel so a run with a huge history
    does not land on one task."""
    ev = run_state_events(audit)
    seq = sequence_within_groups(ev, ["run_id"], ["performed_at", "audit_id"])
    nxt = seq.select("run_id", (F.col("seq") - 1).alias("seq"), F.col("performed_at").alias("left_at"))
    j = seq.join(nxt, ["run_id", "seq"], "left")
    return j.select("run_id", F.col("seq").alias("step"), "state", F.col("performed_at").alias("entered_at"),
                    "left_at",
                    F.expr("(unix_micros(left_at) - unix_micros(performed_at)) div 1000000").alias("seconds_in_state"),
                    F.col("left_at").isNull().alias("is_current"), "audit_id")
