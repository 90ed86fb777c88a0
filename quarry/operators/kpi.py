"""Dashboard figures: status counts, quality bands, totals, option lists, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.payload import flatten_rows, is_string, variant_json
from quarry.functions.text import NULL_LIKE_LOAD, ustrip
from quarry.operators.audit import dedup_audit
from quarry.operators.lineage import dq_score


def kpi_status_counts(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows per (subject, tenant_id, status); ``tables`` maps subject -> (df, status column)."""
    out = None
    for subject, (df, status_col) in tables.items():
        part = (df.groupBy(F.col("tenant_id"), F.col(status_col).alias("status"))
                  .agg(F.count(F.lit(1)).alias("n_rows"))
                  .select(F.lit(subject).alias("subject"), "tenant_id", "status", "n_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def avg_dq_score(staging: DataFrame) -> DataFrame:
    s = staging.select("tenant_id", dq_score(F.col("entity_data")).alias("dq"))
    return (s.groupBy("tenant_id")
             .agg(F.count(F.lit(1)).alias("row_count"),
                  F.floor(F.avg("dq") + F.lit(0.5)).cast("int").alias("avg_dq"),
                  F.count_if(F.col("dq") >= 90).alias("high"),
                  F.count_if((F.col("dq") >= 65) & (F.col("dq") < 90)).alias("medium"),
                  F.count_if(F.col("dq") < 65).alias("low")))


def platform_totals(tenants: DataFrame, sources: DataFrame, runs: DataFrame) -> DataFrame:
    """One row of platform counts from a single union aggregate (no joins)."""
    tagged = (tenants.select(F.lit("t").alias("k"), F.lit(None).cast("boolean").alias("active"))
              .unionByName(sources.select(F.lit("s").alias("k"), F.col("is_active").alias("active")))
              .unionByName(runs.select(F.lit("r").alias("k"), F.lit(None).cast("boolean").alias("active"))))
    k = F.col("k")
    agg = tagged.agg(F.count_if(k == "t").alias("tenants"), F.count_if(k == "s").alias("sources"),
                     F.count_if((k == "s") & F.coalesce("active", F.lit(False))).alias("active_sources"),
                     F.count_if(k == "r").alias("runs"))
    return agg.select("tenants", "sources", "active_sources", "runs",
                      F.when(F.col("sources") == 0, F.lit("NO_SOURCES")).alias("warning"))


OPTION_LISTS = ("audit_actors", "audit_entities", "staged_entity_types", "transformation_types", "standardization_types")


def distinct_option_lists(audit: DataFrame, staging: DataFrame, trules: DataFrame,
                          srules: DataFrame) -> DataFrame:
    """Sorted distinct values for each filter list (code-point order); a list without values is empty."""
    a = dedup_audit(audit)
    parts = [
        a.select(F.lit("audit_actors").alias("list_name"), F.col("performed_by").alias("v"))
         .filter(F.col("v").isNotNull() & (ustrip(F.col("v")) != "")),
        a.select(F.lit("audit_entities").alias("list_name"), F.col("entity_name").alias("v")),
        staging.select(F.lit("staged_entity_types").alias("list_name"), F.col("mapped_entity_type").alias("v")),
        trules.select(F.lit("transformation_types").alias("list_name"), F.col("transformation_type").alias("v")),
        srules.select(F.lit("standardization_types").alias("list_name"), F.col("standardization_type").alias("v")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    # Distinct first (a shuffle of distinct values only), then one small list per name.
    d = u.filter(F.col("v").isNotNull()).distinct()
    names = audit.sparkSession.createDataFrame([(name,) for name in OPTION_LISTS], "list_name string")
    return (names.join(d, "list_name", "left").groupBy("list_name")
                 .agg(F.array_sort(F.collect_list("v")).alias("options"), F.count("v").alias("n")))


def approx_distinct_payloads(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and HyperLogLog++ distinct-payload estimate per (tenant, source).

    rsd=0.01 puts the 5% error bound at five standard deviations."""
    return (raw.groupBy("tenant_id", "source_system_id")
               .agg(F.count(F.lit(1)).alias("row_count"),
                    F.approx_count_distinct("checksum_md5", rsd).cast("double").alias("distinct_estimate")))


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Per (source, dotted path): rows carrying it, filled rows, distinct values, longest text."""
    leaves = flatten_rows(raw.select("raw_record_id", "source_system_id", "raw_data"),
                          "raw_data", ["raw_record_id", "source_system_id"])
    v = F.col("value")
    s_text = F.when(is_string(v), F.variant_get(v, "$", "string"))
    filled = (v.isNotNull() & ~F.is_variant_null(v) &
              (~is_string(v) | ~F.lower(ustrip(s_text)).isin(list(NULL_LIKE_LOAD))))
    prof = leaves.select("source_system_id", "path", "raw_record_id", filled.alias("filled"),
                         variant_json(v).alias("json"), F.length(s_text).alias("slen"))
    return (prof.groupBy("source_system_id", "path")
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_if(F.col("filled")).alias("filled"),
                     F.count_distinct("json").alias("distinct_values"),
                     F.max("slen").cast("int").alias("max_length")))


def payload_drift_by_run(raw: DataFrame, runs: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Per source, payload path and run: the share of the run's rows with a
    real value at that path, the same share over the source's earlier runs,
    and a flag when the two differ by more than ``threshold``.

    Runs are ordered by (created_at, run_id); the baseline is a running sum
    over a source's runs, a window whose partitions hold one row per run."""
    leaves = flatten_rows(raw.select("raw_record_id", "source_system_id", "run_id", "raw_data"),
                          "raw_data", ["raw_record_id", "source_system_id", "run_id"])
    v = F.col("value")
    s_text = F.when(is_string(v), F.variant_get(v, "$", "string"))
    filled = (v.isNotNull() & ~F.is_variant_null(v) &
              (~is_string(v) | ~F.lower(ustrip(s_text)).isin(list(NULL_LIKE_LOAD))))
    per_run_rows = raw.groupBy("source_system_id", "run_id").agg(F.count(F.lit(1)).alias("rows"))
    per_path = (leaves.groupBy("source_system_id", "run_id", "path")
                      .agg(F.count_if(filled).alias("filled")))
    paths = per_path.select("source_system_id", "path").distinct()
    grid = (paths.join(per_run_rows, "source_system_id")
                 .join(per_path, ["source_system_id", "run_id", "path"], "left")
                 .withColumn("filled", F.coalesce("filled", F.lit(0)))
                 .join(runs.select("run_id", F.col("created_at").alias("run_created_at")), "run_id", "left"))
    w = (Window.partitionBy("source_system_id", "path").orderBy("run_created_at", "run_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    out = (grid.withColumn("prior_filled", F.sum("filled").over(w))
               .withColumn("prior_rows", F.sum("rows").over(w)))
    share = F.col("filled") / F.col("rows")
    baseline = F.when(F.col("prior_rows") > 0, F.col("prior_filled") / F.col("prior_rows"))
    return out.select("source_system_id", "path", "run_id", "run_created_at", "rows", "filled",
                      F.round(share, 6).alias("filled_share"), F.round(baseline, 6).alias("baseline_share"),
                      F.coalesce(F.abs(share - baseline) > threshold, F.lit(False)).alias("drifted"))


def backlog_by_day(raw: DataFrame, staging: DataFrame, errors: DataFrame) -> DataFrame:
    """Rows that each stage had not passed on at the end of every day, per tenant.

    A row counts from the day it was made to the day before it went on.  These starts and ends are summed by day first; the running
    sum then sees only days."""
    staged = staging.groupBy("raw_record_id").agg(F.min("created_at").alias("left_at"))
    active = F.col("state") != "REJECTED"
    waits = {"unstaged": raw.select("raw_record_id", "tenant_id", "created_at").join(staged, "raw_record_id", "left"),
             "unnormalized": staging.filter(active).withColumn("left_at", F.col("normalized_at")),
             "open_errors": errors.withColumn("left_at", F.col("resolved_at"))}
    steps = None
    for name, rows in waits.items():
        begin, end = F.to_date("created_at"), F.to_date(F.greatest("created_at", "left_at"))
        both = F.array(F.struct(begin.alias("day"), F.lit(1).alias("change")), F.struct(F.when(F.col("left_at").isNotNull(), end).alias("day"), F.lit(-1).alias("change")))
        part = rows.select("tenant_id", F.inline(both)).groupBy("tenant_id", "day").agg(F.sum("change").alias("change")).withColumn("stage", F.lit(name))
        steps = part if steps is None else steps.unionByName(part)
    times = (raw.select("tenant_id", F.array("created_at").alias("at")).unionByName(staging.select("tenant_id", F.array("created_at", "normalized_at").alias("at")))
                .unionByName(errors.select("tenant_id", F.array("created_at", "resolved_at").alias("at"))))
    span = times.groupBy("tenant_id").agg(F.to_date(F.min(F.array_min("at"))).alias("first"), F.to_date(F.max(F.array_max("at"))).alias("last"))
    days = span.select("tenant_id", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("tenant_id").orderBy("day")
    changes = steps.groupBy("tenant_id", "day").pivot("stage", list(waits)).agg(F.sum("change"))
    return days.join(changes, ["tenant_id", "day"], "left").select(
        "tenant_id", "day", *(F.sum(F.coalesce(name, F.lit(0))).over(so_far).cast("long").alias(name) for name in waits))
