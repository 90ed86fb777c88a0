"""Lineage operators: first-seen duplicate origins, file history, pages, integrity.

First-seen origins are computed as one aggregate per (tenant, checksum)
group followed by an equi-join back to the rows.  The aggregate combines
map-side, so a hot payload (one identical row repeated across thousands of
files) collapses before the shuffle, and adaptive execution splits the hot
join partition; a window over the group would sort the whole hot group in a
single task instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.metadata import decode_run_metadata_field
from quarry.functions.payload import key_count, nested_text, parse_object, source_record_id, variant_text
from quarry.functions.text import NULL_LIKE_STAGING, is_null_like, ustrip
from quarry.operators.audit import clamp_page, dedup_audit

UPLOAD_OPS = ("UPLOAD", "INSERT")


def raw_origins(raw: DataFrame) -> DataFrame:
    """Earliest row (created_at, row_index, raw_record_id) per (tenant, checksum)."""
    order = F.struct("created_at", "row_index", "raw_record_id")
    return (raw.groupBy("tenant_id", "checksum_md5")
               .agg(F.min_by(F.struct(F.col("raw_record_id").alias("origin_raw_record_id"),
                                      F.col("run_id").alias("origin_run_id")), order).alias("o"))
               .select("tenant_id", "checksum_md5", "o.origin_raw_record_id", "o.origin_run_id"))


def _classify(df: DataFrame) -> DataFrame:
    dup = F.col("origin_raw_record_id") != F.col("raw_record_id")
    scope = (F.when(dup & (F.col("origin_run_id") != F.col("run_id")), "CROSS_RUN")
              .when(dup, "WITHIN_RUN"))
    return df.withColumn("is_duplicate", dup).withColumn("scope", scope)


def duplicate_origin(raw: DataFrame, runs: DataFrame) -> DataFrame:
    rows = raw.select("raw_record_id", "tenant_id", "run_id", "checksum_md5", "created_at", "row_index")
    j = _classify(rows.join(raw_origins(rows), ["tenant_id", "checksum_md5"], "inner"))
    origin_runs = runs.select(F.col("run_id").alias("origin_run_id"),
                              decode_run_metadata_field(F.col("triggered_by"), "by").alias("origin_by"),
                              F.col("created_at").alias("origin_run_created_at"))
    return (j.join(origin_runs, "origin_run_id", "left")
             .select("raw_record_id", "origin_raw_record_id", "origin_run_id", "is_duplicate",
                     "scope", "origin_by", "origin_run_created_at"))


def staging_duplicate_origin(staging: DataFrame, raw: DataFrame) -> DataFrame:
    rows = raw.select("raw_record_id", "tenant_id", "run_id", "checksum_md5", "created_at", "row_index")
    dup = _classify(rows.join(raw_origins(rows), ["tenant_id", "checksum_md5"], "inner")).select(
        "raw_record_id", "is_duplicate", "scope", "origin_raw_record_id")
    origin_stg = staging.select(F.col("raw_record_id").alias("origin_raw_record_id"),
                                F.col("staging_id").alias("origin_staging_id"))
    return (staging.select("staging_id", "raw_record_id")
            .join(dup, "raw_record_id", "left")
            .join(origin_stg, "origin_raw_record_id", "left")
            .select("staging_id", "raw_record_id",
                    F.coalesce("is_duplicate", F.lit(False)).alias("is_duplicate"),
                    "scope", "origin_raw_record_id", "origin_staging_id"))


def _actor(c: Column) -> Column:
    return F.when(c.isNull() | (ustrip(c) == ""), F.lit("system")).otherwise(c)


def file_audit_facts(audit: DataFrame) -> DataFrame:
    """Per file: first UPLOAD/INSERT event and last DELETE event."""
    ev = dedup_audit(audit).filter(F.col("entity_name") == "file_uploads")
    order = F.struct("performed_at", "audit_id")
    op = F.col("operation_type")
    who_when = F.struct(_actor(F.col("performed_by")).alias("by"), F.col("performed_at").alias("at"))
    return (ev.groupBy(F.col("entity_id").alias("file_id"))
              .agg(F.min_by(F.when(op.isin(*UPLOAD_OPS), who_when),
                            F.when(op.isin(*UPLOAD_OPS), order)).alias("up"),
                   F.max_by(F.when(op == "DELETE", who_when),
                            F.when(op == "DELETE", order)).alias("del")))


def file_history(files: DataFrame, audit: DataFrame) -> DataFrame:
    j = files.select("file_id", "uploaded_at").join(file_audit_facts(audit), "file_id", "left")
    return j.select("file_id", F.col("up.by").alias("uploaded_by"),
                    F.coalesce(F.col("up.at"), F.col("uploaded_at")).alias("uploaded_at"),
                    F.col("del").isNotNull().alias("is_deleted"),
                    F.col("del.by").alias("deleted_by"), F.col("del.at").alias("deleted_at"))


def file_duplicate_origin(files: DataFrame, audit: DataFrame) -> DataFrame:
    f = files.filter(F.col("checksum_md5").isNotNull()).select(
        "file_id", "tenant_id", "run_id", "checksum_md5", "uploaded_at")
    first = (f.groupBy("tenant_id", "checksum_md5")
              .agg(F.min_by(F.struct(F.col("file_id").alias("first_file_id"),
                                     F.col("run_id").alias("first_run_id"),
                                     F.col("uploaded_at").alias("first_file_time")),
                            F.struct("uploaded_at", "file_id")).alias("first"))
              .select("tenant_id", "checksum_md5", "first.*"))
    facts = file_audit_facts(audit).select(F.col("file_id").alias("first_file_id"), "up")
    j = (f.join(first, ["tenant_id", "checksum_md5"], "inner")
          .join(facts, "first_file_id", "left"))
    dup = F.col("file_id") != F.col("first_file_id")
    return j.select(
        "file_id", dup.alias("is_duplicate"),
        F.when(dup, F.col("first_file_id")).alias("first_file_id"),
        F.when(dup, F.col("first_run_id")).alias("first_run_id"),
        F.when(dup, F.coalesce(F.col("up.at"), F.col("first_file_time"))).alias("first_uploaded_at"),
        F.when(dup, F.col("up.by")).alias("first_uploaded_by"))


def _tenant_scope(df: DataFrame, tenant_id: str | None) -> DataFrame:
    if tenant_id and tenant_id != "platform":
        return df.filter(F.col("tenant_id") == tenant_id)
    return df


def _page_origins(page_keys: DataFrame, raw: DataFrame) -> DataFrame:
    """Origins of only the (tenant, checksum) groups a page touches.

    The page is at most 500 rows, so its key set is broadcast (size bounded by
    the page clamp) and the raw scan is reduced by a semi-join before the
    aggregate."""
    keys = page_keys.select("tenant_id", "checksum_md5").distinct()
    hist = raw.join(F.broadcast(keys), ["tenant_id", "checksum_md5"], "left_semi")
    return raw_origins(hist)


def landing_page(raw: DataFrame, runs: DataFrame, sources: DataFrame, staging: DataFrame,
                 tenant_id: str | None = "platform", skip: int = 0, limit: int = 50) -> DataFrame:
    skip, limit = clamp_page(skip, limit)
    r = _tenant_scope(raw, tenant_id)
    rows = (r.join(runs.select("run_id", F.col("created_at").alias("run_created_at"),
                               F.col("state").alias("run_state")), "run_id", "inner")
             .join(sources.select("source_system_id"), "source_system_id", "left_semi"))
    page = (rows.orderBy(F.col("run_created_at").desc(), "run_id", "row_index", "raw_record_id")
                .offset(skip).limit(limit))
    staged = staging.join(F.broadcast(page.select("raw_record_id")), "raw_record_id", "left_semi") \
                    .select("raw_record_id").distinct().withColumn("has_staging", F.lit(True))
    origins = _page_origins(page, _tenant_scope(raw, tenant_id))
    m = parse_object(F.col("raw_data"))
    has_missing = F.coalesce(F.exists(F.map_values(F.transform_values(
        m, lambda k, v: F.coalesce(ustrip(variant_text(v)) == "", F.lit(True)))), lambda x: x), F.lit(False))
    j = (page.join(staged, "raw_record_id", "left")
             .join(origins, ["tenant_id", "checksum_md5"], "left")
             .withColumn("has_staging", F.coalesce("has_staging", F.lit(False)))
             .withColumn("has_missing", has_missing)
             .withColumn("is_duplicate", F.coalesce(F.col("origin_raw_record_id") != F.col("raw_record_id"),
                                                    F.lit(False))))
    st = F.col("run_state")
    base = (F.when(F.col("is_duplicate"), "DUPLICATE")
             .when(st == "FAILED", "FAILED")
             .when(F.col("has_staging") | (st == "COMPLETED"), "COMPLETED")
             .when(st.isin("RUNNING", "RAW_LOADED", "STAGING_CREATED"), "PROCESSING")
             .otherwise("PENDING"))
    status = F.when(F.col("has_missing") & base.isin("COMPLETED", "PROCESSING", "PENDING"),
                    F.lit("PARTIAL")).otherwise(base)
    return j.select("raw_record_id", "run_id", "row_index",
                    source_record_id(F.col("raw_data"), F.col("row_index")).alias("source_record_id"),
                    "has_staging", "has_missing", "is_duplicate", status.alias("processing_status"))


def dq_score(payload_text: Column) -> Column:
    """Placeholder quality score: least(99, 72 + number of keys mod 28)."""
    return F.least(F.lit(99), F.lit(72) + key_count(payload_text) % 28).cast("int")


def any_missing(payload_text: Column, values=NULL_LIKE_STAGING) -> Column:
    m = F.transform_values(parse_object(payload_text), lambda k, v: is_null_like(variant_text(v), values))
    return F.coalesce(F.exists(F.map_values(m), lambda x: x), F.lit(False))


def all_missing(payload_text: Column, values=NULL_LIKE_STAGING) -> Column:
    """Every top-level value null or null-like text; true for {} and for text
    that is not an object (nothing present)."""
    m = F.transform_values(parse_object(payload_text), lambda k, v: is_null_like(variant_text(v), values))
    return F.coalesce(F.forall(F.map_values(m), lambda x: x), F.lit(True))


def validation_status(state: Column) -> Column:
    return (F.when(state == "REJECTED", "FAILED")
             .when(state.isin("MAPPED", "READY_FOR_MAPPING"), "PASSED")
             .otherwise("PENDING"))


def staging_page(staging: DataFrame, raw: DataFrame, runs: DataFrame, sources: DataFrame,
                 tenant_id: str | None = "platform", skip: int = 0, limit: int = 50) -> DataFrame:
    skip, limit = clamp_page(skip, limit)
    s = _tenant_scope(staging, tenant_id)
    rows = (s.join(raw.select("raw_record_id", F.col("tenant_id").alias("raw_tenant_id"),
                              F.col("source_system_id").alias("raw_source_id"), "checksum_md5"),
                   "raw_record_id", "inner")
             .join(runs.select("run_id"), "run_id", "left_semi")
             .join(sources.select("source_system_id"), "source_system_id", "left_semi"))
    page = (rows.orderBy(F.col("created_at").desc(), "staging_id").offset(skip).limit(limit))
    keys = page.select(F.col("raw_tenant_id").alias("tenant_id"), "checksum_md5")
    origins = _page_origins(keys, raw).withColumnRenamed("tenant_id", "raw_tenant_id")
    origin_stg = staging.join(F.broadcast(origins.select(F.col("origin_raw_record_id").alias("raw_record_id"))),
                              "raw_record_id", "left_semi") \
                        .select(F.col("raw_record_id").alias("origin_raw_record_id"),
                                F.col("staging_id").alias("origin_staging_id"))
    j = (page.join(origins, ["raw_tenant_id", "checksum_md5"], "left")
             .withColumn("is_duplicate", F.coalesce(F.col("origin_raw_record_id") != F.col("raw_record_id"),
                                                    F.lit(False)))
             .join(origin_stg, "origin_raw_record_id", "left"))
    return j.select("staging_id", "run_id", "state", validation_status(F.col("state")).alias("validation_status"),
                    dq_score(F.col("entity_data")).alias("dq_score"),
                    F.coalesce(F.col("source_system_id") != F.col("raw_source_id"), F.lit(False)).alias("invalid_reference"),
                    any_missing(F.col("entity_data")).alias("any_missing"),
                    "is_duplicate", "origin_staging_id")


def payload_search(raw: DataFrame, tenant_id: str | None = "platform", q: str | None = None) -> DataFrame:
    """Raw rows whose id, checksum, or any top-level key or value contains q."""
    r = _tenant_scope(raw, tenant_id)
    q = (q or "").strip()[:150]
    if q:
        needle = q.lower()
        m = parse_object(F.col("raw_data"))
        in_payload = F.exists(F.map_entries(m), lambda e: F.lower(e["key"]).contains(needle) |
                              F.coalesce(F.lower(variant_text(e["value"])).contains(needle), F.lit(False)))
        cond = (F.coalesce(F.lower("raw_record_id").contains(needle), F.lit(False)) |
                F.coalesce(F.lower("checksum_md5").contains(needle), F.lit(False)) |
                F.coalesce(in_payload, F.lit(False)))
        r = r.filter(cond)
    return r.select("raw_record_id", "run_id", "row_index")


def referential_integrity_check(runs: DataFrame, files: DataFrame, raw: DataFrame, staging: DataFrame,
                                errors: DataFrame, sources: DataFrame, tenants: DataFrame) -> DataFrame:
    """Orphans, tenant and run mismatches and unknown tenants along the lineage chain."""
    t_ids = tenants.select(F.col("tenant_id").alias("t"))

    def check(child: DataFrame, table: str, id_col: str, fk: str, parent: DataFrame,
              parent_key: str, run_check: str | None = None) -> DataFrame:
        p = parent.select(F.col(parent_key).alias("__pk"), F.col("tenant_id").alias("__pt"),
                          *([F.col("run_id").alias("__pr")] if run_check else []))
        c = child.filter(F.col(fk).isNotNull()) if fk == "file_id" else child
        j = c.join(p, c[fk] == p["__pk"], "left")
        probs = [F.when(F.col("__pk").isNull(), F.lit("ORPHAN")),
                 F.when(F.col("__pk").isNotNull() & ~F.col("tenant_id").eqNullSafe(F.col("__pt")),
                        F.lit("TENANT_MISMATCH"))]
        if run_check:
            probs.append(F.when(F.col("__pk").isNotNull() & ~F.col("run_id").eqNullSafe(F.col("__pr")),
                                F.lit("RUN_MISMATCH")))
        return (j.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                         F.explode(F.array_compact(F.array(*probs))).alias("problem")))

    def unknown(df: DataFrame, table: str, id_col: str) -> DataFrame:
        return (df.join(t_ids, df["tenant_id"] == t_ids["t"], "left_anti")
                  .select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                          F.lit("UNKNOWN_TENANT").alias("problem")))

    parts = [
        check(runs, "ingestion_runs", "run_id", "source_system_id", sources, "source_system_id"),
        check(files, "file_uploads", "file_id", "run_id", runs, "run_id"),
        check(raw, "raw_records", "raw_record_id", "run_id", runs, "run_id"),
        check(raw, "raw_records", "raw_record_id", "file_id", files, "file_id", run_check="file"),
        check(staging, "staging_entities", "staging_id", "raw_record_id", raw, "raw_record_id", run_check="raw"),
        check(errors, "mapping_errors", "error_id", "staging_id", staging, "staging_id"),
    ]
    for df, table, id_col in ((runs, "ingestion_runs", "run_id"), (files, "file_uploads", "file_id"),
                              (raw, "raw_records", "raw_record_id"), (staging, "staging_entities", "staging_id"),
                              (errors, "mapping_errors", "error_id")):
        parts.append(unknown(df, table, id_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def landed_extract(raw: DataFrame, run_types: DataFrame, fields: list[str], **chosen: str | None) -> DataFrame:
    """First-seen landed rows with the given payload fields.

    ``chosen`` are values of tenant_id, run_id, source_system_id or entity_type that rows must have; None means all.  Whether a
    row is a duplicate is judged over all of its tenant's rows, so of the other filters only the tenant applies before that."""
    tenant = chosen.pop("tenant_id", None)
    rows = _tenant_scope(raw, tenant)
    first = raw_origins(rows).select(F.col("origin_raw_record_id").alias("raw_record_id"))
    found = rows.join(run_types.select("run_id", "entity_type"), "run_id", "left")
    for column, value in chosen.items():
        found = found if value is None else found.filter(F.col(column) == value)
    values = F.map_from_arrays(F.array(*(F.lit(p) for p in fields)), F.array(*(nested_text(F.col("raw_data"), p) for p in fields)))
    return found.join(first, "raw_record_id", "left_semi").select("raw_record_id", "tenant_id", "run_id", "source_system_id", "entity_type", values.alias("fields"))
