"""Report jobs over a folder of pipeline tables: audit, runs, lineage, dashboards.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import audit as A
from quarry.operators import kpi as K
from quarry.operators import lineage as L
from quarry.operators import runs as R
from quarry.sources.tables import Tables


def audit_search(spark: SparkSession, base_dir: str, tenant_id: str = "platform",
                 operation_type: str | None = None, entity_name: str | None = None,
                 q: str | None = None, skip: int = 0, limit: int = 50) -> DataFrame:
    t = Tables(spark, base_dir)
    return A.audit_search(t.audit_log, t.tenants, tenant_id, operation_type, entity_name, q, skip, limit)


def entity_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.entity_history(Tables(spark, base_dir).audit_log)


def json_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.json_diff(Tables(spark, base_dir).audit_log)


def run_state_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.run_state_transitions(Tables(spark, base_dir).audit_log)


def run_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.run_current_state(Tables(spark, base_dir).audit_log)


def audit_operation_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.audit_operation_buckets(Tables(spark, base_dir).audit_log)


def over_limit_windows(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    return A.over_limit_windows(Tables(spark, base_dir).audit_log, limit)


def audit_feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.audit_feed_dedup(Tables(spark, base_dir).audit_log)


def failure_lockout(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.failure_lockout(Tables(spark, base_dir).ingestion_runs)


def default_run_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.default_run_pick(t.ingestion_runs, t.raw_records)


def run_type_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.run_type_resolve(Tables(spark, base_dir).ingestion_runs)


def entity_type_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.entity_type_resolve(t.ingestion_runs, t.source_systems)


def file_duplicate_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.file_duplicate_origin(t.file_uploads, t.audit_log)


def file_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.file_history(t.file_uploads, t.audit_log)


def run_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    files, audit = t.file_uploads, t.audit_log
    return R.run_listing(t.ingestion_runs, files, L.file_duplicate_origin(files, audit),
                         L.file_history(files, audit), t.source_systems, t.tenants)


def lineage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.lineage_summary(t.ingestion_runs, t.raw_records, t.staging_entities,
                             t.source_systems, t.tenants)


def duplicate_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.duplicate_origin(t.raw_records, t.ingestion_runs)


def staging_duplicate_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.staging_duplicate_origin(t.staging_entities, t.raw_records)


def landing_page(spark: SparkSession, base_dir: str, tenant_id: str = "platform",
                 skip: int = 0, limit: int = 50) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.landing_page(t.raw_records, t.ingestion_runs, t.source_systems, t.staging_entities,
                          tenant_id, skip, limit)


def staging_page(spark: SparkSession, base_dir: str, tenant_id: str = "platform",
                 skip: int = 0, limit: int = 50) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.staging_page(t.staging_entities, t.raw_records, t.ingestion_runs, t.source_systems,
                          tenant_id, skip, limit)


def payload_search(spark: SparkSession, base_dir: str, tenant_id: str = "platform",
                   q: str | None = "c-0000001") -> DataFrame:
    return L.payload_search(Tables(spark, base_dir).raw_records, tenant_id, q)


def referential_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.referential_integrity_check(t.ingestion_runs, t.file_uploads, t.raw_records,
                                         t.staging_entities, t.mapping_errors, t.source_systems,
                                         t.tenants)


def kpi_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    tenants = t.tenants
    return K.kpi_status_counts({
        "runs": (t.ingestion_runs, "state"),
        "staging": (t.staging_entities, "state"),
        "mapping_errors": (t.mapping_errors, "status"),
        "sources": (t.source_systems, "status"),
        "canonical_fields": (t.canonical_fields, "status"),
        "field_mappings": (t.field_mappings, "status"),
        "transformation_rules": (t.transformation_rules, "status"),
        "standardization_rules": (t.standardization_rules, "status"),
        "tenants": (tenants, "status"),
    })


def avg_dq_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.avg_dq_score(Tables(spark, base_dir).staging_entities)


def platform_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return K.platform_totals(t.tenants, t.source_systems, t.ingestion_runs)


def distinct_option_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return K.distinct_option_lists(t.audit_log, t.staging_entities, t.transformation_rules,
                                   t.standardization_rules)


def approx_distinct_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.approx_distinct_payloads(Tables(spark, base_dir).raw_records)


def payload_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.payload_key_profile(Tables(spark, base_dir).raw_records)


def run_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.run_state_history(Tables(spark, base_dir).audit_log)


def payload_drift_by_run(spark: SparkSession, base_dir: str, threshold: float = 0.2) -> DataFrame:
    t = Tables(spark, base_dir)
    return K.payload_drift_by_run(t.raw_records, t.ingestion_runs, threshold)


def landed_extract(spark: SparkSession, base_dir: str, tenant_id: str = "platform", run_id: str | None = None, source_system_id: str | None = None,
                   entity_type: str | None = None, fields: tuple[str, ...] = ("id", "createdOn", "address.city", "address.geo.lat")) -> DataFrame:
    """Landed rows of the chosen runs, sources and entity types, without duplicates, with fields from any depth of the payload."""
    t = Tables(spark, base_dir)
    return L.landed_extract(t.raw_records, R.entity_type_resolve(t.ingestion_runs, t.source_systems), list(fields),
                            tenant_id=tenant_id, run_id=run_id, source_system_id=source_system_id, entity_type=entity_type)


def backlog_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows waiting for staging, normalization or a correction at the end of every day."""
    t = Tables(spark, base_dir)
    return K.backlog_by_day(t.raw_records, t.staging_entities, t.mapping_errors)
