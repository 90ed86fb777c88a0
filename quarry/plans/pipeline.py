"""Landing, staging and configuration-quality jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import config_quality as C
from quarry.operators import landing as LD
from quarry.operators import staging as S
from quarry.sources.tables import Tables


def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return LD.file_manifest(Tables(spark, base_dir).file_uploads)


def file_admission(spark: SparkSession, base_dir: str) -> DataFrame:
    return LD.file_admission(Tables(spark, base_dir).file_uploads)


def land_files(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.land_rows(t.file_uploads, t.ingestion_runs, t.raw_records)


def landing_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.landing_quality_report(t.file_uploads, t.ingestion_runs, t.raw_records, LD.parse_once(t.file_uploads))


def landing_issue_list(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.landing_issue_list(t.file_uploads, t.ingestion_runs)


def session_load_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.session_load_rollup(t.file_uploads, t.ingestion_runs)


def checksum_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.checksum_audit(Tables(spark, base_dir).raw_records)


def stage_run(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return S.stage_rows(t.raw_records, t.ingestion_runs, t.staging_entities)


def staging_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return S.staging_quality_summary(t.raw_records, t.ingestion_runs, t.staging_entities)


def run_delete_cascade(spark: SparkSession, base_dir: str, run_ids: list[str] | None = None) -> DataFrame:
    """What deleting the given runs removes; by default every run in a terminal
    state, plus running ones (which the delete refuses)."""
    t = Tables(spark, base_dir)
    if run_ids is None:
        ids = t.ingestion_runs.filter(F.col("state").isin("COMPLETED", "FAILED", "RUNNING")).select("run_id")
    else:
        ids = spark.createDataFrame([(r,) for r in run_ids], "run_id string")
    return S.run_delete_plan(t.ingestion_runs, t.file_uploads, t.raw_records, t.staging_entities, ids)


def latest_run_pair(spark: SparkSession, base_dir: str) -> tuple[str, str] | None:
    """The two newest runs with raw rows of the source whose second-newest
    such run is most recent: a natural (older, newer) pair to compare."""
    t = Tables(spark, base_dir)
    with_rows = t.ingestion_runs.join(t.raw_records.select("run_id").distinct(), "run_id", "left_semi")
    w = Window.partitionBy("source_system_id").orderBy(F.col("created_at").desc(), F.col("run_id").desc())
    ranked = with_rows.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= 2)
    pairs = (ranked.groupBy("source_system_id")
             .agg(F.max_by("run_id", F.when(F.col("rk") == 1, F.col("created_at"))).alias("newer"),
                  F.max_by("run_id", F.when(F.col("rk") == 2, F.col("created_at"))).alias("older"),
                  F.max(F.when(F.col("rk") == 2, F.col("created_at"))).alias("older_at"))
             .filter(F.col("older").isNotNull())
             .orderBy(F.col("older_at").desc(), "source_system_id").limit(1).collect())
    if not pairs:
        return None
    return pairs[0].older, pairs[0].newer


def snapshot_diff(spark: SparkSession, base_dir: str, run_a: str | None = None,
                  run_b: str | None = None) -> DataFrame:
    if run_a is None or run_b is None:
        pair = latest_run_pair(spark, base_dir)
        run_a, run_b = pair if pair else ("", "")
    return S.snapshot_diff(Tables(spark, base_dir).raw_records, run_a, run_b)


def config_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return C.config_duplicate_keys(t.canonical_fields, t.transformation_rules, t.standardization_rules,
                                   t.field_mappings, t.source_systems)


def config_dangling_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return C.config_dangling_refs(t.field_mappings, t.source_systems, t.canonical_fields,
                                  t.transformation_rules, t.standardization_rules)


def canonical_name_format(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.canonical_name_format(Tables(spark, base_dir).canonical_fields)


def rule_config_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return C.rule_config_validity(t.transformation_rules, t.standardization_rules)


def required_field_unmapped(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return C.required_field_unmapped(t.source_systems, t.canonical_fields, t.field_mappings)


def unmapped_source_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return C.unmapped_source_keys(t.staging_entities, t.field_mappings)


def default_rules_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return C.default_rules_seed(t.tenants, t.transformation_rules, t.standardization_rules,
                                t.canonical_fields)


def injection_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return C.injection_scan(t.file_uploads, t.source_systems, t.transformation_rules,
                            t.standardization_rules, t.canonical_fields)


def config_json_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return C.config_json_limits(t.transformation_rules, t.source_systems)


def lookup_export(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return C.lookup_export(t.standardization_rules, t.tenants)
