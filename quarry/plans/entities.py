"""Master-entity analytics jobs over a folder of pipeline tables.

The entity model is derived from the staged data (see
quarry.operators.entities): entities are source records, their versions are
staged loads, their attributes the canonical values of each load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import entities as E
from quarry.operators import graph as G
from quarry.operators import resolution as RS
from quarry.sources.stored import stored_once
from quarry.sources.tables import Tables, table_path
from quarry.streaming.core import all_epochs, run_to_end, start_append_stream, stream_table, work_dir


def _versions(t: Tables) -> DataFrame:
    return E.staged_versions(t.staging_entities, t.raw_records, t.ingestion_runs, t.source_systems)


LOAD_INPUTS = ("staging_entities", "raw_records", "ingestion_runs", "source_systems", "field_mappings", "transformation_rules", "standardization_rules",
               "canonical_fields")


def _canonical_loads(t: Tables) -> DataFrame:
    return E.canonical_versions(_versions(t), t.field_mappings, t.transformation_rules, t.standardization_rules, t.canonical_fields)


def _canonical(t: Tables, entity_type: str | None = None) -> DataFrame:
    """Every staged load with its canonical payload, optionally of one entity type.

    All entity jobs read the same table, which the first of them writes; it is written anew once an input changes."""
    loads = stored_once(t.spark, "entity-loads", [table_path(t.base_dir, name) for name in LOAD_INPUTS], lambda: _canonical_loads(t))
    return loads if entity_type is None else loads.filter(F.col("entity_type") == entity_type)


def entity_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every master entity with its canonical payload and load time."""
    return E.entity_versions(_canonical(Tables(spark, base_dir)))


def current_versions(t: Tables) -> DataFrame:
    """Like ``entity_versions``, of tables that jobs have added to; nothing is stored."""
    return E.entity_versions(_canonical_loads(t))


def active_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.active_entities(_versions(Tables(spark, base_dir)))


def critical_attribute_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return E.critical_attribute_coverage(_canonical(t), t.canonical_fields)


def latest_feature_version(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return E.latest_feature_version(E.entity_features(_canonical(t), t.ingestion_runs))


def weighted_risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return E.weighted_risk_score(_canonical(t), t.raw_records)


# Change of the drift score in one day that names and identifiers may show; other attributes may change faster.
VELOCITY_THRESHOLDS = {"customer_name": 0.01, "supplier_name": 0.01, "product_name": 0.01, "gst_number": 0.005, "product_code": 0.005}


def drift_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.drift_velocity(_canonical(Tables(spark, base_dir)), thresholds=VELOCITY_THRESHOLDS)


def governance_score(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return E.governance_score(_canonical(t), t.mapping_errors)


def threshold_alerts(spark: SparkSession, base_dir: str, threshold: float = 50.0) -> DataFrame:
    t = Tables(spark, base_dir)
    cv = _canonical(t)
    return E.threshold_alerts(E.weighted_risk_score(cv, t.raw_records), cv, t.mapping_errors, threshold)


def signal_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return E.signal_rollup(t.mapping_errors, _versions(t))


def customer_records(cv: DataFrame) -> DataFrame:
    """Latest canonical payload of each customer entity, key attributes as columns."""
    latest = (cv.filter(F.col("entity_type") == "CUSTOMER")
                .groupBy("entity_id", "tenant_id")
                .agg(F.max_by(F.struct("canonical", "created_at"), F.struct("created_at", "staging_id")).alias("l")))
    c = F.col("l.canonical")
    return latest.select("entity_id", "tenant_id", F.col("l.created_at").alias("loaded_at"), c.alias("canonical"),
                         c["customer_name"].alias("customer_name"), c["primary_email"].alias("primary_email"),
                         c["primary_phone"].alias("primary_phone"), c["gst_number"].alias("gst_number"))


def _customer_records_once(t: Tables) -> DataFrame:
    """Customer records checkpointed once, for jobs that read them more than once."""
    recs = customer_records(_canonical(t, "CUSTOMER"))
    G.ensure_checkpoint_dir(recs)
    return recs.checkpoint()


def near_duplicate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = customer_records(_canonical(Tables(spark, base_dir), "CUSTOMER"))
    return RS.match_clusters(recs)


def golden_record_survivorship(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = _customer_records_once(Tables(spark, base_dir))
    clusters = RS.match_clusters(recs)
    values = recs.select("entity_id", "loaded_at", F.explode("canonical").alias("attribute_name", "attribute_value"))
    return RS.golden_records(values, clusters)


def signal_buffer_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consume OPEN mapping errors as a signal stream, resolve each to its
    entity, and record it as processed (COMPLETED) or FAILED."""
    t = Tables(spark, base_dir)
    lookup = E.entity_lookup(_versions(t)).drop("tenant_id", "entity_type")
    wd = work_dir(spark, "signal-buffer")
    buffer = stream_table(spark, base_dir, "mapping_errors").filter(F.col("status") == "OPEN")
    enriched = E.enrich_signals(buffer, lookup)
    run_to_end(start_append_stream(enriched, f"{wd}/out", f"{wd}/checkpoint"))
    return all_epochs(spark, f"{wd}/out", enriched.schema)
