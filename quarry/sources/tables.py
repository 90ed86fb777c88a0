"""Read the pipeline tables stored as Parquet under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PIPELINE_TABLES = (
    "tenants", "source_systems", "canonical_fields", "transformation_rules",
    "standardization_rules", "field_mappings", "ingestion_runs", "file_uploads",
    "raw_records", "staging_entities", "mapping_errors", "audit_log",
)


def apply_query_conf(spark: SparkSession) -> None:
    """Runtime settings the jobs rely on: JSON objects with a repeated key keep
    the last value (as JSON readers do) instead of failing the job, and
    timestamps render in UTC."""
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table as a lazily scanned DataFrame (filters and columns push down)."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).raw_records``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        apply_query_conf(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
