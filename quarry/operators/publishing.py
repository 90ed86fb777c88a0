"""Publishing of canonical records as master entities with dated attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE = ["tenant_id", "entity_type", "entity_code"]
SOURCED = ["entity_id", "attribute_name", "source_code"]
JSON_STRING = r'(?s)^\s*"(?:[^"\\]++|\\.)*+"\s*$'


def plain_text(value: Column) -> Column:
    """The text of a JSON string; anything else as it is."""
    return F.coalesce(F.when(value.rlike(JSON_STRING), F.try_variant_get(F.try_parse_json(value), "$", "string")), value)


def quoted(text: Column) -> Column:
    """Text as a JSON string."""
    items = F.to_json(F.array(text))
    return F.substring(items, F.lit(2), F.length(items) - 2)


def newest_records(versions: DataFrame, sources: DataFrame) -> DataFrame:
    """The newest canonical payload of every source record: tenant, type, code, source_code, payload.

    Records without an id and those of unknown sources are left out."""
    newest = F.max_by("canonical_payload", F.struct("loaded_at", "staging_id"))
    return (versions.withColumnRenamed("source_record_id", "entity_code").filter(F.col("entity_code").isNotNull())
                    .join(sources.select("source_system_id", "source_code"), "source_system_id")
                    .groupBy(*CODE, "source_code").agg(newest.alias("payload")))


def with_entity(records: DataFrame, entities: DataFrame, new_id: Column) -> DataFrame:
    """Records with the entity of their code, its version and ``is_new``; of several the lowest id.

    A record without an entity gets a new one under ``new_id``.  One whose entities are all deleted is dropped."""
    own = F.min(F.when(~F.col("is_deleted"), F.struct("entity_id", "version_number")))
    known = entities.groupBy(*CODE).agg(own.alias("own"), F.lit(True).alias("is_known"))
    return (records.join(known, CODE, "left").filter(F.col("is_known").isNull() | F.col("own").isNotNull())
                   .select(*records.columns, F.coalesce("own.entity_id", new_id).alias("entity_id"), F.col("own.version_number").alias("version_number"),
                           F.col("own").isNull().alias("is_new")))


def open_values(attributes: DataFrame) -> DataFrame:
    """Rows without an end: attribute_id, entity, attribute, source and the value as text."""
    return (attributes.filter(F.col("effective_to").isNull())
                      .select("attribute_id", "entity_id", "attribute_name", F.col("source_system").alias("source_code"), plain_text(F.col("attribute_value")).alias("value")))


def attribute_changes(records: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per value of a record that isn't the only open one of its entity, attribute and source.

    A new entity without any value has one row without an attribute."""
    real = F.map_filter("payload", lambda _, value: value.isNotNull() & (value != ""))
    values = records.select(*(c for c in records.columns if c != "payload"), F.explode_outer(real).alias("attribute_name", "new_value"))
    old = open_values(attributes).groupBy(*SOURCED).agg(F.array_sort(F.collect_set("value")).alias("old_values"))
    rows = values.join(old, SOURCED, "left").withColumn("old_values", F.coalesce("old_values", F.array().cast("array<string>")))
    return rows.filter(F.when(F.col("attribute_name").isNull(), F.col("is_new")).otherwise(F.col("old_values") != F.array("new_value")))
