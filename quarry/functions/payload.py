"""JSON payload access on the JVM.

Payload columns (raw_data, entity_data, configs, audit snapshots) are JSON
text.  ``from_json(c, 'map<string,variant>')`` parses a top-level object into
an ordered map whose values keep their JSON type, so checks such as "a string
that is blank" or "a number" stay exact without a Python UDF.  Text that is
not a JSON object parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import ustrip

VARIANT_MAP = "map<string,variant>"
RECORD_ID_KEYS = ("id", "externalId", "external_id", "source_record_id", "recordId")


def parse_object(c: Column) -> Column:
    """Top-level JSON object -> map<string, variant> (null when not an object)."""
    return F.from_json(c, VARIANT_MAP)


def is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def is_json_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def variant_text(v: Column) -> Column:
    """Strings as is, JSON null as null, anything else as compact JSON text."""
    return (F.when(is_json_null(v), F.lit(None).cast("string"))
            .when(is_string(v), F.variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def variant_json(v: Column) -> Column:
    """Compact JSON text of any value (strings quoted, null as 'null')."""
    return F.when(v.isNull(), F.lit("null")).otherwise(F.to_json(v))


def text_map(c: Column) -> Column:
    """JSON object text -> map<string,string> of top-level values as text."""
    return F.transform_values(parse_object(c), lambda k, v: variant_text(v))


def key_count(c: Column) -> Column:
    """Number of top-level keys; 0 when null or not an object."""
    return F.coalesce(F.size(parse_object(c)), F.lit(0))


def _expand_level(entries: Column) -> Column:
    def child(e):
        children = F.map_entries(F.from_json(F.to_json(e["value"]), VARIANT_MAP))
        return F.transform(children, lambda ch: F.struct(
            F.concat(e["path"], F.lit("."), ch["key"]).alias("path"),
            ch["value"].alias("value")))

    return F.flatten(F.transform(
        entries,
        lambda e: F.when(is_object(e["value"]), child(e)).otherwise(F.array(e))))


def flatten_paths(c: Column, levels: int = 8) -> Column:
    """Dotted-path leaves of a JSON object: nested objects expand, arrays and
    scalars are leaves, empty objects vanish.  Expands ``levels`` object
    levels; callers finish deeper documents with :func:`flatten_rows`."""
    entries = F.transform(F.map_entries(parse_object(c)),
                          lambda e: F.struct(e["key"].alias("path"), e["value"].alias("value")))
    for _ in range(levels):
        entries = _expand_level(entries)
    return entries


def flatten_rows(df: DataFrame, json_col: str, keep: list[str], levels: int = 8) -> DataFrame:
    """One row per (kept columns, path, value) leaf of ``json_col``.

    Expands ``levels`` nesting levels inside each row; leaves that are still
    objects (documents deeper than that) are expanded again by another pass,
    so any depth is handled exactly.  Only documents that deep pay for the
    extra passes.
    """
    leaves = (df.select(*keep, F.explode(flatten_paths(F.col(json_col), levels)).alias("leaf"))
                .select(*keep, F.col("leaf.path").alias("path"), F.col("leaf.value").alias("value")))
    return flatten_rows_from_leaves(leaves, keep, levels)


def flatten_rows_from_leaves(leaves: DataFrame, keep: list[str], levels: int) -> DataFrame:
    deep = leaves.filter(is_object(F.col("value")))
    if deep.limit(1).count() == 0:
        return leaves
    done = leaves.filter(~is_object(F.col("value")))
    again = (deep.withColumn("__obj", F.to_json("value"))
                 .select(*keep, "path", F.explode(flatten_paths(F.col("__obj"), levels)).alias("leaf"))
                 .select(*keep, F.concat(F.col("path"), F.lit("."), F.col("leaf.path")).alias("path"),
                         F.col("leaf.value").alias("value")))
    return done.unionByName(flatten_rows_from_leaves(again, keep, levels))


def nested_text(c: Column, path: str) -> Column:
    """The value that a dotted path leads to from key to key, as text; null where a key is missing or a step is no object."""
    first, *rest = path.split(".")
    value = parse_object(c)[first]
    for key in rest:
        value = F.from_json(F.when(is_object(value), F.to_json(value)), VARIANT_MAP)[key]
    return variant_text(value)


def payload_record_id(payload_text: Column) -> Column:
    """First non-blank value among the usual id keys, null without one."""
    # Each step is an array function, so that it is evaluated once: the payload is parsed once and only these values become text.
    values = F.transform(F.array(parse_object(payload_text)), lambda m: F.array(*(m[k] for k in RECORD_ID_KEYS)))[0]
    return F.get(F.filter(F.transform(values, variant_text), lambda v: ustrip(v) != ""), F.lit(0))


def source_record_id(payload_text: Column, row_index: Column) -> Column:
    """The payload's record id, else 'row-<index>'."""
    return F.coalesce(payload_record_id(payload_text),
                      F.concat(F.lit("row-"), F.coalesce(row_index.cast("string"), F.lit("?"))))
