"""Merging of master entities that are the same party."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import NULL_LIKE_LOAD, ustrip
from quarry.operators.graph import connected_components


def alike_parties(entities: DataFrame) -> DataFrame:
    """(entity_id, created_at, party) of undeleted entities: those of one tenant and type with the same name are one party.

    Names are compared without outer white space and case.  A placeholder in place of a name says nothing."""
    name = F.lower(ustrip(F.col("entity_name")))
    return (entities.filter(~F.col("is_deleted") & ~name.isin("unnamed", *NULL_LIKE_LOAD))
                    .select("entity_id", "created_at", F.struct("tenant_id", "entity_type", name.alias("name")).alias("party")))


def paired_parties(entities: DataFrame, pairs: DataFrame) -> DataFrame:
    """(entity_id, created_at, party) of undeleted entities that ``pairs`` (entity_id, other_id) link, directly or through others.

    Pairs with an unknown or deleted entity, or of two tenants or types, are ignored."""
    known = entities.filter(~F.col("is_deleted"))
    kind = F.struct("tenant_id", "entity_type")
    links = (pairs.select("entity_id", "other_id").join(known.select("entity_id", kind.alias("kind")), "entity_id")
                  .join(known.select(F.col("entity_id").alias("other_id"), kind.alias("other_kind")), "other_id")
                  .filter(F.col("kind") == F.col("other_kind")))
    parties = connected_components(links.select(F.col("entity_id").alias("src"), F.col("other_id").alias("dst")))
    return known.select("entity_id", "created_at").join(parties.select(F.col("node_id").alias("entity_id"), F.col("label").alias("party")), "entity_id")


def survivors(parties: DataFrame) -> DataFrame:
    """(entity_id, survivor_id) of every entity that gives way to the oldest of its party; ties go to the lowest id."""
    first = parties.groupBy("party").agg(F.min(F.struct("created_at", "entity_id")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return (parties.join(first, "party").select("entity_id", F.col("first.entity_id").alias("survivor_id"))
                   .filter(F.col("entity_id") != F.col("survivor_id")))


def with_dependents(merged: DataFrame, entities: DataFrame, attributes: DataFrame, relationships: DataFrame, signals: DataFrame) -> DataFrame:
    """``merged`` with the number of rows that hang on each entity; a relationship of an entity with itself counts once."""
    ends = F.array_distinct(F.array("source_entity_id", "target_entity_id"))
    found = {"attributes": attributes, "signals": signals, "links": relationships.select(F.explode(ends).alias("entity_id")),
             "children": entities.select(F.col("parent_entity_id").alias("entity_id"))}
    for name, rows in found.items():
        merged = merged.join(rows.groupBy("entity_id").agg(F.count("*").alias(name)), "entity_id", "left")
    return merged.na.fill(0, list(found))
