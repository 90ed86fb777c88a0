"""Jobs over the master entity tables: ``entity``, ``entity_attribute``, ``entity_relationship`` and ``entity_signal``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.operators import timeline as TL
from quarry.sources.tables import Tables

# Share of entities, in percent, that may change an attribute between two days.
DRIFT_THRESHOLDS = {
    "CUSTOMER": {"customer_name": 2.0, "primary_email": 5.0, "city": 7.5, "credit_limit": 12.0},
    "SUPPLIER": {"supplier_name": 2.0, "payment_days": 6.5},
    "PRODUCT": {"product_name": 3.0, "list_price": 10.0},
}


def attribute_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """One timeline per entity and attribute out of overlapping values from several sources."""
    return TL.attribute_timeline(Tables(spark, base_dir).entity_attribute)


def attribute_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of an attribute with its previous and new value."""
    return TL.attribute_history(attribute_timeline(spark, base_dir))


def attribute_as_of(spark: SparkSession, base_dir: str, as_of: str = "2026-06-30") -> DataFrame:
    """The values that entities have on one day."""
    values = TL.values_on(Tables(spark, base_dir).entity_attribute, attribute_value=F.lit(as_of).cast("date"))
    return values.filter(F.col("attribute_value").isNotNull())


def attribute_drift_by_domain(spark: SparkSession, base_dir: str, day_a: str = "2026-06-01", day_b: str = "2026-09-01",
                              thresholds: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Share of entities that changed an attribute between two days, against the attribute's own threshold."""
    t = Tables(spark, base_dir)
    rows = [(kind, name, float(limit)) for kind, limits in (DRIFT_THRESHOLDS if thresholds is None else thresholds).items() for name, limit in limits.items()]
    limits = spark.createDataFrame(rows, "entity_type string, attribute_name string, threshold double")
    return TL.attribute_drift(t.entity_attribute, t.entity, F.lit(day_a).cast("date"), F.lit(day_b).cast("date"), limits)


def entity_signal_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling 30-day signal features for every entity and day with a signal."""
    t = Tables(spark, base_dir)
    return TL.signal_features(t.entity_signal, t.entity)


def parent_links(entities: DataFrame) -> DataFrame:
    """(child_id, parent_id) of undeleted entities; a deleted or missing parent, or one of another tenant, is none."""
    known = entities.filter(~F.col("is_deleted"))
    parents = known.select(F.col("entity_id").alias("parent_id"), F.col("tenant_id").alias("parent_tenant")).distinct()
    links = known.select(F.col("entity_id").alias("child_id"), F.col("parent_entity_id").alias("parent_id"), "tenant_id").join(parents, "parent_id")
    return links.filter(F.col("tenant_id") == F.col("parent_tenant")).select("child_id", "parent_id")


def entity_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Path from the topmost owner down to every undeleted entity, with its depth; an entity without parent is a root."""
    entities = Tables(spark, base_dir).entity
    paths = G.expand_hierarchy(parent_links(entities))
    known = entities.filter(~F.col("is_deleted")).select("entity_id", "tenant_id").distinct()
    return known.join(paths, F.col("entity_id") == F.col("node_id"), "left").select(
        "entity_id", "tenant_id", F.coalesce("path", F.array("entity_id")).alias("path"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("root_id", "entity_id").alias("root_id"), F.coalesce("cycle", F.lit(False)).alias("cycle"))


def holding_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signals of every entity together with all that it owns, directly or through others.

    Signals are summed per entity first; each entity's sums then count for every owner on its path, once."""
    t = Tables(spark, base_dir)
    severe = F.coalesce(F.upper("severity").isin("HIGH", "CRITICAL"), F.lit(False))
    own = (t.entity_signal.filter(~F.col("is_deleted")).groupBy("entity_id")
            .agg(F.count("*").alias("signals"), F.count_if(severe).alias("severe"), F.sum(F.when(~F.isnan("signal_value"), F.col("signal_value"))).alias("exposure")))
    members = entity_hierarchy(spark, base_dir).join(own, "entity_id", "left").select(F.explode("path").alias("entity_id"), "signals", "severe", "exposure")
    return members.groupBy("entity_id").agg(F.count("*").alias("members"), F.coalesce(F.sum("signals"), F.lit(0)).alias("signals"),
                                            F.coalesce(F.sum("severe"), F.lit(0)).alias("severe"), F.sum("exposure").alias("exposure"))


def between(relationships: DataFrame, known: DataFrame) -> DataFrame:
    """Relationships with a known entity at both ends."""
    for end in ("source_entity_id", "target_entity_id"):
        relationships = relationships.join(known.withColumnRenamed("entity_id", end), end, "left_semi")
    return relationships


def relationship_paths(spark: SparkSession, base_dir: str, day: str = "2026-06-30", start_entity_id: str | None = None) -> DataFrame:
    """Cheapest route from one entity to every other that it reaches over the relationships valid on ``day``.

    The start is the undeleted entity with the most outgoing relationships, unless one is given."""
    t = Tables(spark, base_dir)
    known = t.entity.filter(~F.col("is_deleted")).select("entity_id").distinct()
    if start_entity_id is None:
        busiest = t.entity_relationship.groupBy(F.col("source_entity_id").alias("entity_id")).count().join(known, "entity_id", "left_semi")
        found = busiest.orderBy(F.desc("count"), "entity_id").first()
    else:
        found = known.filter(F.col("entity_id") == start_entity_id).first()
    if found is None:
        return spark.createDataFrame([], "entity_id string, cost double, path array<string>")
    weight = F.col("weight")
    links = t.entity_relationship.filter(TL.valid_on(F.lit(day).cast("date")) & (weight >= 0) & (weight < float("inf")))
    edges = between(links, known).select(F.col("source_entity_id").alias("src"), F.col("target_entity_id").alias("dst"), weight.cast("double").alias("cost"))
    return G.cheapest_paths(edges, found["entity_id"]).withColumnRenamed("node_id", "entity_id")


def relationship_pagerank(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """PageRank of undeleted entities over the relationships in force on ``as_of`` (default:
    the day the newest relationship was recorded)."""
    t = Tables(spark, base_dir)
    relationships = t.entity_relationship
    day = (F.lit(as_of).cast("date") if as_of is not None
           else F.lit(relationships.agg(F.max("created_at").cast("date")).first()[0]).cast("date"))
    known = t.entity.filter(~F.col("is_deleted")).select("entity_id").distinct()
    ranks = G.pagerank(G.edges_in_force(between(relationships, known), day))
    return ranks.select(F.col("node_id").alias("entity_id"), F.round("rank", 10).alias("pagerank"))
