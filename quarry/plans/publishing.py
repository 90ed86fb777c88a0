"""Jobs that change the master entities: publish canonical records into them and merge those that are the same party."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import merging as M
from quarry.operators import publishing as P
from quarry.plans.entities import current_versions, entity_versions
from quarry.plans.jobs import stable_id
from quarry.plans.run_control import audit_rows, mark, next_number, planned
from quarry.sources.current import CurrentTables
from quarry.streaming.core import work_dir


def publish_entities_job(spark: SparkSession, base_dir: str, store_root: str, versions: DataFrame | None = None) -> DataFrame:
    """Bring the newest canonical payload of every source record into its master entity, and return the changed values.

    Entities are found by their code and made where there is none.  Values that are replaced end on the day of the run, on
    which the new ones start; each changed entity gets the next version.  ``versions`` are those of the current tables
    unless they are given."""
    t = CurrentTables(spark, base_dir, store_root)
    store, number = t.store, next_number(t.store, "publish_entities")

    def plan_rows():
        newest = P.newest_records(current_versions(t) if versions is None else versions, t.source_systems)
        name = F.element_at("payload", F.concat(F.lower("entity_type"), F.lit("_name")))
        records = P.with_entity(newest.withColumn("entity_name", name), t.entity, stable_id(*(F.col(c) for c in P.CODE)))
        return P.attribute_changes(records, t.entity_attribute).withColumn("changed_at", F.current_timestamp())
    plan = planned(store, f"publish_entities_{number}", plan_rows)
    changes = plan.filter(F.col("attribute_name").isNotNull())
    day, at = F.col("changed_at").cast("date"), F.col("changed_at")

    named = F.min(F.when(F.col("entity_name") != "", F.struct("source_code", "entity_name")))["entity_name"]
    new = plan.filter("is_new").groupBy("entity_id", *P.CODE, "changed_at").agg(F.coalesce(named, F.lit("Unnamed")).alias("entity_name"))
    store.append("entity", new.select("entity_id", *P.CODE, "entity_name", F.lit("ACTIVE").alias("status"), F.lit("ACTIVE").alias("lifecycle_stage"),
                                      F.lit(1).alias("version_number"), F.lit(False).alias("is_deleted"), at.alias("created_at"), at.alias("updated_at")), ["entity_id"])
    ended = P.open_values(t.entity_attribute).join(changes.select(*P.SOURCED, "new_value", "changed_at"), P.SOURCED).filter(F.col("value") != F.col("new_value"))
    store.append("ended_attributes", ended.select("attribute_id", day.alias("ended_on")), ["attribute_id"])
    critical = (t.canonical_fields.filter((F.col("status") == "ACTIVE") & F.col("is_required"))
                 .select("tenant_id", "entity_type", F.col("canonical_field_name").alias("attribute_name"), F.lit(True).alias("critical")).distinct())
    started = changes.filter(~F.array_contains("old_values", F.col("new_value"))).join(critical, ["tenant_id", "entity_type", "attribute_name"], "left")
    store.append("entity_attribute", started.select(
        stable_id(*(F.col(c) for c in P.SOURCED), at).alias("attribute_id"), "entity_id", "attribute_name", P.quoted(F.col("new_value")).alias("attribute_value"),
        day.alias("effective_from"), F.col("source_code").alias("source_system"), F.coalesce("critical", F.lit(False)).alias("is_critical_data_element"),
        at.alias("created_at")), ["attribute_id"])
    raised = changes.filter(~F.col("is_new")).select("entity_id", (F.col("version_number") + 1).alias("version_number"), at.alias("updated_at")).distinct()
    store.append("entity_changes", raised, ["entity_id", "updated_at"])
    store.append("attribute_changes", changes.select(*P.SOURCED, "old_values", "new_value", "changed_at"), [*P.SOURCED, "changed_at"])
    mark(store, "publish_entities", number, finished=True)
    return changes.select(*P.CODE, "source_code", "attribute_name", "old_values", "new_value", "is_new")


def merge_entities_job(spark: SparkSession, base_dir: str, store_root: str, pairs: DataFrame | None = None) -> DataFrame:
    """Merge entities that are the same party into the oldest of them, and return the others with what hung on them.

    ``pairs`` (entity_id, other_id) names the same parties; without it they are the entities of one tenant and type with one
    name.  Attributes, signals, relationships and children move to the survivor; merged entities stay, marked as deleted."""
    t = CurrentTables(spark, base_dir, store_root)
    number = next_number(t.store, "merge_entities")

    def plan_rows():
        parties = M.alike_parties(t.entity) if pairs is None else M.paired_parties(t.entity, pairs)
        merged = M.with_dependents(M.survivors(parties), t.entity, t.entity_attribute, t.entity_relationship, t.entity_signal)
        return merged.join(t.entity.select("entity_id", "tenant_id"), "entity_id").withColumn("merged_at", F.current_timestamp())
    plan = planned(t.store, f"merge_entities_{number}", plan_rows)
    ids = lambda column: F.to_json(F.struct(F.col(column).alias("entity_id")))
    t.store.append("audit_log", audit_rows(plan, "entity", "entity_id", "MERGE", ids("entity_id"), ids("survivor_id"), F.col("merged_at")), ["audit_id"])
    moves = plan.select("entity_id", "survivor_id", "merged_at")
    earlier = t.survivors()
    if earlier is not None:  # what moved to an entity that is now merged itself moves on
        onward = moves.select(F.col("entity_id").alias("via"), F.col("survivor_id").alias("last"), "merged_at")
        moves = moves.unionByName(earlier.join(onward, F.col("survivor_id") == F.col("via")).select("entity_id", F.col("last").alias("survivor_id"), "merged_at"))
    t.store.append("merged_entities", moves, ["entity_id", "merged_at"])
    mark(t.store, "merge_entities", number, finished=True)
    return plan.select("entity_id", "survivor_id", "attributes", "signals", "links", "children")


# ---------------------------------------------------------------------------
# The same jobs with a store of their own, which show what they do and leave the tables alone
# ---------------------------------------------------------------------------

def publish_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_entities_job(spark, base_dir, work_dir(spark, "publish-entities"), entity_versions(spark, base_dir))


def merge_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_entities_job(spark, base_dir, work_dir(spark, "merge-entities"))
