"""Master-entity analytics derived from the staged data.

The pipeline declares entity, attribute-history, feature, risk, drift,
governance, alert, relationship and signal tables without filling them.
These operators derive them from what the pipeline does hold:

* an entity is one source record — (tenant, source, entity type, source
  record id) — and every staged load of it is a version;
* its attributes are the canonical values the configured mappings, rules and
  lookups give each version (the normalization compiler over all rows);
* attribute validity runs from the load that set a value to the load that
  changed it.

All steps are joins, aggregates and range-sliced sequences, so no entity or
group — however hot — is collected into one task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.payload import payload_record_id, source_record_id
from quarry.functions.text import NULL_LIKE_STAGING, is_null_like
from quarry.operators import normalize as N
from quarry.operators.lineage import dq_score, raw_origins
from quarry.operators.sequence import sequence_within_groups

RISK_WEIGHTS = {"completeness": 0.25, "validity": 0.30, "duplication": 0.30, "staleness": 0.15}
RISK_BANDS = (("LOW", 25.0), ("MODERATE", 50.0), ("HIGH", 75.0))  # upper bounds; above is CRITICAL
STALE_DAYS = 180.0
SLA_HOURS = 24.0


def entity_id(tenant: Column, source: Column, entity_type: Column, record_id: Column) -> Column:
    """Stable id of a source record as a master entity."""
    return F.md5(F.concat_ws("|", tenant, source, entity_type, record_id))


def staged_versions(staging: DataFrame, raw: DataFrame, runs: DataFrame, sources: DataFrame) -> DataFrame:
    """Staged rows as entity versions: entity id, entity type, record id, load time."""
    s = N.with_entity_type(staging, runs, sources, prefer_mapped=True).filter(F.col("entity_type").isNotNull())
    s = s.join(raw.select("raw_record_id", "row_index", "checksum_md5",
                          F.col("created_at").alias("landed_at")), "raw_record_id", "left")
    rid = source_record_id(F.col("entity_data"), F.col("row_index"))
    return s.select("*", rid.alias("source_record_id")).withColumn(
        "entity_id", entity_id(F.col("tenant_id"), F.col("source_system_id"), F.col("entity_type"),
                               F.col("source_record_id")))


def canonical_versions(versions: DataFrame, mappings: DataFrame, trules: DataFrame, srules: DataFrame,
                       canonical: DataFrame) -> DataFrame:
    """Each version with its canonical payload (all mappings, no early stop)."""
    ev = N.evaluated(versions, mappings, trules, srules, canonical)
    return ev.select("entity_id", "tenant_id", "source_system_id", "entity_type", "source_record_id",
                     "staging_id", "raw_record_id", "state", "created_at", "landed_at", "checksum_md5",
                     "entity_data", "run_id",
                     F.col("__std_map").alias("canonical"), F.col("__ok").alias("valid"),
                     (F.col("__n_mappings") > 0).alias("mapped"))


def entity_versions(loads: DataFrame) -> DataFrame:
    """Every version of every entity: its first load, and each that changed a key or value of its canonical payload.

    Loads that were rejected, fail normalization or have no mappings don't count.  A load without a record id is an entity
    of its own.  Payloads are compared by digest, so numbering moves only short rows."""
    good = loads.filter((F.col("state") != "REJECTED") & F.col("valid") & F.col("mapped")).withColumn("source_record_id", payload_record_id(F.col("entity_data")))
    own = F.array("tenant_id", "source_system_id", "entity_type", "source_record_id", F.when(F.col("source_record_id").isNull(), F.col("staging_id")))
    rows = good.withColumn("entity_id", F.md5(F.to_json(own))).withColumn("digest", F.sha2(F.to_json(F.sort_array(F.map_entries("canonical"))), 256))
    order = ["created_at", "staging_id"]
    loaded = rows.select("entity_id", "digest", *order).repartition("entity_id", F.to_date("created_at"))  # numbering reads it twice, from one shuffle
    steps = sequence_within_groups(loaded, ["entity_id"], order, carry=["digest"])
    changed = steps.filter((F.col("seq") == 1) | (F.col("digest") != F.col("prev_digest"))).select("entity_id", *order)
    numbers = sequence_within_groups(changed, ["entity_id"], order).select("staging_id", F.col("seq").cast("int").alias("version"))
    return rows.join(numbers, "staging_id").select("staging_id", "entity_id", "tenant_id", "source_system_id", "entity_type", "source_record_id", "version",
                                                   F.col("canonical").alias("canonical_payload"), F.col("created_at").alias("loaded_at"))


def active_entities(versions: DataFrame) -> DataFrame:
    """Current master entities: latest version per entity, rejected ones excluded."""
    latest = F.max_by(F.struct("staging_id", "state", "created_at", "run_id"), F.struct("created_at", "staging_id"))
    e = (versions.groupBy("entity_id", "tenant_id", "source_system_id", "entity_type", "source_record_id")
                 .agg(latest.alias("l"), F.count(F.lit(1)).alias("version_number"),
                      F.min("created_at").alias("first_seen_at")))
    out = e.select("entity_id", "tenant_id", "source_system_id", "entity_type", "source_record_id",
                   F.col("version_number").cast("int").alias("version_number"),
                   F.col("l.staging_id").alias("latest_staging_id"), F.col("l.state").alias("lifecycle_stage"),
                   F.col("l.created_at").alias("updated_at"), "first_seen_at",
                   (F.col("l.state") == "REJECTED").alias("is_deleted"))
    return out.filter(~F.col("is_deleted"))


def attribute_observations(cv: DataFrame) -> DataFrame:
    return cv.select("entity_id", "tenant_id", "entity_type", "staging_id", F.col("created_at").alias("observed_at"),
                     F.explode("canonical").alias("attribute_name", "attribute_value"))


def loaded_again(cv: DataFrame) -> DataFrame:
    """The loads of entities that have more than one, the only ones that can show a change."""
    again = cv.groupBy("entity_id").agg(F.count(F.lit(1)).alias("loads")).filter("loads > 1").select("entity_id")
    return cv.join(again, "entity_id", "left_semi")


def critical_attribute_coverage(cv: DataFrame, canonical: DataFrame) -> DataFrame:
    """Per (tenant, entity type) and critical (required) field: entities whose
    latest canonical payload carries a real value, out of all entities."""
    latest = (cv.groupBy("entity_id", "tenant_id", "entity_type")
                .agg(F.max_by("canonical", F.struct("created_at", "staging_id")).alias("canonical")))
    totals = latest.groupBy("tenant_id", "entity_type").agg(F.count(F.lit(1)).alias("entities"))
    cde = (canonical.filter((F.col("status") == "ACTIVE") & F.col("is_required"))
                    .select("tenant_id", "entity_type", F.col("canonical_field_name").alias("attribute_name"))
                    .distinct())
    carried = (latest.select("tenant_id", "entity_type", F.explode("canonical").alias("attribute_name", "v"))
                     .filter(~is_null_like(F.col("v"), NULL_LIKE_STAGING))
                     .groupBy("tenant_id", "entity_type", "attribute_name")
                     .agg(F.count(F.lit(1)).alias("entities_with_value")))
    j = (cde.join(totals, ["tenant_id", "entity_type"], "inner")
            .join(carried, ["tenant_id", "entity_type", "attribute_name"], "left")
            .withColumn("entities_with_value", F.coalesce("entities_with_value", F.lit(0))))
    return j.select("tenant_id", "entity_type", "attribute_name", "entities", "entities_with_value",
                    F.round(F.col("entities_with_value") * 100.0 / F.col("entities"), 2).alias("coverage_pct"))


def entity_features(cv: DataFrame, runs: DataFrame) -> DataFrame:
    """Feature store rows: per entity and load, numeric features of that version.

    feature_version numbers an entity's loads in time order; versions loaded by
    a FAILED run are kept but inactive."""
    n_fields = F.size(F.map_keys("canonical"))
    filled = F.size(F.filter(F.map_values("canonical"), lambda v: ~is_null_like(v, NULL_LIKE_STAGING)))
    base = (cv.join(runs.select("run_id", F.col("state").alias("run_state")), "run_id", "left")
              .select("entity_id", "staging_id", "created_at",
                      (F.col("run_state") != "FAILED").alias("is_active"),
                      F.array(
                          F.struct(F.lit("dq_score").alias("feature_name"),
                                   dq_score(F.col("entity_data")).cast("decimal(15,6)").alias("feature_value")),
                          F.struct(F.lit("completeness").alias("feature_name"),
                                   F.when(n_fields > 0, filled / n_fields).otherwise(F.lit(0.0))
                                    .cast("decimal(15,6)").alias("feature_value")),
                          F.struct(F.lit("valid").alias("feature_name"),
                                   F.col("valid").cast("int").cast("decimal(15,6)").alias("feature_value")),
                      ).alias("features")))
    seq = sequence_within_groups(base, ["entity_id"], ["created_at", "staging_id"])
    return seq.select("entity_id", F.col("seq").cast("int").alias("feature_version"), "is_active",
                      F.col("created_at").alias("computed_at"), F.explode("features").alias("f")) \
              .select("entity_id", "f.feature_name", "f.feature_value", "feature_version", "is_active",
                      "computed_at")


def latest_feature_version(features: DataFrame) -> DataFrame:
    """Highest active version of every (entity, feature)."""
    return (features.filter(F.col("is_active"))
                    .groupBy("entity_id", "feature_name")
                    .agg(F.max_by(F.struct("feature_version", "feature_value", "computed_at"),
                                  F.col("feature_version")).alias("l"))
                    .select("entity_id", "feature_name", "l.feature_version", "l.feature_value", "l.computed_at"))


def weighted_risk_score(cv: DataFrame, raw: DataFrame, weights: dict | None = None,
                        bands=RISK_BANDS, stale_days: float = STALE_DAYS) -> DataFrame:
    """Weighted 0-100 risk per entity from four dimensions, with a category.

    completeness: share of empty canonical values; validity: share of loads
    that fail normalization; duplication: share of loads whose payload
    repeats an earlier row of the tenant; staleness: time since the last load
    relative to ``stale_days`` (capped), measured at the newest load seen."""
    w = dict(RISK_WEIGHTS, **(weights or {}))
    origins = raw_origins(raw.select("raw_record_id", "tenant_id", "run_id", "checksum_md5", "created_at",
                                     "row_index"))
    n_fields = F.size(F.map_keys("canonical"))
    filled = F.size(F.filter(F.map_values("canonical"), lambda v: ~is_null_like(v, NULL_LIKE_STAGING)))
    loads = cv.select("entity_id", "tenant_id", "entity_type", "created_at", "raw_record_id", "checksum_md5",
                      F.when(n_fields > 0, 1.0 - filled / n_fields).otherwise(F.lit(1.0)).alias("missing_ratio"),
                      (~F.col("valid")).cast("double").alias("invalid"))
    per_version = loads.join(origins, ["tenant_id", "checksum_md5"], "left").withColumn(
        "duplicate", F.coalesce(F.col("origin_raw_record_id") != F.col("raw_record_id"), F.lit(False)).cast("double"))
    agg = (per_version.groupBy("entity_id", "tenant_id", "entity_type")
           .agg(F.avg("missing_ratio").alias("c"), F.avg("invalid").alias("v"), F.avg("duplicate").alias("d"),
                F.max("created_at").alias("last_loaded_at")))
    newest = cv.agg(F.max("created_at").alias("as_of"))
    a = agg.join(F.broadcast(newest), on=F.lit(True), how="left")
    age = (F.unix_seconds("as_of") - F.unix_seconds("last_loaded_at")) / (stale_days * 86400.0)
    dims = {"completeness_risk": F.col("c") * 100, "validity_risk": F.col("v") * 100,
            "duplication_risk": F.col("d") * 100, "staleness_risk": F.least(F.lit(1.0), age) * 100}
    total = (dims["completeness_risk"] * w["completeness"] + dims["validity_risk"] * w["validity"] +
             dims["duplication_risk"] * w["duplication"] + dims["staleness_risk"] * w["staleness"])
    out = a.select("entity_id", "tenant_id", "entity_type",
                   *[F.round(c, 2).cast("decimal(5,2)").alias(n) for n, c in dims.items()],
                   F.round(total, 2).cast("decimal(5,2)").alias("risk_score"))
    cat = F.lit("CRITICAL")
    for name, upper in reversed(bands):
        cat = F.when(F.col("risk_score") < upper, F.lit(name)).otherwise(cat)
    return out.withColumn("risk_category", cat)


def drift_velocity(cv: DataFrame, threshold: float = 0.05, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Per (tenant, entity type, attribute) and load day: drift score (share of
    re-loaded entities whose value changed), its change per day since the
    previous load day, and a flag when the speed exceeds the attribute's own
    threshold, or ``threshold`` if it has none."""
    own = F.create_map(*(F.lit(x) for item in (thresholds or {}).items() for x in item)).cast("map<string,double>")
    limit = F.coalesce(own[F.col("attribute_name")], F.lit(threshold))
    obs = attribute_observations(loaded_again(cv))
    seq = sequence_within_groups(obs, ["entity_id", "attribute_name"], ["observed_at", "staging_id"],
                                 carry=["attribute_value"])
    again = F.col("seq") > 1
    changed = again & ~F.col("attribute_value").eqNullSafe(F.col("prev_attribute_value"))
    daily = (seq.groupBy("tenant_id", "entity_type", "attribute_name", F.to_date("observed_at").alias("day"))
                .agg(F.count_if(again).alias("compared"), F.count_if(changed).alias("changed"))
                .filter(F.col("compared") > 0)
                .withColumn("drift_score", F.col("changed") / F.col("compared")))
    w = Window.partitionBy("tenant_id", "entity_type", "attribute_name").orderBy("day")
    prev_score, prev_day = F.lag("drift_score").over(w), F.lag("day").over(w)
    out = daily.select("*", prev_score.alias("prev_score"), prev_day.alias("prev_day"))
    velocity = (F.col("drift_score") - F.col("prev_score")) / F.greatest(F.datediff("day", "prev_day"), F.lit(1))
    return out.select("tenant_id", "entity_type", "attribute_name", "day", "compared", "changed",
                      F.round("drift_score", 6).alias("drift_score"), F.round(velocity, 6).alias("drift_velocity"),
                      limit.alias("threshold"),
                      F.coalesce(F.abs(velocity) > limit, F.lit(False)).alias("above_threshold"))


def governance_score(cv: DataFrame, errors: DataFrame, sla_hours: float = SLA_HOURS,
                     weights: tuple[float, float, float] = (0.5, 0.5, 5.0)) -> DataFrame:
    """Per entity: mean quality score, share of loads staged within the SLA,
    OPEN escalations (mapping errors), and a 0-100 governance score
    w_q * quality + w_s * sla% - w_e * escalations, clamped."""
    wq, ws, we = weights
    open_err = (errors.filter(F.col("status") == "OPEN").groupBy("staging_id")
                      .agg(F.count(F.lit(1)).alias("open_errors")))
    within = (F.unix_seconds("created_at") - F.unix_seconds("landed_at")) <= sla_hours * 3600
    per = (cv.join(open_err, "staging_id", "left")
             .select("entity_id", "tenant_id", "entity_type", dq_score(F.col("entity_data")).alias("q"),
                     F.coalesce(within, F.lit(False)).cast("double").alias("sla"),
                     F.coalesce("open_errors", F.lit(0)).alias("esc")))
    agg = (per.groupBy("entity_id", "tenant_id", "entity_type")
              .agg(F.avg("q").alias("quality_score"), F.avg("sla").alias("sla_compliance"),
                   F.sum("esc").alias("escalations")))
    score = F.greatest(F.lit(0.0), F.least(F.lit(100.0), wq * F.col("quality_score") +
                                           ws * F.col("sla_compliance") * 100 - we * F.col("escalations")))
    return agg.select("entity_id", "tenant_id", "entity_type",
                      F.round("quality_score", 2).cast("decimal(5,2)").alias("quality_score"),
                      F.round(F.col("sla_compliance") * 100, 2).cast("decimal(5,2)").alias("sla_compliance_pct"),
                      F.col("escalations").cast("bigint").alias("escalations"),
                      F.round(score, 2).cast("decimal(5,2)").alias("governance_score"))


def threshold_alerts(risk: DataFrame, cv: DataFrame, errors: DataFrame, threshold: float = 50.0) -> DataFrame:
    """An alert per entity whose risk score crosses ``threshold``; its
    lifecycle follows the entity's mapping errors: RESOLVED when all are
    resolved, ACKNOWLEDGED when some are, else OPEN."""
    last = cv.groupBy("entity_id").agg(F.max("created_at").alias("raised_at"))
    err = (cv.select("entity_id", "staging_id").join(errors.select("staging_id", "status", "resolved_at", "resolved_by"),
                                                     "staging_id", "inner")
             .groupBy("entity_id")
             .agg(F.count(F.lit(1)).alias("n_err"), F.count_if(F.col("status") == "RESOLVED").alias("n_res"),
                  F.max("resolved_at").alias("resolved_at"),
                  F.max_by("resolved_by", "resolved_at").alias("resolved_by")))
    hot = risk.filter(F.col("risk_score") >= threshold).join(last, "entity_id", "left").join(err, "entity_id", "left")
    status = (F.when(F.col("n_err").isNotNull() & (F.col("n_res") == F.col("n_err")), "RESOLVED")
               .when(F.col("n_res") > 0, "ACKNOWLEDGED").otherwise("OPEN"))
    return hot.select(F.md5(F.concat_ws("|", F.lit("risk_score"), "entity_id")).alias("alert_id"),
                      "entity_id", "tenant_id", F.lit("risk_score").alias("metric"),
                      F.col("risk_score").alias("trigger_value"), F.lit(threshold).alias("threshold"),
                      F.when(F.col("risk_category") == "CRITICAL", "CRITICAL").otherwise("HIGH").alias("severity"),
                      "raised_at", status.alias("status"),
                      F.when(status == "RESOLVED", F.col("resolved_at")).alias("resolved_at"),
                      F.when(status == "RESOLVED", F.col("resolved_by")).alias("resolved_by"))


# Signal categories and severities of mapping errors.
ERROR_SEVERITY = {"INVALID_CANONICAL_FIELD": "CRITICAL", "PAYLOAD_ERROR": "HIGH", "STANDARDIZATION_FAILED": "MEDIUM"}


def severity_of(error_type: Column) -> Column:
    out = F.lit("LOW")
    for k, v in ERROR_SEVERITY.items():
        out = F.when(error_type == k, F.lit(v)).otherwise(out)
    return out


def entity_lookup(versions: DataFrame) -> DataFrame:
    """staging_id -> entity_id of every staged version."""
    return versions.select("staging_id", "entity_id", "tenant_id", "entity_type")


def signal_rollup(errors: DataFrame, versions: DataFrame, window: str = "1 day") -> DataFrame:
    """Signals (mapping errors) per entity, category and severity per time window."""
    sig = errors.join(entity_lookup(versions).drop("tenant_id"), "staging_id", "inner")
    return (sig.groupBy("entity_id", F.col("error_type").alias("signal_category"),
                        severity_of(F.col("error_type")).alias("severity"),
                        F.window("created_at", window).alias("w"))
               .agg(F.count(F.lit(1)).alias("signals"), F.count_if(F.col("status") == "OPEN").alias("open_signals"),
                    F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
               .select("entity_id", "signal_category", "severity", F.col("w.start").alias("window_start"),
                       F.col("w.end").alias("window_end"), "signals", "open_signals", "first_at", "last_at"))


def enrich_signals(buffer: DataFrame, lookup: DataFrame) -> DataFrame:
    """Resolve buffered signals to entities; unresolved ones fail with a reason."""
    j = buffer.join(lookup, "staging_id", "left")
    ok = F.col("entity_id").isNotNull()
    return j.select(F.col("error_id").alias("signal_id"), F.col("staging_id").alias("entity_reference"),
                    "entity_id", F.col("error_type").alias("signal_category"),
                    severity_of(F.col("error_type")).alias("severity"), F.col("created_at").alias("signal_timestamp"),
                    ok.alias("processed"), F.when(ok, "COMPLETED").otherwise("FAILED").alias("processing_status"),
                    F.when(~ok, F.lit("No staged record with this reference.")).alias("error_message"))
