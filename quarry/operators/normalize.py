"""Normalization: compile the rule tables into per-row Column logic.

Configuration (field mappings, transformation rules, lookup rules, canonical
fields) is turned into one small "config group" row per (tenant, source,
entity type) holding the ordered mappings with their rule chains and lookup
tables as arrays and maps.  Staged rows join their group (a config-sized
side, broadcast when Spark's size check allows) and every mapping, rule step,
lookup and validation is evaluated inside the row with higher-order
functions.  Nothing is collected to the driver, no Python runs per row, and
the data side is never shuffled, whatever the number of tenants or mappings.

Value model: a payload value travels as (t, s) — its text (JSON text for
non-strings, null for JSON null) and whether it is a JSON string — so that
string-only rules leave numbers and booleans untouched, as specified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from quarry.functions.dates import normalize_date, spark_date_pattern
from quarry.functions.payload import is_string, parse_object, variant_text
from quarry.functions.regex import translate_regex_rule
from quarry.functions.rules import TEXT_RULES
from quarry.functions.text import phone_digits, ustrip
from quarry.functions.validate import value_is_valid
from quarry.operators.joins import broadcast_if_bounded
from quarry.operators.runs import entity_type_resolve

NORMALIZED = "NORMALIZED"
FAILED = "NORMALIZATION_FAILED"
INVALID_CANONICAL_FIELD = "INVALID_CANONICAL_FIELD"
STANDARDIZATION_FAILED = "STANDARDIZATION_FAILED"
PAYLOAD_ERROR = "PAYLOAD_ERROR"
READY_FOR_MAPPING = "READY_FOR_MAPPING"
READY_FOR_DQ = "READY_FOR_DQ"

VALUE = T.StructType([T.StructField("t", T.StringType()), T.StructField("s", T.BooleanType())])
EMPTY_STR_MAP = "map<string,string>"


@pandas_udf(T.StringType())
def date_pattern_of(output_format):
    """Spark datetime pattern of a configured strftime output format."""
    import pandas as pd
    return pd.Series([spark_date_pattern(f) for f in output_format], dtype=object)


# ---------------------------------------------------------------------------
# Configuration compiled to rows
# ---------------------------------------------------------------------------

def compiled_rules(trules: DataFrame) -> DataFrame:
    """ACTIVE transformation rules whose config parses, with everything a
    step needs precomputed: upper-cased type, Java regex and replacement
    (validated with both Python's and Java's compilers), date pattern."""
    cfg = parse_object(F.col("config_json"))
    r = (trules.filter(F.col("status") == "ACTIVE")
               .select("rule_id", "tenant_id", F.upper("transformation_type").alias("type"), cfg.alias("cfg"), F.col("config_json").alias("config"))
               .filter(F.col("cfg").isNotNull()))
    pat_v, rep_v, fmt_v = F.col("cfg")["pattern"], F.col("cfg")["replacement"], F.col("cfg")["output_format"]
    pattern = F.when(is_string(pat_v), F.variant_get(pat_v, "$", "string"))
    # A missing replacement means ''; a non-text one makes the step a no-op.
    replacement = (F.when(rep_v.isNull(), F.lit(""))
                    .when(is_string(rep_v), F.variant_get(rep_v, "$", "string")))
    is_regex = (F.col("type") == "REGEX_REPLACE") & pattern.isNotNull() & (pattern != "") & \
        replacement.isNotNull()
    r = r.withColumn("tr", F.when(is_regex, translate_regex_rule(pattern, replacement)))
    java_ok = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("tr.java_pattern")).isNotNull()
    fmt = F.when(is_string(fmt_v), F.variant_get(fmt_v, "$", "string"))
    return r.select(
        "rule_id", "tenant_id", "type", "config",
        F.coalesce(F.col("tr.py_ok") & F.col("tr.java_replacement").isNotNull() & java_ok,
                   F.lit(False)).alias("regex_ok"),
        F.col("tr.java_pattern").alias("java_pattern"),
        F.col("tr.java_replacement").alias("java_replacement"),
        F.when(F.col("type") == "NORMALIZE_DATE", date_pattern_of(fmt)).alias("date_pattern"))


def compiled_lookups(srules: DataFrame) -> DataFrame:
    """ACTIVE lookup rules as an exact map and an ordered entry list."""
    lk = parse_object(F.col("mappings_json"))
    entries = F.transform(F.map_entries(lk), lambda e: F.struct(
        e["key"].alias("k"), F.lower(e["key"]).alias("k_lower"),
        F.struct(variant_text(e["value"]).alias("t"), is_string(e["value"]).alias("s")).alias("v")))
    return (srules.filter((F.col("status") == "ACTIVE") & lk.isNotNull())
                  .select(F.col("rule_id").alias("standardization_rule_id"),
                          F.col("tenant_id").alias("lookup_tenant_id"),
                          entries.alias("lookup_entries"))
                  .withColumn("lookup_exact", F.map_from_entries(F.transform(
                      "lookup_entries", lambda e: F.struct(e["k"], e["v"])))))


def mapping_configs(mappings: DataFrame, trules: DataFrame, srules: DataFrame,
                    canonical: DataFrame) -> DataFrame:
    """One row per ACTIVE mapping with its ordered rule chain, lookup and target."""
    m = mappings.filter(F.col("status") == "ACTIVE")
    rules = compiled_rules(trules)
    steps = (m.select("mapping_id", "tenant_id",
                      F.posexplode(F.coalesce("transformation_rule_ids", F.array().cast("array<string>")))
                      .alias("pos", "rule_id"))
              .join(rules, ["rule_id", "tenant_id"], "inner")
              .groupBy("mapping_id")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "pos", "type", "config", "regex_ok", "java_pattern", "java_replacement", "date_pattern"))).alias("rules")))
    fields = (canonical.filter(F.col("status") == "ACTIVE")
              .select(F.col("field_id").alias("canonical_field_id"), F.col("tenant_id").alias("f_tenant"),
                      F.col("entity_type").alias("f_entity"), F.col("canonical_field_name").alias("target_name"),
                      F.upper("validation_type").alias("validation_type")))
    lookups = compiled_lookups(srules)
    cfg = (m.join(steps, "mapping_id", "left")
            .join(lookups, (m["standardization_rule_id"] == lookups["standardization_rule_id"]) &
                  (m["tenant_id"] == lookups["lookup_tenant_id"]), "left")
            .join(fields, (m["canonical_field_id"] == fields["canonical_field_id"]) &
                  (m["tenant_id"] == fields["f_tenant"]) & (m["entity_type"] == fields["f_entity"]), "left"))
    return cfg.select(
        m["tenant_id"], m["source_system_id"], m["entity_type"], m["mapping_id"], "source_field_name",
        m["canonical_field_id"].alias("canonical_field_id"),
        F.lower("source_field_name").alias("src_lower"),
        fields["canonical_field_id"].isNotNull().alias("target_ok"),
        "target_name", "validation_type",
        F.coalesce("rules", F.array().cast(
            "array<struct<pos:int,type:string,config:string,regex_ok:boolean,java_pattern:string,"
            "java_replacement:string,date_pattern:string>>")).alias("rules"),
        F.col("lookup_entries").isNotNull().alias("has_lookup"), "lookup_entries", "lookup_exact")


def config_groups(mappings: DataFrame, trules: DataFrame, srules: DataFrame, canonical: DataFrame,
                  by_entity: bool = True) -> DataFrame:
    """Ordered mapping arrays per (tenant, source[, entity type])."""
    keys = ["tenant_id", "source_system_id"] + (["entity_type"] if by_entity else [])
    cfg = mapping_configs(mappings, trules, srules, canonical)
    item = F.struct(F.col("source_field_name").alias("o1"), F.col("mapping_id").alias("o2"),
                    *[F.col(c) for c in ("mapping_id", "source_field_name", "canonical_field_id", "src_lower", "target_ok",
                                         "target_name", "validation_type", "rules", "has_lookup",
                                         "lookup_entries", "lookup_exact")])
    return cfg.groupBy(*keys).agg(F.array_sort(F.collect_list(item), _by_order).alias("mappings"))


def _by_order(a: Column, b: Column) -> Column:
    """Mapping order: source_field_name, then mapping_id (maps are not comparable,
    so the comparator looks at the two order keys only)."""
    return (F.when(a["o1"] < b["o1"], -1).when(a["o1"] > b["o1"], 1)
             .when(a["o2"] < b["o2"], -1).when(a["o2"] > b["o2"], 1).otherwise(0))


def required_fields(canonical: DataFrame) -> DataFrame:
    """Sorted required ACTIVE canonical field names per (tenant, entity type)."""
    return (canonical.filter((F.col("status") == "ACTIVE") & F.col("is_required"))
                     .groupBy("tenant_id", "entity_type")
                     .agg(F.array_sort(F.collect_set("canonical_field_name")).alias("required")))


# ---------------------------------------------------------------------------
# Per-row evaluation
# ---------------------------------------------------------------------------

def _falsy(t: Column, s: Column) -> Column:
    return (t.isNull() | (s & (t == "")) |
            (~s & (t.isin("false", "[]", "{}") | t.rlike(r"^-?0(\.0+)?([eE][+-]?[0-9]+)?$"))))


def apply_rule(t: Column, s: Column, r: Column) -> tuple[Column, Column]:
    """One transformation step on a value given as text ``t`` and is-string ``s``."""
    typ = r["type"]

    def string_only(expr: Column) -> Column:
        return F.when(s & t.isNotNull(), expr).otherwise(t)

    new_t = (F.when(typ == "REGEX_REPLACE",
                    F.when(s & t.isNotNull() & r["regex_ok"],
                           F.regexp_replace(t, r["java_pattern"], r["java_replacement"])).otherwise(t))
              .when(typ == "NORMALIZE_PHONE", F.when(_falsy(t, s), t).otherwise(phone_digits(t)))
              .when(typ == "NORMALIZE_DATE",
                    F.when(s & ~_falsy(t, s), normalize_date(t, r["date_pattern"])).otherwise(t)))
    for name, build in TEXT_RULES.items():
        new_t = new_t.when(typ == name, string_only(build(t, r["config"])))
    new_t = new_t.otherwise(t)
    new_s = F.when((typ == "NORMALIZE_PHONE") & ~_falsy(t, s), F.lit(True)).otherwise(s)
    return new_t, new_s


def with_payload_index(df: DataFrame, entity_data: str = "entity_data") -> DataFrame:
    """Add the per-row payload index the mapping evaluation reads:

    * ``__non_object``: the text is not null but not a JSON object;
    * ``__vals``: key -> (text, is_string) of every top-level value;
    * ``__keys``: lower-cased key -> the key a mapping uses (the shortest,
      then lowest in code-point order, among keys equal ignoring case).

    Built once per row so that each mapping costs two small map lookups."""
    payload = parse_object(F.col(entity_data))
    keys = F.col("__ks")
    first_per_lower = F.filter(keys, lambda k, i: (i == 0) | (
        F.lower(k) != F.lower(F.try_element_at(keys, i))))
    return (df.withColumn("__p", F.coalesce(payload, F.create_map().cast("map<string,variant>")))
              .withColumn("__non_object", F.col(entity_data).isNotNull() & payload.isNull())
              .withColumn("__vals", F.transform_values("__p", lambda k, v: F.struct(
                  variant_text(v).alias("t"), F.coalesce(is_string(v), F.lit(False)).alias("s"))))
              .withColumn("__ks", F.array_sort(F.map_keys(F.col("__p")), _key_preference))
              .withColumn("__kf", first_per_lower)
              .withColumn("__keys", F.map_from_arrays(F.transform("__kf", lambda k: F.lower(k)), F.col("__kf")))
              .drop("__p", "__ks", "__kf"))


def _key_preference(a: Column, b: Column) -> Column:
    """Order keys by lower-cased text, then length, then code points."""
    la, lb = F.lower(a), F.lower(b)
    return (F.when(la < lb, -1).when(la > lb, 1)
             .when(F.length(a) < F.length(b), -1).when(F.length(a) > F.length(b), 1)
             .when(a < b, -1).when(a > b, 1).otherwise(0))


def apply_chain(t: Column, s: Column, rules: Column) -> Column:
    """struct(t, s) after applying ``rules`` in order (one lambda, so the
    optimizer never copies a step's expression into the next)."""
    def step(acc, r):
        t2, s2 = apply_rule(acc["t"], acc["s"], r)
        return F.struct(t2.alias("t"), s2.alias("s"))
    return F.aggregate(rules, F.struct(t.alias("t"), s.alias("s")), step)


def _with(items: Column, **parts) -> Column:
    """Each struct of ``items`` with more fields, computed once per element from those it has."""
    return F.transform(items, lambda x: F.struct(x.alias("x"), *[part(x).alias(name) for name, part in parts.items()]))


def mapping_outcomes(mappings: str = "mappings") -> Column:
    """The outcome of every mapping of a row, in their order, as an array that never leaves the row.

    The row must have the columns of :func:`with_payload_index`.  Each step keeps the struct of the step before as ``x``."""
    key = lambda m: F.col("__keys")[m["src_lower"]]
    read = _with(_with(F.col(mappings), key=key), raw=lambda a: F.col("__vals")[a["key"]])

    def mapped(b):
        t, s = b["raw"]["t"], F.coalesce(b["raw"]["s"], F.lit(False))
        return F.coalesce(F.when(b["x"]["key"].isNotNull(), apply_chain(t, s, b["x"]["x"]["rules"])), F.struct(t.alias("t"), s.alias("s")))

    def hit(c):
        m, t = c["x"]["x"]["x"], c["mapped"]["t"]
        k = ustrip(t)
        ci = F.try_element_at(F.filter(m["lookup_entries"], lambda e: e["k_lower"] == F.lower(k)), F.lit(1))["v"]
        return F.when(m["has_lookup"] & t.isNotNull(), F.coalesce(m["lookup_exact"][k], ci))
    found = _with(_with(read, mapped=mapped), hit=hit)
    standard = _with(found, std=lambda d: F.coalesce(d["hit"], d["x"]["mapped"]))

    def outcome(e):
        d, c = e["x"], e["x"]["x"]
        a = c["x"]["x"]
        m = a["x"]
        return F.struct(
            *[m[f].alias(f) for f in ("mapping_id", "source_field_name", "canonical_field_id", "target_ok", "target_name", "validation_type")],
            a["key"].alias("key"), a["key"].isNotNull().alias("found"),
            F.struct(c["x"]["raw"]["t"].alias("t"), F.coalesce(c["x"]["raw"]["s"], F.lit(False)).alias("s")).alias("raw"),
            c["mapped"].alias("mapped"), e["std"].alias("std"), d["hit"].isNotNull().alias("matched"),
            F.when(m["target_ok"], value_is_valid(e["std"]["t"], m["validation_type"])).alias("valid"))
    return F.transform(standard, outcome)


def exploded_outcomes(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (row, mapping) with the mapping outcome in struct ``o``; ``df`` must carry the columns of
    :func:`with_payload_index` and ``mappings``."""
    return df.select(*keep, F.posexplode(mapping_outcomes()).alias("pos", "o"))


def _payload_map(outcomes: Column, value: str) -> Column:
    """target -> value of the usable outcomes; a later mapping wins."""
    usable = F.filter(outcomes, lambda o: o["found"] & o["target_ok"])
    return F.aggregate(usable, F.create_map().cast(EMPTY_STR_MAP), lambda acc, o: F.map_concat(
        F.map_filter(acc, lambda k, v: k != o["target_name"]), F.create_map(o["target_name"], o[value]["t"])))


def add_normalize_columns(df: DataFrame, entity_data: str = "entity_data",
                          mappings: str = "mappings", required: str = "required") -> DataFrame:
    """Add the outcome columns of each staged row against its config group.

    All mappings are evaluated inside the row: neither the config nor an
    outcome per mapping is shuffled, sorted or spilled."""
    keep = [c for c in df.columns if c != mappings]
    d = (df.withColumn("__n_mappings", F.coalesce(F.size(mappings), F.lit(0)))
           .withColumn("__required", F.coalesce(F.col(required), F.array().cast("array<string>"))))
    d = with_payload_index(d, entity_data)
    failing = lambda o: o["found"] & (~o["target_ok"] | ~o["valid"])
    row = F.transform(F.array(F.coalesce(mapping_outcomes(mappings), F.array())), lambda all_: F.struct(
        F.try_element_at(F.filter(all_, failing), F.lit(1)).alias("__fail"),
        _payload_map(all_, "std").alias("__std_map"), _payload_map(all_, "mapped").alias("__mapped_map")))
    # A generator, so that neither a filter nor a later column evaluates the mappings again.
    g = d.select(*keep, "__n_mappings", "__required", "__non_object", F.inline(row))
    std_map = F.col("__std_map")
    g = g.withColumn("__missing", F.filter(
        "__required", lambda r: ~F.map_contains_key(std_map, r) | std_map[r].isNull() | (std_map[r] == "")))
    fail = F.col("__fail")
    error_type = (F.when(F.col("__non_object") & (F.col("__n_mappings") > 0), F.lit(PAYLOAD_ERROR))
                   .when(fail.isNotNull() & ~fail["target_ok"], F.lit(INVALID_CANONICAL_FIELD))
                   .when(fail.isNotNull(), F.lit(STANDARDIZATION_FAILED))
                   .when(F.size("__missing") > 0, F.lit(PAYLOAD_ERROR)))
    return (g.withColumn("__first_missing", F.try_element_at("__missing", F.lit(1)))
             .withColumn("__error_type", error_type)
             .withColumn("__ok", F.col("__error_type").isNull()))


# ---------------------------------------------------------------------------
# Row sets
# ---------------------------------------------------------------------------

def with_entity_type(staging: DataFrame, runs: DataFrame, sources: DataFrame,
                     prefer_mapped: bool = False) -> DataFrame:
    """Staging rows with entity_type: the run's resolved type (or the row's
    mapped type first when ``prefer_mapped``)."""
    resolved = entity_type_resolve(runs, sources).select("run_id", F.col("entity_type").alias("run_entity_type"))
    j = staging.join(broadcast_if_bounded(resolved, runs), "run_id", "left")
    et = F.coalesce("mapped_entity_type", "run_entity_type") if prefer_mapped else F.col("run_entity_type")
    return j.withColumn("entity_type", et).drop("run_entity_type")


def attach_config(rows: DataFrame, groups: DataFrame, required: DataFrame | None,
                  by_entity: bool = True, mappings: DataFrame | None = None,
                  canonical: DataFrame | None = None, how: str = "left") -> DataFrame:
    """Join rows to their config group (and required fields).  The config
    sides hold at most one row per mapping / canonical field, so they are
    broadcast when those tables are within the broadcast bound.  The groups are
    wide and joined last, so that no later join moves them with every row."""
    keys = ["tenant_id", "source_system_id"] + (["entity_type"] if by_entity else [])
    out = rows
    if required is not None:
        if canonical is not None:
            required = broadcast_if_bounded(required, canonical)
        out = out.join(required, ["tenant_id", "entity_type"], "left")
    if mappings is not None:
        groups = broadcast_if_bounded(groups, mappings)
    return out.join(groups, keys, how)


def evaluated(rows: DataFrame, mappings: DataFrame, trules: DataFrame, srules: DataFrame,
              canonical: DataFrame, how: str = "left") -> DataFrame:
    """Rows (with entity_type) joined to their config and evaluated; an inner join leaves out rows without mappings.

    Rows are spread over the tasks before they meet their config, which is many times as large as a row."""
    groups = config_groups(mappings, trules, srules, canonical, by_entity=True)
    return add_normalize_columns(attach_config(rows.repartition("staging_id"), groups, required_fields(canonical),
                                               mappings=mappings, canonical=canonical, how=how))


def normalize_records(staging: DataFrame, runs: DataFrame, sources: DataFrame, mappings: DataFrame,
                      trules: DataFrame, srules: DataFrame, canonical: DataFrame) -> DataFrame:
    """Outcome of a normalization pass for every READY_FOR_MAPPING row with an entity type and active mappings."""
    rows = (with_entity_type(staging.filter(F.col("state") == READY_FOR_MAPPING), runs, sources)
            .filter(F.col("entity_type").isNotNull()))
    return evaluated(rows, mappings, trules, srules, canonical, how="inner")


def outcome_view(ev: DataFrame) -> DataFrame:
    ok = F.col("__ok")
    return ev.select(
        "staging_id", "entity_type",
        F.when(ok, F.lit(NORMALIZED)).otherwise(F.lit(FAILED)).alias("status"),
        F.col("__error_type").alias("error_type"),
        F.when(ok, F.col("__mapped_map")).alias("mapped_payload"),
        F.when(ok, F.col("__std_map")).alias("standardized_payload"))


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` holds, for conditions on expensive derived columns.

    A plain filter would be pushed below the projection that computes those
    columns, inlining (and so evaluating twice) the whole per-row evaluation;
    selecting through a generator keeps the filter above it."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), lambda _: F.coalesce(cond, F.lit(False)))))


def error_rows(ev: DataFrame) -> DataFrame:
    """The mapping-error row of each failed row."""
    et, fail = F.col("__error_type"), F.col("__fail")
    payload_err = et == PAYLOAD_ERROR
    canonical_field = (F.when(et == INVALID_CANONICAL_FIELD, F.lit(None).cast("string"))
                        .when(et == STANDARDIZATION_FAILED, fail["target_name"])
                        .otherwise(F.col("__first_missing")))
    message = (F.when(et == INVALID_CANONICAL_FIELD,
                      F.format_string("The mapping points to canonical field %s, which is not defined.",
                                      fail["canonical_field_id"]))
                .when(et == STANDARDIZATION_FAILED,
                      F.format_string("%s cannot hold '%s': it has no valid %s format.",
                                      fail["target_name"], fail["std"]["t"], fail["validation_type"]))
                .when(F.col("__non_object"), F.lit("Payload is not a JSON object."))
                .otherwise(F.format_string("No value for the required field %s.",
                                           F.col("__first_missing"))))
    return (keep_rows(ev, ~F.col("__ok"))
              .select("staging_id", "tenant_id", "source_system_id", "entity_type", et.alias("error_type"),
                      F.when(~payload_err, fail["source_field_name"]).alias("source_field"),
                      F.when(~payload_err, fail["raw"]["t"]).alias("source_value"),
                      canonical_field.alias("canonical_field"), F.lit("OPEN").alias("status"),
                      message.alias("error_message")))
