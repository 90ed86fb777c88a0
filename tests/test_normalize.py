"""Normalization of hand-written records, and jobs whose outcomes, errors and counts agree with each other."""

import json

import pytest
from pyspark.sql import functions as F

from quarry.functions.rules import TEXT_RULES
from quarry.operators import normalize as N
from quarry.sources.tables import Tables

# Made-up configuration: rules by id, lookups by id, canonical fields (name, required, validation), and mappings
# (source field, target, rules, lookup).
RULES = {"trim": ("TRIM", {}), "upper": ("UPPERCASE", {}), "lower": ("lowercase", {}), "title": ("TITLE_CASE", {}), "plain": ("REMOVE_SPECIAL_CHARS", {}),
         "phone": ("NORMALIZE_PHONE", {}), "date": ("NORMALIZE_DATE", {}), "day": ("NORMALIZE_DATE", {"output_format": "%d/%m/%Y"}), "country": ("NORMALIZE_COUNTRY", {}),
         "swap": ("REGEX_REPLACE", {"pattern": r"(?P<last_name>\w+), (?P<rest>\w+)", "replacement": r"\g<rest> \g<last_name>"}),
         "broken": ("REGEX_REPLACE", {"pattern": "("}), "odd": ("SOMETHING", {}), "mask": ("MASK", {"keep": "2"})}
LOOKUPS = {"countries": {"IN": "India", "us": "United States", "US": "USA", " n ": 5}}
FIELDS = {"name": (True, "TEXT"), "email": (False, "email"), "phone": (False, "PHONE"), "country": (False, "TEXT"), "since": (False, "TEXT"), "code": (False, "SKU")}


def config(spark, mappings, fields=FIELDS):
    rows = lambda data, schema: spark.createDataFrame(data, schema)
    return (rows([(f"m{i:02d}", "t", "s", "CUSTOMER", source, target, rules, lookup, "ACTIVE") for i, (source, target, rules, lookup) in enumerate(mappings)],
                 "mapping_id string, tenant_id string, source_system_id string, entity_type string, source_field_name string, canonical_field_id string, "
                 "transformation_rule_ids array<string>, standardization_rule_id string, status string"),
            rows([(k, "t", kind, json.dumps(c), "ACTIVE") for k, (kind, c) in RULES.items()] + [("gone", "t", "UPPERCASE", "{}", "INACTIVE"), ("theirs", "x", "UPPERCASE", "{}", "ACTIVE")],
                 "rule_id string, tenant_id string, transformation_type string, config_json string, status string"),
            rows([(k, "t", json.dumps(c), "ACTIVE") for k, c in LOOKUPS.items()], "rule_id string, tenant_id string, mappings_json string, status string"),
            rows([(k, "t", "CUSTOMER", k, required, kind, "ACTIVE") for k, (required, kind) in fields.items()],
                 "field_id string, tenant_id string, entity_type string, canonical_field_name string, is_required boolean, validation_type string, status string"))


def outcomes(spark, payloads, mappings, fields=FIELDS):
    """(status, error, mapped, standardized) of each payload."""
    staged = spark.createDataFrame([(f"g{i:02d}", "t", "s", "r", p if isinstance(p, str) else json.dumps(p), "READY_FOR_MAPPING", None) for i, p in enumerate(payloads)],
                                   "staging_id string, tenant_id string, source_system_id string, run_id string, entity_data string, state string, mapped_entity_type string")
    runs = spark.createDataFrame([("r", "s", "entity:customer")], "run_id string, source_system_id string, triggered_by string")
    sources = spark.createDataFrame([("s", None)], "source_system_id string, config_json string")
    found = N.outcome_view(N.normalize_records(staged, runs, sources, *config(spark, mappings, fields))).orderBy("staging_id").collect()
    return [(r.status, r.error_type, r.mapped_payload, r.standardized_payload) for r in found]


def test_each_rule_type_and_chains(spark):
    cases = [(" Ana ", ["trim"], "Ana"), ("straße", ["upper"], "STRASSE"), ("ÀB", ["lower"], "àb"), ("o'brien a1b", ["title"], "O'Brien A1B"), ("a-b, c!é", ["plain"], "ab c"),
             (" +91 (98) 7-6", ["phone"], "+91987" + "6"), (98765, ["phone"], "98765"), ("31/12/2025", ["date"], "2025-12-31"), ("2025-12-31", ["day"], "31/12/2025"),
             (" in ", ["country"], "IN"), ("Lima, Ana", ["swap"], "Ana Lima"), ("Lima, Ana", ["swap", "upper"], "ANA LIMA"), ("Lima, Ana", ["upper", "swap"], "ANA LIMA"), ("x", ["broken", "odd"], "x"),
             (" a-b ", ["plain", "trim", "upper"], "AB"), ("ab", ["gone", "theirs", "unknown"], "ab"), (True, ["upper"], "true"), ({"b": [1, 2]}, ["upper"], '{"b":[1,2]}'), (None, ["upper"], None)]
    payload = {f"f{i}": value for i, (value, _, _) in enumerate(cases)}
    fields = {f"f{i}": (False, "TEXT") for i in range(len(cases))}
    got = outcomes(spark, [payload], [(f"f{i}", f"f{i}", rules, None) for i, (_, rules, _) in enumerate(cases)], fields)
    want = {f"f{i}": w for i, (_, _, w) in enumerate(cases)}
    assert got == [("NORMALIZED", None, want, want)]


def test_added_rule_type(spark, monkeypatch):
    monkeypatch.setitem(TEXT_RULES, "MASK", lambda text, config: F.concat(F.left(text, F.get_json_object(config, "$.keep").cast("int")), F.lit("***")))
    assert outcomes(spark, [{"name": " secret"}], [("name", "name", ["trim", "mask"], None)])[0][3] == {"name": "se***"}


def test_lookups_keys_and_errors(spark):
    mappings = [("Name", "name", ["trim"], None), ("country", "country", [], "countries"), ("mail", "email", [], None), ("tel", "phone", [], None), ("zz", "nowhere", [], None),
                ("name2", "name", [], None)]
    ok = lambda mapped, standard=None: ("NORMALIZED", None, mapped, standard or mapped)
    failed = lambda error: ("NORMALIZATION_FAILED", error, None, None)
    cases = [({"name": "A", "country": " IN "}, ok({"name": "A", "country": " IN "}, {"name": "A", "country": "India"})),
             ({"NAME": "A", "country": "US"}, ok({"name": "A", "country": "US"}, {"name": "A", "country": "USA"})),
             ({"name": "A", "country": "uS"}, ok({"name": "A", "country": "uS"}, {"name": "A", "country": "United States"})),
             ({"name": "A", "country": "Peru "}, ok({"name": "A", "country": "Peru "})),
             ({"name": "A", "name2": "B"}, ok({"name": "B"})),
             ({"NAME": "x", "name": "y", "Name": "z"}, ok({"name": "x"})),
             ({"name": "A", "mail": "a@b.example"}, ok({"name": "A", "email": "a@b.example"})), ({"name": "A", "mail": " "}, ok({"name": "A", "email": " "})),
             ({"name": "A", "mail": "nobody"}, failed("STANDARDIZATION_FAILED")), ({"name": "A", "tel": "12-34"}, failed("STANDARDIZATION_FAILED")),
             ({"name": " "}, failed("PAYLOAD_ERROR")), ({"country": "IN"}, failed("PAYLOAD_ERROR")), ({"name": None}, failed("PAYLOAD_ERROR")), ("[1]", failed("PAYLOAD_ERROR")),
             ({"name": "A", "zz": 1}, failed("INVALID_CANONICAL_FIELD")), ({"zz": 1, "mail": "nobody"}, failed("STANDARDIZATION_FAILED"))]
    got = outcomes(spark, [payload for payload, _ in cases], mappings)
    for (payload, want), found in zip(cases, got, strict=True):
        assert found == want, payload


def test_rows_without_mappings_take_no_part(spark):
    assert outcomes(spark, [{"name": "A"}], [("x", "name", [], None)]) == [("NORMALIZATION_FAILED", "PAYLOAD_ERROR", None, None)]
    staged = spark.createDataFrame([("g", "other", "s", "r", "{}", "READY_FOR_MAPPING", None)],
                                   "staging_id string, tenant_id string, source_system_id string, run_id string, entity_data string, state string, mapped_entity_type string")
    runs = spark.createDataFrame([("r", "s", "entity:customer")], "run_id string, source_system_id string, triggered_by string")
    sources = spark.createDataFrame([("s", None)], "source_system_id string, config_json string")
    assert N.normalize_records(staged, runs, sources, *config(spark, [("name", "name", [], None)])).count() == 0


@pytest.fixture(scope="module", params=["small", "medium", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_rule_configuration_is_not_moved_with_the_rows(spark, small):
    t = Tables(spark, small)
    rows = N.with_entity_type(t.staging_entities, t.ingestion_runs, t.source_systems).filter(F.col("entity_type").isNotNull())
    found = N.evaluated(rows, t.field_mappings, t.transformation_rules, t.standardization_rules, t.canonical_fields)
    after_config, join, _ = found._jdf.queryExecution().executedPlan().toString().partition("HashJoin")
    assert join and not any(step in after_config for step in ("Exchange", "Aggregate", "Sort "))
