"""Publishing of canonical records and merging of entities, over small made-up tables and over the odd ones."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quarry.plans import publishing as PB
from quarry.plans.entities import entity_versions
from quarry.sources.current import CurrentTables

T0 = datetime(2026, 1, 1)
#           id   tenant type        code   name        parent  deleted
ENTITIES = [("e1", "t1", "CUSTOMER", "C1", "Acme", "e2", False), ("e2", "t1", "CUSTOMER", "C2", " ACME ", None, False),
            ("e3", "t1", "CUSTOMER", "C3", "acme", "e2", True), ("e4", "t1", "SUPPLIER", "C1", "Acme", "e2", False),
            ("e5", "t2", "CUSTOMER", "C1", "Acme", None, False), ("e6", "t1", "CUSTOMER", "C6", "Unnamed", None, False),
            ("e7", "t1", "CUSTOMER", "C7", "unnamed", None, False), ("e8", "t1", "CUSTOMER", "C2", "Bolt", "e6", False)]
ATTRIBUTES = [("a1", "e2", "city", '"Pune"', None, "S1"), ("a2", "e2", "city", "Pune", None, "S1"), ("a3", "e2", "city", '"Agra"', None, "S2"),
              ("a4", "e2", "limit", "12.5", None, "S1"), ("a5", "e2", "limit", "9", date(2026, 1, 1), "S1"), ("a6", "e1", "city", '"Goa"', None, "S1"),
              ("a7", "e1", "city", '"a\\"b"', None, "S1")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("entities"))
    tables = {
        "entity": ([(i, t, k, c, n, "ACTIVE", "ACTIVE", p, None, 1, d, T0 + timedelta(int(i == "e1")), T0) for i, t, k, c, n, p, d in ENTITIES],
                   "entity_id string, tenant_id string, entity_type string, entity_code string, entity_name string, status string, lifecycle_stage string, "
                   "parent_entity_id string, domain_tag string, version_number int, is_deleted boolean, created_at timestamp, updated_at timestamp"),
        "entity_attribute": ([(a, e, n, v, None, None, to, s, 1.0, False, T0) for a, e, n, v, to, s in ATTRIBUTES],
                             "attribute_id string, entity_id string, attribute_name string, attribute_value string, attribute_category string, effective_from date, "
                             "effective_to date, source_system string, confidence_score double, is_critical_data_element boolean, created_at timestamp"),
        "entity_relationship": ([("r1", "e1", "e1"), ("r2", "e1", "e2"), ("r3", "e5", "e1"), ("r4", "e6", "e7")],
                                "relationship_id string, source_entity_id string, target_entity_id string"),
        "entity_signal": ([("s1", "e1"), ("s2", "e6")], "signal_id string, entity_id string"),
        "source_systems": ([("x1", "S1"), ("x2", "S2")], "source_system_id string, source_code string"),
        "canonical_fields": ([("t1", "CUSTOMER", "city", True, "ACTIVE")], "tenant_id string, entity_type string, canonical_field_name string, is_required boolean, status string"),
        "audit_log": ([], "audit_id string, tenant_id string, entity_name string, entity_id string, operation_type string, old_value string, new_value string, "
                          "performed_by string, performed_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{at}/{name}.parquet")
    return at


def found(df, *columns):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in (df.select(*columns) if columns else df).collect()}


def stopped_at(monkeypatch, table):
    """Let the next append to ``table`` fail."""
    from quarry.sources.store import TableStore
    append = TableStore.append

    def failing(self, name, rows, keys):
        if name == table:
            monkeypatch.setattr(TableStore, "append", append)
            raise InterruptedError(name)
        return append(self, name, rows, keys)
    monkeypatch.setattr(TableStore, "append", failing)


def test_merge_by_name_moves_all_to_the_oldest(spark, folder, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    stopped_at(monkeypatch, "merged_entities")
    with pytest.raises(InterruptedError):
        PB.merge_entities_job(spark, folder, store)
    assert found(PB.merge_entities_job(spark, folder, store)) == {("e1", "e2", 2, 1, 3, 0)}
    assert PB.merge_entities_job(spark, folder, store).isEmpty()
    t = CurrentTables(spark, folder, store)
    assert found(t.entity.filter("is_deleted"), "entity_id") == {("e1",), ("e3",)} and t.entity.count() == len(ENTITIES)
    assert found(t.entity_relationship) == {("r1", "e2", "e2"), ("r2", "e2", "e2"), ("r3", "e5", "e2"), ("r4", "e6", "e7")}
    assert found(t.entity_signal) == {("s1", "e2"), ("s2", "e6")}
    assert found(t.entity_attribute, "entity_id") == {("e2",)}
    audit = t.audit_log.collect()
    assert [(r["operation_type"], json.loads(r["old_value"])["entity_id"], json.loads(r["new_value"])["entity_id"]) for r in audit] == [("MERGE", "e1", "e2")]


def test_merge_of_given_pairs_one_after_the_other(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    pairs = lambda *rows: spark.createDataFrame(rows, "entity_id string, other_id string")
    # Unknown, deleted, of another tenant, of another type, and itself: all ignored.
    odd = [("e8", "gone"), ("e3", "e8"), ("e5", "e8"), ("e4", "e8"), ("e8", "e8")]
    assert found(PB.merge_entities_job(spark, folder, store, pairs(("e8", "e7"), ("e7", "e8"), ("e7", "e6"), *odd)), "entity_id", "survivor_id", "children") == {
        ("e7", "e6", 0), ("e8", "e6", 0)}
    assert CurrentTables(spark, folder, store).entity.filter("parent_entity_id = entity_id").isEmpty()
    assert found(PB.merge_entities_job(spark, folder, store, pairs(("e6", "e2"))), "entity_id", "survivor_id", "children", "links") == {("e6", "e2", 1, 1)}
    t = CurrentTables(spark, folder, store)
    assert found(t.survivors()) == {("e6", "e2"), ("e7", "e2"), ("e8", "e2")}
    assert found(t.entity.filter("entity_id = 'e8'"), "parent_entity_id") == {("e2",)}


def versions(spark, *rows):
    return spark.createDataFrame([(f"g{i}", "t1", s, "CUSTOMER", c, p, T0 + timedelta(day)) for i, (s, c, day, p) in enumerate(rows)],
                                 "staging_id string, tenant_id string, source_system_id string, entity_type string, source_record_id string, "
                                 "canonical_payload map<string,string>, loaded_at timestamp")


@pytest.mark.parametrize("stop", [None, "entity", "ended_attributes", "entity_attribute", "entity_changes", "attribute_changes"])
def test_publish_ends_old_values_and_makes_missing_entities(spark, folder, tmp_path, monkeypatch, stop):
    store = str(tmp_path / "store")
    loads = versions(spark, ("x1", "C2", 1, {"city": "Old"}), ("x1", "C2", 2, {"city": "Pune", "limit": "13", "note": "", "fax": None}), ("x2", "C2", 1, {"city": "Delhi"}),
                     ("x1", "C1", 1, {"city": "Goa"}), ("x1", "C3", 1, {"city": "Goa"}), ("x1", None, 1, {"city": "Goa"}), ("x9", "C2", 3, {"city": "Goa"}),
                     ("x1", "N1", 1, {"customer_name": 'New "One"'}), ("x2", "N1", 1, {"city": "Kochi"}), ("x1", "N2", 1, {"city": ""}))
    if stop:
        stopped_at(monkeypatch, stop)
        with pytest.raises(InterruptedError):
            PB.publish_entities_job(spark, folder, store, loads)
    out = PB.publish_entities_job(spark, folder, store, loads)
    assert found(out, "entity_code", "source_code", "attribute_name", "old_values", "new_value", "is_new") == {
        ("C2", "S1", "limit", ("12.5",), "13", False), ("C2", "S2", "city", ("Agra",), "Delhi", False), ("C1", "S1", "city", ("Goa", 'a"b'), "Goa", False),
        ("N1", "S1", "customer_name", (), 'New "One"', True), ("N1", "S2", "city", (), "Kochi", True)}
    t = CurrentTables(spark, folder, store)
    new = t.entity.filter(F.col("entity_code").isin("N1", "N2"))
    assert found(new, "entity_code", "entity_name", "version_number") == {("N1", 'New "One"', 1), ("N2", "Unnamed", 1)}
    assert found(t.entity.filter("version_number > 1"), "entity_id", "version_number") == {("e1", 2), ("e2", 2)}
    ended = t.entity_attribute.filter("effective_to >= date'2026-01-02'")
    assert found(ended, "attribute_id") == {("a3",), ("a4",), ("a7",)}
    made = t.entity_attribute.filter("effective_from is not null")
    assert found(made, "attribute_value", "is_critical_data_element") == {('"13"', False), ('"Delhi"', True), ('"New \\"One\\""', False), ('"Kochi"', True)}
    assert t.store.read("attribute_changes").count() == 5 and made.count() == 4
    assert PB.publish_entities_job(spark, folder, store, loads).isEmpty()
    assert found(t.entity.filter("version_number > 1"), "entity_id", "version_number") == {("e1", 2), ("e2", 2)}


def test_odd_tables_are_settled_after_one_call(spark, odd, tmp_path):
    store, loads = str(tmp_path / "store"), entity_versions(spark, odd)
    rows = PB.publish_entities_job(spark, odd, store, loads)
    key = ["tenant_id", "entity_type", "entity_code", "source_code", "attribute_name"]
    assert rows.count() == rows.select(*key).distinct().count() > 0
    assert PB.publish_entities_job(spark, odd, store, loads).isEmpty()
    assert PB.merge_entities_job(spark, odd, store).count() > 0
    assert PB.merge_entities_job(spark, odd, store).isEmpty()
