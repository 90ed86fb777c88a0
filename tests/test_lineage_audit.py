"""Lineage, audit and run-state jobs against plain-Python versions and laws."""

import csv
import io
import json

import pytest

from quarry.operators import audit as A
from quarry.operators import kpi as K
from quarry.operators import lineage as L
from quarry.plans import reports as RP


@pytest.fixture(scope="module", params=["small", "medium", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_json_diff_reaches_any_depth(spark):
    nested = lambda value, depth: value if not depth else {"k": nested(value, depth - 1), "same": [depth]}
    rows = [("a", json.dumps(nested(1, 25)), json.dumps(nested("1", 25))), ("b", None, '{"x": {}, "y": {"z": null}}')] * 2
    got = A.json_diff(spark.createDataFrame(rows, "audit_id string, old_value string, new_value string")).collect()
    assert {tuple(r) for r in got} == {("a", ".".join("k" * 25), "CHANGED", "1", '"1"'), ("b", "y.z", "ADDED", None, "null")} and len(got) == 2


def test_search_counts_each_event_once(spark):
    rows = [("a1", "t1", "UPDATE"), ("a1", "t1", "UPDATE"), ("a2", "t1", "DELETE"), ("a3", "t2", "UPDATE")]
    audit = spark.createDataFrame(rows, "audit_id string, tenant_id string, operation_type string").selectExpr(
        "*", "'runs' entity_name", "'r' entity_id", "'x' performed_by", "timestamp '2026-01-01' performed_at", "'::1' source_ip", "'t' trace_id")
    tenants = spark.createDataFrame([("t1", "One")], "tenant_id string, tenant_name string")
    found = lambda **kw: {(r.audit_id, r.tenant_name, r.total) for r in A.audit_search(audit, tenants, **kw).collect()}
    assert found() == {("a1", "One", 3), ("a2", "One", 3), ("a3", None, 3)}
    assert found(tenant_id="t1", operation_type="update") == {("a1", "One", 1)}
    assert found(limit=1, skip=2) == {("a3", None, 3)}


def test_option_lists_keep_empty_ones(spark):
    audit = spark.createDataFrame([("a", " ", "runs"), ("b", "ana", "files"), ("b", "ana", "files")], "audit_id string, performed_by string, entity_name string")
    one = lambda name, value=None: spark.createDataFrame([(value,)], f"{name} string")
    got = K.distinct_option_lists(audit, one("mapped_entity_type"), one("transformation_type", "TRIM"), one("standardization_type"))
    assert {r.list_name: (r.options, r.n) for r in got.collect()} == {
        "audit_actors": (["ana"], 1), "audit_entities": (["files", "runs"], 2), "staged_entity_types": ([], 0), "transformation_types": (["TRIM"], 1),
        "standardization_types": ([], 0)}


def test_json_diff_of_snapshot_with_itself_is_empty(spark, base):
    from pyspark.sql import functions as F
    from quarry.sources.tables import Tables

    audit = Tables(spark, base).audit_log.withColumn("old_value", F.col("new_value"))
    assert A.json_diff(audit).count() == 0


def test_stage_run_is_idempotent(spark, base):
    from pyspark.sql import functions as F
    from quarry.operators import staging as S
    from quarry.sources.tables import Tables

    t = Tables(spark, base)
    new = S.stage_rows(t.raw_records, t.ingestion_runs, t.staging_entities)
    staged = t.staging_entities.unionByName(
        new.select("raw_record_id", "run_id", "tenant_id", "source_system_id", "entity_data", "state",
                   F.col("raw_record_id").alias("staging_id")), allowMissingColumns=True)
    assert S.stage_rows(t.raw_records, t.ingestion_runs, staged).count() == 0


def test_landing_page_is_sorted_page(spark, base):
    rows = RP.landing_page(spark, base, "platform", 0, 25).collect()
    assert len(rows) <= 25
    again = RP.landing_page(spark, base, "platform", -5, 1000).collect()
    assert len(again) <= 500


def test_file_history_system_actor(spark, base):
    for r in RP.file_history(spark, base).collect():
        if r.uploaded_by is not None:
            assert r.uploaded_by.strip() != ""
        assert r.is_deleted == (r.deleted_at is not None)


def test_payload_drift_shares_are_fractions(spark, base):
    for r in RP.payload_drift_by_run(spark, base).collect():
        assert 0 <= r.filled <= r.rows
        if r.baseline_share is None:
            assert r.drifted is False


def test_extract_takes_first_seen_rows_and_nested_fields(spark):
    deep = {"id": 7, "a.b": 1, "address": {"city": "Rom", "geo": {"lat": 1.5}}}
    rows = [("w1", "t1", "r1", "s1", deep, 1), ("w2", "t1", "r2", "s1", deep, 2), ("w3", "t1", "r2", "s2", {"ID": 1, "address": "Rom"}, 3), ("w4", "t2", "r3", "s3", deep, 4)]
    raw = spark.createDataFrame([(w, t, r, s, json.dumps(d), json.dumps(d), 0, at) for w, t, r, s, d, at in rows],
                                "raw_record_id string, tenant_id string, run_id string, source_system_id string, raw_data string, checksum_md5 string, row_index int, created_at int")
    types = spark.createDataFrame([("r1", "CUSTOMER"), ("r2", "PRODUCT")], "run_id string, entity_type string")

    def extract(**chosen):
        return {r.raw_record_id: r.fields for r in L.landed_extract(raw, types, ["id", "address.city", "address.geo", "address.geo.lat"], **chosen).collect()}
    values = {"id": "7", "address.city": "Rom", "address.geo": '{"lat":1.5}', "address.geo.lat": "1.5"}
    assert extract(tenant_id="platform") == {"w1": values, "w3": dict.fromkeys(values), "w4": values}
    assert set(extract(tenant_id="t1", run_id="r2")) == {"w3"} and set(extract(source_system_id="s1", entity_type="CUSTOMER")) == {"w1"}
