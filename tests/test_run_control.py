"""Loads, cancellations and file deletions, also when they are stopped on the way, over small made-up tables."""

import json
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quarry.operators.audit import ALLOWED_TRANSITIONS
from quarry.plans import run_control as RC
from quarry.sources.current import CurrentTables
from quarry.sources.store import TableStore

T0 = datetime(2026, 1, 1)
RUNS = [("r_created", "CREATED"), ("r_running", "RUNNING"), ("r_loaded", "RAW_LOADED"), ("r_staged", "STAGING_CREATED"), ("r_done", "COMPLETED"), ("r_failed", "FAILED"), ("r_idle", "CREATED"),
        ("r_bad", "CREATED")]
FILES = [("f1", "r_created", "a.csv", "id,Name\n1, ana \n2,\n1, ana \n"), ("f2", "r_created", "b.json", "{broken"), ("f3", "r_running", "c.json", '[{"id": 7, "name": "Bo"}]'),
         ("f4", "r_bad", "d.csv", ""), ("f5", "r_done", "e.csv", "id,Name\n9,x\n"), ("f6", "r_loaded", "old.csv", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("runs"))
    source = [("s1", "t1", True, json.dumps({"supported_entities": ["customer"]}), "One"), ("s2", "t1", False, None, "Two")]
    raw = [("w1", "r_loaded", "f6", 0, '{"id": "5", "Name": "Cy"}'), ("w2", "r_staged", "f6", 1, '{"id": "6", "Name": "Di"}')]
    tables = {
        "ingestion_runs": ([(r, "t1", "s1", s, "entity:customer", None, None, None, T0 + timedelta(i), None, None) for i, (r, s) in enumerate(RUNS)],
                           "run_id string, tenant_id string, source_system_id string, state string, triggered_by string, file_count int, record_count int, error_message string, "
                           "created_at timestamp, started_at timestamp, completed_at timestamp"),
        "file_uploads": ([(f, "t1", r, n, T0, c) for f, r, n, c in FILES], "file_id string, tenant_id string, run_id string, original_filename string, uploaded_at timestamp, content string"),
        "source_systems": (source, "source_system_id string, tenant_id string, is_active boolean, config_json string, source_name string"),
        "raw_records": ([(w, "t1", r, f, "s1", i, d, w, T0) for w, r, f, i, d in raw],
                        "raw_record_id string, tenant_id string, run_id string, file_id string, source_system_id string, row_index int, raw_data string, checksum_md5 string, created_at timestamp"),
        "staging_entities": ([("g1", "t1", "r_done", "w0", "s1", '{"id": "0", "Name": "Old"}', "READY_FOR_MAPPING", None, None, None, None, None, T0)],
                             "staging_id string, tenant_id string, run_id string, raw_record_id string, source_system_id string, entity_data string, state string, mapped_entity_type string, "
                             "normalization_run_id string, normalization_status string, normalized_at timestamp, normalization_error string, created_at timestamp"),
        "mapping_errors": ([(f"m{i}", "t1", "n", g, "PAYLOAD_ERROR", "x", None, "m", s, T0 + timedelta(i)) for i, (g, s) in enumerate([("g1", "OPEN"), ("gone", "RESOLVED"), ("g1", "CLOSED")])],
                           "error_id string, tenant_id string, normalization_run_id string, staging_id string, error_type string, source_field string, source_value string, error_message string, "
                           "status string, created_at timestamp"),
        "field_mappings": ([("m1", "t1", "s1", "CUSTOMER", "name", "c1", ["u1", "u2"], None, "ACTIVE"), ("m2", "t1", "s1", "CUSTOMER", "id", "c2", [], None, "ACTIVE")],
                           "mapping_id string, tenant_id string, source_system_id string, entity_type string, source_field_name string, canonical_field_id string, "
                           "transformation_rule_ids array<string>, standardization_rule_id string, status string"),
        "canonical_fields": ([("c1", "t1", "CUSTOMER", "customer_name", True, "TEXT", "ACTIVE"), ("c2", "t1", "CUSTOMER", "code", False, "TEXT", "ACTIVE")],
                             "field_id string, tenant_id string, entity_type string, canonical_field_name string, is_required boolean, validation_type string, status string"),
        "transformation_rules": ([("u1", "t1", "TRIM", "{}", "ACTIVE"), ("u2", "t1", "UPPERCASE", "{}", "ACTIVE")],
                                 "rule_id string, tenant_id string, transformation_type string, config_json string, status string"),
        "standardization_rules": ([], "rule_id string, tenant_id string, mappings_json string, status string"),
        "audit_log": ([], "audit_id string, tenant_id string, entity_name string, entity_id string, operation_type string, old_value string, new_value string, performed_by string, "
                          "performed_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{at}/{name}.parquet")
    return at


WANT = {("r_created", "COMPLETED", 2, 2, 1, 1), ("r_running", "COMPLETED", 1, 1, 1, 0), ("r_loaded", "COMPLETED", 0, 1, 1, 0), ("r_staged", "COMPLETED", 0, 1, 1, 0),
        ("r_done", "COMPLETED", 0, 0, 1, 0), ("r_bad", "FAILED", 0, 0, 0, 0)}


def loaded(df):
    return {(r.run_id, r.state, r.landed, r.staged, r.normalized, r.failed) for r in df.collect()}


def contents(spark, folder, store):
    """What the tables hold in the end, without ids of passes and times."""
    t = CurrentTables(spark, folder, store)
    columns = {"raw_records": ["file_id", "row_index", "raw_data"], "staging_entities": ["raw_record_id", "state"], "ingestion_runs": ["run_id", "state", "error_message"],
               "mapping_errors": ["staging_id", "error_type", "status"], "audit_log": ["entity_id", "old_value", "new_value"]}
    out = {name: sorted(map(tuple, getattr(t, name).select(*c).collect()), key=repr) for name, c in columns.items()}
    payloads = t.store.read("staging_normalization").filter(F.col("state") == "READY_FOR_DQ").select("standardized_payload_json").collect()
    return out | {"payloads": sorted(json.dumps(r[0], sort_keys=True) for r in payloads), "rejected": sorted(r[0] for r in t.store.read("file_rejections").select("file_id").collect())}


def test_load_brings_each_run_to_its_end_once(spark, folder, tmp_path, monkeypatch):
    whole = str(tmp_path / "whole")
    assert loaded(RC.load_to_canonical_job(spark, folder, whole)) == WANT
    assert RC.load_to_canonical_job(spark, folder, whole).count() == 0
    want = contents(spark, folder, whole)
    assert want["payloads"] == sorted(json.dumps({"customer_name": n, "code": c}, sort_keys=True) for n, c in [("ANA", "1"), ("BO", "7"), ("CY", "5"), ("DI", "6"), ("OLD", "0")])
    assert want["rejected"] == ["f2", "f4"]
    steps = {(json.loads(a)["state"], json.loads(b)["state"]) for _, a, b in want["audit_log"]}
    assert steps <= set(ALLOWED_TRANSITIONS) and ("CREATED", "RUNNING") in steps

    # The job is stopped before each of its writes in turn; every call after a stop gets one write further.
    stopped, append, calls = str(tmp_path / "stopped"), TableStore.append, {"left": 0}

    def append_or_stop(self, name, rows, keys):
        if name != "job_calls":
            calls["left"] -= 1
            if calls["left"] < 0:
                raise InterruptedError(name)
        return append(self, name, rows, keys)
    monkeypatch.setattr(TableStore, "append", append_or_stop)
    for allowed in (0, 2, 4, 6, 9):
        calls["left"] = allowed
        with pytest.raises(InterruptedError):
            RC.load_to_canonical_job(spark, folder, stopped)
    calls["left"] = 100
    assert loaded(RC.load_to_canonical_job(spark, folder, stopped)) == WANT
    assert contents(spark, folder, stopped) == want


def test_load_reads_each_table_no_more_than_it_must(spark, folder, tmp_path, monkeypatch):
    reads, pending, read, land = [], [], CurrentTables.__getattr__, RC.LD.land_rows
    monkeypatch.setattr(CurrentTables, "__getattr__", lambda self, name: reads.append(name) or read(self, name))
    monkeypatch.setattr(RC.LD, "land_rows", lambda files, *others: pending.append(files) or land(files, *others))
    assert loaded(RC.load_to_canonical_job(spark, folder, str(tmp_path))) == WANT
    assert reads.count("staging_entities") == 2
    assert [files.inputFiles() for files in pending] == [[]]


def test_load_counts_staged_rows_with_repeated_or_missing_ids(spark, folder, tmp_path):
    twice = str(tmp_path / "tables")
    shutil.copytree(folder, twice, ignore=shutil.ignore_patterns("staging_entities.parquet"))
    staged = spark.read.parquet(f"{folder}/staging_entities.parquet")
    nameless = staged.withColumn("staging_id", F.lit(None).cast("string"))
    staged.union(staged).union(nameless).write.parquet(f"{twice}/staging_entities.parquet")
    # Each of the two equal rows meets the outcomes of both; a row without an id meets none.
    assert loaded(RC.load_to_canonical_job(spark, twice, str(tmp_path / "store"))) == WANT - {("r_done", "COMPLETED", 0, 0, 1, 0)} | {("r_done", "COMPLETED", 0, 0, 4, 0)}


def test_cancel_only_runs_under_way(spark, folder, tmp_path):
    store = str(tmp_path)
    got = {r.run_id: (r.old_state, r.cancelled) for r in RC.cancel_runs_job(spark, folder, store, "t1", ["r_running", "r_running", "r_idle", "r_done", "nobody"]).collect()}
    assert got == {"r_running": ("RUNNING", True), "r_idle": ("CREATED", False), "r_done": ("COMPLETED", False)}
    assert RC.cancel_runs_job(spark, folder, store, "t2").count() == 0
    t = CurrentTables(spark, folder, store)
    run = t.ingestion_runs.filter("run_id = 'r_running'").first()
    assert (run.state, run.error_message) == ("FAILED", "Cancelled by user") and run.completed_at is not None
    assert [(r.entity_id, r.operation_type, r.old_value, r.new_value) for r in t.audit_log.collect()] == [("r_running", "CANCEL", '{"state":"RUNNING"}', '{"state":"FAILED"}')]
    assert RC.cancel_runs_job(spark, folder, store).filter("cancelled").count() == 2
    assert RC.cancel_runs_job(spark, folder, store).filter("cancelled").count() == 0


def test_deleted_files_leave_their_rows(spark, folder, tmp_path):
    store = str(tmp_path)
    call = lambda: {tuple(r) for r in RC.delete_files_job(spark, folder, store, "t1", ["f6", "f1", "f6", "none"]).collect()}
    assert call() == {("f6", "t1", "r_loaded", "old.csv", 2), ("f1", "t1", "r_created", "a.csv", 0)} and call() == set()
    t = CurrentTables(spark, folder, store)
    assert {r.file_id for r in t.file_uploads.collect()} == {"f2", "f3", "f4", "f5"}
    assert [(r.raw_record_id, r.file_id, r.run_id) for r in t.raw_records.orderBy("raw_record_id").collect()] == [("w1", None, "r_loaded"), ("w2", None, "r_staged")]
    assert {r.entity_id: json.loads(r.old_value)["original_filename"] for r in t.audit_log.collect()} == {"f6": "old.csv", "f1": "a.csv"}


def test_start_check_and_error_list(spark, folder):
    got = {r.run_id: (r.entity_type, r.file_count, r.problems, r.can_start) for r in RC.run_start_check(spark, folder).collect()}
    assert got == {"r_created": ("CUSTOMER", 2, [], True), "r_bad": ("CUSTOMER", 1, [], True), "r_idle": ("CUSTOMER", 0, ["NO_FILES"], False)}
    assert [(r.error_id, r.run_id, r.source_name) for r in RC.mapping_error_list(spark, folder).collect()] == [("m1", None, None), ("m0", "r_done", "One")]
    assert [r.error_id for r in RC.mapping_error_list(spark, folder, "t1", ("CLOSED",)).collect()] == ["m2"]
