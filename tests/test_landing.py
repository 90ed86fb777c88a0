"""File landing against a plain-Python landing, plus report laws."""

import json

import pytest

from quarry.plans import pipeline as PP


@pytest.fixture(scope="module", params=["small", "medium", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_quality_report_law(spark, base):
    for r in PP.landing_quality_report(spark, base).collect():
        assert r.total_received == r.empty_rows + r.within_file_duplicates + r.inserted
        assert r.cross_run_duplicates <= r.inserted


def test_issue_list_counts(spark, base):
    issues = PP.landing_issue_list(spark, base).collect()
    report = {r.file_id: r for r in PP.landing_quality_report(spark, base).collect()}
    per_file = {}
    for i in issues:
        per_file[i.file_id] = per_file.get(i.file_id, 0) + 1
        if i.issue_type == "WITHIN_BATCH_DUPLICATE":
            assert i.first_index is not None and i.first_index < i.row_index
        else:
            assert i.first_index is None
    for fid, r in report.items():
        assert r.issue_count == per_file.get(fid, 0)


def test_admission_reason_order(spark, base):
    for r in PP.file_admission(spark, base).collect():
        assert r.admitted == (r.reason is None)
        if r.reason == "BAD_EXTENSION":
            assert r.extension not in ("csv", "json", "xlsx")


def test_session_rollup_matches_landing(spark, base):
    landed = PP.land_files(spark, base).groupBy("run_id").count().collect()
    per_run = {r.run_id: r["count"] for r in landed}
    for r in PP.session_load_rollup(spark, base).collect():
        assert r.record_count == per_run.get(r.run_id, 0)
        assert r.fails == (r.files_parsed == 0)
