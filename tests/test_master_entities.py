"""Timelines, drift, signal features, ownership and routes of master entities, compared with plain Python on made-up rows."""

import heapq
import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quarry.operators import entities as E
from quarry.operators import timeline as TL
from quarry.plans import entities as EP
from quarry.plans import master_entities as MP
from quarry.sources.stored import stored_once

DAY = date(2026, 1, 1)
ATTRIBUTES = ("attribute_id string, entity_id string, attribute_name string, attribute_value string, effective_from date, effective_to date, "
              "confidence_score double, created_at timestamp")


def attribute_rows(n):
    rng = random.Random(n)
    some_day = lambda: rng.choice([None, *[DAY + timedelta(rng.randint(0, 40)) for _ in range(5)]])
    return [(f"a{i:04d}", rng.choice(["e1", "e2", "e3"]), rng.choice(["City", "city"]), rng.choice(["x", "y", "X ", "z"]), some_day(), some_day(),
             rng.choice([None, math.nan, 10.0, 50.0, 90.0]), datetime(2026, 1, rng.randint(1, 3))) for i in range(n)]


def value_on(rows, entity, name, day):
    valid = [r for r in rows if r[1:3] == (entity, name) and (r[4] is None or r[4] <= day) and (r[5] is None or r[5] > day)]
    trusted = lambda r: (r[6] is not None and not math.isnan(r[6]), r[6] if r[6] and not math.isnan(r[6]) else 0.0, r[7], r[0])
    return max(valid, key=trusted)[3] if valid else None


@pytest.mark.parametrize("n", [0, 12, 40, 400])
def test_timeline_gives_the_most_trusted_value_of_each_day(spark, n):
    rows = attribute_rows(n)
    table = spark.createDataFrame(rows, ATTRIBUTES).repartition(3)
    found = defaultdict(list)
    for r in TL.attribute_timeline(table).collect():
        found[r.entity_id, r.attribute_name].append((r.valid_from or date.min, r.valid_to or date.max, r.attribute_value))
    days = [DAY + timedelta(i) for i in range(-5, 50)]
    for key in {r[1:3] for r in rows}:
        stretches = sorted(found[key])
        assert all(a[1] < b[0] or (a[1] == b[0] and a[2] != b[2]) for a, b in zip(stretches, stretches[1:]))
        for day in days:
            assert [v for a, b, v in stretches if a <= day < b] == [v for v in [value_on(rows, *key, day)] if v is not None]
    on = {(r.entity_id, r.attribute_name): r.v for r in TL.values_on(table, v=F.lit(DAY + timedelta(20))).collect()}
    assert on == {k: value_on(rows, *k, DAY + timedelta(20)) for k in {r[1:3] for r in rows}}


def test_history_keeps_the_value_before_a_gap(spark):
    rows = [("a", "e", "n", "x", None, DAY, 1.0, datetime(2026, 1, 1)), ("b", "e", "n", "y", DAY + timedelta(5), None, 1.0, datetime(2026, 1, 1))]
    got = TL.attribute_history(TL.attribute_timeline(spark.createDataFrame(rows, ATTRIBUTES))).collect()
    assert {(r.previous_value, r.new_value, r.changed_on) for r in got} == {(None, "x", None), ("x", "y", DAY + timedelta(5))}


def test_drift_counts_changed_and_lost_values(spark):
    rows, (a, b) = attribute_rows(60), (DAY + timedelta(10), DAY + timedelta(30))
    entities = spark.createDataFrame([("e1", "t", "CUSTOMER", False), ("e2", "t", "CUSTOMER", False), ("e3", "t", "CUSTOMER", True)],
                                     "entity_id string, tenant_id string, entity_type string, is_deleted boolean")
    limits = spark.createDataFrame([("CUSTOMER", "city", 50.0)], "entity_type string, attribute_name string, threshold double")
    want = set()
    for name in ("City", "city"):
        pairs = [(value_on(rows, e, name, a), value_on(rows, e, name, b)) for e in ("e1", "e2")]
        held = [p for p in pairs if p[0] is not None]
        changed = sum(p[0] != p[1] for p in held)
        if held:
            limit = 50.0 if name == "city" else None
            want.add(("t", "CUSTOMER", name, len(held), changed, 100 * changed / len(held), limit, limit is not None and 100 * changed / len(held) > limit))
    got = TL.attribute_drift(spark.createDataFrame(rows, ATTRIBUTES), entities, F.lit(a), F.lit(b), limits).collect()
    assert {tuple(r) for r in got} == want


def test_signal_features_with_a_busy_entity(spark):
    rng = random.Random(4)
    rows = [("busy" if rng.random() < 0.5 else f"e{rng.randint(1, 4)}", rng.choice(["A", "B", "C", "a"]), rng.choice([None, math.nan, 1.5, -2.0]),
             datetime(2026, 1, 1) + timedelta(minutes=rng.randint(0, 150 * 1440)), rng.choice([None, "low", "High", "CRITICAL"]), rng.random() < 0.1) for _ in range(400)]
    signals = spark.createDataFrame(rows, "entity_id string, signal_type string, signal_value double, signal_timestamp timestamp, severity string, is_deleted boolean")
    entities = spark.createDataFrame([(e, e == "e4") for e in ("busy", "e1", "e2", "e4")], "entity_id string, is_deleted boolean")
    valid = [(e, t, v, when.date(), s) for e, t, v, when, s, gone in rows if not gone and e in ("busy", "e1", "e2")]
    want = {}
    for e, day in {(r[0], r[3]) for r in valid}:
        recent = [r for r in valid if r[0] == e and day - timedelta(30) < r[3] <= day]
        values = [r[2] for r in recent if r[2] is not None and not math.isnan(r[2])]
        before = [r[3] for r in valid if r[0] == e and r[3] < day]
        want[e, day] = (len(recent), len({r[1] for r in recent}), sum((r[4] or "").upper() in ("HIGH", "CRITICAL") for r in recent),
                        sum(values) if values else None, (day - max(before)).days if before else None)
    got = {(r[0], r[1]): tuple(r[2:]) for r in TL.signal_features(signals, entities).collect()}
    assert got == want


@pytest.fixture(scope="module")
def graph_folder(spark, tmp_path_factory):
    """Made-up entities e0..e39 with deleted ones, parents in circles and across tenants, and random relationships."""
    rng, folder = random.Random(9), str(tmp_path_factory.mktemp("entities"))
    entities = [(f"e{i}", "t1" if i < 30 else "t2", rng.choice([None, *[f"e{j}" for j in range(i, i + 5)]]), i % 11 == 3) for i in range(40)]
    entities[5], entities[6] = ("e5", "t1", "e6", False), ("e6", "t1", "e5", False)
    links = [(f"r{i}", f"e{rng.randint(0, 41)}", f"e{rng.randint(0, 41)}", rng.choice([None, math.nan, -1.0, 0.0, 1.0, 2.5, 7.0, math.inf]),
              rng.choice([None, date(2026, 1, 1), date(2026, 7, 1)]), rng.choice([None, date(2026, 6, 30), date(2027, 1, 1)])) for i in range(300)]
    signals = [(f"e{rng.randint(0, 41)}", rng.choice([None, math.nan, 2.0]), rng.choice(["high", None, "LOW"]), rng.random() < 0.2) for _ in range(200)]
    tables = {"entity": (entities, "entity_id string, tenant_id string, parent_entity_id string, is_deleted boolean"),
              "entity_relationship": (links, "relationship_id string, source_entity_id string, target_entity_id string, weight double, effective_from date, effective_to date"),
              "entity_signal": (signals, "entity_id string, signal_value double, severity string, is_deleted boolean")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, entities, links, signals


def test_paths_match_dijkstra(spark, graph_folder):
    folder, entities, links, _ = graph_folder
    known = {e[0] for e in entities if not e[3]}
    out, day = defaultdict(list), date(2026, 6, 30)
    for _, a, b, w, since, until in links:
        if a in known and b in known and w is not None and 0 <= w < math.inf and (since is None or since <= day) and (until is None or until > day):
            out[a].append((b, w))
    for start in (None, "e7", "e3", "missing"):
        first = start or max(sorted(known), key=lambda e: sum(r[1] == e for r in links))
        cost, heap = {}, [(0.0, first)] if first in known else []
        while heap:
            d, node = heapq.heappop(heap)
            if node not in cost:
                cost[node] = d
                for other, w in out[node]:
                    heapq.heappush(heap, (d + w, other))
        got = MP.relationship_paths(spark, folder, start_entity_id=start).collect()
        assert {r.entity_id: r.cost for r in got} == cost
        for r in got:
            assert (r.path[0], r.path[-1]) == (first, r.entity_id)
            assert sum(min(w for b, w in out[x] if b == y) for x, y in zip(r.path, r.path[1:])) == r.cost


def test_holdings_count_each_member_once(spark, graph_folder):
    folder, entities, _, signals = graph_folder
    known = {e[0]: e for e in entities if not e[3]}
    parent = {e: r[2] for e, r in known.items() if r[2] in known and known[r[2]][1] == r[1]}
    owners = {}
    for e in known:
        path = [e]
        while parent.get(path[-1]) not in (None, *path):
            path.append(parent[path[-1]])
        owners[e] = path
    want = {}
    for e in known:
        members = {m for m in known if e in owners[m]}
        mine = [s for s in signals if s[0] in members and not s[3]]
        values = [s[1] for s in mine if s[1] is not None and not math.isnan(s[1])]
        want[e] = (len(members), len(mine), sum(s[2] == "high" for s in mine), sum(values) if values else None)
    assert {r[0]: tuple(r[1:]) for r in MP.holding_exposure(spark, folder).collect()} == want
    assert {r.entity_id: r.path[::-1] for r in MP.entity_hierarchy(spark, folder).collect()} == owners


def test_jobs_run_over_odd_rows(spark, odd):
    for job in (MP.attribute_history, MP.attribute_as_of, MP.attribute_drift_by_domain, MP.entity_signal_features, MP.relationship_pagerank):
        assert job(spark, odd).count() > 0


def test_versions_follow_changes_of_the_canonical_payload(spark):
    # Made-up loads: id, source record payload, canonical payload, state, valid, mapped; loaded a day apart unless given.
    loads = [("l1", '{"id": 7}', {"name": "A"}, "READY_FOR_DQ", True, True), ("l2", '{"id": "7"}', {"name": "A"}, "READY_FOR_DQ", True, True),
             ("l3", '{"id": " ", "recordId": "7"}', {"name": "B", "city": None}, "READY_FOR_MAPPING", True, True), ("l4", '{"id": 7}', {"name": "C"}, "REJECTED", True, True),
             ("l5", '{"id": 7}', {"city": None, "name": "B"}, "READY_FOR_DQ", True, True), ("l6", '{"id": 7}', {"name": "B"}, "READY_FOR_DQ", True, True),
             ("l7", '{"id": 7}', {"name": "D"}, "NORMALIZATION_FAILED", False, True), ("l8", '{"id": 7}', {}, "READY_FOR_DQ", True, False),
             ("n1", "{}", {"name": "A"}, "READY_FOR_DQ", True, True), ("n2", "{}", {"name": "A"}, "READY_FOR_DQ", True, True)]
    table = spark.createDataFrame([(i, d, c, s, v, m, "t", "s", "CUSTOMER", datetime(2026, 1, 1) + timedelta(k)) for k, (i, d, c, s, v, m) in enumerate(loads)],
                                  "staging_id string, entity_data string, canonical map<string,string>, state string, valid boolean, mapped boolean, tenant_id string, "
                                  "source_system_id string, entity_type string, created_at timestamp").repartition(4)
    rows = E.entity_versions(table).collect()
    assert {r.staging_id: (r.source_record_id, r.version) for r in rows} == {"l1": ("7", 1), "l3": ("7", 2), "l6": ("7", 3), "n1": (None, 1), "n2": (None, 1)}
    assert len({r.entity_id for r in rows}) == 3 and len({r.entity_id for r in rows if r.source_record_id}) == 1


def test_versions_are_stored_until_their_inputs_change(spark, tmp_path):
    source, builds = str(tmp_path / "table.parquet"), []

    def read():
        return stored_once(spark, "test-table", [source], lambda: builds.append(1) or spark.read.parquet(source)).count()
    spark.range(3).write.parquet(source)
    assert (read(), read(), len(builds)) == (3, 3, 1)
    spark.range(2).write.mode("append").parquet(source)
    assert (read(), read(), len(builds)) == (5, 5, 2)


def test_versions_of_odd_rows_have_unique_numbers(spark, odd):
    rows = EP.entity_versions(spark, odd)
    n, distinct = rows.agg(F.count("*"), F.countDistinct("entity_id", "version")).first()
    assert n == distinct > 0


def test_drift_velocity_has_a_threshold_per_attribute(spark):
    # Made-up loads of two entities on three days: one of two names changes on the third day.
    loads = [("e1", 0, "A"), ("e2", 0, "B"), ("e1", 1, "A"), ("e2", 1, "B"), ("e1", 2, "X"), ("e2", 2, "B")]
    table = spark.createDataFrame([(e, "t", "CUSTOMER", f"g{i}", datetime(2026, 1, 1) + timedelta(d), {"name": v, "city": v}) for i, (e, d, v) in enumerate(loads)],
                                  "entity_id string, tenant_id string, entity_type string, staging_id string, created_at timestamp, canonical map<string,string>")
    got = {(r.attribute_name, r.day.day): (r.drift_score, r.drift_velocity, r.threshold, r.above_threshold) for r in E.drift_velocity(table, 0.4, {"city": 0.6}).collect()}
    assert got == {("name", 2): (0, None, 0.4, False), ("name", 3): (0.5, 0.5, 0.4, True), ("city", 2): (0, None, 0.6, False), ("city", 3): (0.5, 0.5, 0.6, False)}
