"""Graph, sequence and entity operators against small made-up inputs and plain Python."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import entities as E
from quarry.operators import resolution as RS
from quarry.operators.sequence import group_sizes, sequence_within_groups
from quarry.plans import entities as EP


def test_sequence_within_hot_group(spark):
    # One hot group holding most rows, a few small ones, tied times broken by id.
    rnd = random.Random(3)
    rows = [("hot" if i % 10 else f"g{i % 7}", rnd.randint(0, 50), f"id{i:05d}", rnd.randint(0, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t int, id string, v int").repartition(16)
    got = {r.id: (r.seq, r.prev_v, r.n) for r in
           group_sizes(sequence_within_groups(df, ["k"], ["t", "id"], carry=["v"]), ["k"], "n").collect()}
    by_key = {}
    for k, t, i, v in rows:
        by_key.setdefault(k, []).append((t, i, v))
    for k, lst in by_key.items():
        lst.sort()
        for pos, (t, i, v) in enumerate(lst):
            assert got[i] == (pos + 1, lst[pos - 1][2] if pos else None, len(lst))


def test_sequence_keeps_every_row_of_a_long_hot_group(spark):
    # Times over 400 days, a hot group with a third of the rows, and a column that takes no part.
    rows = spark.range(2_000_000).select(
        "id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("k"), F.md5(F.col("id").cast("string")).alias("other"),
        F.timestamp_seconds(1_750_000_000 + F.pmod(F.hash("id"), F.lit(400 * 86_400))).alias("t"))
    plain = rows.withColumn("want", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")))
    got = sequence_within_groups(plain, ["k"], ["t", "id"])
    n, right = got.agg(F.count("*"), F.count_if(F.col("seq") == F.col("want"))).first()
    assert (n, right) == (2_000_000, 2_000_000)


def test_names_are_compared_only_under_keys_of_several_names(spark):
    named = spark.createDataFrame([("p1", "acme tool"), ("p1", "acme tools"), ("p2", "zenith")], "key string, name_key string")
    assert {r.name_key for r in RS.of_several_names(named, ["key"]).collect()} == {"acme tool", "acme tools"}


def test_single_loads_are_left_out_of_the_drift_comparison(spark):
    loads = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "entity_id string, staging_id int")
    assert {r.staging_id for r in E.loaded_again(loads).collect()} == {1, 2}


def test_match_clusters_link_spelling_variants(spark):
    # Made-up customer records: tenant, id, name, e-mail, phone, tax id.
    recs = [("t1", "e1", "Innovant Technologies Pvt Ltd", "billing@innovant.example", "+91-98765-43210", "27AABCI1234H1Z5"),
            ("t1", "e2", "INNOVANT TECHNOLOGIES", None, None, None),
            ("t1", "e3", "Technologies, Innovant (P) Ltd.", None, "9876543210", None),
            ("t1", "e4", "Other Party", "N/A", "12", None),
            ("t1", "e5", "Unrelated Name", None, "9876543210", None),
            ("t1", "e6", "Someone Else", "n/a", None, None),
            ("t1", "e7", "Inovant Technologies", "Billing@innovant.example", None, None),
            ("t1", "e8", None, None, None, "27aabci1234h1z5"),
            ("t2", "f1", "Innovant Technologies", "billing@innovant.example", None, None),
            ("t2", "f2", "innovant technologies ltd", None, None, None)]
    df = spark.createDataFrame(recs, "tenant_id string, entity_id string, customer_name string, primary_email string, "
                                     "primary_phone string, gst_number string")
    got = {r.entity_id: r.cluster_id for r in RS.match_clusters(df).collect()}
    assert got == {"e1": "e1", "e2": "e1", "e3": "e1", "e7": "e1", "e8": "e1", "f1": "f1", "f2": "f1"}


def test_match_clusters_compare_all_names_under_a_key(spark):
    # Made-up customer records that share one phone number: id and name.
    names = {"a1": "Zenith Foods", "a2": "Acme Tools", "a3": "Acme Tool", "a4": "Zenith Food", "a5": None, "a6": "Borealis Shipping",
             "a7": "Harbour Lights Hotel", "a8": "Lights Hotel", "b1": "Brightmoor Ceramics", "b2": "Brightmoor Chemicals", "b3": "Brigthmoor Ceramics Ltd",
             "c1": "Depot 1001", "c2": "Depot 1002"}
    df = spark.createDataFrame([("t1", i, n, None, "9876543210", None) for i, n in names.items()],
                               "tenant_id string, entity_id string, customer_name string, primary_email string, "
                               "primary_phone string, gst_number string")
    got = {r.entity_id: (r.cluster_id, r.cluster_size, r.match_keys) for r in RS.match_clusters(df).collect()}
    assert {i: c[:2] for i, c in got.items()} == {"a1": ("a1", 3), "a4": ("a1", 3), "a5": ("a1", 3), "a2": ("a2", 2), "a3": ("a2", 2),
                                                  "a7": ("a7", 2), "a8": ("a7", 2), "b1": ("b1", 2), "b3": ("b1", 2)}
    assert all("PHONE" in c[2] for c in got.values())


def test_a_record_without_name_merges_no_parties(spark):
    # Made-up customer records: id, name, e-mail, phone.  The nameless ones share keys with two parties.
    recs = [("a1", "Ashgrove Industries", "desk@shared.example", None), ("b1", "Coralin Agro", None, "9876543210"), ("b2", "Coralin Agros", None, "9876543210"),
            ("n1", None, "desk@shared.example", "9876543210"), ("n2", None, None, "9876543210"), ("n3", None, "other@lone.example", None), ("n4", " ", "other@lone.example", None)]
    df = spark.createDataFrame([("t1", i, n, e, p, None) for i, n, e, p in recs], "tenant_id string, entity_id string, customer_name string, primary_email string, "
                                                                                "primary_phone string, gst_number string")
    got = {r.entity_id: r.cluster_id for r in RS.match_clusters(df).collect()}
    assert got == {"a1": "a1", "n1": "a1", "b1": "b1", "b2": "b1", "n2": "b1", "n3": "n3", "n4": "n3"}


def test_entity_jobs_run(spark, small):
    active = EP.active_entities(spark, small)
    assert active.filter(F.col("is_deleted")).count() == 0
    for r in EP.weighted_risk_score(spark, small).collect():
        assert 0 <= float(r.risk_score) <= 100
