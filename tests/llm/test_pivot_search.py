"""Vector search compared with all inner products, on made-up vectors."""

import math
import random

from pyspark.sql import functions as F

from quarry.llm import pivot_search


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "GROUP_VECTORS", 100)
    monkeypatch.setattr(pivot_search, "RING_VECTORS", 16)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 500)]
    rows += [(500, None), (501, [1.0, None]), (502, [math.nan]), (503, [math.inf, 1.0]), (520, []), (540, [3.0]), (541, [-1e12] * 6), (560, [1e9] * 6)]
    rows += [(None, [1.0] * 6), (20, [1e3] * 6), (20, rows[20][1]), (40, rows[40][1]), (41, rows[41][1])]
    source = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = min(whole.get(i, [math.inf]), [math.floor(64 * x) for x in v])
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(whole[q], v)))), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = pivot_search.largest_products(source, F.col("vec_id") % 20 == 0, k=7).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_few_or_no_vectors(spark):
    find = lambda rows: pivot_search.largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    assert find([]).count() == 0 and find([(0, None)]).count() == 0 and find([(0, [1.0])]).count() == 0
    assert [tuple(r) for r in find([(0, [1.0]), (1, [-0.5])]).collect()] == [(0, 1, 1, -2048)]


def test_far_rings_are_not_searched(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "GROUP_VECTORS", 50)
    searched, search = spark.sparkContext.accumulator(0), pivot_search.search_group

    def counted(queries, *rest):
        searched.add(1)
        return search(queries, *rest)
    monkeypatch.setattr(pivot_search, "search_group", counted)
    rng = random.Random(8)
    rows = [(i, [math.cos(a), math.sin(a)]) for i, a in enumerate(rng.choice([0, 1, 2, 3, 4, 5]) + rng.random() / 50 for _ in range(1200))]
    found = pivot_search.largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=3, scale=4096)
    assert found.count() == 180
    assert searched.value < 300  # 60 queries in up to 25 blocks and over 24 rings, besides the first search
