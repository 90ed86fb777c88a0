"""Vector codes compared with a plain search of all entries, on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import vector_codes as VC


@pytest.mark.parametrize("spread, width", [(3, 2), (1000, 4), (2**26, 16)])
def test_tree_finds_the_nearest_entry_with_the_lowest_number(spread, width):
    rng = np.random.default_rng(1)
    entries = rng.integers(-spread, spread, (100, width))
    entries[50:60] = entries[7]
    points = np.concatenate([rng.integers(-spread, spread, (500, width)), entries])
    square = np.array([[sum((int(x) - int(y)) ** 2 for x, y in zip(p, e)) for e in entries] for p in points])
    found, best = VC.nearest_entries(VC.build_tree(entries, np.arange(100)), entries, points)
    assert (found == square.argmin(axis=1)).all() and (best == square.min(axis=1)).all()


def expected(rows, parts, entries, rounds):
    kept = [(i, label, [math.floor(1024 * x) for x in v]) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = -(-max(len(v) for _, _, v in kept) // parts)
    kept = [(i, label, v + [0] * (parts * width - len(v))) for i, label, v in kept]
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, _, v in sorted(kept, key=lambda r: r[0])[:entries]] for p in range(parts)]

    def nearest(v, p):
        return min((sum((x - y) ** 2 for x, y in zip(cut(v, p), e)), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        new = []
        for p in range(parts):
            near = [nearest(v, p)[1] for _, _, v in kept]
            groups = [[cut(v, p) for (_, _, v), n in zip(kept, near) if n == k] for k in range(len(books[p]))]
            new.append([[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, books[p])])
        books = new
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    out = [(i, label, [nearest(v, p) for p in range(parts)]) for i, label, v in kept]
    errors = [sum(d for d, _ in near) for _, _, near in out]
    return sorted((i, "".join(f"{k:02x}" for _, k in near), e, sum(x for x, (_, other, _) in zip(errors, out) if other == label), digest)
                  for (i, label, near), e in zip(out, errors))


def test_codes_match_a_plain_version(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.1) for _ in range(6)], rng.choice([None, 1, 2])) for i in range(300)]
    rows += [(i, rows[0][1], 1) for i in range(300, 400)]
    rows += [(400, None, 1), (401, [1.0, None], 1), (402, [math.nan], None), (403, [math.inf, 1.0], 2), (404, [], 2), (405, [3.0], 7)]
    source = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("v", F.lit("clash")).withColumn("code", F.lit("clash"))
    got = VC.vector_codes(source.repartition(3), entries=20, rounds=3).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, 4, 20, 3)


def test_few_or_no_vectors(spark):
    table = lambda rows: VC.vector_codes(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string"))
    assert table([]).count() == 0 and table([(0, None, "a")]).count() == 0
    assert [r["code"] for r in table([(5, [1.0, 2.0], "a"), (None, [1.0, 2.5], None)]).orderBy("error", "vec_id", ascending=[True, False]).collect()] == ["00000000", "00010000"]
