"""Groups of near-duplicate vectors compared with all cosines, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import vector_duplicates as VD


def expected(rows, least):
    usable = [(i, v, label) for i, v, label in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    width = max(len(v) for _, v, _ in usable)
    m = np.array([v + [0.0] * (width - len(v)) for _, v, _ in usable])
    m = VD.unit_rows(m)
    linked = (m @ m.T >= least) & np.array([[a == b for _, _, a in usable] for _, _, b in usable])
    root = list(range(len(usable)))
    for i, j in zip(*np.nonzero(linked)):
        a, b = root[i], root[j]
        if a != b:
            root = [min(a, b) if r in (a, b) else r for r in root]
    least_id = {r: min(usable[k][0] for k in range(len(usable)) if root[k] == r) for r in set(root)}
    out = {(i, int(linked[k].sum()) - 1, least_id[root[k]], i == least_id[root[k]]) for k, (i, _, _) in enumerate(usable)}
    return out | {(i, 0, i, True) for i, v, label in rows if (i, v, label) not in usable}


@pytest.mark.parametrize("cell, width", [(8192, 12), (40, 12), (25, 3)])
def test_groups_match_all_cosines(spark, monkeypatch, cell, width):
    monkeypatch.setattr(VD, "CELL_VECTORS", cell)
    monkeypatch.setattr(VD, "TILE", 16)
    rng = random.Random(width)
    near = lambda v, by: [x + rng.gauss(0, by) for x in v]
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(30)]
    rows = [(i, near(rng.choice(centres), rng.choice([0.02, 0.2, 0.5])), rng.choice([1, 1, 2])) for i in range(300)]
    rows += [(i, near(centres[0], 0.05), 1) for i in range(300, 400)]
    rows += [(i, rows[5][1], rows[5][2]) for i in range(400, 440)] + [(440, [2 * x for x in rows[5][1]], rows[5][2]), (441, rows[5][1], None)]
    rows += [(450, None, 1), (451, [1.0, None], 1), (452, [math.nan], 1), (453, [0.0, 0.0], 2), (454, [], 2), (455, [1e200, 1e-3], 2), (456, [1e-200], 2), (None, [1.0], 2)]
    source = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("clash")).withColumn("links", F.lit("clash"))
    got = VD.near_duplicates(source.repartition(3)).collect()
    assert {tuple(r) for r in got} == expected(rows, 0.93) and len(got) == len(rows)


def test_no_vectors_and_no_links(spark):
    table = lambda rows: [tuple(r) for r in VD.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")).collect()]
    assert table([]) == [] and table([(3, None, "a")]) == [(3, 0, 3, True)]
    assert sorted(table([(1, [1.0, 0.0], "a"), (2, [0.0, 1.0], "a"), (3, [1.0, 0.0], "b")])) == [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]
