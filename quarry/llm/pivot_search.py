"""Exact search for the vectors with the largest inner products, over a pivot-distance index.

With one more component, all indexed vectors get the same norm, and then the
largest inner product is the smallest distance.  The index keys each vector by
its nearest pivot and its distance from it.  A search takes the rings around a
pivot one after the other, nearest first; a ring is skipped for every query
whose best results so far are nearer than the triangle inequality lets any
vector of the ring be.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import checkpointed
from quarry.llm.vectors import is_finite, matrix

PIVOTS = 64
GROUP_VECTORS = 8192
RING_VECTORS = 1024
BINS = 1024
QUERY_BLOCK = 256
EXACT = float(2**53)


def whole_numbers(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id and the components floor(scale * x), once for each id.

    Rows without id, and vectors that are null or hold a null or non-finite component, are left out."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return (vectors.filter(F.col("vec_id").isNotNull() & is_finite("embedding"))
                   .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole).alias("v")))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; values beyond the range of a long stop at its ends."""
    largest = np.abs(a).max(initial=0).astype(float) * np.abs(b).max(initial=0).astype(float) * a.shape[1]
    if largest < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    exact = a.astype(object) @ b.T.astype(object)
    return np.clip(exact, -2**63, 2**63 - 1).astype(np.int64)


def distances(vectors: np.ndarray, pivots: np.ndarray, norm2: float, indexed: bool) -> np.ndarray:
    """Distances from pivots (indexed vectors) in the space with one more component, which is 0 for queries."""
    v, p = vectors.astype(np.float64), pivots.astype(np.float64)
    own, theirs = (v * v).sum(axis=1), (p * p).sum(axis=1)
    rest = np.sqrt(np.maximum(norm2 - theirs, 0))
    extra = np.sqrt(np.maximum(norm2 - own, 0)) if indexed else np.zeros(len(v))
    square = own[:, None] + theirs - 2 * v @ p.T + (extra[:, None] - rest) ** 2
    return np.sqrt(np.maximum(square, 0))


def farthest_useful(queries: np.ndarray, floor: np.ndarray, norm2: float) -> np.ndarray:
    """The distance within which a vector's product with each query reaches its ``floor``, rounding included."""
    norms = (queries.astype(np.float64) ** 2).sum(axis=1)
    return np.sqrt(np.maximum(norms + norm2 - 2 * floor, 0)) * (1 + 1e-9) + 1e-6 * (1 + math.sqrt(norm2))


def lowest(floor: pa.Array) -> np.ndarray:
    """Scores to reach; none yet is minus infinity."""
    low = floor.to_numpy(zero_copy_only=False).astype(np.float64)
    return np.where(np.isnan(low), -np.inf, low)


def search_group(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, away: np.ndarray,
                 pivot: np.ndarray, norm2: float, k: int) -> list[tuple[int, int, int]]:
    """(query_id, vec_id, score) of the k best vectors of one group for each query, among scores of at least ``floor``."""
    order = np.argsort(away, kind="stable")
    vectors, ids, away = vectors[order], ids[order], away[order]
    from_pivot = distances(queries, pivot[None], norm2, indexed=False)[:, 0]
    best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    floor = floor.copy()
    rings = [(a, min(a + RING_VECTORS, len(ids))) for a in range(0, len(ids), RING_VECTORS)]
    rings.sort(key=lambda r: np.abs((away[r[0]] + away[r[1] - 1]) / 2 - np.median(from_pivot)))
    for a, b in rings:
        nearest = np.maximum(0, np.maximum(away[a] - from_pivot, from_pivot - away[b - 1]))
        near = np.flatnonzero(nearest <= farthest_useful(queries, floor, norm2))
        if not len(near):
            continue
        for i, scores in zip(near, products(queries[near], vectors[a:b])):
            good = np.flatnonzero((scores >= floor[i]) & (ids[a:b] != query_ids[i]))
            if not len(good):
                continue
            scores, names = np.append(best[i][0], scores[good]), np.append(best[i][1], ids[a:b][good])
            top = np.lexsort((names, -scores))[:k]
            best[i] = scores[top], names[top]
            if len(top) == k:
                floor[i] = max(floor[i], scores[top[-1]])
    return [(int(q), int(n), int(s)) for q, (scores, names) in zip(query_ids, best) for s, n in zip(scores, names)]


def rings_of(index: DataFrame, farthest: float) -> DataFrame:
    """(pivot, bin, ring, slices): rings of about GROUP_VECTORS vectors around each pivot, made of BINS bins of distance.

    A bin with more vectors than that is cut into slices.  The table has at most BINS rows for each pivot."""
    counts = index.groupBy("pivot", distance_bin(farthest).alias("bin")).count()
    nearer = Window.partitionBy("pivot").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("pivot", "bin", F.floor(F.coalesce(F.sum("count").over(nearer), F.lit(0)) / GROUP_VECTORS).alias("ring"),
                         F.ceil(F.col("count") / GROUP_VECTORS).alias("slices"))


def distance_bin(farthest: float) -> Column:
    return F.floor(F.col("away") * (BINS / max(farthest, 1.0)))


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` best other vectors for each query, ties to the smaller vec_id.

    Scores are inner products of the vectors' components times ``scale``, rounded down.  Shorter vectors count as
    ending in zeros.  Rows with the same vec_id are one vector: the smallest of them.  All valid vectors are indexed; a
    sample of them serves as pivots.  Each query first searches the ring it lies in.  Then blocks of queries go to the
    rings that the triangle inequality leaves open for them, one pair at a time, so memory doesn't grow with either."""
    spark = vectors.sparkSession
    points = checkpointed(whole_numbers(vectors, scale))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, norm2, total = points.agg(F.max(F.size("v")), F.max(square), F.count("*")).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    count = min(PIVOTS, 1 + total // GROUP_VECTORS)
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).select("v").toArrow()
    pivots = np.unique(matrix(sample.column("v"), width, np.int64), axis=0)

    def assign(batches):
        for batch in batches:
            away = distances(matrix(batch.column(1), width, np.int64), pivots, norm2, indexed=True)
            nearest = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest])],
                                             names=["vec_id", "v", "pivot", "away"])
    near = points.mapInArrow(assign, "vec_id long, v array<long>, pivot int, away double")
    farthest = 2 * math.sqrt(norm2)
    place = ["pivot", "ring", "slice"]
    index = checkpointed(near.withColumn("bin", distance_bin(farthest)).join(F.broadcast(rings_of(near, farthest)), ["pivot", "bin"])
                             .withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices")).select(*place, "vec_id", "v", "away"))
    groups = index.groupBy(*place).agg(F.collect_list(F.struct("vec_id", "v", "away")).alias("vectors"))
    asked = index.filter(is_query)
    blocks = 1 + asked.count() // (QUERY_BLOCK * len(pivots))
    query = F.struct("vec_id", "v", F.col("floor").cast("double").alias("floor"))
    start = asked.withColumn("floor", F.lit(None)).groupBy(*place).agg(F.collect_list(query).alias("queries"))

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                near, queries = (batch.column(c).slice(i, 1).flatten() for c in (1, 2))
                q_id, q, floor = (queries.field(f) for f in ("vec_id", "v", "floor"))
                found = search_group(matrix(q, width, np.int64), q_id.to_numpy(), lowest(floor), matrix(near.field("v"), width, np.int64),
                                     near.field("vec_id").to_numpy(), near.field("away").to_numpy(), pivots[batch.column(0)[i].as_py()], norm2, k)
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])
    schema = "query_id long, vec_id long, score long"
    at_home = groups.join(start, place).select("pivot", "vectors", "queries").mapInArrow(search, schema)
    floors = at_home.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    ready = checkpointed(asked.join(floors, asked["vec_id"] == floors["query_id"], "left")
                              .groupBy((F.col("pivot") * F.lit(2**32) + F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).alias("block"))
                              .agg(F.collect_list(query).alias("queries")))

    def reach(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                queries = batch.column(1).slice(i, 1).flatten()
                q = matrix(queries.field("v"), width, np.int64)
                from_pivots = distances(q, pivots, norm2, indexed=False)
                far = farthest_useful(q, lowest(queries.field("floor")), norm2)[:, None]
                yield pa.RecordBatch.from_arrays([pa.array([batch.column(0)[i].as_py()] * len(pivots)), pa.array(np.arange(len(pivots), dtype=np.int32)),
                                                  pa.array((from_pivots - far).min(axis=0)), pa.array((from_pivots + far).max(axis=0))],
                                                 names=["block", "pivot", "from", "to"])
    spans = ready.mapInArrow(reach, "block long, pivot int, from double, to double")
    rings = index.groupBy(*place).agg(F.min("away").alias("nearest"), F.max("away").alias("farthest"))
    sent = (rings.join(spans, "pivot").filter((F.col("nearest") <= F.col("to")) & (F.col("farthest") >= F.col("from")))
                 .select(*place, "block").join(ready, "block"))
    found = groups.join(sent, place).select("pivot", "vectors", "queries").mapInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
