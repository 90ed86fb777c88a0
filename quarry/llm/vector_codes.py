"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in a codebook for that part.

The entries of a codebook stand in a tree.  Each node picks a few entries as split points, gives every other entry to
its nearest split point, and keeps the range of distances from each split point to the entries of each branch.  A
search leaves out a branch where these ranges prove that no entry in it is as near as the best one so far.
Vectors are whole numbers, so distances and sums are exact, and equal distances go to the entry with the lower number.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import checkpointed
from quarry.llm.vectors import is_finite, matrix

LARGEST = 2**26
SPLIT_POINTS = 8
# Far above the rounding error of a square root, relative to the distance.
SLACK = 1e-9
SCHEMA = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number rows of up to 256 components."""
    largest = int(max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)))
    if 4 * largest * largest * a.shape[1] < 2**53:
        a, b = a.astype(np.float64), b.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T).astype(np.int64)
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


@dataclass
class Node:
    """Split points (numbers of entries), the branch below each, and the distances from each split point (row) to each branch."""

    splits: np.ndarray
    branches: list[Node | None]
    nearest: np.ndarray
    farthest: np.ndarray


def build_tree(entries: np.ndarray, members: np.ndarray) -> Node:
    """Each split point is the member farthest from those before it."""
    away = squared_distances(entries[members], entries[members[:1]])[:, 0]
    chosen = [0]
    while len(chosen) < min(SPLIT_POINTS, len(members)):
        away[chosen] = -1
        chosen.append(int(away.argmax()))
        away = np.minimum(away, squared_distances(entries[members], entries[members[chosen[-1:]]])[:, 0])
    splits, rest = members[chosen], np.delete(members, chosen)
    between = squared_distances(entries[rest], entries[splits])
    home = between.argmin(axis=1)
    length = np.sqrt(between.astype(np.float64)).T
    nearest, farthest = np.full((len(splits), len(splits)), np.inf), np.full((len(splits), len(splits)), -np.inf)
    branches: list[Node | None] = [None] * len(splits)
    for b in np.unique(home):
        inside = home == b
        nearest[:, b], farthest[:, b] = length[:, inside].min(axis=1), length[:, inside].max(axis=1)
        branches[b] = build_tree(entries, rest[inside])
    return Node(splits, branches, nearest, farthest)


def search(node: Node, entries: np.ndarray, points: np.ndarray, rows: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
    """Improve ``best`` (squared distance) and ``found`` (entry) of the points at ``rows`` by the entries below ``node``."""
    squares = squared_distances(points[rows], entries[node.splits])
    for square, entry in zip(squares.T, node.splits):
        better = (square < best[rows]) | ((square == best[rows]) & (entry < found[rows]))
        best[rows[better]], found[rows[better]] = square[better], entry
    length = np.sqrt(squares.astype(np.float64))
    first = squares.argmin(axis=1)
    for own_branch in (True, False):  # a point's nearest branch comes first, to leave out more of the others
        for b, below in enumerate(node.branches):
            if below is None:
                continue
            asked = np.flatnonzero((first == b) == own_branch)
            reach = np.sqrt(best[rows[asked]].astype(np.float64))[:, None]
            slack = SLACK * (1 + reach + length[asked])
            open_to = ((length[asked] - reach <= node.farthest[:, b] + slack) & (length[asked] + reach >= node.nearest[:, b] - slack)).all(axis=1)
            if open_to.any():
                search(below, entries, points, rows[asked[open_to]], best, found)


def nearest_entries(tree: Node, entries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest entry for every point, and its squared distance."""
    best, found = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(entries))
    search(tree, entries, points, np.arange(len(points)), best, found)
    return found, best


def part_sums(vectors: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the vectors' parts nearest to each entry of each codebook.

    Tasks return one row per entry in use, whatever the number of their vectors."""
    parts, size, part_width = books.shape

    def add(batches):
        trees = [build_tree(book, np.arange(size)) for book in books]
        counts, sums = np.zeros((parts, size), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            v = matrix(batch.column(0), parts * part_width, np.int64).reshape(-1, parts, part_width)
            for p in range(parts):
                found, _ = nearest_entries(trees[p], books[p], v[:, p])
                counts[p] += np.bincount(found, minlength=size)
                np.add.at(sums[p], found, v[:, p])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                         names=["part", "entry", "n", "sums"])
    found = vectors.select("v").mapInArrow(add, "part long, entry long, n long, sums array<long>")
    totals = found.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(part_width)))
    counts, sums = np.zeros((parts, size), np.int64), np.zeros(books.shape, np.int64)
    for part, entry, n, *total in totals.collect():  # at most one row per entry
        counts[part, entry], sums[part, entry] = n, total
    return counts, sums


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: float = 1024) -> DataFrame:
    """vec_id, code, error, label_error, codebooks_sha256 for every valid vector.

    Components become floor(scale * x), at most LARGEST from zero.  A vector is cut into ``parts`` equal parts; shorter
    vectors, and a last part that would be shorter, end in zeros.  The codebooks start as the parts of the vectors with the
    smallest ids and are refined ``rounds`` times over all vectors.  Vectors that are null or hold a null or non-finite
    component are left out.  A repeated row has its own code and counts again."""
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    points = checkpointed(vectors.filter(is_finite("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), "label", whole.alias("v")))
    width = points.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return points.sparkSession.createDataFrame([], SCHEMA)
    part_width = max(1, -(-width // parts))
    first = points.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").toArrow()
    books = matrix(first.column("v"), parts * part_width, np.int64).reshape(-1, parts, part_width).transpose(1, 0, 2)
    for _ in range(rounds):
        counts, sums = part_sums(points, books)
        books = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches):
        trees = [build_tree(book, np.arange(len(book))) for book in books]
        for batch in batches:
            v = matrix(batch.column(2), parts * part_width, np.int64).reshape(-1, parts, part_width)
            found = [nearest_entries(trees[p], books[p], v[:, p]) for p in range(parts)]
            codes = ["".join(f"{i:02x}" for i in row) for row in np.stack([f for f, _ in found], axis=1).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(sum(d for _, d in found))],
                                             names=["vec_id", "label", "code", "error"])
    label = points.schema["label"].dataType.simpleString()
    coded = checkpointed(points.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"))
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
                 .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
