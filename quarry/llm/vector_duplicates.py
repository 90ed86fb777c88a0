"""Groups of nearly equal vectors with one label, by an exact join over parts of rotated vectors.

A random rotation spreads the difference of two vectors evenly over their components.  The rotated vector is cut into
blocks, and each block gets the share of the squared distance that its size deserves: if two vectors are near, at least
one of their blocks is within its share.  So each block is joined by distance on its own, and every pair that any block
finds is checked on the whole vectors.

For the join of one block, vectors stand in cells by the signs of the block's components.  Two cells meet in a task of
their own, which gets only vectors within reach of the other cell.  Rotation works on whole numbers, so all tasks agree
on which block finds a pair first, and each link counts once.  No task returns pairs: it sums links by vector, and joins
linked vectors into groups by one row each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import checkpointed
from quarry.llm.vectors import is_finite, matrix

BLOCKS = 8
CELL_VECTORS = 8192
TILE = 1024
UNIT = 2**18


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def rotated(units: np.ndarray) -> np.ndarray:
    """Unit vectors in whole steps of 1/UNIT, times random signs and a Hadamard matrix: a rotation that also stretches by √width."""
    width = max(BLOCKS, 1 << (units.shape[1] - 1).bit_length())
    turn = np.ones((1, 1))
    while len(turn) < width:
        turn = np.block([[turn, turn], [turn, -turn]])
    turn = turn * np.random.default_rng(1).choice([-1.0, 1.0], width)
    return np.rint(units * UNIT) @ turn[:, :units.shape[1]].T


def block_budget(width: int, least_cosine: float) -> float:
    """The largest squared distance in one block that has to be looked at, rounding of the components included."""
    rotated_width = max(BLOCKS, 1 << (width - 1).bit_length())
    reach = math.sqrt(max(0.0, 2 - 2 * least_cosine)) * UNIT * (1 + 1e-9) + math.sqrt(width)
    return math.ceil(rotated_width * reach * reach / BLOCKS)


def blocks_of(vectors: np.ndarray) -> np.ndarray:
    """(block, vector, component) of rotated rows."""
    return rotated(vectors).reshape(len(vectors), BLOCKS, -1).transpose(1, 0, 2)


def cells_in_reach(block: np.ndarray, levels: int, budget: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The home cell of each vector, and (vector, cell) for all cells within reach; a cell has the signs of the first components."""
    home = ((block[:, :levels] >= 0) << np.arange(levels)).sum(axis=1)
    rows, cells, spent = np.arange(len(block)), home, np.zeros(len(block))
    for level in range(levels):
        cost = spent + block[rows, level] ** 2
        near = cost <= budget
        rows, cells, spent = np.append(rows, rows[near]), np.append(cells, cells[near] ^ (1 << level)), np.append(spent, cost[near])
    return home, rows, cells


def close_in(blocks: np.ndarray, a: np.ndarray, b: np.ndarray, budget: float) -> np.ndarray:
    """Whether rows ``a`` and ``b`` of one block are within its share; exact, as all sums stay below 2**53."""
    x, y = blocks[a], blocks[b]
    return (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T <= budget


def joined(linked: np.ndarray, a: np.ndarray, b: np.ndarray, group: np.ndarray) -> None:
    """Give the vectors of each linked pair the same, lowest number in ``group``, and so all that had their old numbers."""
    while True:
        low_a = np.where(linked, group[b], len(group)).min(axis=1)
        low_b = np.where(linked, group[a][:, None], len(group)).min(axis=0)
        old, new = np.append(group[a], group[b]), np.append(low_a, low_b)
        if not (new < old).any():
            return
        target = np.arange(len(group))
        np.minimum.at(target, old, new)
        group[:] = target[group]


def links_of_cells(vectors: np.ndarray, copies: np.ndarray, in_low: np.ndarray, in_high: np.ndarray, block: int, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector to the other cell's vectors that ``block`` is the first to find, and a group number for linked vectors."""
    units = unit_rows(vectors)
    blocks, budget = blocks_of(units), block_budget(vectors.shape[1], least_cosine)
    links, group = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    low, high = np.flatnonzero(in_low), np.flatnonzero(in_high)
    same_cell = len(low) == len(high) == len(vectors)
    for i in range(0, len(low), TILE):
        for j in range(i if same_cell else 0, len(high), TILE):
            a, b = low[i:i + TILE], high[j:j + TILE]
            found = close_in(blocks[block], a, b, budget)
            if same_cell and i == j:
                found &= a[:, None] < b
            rows, columns = found.any(axis=1), found.any(axis=0)
            if not rows.any():
                continue
            a, b, found = a[rows], b[columns], found[np.ix_(rows, columns)]
            found &= units[a] @ units[b].T >= least_cosine
            for earlier in range(block):
                if not found.any():
                    break
                found &= ~close_in(blocks[earlier], a, b, budget)
            if found.any():
                links[a] += found @ copies[b]
                links[b] += copies[a] @ found
                joined(found, a, b, group)
    return links, group


def placed(classes: DataFrame, width: int, least_cosine: float) -> DataFrame:
    """``classes`` for each block and each cell within reach of the vector there."""
    budget = block_budget(width, least_cosine)

    def place(batches):
        for batch in batches:
            wanted = np.ceil(np.log2(np.maximum(1, batch.column("label_size").to_numpy() / CELL_VECTORS))).astype(int)
            blocks = blocks_of(unit_rows(matrix(batch.column("embedding"), width)))
            for levels in np.unique(wanted):
                members = np.flatnonzero(wanted == levels)
                for k in range(BLOCKS):
                    home, rows, cells = cells_in_reach(blocks[k, members], min(int(levels), blocks.shape[2]), budget)
                    taken = batch.take(pa.array(members[rows]))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.full(len(rows), k)), pa.array(home[rows]), pa.array(cells)],
                                                     names=[*taken.schema.names, "block", "home", "cell"])
    sizes = classes.groupBy(F.col("label").alias("of_label")).agg(F.count("*").alias("label_size"))
    sized = classes.join(sizes, F.col("label") == F.col("of_label")).drop("of_label")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sized.schema)
    return sized.mapInArrow(place, f"{fields}, block long, home long, cell long")


def near_links(classes: DataFrame, width: int, least_cosine: float) -> DataFrame:
    """(id, links, other): links that one task found for a vector, and the vector that stands for its group there.

    Cells with more than CELL_VECTORS vectors are cut into slices, which meet each other as cells do."""
    def link(table: pa.Table) -> pa.Table:
        low, high, own = (table.column(c).to_numpy() for c in ("low", "high", "own"))
        links, group = links_of_cells(matrix(table.column("embedding"), width), table.column("copies").to_numpy(), own == low, own == high,
                                      table.column("block")[0].as_py(), least_cosine)
        linked, ids = np.flatnonzero(links), table.column("id").to_numpy()
        return pa.table({"id": ids[linked], "links": links[linked], "other": ids[group[linked]]})
    places = placed(classes, width, least_cosine)
    cut = (places.filter("cell = home").groupBy("label", "block", "cell").agg(F.ceil(F.count("*") / CELL_VECTORS).alias("slices"))
                 .filter("slices > 1"))
    units = (places.join(cut.withColumnsRenamed({"cell": "home", "slices": "home_slices"}), ["label", "block", "home"], "left")
                   .join(cut, ["label", "block", "cell"], "left").na.fill(1, ["home_slices", "slices"])
                   .withColumn("own", F.col("home") * 2**32 + F.pmod(F.xxhash64("embedding"), "home_slices"))
                   .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
                   .withColumn("met", F.col("cell") * 2**32 + F.col("slice")))
    pairs = units.select("label", "block", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own", "id", "copies", "embedding")
    return pairs.groupBy("label", "block", "low", "high").applyInArrow(link, "id long, links long, other long")


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id, kept for every row: how many others are linked with it, and the smallest id in its group.

    Vectors are linked if their labels are equal and their cosine is at least ``least_cosine``.  Shorter vectors end in
    zeros.  Rows without id or label, and vectors that are null, zero or hold a null or non-finite component, are linked with
    nothing.  A repeated row is a vector of its own; links of different vectors with one id are added up."""
    usable = is_finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, F.col("label")).alias("label"), "embedding")
    classes = checkpointed(rows.filter(F.col("label").isNotNull()).groupBy("label", "embedding")
                               .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    width = classes.agg(F.max(F.size("embedding"))).first()[0] or 1
    found = checkpointed(near_links(classes, width, least_cosine))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = (classes.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
                    .select(F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    out = rows.join(known, (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding")), "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.col("vec_id").eqNullSafe(component).alias("kept"))
