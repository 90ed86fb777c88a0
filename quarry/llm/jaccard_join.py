"""Link documents whose sets of word n-grams have a high Jaccard similarity, exactly.

Small and large sets are treated apart.  Two similar small sets share a subset
of a size that follows from their own sizes, so all subsets of that size are
keys.  For large sets there would be too many; their elements are dealt to as
many hash ranges as two similar sets can have differences, plus some, so at
least one range holds the same elements in both and is a key.  Pairs with a key
in common whose parity bits allow enough common elements form families.
Inverted lists are then scanned within each family, and every pair that may be
similar is compared.

Copies of a set are one node throughout, and count as often as they occur.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.packed_shuffle import packed_rows, partitions, reduce_packed
from quarry.llm.storage import checkpointed
from quarry.llm.text_arrays import LOWER, chunks, map_texts, mix, owners, range_hasher, signed, window_hashes, words

RECORD = np.dtype([("key", np.uint64), ("node", np.int64)])
SPARE_RANGES = 1
BLOCK_ELEMENTS = 2_000_000
COMPARED_AT_ONCE = 1024
_KEYED = pa.schema([("key", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("bits", pa.binary())])


def overlap(total, percent: int):
    """Elements that two sets of together ``total`` elements must share."""
    return -(-percent * total // (100 + percent))


def subset_size(size: int, percent: int) -> int:
    """Elements that a set of ``size`` elements shares with any similar set that is not larger."""
    return overlap(size + -(-percent * size // 100), percent)


def small_set_limit(percent: int) -> int:
    """Largest size at which listing a set's subsets costs no more keys than reading its elements."""
    size = 1
    while comb(size + 1, subset_size(size + 1, percent)) <= size + 1:
        size += 1
    return size


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper size limits of the classes, and the hash ranges of each; class 0 holds the small sets.

    A set and a similar smaller one are in the same class or in neighbouring ones."""
    limits = [small_set_limit(percent)]
    while len(limits) < 2 or limits[-2] < largest:
        limits.append((limits[-1] + 1) * 100 // percent)
    limits = np.array(limits)
    return limits, 2 * limits * (100 - percent) // (100 + percent) + 1 + SPARE_RANGES


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted sets of all texts in one array, and the n+1 offsets of the sets in it.

    A text with fewer than ``size`` words has its whole sequence as one element; without words the set is empty."""
    low = LOWER[data]
    starts, ends, first = words(low, offsets)
    hashes, doc = range_hasher(low)(starts, ends), owners(first)
    whole = window_hashes(hashes, size)
    same = np.flatnonzero(doc[:len(whole)] == doc[size - 1:])
    found, of = [whole[same]], [doc[same]]
    for n in range(1, size):
        short = np.flatnonzero(np.diff(first) == n)
        found.append(mix(window_hashes(hashes, n)[first[short]] + np.uint64(n)))
        of.append(short)
    found, of = np.concatenate(found), np.concatenate(of)
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    keep = np.append(True, (found[1:] != found[:-1]) | (of[1:] != of[:-1]))[:len(found)]
    found, of = found[keep], of[keep]
    return found, np.searchsorted(of, np.arange(len(offsets)))


def set_nodes(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have the same name."""
    sums = np.append(np.uint64(0), np.cumsum(mix(elements ^ np.uint64(0x5851F42D4C957F2D))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def set_keys(elements: np.ndarray, bounds: np.ndarray, nodes: np.ndarray, percent: int) -> np.ndarray:
    """Records (key, node): two similar sets have at least one key in common."""
    sizes = np.diff(bounds)
    limits, ranges = size_classes(percent, int(sizes.max(initial=0)))
    out = []
    for i in np.flatnonzero((sizes > 0) & (sizes <= limits[0])):
        own, n = mix(elements[bounds[i]:bounds[i + 1]]).tolist(), int(sizes[i])
        for larger in range(n, min(int(limits[0]), n * 100 // percent) + 1):
            keys = [(sum(s) + larger * 0x9E3779B97F4A7C15) % 2**64 for s in combinations(own, subset_size(larger, percent))]
            out.append(records(mix(np.array(keys, np.uint64)), np.full(len(keys), nodes[i])))
    level = np.searchsorted(limits, sizes)
    own_class = np.flatnonzero(level > 0)
    class_above = np.flatnonzero((sizes > 0) & (100 * sizes >= percent * (limits[level] + 1)))
    out.append(range_keys(elements, bounds, nodes, own_class, level[own_class], ranges))
    out.append(range_keys(elements, bounds, nodes, class_above, level[class_above] + 1, ranges))
    return np.concatenate(out)


def records(keys: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    out = np.empty(len(keys), RECORD)
    out["key"], out["node"] = keys, nodes
    return out


def range_keys(elements, bounds, nodes, use, level, ranges) -> np.ndarray:
    """Keys of the chosen sets: the elements of each hash range, with the range and the class."""
    if not len(use):
        return np.empty(0, RECORD)
    sizes = np.diff(bounds)[use]
    at = np.repeat(bounds[use] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    own, of = elements[at], np.repeat(np.arange(len(use)), sizes)
    part = (own >> np.uint64(32)) * ranges[level][of].astype(np.uint64) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (of[1:] != of[:-1])))
    sums = np.add.reduceat(mix(own), starts)
    place = (part[starts] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) + level[of[starts]].astype(np.uint64)
    out = [records(mix(sums + mix(place)), nodes[use][of[starts]])]
    # Ranges empty in both sets prove nothing, so sets with more of them than there are to spare name them as well.
    full = np.bincount(of[starts], minlength=len(use))
    for i in np.flatnonzero(ranges[level] - full > SPARE_RANGES):
        empty = np.setdiff1d(np.arange(ranges[level[i]], dtype=np.uint64), part[starts][of[starts] == i])
        place = (empty + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(level[i])
        out.append(records(mix(mix(place)), np.full(len(empty), nodes[use[i]])))
    return np.concatenate(out)


def shared_keys(found: np.ndarray):
    """Rows (key, node) of the keys that more than one node has."""
    found = np.unique(found)
    same = found["key"][1:] == found["key"][:-1]
    found = found[np.append(False, same) | np.append(same, False)]
    for start in range(0, len(found), 100_000):
        part = found[start:start + 100_000]
        yield pa.RecordBatch.from_arrays([signed(np.ascontiguousarray(part["key"])), pa.array(part["node"])], names=["key", "node"])


def parity_bits(elements: np.ndarray, bounds: np.ndarray, percent: int) -> list[bytes]:
    """For each set, the parity of its number of elements in each of some hash slots.

    Two sets differ in at least as many elements as bits.  There are four times as many slots as similar sets of
    this size can have differences, rounded up to a power of two."""
    out = []
    slots = 8 * np.diff(bounds) * (100 - percent) // (100 + percent)
    for a, b, least in zip(bounds[:-1].tolist(), bounds[1:].tolist(), slots.tolist()):
        width = max(64, 1 << least.bit_length())
        odd = np.bincount((elements[a:b] & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
        out.append(np.packbits(odd.astype(np.uint8)).tobytes())
    return out


def folded(bits: np.ndarray, length: int) -> np.ndarray:
    """Parity bits for a smaller number of slots."""
    while len(bits) > length:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def possible_edges(keys: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, bits: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that connect all nodes with a common key whose parity bits don't rule out similarity."""
    names, at, which = np.unique(nodes, return_index=True, return_inverse=True)
    component = np.arange(len(names))
    order = np.argsort(keys, kind="stable")
    borders = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    for members in np.split(which[order], borders[1:]):
        members = np.unique(members)
        if (component[members] == component[members[0]]).all():
            continue
        length = min(len(bits[at[m]]) for m in members)
        table = np.stack([folded(bits[at[m]], length) for m in members]).view(np.uint64)
        size = sizes[at[members]]
        for i in range(1, len(members)):
            open_ = np.flatnonzero(component[members[:i]] != component[members[i]])
            total = size[open_] + size[i]
            differ = np.bitwise_count(table[open_] ^ table[i]).sum(axis=1, dtype=np.int64)
            for j in open_[(differ <= total - 2 * overlap(total, percent)) & (100 * np.minimum(size[open_], size[i]) >= percent * np.maximum(size[open_], size[i]))]:
                if component[members[j]] != component[members[i]]:
                    component[component == component[members[j]]] = component[members[i]]
    return component_edges(names, component)


def similar_sets(sets: list[np.ndarray], percent: int, copies: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A component number and the copies of all linked sets for each set, linking sets with 100 * intersection >= percent * union.

    Elements are ordered from rare to frequent, and only lists of the rarest ones, of which similar sets share
    one, are scanned.  With sets of two blocks, only pairs across them are compared."""
    sizes = np.array([len(s) for s in sets])
    bounds = np.append(0, np.cumsum(sizes))
    _, element, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    of = np.repeat(np.arange(len(sets)), sizes)
    element = rank[element]
    order = np.lexsort((element, of))
    element, often = element[order], np.sort(often, kind="stable")
    in_prefix = np.arange(len(element)) - bounds[of] <= (sizes - -(-percent * sizes // 100))[of]
    listed = np.flatnonzero(in_prefix & (often[element] > 1))
    by_element = listed[np.argsort(element[listed], kind="stable")]
    list_at = np.searchsorted(element[by_element], np.arange(len(often) + 1))
    list_of = of[by_element]
    prefix_at = np.searchsorted(of[listed], np.arange(len(sets) + 1))
    component, marked = np.arange(len(sets)), np.zeros(len(often), bool)
    links, across = np.zeros(len(sets), np.int64), (block != block[0]).any()
    for i in np.argsort(sizes, kind="stable"):
        prefix = element[listed[prefix_at[i]:prefix_at[i + 1]]]
        if not len(prefix):
            continue
        near = np.concatenate([list_of[list_at[e]:list_at[e + 1]] for e in prefix])
        near = near[(100 * sizes[near] >= percent * sizes[i]) & ((sizes[near] < sizes[i]) | (sizes[near] == sizes[i]) & (near < i))]
        near = np.unique(near)
        if across:
            near = near[block[near] != block[i]]
        marked[element[bounds[i]:bounds[i + 1]]] = True
        for now in np.split(near, range(COMPARED_AT_ONCE, len(near), COMPARED_AT_ONCE)) if len(near) else ():
            n = sizes[now]
            at = np.repeat(bounds[now] - np.cumsum(n) + n, n) + np.arange(n.sum())
            common = np.add.reduceat(marked[element[at]], np.append(0, np.cumsum(n)[:-1]), dtype=np.int64)
            similar = now[100 * common >= percent * (n + sizes[i] - common)]
            links[similar] += copies[i]
            links[i] += copies[similar].sum()
            for other in np.setdiff1d(component[similar], component[i]):
                component[component == other] = component[i]
        marked[element[bounds[i]:bounds[i + 1]]] = False
    return component, links


def component_edges(nodes: np.ndarray, component: np.ndarray) -> list[tuple[int, int]]:
    """An edge from every node to the first one of its component."""
    _, first, group = np.unique(component, return_index=True, return_inverse=True)
    return [(int(a), int(b)) for a, b in zip(nodes, nodes[first[group]]) if a != b]


def edge_table(edges: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([e[0] for e in edges], pa.int64()), "b": pa.array([e[1] for e in edges], pa.int64())})


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Every document with n_shingles, component_id, the smallest doc_id it is linked to over any number of links, and
    n_links, the number of other documents that are similar to it.

    Null, empty and word-less texts have no shingles and stand alone.  Rows with one doc_id and several texts are
    one row each.  Null doc_ids are linked like others, but name a component only if it has no other id.

    A family too large for one task is dealt to blocks, and each pair of blocks is one task."""
    buckets = partitions(docs)
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def describe(batch, data, offsets):
        elements, bounds = shingle_sets(data, offsets, shingle_words)
        sizes = np.diff(bounds)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(set_nodes(elements, bounds), mask=sizes == 0),
             pa.array(parity_bits(elements, bounds, percent), pa.binary())], names=["doc_id", "n_shingles", "node", "bits"])

    def keys(batch, data, offsets):
        elements, bounds = shingle_sets(data, offsets, shingle_words)
        return packed_rows(set_keys(elements, bounds, set_nodes(elements, bounds), percent), buckets)

    def connect(batches):
        table = pa.Table.from_batches(batches, _KEYED)
        if table.num_rows:
            bits = [np.frombuffer(b.as_buffer(), np.uint8) for b in table.column("bits")]
            yield from edge_table(possible_edges(table.column("key").to_numpy(), table.column("node").to_numpy(), table.column("n").to_numpy(),
                                                 bits, percent)).to_batches()

    described = checkpointed(map_texts(texts, describe, "doc_id long, n_shingles long, node long, bits binary"))
    nodes = (described.filter("node is not null").groupBy("node")
                      .agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"), F.max("bits").alias("bits"),
                           F.count("*").alias("copies")))
    shared = reduce_packed(map_texts(texts, keys, "bucket int, records binary"), RECORD, shared_keys, "key long, node long")
    candidates = (shared.join(nodes, "node").select("key", "node", "n", "bits").repartition(buckets, "key")
                        .mapInArrow(connect, "a long, b long"))
    families = connected_components(candidates)
    members = nodes.join(families, "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    members = (members.join(blocks, "component")
                      .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                      .select("component", "node", "first_id", "blocks", "block", "copies"))

    def sets(batches):
        for batch, data, offsets in chunks(batches):
            elements, bounds = shingle_sets(data, offsets, shingle_words)
            right = np.flatnonzero(set_nodes(elements, bounds) == batch.column(1).to_numpy())
            own = pa.array([elements[bounds[i]:bounds[i + 1]].tobytes() for i in right], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(right)) for c in range(1, 6)), own],
                                             names=["node", "component", "blocks", "block", "copies", "elements"])
    wanted = texts.join(members.withColumnRenamed("first_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")))
    found = wanted.select("text", "node", "component", "blocks", "block", "copies").mapInArrow(
        sets, "node long, component long, blocks int, block int, copies long, elements binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = (found.select("*", other.alias("other"))
                   .select("node", "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "copies", "elements"))

    def compare(key, table):
        names = table.column("node").to_numpy()
        names, at = np.unique(names, return_index=True)
        parts = [np.frombuffer(table.column("elements")[int(i)].as_buffer(), np.uint64) for i in at]
        copies, block = (table.column(c).to_numpy()[at] for c in ("copies", "block"))
        if len(np.unique(block)) < len({key[1].as_py(), key[2].as_py()}):
            return pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())]).empty_table()  # one of the two blocks has no sets
        component, n = similar_sets(parts, percent, copies, block)
        _, first, group = np.unique(component, return_index=True, return_inverse=True)
        return pa.table({"a": names, "b": names[first[group]], "n": n}).filter(pa.array(n > 0))
    links = checkpointed(paired.groupBy("component", "one", "two").applyInArrow(compare, "a long, b long, n long"))
    linked = connected_components(links.select("a", "b")).withColumnRenamed("component", "group")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    named = (nodes.join(linked, "node", "left").join(counts, "node", "left")
                  .select("node", "first_id", F.coalesce("group", "node").alias("group"),
                          (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return (described.join(named.join(smallest, "group").select("node", "component_id", "n_links"), "node", "left")
                     .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                             F.coalesce("n_links", F.lit(0)).alias("n_links")))
