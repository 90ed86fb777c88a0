"""Similarity join compared with all pairs of small made-up sets and documents."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from quarry.llm import jaccard_join as J
from quarry.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def alike(a, b, percent):
    return 100 * len(a & b) >= percent * len(a | b)


def groups(items, linked):
    """Component of each item by comparing all pairs."""
    label = {i: i for i in items}
    for a, b in combinations(sorted(items), 2):
        if linked(a, b) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    return label


def varied_sets(seed, base_size):
    """Sets around a common one with few to many changes, and some of unrelated elements."""
    rng = random.Random(seed)
    draw = lambda n: {rng.getrandbits(64) for _ in range(n)}
    base, out = draw(base_size), []
    for changes in list(range(0, max(3, base_size // 4))) * 3:
        keep = set(rng.sample(sorted(base), max(1, base_size - changes)))
        out.append(keep | draw(rng.randint(0, changes)))
    return out + [draw(rng.randint(1, base_size * 2)) for _ in range(5)]


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("size", [1, 4, 9, 14, 22, 60, 300])
def test_similar_sets_share_a_key_and_are_linked(percent, size):
    sets = [np.array(sorted(s), np.uint64) for s in varied_sets(size * percent, size)]
    bounds = np.append(0, np.cumsum([len(s) for s in sets]))
    found = J.set_keys(np.concatenate(sets), bounds, np.arange(len(sets)), percent)
    keys = [set(found["key"][found["node"] == i].tolist()) for i in range(len(sets))]
    plain = [set(s.tolist()) for s in sets]
    for a, b in combinations(range(len(sets)), 2):
        if alike(plain[a], plain[b], percent):
            assert keys[a] & keys[b]
    want = groups(range(len(sets)), lambda a, b: alike(plain[a], plain[b], percent))
    copies = np.arange(len(sets)) % 3 + 1
    got, links = J.similar_sets(sets, percent, copies, np.zeros(len(sets), int))
    assert links.tolist() == [sum(copies[b] for b in range(len(sets)) if a != b and alike(plain[a], plain[b], percent)) for a in range(len(sets))]
    assert all((want[a] == want[b]) == (got[a] == got[b]) for a, b in combinations(range(len(sets)), 2))


def shingles(text, n):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("block_elements", [2_000_000, 300])
def test_documents_match_all_pairs(spark, monkeypatch, block_elements):
    monkeypatch.setattr(J, "BLOCK_ELEMENTS", block_elements)
    rng = random.Random(5)
    texts = [None, "", " ", "One two", "one  TWO", "one", "a b c d", "a b c d e"]
    for length in (6, 20, 90, 300):
        base = [f"w{rng.randrange(10_000)}" for _ in range(length)]
        for changes in (0, 0, 0, 1, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(length)] = f"x{rng.randrange(10_000)}"
            texts.append(" ".join(copy))
    rows = [(i * 3, t, 0) for i, t in enumerate(texts)] + [(3 * len(texts) - 3, texts[-1], 0)]
    out = J.similar_documents(spark.createDataFrame(rows, "doc_id long, text string, node long"), shingle_words=4, percent=85).collect()
    assert len(out) == len(rows)
    sets = {i: shingles(t, 4) for i, t, _ in rows}
    want = groups(sets, lambda a, b: sets[a] and sets[b] and alike(sets[a], sets[b], 85))
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in out} == {(i, len(sets[i]), want[i]) for i in sets}
    every = [sets[i] for i, _, _ in rows]
    links = [(i, sum(bool(own) and alike(own, s, 85) for s in every) - bool(own)) for (i, _, _), own in zip(rows, every)]
    assert sorted((r["doc_id"], r["n_links"]) for r in out) == sorted(links)


def test_no_documents(spark):
    assert J.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    edges = [(a, b) for a, b in zip(order, order[1:])] + [(1000, 1001), (1001, 1000), (1002, 1001), (5000, 5000)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(200)} | {1000: 1000, 1001: 1000, 1002: 1000}


def test_parity_bits_never_exceed_the_difference():
    sets = [np.array(sorted(s), np.uint64) for s in varied_sets(11, 200)]
    bits = [np.frombuffer(b, np.uint8) for b in J.parity_bits(np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets])), 85)]
    for a, b in combinations(range(len(sets)), 2):
        length = min(len(bits[a]), len(bits[b]))
        differ = int(np.bitwise_count(J.folded(bits[a], length) ^ J.folded(bits[b], length)).sum())
        assert differ <= len(set(sets[a].tolist()) ^ set(sets[b].tolist()))
