"""Divergence of sources compared with a plain count over small texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import source_divergence as SD

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def expected(rows, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups, found_in = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(lower))
        groups[lang or "", source or ""].update(terms)
        found_in[lang or ""].update(set(terms))
    out = set()
    for lang in found_in:
        kept = [t for t, n in found_in[lang].items() if n >= 3]
        of = {s: c for (other, s), c in groups.items() if other == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}
        whole = shares(sum(of.values(), Counter()))
        p = {s: shares(c) for s, c in of.items()}
        for s in of:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in of if o != s]
            terms = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if of[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("held", [5, 200_000])
def test_divergence_matches_a_plain_count(spark, monkeypatch, held):
    monkeypatch.setattr(SD, "HELD_TERMS", held)
    rng = random.Random(5)
    words = ["The", "the", "über", "Ärger", "日本", "don't", "a1b", "x", "É", " ", "zeta", "[y]", "Z"] + [f"w{c}" for c in "abcdefghij"]
    rows = [(" ".join(rng.choices(words[:rng.randint(3, len(words))], k=rng.randint(0, 40))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]))
            for _ in range(80)]
    rows += [(None, "en", "a"), ("", "fr", "only"), ("12 34", "fr", None), ("rare words here", "xx", "s1"), ("long " * 50_000, "en", "b")] + [rows[0]] * 5
    docs = spark.createDataFrame([(i, *r, "clash", 1) for i, r in enumerate(rows)], SCHEMA).repartition(3)
    got = SD.source_divergence(docs, top_terms=6).collect()
    assert {tuple(r) for r in got} == expected(rows, 6) and len(got) == len({tuple(r) for r in got})


def test_no_documents(spark):
    assert SD.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
