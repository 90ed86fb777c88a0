"""Removal of repeated strings compared with a dictionary of all strings, on made-up texts."""

import random
from collections import Counter

from quarry.llm import repeat_removal


def plain_removal(texts):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if often[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def test_removal_matches_all_strings(spark):
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared, long = noise(230), noise(900)
    texts = [None, "", "short", shared, noise(50) + shared + noise(80), noise(10) + shared[3:] + "x", long, long, long[:400] + "!" + long[400:],
             noise(300) + long[100:650] + noise(20) + long[120:330], "a" * 1500, "ab" * 300, noise(700), shared[:199], long[50:249], long[50:250]]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(12, texts[12], 0), (None, noise(250), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int").repartition(3)
    got = Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeat_removal.without_repeats(docs).collect())
    assert got == Counter((r[0], *w) for r, w in zip(rows, plain_removal([r[1] for r in rows])))


def test_short_periodic_texts_are_removed(spark):
    # Made-up phrases, each of them repeated in one text alone.
    rng = random.Random(5)
    texts = []
    for size in range(205, 365, 5):
        phrase = "".join(rng.choice("abcdefghij ") for _ in range(rng.choice((1, 4, 9, 30, 90, 150))))
        texts.append(f"<{size}>" * (size % 2) + (phrase * size)[:size])
    texts.append("nine byte" * 30)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeat_removal.without_repeats(docs).collect()}
    want = dict(enumerate(plain_removal(texts)))
    assert got == want and want[len(texts) - 1][1] == 270


def test_no_documents(spark):
    assert repeat_removal.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
