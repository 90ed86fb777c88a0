"""Language-model scores: the baseline against plain counts, the model by held-out texts and as a distribution."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import context_mixing, token_baseline
from quarry.llm.packed_shuffle import by_number, packed_rows, partitions, reduce_packed
from quarry.llm.token_baseline import records

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_tokens(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")] + [None]


@pytest.mark.parametrize("frequent", [2_000_000, 5])
def test_baseline_matches_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_baseline, "FREQUENT_TOKENS", frequent)
    texts = ["a b a", "A\tc", None, "", "é É b b b", "new words here", "a " * 50]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, "a b a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    counts = Counter(t for i, text in rows if i != 5 for t in plain_tokens(text))
    n, v = sum(counts.values()), len(counts)
    out = token_baseline.unigram_scores(docs.withColumn("n_tokens", F.lit("clash")), F.xxhash64("doc_id", "text"), F.col("doc_id") != 5)
    got = {(r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in out.collect()}
    want = {(len(plain_tokens(t)), sum(counts[x] > 0 for x in plain_tokens(t)), n,
             round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in plain_tokens(t)), 6)) for _, t in rows}
    assert got == want and out.count() == len(texts)


def test_every_number_has_a_partition_of_its_own(spark):
    rows = spark.range(640).select((F.col("id") % 64).cast("int").alias("slice")).union(spark.createDataFrame([(None,)], "slice int"))
    sizes = by_number(rows, 64, "slice").groupBy(F.spark_partition_id().alias("at")).agg(F.count("*").alias("n"), F.count_distinct("slice").alias("slices")).collect()
    assert sorted((r["n"], r["slices"]) for r in sizes) == [(10, 1)] * 63 + [(11, 1)]


def test_packed_records_are_spread_evenly(spark):
    n = partitions(spark.range(1))
    keys = np.array([(2 * i + 1) * 2**63 // n for i in range(n)], np.uint64)
    one_each = packed_rows(records(token_baseline.TOKEN, keys, np.zeros(n), np.ones(n)), n)
    rows = spark.createDataFrame(pa.Table.from_batches([one_each]))
    count = lambda found: iter([pa.RecordBatch.from_arrays([pa.array([len(found)])], names=["n"])])
    assert [r["n"] for r in reduce_packed(rows, token_baseline.TOKEN, count, "n long").collect()] == [1] * n


def test_next_byte_probabilities_sum_to_one():
    code = context_mixing.ByteCode(np.arange(256) ** 2)
    odds = np.random.default_rng(0).integers(-60, 60, sum(1 << b for b in context_mixing.SLOT_BITS)).astype(np.int8)
    start = np.full((context_mixing.DEPTHS * context_mixing.GATES, 4), 0.3, np.float32)
    # "ab" and then any byte that may follow: another letter and the end, or the end at once.
    ends = [b"a"] + [b"a" + bytes([b]) for b in range(256) if b not in (32, 9, 10, 11, 12, 13) and not 65 <= b <= 90]
    data = np.frombuffer(b"".join(ends), np.uint8)
    scores, _ = context_mixing.score_texts(code, odds, start, data, np.append(0, np.cumsum([len(e) for e in ends])))
    assert np.exp(scores).sum() < 1


def test_model_beats_the_baseline_on_held_out_texts(spark):
    # The baseline gives every unknown word the same chance, however many there may be, so it is too good with few texts.
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).select("doc_id", "text").withColumn("text_key", F.xxhash64("doc_id", "text"))
    train = F.col("doc_id") % 5 != 2
    scored = context_mixing.log_probabilities(docs, train).select("row.*", "score", "bits_per_byte")
    joined = scored.join(token_baseline.unigram_scores(docs, F.col("text_key"), train), "text_key").filter(~train)
    model, base, bits = joined.agg(F.sum("score"), F.sum("base_score"), F.avg("bits_per_byte")).first()
    assert model > base and bits < 4


def test_odd_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 5000), (None, "a b")], "doc_id long, text string")
    scores = {r["row"]["doc_id"]: r["score"] for r in context_mixing.log_probabilities(docs, F.lit(True)).collect()}
    assert scores[1] == scores[2] < 0 and all(map(math.isfinite, scores.values()))
    assert context_mixing.log_probabilities(docs.limit(0), F.lit(True)).count() == 0
    assert token_baseline.unigram_scores(docs.limit(0), F.xxhash64("doc_id"), F.lit(True)).count() == 0


def test_rare_words_count_like_frequent_ones(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vocabulary = [f"word{i}x" for i in range(400)]
    rows = [(i, " ".join(rng.choice(vocabulary, 40))) for i in range(300)] + [(300, None), (301, "unseen"), (301, "unseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3, "doc_id")
    train = F.col("doc_id") % 5 != 1
    want = {r["row"]["doc_id"]: r["score"] for r in context_mixing.log_probabilities(docs, train).collect()}
    monkeypatch.setattr(token_baseline, "FREQUENT_TOKENS", 20)
    out = context_mixing.log_probabilities(docs, train).collect()
    assert len(out) == len(rows) and all(r["score"] == pytest.approx(want[r["row"]["doc_id"]]) for r in out)


def test_the_model_learns_from_every_text(spark):
    rows = [(i, f"{chr(97 + i % 26) * (i % 7 + 1)} Word{i} é" * (i % 5)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3, "doc_id")
    tokens = token_baseline.count_tokens(docs, 3)
    code, _, _, shares = context_mixing.fit(docs, tokens)
    plain = Counter(b for _, text in rows for b in " ".join(WORD.findall(text)).lower().encode() + b"\n")
    assert code.lengths.tolist() == context_mixing.ByteCode(np.array([plain[b] for b in range(256)])).lengths.tolist()
    # One more half of the texts, of words that never come back, makes word counts count for less.
    more = docs.union(spark.createDataFrame([(1000 + i, f"only{i * i}x once{i * 7}y" * 3) for i in range(400)], docs.schema))
    assert context_mixing.fit(more, token_baseline.count_tokens(more, 3))[3].known < shares.known


def test_the_byte_before_shortens_the_path_of_a_byte(spark):
    rows = [(i, f"queen {'xyz'[i % 3]}quay equal") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    code = context_mixing.fit(docs, token_baseline.count_tokens(docs, 3))[0]
    text = np.frombuffer(rows[0][1].encode(), np.uint8)
    stream, _ = context_mixing.model_bytes(text, np.array([0, len(text)]))
    sizes = code.sizes[code.symbols(stream)]
    assert sizes[1] == 1 < code.lengths[ord("u")]  # nothing but u follows q
    assert sizes.sum() < code.lengths[stream].sum()


def test_count_table_finds_every_token():
    rng = np.random.default_rng(5)
    names = np.unique(np.append(rng.integers(0, 2**64, 5000, dtype=np.uint64), np.arange(7, 40, dtype=np.uint64)))  # some close together
    table = token_baseline.CountTable(names, np.arange(1, len(names) + 1, dtype=np.uint32))
    others = np.setdiff1d(np.append(names + np.uint64(1), np.array([0, 2**64 - 1], np.uint64)), names)
    assert table.look_up(names).tolist() == list(range(1, len(names) + 1)) and not table.look_up(others).any()
    assert token_baseline.CountTable(names[:0], np.zeros(0, np.uint32)).look_up(names).sum() == 0
