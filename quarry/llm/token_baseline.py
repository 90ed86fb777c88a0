"""Unigram probabilities of texts with add-one smoothing, the baseline for language-model scores.

Tokens are lower-cased words and one end per text.  Counts of the frequent
tokens, which have a bounded number, go to every task; all other tokens are
joined with their counts by a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.packed_shuffle import packed_rows, partitions, reduce_packed
from quarry.llm.storage import checkpointed
from quarry.llm.text_arrays import LOWER, chunks, map_texts, mix, owners, range_hasher, signed, words

FREQUENT_TOKENS = 2_000_000
TOKEN = np.dtype([("key", np.uint64), ("text", np.int64), ("n", np.uint32)])
SUM = np.dtype([("key", np.uint64), ("n", np.uint32), ("log", np.float64)])
COUNTS = np.iinfo(np.int64).min  # in place of a text's key: the record holds the token's count in the training texts
END_OF_TEXT = np.uint64(0x2545F4914F6CDD1D)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every token."""
    low = LOWER[data]
    starts, ends, first = words(low, offsets)
    n = len(offsets) - 1
    return np.append(range_hasher(low)(starts, ends), np.full(n, END_OF_TEXT)), np.append(owners(first), np.arange(n))


def records(dtype: np.dtype, *columns) -> np.ndarray:
    out = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        out[name] = column
    return out


def add_up(values: np.ndarray, *amounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct values, and the sum of each of the amounts for each of them."""
    names, at = np.unique(values, return_inverse=True)
    return names, *(np.bincount(at, a, len(names)) for a in amounts)


class CountTable:
    """Counts of tokens by their hashes, which come in ascending order.

    The first bits of a hash tell where to start looking; as hashes are evenly spread, few steps follow."""

    def __init__(self, names: np.ndarray, n: np.ndarray):
        bits = max(1, len(names).bit_length())
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(names, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)
        self.names, self.n = np.append(names, np.uint64(2**64 - 1)), np.append(n, np.uint32(0))

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The counts of the tokens in the table, 0 for all others."""
        at = self.first.take(hashes >> self.shift).astype(np.int64)
        late = np.flatnonzero(self.names.take(at) < hashes)
        while len(late):
            at[late] += 1
            late = late[self.names.take(at[late]) < hashes[late]]
        return np.where(self.names.take(at) == hashes, self.n.take(at), 0.0)


class TokenCounts(NamedTuple):
    """Counts of all tokens of some texts: packed records of every token, and a table of the frequent ones for every task."""
    packed: DataFrame
    total: int
    distinct: int
    often: int
    frequent: Broadcast


PACKED = "bucket int, records binary"


def count_tokens(texts: DataFrame, buckets: int) -> TokenCounts:
    """Count the tokens of all ``texts``.  Those that occur more than ``often`` times, FREQUENT_TOKENS at most, and the end are
    frequent.  If there are no more than that in all, ``often`` is 0 and no token is rare."""
    def count(batch, data, offsets):
        names, n = np.unique(tokens(data, offsets)[0], return_counts=True)
        return packed_rows(records(TOKEN, names, COUNTS, n), buckets)

    def total(found):
        names, n = add_up(found["key"], found["n"])
        yield packed_rows(records(TOKEN, names, COUNTS, n), buckets)
    counts = checkpointed(reduce_packed(map_texts(texts.select("text"), count, PACKED), TOKEN, total, PACKED))

    def measure(batches):
        for batch in batches:
            for r in batch.column(0):
                n = np.frombuffer(r.as_buffer(), TOKEN)["n"].astype(np.int64)
                bits = np.frexp(n)[1]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(65)), pa.array(np.bincount(bits, n, 65).astype(np.int64)), pa.array(np.bincount(bits, minlength=65))],
                                                 names=["bits", "n", "v"])
    sums = np.zeros((2, 65), np.int64)  # tokens and distinct tokens by the length of their count in bits
    for r in counts.select("records").mapInArrow(measure, "bits long, n long, v long").groupBy("bits").agg(F.sum("n").alias("n"), F.sum("v").alias("v")).collect():
        sums[:, r["bits"]] = r["n"], r["v"]
    n_all, n_distinct = sums.sum(axis=1).tolist()
    rest = np.cumsum(sums[1][::-1])[::-1]  # distinct tokens whose count has at least so many bits
    often = (1 << max(int(np.argmax(rest <= FREQUENT_TOKENS)), 1) - 1) - 1

    def choose(batches):
        for batch in batches:
            for r in batch.column(0):
                found = np.frombuffer(r.as_buffer(), TOKEN)
                yield pa.RecordBatch.from_arrays([pa.array([found[(found["n"] > often) | (found["key"] == END_OF_TEXT)].tobytes()], pa.binary())], names=["records"])
    kept = counts.select("records").mapInArrow(choose, "records binary").toArrow().column(0).to_pylist()
    frequent = np.sort(np.frombuffer(b"".join(kept), TOKEN), order="key")
    shared = texts.sparkSession.sparkContext.broadcast(CountTable(frequent["key"], frequent["n"]))  # at most FREQUENT_TOKENS
    return TokenCounts(counts, n_all, n_distinct, often, shared)


def rare_counts(counts: TokenCounts) -> DataFrame:
    """(token, n) of every token that isn't frequent."""
    often = counts.often

    def unpack(batches):
        for batch in batches:
            for r in batch.column(0):
                found = np.frombuffer(r.as_buffer(), TOKEN)
                found = found[found["n"] <= often]
                yield pa.RecordBatch.from_arrays([signed(found["key"].copy()), pa.array(found["n"].astype(np.int64))], names=["token", "n"])
    return counts.packed.select("records").mapInArrow(unpack, "token long, n long")


def unigram_scores(docs: DataFrame, key: Column, learn_from: Column, counts: TokenCounts | None = None) -> DataFrame:
    """One row per distinct ``key``: text_key, n_tokens, n_known, train_tokens and base_score.

    ``key`` is a 64-bit hash that rows share only if they are equal.  base_score is the sum of
    log10((c + 1) / (N + V + 1)) over the tokens; c is the token's count, N the number of all and V of distinct
    tokens in the rows where ``learn_from`` is true.  ``counts`` are the counts of these rows, if they are there already."""
    buckets = partitions(docs)
    texts = docs.select(key.alias("text_key"), "text")
    if counts is None:
        counts = count_tokens(docs.filter(learn_from), buckets)
    shared = counts.frequent

    def known(batch, data, offsets):
        hashes, text = tokens(data, offsets)
        c, n = shared.value.look_up(hashes), batch.num_rows
        sums = [np.bincount(text, minlength=n), np.bincount(text, c > 0, n).astype(np.int64), np.bincount(text, np.log10(c + 1), n)]
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], names=["text_key", "n_tokens", "n_frequent", "frequent_log"])

    def others(batch, data, offsets):
        hashes, text = tokens(data, offsets)
        rare = shared.value.look_up(hashes) == 0
        pairs, at, n = np.unique(mix(hashes[rare]) + text[rare].astype(np.uint64), return_index=True, return_counts=True)
        return packed_rows(records(TOKEN, hashes[rare][at], batch.column(0).to_numpy()[text[rare][at]], n), buckets)

    def join(found):
        found = np.unique(found)  # equal rows send equal records
        new = np.append(True, found["key"][1:] != found["key"][:-1])
        own = found["text"] == COUNTS  # sorts first within a token
        c = np.where(own, found["n"], 0)[np.flatnonzero(new)][np.cumsum(new) - 1]
        use = ~own & (c > 0)
        text, n, log = add_up(found["text"][use], found["n"][use], found["n"][use] * np.log10(c[use] + 1.0))
        rows = packed_rows(records(SUM, text.view(np.uint64), n, log), buckets)
        if rows is not None:
            yield rows

    def finish(found):
        text, n, log = add_up(found["key"], found["n"], found["log"])
        yield pa.RecordBatch.from_arrays([pa.array(text.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(log)], names=["of", "n_rare", "rare_log"])

    def rare_sums():
        rare = reduce_packed(map_texts(texts, others, PACKED).unionByName(counts.packed), TOKEN, join, PACKED)
        return reduce_packed(rare, SUM, finish, "of long, n_rare long, rare_log double")

    zero = F.lit(0)
    first = map_texts(texts, known, "text_key long, n_tokens long, n_frequent long, frequent_log double").dropDuplicates(["text_key"])
    if counts.often == 0:
        first = first.withColumns({"n_rare": zero, "rare_log": zero})
    else:
        first = first.join(rare_sums(), F.col("text_key") == F.col("of"), "left")
    return (first.select("text_key", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", zero)).alias("n_known"),
                         F.lit(counts.total).cast("long").alias("train_tokens"),
                         (F.col("frequent_log") + F.coalesce("rare_log", zero) - F.col("n_tokens") * F.log10(F.lit(float(counts.total + counts.distinct + 1)))).alias("base_score")))
