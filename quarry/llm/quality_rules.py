"""Quality rules whose cutoffs come with a guarantee.

Each rule compares one measure of a text with a cutoff.  Cutoffs are tested on
labelled documents, per stratum: a cutoff is accepted only if an exact binomial
bound shows that it rejects at most a given share of good documents.  The error
probability is divided over all strata and rules, and cutoffs of one rule are
tried from lenient to strict until the first fails, which keeps the whole
family of tests within the stated probability.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import checkpointed
from quarry.llm.text_arrays import lines, map_texts, mix, owners, range_hasher, window_hashes, words

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_exclaims")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
LETTERS = CAPITALS | (np.arange(256) >= 97) & (np.arange(256) <= 122)

# Rule: numerator, denominator, largest value on the grid of STEPS cutoffs.  A document fails above the cutoff.
RULES = {
    "word_length": ("word_chars", "n_words", 40.0),
    "symbols": ("n_symbols", "n_words", 4.0),
    "repeated_lines": ("n_dup_lines", "n_lines", 1.0),
    "repeated_words": ("n_repeat_words", "n_words", 1.0),
    "capitals": ("n_capitals", "n_letters", 1.0),
    "exclaims": ("n_exclaims", "n_words", 4.0),
}
STEPS = 200


def text_features(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the counts in FEATURES for every whole text; a null text has no words."""
    def count(batch, data, offsets):
        n = len(offsets) - 1
        starts, ends, first = words(data, offsets)
        per_text = lambda marks: np.diff(np.append(0, np.cumsum(marks))[offsets])
        hasher = range_hasher(data)
        hashes, doc = hasher(starts, ends), owners(first)
        triples = window_hashes(hashes, 3)
        inside = np.flatnonzero(doc[:len(triples)] == doc[2:])
        covered = np.zeros(len(starts), bool)
        for at in repeats(triples[inside], doc[inside], inside, with_first=True):
            covered[at] = covered[at + 1] = covered[at + 2] = True
        line_doc, line_hash = whole_lines(data, offsets, hasher)
        again = np.zeros(len(line_doc), np.int64)
        for at in repeats(line_hash, line_doc, np.arange(len(line_doc)), with_first=False):
            again[at] = 1
        ascii_word = ~np.isin(data, (0x20, 9, 10, 11, 12, 13))
        values = {
            "n_words": np.diff(first), "word_chars": per_text(ascii_word & ((data & 0xC0) != 0x80)), "n_symbols": per_text(SYMBOLS[data]),
            "n_dup_lines": np.bincount(line_doc, again, n), "n_repeat_words": np.bincount(doc, covered, n), "n_lines": np.bincount(line_doc, minlength=n),
            "n_letters": per_text(LETTERS[data]), "n_capitals": per_text(CAPITALS[data]), "n_exclaims": per_text(data == 33),
        }
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(values[f].astype(np.int64)) for f in FEATURES)],
                                          names=["doc_id", "lang", *FEATURES])
    source = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text")
    return map_texts(source, count, "doc_id long, lang string, " + ", ".join(f"{f} long" for f in FEATURES))


def repeats(hashes: np.ndarray, doc: np.ndarray, at: np.ndarray, with_first: bool):
    """Places whose hash occurs more than once in their text, as one array or none."""
    keys = mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.append(False, same)
    if with_first:
        found[:-1] |= same
    if found.any():
        yield at[order[found]]


def whole_lines(data: np.ndarray, offsets: np.ndarray, hasher) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each line that holds a word, white space included."""
    starts, _, first = lines(data, offsets)
    doc = owners(first)
    breaks = np.flatnonzero(data == 10)
    at = np.searchsorted(breaks, starts)
    before = np.append(-1, breaks)[at] + 1
    after = np.append(breaks, len(data))[at]
    return doc, hasher(np.maximum(before, offsets[doc]), np.minimum(after, offsets[doc + 1]))


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) of a binomial variable, for k below its mean; terms are summed from the largest down."""
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while term > total * 1e-17 and k >= 0:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def strictest_cutoff(good: list[int], risk: float, error: float) -> int | None:
    """Smallest grid step whose false rejections are proven to stay within ``risk``, or None.

    good[i]: good documents with a value above step i-1 and up to step i."""
    n, rejected, accepted = sum(good), 0, None
    for step in range(len(good) - 2, -1, -1):
        rejected += good[step + 1]
        if not n or binomial_cdf(rejected, n, risk) > error:
            return accepted
        accepted = step
    return accepted


def rule_step(rule: str) -> Column:
    """The grid step of a document's value: 0 up to STEPS, all values beyond the grid at STEPS."""
    top, bottom, most = RULES[rule]
    return F.when(F.col(bottom) > 0, F.least(F.lit(STEPS), F.ceil(F.col(top) / F.col(bottom) * (STEPS / most)))).otherwise(0).cast("int")


def learn_cutoffs(features: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> list[tuple]:
    """(lang, rule, step) of every accepted cutoff.

    Holdouts are the documents with quality 1; the strata are languages.  Each rule may reject risk / rules of a
    stratum's good documents, so all rules together reject at most ``risk``.  Only counts by grid step reach the
    driver: languages x rules x steps of them."""
    good = labels.filter("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    steps = F.array(*(F.struct(F.lit(r).alias("rule"), rule_step(r).alias("step")) for r in RULES))
    counts = (features.join(good, "doc_id", "left_semi").select("lang", F.explode(steps).alias("at"))
                      .groupBy("lang", "at.rule", "at.step").count().collect())
    tables: dict[tuple, list[int]] = {}
    for r in counts:
        tables.setdefault((r["lang"], r["rule"]), [0] * (STEPS + 1))[r["step"]] += r["count"]
    found = [(*key, strictest_cutoff(t, risk / len(RULES), error / len(tables))) for key, t in tables.items()]
    return [f for f in found if f[2] is not None]


def quality_verdicts(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, **risk) -> DataFrame:
    """Per document: its features, base_failed, failed_rules and kept.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of them in repeated
    three-word windows.  The learned rules judge the others.  A language without enough labelled documents for a
    proof has no learned rules.  Null texts have no words; equal rows are judged alike."""
    features = checkpointed(text_features(docs))
    cutoffs = features.sparkSession.createDataFrame(learn_cutoffs(features, labels, **risk), "of string, rule string, cutoff int")
    limits = cutoffs.groupBy("of").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    failed = F.array_compact(F.array(*(F.when(rule_step(r) > F.col("limits")[r], F.lit(r)) for r in RULES)))
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (features.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left")
                    .select("doc_id", *FEATURES[:5], base.alias("base_failed"),
                            F.coalesce(failed, F.array().cast("array<string>")).alias("failed_rules"))
                    .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
