"""Language identification in two steps: the language family, then the language within it.

Linear support vector machines work on relative frequencies of hashed one- to
three-byte sequences of letters.  One set separates families, and within each
family one machine per pair of languages votes.  They are fitted on a bounded
sample of labelled documents and applied to whole texts.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_arrays import LOWER, map_texts

# ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca co es fr gl it la oc pt ro sc",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu se",
    "turkic": "az kk ky tk tr tt ug uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "malayo-polynesian": "id jv mg ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

FEATURES = 4096
SAMPLE_PER_LANGUAGE = 400
HASHES = 2**62
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def letter_frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: shares of its hashed byte sequences, lower-cased, with other characters as a space."""
    n = len(offsets) - 1
    if not len(data):
        return np.zeros((n, FEATURES), np.float32)
    low = LOWER[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    low[accented] |= 0x20
    low = np.where(_LETTER[low], low, 32).astype(np.uint32)
    base = np.repeat(np.arange(n, dtype=np.int64) * FEATURES, np.diff(offsets))
    counts = np.zeros(n * FEATURES, np.int64)
    sequence = low
    for size in range(1, 4):
        if size > 1:
            sequence = sequence[:-1] * np.uint32(257) + low[size - 1:]
        same_text = base[:len(sequence)] == base[size - 1:]
        slot = (sequence * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount((base[:len(sequence)] + slot)[same_text], minlength=n * FEATURES)
    table = counts.reshape(n, FEATURES).astype(np.float32)
    return table * (30.0 / np.maximum(table.sum(axis=1, keepdims=True), 1))


def linear_machine(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights (the last one is the bias) of a support vector machine with squared hinge loss.

    Each step solves the least squares problem of the rows inside the margin, until these rows stay the same."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    inside, w = np.ones(len(x), bool), np.zeros(x.shape[1])
    for _ in range(30):
        a = x[inside]
        w = a.T @ np.linalg.solve(a @ a.T + ridge * np.eye(len(a)), y[inside].astype(np.float64))
        now = y * (x @ w) < 1
        if not now.any() or (now == inside).all():
            break
        inside = now
    return w


def hash_limit(rows: int, wanted: int) -> int:
    """Below this hash lie about ``wanted`` of ``rows`` rows; HASHES is so large that this holds for any table."""
    return HASHES * min(wanted, rows) // max(rows, 1)


def fit(texts: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> dict:
    """Fit on ``texts`` (doc_id, text, lang): at most about ``sample_per_language`` whole documents per language,
    chosen by hash of doc_id.  Without labelled rows the model knows no language."""
    known = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in texts.filter("lang is not null").groupBy("lang").count().collect()}
    langs = sorted(counts)
    if not langs:
        return {"langs": [], "families": [], "machines": np.zeros((0, FEATURES + 1), np.float32), "pairs": []}
    limit = F.create_map(*(F.lit(v) for lang in langs for v in (lang, hash_limit(counts[lang], sample_per_language))))
    sample = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(HASHES)) < limit[F.col("lang")])

    def features(batch, data, offsets):
        rows = [r.tobytes() for r in letter_frequencies(data, offsets)]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], names=["doc_id", "lang", "x"])
    rows = map_texts(sample.select(F.col("doc_id").cast("long"), "lang", "text"), features, "doc_id long, lang string, x binary").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"] or 0, bytes(r["x"])))
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows]).reshape(-1, FEATURES)
    lang = np.array([r["lang"] for r in rows], object)
    langs = sorted(set(lang))
    family = np.array([FAMILY_OF.get(v, v) for v in lang], object)
    pairs = [("family", a, b) for a, b in combinations(sorted(set(family)), 2)]
    pairs += [("lang", a, b) for a, b in combinations(langs, 2) if FAMILY_OF.get(a, a) == FAMILY_OF.get(b, b)]
    machines = []
    for kind, a, b in pairs:
        of = family if kind == "family" else lang
        rows_ab = (of == a) | (of == b)
        machines.append(linear_machine(x[rows_ab], np.where(of[rows_ab] == a, 1, -1)))
    return {"langs": langs, "families": sorted(set(family)), "pairs": pairs,
            "machines": np.array(machines, np.float32).reshape(-1, FEATURES + 1)}


def elect(names: list[str], pairs: list[tuple], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The winner of the pairwise votes for each row (ties: larger sum of margins) and its certainty from 0 to 1."""
    votes, won = np.zeros((len(margins), len(names))), np.ones((len(margins), len(names)))
    for (_, a, b), margin in zip(pairs, margins.T):
        chance = 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))
        for name, share in ((a, chance), (b, 1 - chance)):
            i = names.index(name)
            votes[:, i] += (share > 0.5) + share / (2 * len(names))
            won[:, i] = np.minimum(won[:, i], share)
    best = votes.argmax(axis=1)
    return best, won[np.arange(len(best)), best]


def predict(model: dict, x: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The language of each row of letter frequencies, and its score from 0 to 1."""
    margins = x @ model["machines"][:, :-1].T + model["machines"][:, -1]
    of_family = [i for i, p in enumerate(model["pairs"]) if p[0] == "family"]
    best, score = elect(model["families"], [model["pairs"][i] for i in of_family], margins[:, of_family])
    names = np.empty(len(x), object)
    for i, family in enumerate(model["families"]):
        rows = np.flatnonzero(best == i)
        members = [v for v in model["langs"] if FAMILY_OF.get(v, v) == family]
        own = [j for j, p in enumerate(model["pairs"]) if p[0] == "lang" and p[1] in members]
        choice, certainty = elect(members, [model["pairs"][j] for j in own], margins[np.ix_(rows, own)])
        names[rows] = np.array(members, object)[choice]
        score[rows] *= certainty
    return names.tolist(), score


def identify(docs: DataFrame, learn_from: Column, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Every row as ``row`` (all columns of ``docs``) with lang_pred and score.

    Only rows where ``learn_from`` is true teach the model, by text and lang.  Texts that are null or have no
    letter, and all texts if nothing could be learned, are ``und`` with score 0."""
    model = fit(docs.filter(learn_from).select("doc_id", "text", "lang"), sample_per_language)
    rows = docs.select("text", F.col("text").rlike(r"\p{L}").alias("has_letter"), F.struct("*").alias("row"))

    def label(batch, data, offsets):
        n = batch.num_rows
        names, score = predict(model, letter_frequencies(data, offsets)) if model["langs"] else ([UNKNOWN] * n, np.zeros(n))
        lettered = batch.column(1).to_pylist()
        return pa.RecordBatch.from_arrays(
            [batch.column(2), pa.array([v if k else UNKNOWN for v, k in zip(names, lettered)]),
             pa.array([float(s) if k else 0.0 for s, k in zip(score, lettered)])], names=["row", "lang_pred", "score"])
    return map_texts(rows, label, rows.select("row").schema.add("lang_pred", "string").add("score", "double"))
