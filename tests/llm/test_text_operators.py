"""Operators over document texts, compared with plain-Python versions on small rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat_format, language_id, line_dedup, packing, quality_rules, source_mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    """Made-up texts: nulls, empty, blank lines, repeated lines, symbols, long texts, accents."""
    poem = "one two three\nfour five six\nseven eight nine\nten eleven twelve"
    return [None, "", " \n\t\n", poem, "intro\n" + poem + "\nend", poem.replace("ten", "TEN"), "a\na\na\na\na", "same line\nsame line\nother\nsame line ",
            "x y z x y z x y", "###\n$$$ a|b\n###", "é è ê\nüß\n\x0bword\x0c next", "word " * 3000, "short", "short", "1234 !!", "\x1c odd space 's 't I'm",
            "<|endoftext|> and <|im_end|>", "A B C\n\nA B C\n\nA B C", "tail\n" + poem]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, ["b", "a", None][i % 3], None, "clash", "clash") for i, t in enumerate(texts())]
    rows += [rows[3], rows[3], (None, "no id\nbut lines\nand more", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_lines(text):
    return [line.strip(" \t\n\x0b\x0c\r") for line in (text or "").split("\n") if WORD.search(line)]


def test_line_dedup_marks_every_later_window(docs):
    rows = sorted({(r["doc_id"] is not None, r["doc_id"] or 0, r["text"]) for r in docs.collect() if r["text"] is not None})
    first, gone = {}, defaultdict(set)
    for row in rows:
        found = plain_lines(row[2])
        size = min(3, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            window = tuple(found[i:i + size])
            if window in first:
                gone[row].update(range(i, i + size))
            first.setdefault(window, (row, i))
    out = line_dedup.deduplicate_lines(docs).collect()
    assert len(out) == docs.count()
    for r in out:
        row = (r["row"]["doc_id"] is not None, r["row"]["doc_id"] or 0, r["row"]["text"])
        if row[2] is None:
            assert r["kept_text"] is None
            continue
        found = plain_lines(row[2])
        assert plain_lines(r["kept_text"]) == [line for i, line in enumerate(found) if i not in gone[row]]
        assert (r["n_lines"], r["n_removed"]) == (len(found), len(gone[row]))
        if not gone[row]:
            assert r["kept_text"] == row[2]


def test_quality_features_match_plain_counts(docs):
    got = {(r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
           for r in quality_rules.text_features(docs).collect()}
    want = set()
    for r in docs.collect():
        text = r["text"] or ""
        found = WORD.findall(text)
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        worded = [line for line in text.split("\n") if WORD.search(line)]
        want.add((r["doc_id"], len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"),
                  len(worded) - len(set(worded)), len(covered)))
    assert got == want


def test_cutoffs_hold_their_risk_and_reject_junk(spark):
    good = [(i, " ".join(f"word{(i * 7 + j * j) % 997}" for j in range(60)), "en") for i in range(2000)]
    junk = [(10_000 + i, " ".join(f"w{j}###$$$%%%&&&" for j in range(60)), "en") for i in range(50)]
    rows = spark.createDataFrame(good + junk + [(99_999, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, *_ in good[:1500]] + [(i, 0) for i, *_ in junk] + [(None, None)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.quality_verdicts(rows, labels).collect()}
    assert not any(kept[i] for i, *_ in junk) and not kept[99_999]
    assert sum(kept[i] for i, *_ in good[1500:]) >= 0.95 * 500


def test_binomial_bound_is_exact():
    from math import comb
    for n, k, p in ((40, 1, 0.2), (300, 4, 0.05), (10, 0, 0.3)):
        assert quality_rules.binomial_cdf(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)))
    assert quality_rules.strictest_cutoff([100, 0, 0], 0.01, 0.05) is None


def test_mix_reaches_its_targets(spark, docs):
    rows = [(i, "w " * (1 + i % 50), "abcd"[min(3, i % 9)]) for i in range(6000)] + [(7000, None, None), (7001, "one two", None)]
    source = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mixing.mixing_plan(source).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in plan:
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
    want, left, open_sources = {}, 1.5 * sum(sizes.values()), dict(zip(["a", "b", "c", "d", None], (5, 2, 1, 5, 2)))
    while open_sources:
        unit = left / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if unit * w > 2 * sizes[s]] or list(open_sources)
        for s in full:
            want[s] = min(2.0 * sizes[s], unit * open_sources.pop(s))
            left -= want[s]
    assert targets == pytest.approx(want)
    for s in "abcd":
        assert abs(taken[s] - targets[s]) < 0.01 * targets[s] + 100
    again = source_mixing.mixing_plan(source.repartition(7)).select("row.doc_id", "copies").collect()
    assert {(r["doc_id"], r["copies"]) for r in plan} == {tuple(r) for r in again}
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns


def test_cached_runs_encode_like_whole_texts():
    tokenizer = packing.WordTokenizer(TOKENIZER)
    assert tokenizer.by_runs
    rng = random.Random(5)
    # Made-up texts of what may join or part tokens: contractions, marks, digits, control characters, other scripts, special tokens.
    parts = ["'s", "'", "'LL", "don't", "H\u0331", "h\u0331", "I\u0307", "=\u0338", "A", "Stop", ".", "--", "7", "42", "é", "É", "e\u0301", "\x01", "\x1c", "\u00a0", "²", "中文", "слово", "ǅ", " ", "\n", "ß", "\u200d", "🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(4000)] + ["", "a<|endoftext|>b A1", "<|ENDOFTEXT|>"]
    for some in (texts[:-2], texts[-2:]):
        data = np.frombuffer("".join(some).encode(), np.uint8)
        ids, bounds = tokenizer(data, np.append(0, np.cumsum([len(t.encode()) for t in some])))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in some]
    new = packing.WordTokenizer(TOKENIZER)
    new(*(np.frombuffer(b"Stop, (stop) stop7 STOP. stop-stop", np.uint8), np.array([0, 34])))
    assert len(new.hashes) == 7  # the run of letters is encoded once


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    packed = packing.pack_pieces(packing.token_pieces(docs, TOKENIZER, max_length=64, with_ids=True), capacity=64).collect()
    want = Counter()
    for r in docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        want.update((r["doc_id"], i // 64, i, tuple(ids[i:i + 64])) for i in range(0, len(ids), 64))
    assert Counter((r["doc_id"], r["piece"], r["start"], tuple(r["ids"])) for r in packed) == want
    sequences = defaultdict(list)
    for r in packed:
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in packed) // 64) + 2


def test_chat_round_trip_with_attachments(spark):
    # Made-up turns that hold the template's own control strings.
    nasty = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<", "|im_end|>", "", None, "a\n\nb<\\\\|x|>"]
    part = lambda kind, text=None, ref=None, tokens=None: (kind, text, ref, tokens)
    rows = [(1, i, "assistant" if i % 2 else "user", [part("text", t)]) for i, t in enumerate(nasty)]
    rows += [(2, 0, "user", [part("text", "<"), part(None, "|im_end|>"), part("image", ref="a.png", tokens=70), part("text", "<"), part("audio", ref="b", tokens=5)]),
             (2, 1, "as\nsis\\ntant", None), (3, None, None, [])]
    source = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    out = {r["conv_id"]: r for r in chat_format.format_conversations(source).collect()}
    assert chat_format.read_turns(out[1]["formatted"]) == [("assistant" if i % 2 else "user", t or "") for i, t in enumerate(nasty)]
    assert [chat_format.unescape(out[1]["formatted"][a:b]) for a, b in out[1]["loss_spans"]] == [t or "" for t in nasty[1::2]]
    assert chat_format.read_turns(out[2]["formatted"]) == [("user", "<|im_end|><|image_1|><<|audio_2|>"), ("as\nsis\\ntant", "")]
    assert [(a["type"], a["ref"], a["turn"]) for a in out[2]["attachments"]] == [("image", "a.png", 0), ("audio", "b", 0)]
    assert out[2]["attachment_tokens"] == 75 and out[3]["n_turns"] == 1
    assert chat_format.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_language_accuracy_on_held_out_texts(spark, medium):
    source = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.col("row.doc_id") % 3 == 1
    out = language_id.identify(source, F.col("doc_id") % 3 != 1).filter(held_out).collect()
    right = sum(r["lang_pred"] == r["row"]["lang"] for r in out)
    assert right >= 0.97 * len(out) and all(0 <= r["score"] <= 1 for r in out)


def test_language_of_odd_rows(docs, empty):
    out = language_id.identify(docs, F.lit(True)).collect()
    assert len(out) == docs.count()
    assert all(r["lang_pred"] == "und" for r in out if not r["row"]["text"] or not re.search(r"[^\W\d_]", r["row"]["text"]))
    assert {r["lang_pred"] for r in language_id.identify(docs, F.lit(False)).collect()} == {"und"}


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for out in (line_dedup.deduplicate_lines(empty), quality_rules.quality_verdicts(empty, labels), source_mixing.mixing_plan(empty),
                packing.pack_pieces(packing.token_pieces(empty, TOKENIZER)), language_id.identify(empty, F.lit(True))):
        assert out.count() == 0


def test_sample_of_a_language_keeps_its_size_in_large_tables():
    for rows in (1, 300, 10_000, 500_000_000, 10_000_000_000):
        expected = rows * language_id.hash_limit(rows, 400) / language_id.HASHES
        assert abs(expected - min(rows, 400)) < 0.01
