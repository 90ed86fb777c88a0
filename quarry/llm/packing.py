"""Pack tokenized documents into sequences of a fixed length, best fit first.

The plan is made from the number of pieces of each length, not from the pieces:
one step places as many equal pieces into equally full sequences as there are.
Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.ranking import even_slices, rank_in_groups
from quarry.llm.storage import checkpointed
from quarry.llm.text_arrays import LOWER, SPACE, chunks, flat_ranges, range_hasher, words

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
CACHED_WORDS = 1_000_000  # about 35 bytes each
ENCODED_AT_ONCE = 10_000
RUNS_AT_ONCE = 500
CHUNK_BYTES = 1 << 20

# A common pattern of tokenizers: contractions, runs of letters, single digits and runs of anything else are encoded by themselves.
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
KINDS = np.array([0 if b >= 128 or SPACE[b] else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 if b == 39 else 4 for b in range(256)], np.uint8)
# Whether that pattern always ends a run between two kinds: letter 1, digit 2, apostrophe 3, other ASCII 4.  An apostrophe may belong to the letters after it.
ENDS = np.array([[0, 0, 0, 0, 0], [0, 0, 1, 1, 1], [0, 1, 1, 1, 1], [0, 0, 1, 0, 0], [0, 1, 1, 0, 0]], bool).ravel()


def splits_by_runs(tokenizer) -> bool:
    """Whether the tokenizer ignores case, splits by RUNS and marks the last token of each."""
    def steps(part, inner: str) -> list[dict]:
        state = json.loads(part.__getstate__()) if part else {"type": "None"}
        return state.get(inner, [state])
    split, *rest = steps(tokenizer.pre_tokenizer, "pretokenizers")
    changes = steps(tokenizer.normalizer, "normalizers")
    return bool(split["type"] == "Split" and split["pattern"] == {"Regex": RUNS} and split["behavior"] == "Removed" and split["invert"]
                and [(s["type"], s.get("add_prefix_space"), s.get("use_regex")) for s in rest] == [("ByteLevel", False, False)]
                and [s["type"] for s in changes] == ["NFC", "Replace", "Lowercase"] and changes[1]["pattern"] == {"Regex": r"\s+"} and changes[1]["content"] == " "
                and getattr(tokenizer.model, "end_of_word_suffix", None))


def lower_case(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, but for letters that a combining mark may follow."""
    return np.where(np.append(data[1:], 0) < 128, LOWER[data], data)


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``words``, with words cut wherever a run surely ends."""
    starts, ends, _ = words(data, offsets)
    kinds = KINDS[data]
    cuts = np.flatnonzero(ENDS[kinds[:-1] * np.uint8(5) + kinds[1:]]) + 1
    opens, closes = np.zeros((2, len(data) + 1), bool)
    opens[starts] = opens[cuts] = closes[ends] = closes[cuts] = True
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes), np.searchsorted(starts, offsets)


class WordTokenizer:
    """Token ids of whole texts for tokenizers whose tokens never span white space.

    Each distinct word is encoded once; the ids of a text are those of its words in order.  Where the tokenizer is known to
    encode the runs in a word by themselves, they take the place of words, as there are far fewer distinct ones.  The cache
    is emptied when it is full, which changes the speed only."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.whole = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_runs = splits_by_runs(self.tokenizer)
        if self.by_runs:
            self.is_last = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.is_last[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(ids) for ids in found], np.int32)

    def encode_runs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, for texts that are one run each: encoded together, each ends with its only last token."""
        ids, _ = self.encode([" ".join(texts)])
        last = np.flatnonzero(self.is_last[ids])
        if len(last) != len(texts) or last[-1] != len(ids) - 1:
            return self.encode(texts)
        return ids, np.diff(last, prepend=-1).astype(np.int32)

    def learn(self, texts: list[str], hashes: np.ndarray, at: np.ndarray) -> None:
        """Keep the ids of new words; ``at``: where their hashes belong among the sorted known ones."""
        letters = np.array([self.by_runs and t.isalpha() for t in texts], bool)
        order = np.argsort(~letters, kind="stable")
        texts, n = [texts[i] for i in order.tolist()], int(letters.sum())
        found = [self.encode_runs(texts[i:min(i + RUNS_AT_ONCE, n)]) for i in range(0, n, RUNS_AT_ONCE)]
        found += [self.encode(texts[i:i + ENCODED_AT_ONCE]) for i in range(n, len(texts), ENCODED_AT_ONCE)]
        ids, sizes = (np.concatenate(part) for part in zip(*found))
        new, starts = np.empty(len(texts), np.int32), np.empty(len(texts), np.int64)
        new[order], starts[order] = sizes, len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, new)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.append(self.ids, ids)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the n+1 offsets of the texts in it."""
        raw = data.tobytes()
        if self.by_runs and not any(t in raw for t in self.whole):
            data = lower_case(data)
            raw, (starts, ends, first) = data.tobytes(), runs(data, offsets)
        else:
            starts, ends, first = words(data, offsets)
        hashes, at, which = np.unique(range_hasher(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self.forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != hashes[inside]
        if new.any():
            texts = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at[new]].tolist(), ends[at[new]].tolist())]
            self.learn(texts, hashes[new], place[new])
            place = np.searchsorted(self.hashes, hashes)
        word = place[which]
        lengths = self.sizes[word].astype(np.int64)
        return self.ids[flat_ranges(self.starts[word], lengths)], np.append(0, np.cumsum(lengths))[first]


def token_pieces(docs: DataFrame, tokenizer_file: str, max_length: int = 4096, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, on request, the ids.

    A document is its token ids and then ``end_id``; a null or empty text is ``end_id`` alone.  Only documents
    longer than ``max_length`` are cut, and the last piece takes what is left."""
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def cut(batches):
        tokenizer = WordTokenizer(tokenizer_file)
        for batch, data, offsets in chunks(batches, max_bytes=CHUNK_BYTES):
            ids, bounds = tokenizer(data, offsets)
            rows: list[tuple] = []
            for doc, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), max_length)):
                    part = own[start:start + max_length]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32)))
            columns = list(zip(*rows))
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if with_ids:
                arrays.append(pa.array(columns[5], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(arrays)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over the number of pieces of each length.

    Returns runs (length, rank_from, rank_to, sequence_id, offset): the piece of rank r in a run lies in sequence
    sequence_id + r - rank_from at that offset."""
    runs: list[tuple[int, int, int, int, int]] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by room left: sequences (first, how many)
    rooms: list[int] = []
    sequences = 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in open_runs:
                insort(rooms, room)
                open_runs[room] = []
            open_runs[room].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                per_sequence = min(capacity // length, left)
                many = left // per_sequence
                for i in range(per_sequence):
                    runs.append((length, rank, rank + many, sequences, i * length))
                    rank += many
                leave(capacity - per_sequence * length, sequences, many)
                sequences += many
                left -= many * per_sequence
                continue
            room = rooms[at]
            first, many = open_runs[room].pop()
            if not open_runs[room]:
                del open_runs[room], rooms[at]
            taken = min(many, left)
            runs.append((length, rank, rank + taken, first, capacity - room))
            leave(room, first + taken, many - taken)
            leave(room - length, first, taken)
            rank, left = rank + taken, left - taken
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...) of at most ``capacity`` tokens.

    Sequences have no gaps and no overlaps.  Equal rows take one place each; an empty table stays empty."""
    pieces = checkpointed(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length: at most ``capacity``
    runs = pieces.sparkSession.createDataFrame(
        plan_slots(counts, capacity), "of long, rank_from long, rank_to long, first long, offset long")
    ranked = rank_in_groups(pieces.withColumn("part", even_slices(pieces, "doc_id", "piece")), "length", ["part"],
                            ["doc_id", "piece"], "place").drop("part")
    found = (F.col("length") == F.col("of")) & (F.col("place") >= F.col("rank_from")) & (F.col("place") < F.col("rank_to"))
    return (ranked.join(F.broadcast(runs), found)
                  .withColumn("sequence_id", F.col("first") + F.col("place") - F.col("rank_from"))
                  .select(*pieces.columns, "sequence_id", "offset"))
