"""Remove every byte of a string of 200 bytes that also occurs elsewhere, in any document.

Strings are first dealt to groups: the smallest hash among the short grams of a
string names its group, so equal strings meet, and neighbouring strings of a
text mostly share a group and travel as one piece.  Pieces that are equal as a
whole are repeated.  The pieces that differ within a group are sorted together:
column by column from their ends, every piece adds one symbol, and the
Burrows-Wheeler transform of all suffixes so far gives the order of the longer
ones.  Neighbours in the final order that share their first 200 bytes are
repeats.

A string holds its smallest gram and at least SIDE more bytes on one side of it.
So only pieces that share these bytes with another one are compared, and pieces
in which the gram itself repeats, as a string may then occur twice in one piece.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.packed_shuffle import packed_rows, partitions, reduce_packed
from quarry.llm.storage import checkpointed
from quarry.llm.text_arrays import chunks, map_texts, mix, range_hasher, text_bytes

LENGTH = 200
GRAM = 40
REACH = LENGTH - GRAM + 1  # grams in a string
PIECE = REACH + LENGTH - 1
SIDE = (LENGTH - GRAM) // 2
BATCH_PIECES = 1024

FOUND = np.dtype([("key", np.uint64), ("piece", np.uint64), ("text", np.int64), ("start", np.int64), ("n", np.int16),
                  ("before", np.uint32), ("after", np.uint32)])
SPAN = np.dtype([("key", np.uint64), ("group", np.uint64), ("start", np.int64), ("n", np.int16), ("whole", bool), ("compare", bool)])
BYTES = np.dtype([("key", np.uint64), ("text", np.int64), ("start", np.int64), ("n", np.int16), ("whole", bool), ("data", np.uint8, PIECE)])
ANY = np.uint32(1)
PACKED = "bucket int, records binary"


def filled(dtype: np.dtype, *columns) -> np.ndarray:
    out = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        out[name] = column
    return out


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every run of ``size`` values."""
    n = len(values) - size + 1
    table = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    table[:len(values)] = values
    blocks = table.reshape(-1, size)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[size - 1:size - 1 + n])


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring 200-byte strings with the same group: group, hash, text number, start in the text, number of strings, and hashes of the bytes on both sides of the smallest gram."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.uint32, np.uint32))
    hasher = range_hasher(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hasher(at, at + GRAM)
    group = window_minimum(grams, REACH)
    text = np.searchsorted(offsets, at[:len(group)], side="right") - 1
    inside = at[:len(group)] + LENGTH <= offsets[text + 1]
    new = np.append(True, (group[1:] != group[:-1]) | (text[1:] != text[:-1]))
    first = np.maximum.accumulate(np.where(new, at[:len(group)], 0))
    starts = np.flatnonzero(inside & ((at[:len(group)] - first) % REACH == 0))
    ends = np.append(starts[1:], len(group))
    last = offsets[text[starts] + 1] - LENGTH + 1
    n = np.minimum(ends, last) - starts
    before, after = sides(hasher, grams, group[starts], starts, n)
    return mix(group[starts]), hasher(starts, starts + n + LENGTH - 1), text[starts], starts - offsets[text[starts]], n, before, after


def sides(hasher, grams: np.ndarray, smallest: np.ndarray, starts: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the SIDE bytes before and after each piece's smallest gram; 0: not in the piece, ANY: the gram repeats in the piece."""
    place, often = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    for i in range(0, len(starts), 2048):
        part = slice(i, i + 2048)
        steps = np.arange(2 * REACH)
        there = grams[np.minimum(starts[part, None] + steps, len(grams) - 1)] == smallest[part, None]
        there &= steps < n[part, None] + REACH - 1
        place[part], often[part] = starts[part] + there.argmax(axis=1), there.sum(axis=1)
    ends = starts + n + LENGTH - 1
    low = np.maximum(place - SIDE, starts)
    high = np.minimum(place + GRAM + SIDE, ends)
    before = np.where(place - SIDE >= starts, hasher(low, place).astype(np.uint32) | np.uint32(2), 0)
    after = np.where(place + GRAM + SIDE <= ends, hasher(np.minimum(place + GRAM, high), high).astype(np.uint32) | np.uint32(2), 0)
    return np.where(often > 1, ANY, before), np.where(often > 1, ANY, after)


def shared(key: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Which rows have a side that another row of the same key has."""
    names = mix(key + side.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, at, often = np.unique(names, return_inverse=True, return_counts=True)
    return (side > 0) & (often[at] > 1)


def sort_found(found: np.ndarray, buckets: int):
    """Spans of whole repeated pieces and of pieces to compare, packed by text."""
    found = np.sort(found, order=["key", "piece"])
    new_key = np.append(True, found["key"][1:] != found["key"][:-1])
    new_piece = new_key | np.append(True, found["piece"][1:] != found["piece"][:-1])
    piece, key = np.cumsum(new_piece) - 1, np.cumsum(new_key) - 1
    whole = np.bincount(piece)[piece] > 1
    distinct = np.flatnonzero(new_piece)
    ties = np.bincount(key[distinct], found["before"][distinct] == ANY, key[-1] + 1)[key[distinct]] > 0
    several = np.bincount(key[distinct])[key[distinct]] > 1
    near = shared(found["key"][distinct], found["before"][distinct]) | shared(found["key"][distinct], found["after"][distinct])
    compare = np.zeros(len(found), bool)
    compare[distinct] = several & (ties | near) | ties & ~whole[distinct]  # a gram that repeats in its piece may repeat a string there
    use = whole | compare
    out = filled(SPAN, found["text"][use].view(np.uint64), found["key"][use], found["start"][use], found["n"][use], whole[use], compare[use])
    rows = packed_rows(out, buckets)
    if rows is not None:
        yield rows


def by_text(found: np.ndarray):
    """One row per text: its key and its records."""
    found = found[np.argsort(found["key"], kind="stable")]
    starts = np.flatnonzero(np.append(True, found["key"][1:] != found["key"][:-1]))
    parts = [p.tobytes() for p in np.split(found, starts[1:])]
    yield pa.RecordBatch.from_arrays([pa.array(found["key"][starts].view(np.int64)), pa.array(parts, pa.binary())], names=["of", "spans"])


def suffix_order(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece and start of every suffix of at least LENGTH bytes, in sorted order.

    symbols holds one piece per row, ending at the right edge.  Each round adds one symbol to every suffix.  A longer
    suffix is a symbol before a shorter one, so the transform (the symbol before each suffix), sorted stably, is the
    new order.  A piece adds a new suffix only while that one can still reach LENGTH bytes and fits into the piece."""
    width = symbols.shape[1]
    text = symbols.ravel()
    before = np.arange(1, len(symbols) + 1, dtype=np.int32) * np.int32(width) - np.int32(1)
    at = before[:0]  # place of the symbol before each suffix, in order of the suffixes
    for left in range(width, 0, -1):
        if left >= LENGTH:
            at = np.append(before[lengths >= left], at)
        at = at[np.argsort(text[at], kind="stable")] - np.int32(1)
    start = at + np.int32(1)
    piece = start // np.int32(width)
    return piece, start - (before[piece] + 1 - lengths[piece])


def repeated_strings(batch: np.ndarray) -> np.ndarray:
    """For each piece a mark for each of its strings that occurs twice or more in the batch."""
    lengths = batch["n"].astype(np.int64) + LENGTH - 1
    shift = PIECE - lengths
    columns = np.arange(PIECE) - shift[:, None]
    symbols = np.where(columns >= 0, np.take_along_axis(batch["data"], np.maximum(columns, 0), axis=1), 0)
    piece, start = suffix_order(symbols, lengths)
    at = piece * PIECE + shift[piece] + start
    prefix = range_hasher(symbols.ravel())(at, at + LENGTH)
    same = prefix[1:] == prefix[:-1]
    marks = np.zeros((len(batch), REACH), bool)
    repeated = np.append(same, False) | np.append(False, same)
    marks[piece[repeated], start[repeated]] = True
    return marks


def compare_pieces(found: np.ndarray, buckets: int):
    """Spans of the repeated strings in pieces that aren't repeated as a whole, packed by text."""
    found = found[np.argsort(found["key"], kind="stable")]
    borders = np.append(np.flatnonzero(np.append(True, found["key"][1:] != found["key"][:-1])), len(found))
    start = 0
    while start < len(found):
        end = borders[max(np.searchsorted(borders, start + BATCH_PIECES, side="right") - 1, np.searchsorted(borders, start, side="right"))]
        batch = found[start:end]
        marks = repeated_strings(batch) & ~batch["whole"][:, None]
        edges = np.diff(np.pad(marks.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        (row, a), (_, b) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        rows = packed_rows(filled(SPAN, batch["text"][row].view(np.uint64), np.zeros(len(row)), batch["start"][row] + a, b - a, True, False)
                           if len(row) else np.empty(0, SPAN), buckets)
        if rows is not None:
            yield rows
        start = end


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document with n_bytes, n_removed, n_spans and kept, the bytes that remain.

    Repeats are judged on the input: overlapping ones count, and matches never cross documents.  Null texts are
    empty; texts under 200 bytes stay.  Equal rows are two documents, so both go."""
    buckets = partitions(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("text_key"), "text")

    def find(batch, data, offsets):
        group, piece, text, *rest = pieces(data, offsets)
        return packed_rows(filled(FOUND, group, piece, batch.column(0).to_numpy()[text], *rest), buckets)
    found = map_texts(texts.select("text_key", "text"), find, PACKED)
    spans = checkpointed(reduce_packed(found, FOUND, lambda r: sort_found(r, buckets), PACKED))

    def cut(batches):
        for batch, data, offsets in chunks(batches):
            out = []
            for key, own, begin in zip(batch.column(0).to_pylist(), batch.column(1), offsets.tolist()):
                own = np.frombuffer(own.as_buffer(), SPAN)
                own = np.unique(own[own["compare"]])
                rows = filled(BYTES, own["group"], np.full(len(own), key), own["start"], own["n"], own["whole"], np.zeros((len(own), PIECE), np.uint8))
                at = begin + own["start"][:, None] + np.arange(PIECE)
                inside = np.arange(PIECE) < own["n"][:, None] + LENGTH - 1
                rows["data"] = np.where(inside, data[np.minimum(at, len(data) - 1)], 0)
                out.append(rows)
            rows = packed_rows(np.concatenate(out), buckets)
            if rows is not None:
                yield rows
    listed = reduce_packed(spans, SPAN, lambda r: by_text(r[r["compare"]]) if r["compare"].any() else iter(()), "of long, spans binary")
    wanted = texts.join(listed, F.col("text_key") == F.col("of")).select("text_key", "spans", "text")
    partly = reduce_packed(wanted.mapInArrow(cut, PACKED), BYTES, lambda r: compare_pieces(r, buckets), PACKED)
    whole = reduce_packed(spans.unionByName(partly), SPAN, lambda r: by_text(r[r["whole"]]) if r["whole"].any() else iter(()), "of long, spans binary")

    def remove(batches):
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for i, own in enumerate(batch.column(1)):
                data, _ = text_bytes(batch.column(2).slice(i, 1))
                change = np.zeros(len(data) + 1, np.int32)
                if own.is_valid:
                    own = np.frombuffer(own.as_buffer(), SPAN)
                    np.add.at(change, own["start"], 1)
                    np.add.at(change, own["start"] + own["n"] + LENGTH - 1, -1)
                gone = np.cumsum(change)[:len(data)] > 0
                for column, value in zip(columns, (len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return (texts.join(whole, F.col("text_key") == F.col("of"), "left").select("doc_id", "spans", "text")
                 .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
