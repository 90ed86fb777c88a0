"""Whole Arrow text columns as flat byte arrays: words, lines and their 64-bit hashes.

The operators that look at every word or byte run inside ``mapInArrow``.  These
helpers let them work on some megabytes of text at once with numpy instead of
looping over words in Python.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 1024

# White space between words: U+0020 and U+0009 to U+000D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def range_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function giving the hash of data[start:end] for arrays of starts and ends."""
    up, down = _power_table(len(data))
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=prefix[1:])
    return lambda starts, ends: mix((prefix[ends] - prefix[starts]) * down[starts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbours; document borders are the caller's."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    factor = 1
    for i in range(size):
        factor = factor * 0xD1342543DE82EF95 % 2**64
        total += hashes[i:i + n] * np.uint64(factor)
    return mix(total)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the n+1 offsets of the texts in it."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of whole rows with at most ``max_bytes`` of text (or one row), with their bytes and offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = int(np.searchsorted(sizes, before + max_bytes, side="right"))
            end = min(max(end, start + 1), start + CHUNK_ROWS)
            part = batch.slice(start, end - start)
            yield part, *text_bytes(part.column(part.schema.get_field_index(text)))
            start = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true values, cut at text borders: starts, ends, and for each text
    the number of the first run that is not before it (n+1 values)."""
    n = len(inside)
    after = np.zeros(n + 1, bool)  # after[i]: byte i-1 is inside and belongs to the same text as byte i
    after[1:] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~after[:n])
    before = np.zeros(n + 1, bool)  # before[i]: byte i is inside and belongs to the same text as byte i-1
    before[:n] = inside
    before[offsets] = False
    ends = np.flatnonzero(inside & ~before[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of every text, and each text's first word number."""
    return spans(~SPACE[data], offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold a word, from their first word to their last: starts, ends, each text's first line number."""
    starts, ends, first = words(data, offsets)
    if not len(starts):
        return starts, ends, first
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    opens = np.ones(len(starts), bool)
    opens[1:] = line[1:] != line[:-1]
    opens[first[:-1][first[:-1] < len(starts)]] = True
    at = np.flatnonzero(opens)
    return starts[at], ends[np.append(at[1:], len(starts)) - 1], np.searchsorted(at, first)


def owners(first: np.ndarray) -> np.ndarray:
    """The text number of every word or line, from the first numbers of the texts."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start+1, ... for each of the ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def signed(hashes: np.ndarray) -> pa.Array:
    """64-bit hashes as the signed numbers Spark's long type holds."""
    return pa.array(hashes.view(np.int64))


def map_texts(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Apply function(batch, data, offsets) -> RecordBatch or None to every slice of ``df``'s column ``text``."""
    def run(batches):
        for batch, data, offsets in chunks(batches):
            out = function(batch, data, offsets)
            if out is not None:
                yield out
    return df.mapInArrow(run, schema)
