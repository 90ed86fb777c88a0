"""Remove passages of three or more lines that appeared before, anywhere in the table.

Windows of three neighbouring lines overlap by two.  A window whose hash occurs
earlier marks its three lines, and marks of overlapping windows merge, so a
repeated passage goes as a whole whatever its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_arrays import lines, map_texts, mix, owners, range_hasher, signed, text_bytes, window_hashes

WINDOW_LINES = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """All windows: hash, doc_id, text_key and the number of the first line.

    Only lines that hold a word count, without white space around them.  A text of one or two such lines is one
    shorter window; a text without any has none."""
    def windows(batch, data, offsets):
        starts, ends, first = lines(data, offsets)
        if not len(starts):
            return None
        hashes, doc = range_hasher(data)(starts, ends), owners(first)
        whole = window_hashes(hashes, WINDOW_LINES)
        same = np.flatnonzero(doc[:len(whole)] == doc[WINDOW_LINES - 1:])
        at, found = [same], [whole[same]]
        for size in range(1, WINDOW_LINES):
            short = first[:-1][np.diff(first) == size]
            at.append(short)
            found.append(mix(window_hashes(hashes, size)[short] + np.uint64(size)))
        at, found = np.concatenate(at), np.concatenate(found)
        rows = pa.array(doc[at])
        return pa.RecordBatch.from_arrays(
            [signed(found), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(at - first[doc[at]])],
            names=["hash", "doc_id", "text_key", "line"])
    source = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return map_texts(source, windows, "hash long, doc_id long, text_key long, line long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document with repeats: doc_id, text_key and the sorted numbers of the first lines of its later windows.

    The first occurrence is the one with the smallest (doc_id, line).  Rows equal in doc_id and text are one
    document, so copies of a row don't remove each other."""
    windows = line_windows(docs)
    place = F.struct("doc_id", "text_key", "line")
    firsts = (windows.groupBy("hash").agg(F.min(place).alias("place"), F.max(place).alias("last"))
                     .filter(F.col("place") != F.col("last")).select("hash", "place"))
    return (windows.join(firsts, "hash").filter(place != F.col("place"))
                   .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("line")).alias("repeats")))


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Every row as ``row`` (all columns of ``docs``) with kept_text, n_lines and n_removed lines.

    Lines without a word go only when the lines around them go.  A null text stays null; a text whose lines are
    all repeated becomes empty."""
    found = repeated_lines(docs).select(F.col("doc_id").alias("of"), F.col("text_key").alias("of_key"), "repeats")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("of_key")), "left")
    schema = joined.select("row").schema.add("kept_text", "string").add("n_lines", "long").add("n_removed", "long")

    def cut(batches):
        for batch in batches:
            row = batch.column(0)
            texts, repeats = row.field("text"), batch.column(1).to_pylist()
            kept, n_lines, n_removed = [], [], []
            for i, marks in enumerate(repeats):
                data, offsets = text_bytes(texts.slice(i, 1))
                starts, ends, _ = lines(data, offsets)
                n_lines.append(len(starts))
                if marks is None:
                    kept.append(texts[i].as_py())
                    n_removed.append(0)
                    continue
                gone = np.zeros(len(starts) + WINDOW_LINES, bool)
                for j in range(WINDOW_LINES):
                    gone[np.array(marks) + j] = True
                gone = gone[:len(starts)]
                n_removed.append(int(gone.sum()))
                kept.append(without_lines(data, starts, gone))
            yield pa.RecordBatch.from_arrays([row, pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64())],
                                             names=["row", "kept_text", "n_lines", "n_removed"])
    return joined.select("row", "repeats").mapInArrow(cut, schema)


def without_lines(data: np.ndarray, starts: np.ndarray, gone: np.ndarray) -> str:
    """The text without the lines marked in ``gone``, each with the white space from its line start to the next line."""
    breaks = np.append(0, np.flatnonzero(data == 10) + 1)
    begins = breaks[np.searchsorted(breaks, starts, side="right") - 1]
    ends = np.append(begins[1:], len(data))
    if gone.all():
        return ""
    keep = np.ones(len(data), bool)
    for a, b in zip(begins[gone].tolist(), ends[gone].tolist()):
        keep[a:b] = False
    text = data[keep].tobytes().decode("utf-8", "replace")
    return text.removesuffix("\n") if gone[-1] and data[-1] != 10 else text
