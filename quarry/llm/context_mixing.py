"""Score texts with a language model that mixes several bit predictors.

A text is its lower-cased words with single separators and one end.  Each byte
is a path through a binary tree, which depends on the byte before, so bytes that
often follow each other take few decisions.  Every
predictor looks up the log odds of a decision under its own context: the last
two bytes and the last one beyond ASCII, which hints at the language, the last
three or four bytes, or the word so far.  The odds stand in hashed tables
of fixed size that are counted over all training texts.  A logistic mixer adds
them up; the weights are chosen by the place in the path and by which contexts
are known, and are corrected after every byte.  Each segment of a text starts
from the same weights, so a score depends on the model and the text alone.

The bytes can spell any word, but their tables have a fixed size.  What grows with
the training texts is the table of all their words and counts: the chance of a word
is a mix of the one by its bytes and of its share in the training words.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.packed_shuffle import by_number, partitions
from quarry.llm.storage import checkpointed
from quarry.llm.text_arrays import LOWER, chunks, flat_ranges, mix, owners, range_hasher, signed, words
from quarry.llm.token_baseline import END_OF_TEXT, CountTable, TokenCounts, count_tokens, rare_counts, records

SEPARATOR, END = 32, 10  # neither byte occurs in a word
SLOT_BITS = (20, 20, 21, 22)
SLICES = 64
SEGMENT = 1024
DEPTHS = 12
GATES = 9
SURE = 24  # scaled log odds from which a prediction counts as a sure one
RATE = 0.02
MOST = np.float32(80)  # log odds against a step; more would overflow
LEARN_BYTES = 1 << 18  # text that is learned from at once
LIFT_STEPS = 50
PRIOR = 0.35
ODDS_SCALE = 16.0
BLOCK_BYTES = 1 << 14  # bytes whose odds are looked up together; small enough for a processor's cache
STARTS = np.cumsum([0, *(1 << b for b in SLOT_BITS)])  # of each predictor's table, and the end of the last
_trust = np.abs(np.arange(256).astype(np.uint8).view(np.int8).astype(int))
_trust = ((_trust > 0) + (_trust >= SURE)).astype(np.uint8)
TRUST = np.add.outer(3 * _trust, _trust).ravel()  # gate by the odds of the two longest contexts, as one little-endian number
RARE_WORD = np.dtype([("token", np.uint64), ("lift", np.float32)])
RARE_LIFT = np.dtype([("token", np.uint64), ("own", np.uint32), ("lift", np.float64)])


def model_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes to predict of all texts, and the n+1 offsets of the texts in them."""
    starts, ends, first = words(data, offsets)
    lengths, n_words = ends - starts, np.diff(first)
    after = np.cumsum(lengths + 1) + np.append(0, np.cumsum(n_words == 0))[owners(first)]  # place after each word's separator
    out = np.full(int(lengths.sum() + np.maximum(n_words, 1).sum()), SEPARATOR, np.uint8)
    out[flat_ranges(after - lengths - 1, lengths)] = LOWER[data[flat_ranges(starts, lengths)]]
    bounds = np.append(0, np.cumsum(np.add.reduceat(np.append(lengths + 1, 0), first[:-1]) * (n_words > 0) + (n_words == 0)))
    out[bounds[1:] - 1] = END
    return out, bounds


def huffman_paths(counts: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each byte its path of (tree node, bit) pairs in a Huffman code, from the byte to the root."""
    heap = [(int(c) + 1, i, (i,)) for i, c in enumerate(counts)]
    paths: list[list[tuple[int, int]]] = [[] for _ in counts]
    heapq.heapify(heap)
    for node in range(len(counts) - 1):
        (a, _, low), (b, i, high) = heapq.heappop(heap), heapq.heappop(heap)
        for bit, members in enumerate((low, high)):
            for m in members:
                paths[m].append((node, bit))
        heapq.heappush(heap, (a + b, i, low + high))
    return paths


class ByteCode:
    """Huffman codes: one for what follows each byte in ``pairs``, and one with ``lengths`` for what follows any other.

    ``pairs`` has a row for each byte, with the counts of the bytes that follow it.  All predictors know the byte before,
    so each of their contexts belongs to one code."""

    def __init__(self, counts: np.ndarray, pairs: np.ndarray | None = None):
        before = [] if pairs is None else np.flatnonzero(pairs.any(axis=1)).tolist()
        paths = huffman_paths(counts)
        self.lengths = np.array([len(p) for p in paths])
        self.row = np.zeros(256, np.int64)  # by the byte before: where its code starts in the row of all codes
        for number, byte in enumerate(before, 1):
            self.row[byte] = 256 * number
            paths += huffman_paths(pairs[byte])
        self.sizes = np.array([len(p) for p in paths])
        self.first = np.cumsum(self.sizes) - self.sizes
        steps = [s for p in paths for s in reversed(p)]
        self.bits = np.array([b for _, b in steps], np.int32)
        self.places = np.array([n for n, _ in steps], np.int32)
        self.sets = np.minimum(np.concatenate([np.arange(n) for n in self.sizes]), DEPTHS - 1) * GATES
        self.against = self.bits - 1  # all bits set where the odds of a step are against it

    def symbols(self, stream: np.ndarray) -> np.ndarray:
        """The place of every byte in the row of all codes."""
        return self.row.take(bytes_before(stream)) + stream

    def by_depth(self, stream: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """An order of the bytes, and for each depth the steps that its first bytes take there; all others have ended."""
        symbols = self.symbols(stream)
        lengths = self.sizes.take(symbols)
        order = np.argsort((255 - lengths).astype(np.uint8), kind="stable")
        first, many = self.first.take(symbols.take(order)), np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        return order, [first[:n] + depth for depth, n in enumerate(many.tolist())]


def bytes_before(stream: np.ndarray) -> np.ndarray:
    """The byte before each one.  A text starts as if after a separator."""
    before = np.append(np.uint8(SEPARATOR), stream[:-1])
    before[before == END] = SEPARATOR
    return before


_powers: list[np.ndarray] = []


def powers(n: int) -> list[np.ndarray]:
    """Powers 0..n of a hash base and of its inverse modulo 2**32."""
    if not _powers or len(_powers[0]) <= n:
        tables = [np.full(max(n, 2 * LEARN_BYTES) + 1, base, np.uint32) for base in (0x01000193, pow(0x01000193, -1, 2**32))]
        for table in tables:
            table[0] = 1
        _powers[:] = [np.multiply.accumulate(table, dtype=np.uint32) for table in tables]
    return _powers


def contexts(stream: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """For each predictor, the slot of every byte's context in the row of all tables.  Contexts don't reach into the text before.

    Its decisions lie in neighbouring slots, one for each tree node."""
    n, begins = len(stream), bounds[:-1]
    padded = np.concatenate([np.zeros(4, np.uint8), stream])
    four = np.ndarray(n, ">u4", padded, strides=(1,)).astype(np.uint32)  # the last four bytes, the last one lowest
    for i in range(4):
        at = begins + i
        four[at[at < bounds[1:]]] &= np.uint32((1 << 8 * i) - 1)
    beyond = np.flatnonzero(stream >= 0x80)
    changes = np.append(beyond + 1, begins)  # where the last byte beyond ASCII becomes another one, or none
    order = np.argsort(changes, kind="stable")
    accent = np.repeat(np.append(stream[beyond], np.zeros(len(begins), np.uint8))[order], np.diff(changes[order], append=n).clip(0)).astype(np.uint32)
    three = four & np.uint32(0xFFFFFF)
    found = [four & np.uint32(0xFFFF) | accent << np.uint32(16), three + np.uint32(0x51ED270B), four]
    power, down = powers(n)
    total = np.zeros(n + 1, np.uint32)
    np.cumsum((stream.astype(np.uint32) + np.uint32(77)) * np.uint32(0x9E3779B1) * power[:n], out=total[1:], dtype=np.uint32)
    opens = np.flatnonzero(np.append(True, (stream[:-1] == SEPARATOR) | (stream[:-1] == END)))
    lengths = np.diff(opens, append=n)
    found.append((total[:n] - np.repeat(total[opens], lengths)) * np.repeat(down[opens], lengths))
    return [(spread(h) & np.uint32((1 << width) - 1)).view(np.int32) + np.int32(start) for h, width, start in zip(found, SLOT_BITS, STARTS)]


def spread(h: np.ndarray) -> np.ndarray:
    h = h * np.uint32(0x85EBCA6B)
    h ^= h >> np.uint32(15)
    h *= np.uint32(0xC2B2AE35)
    return h ^ h >> np.uint32(13)


def pair_counts(texts: DataFrame) -> np.ndarray:
    """How often each byte is to be predicted after each other one in all ``texts``."""
    def count(batches):
        total = np.zeros(1 << 16, np.int64)
        for _, data, offsets in chunks(batches, max_bytes=LEARN_BYTES):
            stream = model_bytes(data, offsets)[0]
            total += np.bincount(bytes_before(stream) * np.int64(256) + stream, minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "amount"])
    return cell_sums(texts.select("text").mapInArrow(count, "cell long, amount long"), 1 << 16).reshape(256, 256)


def cell_sums(cells: DataFrame, size: int) -> np.ndarray:
    """The sums of (cell, amount) rows as an array of ``size`` cells."""
    total = np.zeros(size)
    for r in cells.groupBy("cell").agg(F.sum("amount").alias("amount")).collect():
        total[r["cell"]] = r["amount"]
    return total


def count_decisions(code: ByteCode, texts: DataFrame) -> np.ndarray:
    """Log odds of every slot of all predictors' tables: counted over the texts whose ``half`` is 0, over those whose half is 1, and over all.

    A task counts texts of one half, in 67 MB, and sends its counts in slices of the slots; their sums become one byte a slot,
    about eight megabytes for each of the three."""
    cells = 2 * int(STARTS[-1]) // SLICES

    def count(half):
        def run(batches):
            whole = np.zeros(SLICES * cells, np.uint32)
            for _, data, offsets in chunks(batches, max_bytes=LEARN_BYTES):
                stream, bounds = model_bytes(data, offsets)
                order, depths = code.by_depth(stream)
                own = [2 * code.places.take(step) + code.bits.take(step) for step in depths]
                for context in contexts(stream, bounds):
                    cell = 2 * context.take(order)
                    for taken in own:
                        np.add.at(whole, cell[:len(taken)] ^ taken, np.uint32(1))
            for number, part in enumerate(np.split(whole, SLICES)):
                if part.any():  # most counts are small, so their upper bytes take next to no room
                    packed = pa.compress(np.ascontiguousarray(part.view(np.uint8).reshape(-1, 4).T), codec="zstd", asbytes=True)
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([half], pa.int32()), pa.array([packed], pa.binary())], names=["slice", "half", "counts"])
        return texts.filter(F.col("half") == half).select("text").mapInArrow(run, "slice int, half int, counts binary")

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, half, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                planes = np.frombuffer(pa.decompress(counts.as_buffer(), 4 * cells, codec="zstd"), np.uint8).reshape(4, -1)
                sums.setdefault(number, np.zeros((3, cells), np.int64))[[half, 2]] += np.ascontiguousarray(planes.T).view(np.uint32).ravel()
        for number, own in sums.items():
            odds = np.log((own[:, 1::2] + PRIOR) / (own[:, ::2] + PRIOR)) * ODDS_SCALE
            odds = np.clip(np.rint(odds), -127, 127).astype(np.int8)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([odds.tobytes()], pa.binary())], names=["slice", "odds"])
    found = by_number(count(0).union(count(1)), SLICES, "slice").mapInArrow(add, "slice int, odds binary").collect()
    odds = np.zeros((3, SLICES, cells // 2), np.int8)
    for r in found:
        odds[:, r["slice"]] = np.frombuffer(r["odds"], np.int8).reshape(3, -1)
    return odds.reshape(3, -1)


def inputs_at(code: ByteCode, odds: np.ndarray, slots: Iterable[np.ndarray], step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For steps of the code, the predictors' scaled log odds that each is taken, side by side, and a gate by how sure the two longest contexts are."""
    inputs, place = np.empty((len(step), len(SLOT_BITS)), np.int8), code.places.take(step, mode="clip")
    for i, slot in enumerate(slots):
        inputs[:, i] = odds.take(slot ^ place, mode="clip")
    gate = TRUST.take(inputs.view(np.uint16)[:, 1], mode="clip")
    against = code.against.take(step, mode="clip").view(np.int8)
    inputs = inputs.ravel()
    inputs ^= against  # with the next line: changes the sign where all bits are set
    inputs -= against
    return inputs, gate


def score_words(code: ByteCode, odds: np.ndarray, start: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Natural log probability by its bytes and text number of every word with what ends it (of an empty text: its end), and the
    number of predicted bytes of each text.

    The segments of all texts advance together, one byte at a time."""
    stream, bounds = model_bytes(data, offsets)
    sizes = np.diff(bounds)
    time = ((np.arange(len(stream)) - np.repeat(bounds[:-1], sizes)) % SEGMENT).astype(np.uint16)
    segment = np.cumsum(time == 0) - 1
    order = np.argsort(time, kind="stable")
    slots, symbols, sets = [context.take(order) for context in contexts(stream, bounds)], code.symbols(stream).take(order), segment.take(order) * len(start)
    weights = np.tile(start / np.float32(ODDS_SCALE), (int(segment[-1]) + 1, 1))
    rows = weights.view(np.complex128).ravel()  # the four weights of a decision as one item, which moves faster
    loss, minus, rate = np.empty(len(stream)), np.full(len(SLOT_BITS), -1, np.float32), np.float32(RATE / ODDS_SCALE ** 2)
    times = np.append(0, np.cumsum(np.bincount(time)))
    cuts = np.flatnonzero(np.diff(times // BLOCK_BYTES, prepend=-1, append=-1))
    for first, last in zip(cuts[:-1], cuts[1:]):
        block = slice(times[first], times[min(last, len(times) - 1)])
        lengths = code.sizes.take(symbols[block])
        step, own = flat_ranges(code.first.take(symbols[block]), lengths), np.repeat(np.arange(block.start, block.stop), lengths)
        inputs, gate = inputs_at(code, odds, (slot.take(own, mode="clip") for slot in slots), step)
        at, inverse = sets.take(own, mode="clip") + code.sets.take(step, mode="clip") + gate, np.empty(len(own), np.float32)
        opens = np.append(0, np.cumsum(lengths))
        ends = opens[times[first:last + 1] - block.start].tolist()
        for a, b in zip(ends[:-1], ends[1:]):
            x, now = inputs[4 * a:4 * b].astype(np.float32), at[a:b]
            w = rows.take(now).view(np.float32)
            z = (w * x).reshape(-1, 4) @ minus
            np.exp(np.minimum(z, MOST, out=z), out=z)
            z += 1
            inverse[a:b] = z  # one by the chance of the step
            z = rate - rate / z
            change = np.empty((b - a, len(SLOT_BITS)), np.float32)
            for i in range(len(SLOT_BITS)):
                change[:, i] = z
            x *= change.ravel()
            w += x
            rows[now] = w.view(np.complex128)
        loss[block] = np.diff(np.append(0, np.cumsum(np.log(inverse), dtype=float))[opens])
    stops = (stream == SEPARATOR) | (stream == END)
    word = np.cumsum(stops) - stops
    return -np.bincount(word[order], loss, int(stops.sum())), np.repeat(np.arange(len(sizes)), sizes)[stops], sizes


def score_texts(code: ByteCode, odds: np.ndarray, start: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability by its bytes and number of predicted bytes of each text."""
    log_p, text, sizes = score_words(code, odds, start, data, offsets)
    return np.bincount(text, log_p, len(sizes)), sizes


class WordShares:
    """The chance of a word by its count in the training texts, to be mixed with the one by its bytes.

    ``known`` is the part of the counts in the mix."""

    def __init__(self, counts: TokenCounts):
        texts = float(counts.frequent.value.look_up(np.array([END_OF_TEXT]))[0])
        self.log_total = np.log(max(counts.total - texts, 1.0))
        self.log_last = np.log((texts + 1) / (counts.total + 2))  # a word's chance to be the last of its text
        self.log_inner = np.log1p(-np.exp(self.log_last))
        self.known = 0.5

    def compare(self, frequent: CountTable, data: np.ndarray, offsets: np.ndarray, log_p: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hash, text number and frequent count (or 0) of every word, and by how much one occurrence in training outweighs its bytes, as log odds."""
        low = LOWER[data]
        starts, ends, first = words(low, offsets)
        hashes = range_hasher(low)(starts, ends)
        last = np.append(text[1:] != text[:-1], True)
        lift = np.where(last, self.log_last, self.log_inner) - self.log_total - log_p
        return hashes, owners(first), frequent.look_up(hashes), lift[(np.diff(first) > 0)[text]]

    def fit(self, words_at: np.ndarray, n_words: float) -> None:
        """Set ``known`` to what fits best, from the number of words at each step of their log odds and of all words."""
        odds = (np.arange(len(words_at)) - len(words_at) // 2) / LIFT_STEPS
        for _ in range(30):
            by_count = 1 / (1 + np.exp(-np.clip(odds + self.log_odds(), -500, 500)))
            self.known = float((by_count @ words_at + 1) / (n_words + 2))

    def log_odds(self) -> float:
        return float(np.log(self.known / (1 - self.known)))


class WeightFit:
    """Weights of every set by a logistic regression that sees each decision once.

    Every slice of text moves the weights by a Newton step, with the curvature of all slices so far.  Fits of several tasks add up."""

    def __init__(self):
        self.weights = np.full((DEPTHS * GATES, len(SLOT_BITS)), 0.3)
        self.curve = np.tile(5 * np.eye(len(SLOT_BITS)), (len(self.weights), 1, 1))
        self.seen = np.zeros(len(self.weights), bool)

    def state(self) -> np.ndarray:
        return np.append(self.curve, (self.curve @ self.weights[:, :, None]))

    def learn(self, depth: int, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Take in the scaled odds of decisions of one depth, and return the loss of each under the weights that the slices before led to."""
        rows, loss, n = inputs.view(np.int32), np.empty(len(gate), np.float32), len(SLOT_BITS)
        for g in range(GATES):
            at, i = np.flatnonzero(gate == g), depth * GATES + g
            if not len(at):
                continue
            x = rows.take(at).view(np.int8).reshape(-1, n).T.astype(np.float32, order="C")
            before, curve = self.weights[i].copy(), self.curve[i].copy()
            for _ in range(1 if self.seen[i] else 4):  # the first slice starts far from the best weights
                inverse = (self.weights[i] / -ODDS_SCALE).astype(np.float32) @ x
                np.exp(np.minimum(inverse, MOST, out=inverse), out=inverse)
                inverse += 1  # one by the chance of each decision
                wrong = 1 - 1 / inverse
                self.curve[i] = curve + (x * (wrong - wrong * wrong)) @ x.T / ODDS_SCALE ** 2
                self.weights[i] += np.linalg.solve(self.curve[i], x @ wrong / ODDS_SCALE - curve @ (self.weights[i] - before))
            self.seen[i] = True
            loss[at] = np.log(inverse)
        return loss


def fit_mix(code: ByteCode, odds: np.ndarray, texts: DataFrame, tokens: TokenCounts) -> tuple[np.ndarray, WordShares]:
    """First weights and word shares that fit all ``texts``, each predicted from the half that it isn't in.

    Odds that had counted the text itself would make the weights trust long contexts too much; for the same reason a word's
    occurrences in its own text are taken off its count."""
    shares, frequent, any_rare = WordShares(tokens), tokens.frequent, tokens.often > 0
    shared = texts.sparkSession.sparkContext.broadcast((code, odds[:2]))  # bounded by SLOT_BITS
    size, n_lifts = len(WeightFit().state()), 80 * LIFT_STEPS + 1

    def learn(batches):
        code, odds = shared.value
        fits, lifts, n_words = WeightFit(), np.zeros(n_lifts), 0
        for batch in batches:
            for half in (0, 1):
                for _, data, offsets in chunks([batch.filter(pc.equal(batch.column(1), half))], max_bytes=LEARN_BYTES):
                    stream, bounds = model_bytes(data, offsets)
                    order, depths = code.by_depth(stream)
                    slots, loss = [context.take(order) for context in contexts(stream, bounds)], np.zeros(len(stream))
                    for depth, step in enumerate(depths[:DEPTHS - 1]):
                        loss[:len(step)] += fits.learn(depth, *inputs_at(code, odds[1 - half], (slot[:len(step)] for slot in slots), step))
                    if depths[DEPTHS - 1:]:  # all deeper ones have the same weights
                        own, step = np.concatenate([np.arange(len(step)) for step in depths[DEPTHS - 1:]]), np.concatenate(depths[DEPTHS - 1:])
                        loss += np.bincount(own, fits.learn(DEPTHS - 1, *inputs_at(code, odds[1 - half], (slot.take(own) for slot in slots), step)), len(loss))
                    stops = (stream == SEPARATOR) | (stream == END)
                    log_p = -np.bincount((np.cumsum(stops) - stops)[order], loss, int(stops.sum()))
                    hashes, of, n, lift = shares.compare(frequent.value, data, offsets, log_p, owners(bounds)[stops])
                    _, at, own = np.unique(mix(hashes) + of.astype(np.uint64), return_inverse=True, return_counts=True)
                    own, n_words = own[at], n_words + len(hashes)
                    more = n > own
                    lifts += np.bincount(lift_cell(lift[more] + np.log(n[more] - own[more])), minlength=n_lifts)
                    rare = (n == 0) & any_rare
                    if rare.any():
                        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.float64()), pa.array([records(RARE_LIFT, hashes[rare], own[rare], lift[rare]).tobytes()], pa.binary())],
                                                         names=["cell", "amount", "rare"])
        sums = np.concatenate([fits.state() - WeightFit().state(), lifts, [n_words]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums), pa.nulls(len(sums), pa.binary())], names=["cell", "amount", "rare"])

    def unpack(batches):
        for batch in batches:
            for r in batch.column(0):
                found = np.frombuffer(r.as_buffer(), RARE_LIFT)
                yield pa.RecordBatch.from_arrays([signed(found["token"].copy()), pa.array(found["own"].astype(np.int64)), pa.array(found["lift"].copy())], names=["token", "own", "lift"])
    found = texts.select("text", "half").mapInArrow(learn, "cell long, amount double, rare binary")
    if any_rare:
        found = checkpointed(found)
    sums = cell_sums(found.filter(F.col("cell").isNotNull()), size + n_lifts + 1)
    state, lifts, n_words = WeightFit().state() + sums[:size], sums[size:-1], sums[-1]
    if any_rare:
        rare = found.select("rare").filter(F.col("rare").isNotNull()).mapInArrow(unpack, "token long, own long, lift double").join(rare_counts(tokens), "token").filter(F.col("n") > F.col("own"))
        place = F.rint((F.col("lift") + F.log(F.col("n") - F.col("own"))) * LIFT_STEPS) + n_lifts // 2
        lifts += cell_sums(rare.select(F.greatest(F.lit(0), F.least(F.lit(n_lifts - 1), place)).cast("long").alias("cell"), F.lit(1).alias("amount")), n_lifts)
    shares.fit(lifts, n_words)
    n = len(SLOT_BITS)
    curve, pull = state[:DEPTHS * GATES * n * n].reshape(-1, n, n), state[DEPTHS * GATES * n * n:].reshape(-1, n, 1)
    return np.linalg.solve(curve, pull)[:, :, 0].astype(np.float32), shares


def lift_cell(odds: np.ndarray) -> np.ndarray:
    """The step of log odds, from -40 to 40."""
    return (np.rint(np.clip(odds, -40, 40) * LIFT_STEPS) + 40 * LIFT_STEPS).astype(np.int64)


def fit(texts: DataFrame, tokens: TokenCounts) -> tuple[ByteCode, np.ndarray, np.ndarray, WordShares]:
    """Byte code, odds, first weights and word shares from all ``texts`` (doc_id, text) and the counts of their tokens."""
    texts = texts.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(2)))
    pairs = pair_counts(texts)
    code = ByteCode(pairs.sum(axis=0), pairs)
    odds = count_decisions(code, texts)
    return code, odds[2], *fit_mix(code, odds, texts, tokens)


def log_probabilities(docs: DataFrame, learn_from: Column, counts: TokenCounts | None = None) -> DataFrame:
    """Every row as ``row`` (all columns of ``docs`` but text) with score (log10 probability), n_bytes and bits_per_byte.

    Null texts are empty, and an empty text is its end alone.  Only rows where ``learn_from`` is true teach the
    model; without any, every decision is even.  Equal texts have equal scores, but for rounding.  ``counts`` are the
    token counts of these rows, if they are there already.

    Frequent words are looked up where a text is scored; all others are joined with their counts."""
    if counts is None:
        counts = count_tokens(docs.filter(learn_from), partitions(docs))
    fitted = fit(docs.filter(learn_from).select("doc_id", "text"), counts)
    model = docs.sparkSession.sparkContext.broadcast(fitted)  # bounded by SLOT_BITS

    frequent, any_rare = counts.frequent, counts.often > 0

    def score(batches):
        code, odds, start, shares = model.value
        for batch, data, offsets in chunks(batches, max_bytes=1 << 19):
            log_p, text, sizes = score_words(code, odds, start, data, offsets)
            hashes, of, n, lift = shares.compare(frequent.value, data, offsets, log_p, text)
            lift += shares.log_odds()
            known = n > 0
            total = np.bincount(text, log_p + np.log(1 - shares.known), len(sizes))
            total += np.bincount(of[known], np.logaddexp(0, lift[known] + np.log(n[known])), len(sizes))
            rare = np.flatnonzero(~known & any_rare)
            found = np.empty(len(rare), RARE_WORD)
            found["token"], found["lift"] = hashes[rare], lift[rare]
            ends = np.append(0, np.cumsum(np.bincount(of[rare], minlength=len(sizes))))
            packed = [found[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(total), pa.array(sizes), pa.array(packed, pa.binary())],
                                             names=["row", "id", "log_p", "n_bytes", "rare"])

    def unpack(batches):
        for batch in batches:
            for i, r in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.frombuffer(r.as_buffer(), RARE_WORD)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), i)), signed(found["token"].copy()), pa.array(found["lift"].astype(float))], names=["id", "token", "lift"])
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select("text", F.struct(*rest).alias("row"), F.monotonically_increasing_id().alias("id"))
    schema = rows.select("row", "id").schema.add("log_p", "double").add("n_bytes", "long").add("rare", "binary")
    scored = checkpointed(rows.mapInArrow(score, schema))
    odds = F.col("lift") + F.log("n")
    gains = (scored.select("id", "rare").filter(F.length("rare") > 0).mapInArrow(unpack, "id long, token long, lift double").join(rare_counts(counts), "token")
                   .groupBy("id").agg(F.sum(F.when(odds > 30, odds).otherwise(F.log1p(F.exp(odds)))).alias("gain")))
    log_p = F.col("log_p") + F.coalesce("gain", F.lit(0.0))
    return scored.join(gains, "id", "left").select("row", (log_p / math.log(10)).alias("score"), "n_bytes", (-log_p / math.log(2) / F.col("n_bytes")).alias("bits_per_byte"))
