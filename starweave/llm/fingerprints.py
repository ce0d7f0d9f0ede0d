"""Similarity digests of texts from improbable features.

A feature is a window of 64 bytes. Its entropy places it in one of 1000 levels,
and levels are ranked by how rare they are in a corpus: rare features tell texts
apart. Of every 64 neighbouring features the rarest wins (the first, among
equals); features that win often enough are selected and inserted into a chain of
Bloom filters of 256 bytes. Two digests are compared by the overlap of their
filters' bits, from 0 (what chance explains) to 1.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.arrays import by_size, offsets

WINDOW = 64
LEVELS = 1000
#: Features of lower levels are runs and tables of few symbols, which prove nothing.
LEAST_LEVEL = 100
LEAST_WINS = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
#: Entropy terms count * log2(count) as whole numbers, so that sums are exact.
_TERMS = np.rint(np.append(0, np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))) * 4096).astype(np.int64)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one byte array, with a window's width of zeros around each, and their starts and lengths."""
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = offsets(lengths + WINDOW)[:-1] + WINDOW
    return np.frombuffer(bytes(WINDOW).join([b"", *texts, b""]), np.uint8), starts, lengths


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level of the window that starts at each byte; the last windows are cut off and undefined.

    The entropy changes by one term when a byte enters and one when it leaves,
    given by how often the same byte occurs in the rest of the window.
    """
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, min(WINDOW, len(data))):
        same = data[k:] == data[:-k]
        before[k:] += same
        after[:-k] += same
    step = np.diff(_TERMS)
    total = np.cumsum(step[before])
    total[WINDOW:] -= np.cumsum(step[after])[:-WINDOW]
    levels = (_TERMS[-1] - total) * (LEVELS - 1) // _TERMS[-1]
    return np.append(levels[WINDOW - 1:], np.zeros(min(WINDOW - 1, len(data)), np.int64))[:len(data)]


def _inside(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which places start a window that lies within one text."""
    edge = np.zeros(size + 1, np.int64)
    whole = lengths >= WINDOW
    edge[starts[whole]] += 1
    edge[starts[whole] + lengths[whole] - WINDOW + 1] -= 1
    return np.cumsum(edge)[:size] > 0


def level_counts(docs: DataFrame) -> np.ndarray:
    """How many windows of all texts of ``docs`` have each entropy level."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, starts, lengths = joined([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()])
        found = np.bincount(entropy_levels(data)[_inside(starts, lengths, len(data))], minlength=LEVELS)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(found)], ["level", "windows"])

    rows = (docs.select("text").mapInArrow(by_size("text", count), "level long, windows long")
            .groupBy("level").agg(F.sum("windows")).collect())  # one row per level
    out = np.zeros(LEVELS, np.int64)
    for level, windows in rows:
        out[level] = windows
    return out


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each level, 0 for the rarest that occurs; levels too plain to count get the last rank."""
    order = np.argsort(np.where(counts > 0, counts, counts.max() + 1), kind="stable")
    ranks = np.empty(LEVELS, np.int64)
    ranks[order] = np.arange(LEVELS)
    ranks[:LEAST_LEVEL] = LEVELS
    return ranks


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """Chained Bloom filters of each text. A text without a selected feature is one feature as a whole."""
    data, starts, lengths = joined(texts)
    place = np.arange(len(data))
    rank = np.where(_inside(starts, lengths, len(data)), ranks[entropy_levels(data)], LEVELS)
    best = np.append(rank * (1 << 40) + place, np.full(WINDOW, LEVELS << 40))
    for width in (1, 2, 4, 8, 16, 32):
        best = np.minimum(best[:-width], best[width:])
    best = best[:len(data)]
    winners = best[best >> 40 < LEVELS] & ((1 << 40) - 1)
    wins = np.bincount(winners, minlength=len(data))[:len(data)]
    chosen = np.flatnonzero((wins >= LEAST_WINS) & (rank < LEVELS))
    parts = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].view("<u8") if len(chosen) else \
        np.zeros((0, 8), np.uint64)
    digest = _mixed(parts)
    out, first = [], np.searchsorted(chosen, starts)
    last = np.searchsorted(chosen, starts + lengths)
    for text, a, b in zip(texts, first.tolist(), last.tolist()):
        features = digest[a:b]
        if a == b:
            whole = np.frombuffer(text + bytes(-len(text) % 8), "<u8").reshape(1, -1)
            features = _mixed(np.append(whole, [[np.uint64(len(text))]], axis=1))
        number = np.arange(len(features)) // FILTER_FEATURES
        filters = np.zeros((number[-1] + 1, FILTER_BITS), bool)
        for k in range(5):
            filters[number, (features >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
        out.append(np.packbits(filters, axis=1).tobytes())
    return out


def _mixed(parts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of 64-bit numbers."""
    out = np.full(len(parts), 0x9E3779B97F4A7C15, np.uint64)
    for column in parts.T:
        out = (out ^ column) * np.uint64(0xFF51AFD7ED558CCD)
        out ^= out >> np.uint64(32)
    return out


def likeness(one: bytes, other: bytes) -> float:
    """Normalised bit overlap: each filter of the shorter digest with its best match in the longer."""
    if one == other:
        return 1.0
    a, b = sorted((np.frombuffer(x, "<u8").reshape(-1, FILTER_BITS // 64) for x in (one, other)), key=len)
    sizes_a, sizes_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    total = 0.0
    for bits, size in zip(a, sizes_a):
        shared = np.bitwise_count(b & bits).sum(1, dtype=np.int64)
        chance, most = size * sizes_b / FILTER_BITS, np.minimum(size, sizes_b)
        total += size * float(np.max((shared - chance) / (most - chance)))
    return min(1.0, max(0.0, total / float(sizes_a.sum())))


def fingerprint_column(ranks: np.ndarray) -> Callable:
    """A function of a text column that gives its digests as base64 text; null counts as empty."""
    def work(texts: pa.Array) -> pa.Array:
        out, group, held = [], [], 0
        for text in texts.cast(pa.binary()).to_pylist():
            group.append(text or b"")
            held += len(group[-1])
            if held > 2_000_000:
                out += fingerprints(group, ranks)
                group, held = [], 0
        out += fingerprints(group, ranks) if group else []
        return pa.array([base64.b64encode(f).decode() for f in out], pa.string())

    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(work, texts)

    return F.arrow_udf(batches, "string")


def likeness_column() -> Callable:
    """A function of two digest columns that gives their likeness."""
    def work(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for one, other in pairs:
            yield pa.array([likeness(base64.b64decode(a), base64.b64decode(b)) if a and b else None
                            for a, b in zip(one.to_pylist(), other.to_pylist())], pa.float64())

    return F.arrow_udf(work, "double")
