"""Finding windows that occur more than once in a corpus, without pairing documents.

A window is a run of units (words or bytes) of fixed length inside one document.
Every window has an anchor: a place inside it that depends on the window's content
alone, so equal windows have equal anchors at equal places. Most windows share
their anchor with their neighbours, so there are far fewer anchors than windows.
Each anchor carries two hashes: its key, over content that lies in each of its
windows, and its context, over all of its windows together.

Anchors are compared over the whole corpus by hash. A key that occurs once rules
its windows out; a context that occurs twice proves them all repeated. Only
windows of the anchors between, at the edges of repeats, need a closer look.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.arrays import as_binary, by_size, offsets, spans

#: Verdicts on an anchor. A partner is proven repeated, and stands for its context when others are compared.
ALONE, OPEN, REPEATED, PARTNER = range(4)

ROWS = "doc_id long, version long"


@dataclass
class Anchored:
    """Anchors and windows of consecutive texts, in order of place."""

    first: np.ndarray  #: first place of each text in the common numbering of units
    windows: np.ndarray  #: place of the first unit of each window
    anchor: np.ndarray  #: number of each window's anchor
    keys: np.ndarray
    contexts: np.ndarray
    place: np.ndarray  #: place of each anchor


def identified(docs: DataFrame) -> DataFrame:
    """doc_id, the hash of the text as its version, and the text; null texts are empty.

    Both columns together find a row again, so repeated rows do no harm.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.alias("text"))


def same_row(one: DataFrame, other: DataFrame) -> DataFrame:
    """Join on doc_id and version, where a null doc_id equals another."""
    renamed = other.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    return one.join(renamed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
                    ).drop("_id", "_version")


def anchor_rows(texts: DataFrame, analyse: Callable[[list[bytes]], Anchored], limit: int) -> DataFrame:
    """One row per text with the keys and contexts of its anchors."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = analyse(batch.column("text").cast(pa.binary()).to_pylist())
        counts = np.diff(np.searchsorted(found.place, np.append(found.first, np.iinfo(np.int64).max)))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"),
             as_binary(found.keys, counts), as_binary(found.contexts, counts)],
            ["doc_id", "version", "keys", "contexts"])

    return texts.mapInArrow(by_size("text", work, limit), f"{ROWS}, keys binary, contexts binary")


def judged(rows: DataFrame) -> DataFrame:
    """A verdict on each key of each row, compared with all others: columns doc_id, version, verdicts.

    Tasks send each distinct pair of key and context once, in packets by hash of the
    key, so a frequent key costs one entry per batch, and get a byte back for it.
    Rows whose keys all occur only once are left out.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packet = "sender long, part int, keys binary, contexts binary, more binary, ids array<long>, versions array<long>"
    names = [c.split()[0] for c in packet.split(", ")]

    def send(batches):
        partition = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            keys, contexts = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u8") for c in ("keys", "contexts"))
            counts = np.array([len(k.as_buffer() or b"") // 8 for k in batch.column("keys")], "<i8")
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((contexts, keys, part))
            k, c = keys[order], contexts[order]
            new = np.append(True, (k[1:] != k[:-1]) | (c[1:] != c[:-1]))[:len(k)]
            at = np.flatnonzero(new)
            entry = np.empty(len(keys), "<i4")
            entry[order] = np.cumsum(new) - 1
            more = (np.diff(np.append(at, len(k))) > 1).astype(np.uint8)
            edges = np.searchsorted(part[order][at], np.arange(parts + 1))
            sender = (partition << 32) + number
            rows = [(sender, p, k[at[a:b]].tobytes(), c[at[a:b]].tobytes(), more[a:b].tobytes(), None, None)
                    for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            # What the sender needs to read the answers travels along.
            rows.append((sender, -1 - number % parts, entry.tobytes(), counts.tobytes(), None,
                         batch.column("doc_id").to_pylist(), batch.column("version").to_pylist()))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    schema = pa.schema([("sender", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("contexts", pa.binary()),
                        ("more", pa.binary()), ("ids", pa.list_(pa.int64())), ("versions", pa.list_(pa.int64()))])

    def compare(batches):
        packets = []
        for batch in batches:
            packets += [r for r in batch.to_pylist() if r["part"] >= 0]
            passed = batch.filter(pa.array([p < 0 for p in batch.column("part").to_pylist()], pa.bool_()))
            if len(passed):
                yield passed
        if not packets:
            return
        keys, contexts = (np.frombuffer(b"".join(p[c] for p in packets), "<u8") for c in ("keys", "contexts"))
        more = np.frombuffer(b"".join(p["more"] for p in packets), np.uint8)
        order = np.lexsort((contexts, keys))
        k, c = keys[order], contexts[order]
        new_key = np.append(True, k[1:] != k[:-1])
        pair = np.flatnonzero(new_key | np.append(True, c[1:] != c[:-1]))
        twice = (np.diff(np.append(pair, len(k))) > 1) | (np.maximum.reduceat(more[order], pair) > 0)
        group = np.flatnonzero(new_key[pair])  # pairs of one key
        sizes = np.diff(np.append(group, len(pair)))
        several = np.repeat(sizes > 1, sizes)
        verdict = np.where(twice, REPEATED, np.where(several, OPEN, ALONE))
        some_open = np.repeat(np.maximum.reduceat(verdict == OPEN, group), sizes)
        out = np.repeat(verdict, np.diff(np.append(pair, len(k)))).astype(np.uint8)
        out[pair[twice & some_open]] = PARTNER
        answer = np.empty(len(out), np.uint8)
        answer[order] = out
        edge = offsets([len(p["more"]) for p in packets]).tolist()
        yield pa.RecordBatch.from_pylist(
            [{"sender": p["sender"], "part": p["part"], "keys": answer[a:b].tobytes()}
             for p, a, b in zip(packets, edge, edge[1:])], schema)

    def answer(batches):
        for batch in batches:
            for parcel in batch.column("parcel").to_pylist():
                parcel.sort(key=lambda r: r["part"])
                own, answers = parcel[0], parcel[1:]
                entry, counts = np.frombuffer(own["keys"], "<i4"), np.frombuffer(own["contexts"], "<i8")
                verdicts = np.frombuffer(b"".join(a["keys"] for a in answers), np.uint8)[entry]
                edge = offsets(counts)
                seen = np.append(0, np.cumsum(verdicts > 0))
                kept = np.flatnonzero(seen[edge[1:]] > seen[edge[:-1]])
                if len(kept):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([own["ids"][i] for i in kept], pa.int64()),
                         pa.array([own["versions"][i] for i in kept], pa.int64()),
                         as_binary(verdicts[spans(edge[kept], counts[kept])], counts[kept])],
                        ["doc_id", "version", "verdicts"])

    parcel = F.collect_list(F.struct("part", "keys", "contexts", "ids", "versions")).alias("parcel")
    return (rows.mapInArrow(send, packet).repartition(parts, "part").mapInArrow(compare, packet)
            .groupBy("sender").agg(parcel).select("parcel").mapInArrow(answer, f"{ROWS}, verdicts binary"))


def judged_once(rows: DataFrame) -> DataFrame:
    """``judged`` with one row for all that share doc_id and version: ``verdicts`` lists their distinct answers.

    Only one of equal anchors is the partner, so equal rows may get different answers.
    """
    return judged(rows).groupBy("doc_id", "version").agg(F.collect_set("verdicts").alias("verdicts"))


def highest(answers: pa.Array) -> np.ndarray:
    """The highest verdict on each anchor, text after text, from the answers that ``judged_once`` lists."""
    return np.concatenate([np.zeros(0, np.uint8), *(
        np.maximum.reduce([np.frombuffer(a, np.uint8) for a in row]) for row in answers.to_pylist())])


def renumbered(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places in rising order, and the number of each place among them."""
    seen = np.zeros(size, bool)
    seen[places] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[places]


def as_runs(begin: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """Window starts as runs of neighbours: for each text, pairs of a first start and one past the last."""
    new = np.flatnonzero(np.append(True, (begin[1:] != begin[:-1] + 1) | (text[1:] != text[:-1]))[:len(begin)])
    last = np.append(new[1:], len(begin))[:len(new)] - 1
    pairs = np.column_stack([begin[new], begin[last] + 1]).astype("<i4")
    return as_binary(pairs.ravel(), 2 * np.bincount(text[new], minlength=texts))


def covered(runs: list[bytes] | None, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``length`` that begins in one of the runs."""
    pairs = np.frombuffer(b"".join(runs or ()), "<i4").reshape(-1, 2).astype(np.int64)
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, pairs[:, 0], 1)
    np.add.at(edge, pairs[:, 1] - 1 + length, -1)
    return np.cumsum(edge)[:size] > 0


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and their inverses, at least ``size`` of each."""
    size = max(1 << 20, 1 << int(size).bit_length())
    if _powers.get(base, (np.zeros(0),))[0].size < size:
        factors = np.full((2, size), [[base], [pow(base, -1, 1 << 64)]], np.uint64)
        factors[:, 0] = 1
        _powers[base] = tuple(np.cumprod(factors, axis=1, dtype=np.uint64))
    return _powers[base]


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class RangeHash:
    """64-bit hashes of any ranges of a sequence of unit hashes, by two lookups each."""

    def __init__(self, units: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        up, self.down = powers(base, len(units) + 1)
        self.sums = np.append(np.uint64(0), np.cumsum(units * up[:len(units)], dtype=np.uint64))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = (self.sums[end] - self.sums[start]) * self.down[start]
        out = (out ^ (out >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
        return out ^ (out >> np.uint64(29))


def with_runs(docs: DataFrame, found: DataFrame) -> DataFrame:
    """All texts, each with the list of its runs of repeated windows, or null."""
    grouped = found.groupBy("doc_id", "version").agg(F.collect_list("runs").alias("runs")).withColumnsRenamed(
        {"doc_id": "_id", "version": "_version"})
    return identified(docs).join(
        grouped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left"
    ).select("doc_id", "version", "text", "runs")
