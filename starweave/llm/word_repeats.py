"""Removal of word passages that occur more than once, found by recompression.

Words are named by hash and recompressed in rounds: runs of a symbol, and pairs of a
left and a right symbol (the halves of the alphabet change each round), become one
symbol named by its parts. The name depends on content alone, so every task gives
equal passages equal symbols without exchanging names, except near their ends. Each
symbol keeps track of the words that determined it. Within a window, the symbol with
the least name among those determined inside is its anchor; shared anchors reveal
long repeats, and hashes of whole windows verify the rest at their edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.arrays import EncodedWords, as_binary, by_size, offsets, spans
from starweave.llm.repeats import (
    OPEN, PARTNER, REPEATED, ROWS, Anchored, RangeHash, anchor_rows, as_runs, covered, highest, identified,
    judged, judged_once, renumbered, same_row, with_runs,
)
from starweave.workspace import fresh_dir

ROUNDS = 4


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a ^ (b * np.uint64(0xC2B2AE3D27D4EB4F))) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(31))


def recompress(names: np.ndarray, wall: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Name, first word, and bounds of the determining words of each symbol after some rounds.

    ``wall`` marks places between texts, which stay apart from everything.
    """
    start = np.arange(len(names))
    low, high = start, start + 1
    for turn in range(rounds):
        left = _mix(names, np.full(1, turn + 1, np.uint64)) >> np.uint64(63) == 0
        equal = names[1:] == names[:-1]
        join = (equal | (left[:-1] & ~left[1:])) & ~wall[1:] & ~wall[:-1]
        begin = np.flatnonzero(np.append(True, ~join))
        end = np.append(begin[1:], len(names))
        # A joined block is a run of one symbol, then perhaps a run of another.
        switch = np.add.reduceat(np.append(False, join & ~equal) * np.arange(len(names)), begin)
        ahead = np.where(switch > 0, switch, end) - begin
        block = _mix(_mix(names[begin], names[end - 1]), (ahead.astype(np.uint64) << np.uint64(32))
                     + (end - begin).astype(np.uint64))
        # A block is certain once the symbols beside it are.
        low, high = low[np.maximum(begin - 1, 0)], high[np.minimum(end, len(names) - 1)]
        names, wall, start = block, wall[begin], start[begin]
    return names, start, low, high


class WordWindows:
    """Anchors of all windows of ``length`` words."""

    def __init__(self, length: int):
        self.length = length
        self.words = EncodedWords(lambda new: [xxhash.xxh64_digest(w)[::-1] for w in new])

    def flat(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes with a wall before, between and after texts; the walls, starts and window places."""
        parts = self.words.join([t.split() for t in texts])
        gap = bytes(8)
        units = np.frombuffer(gap.join([b"", *parts, b""]), "<u8")
        counts = np.array([len(p) // 8 for p in parts], np.int64)
        first = offsets(counts + 1)[:-1] + 1
        wall = np.zeros(len(units), bool)
        wall[np.append(first - 1, len(units) - 1)] = True
        windows = spans(first, np.maximum(counts - self.length + 1, 0))
        return units, wall, first, windows

    def __call__(self, texts: list[bytes]) -> Anchored:
        units, wall, first, windows = self.flat(texts)
        ranges = RangeHash(units)
        names, start, low, high = recompress(units, wall)
        a, b = np.searchsorted(low, windows), np.searchsorted(high, windows + self.length, "right")
        bits = np.uint64(max(24, len(names).bit_length()))
        ranked = np.append((names >> bits << bits) | np.arange(len(names), dtype=np.uint64), np.uint64(0))
        held = a < b
        # A window without a certain symbol is its own anchor.
        place = 2 * windows + 1
        if held.any():
            least = np.minimum.reduceat(ranked, np.column_stack([a[held], b[held]]).ravel())[::2]
            symbol = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            place[held] = 2 * start[symbol]
        anchors, number = renumbered(place, 2 * len(units) + 2)
        alone = anchors % 2 == 1
        at = anchors // 2
        symbol = np.searchsorted(start, at, "right") - 1
        walls = np.flatnonzero(wall)
        text = np.searchsorted(walls, at, "right")
        inner = np.where(alone, at, low[symbol]), np.where(alone, at + self.length, high[symbol])
        begin = np.where(alone, at, np.maximum(inner[1] - self.length, walls[text - 1] + 1))
        end = np.where(alone, inner[1], np.minimum(inner[0] + self.length, walls[np.minimum(text, len(walls) - 1)]))
        keys = ranges(*inner)
        contexts = _mix(ranges(begin, end), (inner[0] - begin).astype(np.uint64))
        return Anchored(first, windows, number, keys, contexts, at)


def repeated_words(docs: DataFrame, length: int = 35) -> DataFrame:
    """Runs of all windows that occur more than once, as rows of doc_id, version and runs."""
    spark, texts, limit = docs.sparkSession, identified(docs), 1_000_000
    analyse = WordWindows(length)
    verdicts = judged_once(anchor_rows(texts, analyse, limit))

    def look(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw = batch.column("text").cast(pa.binary()).to_pylist()
        found = analyse(raw)
        verdict = highest(batch.column("verdicts"))[found.anchor]
        text = np.searchsorted(found.first, found.windows, "right") - 1
        begin = (found.windows - found.first[text]).astype("<i4")
        ranges = RangeHash(analyse.flat(raw)[0]), RangeHash(analyse.flat(raw)[0], 0xD6E8FEB86659FD93)
        sure = (verdict == REPEATED) | (verdict == PARTNER)
        ask = (verdict == OPEN) | (verdict == PARTNER)
        count = lambda mask: np.bincount(text[mask], minlength=len(raw))
        asked = found.windows[ask]
        keys, contexts = (r(asked, asked + length) for r in ranges)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), as_runs(begin[sure], text[sure], len(raw)),
             as_binary(begin[ask], count(ask)), as_binary(keys, count(ask)), as_binary(contexts, count(ask))],
            ["doc_id", "version", "runs", "asked", "keys", "contexts"])

    path = fresh_dir(spark, "windows")
    same_row(texts, verdicts).mapInArrow(
        by_size("text", look, limit),
        f"{ROWS}, runs binary, asked binary, keys binary, contexts binary").write.parquet(path)
    looked = spark.read.parquet(path).dropDuplicates(["doc_id", "version"])
    open_ = looked.where(F.octet_length("asked") > 0)

    def pick(batches):
        for batch in batches:
            asked, verdicts = (batch.column(c).to_pylist() for c in ("asked", "verdicts"))
            text = np.repeat(np.arange(len(asked)), [len(v) for v in verdicts])
            hit = np.frombuffer(b"".join(verdicts), np.uint8) >= REPEATED
            runs = as_runs(np.frombuffer(b"".join(asked), "<i4")[hit], text[hit], len(asked))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], runs], ["doc_id", "version", "runs"])

    again = same_row(open_.select("doc_id", "version", "asked"), judged(open_.drop("runs", "asked")))
    return looked.select("doc_id", "version", "runs").unionByName(again.mapInArrow(pick, f"{ROWS}, runs binary"))


def keep_unrepeated(docs: DataFrame, length: int = 35) -> DataFrame:
    """Take every word out that lies in a repeated window of ``length`` words.

    Words end at ASCII white space. Returns doc_id, version (a hash of the text),
    n_words, n_removed and kept_text (the kept words, one space apart), one row per
    input row. A null text has no words. Repeated rows are repeats of each other.
    Windows are judged on the texts as they come, not on what is left.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, runs in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist()):
            words = text.split()
            total = len(words)
            if runs:
                words = [words[i] for i in np.flatnonzero(~covered(runs, length, total)).tolist()]
            rows.append((total, total - len(words), b" ".join(words)))
        total, removed, kept = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), pa.array(total, pa.int64()),
             pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "version", "n_words", "n_removed", "kept_text"])

    return with_runs(docs, repeated_words(docs, length)).mapInArrow(by_size("text", cut), f"{ROWS}, n_words long, n_removed long, kept_text string")


def without_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``docs`` with the repeated words taken out of the text; texts without any stay as they are.

    Null texts stay null. Documents may lack a doc_id or share one, and have any other columns.
    """
    found = repeated_words(docs, length).where("octet_length(runs) > 0").groupBy("doc_id", "version").agg(
        F.collect_list("runs").alias("runs"))

    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in columns:
            out = []
            for text, own in zip(texts.to_pylist(), runs.to_pylist()):
                if own:
                    words = text.encode().split()
                    text = b" ".join([words[i] for i in np.flatnonzero(~covered(own, length, len(words))).tolist()]).decode()
                out.append(text)
            yield pa.array(out, pa.string())

    # Packed into one column, a document's own columns cannot clash with those added here.
    packed, version = docs.select(F.struct("*").alias("doc")), F.xxhash64(F.coalesce("doc.text", F.lit("")))
    return packed.join(found, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (version == F.col("version")), "left").select(
        *[F.arrow_udf(cut, "string")("doc.text", "runs").alias(c) if c == "text" else F.col("doc").getField(c).alias(c)
          for c in docs.columns])


def remove_repeats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of what is left."""
    return keep_unrepeated(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
