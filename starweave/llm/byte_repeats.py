"""Removal of byte strings that occur more than once, by column-wise suffix sorting.

Candidate places are found first: anchors shared across the corpus, with the bytes
around them (see ``repeats``). Copies of a string put the anchor at the same place of
these contexts, so all contexts can be sorted together column by column, from the
last byte to the first: each round puts one symbol in front of every context's
suffix, moves the suffixes to their new order by a stable sort on that symbol, and
updates the common prefixes of neighbours from the least ones between them. A
suffix that shares a whole window's length with a neighbour is a repeat, byte for byte.

An anchor may have any number of contexts, such as those around a passage that half the
corpus quotes. A crowd is dealt into shares that are sorted apart. Each share then sends on
one window of each kind it met, and these are compared between shares by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.arrays import as_binary, by_size, offsets, spans
from starweave.llm.repeats import (
    OPEN, PARTNER, REPEATED, ROWS, Anchored, RangeHash, anchor_rows, as_runs, covered, highest, identified, judged,
    judged_once, renumbered, same_row, with_runs,
)
from starweave.workspace import fresh_dir

LIMIT = 1_000_000
#: Contexts of one anchor that are sorted together.
CROWD = 20_000
#: A 64-bit number for each byte value.
_UNITS = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ByteWindows:
    """Anchors of all windows of ``length`` bytes: the string of ``inner`` bytes with the least hash in each."""

    def __init__(self, length: int):
        self.length, self.inner = length, max(1, length * 8 // 25)

    def __call__(self, texts: list[bytes]) -> Anchored:
        sizes = np.array([len(t) for t in texts], np.int64)
        first = offsets(sizes)[:-1]
        data = np.frombuffer(b"".join(texts), np.uint8)
        ranges, room = RangeHash(_UNITS[data]), self.length - self.inner
        windows = spans(first, np.maximum(sizes - self.length + 1, 0))
        if not len(windows):
            none = np.zeros(0, np.uint64)
            return Anchored(first, windows, windows, none, none, windows)
        at = np.arange(len(data) - self.inner + 1)
        bits = np.uint64(max(24, len(data).bit_length()))
        least = (ranges(at, at + self.inner) >> bits << bits) | at.astype(np.uint64)
        width, whole = 1, room + 1
        while 2 * width <= whole:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < whole:
            least = np.minimum(least[:width - whole], least[whole - width:])
        place = (least[windows] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        place, number = renumbered(place, len(data))
        text = np.searchsorted(first, place, "right") - 1
        begin = np.maximum(place - room, first[text])
        end = np.minimum(place + self.length, first[text] + sizes[text])
        contexts = ranges(begin, end) + (place - begin).astype(np.uint64)
        return Anchored(first, windows, number, ranges(place, place + self.inner), contexts, place)


def repeated_columns(rows: np.ndarray, before: np.ndarray, after: np.ndarray, length: int) -> np.ndarray:
    """For byte rows of equal width: which row and column starts ``length`` bytes that another row has there too.

    The first ``before`` and last ``after`` bytes of a row lie outside its text.
    """
    count, width = rows.shape
    columns = np.ascontiguousarray(rows.T)
    order, shared = np.arange(count), np.zeros(count, np.int64)
    out = np.zeros((width - length + 1, count), bool)
    for c in range(width - 1, -1, -1):
        symbol = columns[c].astype(np.int16)
        symbol[(c < before) | (c >= width - after)] = 256
        symbol = symbol[order]
        moved = np.argsort(symbol, kind="stable")
        same = symbol[moved[1:]] == symbol[moved[:-1]]
        between = np.column_stack([moved[:-1] + 1, moved[1:] + 1]).ravel()
        least = np.minimum.reduceat(np.append(shared, 0), between)[::2] if count > 1 else shared[:0]
        shared, order = np.append(0, np.where(same, least + 1, 0)), order[moved]
        if c <= width - length:
            out[c, order] = np.maximum(shared, np.append(shared[1:], 0)) >= length
    outside = np.arange(width - length + 1)[:, None]
    return (out & (outside >= before) & (outside + length <= width - after)).T


def repeated_bytes(docs: DataFrame, length: int = 400, crowd: int = CROWD) -> DataFrame:
    """Runs of all windows that occur more than once, as rows of doc_id, version and runs.

    ``crowd`` bounds the memory of a task, not the result.
    """
    spark, texts, analyse = docs.sparkSession, identified(docs), ByteWindows(length)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    room, width = length - analyse.inner, 2 * length - analyse.inner
    verdicts = judged_once(anchor_rows(texts, analyse, LIMIT))

    def look(batch: pa.RecordBatch) -> pa.RecordBatch:
        """A row with the proven runs of each text, and a row for each context to be sorted."""
        raw = batch.column("text").cast(pa.binary()).to_pylist()
        found = analyse(raw)
        verdict = highest(batch.column("verdicts"))
        sure = np.flatnonzero(verdict[found.anchor] >= REPEATED)
        text = np.searchsorted(found.first, found.windows[sure], "right") - 1
        runs = as_runs(found.windows[sure] - found.first[text], text, len(raw))
        ask = np.flatnonzero((verdict == OPEN) | (verdict == PARTNER))
        owner = np.searchsorted(found.first, found.place[ask], "right") - 1
        place = found.place[ask] - found.first[owner]
        around = [raw[t][max(0, p - room):p + length] for t, p in zip(owner.tolist(), place.tolist())]
        both = lambda name: pa.concat_arrays([batch.column(name), batch.column(name).take(pa.array(owner))])
        none = pa.nulls(len(raw))
        return pa.RecordBatch.from_arrays(
            [both("doc_id"), both("version"), pa.concat_arrays([runs, pa.nulls(len(ask), pa.binary())]),
             pa.concat_arrays([none.cast(pa.int64()), pa.array(found.keys[ask].view(np.int64))]),
             pa.concat_arrays([none.cast(pa.int64()), pa.array(place)]),
             pa.concat_arrays([none.cast(pa.binary()), pa.array(around, pa.binary())])],
            ["doc_id", "version", "runs", "anchor", "place", "around"])

    def sort(table: pa.Table) -> pa.RecordBatch:
        """Runs proven among these contexts, and the windows that other shares of their anchor must know."""
        place, around = table.column("place").to_numpy(), table.column("around").to_pylist()
        before = np.maximum(room - place, 0)
        after = width - before - np.array([len(a) for a in around])
        rows = np.frombuffer(b"".join(bytes(b) + a + bytes(c) for b, a, c in zip(before, around, after)), np.uint8)
        rows = rows.reshape(-1, width)
        repeated = repeated_columns(rows, before, after, length)
        row, column = np.nonzero(repeated)
        runs = as_runs(place[row] - room + column, row, len(place))

        divided, at = np.flatnonzero(table.column("shares").to_numpy() > 1), np.arange(room + 1)
        keys, step = np.zeros((len(divided), room + 1), np.uint64), max(1, LIMIT // width)
        for first in range(0, len(divided), step):
            some = rows[divided[first:first + step]]
            begin = np.arange(len(some))[:, None] * width + at
            # One window may lie in the contexts of several anchors, but never in the same column.
            keys[first:first + step] = RangeHash(_UNITS[some.ravel()])(begin, begin + length) + at.astype(np.uint64)
        sent = (at >= before[divided, None]) & (at + length <= width - after[divided, None])
        known = np.flatnonzero(repeated[divided])
        sent.reshape(-1)[known] = False
        sent.reshape(-1)[known[np.unique(keys.reshape(-1)[known], return_index=True)[1]]] = True
        row, column = np.nonzero(sent)
        counts = np.zeros(len(place), np.int64)
        counts[divided] = np.count_nonzero(sent, axis=1)
        return pa.RecordBatch.from_arrays(
            [*(table.column(c).combine_chunks() for c in ("doc_id", "version", "place")), runs,
             as_binary(keys[row, column], counts),
             as_binary((place[divided][row] - room + column).astype("<i4"), counts)],
            ["doc_id", "version", "place", "runs", "keys", "starts"])

    def compare(batches):
        """Sort whole shares together, about as many contexts at a time as a crowd has."""
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= crowd:
                table = pa.Table.from_batches(held)
                anchor, share = (table.column(c).to_numpy() for c in ("anchor", "share"))
                new = np.flatnonzero((anchor[1:] != anchor[:-1]) | (share[1:] != share[:-1]))
                if len(new):
                    yield sort(table.slice(0, int(new[-1]) + 1))
                    held = table.slice(int(new[-1]) + 1).to_batches()
                    count = sum(map(len, held))
        if count:
            yield sort(pa.Table.from_batches(held))

    def told(batches):
        """Runs of the windows that another share has too."""
        for batch in batches:
            verdict, starts = (np.frombuffer(b"".join(batch.column(c).to_pylist()), kind)
                               for c, kind in (("verdicts", np.uint8), ("starts", "<i4")))
            row = np.repeat(np.arange(len(batch)), [len(v) for v in batch.column("verdicts").to_pylist()])
            yes = verdict >= REPEATED
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_version"), as_runs(starts[yes], row[yes], len(batch))],
                ["doc_id", "version", "runs"])

    path, sorted_path = fresh_dir(spark, "contexts"), fresh_dir(spark, "sorted-contexts")
    same_row(texts, verdicts).mapInArrow(
        by_size("text", look, LIMIT),
        f"{ROWS}, runs binary, anchor long, place long, around binary").write.parquet(path)
    looked = spark.read.parquet(path)
    contexts = looked.where("anchor is not null").drop("runs")
    crowds = contexts.groupBy(F.col("anchor").alias("_anchor")).agg(
        F.ceil(F.count("*") / crowd).alias("_shares")).where("_shares > 1")
    # The short list of crowds is repeated, so that the contexts of each meet it in many tasks.
    crowds = crowds.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    deal, shares = F.pmod(F.xxhash64("place", "version"), F.lit(parts)), F.coalesce(F.col("_shares"), F.lit(1))
    (contexts.withColumn("deal", deal)
     .join(crowds, (F.col("anchor") == F.col("_anchor")) & (F.col("deal") == F.col("_deal")), "left")
     .withColumn("shares", shares).withColumn("share", F.pmod(F.xxhash64("doc_id", "version", "place"), shares))
     .drop("_anchor", "_shares", "_deal", "deal").repartition(parts, "anchor", "share").sortWithinPartitions("anchor", "share")
     .mapInArrow(compare, f"{ROWS}, place long, runs binary, keys binary, starts binary").write.parquet(sorted_path))
    found = spark.read.parquet(sorted_path)
    # A context is told apart from others of its text by its place.
    asked = found.where("octet_length(keys) > 0").select(
        "doc_id", F.xxhash64("version", "place").alias("version"), F.col("version").alias("text_version"),
        "keys", "starts")
    answers = judged(asked.select("doc_id", "version", "keys", F.col("keys").alias("contexts")))
    across = same_row(asked, answers.dropDuplicates(["doc_id", "version"])).mapInArrow(told, f"{ROWS}, runs binary")
    proven = looked.where("runs is not null").unionByName(found, allowMissingColumns=True)
    return proven.select("doc_id", "version", "runs").unionByName(across).where("octet_length(runs) > 0")


def keep_unrepeated(docs: DataFrame, length: int = 400, crowd: int = CROWD) -> DataFrame:
    """Take every byte out that lies in a string of ``length`` bytes with another occurrence.

    Texts are UTF-8 bytes; a string never crosses texts. Returns doc_id, n_bytes,
    n_removed, n_spans (removed runs) and kept (the bytes left, which may split a
    character), one row per input row. A null text is empty. Repeated rows are
    repeats of each other. Strings are judged on the texts as they come.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, runs in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist()):
            if not runs:
                rows.append((len(text), 0, 0, text))
                continue
            gone = covered(runs, length, len(text))
            starts = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
            rows.append((len(text), np.count_nonzero(gone), starts, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()]))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_runs(docs, repeated_bytes(docs, length, crowd)).mapInArrow(
        by_size("text", cut), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of each document repeat elsewhere, and a digest of what is left."""
    return keep_unrepeated(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
