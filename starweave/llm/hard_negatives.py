"""Hard negatives for contrastive training, mined by threshold joins.

A hard negative of an anchor and one of its positives has another label and a score
just below the positive's. A threshold join finds all vectors whose inner product
with an anchor reaches a threshold. Its index leaves out the last dimensions of each
vector, as many as the norms of vector and anchors prove unable to reach the
threshold alone. Scores accumulate over the indexed dimensions; pairs that the norms
of the remaining dimensions cannot lift to the threshold drop out, and the few others
are scored exactly. The threshold starts high and is lowered until every window of
wanted scores is filled or read to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.arrays import offsets, spans
from starweave.llm.vectors import LONG, as_matrix, best_of, exact_scores, query_groups, stored_vectors
from starweave.workspace import fresh_dir

FOUND = "slot long, other long, vec_id long, score long"


def _rests(rows: np.ndarray, step: int) -> np.ndarray:
    """The norm of each row's dimensions from every ``step``-th one on; the last column is zero."""
    squares = np.add.reduceat(rows ** 2, np.arange(0, rows.shape[1], step), axis=1)
    return np.sqrt(np.append(np.cumsum(squares[:, ::-1], 1)[:, ::-1], np.zeros((len(rows), 1)), 1))


class ThresholdIndex:
    """A block of vectors, its strongest dimensions first, with the norms of what follows every few of them."""

    STEP = 8

    def __init__(self, vectors: np.ndarray):
        self.dimensions = np.argsort(-(vectors ** 2).sum(0), kind="stable")
        self.vectors = vectors[:, self.dimensions]
        self.rests = _rests(self.vectors, self.STEP)

    def reach(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of a query and a vector whose product is at least the query's ``least``: places and score."""
        queries = queries[:, self.dimensions]
        rests = _rests(queries, self.STEP)
        least = least - 0.5 - 1e-9 * rests[:, 0] * self.rests[:, 0].max(initial=0)
        # Up to which step a vector is indexed: what follows cannot reach the lowest threshold.
        until = (self.rests * rests[:, 0].max(initial=0) >= least.min(initial=0)).sum(1)
        at = np.argsort(-until, kind="stable")
        vectors, left = self.vectors[at], self.rests[at]
        score, possible = np.zeros((len(queries), len(at))), np.ones((len(queries), len(at)), bool)
        for k in range(left.shape[1] - 1):
            indexed = int((until > k).sum())
            part = slice(k * self.STEP, (k + 1) * self.STEP)
            score[:, :indexed] += queries[:, part] @ vectors[:indexed, part].T
            possible[:, :indexed] = score[:, :indexed] + rests[:, k + 1, None] * left[None, :indexed, k + 1] >= least[:, None]
            possible[:, indexed:] &= (score + rests[:, k, None] * left[None, :, k] >= least[:, None])[:, indexed:]
            if possible.mean() < 0.02:
                break
        query, vector = np.nonzero(possible)
        exact = exact_scores(queries, query, vectors, vector)
        kept = exact >= least[query]
        return query[kept], at[vector[kept]], exact[kept]


@dataclass
class Windows:
    """Anchors, and for each a run of windows of wanted scores: the k best in [low, high] are wanted."""

    row: np.ndarray
    label: np.ndarray
    vectors: np.ndarray
    count: np.ndarray  #: windows of each anchor
    low: np.ndarray
    high: np.ndarray

    def slabs(self, size: int) -> Iterator[tuple[slice, Windows]]:
        """The windows of ``size`` anchors at a time, and where they lie among all."""
        first = offsets(self.count)
        for at in range(0, len(self.row), size):
            part = slice(at, at + size)
            held = slice(first[at], first[min(at + size, len(self.row))])
            yield held, Windows(self.row[part], self.label[part], self.vectors[part], self.count[part],
                                self.low[held], self.high[held])


def fill_windows(index: ThresholdIndex, row: np.ndarray, ids: np.ndarray, label: np.ndarray, wanted: Windows, k: int,
                 same: bool, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a block in each window: window, place and score.

    Only vectors of the anchor's label count, or with ``same`` unset only those of others.
    ``known`` is the least score per window that is still of use.
    """
    anchor = np.repeat(np.arange(len(wanted.row)), wanted.count)
    first = offsets(wanted.count)
    scale = np.sqrt((wanted.vectors ** 2).sum(1)) * index.rests[:, 0].max(initial=0)
    floor = np.maximum(wanted.low, known)
    step = 0.25 * scale[anchor] + 1
    level = np.where(known > LONG.min, floor, np.minimum(wanted.high.astype(float), 0.8 * scale[anchor]) - 0.1 * step)
    level = np.maximum(level, floor)
    open_, out = np.flatnonzero(floor <= wanted.high), []
    while len(open_):
        least = np.full(len(wanted.row), np.inf)
        np.minimum.at(least, anchor[open_], level[open_])
        asked = np.flatnonzero(least < np.inf)
        query, place, score = index.reach(wanted.vectors[asked], least[asked])
        query = asked[query]
        right = ((label[place] == wanted.label[query]) == same) & (row[place] != wanted.row[query])
        query, place, score = query[right], place[right], score[right]
        window = spans(first[query], wanted.count[query])  # each find, for every window of its anchor
        place, score = np.repeat(place, wanted.count[query]), np.repeat(score, wanted.count[query])
        is_open = np.zeros(len(anchor), bool)
        is_open[open_] = True
        inside = is_open[window] & (score >= level[window]) & (score <= wanted.high[window])
        window, place, score = window[inside], place[inside], score[inside]
        ended = (level <= floor) | (level < -scale[anchor])
        full = is_open & ((np.bincount(window, minlength=len(anchor)) >= k) | ended)
        done = full[window]
        best = np.flatnonzero(done)[best_of(k, window[done], score[done], ids[place[done]])]
        out.append((window[best], place[best], score[best]))
        open_ = np.flatnonzero(is_open & ~full)
        level = np.maximum(level - step, floor)
        step = 2 * step
    return tuple(np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def _search(index: DataFrame, wanted: Windows, k: int, same: bool, block: int = 4096, slab: int = 64) -> DataFrame:
    """The k best stored vectors of each window and task: window (slot), row (other), vec_id and score.

    A task compares a ``block`` of vectors with a ``slab`` of anchors at a time, which bounds its memory.
    """
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        known = np.full(len(wanted.low), LONG.min)
        best = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            for start in range(0, len(batch), block):
                part = batch.slice(start, block)
                row, ids, label = (part.column(c).to_numpy() for c in ("row", "vec_id", "label"))
                threshold = ThresholdIndex(as_matrix(part.column("embedding"), wanted.vectors.shape[1]))
                found = [best]
                for held, some in wanted.slabs(slab):
                    window, place, score = fill_windows(threshold, row, ids, label, some, k, same, known[held])
                    found.append((window + held.start, row[place], ids[place], score))
                best = [np.concatenate(c) for c in zip(*found)]
                kept = best_of(k, best[0], best[3], best[2])
                best = [c[kept] for c in best]
                last = np.flatnonzero(np.bincount(best[0], minlength=len(known)) >= k)
                known[last] = best[3][np.searchsorted(best[0], last, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in best], ["slot", "other", "vec_id", "score"])

    return index.select("row", "vec_id", "label", "embedding").mapInArrow(search, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id", "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, group: int = 10_000) -> DataFrame:
    """For each anchor and positive, the best vectors of other labels in a window below the positive's score.

    ``vectors`` has vec_id, label and embedding; other columns are ignored. Components x
    count as floor(256 * x), and scores are integer inner products. Anchors are the rows
    whose vec_id is divisible by ``every``; their positives are the ``positives`` best other
    rows of the same label. The window goes from ``low`` to ``high`` percent of the positive's
    score. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows with a null vec_id, label or vector, or with a component that is null
    or not finite, take no part. Shorter vectors count as ending in zeros. Repeated rows are
    vectors of their own: each is an anchor, a positive and a negative like any other.

    ``group`` anchors at a time are taken past all vectors, which are stored once and not moved.
    """
    spark = vectors.sparkSession
    index = stored_vectors(vectors, "label")
    width = index.agg(F.max(F.size("embedding"))).first()[0] or 1
    path = fresh_dir(spark, "negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for anchors in query_groups(index.where(F.col("vec_id") % every == 0), group):
        row, ids, label = (anchors.column(c).to_numpy() for c in ("row", "vec_id", "label"))
        matrix = as_matrix(anchors.column("embedding"), width)
        one = np.ones(len(row), np.int64)
        best = _ranked(_search(index, Windows(row, label, matrix, one, one * LONG.min, one * LONG.max), positives, True),
                       positives).select("slot", "vec_id", "score").orderBy("slot", "rank").toPandas()
        of, positive, score = (best[c].to_numpy() for c in ("slot", "vec_id", "score"))
        # Whole numbers of any size, then cut to what a score can be.
        bounds = [(-(-low * int(s) // 100), high * int(s) // 100) for s in score]
        lows, highs = np.array(bounds, object).reshape(-1, 2).clip(LONG.min, LONG.max).astype(np.int64).T
        count = np.bincount(of, minlength=len(row))
        found = _ranked(_search(index, Windows(row, label, matrix, count, lows, highs), negatives, False), negatives)
        pairs = spark.createDataFrame(pa.table({
            "pair": np.arange(len(of)), "anchor_id": ids[of], "positive_id": positive, "positive_score": score}))
        found.join(pairs, F.col("slot") == F.col("pair")).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
