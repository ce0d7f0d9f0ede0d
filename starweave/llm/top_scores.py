"""Exact top-k inner products from an impact-ordered index.

The components of a block of vectors are its postings. They lie in segments by
quantised impact (the power of two of their size) and are applied score-at-a-time,
the largest impacts first, to many queries at once. After each segment the norm of
a vector's unread postings bounds what they can still add. Vectors whose highest
possible score is below the k-th best that a query is sure of are out, which is a
proof; the few possible members left are rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.vectors import LONG, as_matrix, best_of, exact_scores, query_groups, stored_vectors
from starweave.workspace import fresh_dir


class ImpactIndex:
    """The postings of a block of vectors in segments of falling impact, and the norms of what follows each segment."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        place, dimension = np.nonzero(vectors)
        value = vectors[place, dimension]
        impact = np.frexp(value)[1]
        order = np.argsort(-impact, kind="stable")
        starts = np.flatnonzero(np.diff(impact[order], prepend=LONG.max))
        self.segments = [(place[s], dimension[s], value[s]) for s in np.split(order, starts[1:])]
        squares = [np.bincount(p, v ** 2, len(vectors)) for p, _, v in self.segments]
        self.rests = np.sqrt(np.cumsum([np.zeros(len(vectors)), *squares[::-1]], axis=0)[::-1])

    def possible(self, queries: np.ndarray, own: np.ndarray, k: int, known: np.ndarray,
                 few: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
        """Places of queries and vectors that may be among the query's k best; surely none is missing.

        ``own`` marks the pairs of a query and itself, and ``known`` is a score that k vectors of
        other blocks reach. Reading ends when at most a share ``few`` of the pairs is still possible.
        """
        length = np.sqrt((queries ** 2).sum(1))[:, None]
        score = np.zeros((len(queries), len(self.vectors)))
        fresh = np.flatnonzero(known == LONG.min)
        for read, rest in enumerate(self.rests):
            if read:
                place, dimension, value = self.segments[read - 1]
                segment = np.zeros_like(self.vectors)
                segment[place, dimension] = value
                score += queries @ segment.T
            # The last terms cover rounding. Scores beyond a long count as its limits.
            slack = length * (rest + 1e-9 * self.rests[0]) + 0.5
            sure = known.astype(float)
            if len(fresh) and len(self.vectors) > k:
                lowest = np.where(own[fresh], -np.inf, score[fresh] - slack[fresh])
                sure[fresh] = np.partition(lowest, -k, axis=1)[:, -k].clip(LONG.min, LONG.max)
            left = ((score + slack).clip(LONG.min, LONG.max) >= sure[:, None]) & ~own
            if left.mean() <= few:
                break
        return np.nonzero(left)


def _search(index: DataFrame, queries: pa.Table, width: int, k: int, block: int, slab: int = 256) -> DataFrame:
    """The k best stored vectors of each query and task: query (its row), query_id, vec_id and score.

    A task compares a ``block`` of vectors with a ``slab`` of queries at a time, which bounds its memory.
    """
    asked = [queries.column(c).to_numpy() for c in ("row", "vec_id")]
    shared = index.sparkSession.sparkContext.broadcast((*asked, as_matrix(queries.column("embedding"), width)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_row, query_id, matrix = shared.value
        known = np.full(len(matrix), LONG.min)
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for start in range(0, len(batch), block):
                part = batch.slice(start, block)
                row, ids = (part.column(c).to_numpy() for c in ("row", "vec_id"))
                postings = ImpactIndex(as_matrix(part.column("embedding"), width))
                found = [best]
                for first in range(0, len(matrix), slab):
                    some = slice(first, first + slab)
                    own = query_row[some, None] == row
                    query, place = postings.possible(matrix[some], own, k, known[some])
                    score = exact_scores(matrix[some], query, postings.vectors, place)
                    kept = best_of(k, query, score, ids[place])
                    found.append((query[kept] + first, ids[place[kept]], score[kept]))
                best = [np.concatenate(c) for c in zip(*found)]
                kept = best_of(k, best[0], best[2], best[1])
                best = [c[kept] for c in best]
                last = np.flatnonzero(np.bincount(best[0], minlength=len(known)) >= k)
                known[last] = best[2][np.searchsorted(best[0], last, "right") - 1]
        columns = (query_row[best[0]], query_id[best[0]], *best[1:])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["query", "query_id", "vec_id", "score"])

    return index.select("row", "vec_id", "embedding").mapInArrow(
        search, "query long, query_id long, vec_id long, score long")


def top_scores(vectors: DataFrame, every: int = 50, k: int = 5, block: int = 4096, group: int = 10_000) -> DataFrame:
    """The k highest integer inner products of each query with all other vectors.

    Queries are the rows of ``vectors`` (vec_id, embedding; other columns are ignored) whose
    vec_id is divisible by ``every``. Components x become floor(256 * x). Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id.

    Rows with a null vec_id or vector, or with a component that is null or not finite, take no
    part; shorter vectors count as ending in zeros. Repeated rows are vectors of their own: each
    is found like any other, and each query among them has its own k results.

    ``group`` queries at a time are taken past all vectors, which are stored once and not moved.
    """
    spark = vectors.sparkSession
    index = stored_vectors(vectors)
    width = index.agg(F.max(F.size("embedding"))).first()[0] or 1
    path, schema = fresh_dir(spark, "top-scores"), "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(path)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    for queries in query_groups(index.where(F.col("vec_id") % every == 0), group):
        (_search(index, queries, width, k, block).withColumn("rank", F.row_number().over(order))
         .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path)


def top_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return top_scores(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
