"""Integer vectors, stored once, and bounded groups of queries that are taken past them.

The vectors stay where they are stored: each task reads its share of them once for a
group of queries, keeps the best it has seen for each query and returns only those.
A group has a fixed number of queries, so neither the driver nor a task ever holds more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.workspace import fresh_dir

LONG = np.iinfo(np.int64)


def stored_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """The usable rows of ``vectors``, stored with a number of their own as ``row``.

    A row is usable if vec_id and ``columns`` are not null and embedding holds neither
    nulls nor values that are not finite. Repeated rows get different numbers.
    """
    spark = vectors.sparkSession
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    for name in ("vec_id", *columns):
        usable = usable & F.col(name).isNotNull()
    path = fresh_dir(spark, "vectors")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (vectors.where(usable).select("vec_id", *columns, F.col("embedding").cast("array<double>").alias("embedding"))
     .repartition(parts).withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    return spark.read.parquet(path)


def query_groups(queries: DataFrame, size: int) -> Iterator[pa.Table]:
    """The queries in groups of about ``size`` rows."""
    groups = -(-queries.count() // size)
    for group in range(groups):
        yield queries.where(F.pmod(F.xxhash64("row"), F.lit(groups)) == group).toArrow()


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Lists of components x as rows of floor(256 * x), filled with zeros or cut to ``width``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), int(max(width or 0, sizes.max(initial=1)))))
    out[np.arange(out.shape[1])[None] < sizes[:, None]] = np.floor(256 * lists.flatten().to_numpy())
    return out[:, :width]


def exact_scores(one: np.ndarray, at: np.ndarray, other: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Inner products of row ``at`` of one integer matrix and row ``by`` of another, pair by pair.

    Those beyond a long are held at its limits.
    """
    out = np.empty(len(at), np.int64)
    simple = np.abs(one).max(initial=0) * np.abs(other).max(initial=0) * one.shape[1] < 2.0 ** 53
    for start in range(0, len(at), 16384):
        part = slice(start, start + 16384)
        x, y = one[at[part]], other[by[part]]
        out[part] = np.einsum("ij,ij->i", x, y) if simple else [
            min(max(sum(int(a) * int(b) for a, b in zip(*pair)), LONG.min), LONG.max) for pair in zip(x, y)]
    return out


def best_of(k: int, key: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Where the k entries of each key with the highest score are, by key and rank; ties go to the smaller id."""
    order = np.lexsort((ids, ~score, key))
    ranked = key[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
