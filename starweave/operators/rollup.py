"""Rollup tables: pre-aggregated time series stored as month segments.

A rollup keeps one row per time bucket and distinct tuple of dimensions, with
summed metrics. It is built once with a single ``groupBy`` (partial aggregates
in every task, one shuffle) and then answers time-series, group-by and
metadata queries by re-aggregating its stored metrics. Counts stay exact; sums
of money are doubles, so their last digits may depend on the order of adding.

Storage is plain Parquet, one folder per segment (``segment=YYYY-MM``):

* ``write_segments`` refuses to touch a folder that already holds segments
  unless ``replace`` is asked; with ``replace`` it overwrites only the
  segments present in the new rows (dynamic partition overwrite), keeping the
  others. Files are committed by Spark's output committer, so a stopped run
  leaves no half-written segment, and rerunning with ``replace`` converges
  to the same segments.
* Rows are rebalanced on the segment before the write: adaptive execution
  splits a busy month over several tasks and packs small months together,
  without a sampling pass over the input.
* ``assign_shards`` splits each segment into numbered shards of at most a
  target row count, without ranking any segment inside a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.dates import in_intervals, segment_of, to_pydate
from starweave.operators.flatten import joins_in_place
from starweave.operators.ordering import with_position
from starweave.workspace import list_subfolders, shuffles_freed

SEGMENT = "segment"


class SegmentsExistError(FileExistsError):
    """A rollup folder already holds segments and replacing was not asked for."""


def build(df: DataFrame, time: Column, time_name: str, dimensions: Sequence[str],
          metrics: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Group ``df`` by a time bucket and dimensions and compute the metrics.

    ``time`` is the bucket expression (a day, an exact instant, ...), ``where``
    an optional row filter such as an interval. Null dimensions form their own
    groups.
    """
    src = df.where(where) if where is not None else df
    return src.groupBy(time.alias(time_name), *dimensions).agg(
        *[expr.alias(name) for name, expr in metrics.items()])


def with_segment(df: DataFrame, time_col: str, segment_fn: Callable[[Column], Column] = segment_of) -> DataFrame:
    return df.withColumn(SEGMENT, segment_fn(F.col(time_col)))


def existing_segments(spark: SparkSession, path: str) -> list[str]:
    """Segment names already stored under ``path``."""
    prefix = f"{SEGMENT}="
    return [n[len(prefix):] for n in list_subfolders(spark, path) if n.startswith(prefix)]


def write_segments(df: DataFrame, path: str, time_col: str, replace: bool = False,
                   segment_fn: Callable[[Column], Column] = segment_of,
                   max_rows_per_file: int | None = None, placed: bool = False) -> None:
    """Store a rollup under ``path`` with one folder per segment of ``time_col``.

    Raises ``SegmentsExistError`` before writing anything when ``path`` already
    holds segments and ``replace`` is false. With ``replace``, only segments
    present in ``df`` are overwritten. ``placed`` rows lie together by segment
    already and are written where they are.
    """
    spark = df.sparkSession
    present = existing_segments(spark, path)
    if present and not replace:
        raise SegmentsExistError(f"{path} already holds {len(present)} segments; pass replace=True to overwrite")
    laid = with_segment(df, time_col, segment_fn)
    if not placed:
        laid = laid.hint("rebalance", SEGMENT)
    w = (laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").partitionBy(SEGMENT))
    if max_rows_per_file:
        w = w.option("maxRecordsPerFile", str(max_rows_per_file))
    with joins_in_place(spark), shuffles_freed(spark):
        w.parquet(path)


def read_segments(spark: SparkSession, path: str, schema: T.StructType,
                  segments: Sequence[str] | None = None) -> DataFrame:
    """Read a stored rollup; ``segment`` comes back as text. With ``segments``
    only those folders are read."""
    full = T.StructType(list(schema.fields) + [T.StructField(SEGMENT, T.StringType(), True)])
    df = spark.read.schema(full).parquet(path)
    if segments is not None:
        df = df.where(F.col(SEGMENT).isin(list(segments)))
    return df


def assign_shards(df: DataFrame, segment_col: str, key_cols: Sequence[str], target: int,
                  shard_col: str = "shard") -> DataFrame:
    """Number the shards of each segment so none holds more than ``target`` rows.

    A segment of ``n`` rows gets ``ceil(n / target)`` shards (one when
    ``target`` is 0). Segments within the target are one shard, numbered 0.
    Rows of larger segments are ordered within their segment by a hash of the
    key columns (then the keys themselves), and consecutive runs of ``target``
    rows form a shard, so rows with equal keys are adjacent and the split is
    repeatable. The ordering is a distributed sort of the oversized segments
    only; no segment is ranked inside one task. The per-segment row counts
    (one row per segment) decide which segments need it.
    """
    if target <= 0:
        return df.withColumn(shard_col, F.lit(0))
    sizes = df.groupBy(segment_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target)
    oversized = [r[0] for r in sizes.select(segment_col).collect()]
    if not oversized:
        return df.withColumn(shard_col, F.lit(0))
    is_big = F.col(segment_col).isin(oversized)
    small = df.where(~is_big | F.col(segment_col).isNull()).withColumn(shard_col, F.lit(0))
    big = df.where(is_big)
    keyed = big.withColumn("_h", F.xxhash64(*[F.col(c) for c in key_cols]))
    order = [F.col(segment_col).asc_nulls_first(), F.col("_h").asc()] + [F.col(c).asc_nulls_first() for c in key_cols]
    positioned = with_position(keyed, order, "_pos")
    firsts = positioned.groupBy(segment_col).agg(F.min("_pos").alias("_first"))
    joined = positioned.join(F.broadcast(firsts), segment_col, "inner")
    shard = F.floor((F.col("_pos") - F.col("_first")) / F.lit(target)).cast("int")
    return small.unionByName(joined.select(*df.columns, shard.alias(shard_col)))


def write_shards(stored: DataFrame, path: str, key_cols: Sequence[str], target: int, shard_col: str = "shard") -> None:
    """Write each shard of a stored rollup as its own file in ``segment=../shard=..``.

    A segment within the target is one shard: a task reads its files and writes them as
    one, so only the rows of larger segments are moved. The list of segments, one row per
    month, is read first.
    """
    sizes = stored.groupBy(SEGMENT).agg(F.count(F.lit(1)).alias("n")).collect()
    whole = [r[SEGMENT] for r in sizes if target <= 0 or r["n"] <= target]
    shards = [stored.where(F.col(SEGMENT) == s).coalesce(1).withColumn(shard_col, F.lit(0)) for s in whole]
    if len(whole) < len(sizes) or not sizes:
        larger = assign_shards(stored.where(~F.col(SEGMENT).isin(whole)), SEGMENT, key_cols, target, shard_col)
        shards.append(larger.repartition(SEGMENT, shard_col))
    with shuffles_freed(stored.sparkSession):
        (reduce(DataFrame.union, shards).write.mode("errorifexists").option("compression", "zstd")
         .partitionBy(SEGMENT, shard_col).parquet(path))


# --------------------------------------------------------------------------- queries

def within(rollup: DataFrame, time_col: str, intervals: Sequence[tuple]) -> DataFrame:
    """Rows in half-open intervals of days. Of a stored rollup, only segments that can hold them are read.

    Segment names begin with the month, so they compare with dates as text.
    """
    kept = rollup.where(in_intervals(time_col, intervals))
    if SEGMENT not in rollup.columns:
        return kept
    read = F.lit(False)
    for start, end in intervals:
        last = to_pydate(end) - dt.timedelta(days=1)
        read = read | F.col(SEGMENT).between(to_pydate(start).isoformat()[:7], last.isoformat())
    return kept.where(read)


def timeseries(rollup: DataFrame, time_col: str, bucket: Callable[[Column], Column],
               aggregations: Mapping[str, Column], intervals: Sequence[tuple] | None = None) -> DataFrame:
    """Metrics per time bucket with no dimensions, over half-open intervals.

    A row in overlapping intervals counts once. Buckets with no rows are absent.
    """
    src = within(rollup, time_col, intervals) if intervals else rollup
    return (src.groupBy(bucket(F.col(time_col)).alias("bucket"))
               .agg(*[e.alias(n) for n, e in aggregations.items()])
               .orderBy("bucket"))


def group_by(rollup: DataFrame, time_col: str, *, intervals: Sequence[tuple] | None = None,
             where: Column | None = None, bucket: Callable[[Column], Column] | None = None,
             dimensions: Sequence[Column | str] = (), aggregations: Mapping[str, Column],
             post: Mapping[str, Column] | None = None, order: Sequence[Column] = (),
             limit: int | None = None, output: Sequence[str] | None = None) -> DataFrame:
    """Interval, filter, grouping by time bucket and dimensions, aggregates,
    post-aggregates, sort and limit, applied in that order."""
    src = within(rollup, time_col, intervals) if intervals else rollup
    if where is not None:
        src = src.where(where)
    keys = ([bucket(F.col(time_col)).alias("bucket")] if bucket else []) + [
        F.col(d) if isinstance(d, str) else d for d in dimensions]
    out = src.groupBy(*keys).agg(*[e.alias(n) for n, e in aggregations.items()])
    for name, expr in (post or {}).items():
        out = out.withColumn(name, expr)
    if order:
        out = out.orderBy(*order)
    if limit is not None:
        out = out.limit(limit)
    if output:
        out = out.select(*output)
    return out


def freshness(rollup: DataFrame, time: Column) -> DataFrame:
    """Earliest and latest time held by a rollup; nulls when it is empty."""
    return rollup.agg(F.min(time).alias("min_time"), F.max(time).alias("max_time"))


def profile(rollup: DataFrame, segment: Column, columns: Sequence[str] | None = None,
            merged_name: str = "merged") -> DataFrame:
    """Column profile per segment plus one merged set over the whole rollup:
    type, rows, nulls and estimated distinct values.

    One pass makes a sketch of each column and segment; the merged estimates come
    from the union of these sketches. Their standard error is 0.8 percent.
    """
    cols = list(columns or rollup.columns)
    types = {f.name: f.dataType.simpleString() for f in rollup.schema.fields}
    sketch = lambda c: F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), 14)
    grouped = rollup.groupBy(segment.alias("_seg")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("type"), F.count_if(F.col(c).isNull()).alias("nulls"),
                   sketch(c).alias("sketch")).alias(f"_c{i}") for i, c in enumerate(cols)])
    each = grouped.select("_seg", "rows", F.inline(F.array(*[f"_c{i}" for i in range(len(cols))])))
    return (each.withColumn("segment", F.explode(F.array("_seg", F.lit(merged_name))))
            .groupBy("segment", "column", "type")
            .agg(F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cardinality"))
            .select("segment", "column", "type", "rows", "nulls", "cardinality"))
