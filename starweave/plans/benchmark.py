"""Repeated timing of the four slice reports on a cached working set.

The working set is the flat table narrowed to the columns the slices read,
with ship year and month added, persisted once (memory, spilling to disk) and
materialized before the first round. Every round runs each slice to
completion and records its wall time and row count. The slices themselves
run on the executors; only their few result rows reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.plans import reports, slices
from starweave.sources.month_layout import with_ship_month

# Columns the four slices read.
WORKING_SET_COLUMNS = [
    "o_orderkey", "l_returnflag", "l_linestatus", "l_shipdate", "l_extendedprice", "ps_supplycost",
    "ps_availqty", "s_nation", "c_nation", "p_type",
]

SLICES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "slice_basic": reports.slice_basic,
    "slice_nation_pair": slices.nation_pair_slice,
    "slice_ship_range": slices.ship_range_slice,
    "slice_type_nation_range": slices.type_nation_range_slice,
}

TIMINGS_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()), T.StructField("query", T.StringType()),
    T.StructField("seconds", T.DoubleType()), T.StructField("rows", T.LongType()),
])


def working_set(flat: DataFrame) -> DataFrame:
    """The narrowed, persisted flat table the slices run on."""
    ws = with_ship_month(flat.select(*WORKING_SET_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    ws.count()
    return ws


def run_rounds(spark: SparkSession, base_dir: str, rounds: int = 3) -> DataFrame:
    """Timings of every slice for ``rounds`` rounds, as (round, query, seconds, rows)."""
    ws = working_set(reports.flat_from(spark, base_dir))
    out = []
    try:
        for r in range(1, rounds + 1):
            for name, report in SLICES.items():
                start = time.perf_counter()
                n = len(report(ws).collect())
                out.append((r, name, time.perf_counter() - start, n))
    finally:
        ws.unpersist()
    return spark.createDataFrame(out, TIMINGS_SCHEMA)


def run_rounds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_rounds(spark, base_dir)


def summarize_rounds(spark: SparkSession, base_dir: str, rounds: int = 6) -> DataFrame:
    """Average, shortest and longest time of each slice over ``rounds`` rounds, in milliseconds."""
    ms = F.col("seconds") * 1000
    return run_rounds(spark, base_dir, rounds).groupBy("query").agg(
        F.count(F.lit(1)).cast("int").alias("rounds"), F.max("rows").alias("result_rows"),
        F.avg(ms).alias("avg_ms"), F.min(ms).alias("min_ms"), F.max(ms).alias("max_ms"))


def summarize_rounds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarize_rounds(spark, base_dir)
