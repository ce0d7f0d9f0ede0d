"""Reports on suppliers, customers, lost lines and sessions, text rollups, stored parts and plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starweave.operators import rollup as R
from starweave.plans import benchmark, edits, reports
from starweave.plans import fact_rollup as FR
from starweave.workspace import fresh_dir
from tests.oracle import assert_same


def plan(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_stored_rollup_reads_only_needed_months(spark, sf001):
    path = fresh_dir(spark, "test-stored")
    FR.ingest_fact_rollup(spark, sf001, path=path)
    report = FR.rollup_pricing_monthly_job(spark, sf001, path)
    filters = [line for line in plan(report).splitlines() if "PartitionFilters" in line]
    assert filters and all("segment" in line and "1993-02-28" in line for line in filters)
    assert_same([tuple(r) for r in report.collect()],
                [tuple(r) for r in FR.rollup_pricing_monthly_job(spark, sf001).collect()], ordered=True)


@pytest.mark.parametrize("job", [
    reports.shipping_priority_job, reports.order_priority_job, reports.supplier_volume_job,
    reports.market_share_job, reports.returned_items_job])
def test_order_dates_reach_the_scan(spark, sf001, job):
    pushed = [line for line in plan(job(spark, sf001)).splitlines() if "PushedFilters" in line]
    assert any("LessThan" in line and "o_orderdate" in line for line in pushed)


def test_profile_is_close_to_exact_counts(spark, sf01):
    rollup = FR.ingest_fact_rollup(spark, sf01)
    got = {(r.segment, r.column): r for r in FR.rollup_profile(rollup).collect()}
    for name in ("o_orderkey", "p_type", "l_extendedprice", "c_nation", "l_comment"):
        exact = rollup.agg(F.count("*"), F.count(name), F.count_distinct(name)).first()
        row = got["merged", name]
        assert (row.rows, row.rows - row.nulls) == exact[:2] and abs(row.cardinality - exact[2]) <= 0.05 * exact[2]
    assert len(got) == 46 * (1 + rollup.select(R.SEGMENT).distinct().count())


def test_benchmark_summary_covers_every_round(spark, sf001):
    rows = benchmark.summarize_rounds(spark, sf001, rounds=2).collect()
    assert {r.query for r in rows} == set(benchmark.SLICES)
    assert all(r.rounds == 2 and 0 <= r.min_ms <= r.avg_ms <= r.max_ms for r in rows)


def test_waiting_suppliers_reduce_orders_before_the_shuffle(spark):
    """Repeated lines count once, and no step on lines needs a sort or keeps them whole until after the shuffle."""
    late, soon = ("1995-01-01", "1995-01-02"), ("1995-01-02", "1995-01-01")
    lines = spark.createDataFrame(
        [(1, 1, 7, *late), (1, 1, 7, *late), (1, 2, 7, *late), (1, 3, 8, *soon),  # 7 alone is late, with two lines
         (2, 1, 7, *late), (2, 2, 8, *late), (3, 1, 7, *late), (3, 2, 7, *soon), (3, 3, None, *soon),
         (4, 1, 8, *late), (4, 2, 9, None, "1995-01-01")],
        "l_orderkey long, l_linenumber int, l_suppkey long, l_commitdate string, l_receiptdate string")
    orders = spark.createDataFrame([(i, "F") for i in range(1, 5)], "o_orderkey long, o_orderstatus string")
    suppliers = spark.createDataFrame([(i, f"s{i}") for i in (7, 8, 9)], "s_suppkey long, s_name string")
    found = reports.waiting_suppliers(lines, orders, suppliers)
    assert [tuple(r) for r in found.collect()] == [(7, "s7", 2), (8, "s8", 1)]
    assert "SortAggregate" not in plan(found) and "REPARTITION" not in plan(found)
