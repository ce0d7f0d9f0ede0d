"""Physical plan properties: what a report's plan must and must not contain."""

from __future__ import annotations

import pytest

from starweave.plans import aggregates as A
from starweave.plans import edits as E
from starweave.plans import reports as R

REPORTS = [R.pricing_summary_job, R.shipping_priority_job, R.order_priority_job, R.supplier_volume_job,
           R.revenue_change_job, R.volume_shipping_job, R.market_share_job, R.product_profit_job,
           R.returned_items_job, R.slice_basic_job, R.derived_table_slice_job, R.promo_revenue_share_job,
           A.distinct_per_ship_year_job, A.top_customers_job, E.top_pages_job, E.distinct_records_job]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_python_rows_and_no_cartesian_product(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan]


def test_top_k_is_fused_with_its_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(R.shipping_priority_job(spark, sf001))
    assert "TakeOrderedAndProject" in plan_of(A.top_customers_job(spark, sf001))


def test_ship_date_bounds_reach_the_line_scan(spark, sf001):
    plan = plan_of(R.pricing_summary_job(spark, sf001))
    scan = next(line for line in plan.splitlines() if "order_line.parquet" in line)
    assert "LessThanOrEqual(l_shipdate,1998-09-02)" in scan


def test_line_table_is_shuffled_twice_when_nothing_is_broadcast(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(R.flat_from(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    line_shuffles = [ln for ln in plan.splitlines() if "Exchange hashpartitioning(l_" in ln]
    assert len(line_shuffles) == 2
    assert "l_partkey" in line_shuffles[0] + line_shuffles[1] and "l_orderkey" in line_shuffles[0] + line_shuffles[1]
