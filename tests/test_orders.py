"""Reports per order, and the tables stored side by side for them."""

from __future__ import annotations

import pytest

from starweave.plans import orders as O

from oracle import assert_matches

CASES = [(O.fulfilment_job, O.FULFILMENT_SQL, False), (O.large_orders_job, O.LARGE_ORDERS_SQL, True)]


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, folder, job, sql, ordered):
    base = request.getfixturevalue(folder)
    assert assert_matches(job(spark, base), sql, base, ordered=ordered)


def test_stored_tables_are_joined_without_a_shuffle(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = O.fulfilment_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
