"""Aggregates, filters, calendar queries and star-wide jobs against DuckDB."""

from __future__ import annotations

import pytest
from starweave.plans import calendar as C
from tests.oracle import assert_matches


@pytest.mark.parametrize("grain,sql_bucket", [
    ("all", "NULL::TIMESTAMP"),
    ("none", "{d}::TIMESTAMP"),
    ("day", "{d}::TIMESTAMP"),
    ("month", "date_trunc('month', {d})::TIMESTAMP"),
    ("year", "date_trunc('year', {d})::TIMESTAMP"),
])
def test_every_bucket_grain(spark, sf001, grain, sql_bucket):
    from starweave.plans.reference_sql import sql_date

    d = sql_date("l_shipdate")
    sql = (f"SELECT {sql_bucket.format(d=d)} AS bucket, count(*) AS lines, sum(l_extendedprice) AS price "
           f"FROM order_line WHERE {d} IS NOT NULL GROUP BY 1 ORDER BY 1")
    lines = spark.read.parquet(f"{sf001}/order_line.parquet")
    assert_matches(C.lines_by_bucket(lines, grain), sql, sf001, ordered=True)
