"""Values that the tables may hold but seldom do: extreme numbers, line breaks, odd feed records."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starweave.functions import measures as M
from starweave.plans import reports
from starweave.functions.measures import truncated_long_sum


def test_measures_keep_large_small_and_missing_numbers(spark):
    prices, discount = [2e14, 0.00004, 3.5], 0.07004
    rows = spark.createDataFrame([(p, discount, 0.02) for p in prices], "l_extendedprice double, l_discount double, l_tax double")
    got = rows.agg(M.sum_money("l_extendedprice"), M.sum_of(M.charge()), M.mean("l_extendedprice")).first()
    want = [sum(prices), sum(p * (1 - discount) * 1.02 for p in prices), sum(prices) / 3]
    assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got, want))
    assert rows.where("l_extendedprice < 1").agg(M.sum_money("l_extendedprice")).first()[0] == 0.00004
    assert math.isnan(rows.select(F.lit(float("nan")).alias("x")).agg(M.sum_money("x")).first()[0])


def test_discount_band_includes_its_bounds_only(spark):
    rows = spark.createDataFrame([(100.0, d, 1.0, "1994-02-01") for d in (0.05, 0.07, 0.07004, 0.0499)],
                                 "l_extendedprice double, l_discount double, l_quantity double, l_shipdate string")
    assert math.isclose(reports.revenue_change(rows).first()[0], 12.0)


def test_values_without_a_whole_number_are_left_out_of_whole_sums(spark):
    rows = spark.createDataFrame([(2.9,), (-1.5,), (float("nan"),), (float("inf"),), (None,)], "v double")
    assert rows.select(truncated_long_sum("v")).first()[0] == 1
