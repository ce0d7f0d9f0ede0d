"""Counts and quantiles from stored summaries, against the rows they stand for."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from starweave.plans import summaries as S
from starweave.workspace import fresh_dir

from oracle import assert_matches, duck


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_distinct_keys_per_window_are_exact(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert len(assert_matches(S.distinct_by_window_job(spark, base), S.DISTINCT_BY_WINDOW_SQL, base)) == 180


def test_windows_read_stored_bitmaps_only(spark):
    # Made-up rows: an order shipped in two months, keys far apart, negative and repeated, and unusable dates.
    rows = [(1, 5, "1993-01-31"), (1, 5, "1993-02-01"), (1 << 40, 5, "1993-02-01"), (-7, 6, "1993-02-02"),
            (-7, 6, "1993-02-02"), (8, 9, None), (8, 9, "1993-02-30"), (8, 9, "1992-12-31"), (3, 1, "1997-12-31")]
    path = fresh_dir(spark, "test-bitmaps")
    S.key_bitmaps(spark.createDataFrame(rows, "o_orderkey long, o_custkey long, l_shipdate string")).write.parquet(path)
    got = {(r.month, r.window_months): (r.orders, r.customers) for r in S.distinct_by_window_job(spark, "", path).collect()}
    assert len(got) == 180
    assert got["1993-01", 1] == (1, 1) and got["1993-02", 1] == (3, 2) and got["1993-02", 3] == (3, 2)
    assert got["1993-03", 1] == (0, 0) and got["1993-12", 12] == (3, 2) and got["1994-01", 12] == (3, 2)
    assert got["1994-02", 12] == (0, 0) == got["1997-12", 1]


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_price_quantiles_keep_their_rank(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, rows = duck(S.with_flat(f"""SELECT strftime({S.sql_date('l_shipdate')}, '%Y-%m'), l_extendedprice FROM flat
        WHERE {S.sql_date('l_shipdate')} >= DATE '1993-01-01' AND {S.sql_date('l_shipdate')} < DATE '1997-12-31'
          AND NOT isnan(l_extendedprice)"""), base)
    prices = defaultdict(list)
    for segment, price in rows:
        prices[segment].append(price)
        prices["all"].append(price)
    got = S.price_quantiles_job(spark, base).collect()
    assert len(got) == 5 * len(prices)
    for row in got:
        held = prices[row.segment]
        held.sort()
        assert row.rows == len(held)
        assert bisect.bisect_left(held, row.price) <= (row.q + 0.01) * len(held)
        assert bisect.bisect_right(held, row.price) >= (row.q - 0.01) * len(held)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_returning_customers(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches(S.customer_overlap_job(spark, base), S.CUSTOMER_OVERLAP_SQL, base)
    assert S.customer_overlap(S.customer_sketches(spark.read.parquet(f"{base}/purchase.parquet").limit(0))).count() == 0
