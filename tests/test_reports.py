"""Flat-table reports against their DuckDB reference queries."""

from __future__ import annotations

import pytest

from starweave.plans import reports as R
from tests.oracle import assert_matches

CASES = [
    (R.pricing_summary_job, R.PRICING_SUMMARY_SQL, True),
    (R.shipping_priority_job, R.SHIPPING_PRIORITY_SQL, True),
    (R.order_priority_job, R.ORDER_PRIORITY_SQL, True),
    (R.supplier_volume_job, R.SUPPLIER_VOLUME_SQL, True),
    (R.revenue_change_job, R.REVENUE_CHANGE_SQL, False),
    (R.volume_shipping_job, R.VOLUME_SHIPPING_SQL, True),
    (R.market_share_job, R.MARKET_SHARE_SQL, True),
    (R.product_profit_job, R.PRODUCT_PROFIT_SQL, True),
    (R.returned_items_job, R.RETURNED_ITEMS_SQL, False),
    (R.slice_basic_job, R.SLICE_BASIC_SQL, False),
    (R.derived_table_slice_job, R.DERIVED_TABLE_SLICE_SQL, False),
    (R.promo_revenue_share_job, R.PROMO_REVENUE_SHARE_SQL, True),
    (R.line_measures_job, R.LINE_MEASURES_SQL, False),
    (R.supplier_volume_skew_job, R.SUPPLIER_VOLUME_SKEW_SQL, True),
]


# Reports whose classic parameters may select nothing in a small sample.
SPARSE_AT_SMALL_SCALE = {R.market_share_job, R.derived_table_slice_job}


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, sf01, job, sql, ordered):
    rows = assert_matches(job(spark, sf01), sql, sf01, ordered=ordered)
    assert rows or job in SPARSE_AT_SMALL_SCALE


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_on_dirty_rows(spark, odd_dir, job, sql, ordered):
    assert_matches(job(spark, odd_dir), sql, odd_dir, ordered=ordered)


def test_returned_items_sorted_by_revenue(spark, sf01):
    rows = R.returned_items_job(spark, sf01).collect()
    revs = [r.revenue for r in rows]
    assert revs == sorted(revs, reverse=True)


def test_revenue_change_band_is_inclusive(spark):
    # Made-up lines: discounts at and around both band edges, quantity at the bound.
    rows = [
        ("1994-03-01", 0.05, 10.0, 100.0), ("1994-03-01", 0.07, 10.0, 100.0),
        ("1994-03-01", 0.04, 10.0, 100.0), ("1994-03-01", 0.08, 10.0, 100.0),
        ("1994-03-01", 0.06, 24.0, 100.0), ("1995-01-01", 0.06, 1.0, 100.0),
        (None, 0.06, 1.0, 100.0), ("1994-02-30", 0.06, 1.0, 100.0),
    ]
    flat = spark.createDataFrame(rows, "l_shipdate string, l_discount double, l_quantity double, "
                                       "l_extendedprice double")
    (rev,) = R.revenue_change(flat).collect()[0]
    assert rev == pytest.approx(100 * 0.05 + 100 * 0.07)
