"""The day rollup, its storage and the reports answered from it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starweave.operators import rollup as R
from starweave.plans import fact_rollup as FR
from starweave.plans.reports import flat_from
from starweave.workspace import fresh_dir
from tests.oracle import assert_matches, duck

CASES = [
    (FR.fact_rollup_job, FR.FACT_ROLLUP_SQL, False),
    (FR.rollup_pricing_summary_job, FR.ROLLUP_PRICING_SUMMARY_SQL, True),
    (FR.rollup_pricing_monthly_job, FR.ROLLUP_PRICING_MONTHLY_SQL, True),
    (FR.rollup_shipping_priority_job, FR.ROLLUP_SHIPPING_PRIORITY_SQL, True),
    (FR.rollup_order_totals_job, FR.ROLLUP_ORDER_TOTALS_SQL, False),
    (FR.rollup_timeseries_job, FR.ROLLUP_TIMESERIES_SQL, True),
    (FR.rollup_region_years_job, FR.ROLLUP_REGION_YEARS_SQL, True),
    (FR.rollup_freshness_job, FR.ROLLUP_FRESHNESS_SQL, False),
    (FR.rollup_reaggregate_job, FR.ROLLUP_REAGGREGATE_SQL, False),
    (FR.commit_year_summary_job, FR.COMMIT_YEAR_SUMMARY_SQL, True),
    (FR.reconcile_pricing_job, FR.RECONCILE_PRICING_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_reference(spark, sf01, job, sql, ordered):
    rows = assert_matches(job(spark, sf01), sql, sf01, ordered=ordered)
    assert rows


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_reference_on_dirty_rows(spark, odd_dir, job, sql, ordered):
    assert_matches(job(spark, odd_dir), sql, odd_dir, ordered=ordered)


def test_count_law_and_interval(spark, sf01):
    rollup = FR.ingest_fact_rollup(spark, sf01)
    total = rollup.agg(F.sum("count")).first()[0]
    _, ref = duck(FR.with_rollup("SELECT sum(count) FROM rollup"), sf01)
    assert total == ref[0][0]
    lo, hi = rollup.agg(F.min("day"), F.max("day")).first()
    assert str(lo) >= "1993-01-01" and str(hi) < "1997-12-31"


def test_order_cardinality_within_two_percent(spark, sf01):
    est = {(r.l_returnflag, r.l_linestatus): (r.rows, r.count_order)
           for r in FR.order_cardinality_job(spark, sf01).collect()}
    _, exact = duck(FR.with_rollup(
        "SELECT l_returnflag, l_linestatus, sum(count), count(DISTINCT o_orderkey) FROM rollup GROUP BY 1, 2"), sf01)
    assert len(est) == len(exact)
    for f, s, rows, distinct in exact:
        got_rows, got = est[(f, s)]
        assert got_rows == rows
        assert abs(got - distinct) <= 0.02 * distinct


def test_profile_exact_counts_and_close_cardinality(spark, sf01):
    prof = FR.rollup_profile_job(spark, sf01).collect()
    by = {(r.segment, r.column): r for r in prof}
    segs = {r.segment for r in prof}
    assert "merged" in segs
    _, exact = duck(FR.with_rollup(
        "SELECT strftime(day, '%Y-%m') AS seg, count(*), count(c_comment), count(DISTINCT c_comment), "
        "count(DISTINCT o_orderkey) FROM rollup GROUP BY 1"), sf01)
    assert len(segs) == len(exact) + 1
    for seg, rows, nn, cd, orders in exact:
        r = by[(seg, "c_comment")]
        assert r.rows == rows and r.nulls == rows - nn and r.type == "string"
        assert abs(r.cardinality - cd) <= 0.05 * cd
        assert abs(by[(seg, "o_orderkey")].cardinality - orders) <= 0.05 * orders
    assert by[("merged", "count")].type == "bigint"


@pytest.mark.parametrize("pick", ["below_every_segment", "median_segment"])
def test_shards_respect_target_and_cover_every_row(spark, sf001, pick):
    flat = flat_from(spark, sf001)
    rollup = R.with_segment(FR.build_fact_rollup(flat), "day")
    sizes = {r.segment: r.n for r in rollup.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).collect()}
    target = 7 if pick == "below_every_segment" else sorted(sizes.values())[len(sizes) // 2]
    assert pick == "below_every_segment" or min(sizes.values()) <= target < max(sizes.values())
    sharded = R.assign_shards(rollup, "segment", ["day"] + FR.FACT_DIMENSIONS, target)
    counts = sharded.groupBy("segment", "shard").agg(F.count(F.lit(1)).alias("rows")).collect()
    per_seg: dict[str, list] = {}
    for r in counts:
        assert 0 < r.rows <= target
        per_seg.setdefault(r.segment, []).append(r.shard)
    for seg, n in sizes.items():
        assert sorted(per_seg[seg]) == list(range(-(-n // target)))
    assert sum(r.rows for r in counts) == sum(sizes.values())


def test_shard_job_writes_one_file_per_shard(spark, sf001):
    out = fresh_dir(spark, "test-shards")
    rows = FR.shard_rollup(spark, sf001, target=10, path=out).collect()
    assert all(0 < r.rows <= 10 for r in rows)
    files = spark.read.parquet(out).select(F.input_file_name().alias("f"), "segment", "shard").distinct()
    per = files.groupBy("segment", "shard").agg(F.countDistinct("f").alias("n")).collect()
    assert per and all(r.n == 1 for r in per)


def test_segments_refuse_second_write_and_replace_only_new_months(spark, sf001):
    rollup = FR.build_fact_rollup(flat_from(spark, sf001))
    path = fresh_dir(spark, "test-segments")
    R.write_segments(rollup, path, "day")
    before = R.read_segments(spark, path, rollup.schema)
    n_all = before.count()
    with pytest.raises(R.SegmentsExistError):
        R.write_segments(rollup, path, "day")
    assert R.read_segments(spark, path, rollup.schema).count() == n_all
    one_month = rollup.where(F.date_format("day", "yyyy-MM") == "1995-06")
    n_month = one_month.count()
    changed = one_month.withColumn("count", F.col("count") * 2)
    R.write_segments(changed, path, "day", replace=True)
    after = R.read_segments(spark, path, rollup.schema)
    assert after.count() == n_all
    assert after.where("segment = '1995-06'").agg(F.sum("count")).first()[0] == \
        2 * one_month.agg(F.sum("count")).first()[0]
    assert after.where("segment <> '1995-06'").count() == n_all - n_month


def test_strict_build_fails_on_unreadable_ship_dates(spark, odd_dir):
    flat = flat_from(spark, odd_dir)
    with pytest.raises(ValueError):
        FR.build_fact_rollup(flat, strict=True)
    assert FR.build_fact_rollup(flat).count() > 0
