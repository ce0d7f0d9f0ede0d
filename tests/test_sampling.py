"""Weighted samples: their size, their rows, and the sums they estimate."""

from __future__ import annotations

from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import functions as F

from starweave.operators.sampling import merge_samples, weighted_sample
from starweave.plans.reports import flat_from
from starweave.plans.summaries import price_sample_job

# Made up: a few dear rows, many cheap ones, one row repeated 200 times, and rows without a usable price.
ROWS = ([(i, None if i % 3 else "a", float(1 + i % 7)) for i in range(300)] + [(-1, "a", 5.0)] * 200
        + [(900 + i, None, 400.0 * i) for i in range(1, 4)])
UNUSABLE = [(1, "a", None), (2, "a", 0.0), (3, "a", -5.0), (4, "a", float("nan")), (5, "a", float("inf"))]
SCHEMA = "id long, kind string, price double"


def test_sample_of_flat_rows(spark, sf01):
    flat = flat_from(spark, sf01).where("l_extendedprice > 0")
    sample = price_sample_job(spark, sf01).cache()
    assert sample.columns == [*flat.columns, "weight"] and sample.count() == 10_000
    assert sample.where("weight < l_extendedprice").count() == 0
    for kept in (F.lit(True), F.col("s_nation") == "FRANCE", F.col("o_orderkey") % 3 == 0):
        want = flat.where(kept).agg(F.sum("l_extendedprice")).first()[0]
        assert sample.where(kept).agg(F.sum("weight")).first()[0] == pytest.approx(want, rel=0.05)
    assert sample.drop("weight").exceptAll(flat).count() == 0
    sample.unpersist()


def test_same_rows_and_seed_give_the_same_sample(spark):
    rows = spark.createDataFrame(ROWS + UNUSABLE, SCHEMA)
    one = Counter(map(tuple, weighted_sample(rows, "price", 50, 3).collect()))
    assert sum(one.values()) == 50 and not Counter(r[:3] for r in one.elements()) - Counter(ROWS)
    assert one == Counter(map(tuple, weighted_sample(rows.repartition(5, "kind", "id"), "price", 50, 3).collect()))
    assert one != Counter(map(tuple, weighted_sample(rows, "price", 50, 4).collect()))


def test_few_rows_are_all_returned(spark):
    rows = spark.createDataFrame(ROWS + UNUSABLE, SCHEMA)
    for k in (len(ROWS), len(ROWS) + 9):
        got = Counter(map(tuple, weighted_sample(rows, "price", k).collect()))
        assert got == Counter((*r, r[2]) for r in ROWS)
    assert weighted_sample(rows.limit(0), "price").collect() == []


def test_merged_samples_stay_unbiased(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA).repartition(1).cache()
    sums = [F.sum("weight"), F.sum(F.when(F.col("id") == -1, F.col("weight"))), F.sum(F.when(F.col("kind").isNull(), F.col("weight")))]
    want = [sum(r[2] for r in ROWS), 1000.0, sum(r[2] for r in ROWS if r[1] is None)]
    seeds = range(12)

    def merged(seed):
        parts = [weighted_sample(rows.where(part), "price", 60, seed) for part in ("id % 2 = 0", "id % 2 != 0")]
        return merge_samples(reduce(type(rows).unionByName, parts), 60, seed)

    got = [merged(seed).agg(*sums).first() for seed in seeds]
    for i, total in enumerate(want):
        assert sum(g[i] for g in got) / len(seeds) == pytest.approx(total, rel=0.12)
    rows.unpersist()


def test_sample_from_extracts_is_that_of_the_stored_table(spark, odd_dir, tmp_path):
    """All flat rows compete, also repeated ones, though only the winners are joined in full."""
    flat_from(spark, odd_dir).write.parquet(f"{tmp_path}/flat")
    for k, seed in ((200, 3), (10_000_000, 0)):
        new, old = (Counter(map(tuple, price_sample_job(spark, odd_dir, at, k, seed).collect())) for at in (None, f"{tmp_path}/flat"))
        assert new == old and new
    plan = price_sample_job(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftSemi") == 3
