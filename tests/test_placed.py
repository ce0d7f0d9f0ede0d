"""Flat rows that are dealt to tasks by the value they are stored by."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from starweave.functions.dates import as_date, segment_of
from starweave.operators.flatten import PLACE, joins_in_place
from starweave.operators import rollup as R
from starweave.plans import fact_rollup as FR
from starweave.sources.extracts import read_star
from starweave.workspace import fresh_dir
from tests.oracle import multiset


def _month():
    return segment_of(as_date("l_shipdate"))


@pytest.fixture
def no_broadcast(spark):
    """Joins as with tables too large to broadcast, planned at once."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_the_rollup_moves_wide_rows_once(spark, sf001, no_broadcast):
    with joins_in_place(spark):
        plan = FR.placed_fact_rollup(read_star(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    after_join = plan[:plan.index("SortMergeJoin")]
    assert moved and "Exchange" not in after_join
    assert sum(f"hashpartitioning({PLACE}#" in line for line in moved) == 1
    assert not any(f"{PLACE}#" in line and "l_orderkey#" in line.split("hashpartitioning(")[1].split(")")[0] for line in moved)


def _shuffle_files(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_a_stored_rollup_leaves_no_shuffle_files(spark, sf001, no_broadcast):
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    before = _shuffle_files(spark)
    rollup = FR.ingest_fact_rollup(spark, sf001)
    assert not _shuffle_files(spark) - before
    assert rollup.count()


def test_segments_within_the_target_are_copied_without_moving_rows(spark, sf001, monkeypatch):
    stored, path = FR.ingest_fact_rollup(spark, sf001), fresh_dir(spark, "test-whole-shards")
    want = multiset(stored.collect())

    def moved(*_):
        raise AssertionError("rows are moved")

    with monkeypatch.context() as patched:
        patched.setattr(type(stored), "repartition", moved)
        R.write_shards(stored, path, [FR.TIME, *FR.FACT_DIMENSIONS], 5_000_000)
    back = spark.read.schema(T.StructType([*stored.schema.fields, T.StructField("shard", T.IntegerType())])).parquet(path)
    assert {r[0] for r in back.select("shard").distinct().collect()} == {0}
    assert multiset(back.select(*stored.columns).collect()) == want
