"""The choice of narrower rollups, against counting every candidate and trying it."""

from __future__ import annotations

from itertools import combinations

import pytest

from starweave.plans import advisor as A
from starweave.plans import fact_rollup as FR
from starweave.workspace import fresh_dir


def _by_brute_force(rollup, reports, k):
    rows = rollup.select("day", *sorted(set().union(*reports))).toPandas()
    candidates = {frozenset().union(*some) for n in range(1, len(reports) + 1) for some in combinations(reports, n)}
    size = {c: len(rows[["day", *c]].drop_duplicates()) for c in candidates}
    stored, steps = [], []

    def cost(kept):
        return sum(min([len(rows)] + [size[c] for c in kept if set(r) <= c]) for r in reports)

    while len(steps) < k:
        best = min(candidates, key=lambda c: (cost(stored + [c]), len(c), ",".join(sorted(c))))
        if cost(stored + [best]) == cost(stored):
            break
        stored.append(best)
        steps.append((len(steps) + 1, ",".join(sorted(best)), size[best], cost(stored)))
    return steps


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_steps_save_most(spark, request, folder):
    rollup = FR.stored_rollup(spark, request.getfixturevalue(folder))
    path = fresh_dir(spark, "test-advised")
    steps = [tuple(r) for r in A.advise_rollups(rollup, path, k=5).collect()]
    assert steps and steps == _by_brute_force(rollup, A.REPORTS, 5)
    totals = rollup.groupBy().sum("count", "sum_l_quantity").first()
    for step, dimensions, rows, _ in steps:
        kept = FR.stored_rollup(spark, "", f"{path}/rollup-{step}")
        assert set(kept.columns) == {"day", "segment", *dimensions.split(","), *FR.METRICS}
        assert kept.count() == rows and kept.groupBy().sum("count", "sum_l_quantity").first() == totals


def test_other_reports_and_an_empty_rollup(spark, sf001):
    rollup = FR.stored_rollup(spark, sf001)
    reports = [{"l_shipmode"}, {"l_shipmode", "p_brand"}, {"c_region"}, {"c_region"}]
    steps = [tuple(r) for r in A.advise_rollups(rollup, fresh_dir(spark, "test-advised"), reports, k=9).collect()]
    assert steps == _by_brute_force(rollup, reports, 9)
    assert A.advise_rollups(rollup.limit(0), fresh_dir(spark, "test-advised"), reports).collect() == []
