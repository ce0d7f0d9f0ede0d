"""Which narrower rollups to store beside the day rollup.

A report can be answered from any stored rollup that has all its dimensions, and reads all
rows of the smallest one. The advisor stores, one after the other, the rollups that save a
given list of reports the most rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators import rollup as R
from starweave.plans.fact_rollup import METRICS, TIME, stored_rollup
from starweave.workspace import fresh_dir, shuffles_freed

Dimensions = frozenset[str]

# The dimensions that the pricing, shipping and slice reports group and filter by.
REPORTS = [
    {"l_returnflag", "l_linestatus"},
    {"c_mktsegment", "o_orderkey", "o_orderdate", "o_shippriority"},
    {"s_nation", "s_region"},
    {"s_nation", "c_nation"},
    {"s_nation", "c_region", "p_type"},
    {"s_nation", "c_nation", "l_returnflag", "l_linestatus"},
]


def unions(reports: Iterable[Collection[str]]) -> set[Dimensions]:
    """The unions of one or more of the reports' dimensions."""
    out: set[Dimensions] = set()
    for report in map(frozenset, reports):
        out |= {report} | {report | other for other in out}
    return out


def count_rows(rollup: DataFrame, candidates: Sequence[Dimensions]) -> dict[Dimensions, int]:
    """Rows that a rollup to the day and each candidate's dimensions has, counted in one pass."""
    names = sorted(frozenset().union(*candidates))
    sets = [[TIME, *sorted(c)] for c in candidates]
    # One bit per column that a grouping set leaves out, the last column lowest.
    left_out = [sum(1 << i for i, name in enumerate(reversed(names)) if name not in c) for c in candidates]
    groups = rollup.groupingSets([[F.col(c) for c in s] for s in sets], TIME, *names).agg(F.grouping_id().alias("_set"))
    with shuffles_freed(rollup.sparkSession):
        rows = {r["_set"]: r["rows"] for r in groups.groupBy("_set").agg(F.count(F.lit(1)).alias("rows")).collect()}
    return {c: rows.get(bits, 0) for c, bits in zip(candidates, left_out)}


class Advisor:
    """Picks rollups greedily, and counts only those candidates that may still be the best.

    A rollup has at least as many rows as any with fewer of its dimensions. This bounds what an
    uncounted candidate can save; most are ruled out without a pass over the data.
    """

    def __init__(self, rollup: DataFrame, reports: Sequence[Collection[str]], at_once: int = 6):
        self.rollup, self.at_once = rollup, at_once
        self.reports = [frozenset(r) for r in reports]
        self.candidates = unions(self.reports)
        self.costs = [rollup.count()] * len(self.reports)
        self.rows: dict[Dimensions, int] = {}
        self._count(sorted(set(self.reports), key=sorted))

    def _count(self, candidates: Sequence[Dimensions]) -> None:
        for start in range(0, len(candidates), self.at_once):
            self.rows |= count_rows(self.rollup, candidates[start:start + self.at_once])

    def saving(self, candidate: Dimensions) -> int:
        """The rows that storing the candidate saves, or could save at most if it is not counted yet."""
        rows = self.rows.get(candidate)
        if rows is None:
            rows = max(n for known, n in self.rows.items() if known < candidate)
        return sum(max(cost - rows, 0) for cost, report in zip(self.costs, self.reports) if report <= candidate)

    def next(self) -> Dimensions | None:
        """The candidate that saves most, taken as stored from now on, or None if none saves anything."""
        order = lambda c: (-self.saving(c), len(c), ",".join(sorted(c)))
        while True:
            ranked = sorted(self.candidates, key=order)
            best = next((c for c in ranked if c in self.rows), None)
            open_ = [c for c in ranked if c not in self.rows and self.saving(c) > 0 and order(c) < order(best)]
            if not open_:
                break
            self._count(open_[:self.at_once])
        if best is None or self.saving(best) == 0:
            return None
        self.costs = [min(cost, self.rows[best]) if report <= best else cost
                      for cost, report in zip(self.costs, self.reports)]
        return best


def advise_rollups(rollup: DataFrame, path: str, reports: Sequence[Collection[str]] = REPORTS, k: int = 3) -> DataFrame:
    """Store up to ``k`` narrower rollups that save ``reports`` the most rows, and report each step.

    A report is a set of dimensions; candidates are the unions of reports. Returns step,
    dimensions, rows, and total_cost: the rows that all reports read after the step. The rollup
    of step n is stored in month segments under ``path``/rollup-n, with all metrics. It is made
    from the smallest stored one that has its dimensions.
    """
    spark, advisor, steps, stored = rollup.sparkSession, Advisor(rollup, reports), [], {}
    while len(steps) < k and (best := advisor.next()) is not None:
        source = min((c for c in stored if best <= c), key=advisor.rows.get, default=None)
        narrow = stored.get(source, rollup).groupBy(TIME, *sorted(best)).agg(*[F.sum(m).alias(m) for m in METRICS])
        target = f"{path}/rollup-{len(steps) + 1}"
        R.write_segments(narrow, target, TIME)
        stored[best] = R.read_segments(spark, target, narrow.schema)
        steps.append((len(steps) + 1, ",".join(sorted(best)), advisor.rows[best], sum(advisor.costs)))
    return spark.createDataFrame(steps, "step int, dimensions string, rows long, total_cost long")


def advise_rollups_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    """The best narrower rollups for the library's own reports."""
    return advise_rollups(stored_rollup(spark, base_dir, stored), fresh_dir(spark, "advised"))
