"""Hard negatives, against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starweave.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, row int, slot int"


def _mined(rows: list[tuple], every: int) -> list[tuple]:
    usable = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    width = max(len(r[2]) for r in usable)
    vectors = [[math.floor(256 * float(np.float32(x))) for x in r[2]] + [0] * (width - len(r[2])) for r in usable]
    out = []
    for i, (anchor, label, _) in enumerate(usable):
        if anchor % every == 0:
            score = [sum(a * b for a, b in zip(vectors[i], v)) for v in vectors]
            order = sorted((j for j in range(len(usable)) if j != i), key=lambda j: (-score[j], usable[j][0]))
            for p in [j for j in order if usable[j][1] == label][:5]:
                fit = [j for j in order if usable[j][1] != label and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
                out += [(anchor, usable[p][0], k + 1, usable[j][0], score[p], score[j]) for k, j in enumerate(fit[:3])]
    return sorted(out)


@pytest.mark.parametrize("group", [10_000, 3])
def test_equals_scoring_every_pair(spark, group):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 12))
    # Made up: clusters across labels, ties, repeated rows and ids, and rows that take no part.
    rows = [(i, int(rng.integers(3)), (centres[i % 3] + rng.normal(size=12) * 0.4).round(1).tolist()) for i in range(240)]
    rows += [rows[10], rows[0], (10, 1, rows[11][2]), (500, 1, rows[7][2][:5]), (510, 2, [0.0] * 12),
             (520, 1, []), (530, None, rows[1][2]), (None, 1, rows[1][2]), (540, 1, None),
             (550, 1, [None] * 12), (560, 1, [math.nan] * 12), (570, 1, [math.inf] * 12)]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    got = hard_negatives(docs, every=10, group=group)
    assert sorted(tuple(r) for r in got.collect()) == _mined(rows, 10)


def test_large_components_and_tables_without_anchors(spark):
    big = 2.0 ** 22
    rows = [(0, 1, [big, 1.0]), (1, 1, [big, 2.0]), (2, 2, [big * 0.75, 3.0]), (3, 2, [-big, 0.0])]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    top = [tuple(r) for r in hard_negatives(docs, every=50).collect()]
    assert [r[:4] for r in top] == [(0, 1, 1, 2)]
    assert hard_negatives(docs.where("vec_id > 0")).collect() == []
    assert hard_negatives(docs.limit(0)).collect() == []
