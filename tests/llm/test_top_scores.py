"""Exact top-k search, against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starweave.llm.top_scores import ImpactIndex, top_scores
from starweave.llm.vectors import LONG

SCHEMA = "vec_id long, embedding array<float>, row int, query int"


def _best(rows: list[tuple], every: int, k: int) -> list[tuple]:
    usable = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in usable)
    whole = [[math.floor(256 * float(np.float32(x))) for x in v] + [0] * (width - len(v)) for _, v in usable]
    out = []
    for i, (query, _) in enumerate(usable):
        if query % every == 0:
            score = [min(max(sum(a * b for a, b in zip(whole[i], v)), LONG.min), LONG.max) for v in whole]
            order = sorted((j for j in range(len(usable)) if j != i), key=lambda j: (-score[j], usable[j][0]))
            out += [(query, n + 1, usable[j][0], score[j]) for n, j in enumerate(order[:k])]
    return sorted(out)


@pytest.mark.parametrize("block, group", [(4096, 10_000), (16, 3)])
def test_equals_scoring_every_pair(spark, block, group):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (300, 16))
    vectors[100:200] = vectors[0]  # many ties
    # Made up: repeated rows and ids, queries among them, other lengths, and rows that take no part.
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[50], rows[50], rows[7], (50, rows[9][1]), (350, rows[3][1][:4]), (400, [0.0] * 16), (450, []),
             (None, rows[1][1]), (500, None), (550, [None] * 16), (600, [math.nan] * 16), (650, [math.inf] * 16)]
    data = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    got = top_scores(data, block=block, group=group)
    assert sorted(tuple(r) for r in got.collect()) == _best(rows, 50, 5)


def test_scores_beyond_a_long_and_small_tables(spark):
    rows = [(0, [1e30, 1.0]), (3, [1e30, 2.0]), (2, [2e30, 3.0]), (1, [-1e30, 0.0]), (4, [0.0, 5.0])]
    data = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    for k in (1, 2, 3, 9):
        assert sorted(tuple(r) for r in top_scores(data, k=k).collect()) == _best(rows, 50, k)
    assert top_scores(data.where("vec_id = 0")).collect() == []
    assert top_scores(data.where("vec_id > 0")).collect() == []
    assert top_scores(data.limit(0)).collect() == []


def test_few_vectors_need_exact_scores():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.normal(0, 0.1, (3000, 8)) * (rng.random((3000, 1)) < 0.01) + 0.5)
    index = ImpactIndex(vectors)
    query, place = index.possible(vectors[:4] + 60, np.zeros((4, 3000), bool), 5, np.full(4, LONG.min))
    assert len(index.segments) > 4 and len(place) < 0.02 * 4 * 3000
    score = (vectors[:4] + 60) @ vectors.T
    for q in range(4):
        assert set(np.argsort(-score[q], kind="stable")[:5]) <= set(place[query == q])
