"""Periodic runs of words, against trying every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from starweave.llm.periodic_runs import CommonExtensions, find_runs, periodic_runs, summarize_runs


def _runs(words: list, shortest: int = 12) -> list[tuple]:
    """Start, period and length of each run."""
    found: dict[tuple, int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(shortest, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((s, p, n) for (s, n), p in found.items())


def _looping(rng: random.Random) -> list[int]:
    """Made-up words that often fall into loops, also into loops of loops."""
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([0, 1, 7, 60]))]
    for _ in range(rng.randrange(3)):
        words += (words[-rng.randint(1, 30):] or [0]) * rng.randint(1, 5)
    return words


def test_runs_equal_trying_every_period():
    rng = random.Random(3)
    for _ in range(150):
        texts = [_looping(rng) for _ in range(rng.randint(1, 6))]
        found = find_runs(np.array(sum(texts, []), np.int64), np.array([len(t) for t in texts]))
        got = [[] for _ in texts]
        for text, start, length, period in zip(*(c.tolist() for c in found)):
            got[text].append((start, period, length))
        assert got == [_runs(t) for t in texts]


def test_extensions_of_any_two_places():
    rng = random.Random(4)
    words = np.array(_looping(rng) * 3 + [7] * 200 + _looping(rng) + [-1])
    a, b = (np.array([rng.randrange(len(words)) for _ in range(2000)]) for _ in range(2))
    a, b = a[a != b], b[a != b]
    want = [next(k for k in range(len(words)) if words[i + k] != words[j + k]) for i, j in zip(a, b)]
    assert CommonExtensions(words)(a, b).tolist() == want


def test_collapsed_text_and_summary(spark):
    loop = "so it goes on and " * 9
    rows = [(1, f"First  line\n{loop}end"), (2, "no loop here"), (3, None), (3, None), (None, "na " * 40), (5, "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    found = periodic_runs(docs)
    texts = {r.doc_id: r for r in found.collect()}
    assert texts[1].collapsed == "First line so it goes on and end"
    assert [tuple(r) for r in texts[1].runs] == [(2, 45, 5)]
    assert texts[None].collapsed == "na" and texts[3].collapsed == ""
    got = {r.doc_id: r for r in summarize_runs(found).collect()}
    assert tuple(got[1])[1:6] == (1, 2, 45, 5, 9000)
    assert got[1].runs_sha256 == hashlib.sha256(b"2,45,5\n").hexdigest()
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
    assert got[2].runs_sha256 == got[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert summarize_runs(found).count() == len(rows)
    assert summarize_runs(periodic_runs(docs.limit(0))).collect() == []
