"""Near-duplicate groups by shingle sets, against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from starweave.llm import minhash


def _groups(rows: list[tuple], percent: int = 85) -> dict:
    """By doc_id: the size of the shingle set and the smallest doc_id reachable by links."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    return {rows[i][0]: (len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
            for i in range(len(rows))}


def _edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: near copies around the limit, exact copies, short, blank and missing texts."""
    rng = random.Random(5)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([2, 30, 120, 300]))]
        rows += [_edited(rng, base, rng.randrange(1 + len(base) // 25)) for _ in range(9)]
    rows += [rows[0], rows[0].upper(), "", " \n", None, "one", "one", "One\ttwo", "one two"]
    rng.shuffle(rows)
    return [(100 + i, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("block_rows", [1000, 4])
def test_equals_comparing_all_pairs(spark, texts, monkeypatch, block_rows):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", block_rows)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "doc_id long, text string, node int, version int")
    got = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(texts)


def test_missing_and_shared_ids_and_an_empty_table(spark):
    long_text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, long_text), (4, long_text), (4, long_text), (None, "alone here now"), (None, None)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in got) == sorted([
        ("None", 48, "4", False), ("4", 48, "4", True), ("4", 48, "4", True), ("None", 1, "None", True),
        ("None", 0, "None", True)])
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
