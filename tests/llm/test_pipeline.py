"""The stages from raw documents to packed sequences, alone and one after the other."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from starweave.llm import warc
from starweave.workspace import fresh_dir

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, _id long, _version long, _runs int, "
          "_text_hash int, version long, runs int, doc string")


@pytest.fixture(scope="module")
def folder(spark) -> str:
    """Made-up documents: toxic ones, near copies, a shared passage, nulls, and columns with awkward names."""
    rng = random.Random(9)
    prose = lambda n: " ".join(f"word{rng.randrange(3000)}" for _ in range(n))
    passage, copied = prose(60), prose(200)
    texts = [prose(40) + (" zaxxish zaxxes" if i % 4 == 0 else "") for i in range(400)]
    texts += [copied, copied, copied + " end", prose(30) + "\n" + passage, passage + "\n" + prose(30), "", None, None]
    rows = [(i if t else None, t, "en", "s", len(t or ""), 1, 2, 3, 4, 5, 6, "d") for i, t in enumerate(texts)]
    path = fresh_dir(spark, "made-up-documents")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in docs.collect()
                                                   if r.doc_id is None or r.doc_id >= 400 or r.doc_id % 4}
    one = corpus_pipeline.drop_near_duplicates(spark, clean, folder)
    gone = {r.doc_id for r in clean.collect()} - {r.doc_id for r in one.collect()}
    assert {401} <= gone <= {401, 402} and one.columns == docs.columns
    cut = corpus_pipeline.drop_repeated_passages(spark, one, folder)
    assert cut.columns == docs.columns and cut.count() == one.count()
    before, after = ({r.doc_id: r for r in d.collect()} for d in (one, cut))
    changed = {i for i in after if after[i].text != before[i].text}
    assert {403, 404} <= changed <= {400, 402, 403, 404}
    assert len(after[403].text.split()) == 30 == len(after[404].text.split())
    assert after[403].n_chars == len(after[403].text) and after[403]._version == 2


def test_the_whole_run_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert 1 in ids and 400 in ids and 0 not in ids and 401 not in ids
    used = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0) and r.offset + r.length <= 2048
        used[r.sequence_id] = r.offset + r.length


def test_archived_copies_without_a_page_id_refer_to_the_latest(spark):
    html = "x" * 1000
    pages = spark.createDataFrame([(1, "u", html), (None, "u", html), (7, None, html), (7, "v", html), (2, "u", "small"),
                                   (None, "u", None)], "page_id long, url string, html string")
    got = sorted((r.record_id, r.record_type, str(r.refers_to)) for r in warc.archive_records(pages).collect())
    assert got == sorted([("urn:page:1", "revisit", "urn:page:7"), ("urn:page:", "revisit", "urn:page:7"),
                          ("urn:page:7", "response", "None"), ("urn:page:7", "response", "None"),
                          ("urn:page:2", "response", "None"), ("urn:page:", "response", "None")])
    assert warc.archive_records(pages.limit(0)).collect() == []
