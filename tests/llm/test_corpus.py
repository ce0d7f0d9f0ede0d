"""Corpus operators against brute force, the tokenizer libraries and exact round trips.

All texts are made up for the tests. They hold nulls, empty and long texts, ties,
repeated rows and extra columns whose names the operators use inside.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from starweave.llm import (
    byte_repeats, fingerprints, packing, piece_codec, sharding, simhash, toxicity, warc, word_repeats,
)
from starweave.workspace import fresh_dir

SCHEMA = "doc_id long, text string, version string, runs int"
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["the", "of", "Straße", "naïve", "漢字", "x" * 50, "idiot$$$", "a▁b", "<|endoftext|>", "İΣ", "9", "the"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    passage, copy = prose(120), prose(90)
    texts = [None, "", " ", "one", "two words", "\n\t tabs  and   spaces ", copy, copy, copy + " end",
             prose(20) + " " + passage + " " + prose(30), prose(5) + "\n" + passage, "ab " * 400, "=" * 700,
             prose(3000)]
    return texts + [prose(rng.randrange(1, 80)) for _ in range(30)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "v", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_equal_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    digest = lambda b: hashlib.sha256(b).hexdigest()
    want = {}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want[i] = (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(library.decode(ids).encode()))
    got = {r[0]: tuple(r[1:]) for r in piece_codec.encode_and_decode(docs, PIECES).collect()}
    assert got == want


def test_packing_places_every_id_once(docs, texts, none):
    library = Tokenizer.from_file(WORDS)
    rows = packing.pack_documents(docs, WORDS).collect()
    sizes = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    pieces, sequences = {}, {}
    for r in rows:
        assert r.doc_tokens == sizes[r.doc_id]
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts, total in [(pieces[i], n) for i, n in sizes.items()] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
        assert end == total if total is not None else end <= 2048
    assert len(sequences) <= sum(sizes.values()) / 2048 + 2
    assert packing.pack_documents(none, WORDS).count() == 0


def test_words_get_the_ids_of_the_library():
    library, words = Tokenizer.from_file(WORDS), packing.WordTokenizer(WORDS)
    texts = ["a\x01b", "İstanbul", *(f"a{chr(c)}b {chr(c)}'s" for c in range(700))]
    want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert words.encode([t.encode() for t in texts]) == want


def test_new_words_go_through_the_merge_model_together():
    library, words = Tokenizer.from_file(WORDS), packing.WordTokenizer(WORDS)
    merges, calls = words.merges, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return merges.encode_batch_fast(texts, **options)

    words.merges = Counted()
    text = "Harbour lights, the naïve 42nd street's end \xa0 (été) </w> 日本"
    ids = library.encode(text, add_special_tokens=False).ids
    assert words.encode([text.encode()]) == [np.array(ids, "<u4").tobytes()]
    assert calls == [1]


def test_full_word_tables_keep_the_words_in_use():
    """Words that come again are not encoded anew when the tables are full, and ids stay those of the library."""
    library, words = Tokenizer.from_file(WORDS), packing.WordTokenizer(WORDS)
    words.MOST_HELD = 3 * words.ENTRY
    encoded, encode = [], words.words.encode
    words.words.encode = lambda new: encoded.extend(new) or encode(new)
    for text in ("The cat's (old) hat, the 42 ÉTÉ", "the hat, naïve <|x|> Ünï-1 日本", "THE hat, the ab\x01c old"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert words.encode([text.encode()]) == [np.array(ids, "<u4").tobytes()]
    assert encoded.count(b"the") == encoded.count(b"hat,") == 1
    assert words.encode([b""]) == [b""]



def test_patterns_improve_on_greedy_ones():
    # Lengths whose greedy patterns waste room: column generation must find 6 + 2 * 5 = 16.
    patterns, uses = packing.solve_patterns(np.array([5, 6]), np.array([200, 100]), 16, rounds=50)
    assert abs(uses.sum() - 100) < 1 and np.all(patterns @ uses >= [199.9, 99.9])


def test_toxicity_learns_pairs_and_holds_out(spark, none):
    # Made up: a mild insult is toxic only beside a group's name.
    rng = np.random.default_rng(0)
    filler = [f"word{i}x" for i in range(30)]
    rows = []
    for i in range(3000):
        insult, group = rng.random(2) < 0.5
        text = " ".join([*rng.choice(filler, 8), *["rotten"] * int(insult), *["martians"] * int(group)])
        rows.append((i, text, int(insult and group)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data.select("doc_id", "text"), data.select("doc_id", "toxic"))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(data.select("doc_id", "text"), model).collect()}
    held = [(scored[i].predicted, y) for i, _, y in rows if scored[i].held_out]
    assert len(held) > 800 and np.mean([p == y for p, y in held]) > 0.97
    empty = toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model)
    assert len({r.score for r in empty.collect()}) == 1
    unlabelled = toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(none, unlabelled).count() == 0


def test_toxicity_learns_names_that_are_neutral_alone(spark):
    # Made up: one insult is toxic only beside a group's name, the other only without it.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(3000):
        insult, group = rng.choice(["rotten", "silly"]), rng.random() < 0.7
        text = " ".join([*(f"word{j}x" for j in rng.integers(0, 30, 8)), insult, *["martians"] * int(group)])
        rows.append((i, text, int((insult == "rotten") == group)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data.select("doc_id", "text"), data.select("doc_id", "toxic"))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(data.select("doc_id", "text"), model).collect()}
    assert np.mean([scored[i].predicted == y for i, _, y in rows if scored[i].held_out]) > 0.97


def repeated(units, size: int) -> list[np.ndarray]:
    counts = Counter(tuple(u[i:i + size]) for u in units for i in range(len(u) - size + 1))
    out = []
    for u in units:
        gone = np.zeros(len(u), bool)
        for i in range(len(u) - size + 1):
            gone[i:i + size] |= counts[tuple(u[i:i + size])] > 1
        out.append(gone)
    return out


@pytest.mark.parametrize("length", [35, 12])
def test_word_passages_match_brute_force(docs, texts, none, length):
    words = [(t or "").encode().split() for t in texts]
    want = {i: (len(w), int(g.sum()), b" ".join(x for x, d in zip(w, g) if not d).decode())
            for i, (w, g) in enumerate(zip(words, repeated(words, length)))}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in word_repeats.keep_unrepeated(docs, length).collect()}
    assert got == want
    assert word_repeats.keep_unrepeated(none).count() == 0
    kept = word_repeats.without_repeats(docs, length)
    assert kept.columns == docs.columns and kept.count() == len(texts)


@pytest.mark.parametrize("length", [400, 60])
def test_byte_strings_match_brute_force(docs, texts, none, length):
    data = [(t or "").encode() for t in texts]
    want = {i: (len(b), int(g.sum()), np.frombuffer(b, np.uint8)[~g].tobytes())
            for i, (b, g) in enumerate(zip(data, repeated(data, length)))}
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in byte_repeats.keep_unrepeated(docs, length).collect()}
    assert got == want
    assert byte_repeats.keep_unrepeated(none).count() == 0


@pytest.mark.parametrize("crowd", [4, 1000])
def test_a_passage_quoted_by_a_crowd_matches_brute_force(spark, crowd):
    rng = random.Random(5)
    edge = lambda: "".join(rng.choice("ab") for _ in range(rng.randrange(12)))
    passage = "".join(rng.choice("cdefgh") for _ in range(90))
    data = [(edge() + passage[:rng.choice([70, 90])] + edge()).encode() for _ in range(150)]
    want = {i: np.frombuffer(b, np.uint8)[~g].tobytes() for i, (b, g) in enumerate(zip(data, repeated(data, 60)))}
    docs = spark.createDataFrame([(i, b.decode()) for i, b in enumerate(data)], "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in byte_repeats.keep_unrepeated(docs, 60, crowd).collect()}
    assert got == want and len(set(want.values())) > 5


def test_repeated_rows_are_repeats_of_each_other(spark):
    text = " ".join(f"w{i}" for i in range(100))
    twice = spark.createDataFrame([(7, text), (7, text), (None, "short"), (8, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in word_repeats.keep_unrepeated(twice).collect()) == [0, 0, 100, 100]
    assert len(byte_repeats.keep_unrepeated(twice, 100).collect()) == 4


@pytest.mark.parametrize("repeats, length", [(word_repeats, 35), (byte_repeats, 100)])
def test_copies_in_other_tasks_still_meet_a_quote(spark, repeats, length):
    rng = random.Random(8)
    rows = []
    for i in range(6):  # two equal rows, one without doc_id at times, and a text that quotes a part of them
        words = [f"{rng.randrange(10**5)}" for _ in range(150)]
        quote = ["before", *words[40:40 + length + 3 if repeats is word_repeats else 60], "after"]
        rows += [(2 * i if i % 3 else None, " ".join(words))] * 2 + [(2 * i + 1, " ".join(quote))]
    units = [t.encode().split() if repeats is word_repeats else t.encode() for _, t in rows]
    want = sorted(int(g.sum()) for g in repeated(units, length))
    for parts in (2, 3, 5, 18):
        docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, parts), "doc_id long, text string")
        assert sorted(r.n_removed for r in repeats.keep_unrepeated(docs, length).collect()) == want


def test_texts_that_share_only_short_phrases_stay_as_they_are(spark):
    phrases = [" ".join(f"p{i}.{j}" for j in range(34)) for i in range(20)]
    texts = ["\n\n".join(f"{own}{i}  {p}" for i, p in enumerate(phrases)) + "\n" for own in "xyz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in word_repeats.without_repeats(docs).orderBy("doc_id").collect()] == texts


def test_archives_round_trip_with_revisits_and_pushed_filters(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/", page), (2, None, page), (3, "http://c/\r\nX: y", page), (4, "u", "small"), (5, "u", "small"),
            (6, "u", None)]
    warc.register_warc(spark)
    path = fresh_dir(spark, "test-archives")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.archive_records(pages).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    got = {r.record_id: r for r in read.collect()}
    assert {k for k, r in got.items() if r.record_type == "revisit"} == {"urn:page:1", "urn:page:2"}
    assert got["urn:page:1"].refers_to == "urn:page:3" and got["urn:page:1"].payload is None
    assert bytes(got["urn:page:3"].payload).decode() == page and got["urn:page:6"].payload_bytes == 0
    assert {r.payload_digest for r in got.values()} == {
        hashlib.sha1((h or "").encode()).hexdigest() for _, _, h in rows}
    assert read.where("record_type = 'revisit'").count() == 2 and read.where("url = 'u'").count() == 3


def test_one_more_shard_only_takes(docs, texts, none):
    rows = sharding.shard_documents(docs, [1.0, 1.0, 2.0], [1.0, 1.0, 2.0, 1.0]).collect()
    assert len(rows) == len(texts) and all(r.grown_shard in (r.shard, 3) for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(none, [1.0], [1.0]).count() == 0


def test_fingerprints_depend_on_the_text_alone():
    data = [(t or "").encode() for t in made_up_texts()]
    ranks = fingerprints.rarity_ranks(np.arange(1000))
    together = fingerprints.fingerprints(data, ranks)
    assert together == [fingerprints.fingerprints([t], ranks)[0] for t in data]
    long = data[13]
    edited = long[: len(long) * 2 // 3] + long[: len(long) // 3][::-1]
    a, b, c = fingerprints.fingerprints([long, edited, data[9]], ranks)
    assert fingerprints.likeness(a, a) == 1 and fingerprints.likeness(a, b) > 0.5 > fingerprints.likeness(a, c)


def test_near_duplicates_match_brute_force(spark, none):
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = [None, "", "One", "one", "one two"]
    for i in range(60):
        words = list(base)
        for _ in range(i % 4):
            words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    assert prints[4] == xxhash.xxh64_intdigest(b"one two", 42)
    root = list(range(len(texts)))
    for _ in root:  # smallest reachable number, by repeated relaxation
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2)
                for i in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, root))}
    assert simhash.near_duplicates(none).count() == 0


def test_one_of_each_group_stays_without_a_doc_id_of_its_own(spark):
    rng = random.Random(6)
    text = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(50))
    a, b, c, d, e, f = (text() for _ in range(6))
    rows = [(None, a), (None, b), (None, b), (None, c), (5, c), (4, c.upper()), (7, d), (7, e), (7, e), (8, f),
            (9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text or "") for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 7 and set(kept) == {(None, a), (None, b), (4, c.upper()), (7, d), (7, e), (8, f), (9, "")}


def test_words_two_bits_apart_share_a_key():
    rng = np.random.default_rng(2)
    one = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    other = one ^ (np.uint64(1) << rng.integers(0, 64, 5000, dtype=np.uint64)) ^ (
        np.uint64(1) << rng.integers(0, 64, 5000, dtype=np.uint64))
    keys = [set(zip(*(x.tolist() for x in simhash.join_keys(p)))) for p in (one, other)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(5000))
