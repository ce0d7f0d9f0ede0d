"""SimHash near-duplicate detection with Golay-code fuzzy keys.

A fingerprint's 64 bits form three segments. If two fingerprints differ in at
most two bits, some segment is equal in both and the next one (in a ring) differs
in at most one bit. The next segment is decoded with the perfect (23,12) Golay
code: the indices of the codewords near it are its fuzzy keys, and two words one
bit apart always share one. A join key is an equal segment with a fuzzy key of the
next; pairs that meet are verified by counting their differing bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.arrays import by_size
from starweave.llm.components import connected_components
from starweave.llm.repeats import identified
from starweave.workspace import fresh_dir

#: Generator polynomial of the (23,12) Golay code.
GENERATOR = 0b110001110101
#: Lowest bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash over the shingles of a text's words, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[-n:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        part = hashes[at:at + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Syndrome of every 12-bit half, and by syndrome what turns a word's index into its keys.

    The first key is the index of the only codeword within three bits. A word
    exactly three bits away has five more codewords four bits away; a neighbour of
    the word may have one of these as its nearest.
    """
    values = np.arange(1 << 12)
    syndrome = np.zeros((2, 1 << 12), np.int64)
    for half in (0, 1):
        rest = values << (12 * half)
        for bit in range(23, 10, -1):
            rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
        syndrome[half] = rest
    code = (values << 11) ^ (syndrome[0][(values << 11) & 4095] ^ syndrome[1][values >> 1])
    heavy = code[np.bitwise_count(code) == 7]
    change = np.full((1 << 11, 6), -1)
    for weight in range(4):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            row = change[syndrome[0][error & 4095] ^ syndrome[1][error >> 12]]
            near = heavy[heavy & error == error] if weight == 3 else heavy[:0]
            row[:1 + len(near)] = [error, *(error ^ near)]
    return syndrome, change


def fuzzy_keys(words: np.ndarray) -> np.ndarray:
    """Codeword indices near each word of up to 23 bits, six per row, -1 where there are fewer."""
    syndrome, change = _golay()
    changes = change[syndrome[0][words & 4095] ^ syndrome[1][words >> 12]]
    return np.where(changes >= 0, (words[:, None] ^ changes) >> 11, -1)


def join_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and key of each join key of the unsigned fingerprints."""
    parts = [((prints >> np.uint64(low)) & np.uint64((1 << bits) - 1)).astype(np.int64) for low, bits in SEGMENTS]
    rows, keys = [], []
    for s in range(3):
        fuzzy = fuzzy_keys(parts[(s + 1) % 3])
        row, _ = np.nonzero(fuzzy >= 0)
        rows.append(row)
        keys.append((parts[s][row] << 14) | (fuzzy[fuzzy >= 0] << 2) | s)
    return np.concatenate(rows), np.concatenate(keys)


def _linked(rows: DataFrame, first: Column, shingle: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of each row, and each distinct one with the root of its group.

    ``rows`` has a text and long columns. The first result holds these columns and
    ``print``, the second ``print``, ``root`` (the smallest fingerprint of the
    group, never null) and ``least``, the smallest ``first`` of its rows.
    """
    if not 0 <= most_bits <= 2:
        raise ValueError("the keys cover at most two differing bits")
    spark = rows.sparkSession
    names = [c for c in rows.columns if c != "text"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(t or b"", shingle) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [*map(batch.column, names), pa.array(np.array(prints, np.uint64).view(np.int64))], [*names, "print"])

    path = fresh_dir(spark, "fingerprints")
    rows.mapInArrow(by_size("text", work), ", ".join(f"{c} long" for c in [*names, "print"])).write.parquet(path)
    prints = spark.read.parquet(path)
    nodes = prints.groupBy("print").agg(F.min(first).alias("least"))

    def keyed(batches):
        for batch in batches:
            values = batch.column("print").to_numpy()
            rows, keys = join_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "print"])

    keys = nodes.select("print").mapInArrow(keyed, "key long, print long")
    other = keys.select(F.col("key").alias("other_key"), F.col("print").alias("b"))
    links = keys.withColumnRenamed("print", "a").join(
        other, (F.col("key") == F.col("other_key")) & (F.col("a") < F.col("b"))
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)).select("a", "b")
    roots = connected_components(links)
    return prints, nodes.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``most_bits`` (0 to 2) bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id of the group. Equal fingerprints are one node, so exact
    copies cost nothing beyond their row. A null text counts as empty: such
    documents have fingerprint 0 and are linked like any other. A null doc_id is
    no smallest one unless all of the group are null.
    """
    prints, placed = _linked(docs.select("doc_id", "text"), F.col("doc_id"), shingle, most_bits)
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(groups, "root").select(F.col("print").alias("same"), "component_id")
    return prints.join(named, F.col("print") == F.col("same")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest doc_id.

    Groups are those of ``near_duplicates``, told apart by fingerprint, so documents
    may lack a doc_id or share one. A null doc_id comes last; among equal ones the
    hash of the text decides.
    """
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    _, placed = _linked(identified(docs), first, shingle, most_bits)
    kept = placed.groupBy("root").agg(F.min("least").alias("least")).select("least.doc_id", "least.version")
    # Packed into one column, a document's own columns cannot clash with those added here.
    packed = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col("doc.doc_id").alias("own_id"), F.xxhash64(F.coalesce("doc.text", F.lit(""))).alias("own_version"))
    return packed.join(
        kept, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_version") == F.col("version")), "left_semi",
    ).dropDuplicates(["own_id", "own_version"]).select("doc.*")


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
