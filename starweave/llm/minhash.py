"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document is described by the minima of many universal hash functions over its
shingles. Runs of minima, the bands, are join keys: documents as similar as asked
share at least one of them but for a chance of less than one in a hundred million.
Documents that share a band are compared where they meet, first by the share of
equal minima (the signature), then by their full sets. Verified links are joined to
groups by alternating large-star and small-star rounds.

Documents with equal sets are one node. A band's documents are compared in blocks
of bounded size, and only links that join separate groups of a block are passed on,
so the links never outnumber the nodes of the blocks. The comparisons themselves
grow with the square of the different sets that share a band.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.arrays import EncodedWords, as_binary, by_size, offsets, spans
from starweave.llm.components import connected_components
from starweave.workspace import fresh_dir

BANDS, ROWS = 32, 5
#: Factors (odd) and terms of the hash functions, universal in their upper bits.
FACTORS, TERMS = np.random.default_rng(7).integers(0, 1 << 31, (2, BANDS * ROWS)).astype(np.uint32) * 2 + 1
#: Most shingles and documents of a band in one block.
BLOCK_SHINGLES, BLOCK_ROWS = 1_000_000, 1000


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: list[bytes], words: EncodedWords, shingle: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words
    than a shingle is one shingle; one without words has none.
    """
    sets = []
    for joined in words.join([t.lower().split() for t in texts]):
        word = np.frombuffer(joined, "<u8")
        size = min(shingle, len(word))
        hashes = np.full(max(len(word) - size + 1, 0) if size else 0, size, np.uint64)
        for step in range(size):
            hashes = _mixed(hashes + word[step:step + len(hashes)])
        sets.append(np.unique(hashes))
    return sets


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row per set with its least value under each hash function. No set may be empty."""
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    sizes = offsets([len(s) for s in sets])
    group = sizes[:-1] // 50_000  # what a processor keeps close
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sets)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            values = (np.concatenate(sets[a:b]) >> np.uint64(32)).astype(np.uint32)
            for k, (factor, term) in enumerate(zip(FACTORS, TERMS)):
                out[a:b, k] = np.minimum.reduceat(values * factor + term, sizes[a:b] - sizes[a])
    return out


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each row of minima."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(least), BANDS))
    for row in range(ROWS):
        keys = _mixed(keys + _mixed(least[:, row::ROWS].astype(np.uint64) + np.uint64(1)))
    return keys


def _hasher() -> EncodedWords:
    return EncodedWords(lambda words: [xxhash.xxh64_digest(w) for w in words])


def _described(texts: DataFrame, shingle: int) -> DataFrame:
    """doc_id, version (hash of the text), node (hash of the shingle set), n_shingles and band keys."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist(), _hasher(), shingle)
        full = [s for s in sets if len(s)]
        keys = band_keys(minima(full)) if full else np.zeros((0, BANDS), np.uint64)
        edge = offsets([BANDS * (len(s) > 0) for s in sets]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"),
             pa.array(np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)),
             pa.array([len(s) for s in sets], pa.int64()),
             pa.ListArray.from_arrays(edge, pa.array(keys.ravel().view(np.int64)))],
            ["doc_id", "version", "node", "n_shingles", "keys"])

    return texts.mapInArrow(by_size("text", work),
                            "doc_id long, version long, node long, n_shingles long, keys array<long>")


def links_within(sets: list[np.ndarray], signs: np.ndarray, apart: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Pairs of sets that are similar enough and join groups not yet linked.

    With ``apart`` only sets that differ in it are compared. The signature rules a
    pair out if its share of equal minima lies six standard deviations too low.
    """
    share = percent / 100
    least = signs.shape[1] * (share - 6 * np.sqrt(share * (1 - share) / signs.shape[1]))
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    size = np.array([len(s) for s in sets])
    edge, marked = offsets(size), np.zeros(len(ids), bool)
    group, found = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        open_ = group[i + 1:] != group[i]
        if apart is not None:
            open_ &= apart[i + 1:] != apart[i]
        other = i + 1 + np.flatnonzero(open_)
        other = other[100 * np.minimum(size[other], size[i]) >= percent * np.maximum(size[other], size[i])]
        other = other[(signs[other] == signs[i]).sum(1) >= least]
        if not len(other):
            continue
        own = ids[edge[i]:edge[i + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[ids[spans(edge[other], size[other])]], offsets(size[other])[:-1], dtype=np.int64)
        marked[own] = False
        for j in other[100 * common >= percent * (size[i] + size[other] - common)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((i, int(j)))
    return found


def _links(texts: DataFrame, rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Verified links between nodes, enough to connect all that are linked: columns a and b."""
    spark = rows.sparkSession
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("version").alias("version"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys"))
    entries = nodes.select("node", "n", F.explode("keys").alias("key"))
    # Bands with the same members are compared once.
    bands = (entries.groupBy("key").agg(F.count("*").alias("members"), F.sum("n").alias("shingles"),
                                        F.bit_xor(F.xxhash64("node")).alias("who"))
             .where("members > 1").groupBy("members", "shingles", "who").agg(F.min("key").alias("band")))
    parts = F.greatest(F.ceil(F.col("shingles") / BLOCK_SHINGLES), F.ceil(F.col("members") / BLOCK_ROWS)).cast("int")
    path = fresh_dir(spark, "bands")
    entries.join(bands.select("band", parts.alias("parts")), F.col("key") == F.col("band")).select(
        "node", "band", "parts").write.parquet(path)
    members = spark.read.parquet(path)

    def prepared(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist(), _hasher(), shingle)
        signs = minima(sets).astype(np.uint8)  # the last byte of each minimum is enough to compare them
        return pa.RecordBatch.from_arrays(
            [batch.column("node"), as_binary(np.concatenate(sets), [len(s) for s in sets]),
             as_binary(signs.ravel(), [signs.shape[1]] * len(signs))], ["node", "hashes", "signs"])

    needed = members.select("node").distinct().join(nodes.select("node", "version"), "node").select(
        "node", F.col("version").alias("_version"))
    sets = (texts.select("version", "text").join(needed, F.col("version") == F.col("_version"))
            .dropDuplicates(["node"]).select("node", "text")
            .mapInArrow(by_size("text", prepared), "node long, hashes binary, signs binary"))
    slots = members.count() // 500 + 1
    own, other = F.pmod(F.xxhash64("node"), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = members.select("node", "band", own.alias("own"), other.alias("other")).select(
        "node", "band", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    blocks = dealt.join(sets, "node").withColumn("slot", F.pmod(F.xxhash64("band", "low", "high"), F.lit(slots)))

    def compare(table: pa.Table) -> pa.Table:
        band, low, high, part, node = (table.column(c).to_numpy() for c in ("band", "low", "high", "own", "node"))
        hashes, signs = table.column("hashes"), table.column("signs")
        order = np.lexsort((node, high, low, band))
        new = np.flatnonzero(np.append(True, np.any([np.diff(c[order]) != 0 for c in (band, low, high)], axis=0)))
        pairs = []
        for at in np.split(order, new[1:]):
            if len(at) > 1:
                found = links_within([np.frombuffer(hashes[int(i)].as_buffer(), "<u8") for i in at],
                                     np.stack([np.frombuffer(signs[int(i)].as_buffer(), np.uint8) for i in at]),
                                     None if low[at[0]] == high[at[0]] else part[at], percent)
                pairs += [(node[at[i]], node[at[j]]) for i, j in found]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return blocks.groupBy("slot").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, percent: int = 85) -> DataFrame:
    """Group documents linked by shingle sets that overlap in at least ``percent`` of their union.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per
    document: doc_id, n_shingles (size of its set), component_id (smallest doc_id
    of its group) and kept (whether that is its own). A null or blank text has an
    empty set and is linked with nothing, so it is its own group, also without a
    doc_id. Repeated rows are answered each. A null doc_id is no smallest one unless
    all of the group are null; then component_id is null and the rows are kept.
    """
    if not 50 <= percent <= 100:
        raise ValueError("the bands find similarities from a half on; below 85 percent they may miss some")
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.alias("text"))
    path = fresh_dir(spark, "minima")
    _described(texts, shingle).write.parquet(path)
    rows = spark.read.parquet(path)
    path = fresh_dir(spark, "similar")
    _links(texts, rows, shingle, percent).write.parquet(path)
    roots = connected_components(spark.read.parquet(path))
    placed = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least")).join(
        roots.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left").select(
        "node", "least", F.coalesce("root", "node").alias("root"))
    groups = placed.groupBy("root").agg(F.min("least").alias("first"))
    named = placed.join(groups, "root").select(F.col("node").alias("same"), "first")
    found = rows.join(named, (F.col("node") == F.col("same")) & (F.col("n_shingles") > 0), "left")
    component = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by three-word shingles and 85 percent of common ones."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
