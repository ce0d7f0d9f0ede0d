"""Weighted rendezvous hashing of records into shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.ranking import rank_within


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key: the lowest of one exponential draw per shard, each a hash of key and shard.

    A shard's share of the keys is its share of the weights. An added shard
    only takes keys to itself and a removed one only gives its own away, since
    the draws of all others stay. A null key is a key like any other.
    """
    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        wait = -F.log((bits.cast("double") + 0.5) / F.lit(float(1 << 53))) / F.lit(float(weight))
        return F.struct(wait.alias("wait"), F.lit(shard).alias("shard"))

    if len(weights) < 1 or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    return F.array_min(F.array(*[draw(i, w) for i, w in enumerate(weights)]))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], grown: Sequence[float]) -> DataFrame:
    """Place each document by its doc_id, with its slot in the shard and its shard after growth.

    Returns doc_id, size (bytes of the text and 16 of overhead), text_crc32,
    law (``key``), shard, slot (from 0 without gaps) and grown_shard, the shard
    under the weights ``grown``. A null text counts as empty; repeated rows each
    get a slot; rows with a null doc_id share one shard.
    """
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"))
    return rank_within(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def shard_documents_job(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """All documents over equal shards, and where one more shard would take them."""
    return shard_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), [1.0] * shards, [1.0] * (shards + 1))
