"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, as column ``name``.

    A group may hold most of the rows: each is dealt by a hash of the whole row
    over as many parts as the session has shuffle partitions, numbered inside
    the part, and shifted by the count of the parts before it. Nulls form a
    group of their own. ``rows`` must give the same rows when read again.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (dealt.groupBy(key, "_part").agg(F.count("*").alias("_rows"))
             .select(F.col(key).alias("_key"), F.col("_part").alias("_at"),
                     F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(key, "_part").orderBy(*rows.columns)
    return (dealt.withColumn("_row", F.row_number().over(inside) - 1)
            .join(shift, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_at")))
            .select(*rows.columns, (F.col("_before") + F.col("_row")).alias(name)))
