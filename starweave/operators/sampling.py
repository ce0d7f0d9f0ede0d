"""Weighted samples of bounded size that estimate the sum of any selection of rows.

Priority sampling gives each row the priority size / u, with u random between 0 and 1, and
keeps the k rows of highest priority. A kept row stands for its own size or for the next
priority after them, whichever is more; the expected weight of every row is then its size.

The random numbers are hashes of the row's values and the seed, so the same rows give the
same sample wherever they are stored. Equal rows must still get numbers of their own. Only
the smallest can be of use, and these are drawn in rising order from the number of copies,
so that a row that is repeated very often costs no more than k + 1 draws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHT = "weight"


def row_hash(*columns: Column | str) -> Column:
    """A hash of values that tells nulls in different columns apart."""
    return F.xxhash64(*[x for c in columns for x in (c, F.isnull(c))])


def _competing(rows: DataFrame, size: str, seed: int, told_by: Sequence[Column]) -> DataFrame:
    """The rows that take part, with a hash and their size."""
    return rows.where((F.col(size) > 0) & (F.col(size) < float("inf"))).withColumns({
        "_id": row_hash(F.lit(seed), *(told_by or rows.columns)), "_size": F.col(size).cast("double")})


def draw(rows: DataFrame, size: str, k: int = 10_000, seed: int = 0, told_by: Sequence[Column] = (),
         keep: Sequence[str] = ()) -> DataFrame:
    """The winners of a sample without their values: one row for equal ones, with a weight for each that won.

    ``rows`` needs only ``size`` and what ``told_by`` reads: values that tell rows apart, by
    default all columns. Columns named in ``keep``, alike in equal rows, stay with the winners.
    """
    copies = (_competing(rows, size, seed, told_by).groupBy("_id", "_size")
              .agg(F.count(F.lit(1)).alias("_copies"), *[F.min(c).alias(c) for c in keep])
              .select("*", F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(k + 1)).cast("int"))).alias("_copy")))
    # The smallest of n random numbers is 1 - v^(1/n) for a random v, and the next ones follow from those left.
    v = (F.shiftrightunsigned(F.xxhash64("_id", "_copy", F.lit(seed)), 11) + 0.5) / 2.0 ** 53
    smaller = Window.partitionBy("_id", "_size").orderBy("_copy").rowsBetween(Window.unboundedPreceding, 0)
    above = F.sum(F.log(v) / (F.col("_copies") - F.col("_copy") + 1)).over(smaller)
    best = [F.desc("_priority"), F.asc("_id"), F.asc("_copy")]
    first = copies.withColumn("_priority", F.col("_size") / -F.expm1(above)).orderBy(*best).limit(k + 1)
    # From here on there are at most k + 1 rows.
    next_one = F.max(F.when(F.col("_place") == k + 1, F.col("_priority"))).over(Window.partitionBy())
    return (first.withColumn("_place", F.row_number().over(Window.orderBy(*best)))
            .withColumn("_weight", F.greatest("_size", next_one)).where(F.col("_place") <= k)
            .groupBy("_id", "_size", *keep).agg(F.collect_list("_weight").alias("_weights")))


def look_up(won: DataFrame, rows: DataFrame, size: str, seed: int = 0, told_by: Sequence[Column] = ()) -> DataFrame:
    """The sample whose winners ``draw`` gave for the same ``size``, ``seed`` and ``told_by``, with all values of ``rows``."""
    found = (_competing(rows, size, seed, told_by).select(F.struct(*rows.columns).alias("_row"), "_id", "_size")
             .join(F.broadcast(won.select("_id", "_size", "_weights")), ["_id", "_size"])
             .groupBy("_id", "_size").agg(F.min("_row").alias("_row"), F.min("_weights").alias("_weights")))
    return found.select(*[F.col("_row")[c].alias(c) for c in rows.columns if c != WEIGHT],
                        F.explode("_weights").alias(WEIGHT))


def weighted_sample(rows: DataFrame, size: str, k: int = 10_000, seed: int = 0,
                    told_by: Sequence[Column] = ()) -> DataFrame:
    """``k`` of the rows, large ones likelier, with the ``weight`` for which each stands.

    Only rows with a finite ``size`` above 0 take part; with ``k`` or fewer of them all are
    returned, with their size as weight. For any condition, the weights of the sampled rows that
    meet it add up to an unbiased estimate of the sizes of all such rows. If the rows have a
    column ``weight``, the new one replaces it.

    The rows are read twice: first a hash, the size and the number of copies of each row compete,
    then the k winners are looked up.
    """
    return look_up(draw(rows, size, k, seed, told_by), rows, size, seed, told_by)


def merge_samples(samples: DataFrame, k: int = 10_000, seed: int = 0) -> DataFrame:
    """One sample of ``k`` rows from the union of samples of separate parts of a table.

    Each sampled row competes with the weight for which it stands, so estimates stay unbiased.
    """
    return weighted_sample(samples, WEIGHT, k, seed)
