"""Small mergeable summaries per month or quarter, and the questions they answer.

Each job stores one summary per period and answers from those alone, so another run of
months, or another pair of quarters, needs no pass over the facts:

* bitmaps of keys give exact distinct counts, since the union of months is a bitwise or;
* quantile sketches of a price can be merged over any months;
* sketches of customer keys tell how many are in both of two quarters;
* a weighted sample of rows estimates the price of any slice, and merges with others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import DateLike, as_date, segment_of, text_date_in, to_pydate
from starweave.operators.flatten import FLAT_PARTS, flat_table, hashed_flat_table, lines_with_keys
from starweave.operators.sampling import draw, look_up, row_hash, weighted_sample
from starweave.plans.fact_rollup import DEFAULT_INTERVAL
from starweave.plans.reference_sql import sql_date, with_flat
from starweave.plans.reports import flat_from
from starweave.sources.extracts import read_star
from starweave.workspace import fresh_dir

KEYS = {"orders": "o_orderkey", "customers": "o_custkey"}
QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


# --------------------------------------------------------------------------- distinct keys

def key_bitmaps(flat: DataFrame, interval: tuple[DateLike, DateLike] = DEFAULT_INTERVAL) -> DataFrame:
    """Per ship month and kind of key, the keys of the shipped rows as bitmaps: month, kind, bucket, bits.

    A bucket stands for a fixed range of key values. ``month`` counts months from year 0.
    """
    ship = as_date("l_shipdate")
    rows = flat.where(text_date_in("l_shipdate", *interval)).select(
        _month_number(ship).alias("month"),
        F.explode(F.create_map(*[x for k, c in KEYS.items() for x in (F.lit(k), F.col(c))])).alias("kind", "key"))
    return rows.where(F.col("key").isNotNull()).groupBy("month", "kind", F.bitmap_bucket_number("key").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("key")).alias("bits"))


def distinct_in_windows(bitmaps: DataFrame, interval: tuple[DateLike, DateLike] = DEFAULT_INTERVAL,
                        windows: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """Exact distinct keys of the last 1, 3 and 12 months, for every month of the interval, from stored bitmaps."""
    start, end = map(to_pydate, interval)
    first, last = start.year * 12 + start.month - 1, end.year * 12 + end.month - 1 - (end.day == 1)

    def windows_with(months: int) -> Column:
        """The ends of all windows of this length that hold the month."""
        return F.transform(F.sequence("month", F.least(F.col("month") + months - 1, F.lit(last))),
                           lambda end: F.struct(end.alias("last"), F.lit(months).alias("window_months")))

    ends = F.explode(F.concat(*map(windows_with, windows)))
    united = bitmaps.select(ends.alias("at"), "kind", "bucket", "bits").groupBy(
        "at.last", "at.window_months", "kind", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    counts = united.groupBy("last", "window_months").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(k) for k in KEYS])
    every = bitmaps.sparkSession.createDataFrame(
        [(m, w) for m in range(first, last + 1) for w in windows], "last int, window_months int")
    month = F.format_string("%04d-%02d", F.floor(F.col("last") / 12), F.col("last") % 12 + 1)
    return every.join(counts, ["last", "window_months"], "left").select(
        month.alias("month"), "window_months", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in KEYS])


def distinct_by_window_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    """Distinct orders and customers per window, from the bitmaps at ``stored`` or from new ones."""
    return distinct_in_windows(spark.read.parquet(stored) if stored else _stored(
        key_bitmaps(flat_from(spark, base_dir)), fresh_dir(spark, "key-bitmaps")))


DISTINCT_BY_WINDOW_SQL = with_flat(f"""
, shipped AS (SELECT {sql_date('l_shipdate')} AS day, o_orderkey, o_custkey FROM flat),
windows AS (SELECT m::DATE AS month, w FROM generate_series(DATE '1993-01-01', DATE '1997-12-01', INTERVAL 1 MONTH) s(m),
            (VALUES (1), (3), (12)) v(w))
SELECT strftime(month, '%Y-%m') AS month, w AS window_months, count(DISTINCT o_orderkey) AS orders,
       count(DISTINCT o_custkey) AS customers
FROM windows LEFT JOIN shipped ON day >= greatest(month - to_months(w - 1), DATE '1993-01-01')
  AND day < least(month + INTERVAL 1 MONTH, DATE '1997-12-31')
GROUP BY 1, 2""")


# --------------------------------------------------------------------------- price quantiles

def price_sketches(flat: DataFrame, interval: tuple[DateLike, DateLike] = DEFAULT_INTERVAL, k: int = 800) -> DataFrame:
    """Per ship month the number of priced rows and a quantile sketch of their prices: segment, rows, sketch.

    With ``k`` of 800 the rank error is about 0.3 percent.
    """
    price = F.col("l_extendedprice")
    return (flat.where(text_date_in("l_shipdate", *interval) & price.isNotNull() & ~F.isnan(price))
            .groupBy(segment_of(as_date("l_shipdate")).alias("segment"))
            .agg(F.count("*").alias("rows"), F.kll_sketch_agg_double(price, F.lit(k)).alias("sketch")))


def price_quantiles(sketches: DataFrame, whole: str = "all", quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Estimated price quantiles of each stored month and of all together, which merges their sketches."""
    merged = (sketches.agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch").alias("sketch"))
              .where("rows > 0").select(F.lit(whole).alias("segment"), "rows", "sketch"))
    asked = F.array(*[F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias("price"))
                      for q in quantiles])
    return sketches.unionByName(merged).select("segment", "rows", F.inline(asked)).select("segment", "q", "rows", "price")


def price_quantiles_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    """Price quantiles per month and overall, from the sketches at ``stored`` or from new ones."""
    return price_quantiles(spark.read.parquet(stored) if stored else _stored(
        price_sketches(flat_from(spark, base_dir)), fresh_dir(spark, "price-sketches")))


# --------------------------------------------------------------------------- returning customers

def customer_sketches(orders: DataFrame, size: int = 16) -> DataFrame:
    """Per quarter with orders a sketch of its customers: quarter (counted from year 0) and sketch.

    A sketch keeps up to 2**``size`` hashes; until then counts are exact, and beyond they err by under one percent.
    """
    day = as_date("o_orderdate")
    return (orders.where(day.isNotNull() & F.col("o_custkey").isNotNull())
            .groupBy((F.year(day) * 4 + F.quarter(day) - 1).alias("quarter"))
            .agg(F.theta_sketch_agg("o_custkey", size).alias("sketch")))


def customer_overlap(sketches: DataFrame) -> DataFrame:
    """Estimated customers of every two quarters, and how many ordered in both."""
    latest = sketches.agg(F.max("quarter")).scalar()
    pairs = sketches.select("quarter", "sketch", latest.alias("latest")).where("quarter < latest").select(
        F.col("quarter").alias("first"), F.col("sketch").alias("one"),
        F.explode(F.sequence(F.col("quarter") + 1, "latest")).alias("second"))
    both = pairs.join(sketches.select(F.col("quarter").alias("second"), F.col("sketch").alias("other")), "second")
    label = lambda c: F.format_string("%04d-Q%d", F.floor(F.col(c) / 4), F.col(c) % 4 + 1)
    return both.select(
        label("first").alias("first_quarter"), label("second").alias("second_quarter"),
        F.theta_sketch_estimate("one").alias("customers_first"), F.theta_sketch_estimate("other").alias("customers_second"),
        F.theta_sketch_estimate(F.theta_intersection("one", "other")).alias("customers_both"))


def customer_overlap_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    """Returning customers of any two quarters, from the sketches at ``stored`` or from new ones."""
    return customer_overlap(spark.read.parquet(stored) if stored else _stored(
        customer_sketches(spark.read.parquet(f"{base_dir}/purchase.parquet")), fresh_dir(spark, "customer-sketches")))


CUSTOMER_OVERLAP_SQL = f"""
WITH active AS (SELECT DISTINCT o_custkey AS who, year(day) || '-Q' || quarter(day) AS q
                FROM (SELECT o_custkey, {sql_date('o_orderdate')} AS day FROM purchase) WHERE day IS NOT NULL),
sizes AS (SELECT q, count(*) AS n FROM active GROUP BY q),
common AS (SELECT a.q AS one, b.q AS other, count(*) AS n FROM active a JOIN active b ON a.who = b.who AND a.q < b.q GROUP BY ALL)
SELECT a.q AS first_quarter, b.q AS second_quarter, a.n AS customers_first, b.n AS customers_second,
       coalesce(c.n, 0) AS customers_both
FROM sizes a JOIN sizes b ON a.q < b.q LEFT JOIN common c ON c.one = a.q AND c.other = b.q"""


# --------------------------------------------------------------------------- weighted sample

def price_sample_job(spark: SparkSession, base_dir: str, stored: str | None = None, k: int = 10_000,
                     seed: int = 0) -> DataFrame:
    """A sample of the flat rows, from those at ``stored`` or new ones, whose weights estimate the price of any slice.

    Both ways give the same sample. Without a stored table all flat rows compete as hashes,
    and only the rows that win are then joined in full. Samples of separate parts are merged
    by ``operators.sampling.merge_samples``.
    """
    price, keys = "l_extendedprice", ["l_orderkey", "l_partkey", "l_suppkey"]
    told_by = [row_hash(*columns) for columns in FLAT_PARTS.values()]
    if stored:
        return weighted_sample(spark.read.parquet(stored), price, k, seed, told_by)
    star = read_star(spark, base_dir)
    won = _stored(draw(hashed_flat_table(star, [price]), price, k, seed, [F.col(c) for c in FLAT_PARTS], keys),
                  fresh_dir(spark, "drawn"))
    return look_up(won, flat_table(lines_with_keys(star, won)), price, seed, told_by)
