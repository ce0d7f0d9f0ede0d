"""The day rollup of the flat fact table and the reports answered from it.

The rollup keeps flat rows shipped in an interval, truncates time to the ship
day, groups by 36 dimensions and computes nine metrics. It is stored as month
segments with its metrics as doubles; the reports below re-aggregate
those stored metrics and turn them into doubles only in their output.

Reports keep the source formulas of the rollup's own pricing summary, which
differ from the flat-table summary on purpose: ``sum_charge`` is price minus
tax amount, ``avg_disc`` is a mean amount, and ``count_order`` counts orders.
``gross_charge`` (price - discount amount + tax amount) is the figure that
equals the flat summary's charge; ``reconcile_pricing`` checks that it does.

Order, customer and offer values are summed once per line (line-weighted), so
the rollup's ``o_totalprice`` counts an order's total once for each of its
lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions import measures as M
from starweave.functions.dates import (
    DateLike, as_date, month_label, segment_of, text_date_in, time_bucket, to_pydate, utc_midnight,
)
from starweave.operators import rollup as R
from starweave.operators.flatten import PLACE, in_place, placed_flat_table
from starweave.plans.reference_sql import sql_date, with_flat
from starweave.plans.reports import flat_from
from starweave.sources.delimited import read_delimited
from starweave.sources.extracts import read_star
from starweave.workspace import fresh_dir

# The 36 dimensions of the day rollup, in stored order.
FACT_DIMENSIONS = [
    "o_orderkey", "o_orderdate", "o_orderstatus", "o_orderpriority", "o_clerk", "o_shippriority", "o_comment",
    "l_returnflag", "l_linestatus", "l_commitdate", "l_receiptdate", "l_shipinstruct", "l_shipmode", "l_comment",
    "ps_comment", "s_name", "s_address", "s_phone", "s_comment", "s_nation", "s_region", "p_name", "p_mfgr",
    "p_brand", "p_type", "p_size", "p_container", "p_retailprice", "p_comment", "c_name", "c_address", "c_phone",
    "c_mktsegment", "c_comment", "c_nation", "c_region",
]
METRICS = ["count", "sum_l_quantity", "sum_ps_availqty", "o_totalprice", "l_extendedprice", "ps_supplycost",
           "c_acctbal", "discount_amount", "tax_amount"]
DEFAULT_INTERVAL = ("1993-01-01", "1997-12-31")
TIME = "day"


def fact_metrics() -> dict[str, Column]:
    """The nine rollup metrics as aggregates of flat rows."""
    return {
        "count": F.count(F.lit(1)),
        "sum_l_quantity": M.truncated_long_sum("l_quantity"),
        "sum_ps_availqty": M.truncated_long_sum("ps_availqty"),
        "o_totalprice": F.sum(M.money("o_totalprice")),
        "l_extendedprice": F.sum(M.money("l_extendedprice")),
        "ps_supplycost": F.sum(M.money("ps_supplycost")),
        "c_acctbal": F.sum(M.money("c_acctbal")),
        "discount_amount": F.sum(M.discount_amount()),
        "tax_amount": F.sum(M.tax_amount()),
    }


def build_fact_rollup(flat: DataFrame, interval: tuple[DateLike, DateLike] = DEFAULT_INTERVAL,
                      dimensions: Sequence[str] = FACT_DIMENSIONS, exclude: Sequence[str] = (),
                      strict: bool = False) -> DataFrame:
    """Day rollup of flat rows shipped in ``[start, end)``, metrics as doubles.

    Rows whose ship date is null or unreadable are rejected. With ``strict``
    the build fails instead when any such row exists.
    """
    if strict:
        bad = flat.where(as_date("l_shipdate").isNull()).limit(1).count()
        if bad:
            raise ValueError("flat rows with a null or unreadable ship date; build with strict=False to skip them")
    dims = [d for d in dimensions if d not in set(exclude)]
    start, end = interval
    # A row's place depends on its order and month alone, so as a key it leaves the groups as they are.
    place = [PLACE] if PLACE in flat.columns and "o_orderkey" in dims else []
    return R.build(flat, as_date("l_shipdate"), TIME, dims + place, fact_metrics(),
                   where=text_date_in("l_shipdate", start, end)).drop(PLACE)


def placed_fact_rollup(star: dict[str, DataFrame], interval: tuple[DateLike, DateLike] = DEFAULT_INTERVAL) -> DataFrame:
    """The day rollup of the extracts, its rows dealt to tasks by segment."""
    lines = star["lineitem"].where(text_date_in("l_shipdate", *interval))
    return build_fact_rollup(placed_flat_table(dict(star, lineitem=lines), segment_of(as_date("l_shipdate"))), interval)


def reported(rollup: DataFrame, keep_segment: bool = False) -> DataFrame:
    """The rollup as reported; the segment is dropped
    unless ``keep_segment``, in which case it comes first."""
    cols = [F.col(c).cast("double").alias(c) if c in METRICS and c not in
            ("count", "sum_l_quantity", "sum_ps_availqty") else F.col(c)
            for c in rollup.columns if c != R.SEGMENT]
    if keep_segment:
        cols = [F.col(R.SEGMENT)] + cols
    return rollup.select(*cols)


def ingest_fact_rollup(spark: SparkSession, base_dir: str, path: str | None = None,
                       interval: tuple[DateLike, DateLike] = DEFAULT_INTERVAL, replace: bool = False) -> DataFrame:
    """Build the day rollup from the extracts, store it as month segments under
    ``path`` and return the stored rows (with their ``segment``)."""
    rollup = placed_fact_rollup(read_star(spark, base_dir), interval)
    target = path or fresh_dir(spark, "fact-rollup")
    R.write_segments(rollup, target, TIME, replace=replace, placed=True)
    return R.read_segments(spark, target, rollup.schema)


def stored_rollup(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    """The rollup stored at ``stored``, or a new one from the extracts when no path is given."""
    if stored is None:
        return ingest_fact_rollup(spark, base_dir)
    kept = [f for f in spark.read.parquet(stored).schema.fields if f.name != R.SEGMENT]
    return R.read_segments(spark, stored, T.StructType(kept))


def ingest_flat_text(spark: SparkSession, folder: str, schema: T.StructType, path: str | None = None,
                     interval: tuple[DateLike, DateLike] = DEFAULT_INTERVAL, ignore_invalid: bool = False,
                     replace: bool = False) -> DataFrame:
    """Build and store the day rollup from exported flat text, the ``part*`` files of ``folder``.

    A record with another number of fields, or with a value that its column's type
    cannot read, fails the job; with ``ignore_invalid`` it is left out. Empty text is null.
    """
    rows = read_delimited(spark, folder, schema, path_glob="part*",
                          mode="DROPMALFORMED" if ignore_invalid else "FAILFAST", whole_records=True)
    # The reader stops at the first filtered field, so filters must not reach it: they apply to nullif(...).
    flat = rows.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                         else F.col(f.name) for f in schema.fields])
    placed = in_place(flat, segment_of(as_date("l_shipdate")))
    rollup, target = build_fact_rollup(placed, interval), path or fresh_dir(spark, "text-rollup")
    R.write_segments(rollup, target, TIME, replace=replace, placed=True)
    return reported(R.read_segments(spark, target, rollup.schema))


def fact_rollup_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return reported(stored_rollup(spark, base_dir, stored))


_DIMS_SQL = ", ".join(FACT_DIMENSIONS)


def rollup_sql(start: str = "1993-01-01", end: str = "1997-12-31") -> str:
    """DuckDB: the day rollup over flat rows shipped in [start, end)."""
    return f"""
SELECT {sql_date('l_shipdate')} AS day, {_DIMS_SQL}, count(*) AS count,
       sum(trunc(l_quantity)::BIGINT)::BIGINT AS sum_l_quantity, sum(ps_availqty)::BIGINT AS sum_ps_availqty,
       sum(o_totalprice) AS o_totalprice, sum(l_extendedprice) AS l_extendedprice,
       sum(ps_supplycost) AS ps_supplycost, sum(c_acctbal) AS c_acctbal,
       sum(l_extendedprice * l_discount) AS discount_amount,
       sum(l_extendedprice * (1 - l_discount) * l_tax) AS tax_amount
FROM flat
WHERE {sql_date('l_shipdate')} >= DATE '{start}' AND {sql_date('l_shipdate')} < DATE '{end}'
GROUP BY ALL"""


def with_rollup(body: str) -> str:
    return with_flat(f", rollup AS ({rollup_sql()})\n{body}")


FACT_ROLLUP_SQL = with_rollup("SELECT * FROM rollup")


# --------------------------------------------------------------------------- pricing

def _pricing_aggregates(with_disc_price2: bool) -> dict[str, Column]:
    aggs = {
        "count": F.sum("count"),
        "sum_quantity": F.sum("sum_l_quantity"),
        "_base": F.sum("l_extendedprice"),
        "_disc": F.sum("discount_amount"),
        "_tax": F.sum("tax_amount"),
    }
    if with_disc_price2:
        aggs["_dp2"] = F.sum(F.col("sum_l_quantity") * F.col("discount_amount") / F.lit(100))
    aggs["count_order"] = F.count_distinct("o_orderkey")
    return aggs


def _pricing_columns(with_disc_price2: bool, with_gross: bool) -> list[Column]:
    base, disc, tax, cnt = F.col("_base"), F.col("_disc"), F.col("_tax"), F.col("count")
    cols = [
        F.col("count"), F.col("sum_quantity"), base.cast("double").alias("sum_base_price"),
        disc.cast("double").alias("l_discount"), tax.cast("double").alias("l_tax"),
    ]
    if with_disc_price2:
        cols.append(F.col("_dp2").cast("double").alias("sum_disc_price2"))
    cols += [
        F.col("count_order"),
        (base - disc).cast("double").alias("sum_disc_price"),
        (base - tax).cast("double").alias("sum_charge"),
        M.ratio(F.col("sum_quantity"), cnt).alias("avg_qty"),
        M.ratio(base, cnt).alias("avg_price"),
        M.ratio(disc, cnt).alias("avg_disc"),
    ]
    if with_gross:
        cols.append((base - disc + tax).cast("double").alias("gross_charge"))
    return cols


def rollup_pricing_summary(rollup: DataFrame, start: DateLike = "1993-01-01", end: DateLike = "1998-09-01",
                           limit: int = 10) -> DataFrame:
    """Pricing summary from the stored day rollup by flag and status, first
    ``limit`` in order of the two."""
    out = R.group_by(rollup, TIME, intervals=[(to_pydate(start), to_pydate(end))],
                     dimensions=["l_returnflag", "l_linestatus"], aggregations=_pricing_aggregates(True))
    return (out.select("l_returnflag", "l_linestatus", *_pricing_columns(True, True))
               .orderBy(F.col("l_returnflag").asc_nulls_first(), F.col("l_linestatus").asc_nulls_first())
               .limit(limit))


def rollup_pricing_summary_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return rollup_pricing_summary(stored_rollup(spark, base_dir, stored))


_PRICING_SQL_MEASURES = """
       sum(count)::BIGINT AS count, sum(sum_l_quantity)::BIGINT AS sum_quantity,
       sum(l_extendedprice) AS sum_base_price, sum(discount_amount) AS l_discount, sum(tax_amount) AS l_tax,
       {dp2}count(DISTINCT o_orderkey) AS count_order,
       sum(l_extendedprice) - sum(discount_amount) AS sum_disc_price,
       sum(l_extendedprice) - sum(tax_amount) AS sum_charge,
       sum(sum_l_quantity) / sum(count) AS avg_qty, sum(l_extendedprice) / sum(count) AS avg_price,
       sum(discount_amount) / sum(count) AS avg_disc{gross}"""

ROLLUP_PRICING_SUMMARY_SQL = with_rollup(f"""
SELECT l_returnflag, l_linestatus, {_PRICING_SQL_MEASURES.format(
    dp2="sum(sum_l_quantity * discount_amount / 100) AS sum_disc_price2, ",
    gross=", sum(l_extendedprice) - sum(discount_amount) + sum(tax_amount) AS gross_charge")}
FROM rollup WHERE day >= DATE '1993-01-01' AND day < DATE '1998-09-01'
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST LIMIT 10""")


def rollup_pricing_monthly(rollup: DataFrame, start: DateLike = "1993-01-01", end: DateLike = "1993-03-01",
                           limit: int = 1000) -> DataFrame:
    """The rollup pricing summary per calendar month with a ``yyyy-MMM`` label,
    sorted by month bucket (not by label), flag and status."""
    out = R.group_by(rollup, TIME, intervals=[(to_pydate(start), to_pydate(end))],
                     bucket=lambda c: time_bucket(c, "month"),
                     dimensions=[F.trunc(F.col(TIME), "month").alias("_m"), "l_returnflag", "l_linestatus"],
                     aggregations=_pricing_aggregates(False))
    return (out.select("bucket", month_label("_m").alias("month"), "l_returnflag", "l_linestatus",
                       *_pricing_columns(False, False))
               .orderBy("bucket", F.col("l_returnflag").asc_nulls_first(), F.col("l_linestatus").asc_nulls_first())
               .limit(limit))


def rollup_pricing_monthly_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return rollup_pricing_monthly(stored_rollup(spark, base_dir, stored))


ROLLUP_PRICING_MONTHLY_SQL = with_rollup(f"""
SELECT date_trunc('month', day)::TIMESTAMP AS bucket, strftime(date_trunc('month', day), '%Y-%b') AS month,
       l_returnflag, l_linestatus, {_PRICING_SQL_MEASURES.format(dp2="", gross="")}
FROM rollup WHERE day >= DATE '1993-01-01' AND day < DATE '1993-03-01'
GROUP BY 1, 2, 3, 4 ORDER BY 1, 3 NULLS FIRST, 4 NULLS FIRST LIMIT 1000""")


# --------------------------------------------------------------------------- shipping priority

def rollup_shipping_priority(rollup: DataFrame, segment: str = "BUILDING", date: str = "1995-03-15",
                             end: DateLike = "1998-09-01", k: int = 10) -> DataFrame:
    """The shipping-priority top ten answered from the day rollup; revenue is
    the price sum less the discount-amount sum."""
    out = R.group_by(
        rollup, TIME, intervals=[(to_pydate(date), to_pydate(end))],
        where=(F.col("c_mktsegment") == segment) & (F.col("o_orderdate") < F.lit(date)),
        dimensions=["o_orderkey", "o_orderdate", "o_shippriority"],
        aggregations={"_p": F.sum("l_extendedprice"), "_d": F.sum("discount_amount")},
        post={"_rev": F.col("_p") - F.col("_d")},
        order=[F.col("_rev").desc(), F.col("o_orderdate").asc(), F.col("o_orderkey").asc()],
        limit=k,
    )
    return out.select("o_orderkey", "o_orderdate", "o_shippriority", F.col("_p").cast("double").alias("l_extendedprice"),
                      F.col("_d").cast("double").alias("l_discount"), F.col("_rev").cast("double").alias("revenue"))


def rollup_shipping_priority_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return rollup_shipping_priority(stored_rollup(spark, base_dir, stored))


ROLLUP_SHIPPING_PRIORITY_SQL = with_rollup("""
SELECT o_orderkey, o_orderdate, o_shippriority, sum(l_extendedprice) AS l_extendedprice,
       sum(discount_amount) AS l_discount, sum(l_extendedprice) - sum(discount_amount) AS revenue
FROM rollup
WHERE day >= DATE '1995-03-15' AND day < DATE '1998-09-01' AND c_mktsegment = 'BUILDING'
  AND o_orderdate < '1995-03-15'
GROUP BY 1, 2, 3 ORDER BY revenue DESC, o_orderdate, o_orderkey LIMIT 10""")


# --------------------------------------------------------------------------- totals and series

def rollup_order_totals(rollup: DataFrame, start: DateLike = "1993-01-01", end: DateLike = "1998-01-01") -> DataFrame:
    """Line count and line-weighted order total over an interval, grain all."""
    kept = R.within(rollup, TIME, [(to_pydate(start), to_pydate(end))])
    return kept.agg(F.sum("count").alias("count"), F.sum("o_totalprice").cast("double").alias("o_totalprice"))


def rollup_order_totals_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return rollup_order_totals(stored_rollup(spark, base_dir, stored))


ROLLUP_ORDER_TOTALS_SQL = with_rollup("""
SELECT sum(count)::BIGINT AS count, sum(o_totalprice) AS o_totalprice FROM rollup
WHERE day >= DATE '1993-01-01' AND day < DATE '1998-01-01'""")

DEFAULT_SERIES_INTERVALS = (("1993-01-01", "1998-01-01"),)


def rollup_timeseries(rollup: DataFrame, intervals: Sequence[tuple[DateLike, DateLike]] = DEFAULT_SERIES_INTERVALS,
                      grain: str = "month") -> DataFrame:
    """Metrics of the day rollup per time bucket, no dimensions."""
    ivs = [(to_pydate(s), to_pydate(e)) for s, e in intervals]
    return R.timeseries(rollup, TIME, lambda c: time_bucket(c, grain), {
        "count": F.sum("count"),
        "l_extendedprice": F.sum("l_extendedprice").cast("double"),
        "discount_amount": F.sum("discount_amount").cast("double"),
        "tax_amount": F.sum("tax_amount").cast("double"),
    }, ivs)


def rollup_timeseries_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return rollup_timeseries(stored_rollup(spark, base_dir, stored))


ROLLUP_TIMESERIES_SQL = with_rollup("""
SELECT date_trunc('month', day)::TIMESTAMP AS bucket, sum(count)::BIGINT AS count,
       sum(l_extendedprice) AS l_extendedprice, sum(discount_amount) AS discount_amount,
       sum(tax_amount) AS tax_amount
FROM rollup WHERE day >= DATE '1993-01-01' AND day < DATE '1998-01-01' GROUP BY 1 ORDER BY 1""")


def rollup_region_years(rollup: DataFrame, region: str = "ASIA", start: DateLike = "1994-01-01",
                        end: DateLike = "1997-01-01", limit: int = 25) -> DataFrame:
    """Interval, region filter, year bucket by supplier nation, summed metrics,
    revenue and mean price, sorted by revenue and cut to ``limit`` rows."""
    out = R.group_by(
        rollup, TIME, intervals=[(to_pydate(start), to_pydate(end))],
        where=F.col("s_region") == region,
        bucket=lambda c: time_bucket(c, "year"),
        dimensions=["s_nation"],
        aggregations={"count": F.sum("count"), "_p": F.sum("l_extendedprice"), "_d": F.sum("discount_amount")},
        post={"_rev": F.col("_p") - F.col("_d")},
        order=[F.col("_rev").desc(), F.col("bucket").asc(), F.col("s_nation").asc_nulls_first()],
        limit=limit,
    )
    return out.select("bucket", "s_nation", "count", F.col("_p").cast("double").alias("l_extendedprice"),
                      F.col("_d").cast("double").alias("discount_amount"), F.col("_rev").cast("double").alias("revenue"),
                      M.ratio(F.col("_p"), F.col("count")).alias("avg_price"))


def rollup_region_years_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return rollup_region_years(stored_rollup(spark, base_dir, stored))


ROLLUP_REGION_YEARS_SQL = with_rollup("""
SELECT date_trunc('year', day)::TIMESTAMP AS bucket, s_nation, sum(count)::BIGINT AS count,
       sum(l_extendedprice) AS l_extendedprice, sum(discount_amount) AS discount_amount,
       sum(l_extendedprice) - sum(discount_amount) AS revenue,
       CASE WHEN sum(count) = 0 THEN NULL ELSE sum(l_extendedprice) / sum(count) END AS avg_price
FROM rollup WHERE day >= DATE '1994-01-01' AND day < DATE '1997-01-01' AND s_region = 'ASIA'
GROUP BY 1, 2 ORDER BY revenue DESC, bucket, s_nation NULLS FIRST LIMIT 25""")


def top_values(rollup: DataFrame, dimension: str = "p_type", start: DateLike = "1993-01-01",
               end: DateLike = "1993-03-01", k: int = 10) -> DataFrame:
    """The ``k`` values of a dimension with most lines in an interval; ties go by value, null last."""
    order = [F.col("count").desc(), F.col(dimension).asc_nulls_last()]
    top = (R.within(rollup, TIME, [(to_pydate(start), to_pydate(end))])
           .groupBy(dimension).agg(F.sum("count").alias("count")).orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      F.col(dimension).cast("string").alias("value"), "count")


def top_values_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return top_values(stored_rollup(spark, base_dir, stored))


TOP_VALUES_SQL = with_rollup("""
SELECT row_number() OVER (ORDER BY sum(count) DESC, p_type NULLS LAST)::INT AS rank, p_type AS value,
       sum(count)::BIGINT AS count
FROM rollup WHERE day >= DATE '1993-01-01' AND day < DATE '1993-03-01'
GROUP BY p_type ORDER BY 1 LIMIT 10""")


# --------------------------------------------------------------------------- metadata

def rollup_freshness(rollup: DataFrame) -> DataFrame:
    """Earliest and latest day held, as UTC midnight timestamps."""
    return R.freshness(rollup, utc_midnight(TIME))


def rollup_freshness_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return rollup_freshness(stored_rollup(spark, base_dir, stored))


ROLLUP_FRESHNESS_SQL = with_rollup("SELECT min(day)::TIMESTAMP AS min_time, max(day)::TIMESTAMP AS max_time FROM rollup")


def rollup_profile(rollup: DataFrame) -> DataFrame:
    """Column profile of the rollup per month segment and merged."""
    shown = reported(rollup)
    return R.profile(shown, segment_of(TIME))


def rollup_profile_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return rollup_profile(stored_rollup(spark, base_dir, stored))


def rollup_reaggregate(rollup: DataFrame) -> DataFrame:
    """Merge the day rollup to (day, flag, status) by summing stored metrics."""
    out = rollup.groupBy(TIME, "l_returnflag", "l_linestatus").agg(
        *[F.sum(m).alias(m) for m in METRICS])
    return reported(out)


def rollup_reaggregate_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return rollup_reaggregate(stored_rollup(spark, base_dir, stored))


ROLLUP_REAGGREGATE_SQL = with_rollup("""
SELECT day, l_returnflag, l_linestatus, sum(count)::BIGINT AS count, sum(sum_l_quantity)::BIGINT AS sum_l_quantity,
       sum(sum_ps_availqty)::BIGINT AS sum_ps_availqty, sum(o_totalprice) AS o_totalprice,
       sum(l_extendedprice) AS l_extendedprice, sum(ps_supplycost) AS ps_supplycost, sum(c_acctbal) AS c_acctbal,
       sum(discount_amount) AS discount_amount, sum(tax_amount) AS tax_amount
FROM rollup GROUP BY 1, 2, 3""")


def order_cardinality(rollup: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct orders per flag and status beside the exact line count.

    A HyperLogLog sketch per group (relative standard deviation ``rsd``)
    replaces an exact distinct count, so no (group, order) pairs are shuffled.
    """
    return rollup.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum("count").alias("rows"), F.approx_count_distinct("o_orderkey", rsd).alias("count_order"))


def order_cardinality_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return order_cardinality(stored_rollup(spark, base_dir, stored))


def commit_year_summary(rollup: DataFrame) -> DataFrame:
    """Rollup rows grouped by the year of the commit date held as a dimension."""
    year = F.date_format(as_date("l_commitdate"), "yyyy")
    return (rollup.groupBy(year.alias("commit_year"))
                  .agg(F.sum("count").alias("count"), F.sum("l_extendedprice").cast("double").alias("l_extendedprice"))
                  .orderBy(F.col("commit_year").asc_nulls_first()))


def commit_year_summary_job(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return commit_year_summary(stored_rollup(spark, base_dir, stored))


COMMIT_YEAR_SUMMARY_SQL = with_rollup(f"""
SELECT strftime({sql_date('l_commitdate')}, '%Y') AS commit_year, sum(count)::BIGINT AS count,
       sum(l_extendedprice) AS l_extendedprice
FROM rollup GROUP BY 1 ORDER BY 1 NULLS FIRST""")


# --------------------------------------------------------------------------- storage

def stored_segments(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the rollup as month segment folders once and read it back, with
    ``segment`` (yyyy-MM of day) in front of the rollup columns."""
    rollup = placed_fact_rollup(read_star(spark, base_dir))
    target = path or fresh_dir(spark, "segments")
    R.write_segments(rollup, target, TIME, placed=True)
    return reported(R.read_segments(spark, target, rollup.schema), keep_segment=True)


def stored_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_segments(spark, base_dir)


def shard_rollup(spark: SparkSession, base_dir: str, target: int = 5_000_000, path: str | None = None) -> DataFrame:
    """Split each month segment of the stored rollup into hash-ordered shards of
    at most ``target`` rows, write each shard as its own file, and report the
    rows per (segment, shard) as read back from the files.

    Shards are cut from the stored segments, so the per-segment counts and the
    shard write both read Parquet instead of recomputing the rollup, and segments
    within the target are copied without a shuffle.
    """
    stored = ingest_fact_rollup(spark, base_dir)
    out = path or fresh_dir(spark, "shards")
    R.write_shards(stored, out, [TIME] + FACT_DIMENSIONS, target)
    back = spark.read.parquet(out)
    return (back.groupBy(F.col(R.SEGMENT).cast("string").alias("segment"), F.col("shard").cast("int").alias("shard"))
                .agg(F.count(F.lit(1)).alias("rows")))


def shard_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shard_rollup(spark, base_dir)


# --------------------------------------------------------------------------- reconcile

def reconcile_pricing(flat: DataFrame, rollup: DataFrame, start: DateLike = "1993-01-01",
                      end: DateLike = "1997-12-31") -> DataFrame:
    """Compare the pricing figures from the rollup with those from flat rows over
    one interval, per flag and status present on either side."""
    f = (flat.where(text_date_in("l_shipdate", start, end))
             .groupBy("l_returnflag", "l_linestatus")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(M.money("l_extendedprice")).alias("_fp"),
                  F.sum(M.charge()).alias("_fc")))
    r = (R.within(rollup, TIME, [(to_pydate(start), to_pydate(end))])
               .groupBy(F.col("l_returnflag").alias("_rf"), F.col("l_linestatus").alias("_rs"))
               .agg(F.sum("count").alias("rollup_lines"), F.sum("l_extendedprice").alias("_rp"),
                    (F.sum("l_extendedprice") - F.sum("discount_amount") + F.sum("tax_amount")).alias("_rc")))
    cond = F.col("l_returnflag").eqNullSafe(F.col("_rf")) & F.col("l_linestatus").eqNullSafe(F.col("_rs"))
    j = f.join(r, cond, "full_outer")

    def close(a: Column, b: Column) -> Column:
        return F.coalesce(F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * F.lit(1e-9), F.lit(False))

    fp, fc, rp, rc = (F.col(c).cast("double") for c in ("_fp", "_fc", "_rp", "_rc"))
    matches = F.coalesce(F.col("lines") == F.col("rollup_lines"), F.lit(False)) & close(fp, rp) & close(fc, rc)
    return j.select(
        F.coalesce("l_returnflag", "_rf").alias("l_returnflag"), F.coalesce("l_linestatus", "_rs").alias("l_linestatus"),
        "lines", "rollup_lines", fp.alias("price"), rp.alias("rollup_price"), fc.alias("charge"),
        rc.alias("rollup_charge"), matches.alias("matches"))


def reconcile_pricing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_pricing(flat_from(spark, base_dir), ingest_fact_rollup(spark, base_dir))


RECONCILE_PRICING_SQL = with_flat(f"""
SELECT l_returnflag, l_linestatus, count(*) AS lines, count(*) AS rollup_lines,
       sum(l_extendedprice) AS price, sum(l_extendedprice) AS rollup_price,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS charge,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS rollup_charge, true AS matches
FROM flat WHERE {sql_date('l_shipdate')} >= DATE '1993-01-01' AND {sql_date('l_shipdate')} < DATE '1997-12-31'
GROUP BY 1, 2""")


STORED_SEGMENTS_SQL = with_rollup("SELECT strftime(day, '%Y-%m') AS segment, * FROM rollup")

# With the default target of five million rows every segment of a modest
# rollup is a single shard numbered 0.
SHARD_ROLLUP_SQL = with_rollup(
    "SELECT strftime(day, '%Y-%m') AS segment, 0 AS shard, count(*) AS rows FROM rollup GROUP BY 1")
