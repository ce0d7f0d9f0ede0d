"""Calendar queries on ship and order dates: relative windows, year and month
columns, time buckets at a grain, month labels and the ISO export text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions import measures as M
from starweave.functions.dates import (
    DateLike, add_months, add_years, as_date, iso_instant_text, minus_days, month_label, text_date_in,
    time_bucket, to_pydate, year_text,
)
from starweave.plans.reference_sql import sql_date
from starweave.sources.extracts import read_extract


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_extract(spark, base_dir, "lineitem")


def relative_windows(anchor: DateLike) -> list[tuple[str, dt.date, dt.date, bool]]:
    """(name, start, end, end inclusive) of the three windows around ``anchor``."""
    a = to_pydate(anchor)
    return [
        ("minus_90_days", minus_days(a, 90), a, True),
        ("next_3_months", a, add_months(a, 3), False),
        ("next_1_year", a, add_years(a, 1), False),
    ]


def relative_period_counts(lines: DataFrame, anchor: DateLike = "1995-03-31") -> DataFrame:
    """Lines shipped in windows defined by an anchor date plus or minus days,
    months and years. All windows are counted in one pass over the lines."""
    windows = relative_windows(anchor)
    counts = lines.agg(*[
        F.count_if(text_date_in("l_shipdate", s, e, end_inclusive=inc)).alias(name)
        for name, s, e, inc in windows
    ])
    rows = F.array(*[
        F.struct(F.lit(name).alias("window"), F.lit(s).alias("window_start"), F.lit(e).alias("window_end"),
                 F.col(name).alias("lines"))
        for name, s, e, _ in windows
    ])
    return counts.select(F.inline(rows))


def relative_period_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return relative_period_counts(_lines(spark, base_dir))


RELATIVE_PERIOD_COUNTS_SQL = f"""
SELECT 'minus_90_days' AS "window", DATE '1994-12-31' AS window_start, DATE '1995-03-31' AS window_end,
       count(*) FILTER (WHERE {sql_date('l_shipdate')} BETWEEN DATE '1994-12-31' AND DATE '1995-03-31') AS lines
FROM order_line
UNION ALL
SELECT 'next_3_months', DATE '1995-03-31', DATE '1995-06-30',
       count(*) FILTER (WHERE {sql_date('l_shipdate')} >= DATE '1995-03-31' AND {sql_date('l_shipdate')} < DATE '1995-06-30')
FROM order_line
UNION ALL
SELECT 'next_1_year', DATE '1995-03-31', DATE '1996-03-31',
       count(*) FILTER (WHERE {sql_date('l_shipdate')} >= DATE '1995-03-31' AND {sql_date('l_shipdate')} < DATE '1996-03-31')
FROM order_line"""


def ship_calendar(lines: DataFrame) -> DataFrame:
    """Ship year and month (1-12) of every line; null for a null or unreadable date."""
    d = as_date("l_shipdate")
    return lines.select("l_orderkey", "l_linenumber", F.year(d).alias("ship_year"), F.month(d).alias("ship_month"))


def ship_calendar_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ship_calendar(_lines(spark, base_dir))


SHIP_CALENDAR_SQL = f"""
SELECT l_orderkey, l_linenumber, year({sql_date('l_shipdate')})::INT AS ship_year,
       month({sql_date('l_shipdate')})::INT AS ship_month
FROM order_line"""


def lines_by_bucket(lines: DataFrame, grain: str = "month") -> DataFrame:
    """Line count and price per ship-date bucket at ``grain`` (all, none, day,
    month or year); buckets are UTC midnights and lines without a date are left out."""
    d = as_date("l_shipdate")
    return (
        lines.where(d.isNotNull())
        .groupBy(time_bucket(d, grain).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("lines"), M.sum_money("l_extendedprice").alias("price"))
        .orderBy("bucket")
    )


def lines_by_bucket_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines_by_bucket(_lines(spark, base_dir))


LINES_BY_BUCKET_SQL = f"""
SELECT date_trunc('month', {sql_date('l_shipdate')})::TIMESTAMP AS bucket, count(*) AS lines,
       sum(l_extendedprice) AS price
FROM order_line WHERE {sql_date('l_shipdate')} IS NOT NULL GROUP BY 1 ORDER BY 1"""


def lines_by_month_label(lines: DataFrame) -> DataFrame:
    """Line count per ship month with a ``yyyy-MMM`` label, sorted by time, not text."""
    d = as_date("l_shipdate")
    return (
        lines.where(d.isNotNull())
        .groupBy(F.trunc(d, "month").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("bucket", month_label("bucket").alias("label"), "lines")
        .orderBy("bucket")
    )


def lines_by_month_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines_by_month_label(_lines(spark, base_dir))


LINES_BY_MONTH_LABEL_SQL = f"""
SELECT date_trunc('month', {sql_date('l_shipdate')})::DATE AS bucket,
       strftime(date_trunc('month', {sql_date('l_shipdate')}), '%Y-%b') AS label, count(*) AS lines
FROM order_line WHERE {sql_date('l_shipdate')} IS NOT NULL GROUP BY 1, 2 ORDER BY 1"""


def order_date_export(orders: DataFrame) -> DataFrame:
    """Order dates as the flat export writes them: ISO instant text and year text."""
    return orders.select("o_orderkey", iso_instant_text("o_orderdate").alias("o_orderdate_iso"),
                         year_text("o_orderdate").alias("order_year"))


def order_date_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_date_export(read_extract(spark, base_dir, "orders"))


ORDER_DATE_EXPORT_SQL = """
SELECT o_orderkey, o_orderdate || 'T00:00:00.000Z' AS o_orderdate_iso, substr(o_orderdate, 1, 4) AS order_year
FROM purchase"""
