"""Aggregations over the order lines and orders: grouped, global, by expression,
distinct, typed, scripted, post-aggregate arithmetic, top-k and full ordering.

All of them read a single extract, so each plan is one pruned Parquet scan, a
partial aggregate inside every task, one shuffle of partial results and a
final aggregate. A key holding a large share of rows is combined map-side
first, so no task receives more than one partial row per key and input task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions import measures as M
from starweave.functions.dates import as_date
from starweave.operators.ordering import with_position
from starweave.plans.reference_sql import sql_date
from starweave.sources.extracts import read_extract


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_extract(spark, base_dir, "lineitem")


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_extract(spark, base_dir, "orders")


# --------------------------------------------------------------------------- grouped

def mode_flag_summary(lines: DataFrame) -> DataFrame:
    """Count, quantity sum, mean price and largest discount by ship mode and return flag."""
    return lines.groupBy("l_shipmode", "l_returnflag").agg(
        F.count(F.lit(1)).alias("lines"),
        M.sum_of(M.quantity("l_quantity")).alias("qty"),
        M.mean("l_extendedprice").alias("avg_price"),
        F.max("l_discount").alias("max_discount"),
    )


def mode_flag_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mode_flag_summary(_lines(spark, base_dir))


MODE_FLAG_SUMMARY_SQL = """
SELECT l_shipmode, l_returnflag, count(*) AS lines, sum(l_quantity) AS qty,
       avg(l_extendedprice) AS avg_price, max(l_discount) AS max_discount
FROM order_line GROUP BY 1, 2"""


# --------------------------------------------------------------------------- global

def line_totals(lines: DataFrame) -> DataFrame:
    """One row over all lines: count, price, discount amount, first and last ship date."""
    d = as_date("l_shipdate")
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        M.sum_money("l_extendedprice").alias("price"),
        M.sum_of(M.discount_amount()).alias("discount_amount"),
        F.min(d).alias("min_ship"),
        F.max(d).alias("max_ship"),
    )


def line_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_totals(_lines(spark, base_dir))


LINE_TOTALS_SQL = f"""
SELECT count(*) AS lines, sum(l_extendedprice) AS price, sum(l_extendedprice * l_discount) AS discount_amount,
       min({sql_date('l_shipdate')}) AS min_ship, max({sql_date('l_shipdate')}) AS max_ship
FROM order_line"""


# --------------------------------------------------------------------------- by expression

def orders_by_year(orders: DataFrame) -> DataFrame:
    """Order count and total by the calendar year of the order date (null dates a group)."""
    return (
        orders.groupBy(F.year(as_date("o_orderdate")).alias("o_year"))
        .agg(F.count(F.lit(1)).alias("orders"), M.sum_money("o_totalprice").alias("total"))
        .orderBy(F.col("o_year").asc_nulls_first())
    )


def orders_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_by_year(_orders(spark, base_dir))


ORDERS_BY_YEAR_SQL = f"""
SELECT year({sql_date('o_orderdate')})::INT AS o_year, count(*) AS orders, sum(o_totalprice) AS total
FROM purchase GROUP BY 1 ORDER BY 1 NULLS FIRST"""


# --------------------------------------------------------------------------- distinct

def distinct_per_ship_year(lines: DataFrame) -> DataFrame:
    """Exact distinct orders, parts and suppliers beside the line count, per ship year.

    Catalyst expands each row once per distinct column and de-duplicates the
    (year, column, value) triples in a first aggregate that is hash-partitioned
    on the value too, so a busy year is spread over many tasks.
    """
    return lines.groupBy(F.year(as_date("l_shipdate")).alias("ship_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("l_orderkey").alias("orders"),
        F.count_distinct("l_partkey").alias("parts"),
        F.count_distinct("l_suppkey").alias("suppliers"),
    )


def distinct_per_ship_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_per_ship_year(_lines(spark, base_dir))


DISTINCT_PER_SHIP_YEAR_SQL = f"""
SELECT year({sql_date('l_shipdate')})::INT AS ship_year, count(*) AS lines,
       count(DISTINCT l_orderkey) AS orders, count(DISTINCT l_partkey) AS parts,
       count(DISTINCT l_suppkey) AS suppliers
FROM order_line GROUP BY 1"""


# --------------------------------------------------------------------------- typed sums

def typed_sums_by_month(lines: DataFrame) -> DataFrame:
    """Per ship month: row count, integer sum of truncated quantities, exact
    quantity sum and price sum. Lines without a ship date are left out."""
    d = as_date("l_shipdate")
    return (
        lines.where(d.isNotNull())
        .groupBy(F.trunc(d, "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            M.truncated_long_sum("l_quantity").alias("long_quantity"),
            M.sum_of(M.quantity("l_quantity")).alias("double_quantity"),
            M.sum_money("l_extendedprice").alias("price"),
        )
    )


def typed_sums_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_sums_by_month(_lines(spark, base_dir))


TYPED_SUMS_BY_MONTH_SQL = f"""
SELECT date_trunc('month', {sql_date('l_shipdate')})::DATE AS month, count(*) AS count,
       sum(trunc(l_quantity)::BIGINT)::BIGINT AS long_quantity, sum(l_quantity) AS double_quantity,
       sum(l_extendedprice) AS price
FROM order_line WHERE {sql_date('l_shipdate')} IS NOT NULL GROUP BY 1"""


# --------------------------------------------------------------------------- expression sums

def expression_sum(expr: Column) -> Column:
    """Sum of a caller's expression that starts at zero: a group where every
    value is null gives 0, not null."""
    return F.coalesce(F.sum(expr), F.lit(0)).cast("double")


def flag_status_expression_sums(
    lines: DataFrame,
    expressions: dict[str, Callable[[], Column]] | None = None,
) -> DataFrame:
    """Per flag and status, the zero-based sum of each named expression.

    The defaults are the tax amount, price * (1 - discount) * tax, and a
    quantity-weighted discount, quantity * price * discount / 100.
    """
    exprs = expressions or {
        "tax_amount": lambda: M.tax_amount(),
        "qty_disc": lambda: M.quantity("l_quantity") * M.discount_amount() / F.lit(100),
    }
    return lines.groupBy("l_returnflag", "l_linestatus").agg(
        *[expression_sum(fn()).alias(name) for name, fn in exprs.items()]
    )


def flag_status_expression_sums_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_status_expression_sums(_lines(spark, base_dir))


FLAG_STATUS_EXPRESSION_SUMS_SQL = """
SELECT l_returnflag, l_linestatus,
       coalesce(sum(l_extendedprice * (1 - l_discount) * l_tax), 0) AS tax_amount,
       coalesce(sum(l_quantity * l_extendedprice * l_discount / 100), 0) AS qty_disc
FROM order_line GROUP BY 1, 2"""


# --------------------------------------------------------------------------- post-aggregation

def ship_mode_ratios(lines: DataFrame) -> DataFrame:
    """Differences and ratios of finished aggregates per ship mode; a zero divisor gives null."""
    agg = lines.groupBy("l_shipmode").agg(
        F.sum(M.money("l_extendedprice")).alias("_price"),
        F.sum(M.discount_amount()).alias("_disc"),
        F.count_if(F.col("l_returnflag") == "R").alias("returned"),
        F.count(F.lit(1)).alias("lines"),
    )
    net = F.col("_price") - F.col("_disc")
    return agg.select(
        "l_shipmode",
        F.col("_price").cast("double").alias("price"),
        F.col("_disc").cast("double").alias("discount_amount"),
        net.cast("double").alias("net"),
        "returned",
        "lines",
        M.ratio(F.col("returned"), F.col("lines")).alias("return_rate"),
        M.ratio(net, F.col("returned")).alias("avg_net"),
    )


def ship_mode_ratios_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ship_mode_ratios(_lines(spark, base_dir))


SHIP_MODE_RATIOS_SQL = """
SELECT l_shipmode, sum(l_extendedprice) AS price, sum(l_extendedprice * l_discount) AS discount_amount,
       sum(l_extendedprice) - sum(l_extendedprice * l_discount) AS net,
       count(*) FILTER (WHERE l_returnflag = 'R') AS returned, count(*) AS lines,
       count(*) FILTER (WHERE l_returnflag = 'R') / count(*) AS return_rate,
       CASE WHEN count(*) FILTER (WHERE l_returnflag = 'R') = 0 THEN NULL ELSE
         (sum(l_extendedprice) - sum(l_extendedprice * l_discount))
         / count(*) FILTER (WHERE l_returnflag = 'R') END AS avg_net
FROM order_line GROUP BY 1"""


# --------------------------------------------------------------------------- top-k

def top_customers(orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest order totals, ranked 1..k; ties go to
    more orders, then the smaller customer key. The limit is fused with the sort."""
    top = (
        orders.groupBy("o_custkey")
        .agg(F.sum(M.money("o_totalprice")).alias("_total"), F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("_total").desc(), F.col("orders").desc(), F.col("o_custkey").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("_total").desc(), F.col("orders").desc(), F.col("o_custkey").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "o_custkey",
                      F.col("_total").cast("double").alias("total"), "orders")


def top_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers(_orders(spark, base_dir))


TOP_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY sum(o_totalprice) DESC, count(*) DESC, o_custkey)::INT AS rank,
       o_custkey, sum(o_totalprice) AS total, count(*) AS orders
FROM purchase GROUP BY o_custkey ORDER BY rank LIMIT 20"""


# --------------------------------------------------------------------------- total order

def orders_in_priority_order(orders: DataFrame) -> DataFrame:
    """Every order with its place under priority ascending, total price
    descending, order key ascending (nulls first ascending, last descending)."""
    order = [F.col("o_orderpriority").asc_nulls_first(), F.col("o_totalprice").desc_nulls_last(),
             F.col("o_orderkey").asc_nulls_first()]
    ranked = with_position(orders.select("o_orderkey", "o_orderpriority", "o_totalprice"), order)
    return ranked.sortWithinPartitions("position")


def orders_in_priority_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_in_priority_order(_orders(spark, base_dir))


ORDERS_IN_PRIORITY_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY o_orderpriority ASC NULLS FIRST, o_totalprice DESC NULLS LAST,
                                   o_orderkey ASC NULLS FIRST) AS position,
       o_orderkey, o_orderpriority, o_totalprice
FROM purchase ORDER BY position"""
