"""Pricing, shipping and volume reports on the flat fact table.

Each report is a pure function ``report(flat, **parameters)`` whose defaults
are the classic literals, plus a ``*_job(spark, base_dir)`` that reads the
extracts, flattens them and runs the report. The reports need no join: every
attribute they touch is already on the flat row, so each one is a scan with
pushed filters, a partial aggregate, one shuffle of partial results and a
final aggregate (plus a sort or a fused top-k).

Money is summed as doubles (see ``starweave.functions.measures``). Dates are read
strictly from their text; a null or unreadable date drops the row from any
date filter and forms a null group where a date is a grouping key.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions import measures as M
from starweave.functions.dates import (
    DateLike, add_months, add_years, as_date, date_of_instant_text, minus_days, text_date_in, to_pydate,
)
from starweave.operators.flatten import flat_table
from starweave.plans.reference_sql import sql_date, with_flat
from starweave.sources.extracts import read_extract, read_star


def flat_from(spark: SparkSession, base_dir: str, orders: Column | None = None) -> DataFrame:
    """The flat fact table built from the extracts under ``base_dir``.

    ``orders`` filters the orders extract. There the order date is still the stored
    text, so its bounds reach the scan, which they cannot do from the flat rows.
    """
    star = read_star(spark, base_dir)
    return flat_table(star if orders is None else dict(star, orders=star["orders"].where(orders)))


def order_date(col: str = "o_orderdate") -> Column:
    """The order date of a flat row (its ISO text read back as a date)."""
    return date_of_instant_text(col)


def order_date_in(start: DateLike, end: DateLike, *, end_inclusive: bool = False) -> Column:
    d = order_date()
    s, e = F.lit(to_pydate(start)), F.lit(to_pydate(end))
    return d.isNotNull() & (d >= s) & ((d <= e) if end_inclusive else (d < e))


def nation_pair(first: str, second: str) -> Column:
    """Supplier and customer nation equal to the pair, in either direction."""
    return (((F.col("s_nation") == first) & (F.col("c_nation") == second))
            | ((F.col("s_nation") == second) & (F.col("c_nation") == first)))


# --------------------------------------------------------------------------- pricing summary

def pricing_summary(flat: DataFrame, cutoff: DateLike = minus_days("1998-12-01", 90)) -> DataFrame:
    """Lines shipped on or before ``cutoff``: quantities, prices, charges and means
    by return flag and line status, sorted by the two."""
    return (
        flat.where(text_date_in("l_shipdate", end=cutoff, end_inclusive=True))
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            M.sum_of(M.quantity("l_quantity")).alias("sum_qty"),
            M.sum_money("l_extendedprice").alias("sum_base_price"),
            M.sum_of(M.revenue()).alias("sum_disc_price"),
            M.sum_of(M.charge()).alias("sum_charge"),
            M.mean("l_quantity").alias("avg_qty"),
            M.mean("l_extendedprice").alias("avg_price"),
            M.mean("l_discount").alias("avg_disc"),
            F.count(F.lit(1)).alias("count_order"),
        )
        .orderBy("l_returnflag", "l_linestatus")
    )


def pricing_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing_summary(flat_from(spark, base_dir))


PRICING_SUMMARY_SQL = with_flat(f"""
SELECT l_returnflag, l_linestatus, sum(l_quantity) AS sum_qty, sum(l_extendedprice) AS sum_base_price,
       sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS sum_charge,
       avg(l_quantity) AS avg_qty, avg(l_extendedprice) AS avg_price, avg(l_discount) AS avg_disc,
       count(*) AS count_order
FROM flat WHERE {sql_date('l_shipdate')} <= DATE '1998-09-02'
GROUP BY 1, 2 ORDER BY 1, 2""")


# --------------------------------------------------------------------------- shipping priority

def shipping_priority(flat: DataFrame, segment: str = "BUILDING", date: DateLike = "1995-03-15",
                      k: int = 10) -> DataFrame:
    """The ``k`` unshipped orders of a market segment with the most revenue.

    The top-k is fused into the plan (each partition keeps its best ``k``
    groups before one merge), so no global sort is run.
    """
    d = to_pydate(date)
    od = order_date()
    return (
        flat.where((F.col("c_mktsegment") == segment) & od.isNotNull() & (od < F.lit(d))
                   & text_date_in("l_shipdate", d, None, start_inclusive=False))
        .groupBy("o_orderkey", od.alias("o_orderdate"), "o_shippriority")
        .agg(M.sum_of(M.revenue()).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("o_orderdate").asc(), F.col("o_orderkey").asc())
        .limit(k)
        .select("o_orderkey", "revenue", "o_orderdate", "o_shippriority")
    )


def shipping_priority_job(spark: SparkSession, base_dir: str, date: DateLike = "1995-03-15") -> DataFrame:
    ordered = text_date_in("o_orderdate", None, date)
    return shipping_priority(flat_from(spark, base_dir, ordered), date=date)


SHIPPING_PRIORITY_SQL = with_flat(f"""
SELECT o_orderkey, sum(l_extendedprice * (1 - l_discount)) AS revenue,
       {sql_date('substr(o_orderdate, 1, 10)')} AS o_orderdate, o_shippriority
FROM flat
WHERE c_mktsegment = 'BUILDING' AND {sql_date('substr(o_orderdate, 1, 10)')} < DATE '1995-03-15'
  AND {sql_date('l_shipdate')} > DATE '1995-03-15'
GROUP BY o_orderkey, 3, o_shippriority
ORDER BY revenue DESC, o_orderdate ASC, o_orderkey ASC LIMIT 10""")


# --------------------------------------------------------------------------- order priority

def order_priority(flat: DataFrame, start: DateLike = "1993-07-01", months: int = 3) -> DataFrame:
    """Distinct orders of a quarter having a line received after its commit date,
    by order priority."""
    late = as_date("l_commitdate") < as_date("l_receiptdate")
    return (
        flat.where(order_date_in(start, add_months(start, months)) & late)
        .groupBy("o_orderpriority")
        .agg(F.count_distinct("o_orderkey").alias("order_count"))
        .orderBy("o_orderpriority")
    )


def order_priority_job(spark: SparkSession, base_dir: str, start: DateLike = "1993-07-01", months: int = 3) -> DataFrame:
    ordered = text_date_in("o_orderdate", start, add_months(start, months))
    return order_priority(flat_from(spark, base_dir, ordered), start=start, months=months)


ORDER_PRIORITY_SQL = with_flat(f"""
SELECT o_orderpriority, count(DISTINCT o_orderkey) AS order_count
FROM flat
WHERE {sql_date('substr(o_orderdate, 1, 10)')} >= DATE '1993-07-01'
  AND {sql_date('substr(o_orderdate, 1, 10)')} < DATE '1993-10-01'
  AND {sql_date('l_commitdate')} < {sql_date('l_receiptdate')}
GROUP BY 1 ORDER BY 1""")


# --------------------------------------------------------------------------- supplier volume

def supplier_volume(flat: DataFrame, region: str = "ASIA", start: DateLike = "1994-01-01") -> DataFrame:
    """Revenue by supplier nation for one supplier region and one year of orders."""
    return (
        flat.where((F.col("s_region") == region) & order_date_in(start, add_years(start, 1)))
        .groupBy("s_nation")
        .agg(M.sum_of(M.revenue()).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("s_nation").asc())
    )


def supplier_volume_job(spark: SparkSession, base_dir: str, start: DateLike = "1994-01-01") -> DataFrame:
    ordered = text_date_in("o_orderdate", start, add_years(start, 1))
    return supplier_volume(flat_from(spark, base_dir, ordered), start=start)


SUPPLIER_VOLUME_SQL = with_flat(f"""
SELECT s_nation, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM flat
WHERE s_region = 'ASIA' AND {sql_date('substr(o_orderdate, 1, 10)')} >= DATE '1994-01-01'
  AND {sql_date('substr(o_orderdate, 1, 10)')} < DATE '1995-01-01'
GROUP BY 1 ORDER BY revenue DESC, s_nation""")


# --------------------------------------------------------------------------- revenue change

def revenue_change(flat: DataFrame, start: DateLike = "1994-01-01", discount: str = "0.06",
                   band: str = "0.01", max_quantity: int = 24) -> DataFrame:
    """Revenue a discount band earned on small shipments in one year.

    The bounds are worked out in decimals and then compared as doubles, so
    0.06 +/- 0.01 includes both 0.05 and 0.07 but not 0.07004.
    """
    lo, hi = float(Decimal(discount) - Decimal(band)), float(Decimal(discount) + Decimal(band))
    disc = M.rate("l_discount")
    return (
        flat.where(text_date_in("l_shipdate", start, add_years(start, 1))
                   & disc.between(F.lit(lo), F.lit(hi))
                   & (F.col("l_quantity") < max_quantity))
        .agg(M.sum_of(M.discount_amount()).alias("revenue"))
    )


def revenue_change_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_change(flat_from(spark, base_dir))


REVENUE_CHANGE_SQL = with_flat(f"""
SELECT sum(l_extendedprice * l_discount) AS revenue
FROM flat
WHERE {sql_date('l_shipdate')} >= DATE '1994-01-01' AND {sql_date('l_shipdate')} < DATE '1995-01-01'
  AND l_discount BETWEEN 0.05::DOUBLE AND 0.07::DOUBLE AND l_quantity < 24""")


# --------------------------------------------------------------------------- volume shipping

def volume_shipping(flat: DataFrame, first: str = "FRANCE", second: str = "GERMANY") -> DataFrame:
    """Revenue shipped between two nations in either direction, by ship year."""
    return (
        flat.where(nation_pair(first, second))
        .groupBy("s_nation", "c_nation", F.year(as_date("l_shipdate")).alias("l_year"))
        .agg(M.sum_of(M.revenue()).alias("revenue"))
        .orderBy(F.col("s_nation").asc_nulls_first(), F.col("c_nation").asc_nulls_first(),
                 F.col("l_year").asc_nulls_first())
    )


def volume_shipping_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume_shipping(flat_from(spark, base_dir))


VOLUME_SHIPPING_SQL = with_flat(f"""
SELECT s_nation, c_nation, year({sql_date('l_shipdate')})::INT AS l_year,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM flat
WHERE (s_nation = 'FRANCE' AND c_nation = 'GERMANY') OR (s_nation = 'GERMANY' AND c_nation = 'FRANCE')
GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST""")


# --------------------------------------------------------------------------- market share

def market_share(flat: DataFrame, nation: str = "BRAZIL", region: str = "AMERICA",
                 part_type: str = "ECONOMY ANODIZED STEEL", start: DateLike = "1995-01-01",
                 end: DateLike = "1996-12-31") -> DataFrame:
    """One supplier nation's share of a customer region's revenue for one part type,
    by order year; null where the year's revenue is zero."""
    rev = M.revenue()
    return (
        flat.where((F.col("c_region") == region) & (F.col("p_type") == part_type)
                   & order_date_in(start, end, end_inclusive=True))
        .groupBy(F.year(order_date()).alias("o_year"))
        .agg(F.sum(F.when(F.col("s_nation") == nation, rev).otherwise(F.lit(0))).alias("nation_rev"),
             F.sum(rev).alias("total_rev"))
        .select("o_year", M.ratio(F.col("nation_rev"), F.col("total_rev")).alias("mkt_share"))
        .orderBy("o_year")
    )


def market_share_job(spark: SparkSession, base_dir: str, start: DateLike = "1995-01-01",
                     end: DateLike = "1996-12-31") -> DataFrame:
    ordered = text_date_in("o_orderdate", start, end, end_inclusive=True)
    return market_share(flat_from(spark, base_dir, ordered), start=start, end=end)


MARKET_SHARE_SQL = with_flat(f"""
SELECT year({sql_date('substr(o_orderdate, 1, 10)')})::INT AS o_year,
       CASE WHEN sum(l_extendedprice * (1 - l_discount)) = 0 THEN NULL ELSE
       sum(CASE WHEN s_nation = 'BRAZIL' THEN l_extendedprice * (1 - l_discount) ELSE 0 END)
         / sum(l_extendedprice * (1 - l_discount)) END AS mkt_share
FROM flat
WHERE c_region = 'AMERICA' AND p_type = 'ECONOMY ANODIZED STEEL'
  AND {sql_date('substr(o_orderdate, 1, 10)')} BETWEEN DATE '1995-01-01' AND DATE '1996-12-31'
GROUP BY 1 ORDER BY 1""")


# --------------------------------------------------------------------------- product profit

def product_profit(flat: DataFrame, word: str = "green") -> DataFrame:
    """Profit on parts whose name contains ``word``, by supplier nation and order year."""
    return (
        flat.where(F.col("p_name").contains(word))
        .groupBy("s_nation", F.year(order_date()).alias("o_year"))
        .agg(M.sum_of(M.profit()).alias("sum_profit"))
        .orderBy(F.col("s_nation").asc_nulls_first(), F.col("o_year").asc_nulls_first())
    )


def product_profit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_profit(flat_from(spark, base_dir))


PRODUCT_PROFIT_SQL = with_flat(f"""
SELECT s_nation, year({sql_date('substr(o_orderdate, 1, 10)')})::INT AS o_year,
       sum(l_extendedprice * (1 - l_discount) - ps_supplycost * l_quantity) AS sum_profit
FROM flat WHERE contains(p_name, 'green')
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""")


# --------------------------------------------------------------------------- returned items

RETURNED_ITEMS_KEYS = ["c_name", "c_acctbal", "c_nation", "c_address", "c_phone", "c_comment"]


def returned_items(flat: DataFrame, start: DateLike = "1993-10-01", months: int = 3) -> DataFrame:
    """Revenue of returned lines per customer for one quarter of orders, all
    customers, largest first (ties broken by the customer columns)."""
    return (
        flat.where(order_date_in(start, add_months(start, months)) & (F.col("l_returnflag") == "R"))
        .groupBy(*RETURNED_ITEMS_KEYS)
        .agg(M.sum_of(M.revenue()).alias("revenue"))
        .orderBy(F.col("revenue").desc(), *[F.col(c).asc_nulls_first() for c in RETURNED_ITEMS_KEYS])
    )


def returned_items_job(spark: SparkSession, base_dir: str, start: DateLike = "1993-10-01", months: int = 3) -> DataFrame:
    ordered = text_date_in("o_orderdate", start, add_months(start, months))
    return returned_items(flat_from(spark, base_dir, ordered), start=start, months=months)


RETURNED_ITEMS_SQL = with_flat(f"""
SELECT c_name, c_acctbal, c_nation, c_address, c_phone, c_comment,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM flat
WHERE {sql_date('substr(o_orderdate, 1, 10)')} >= DATE '1993-10-01'
  AND {sql_date('substr(o_orderdate, 1, 10)')} < DATE '1994-01-01' AND l_returnflag = 'R'
GROUP BY 1, 2, 3, 4, 5, 6 ORDER BY revenue DESC""")


# --------------------------------------------------------------------------- basic slice

def slice_measures() -> list[Column]:
    """Line count, price sum, maximum supply cost, mean available quantity, distinct orders."""
    return [
        F.count(F.lit(1)).alias("count_order"),
        M.sum_money("l_extendedprice").alias("s"),
        F.max("ps_supplycost").alias("m"),
        M.mean("ps_availqty").alias("a"),
        F.count_distinct("o_orderkey").alias("distinct_orders"),
    ]


def slice_basic(flat: DataFrame) -> DataFrame:
    """Unfiltered slice measures by return flag and line status."""
    return flat.groupBy("l_returnflag", "l_linestatus").agg(*slice_measures())


def slice_basic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return slice_basic(flat_from(spark, base_dir))


SLICE_BASIC_SQL = with_flat("""
SELECT l_returnflag, l_linestatus, count(*) AS count_order, sum(l_extendedprice) AS s,
       max(ps_supplycost) AS m, avg(ps_availqty) AS a, count(DISTINCT o_orderkey) AS distinct_orders
FROM flat GROUP BY 1, 2""")


# --------------------------------------------------------------------------- derived table

def derived_table_slice(flat: DataFrame, part_type: str = "ECONOMY ANODIZED STEEL",
                        nations: tuple[str, ...] = ("FRANCE", "GERMANY"),
                        after: DateLike = "1995-12-01", until: DateLike = "1997-09-02") -> DataFrame:
    """A filter inside a derived table and another on its result, then lines and
    price by supplier and customer nation. Catalyst merges the two filters and
    pushes both below the joins of the flat table."""
    inner = flat.where(F.col("p_type") == part_type).select(
        "s_nation", "c_nation", "l_shipdate", "l_extendedprice")
    outer = inner.where(F.col("s_nation").isin(*nations)
                        & text_date_in("l_shipdate", after, until, start_inclusive=False, end_inclusive=True))
    return outer.groupBy("s_nation", "c_nation").agg(
        F.count(F.lit(1)).alias("lines"), M.sum_money("l_extendedprice").alias("price"))


def derived_table_slice_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return derived_table_slice(flat_from(spark, base_dir))


DERIVED_TABLE_SLICE_SQL = with_flat(f"""
SELECT s_nation, c_nation, count(*) AS lines, sum(l_extendedprice) AS price
FROM (SELECT * FROM flat WHERE p_type = 'ECONOMY ANODIZED STEEL') t
WHERE s_nation IN ('FRANCE', 'GERMANY') AND {sql_date('l_shipdate')} > DATE '1995-12-01'
  AND {sql_date('l_shipdate')} <= DATE '1997-09-02'
GROUP BY 1, 2""")


# --------------------------------------------------------------------------- filtered aggregate

def promo_revenue_share(flat: DataFrame, prefix: str = "PROMO") -> DataFrame:
    """Revenue of part types starting with ``prefix`` beside all revenue, per order
    year, and their ratio (null when the year's revenue is zero)."""
    rev = M.revenue()
    return (
        flat.groupBy(F.year(order_date()).alias("o_year"))
        .agg(F.sum(F.when(F.col("p_type").startswith(prefix), rev).otherwise(F.lit(0))).alias("p"),
             F.sum(rev).alias("t"))
        .select("o_year", F.col("p").cast("double").alias("promo_rev"),
                F.col("t").cast("double").alias("total_rev"),
                M.ratio(F.col("p"), F.col("t")).alias("share"))
        .orderBy(F.col("o_year").asc_nulls_first())
    )


def promo_revenue_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return promo_revenue_share(flat_from(spark, base_dir))


PROMO_REVENUE_SHARE_SQL = with_flat(f"""
SELECT year({sql_date('substr(o_orderdate, 1, 10)')})::INT AS o_year,
       sum(CASE WHEN starts_with(p_type, 'PROMO') THEN l_extendedprice * (1 - l_discount) ELSE 0 END)
         AS promo_rev,
       sum(l_extendedprice * (1 - l_discount)) AS total_rev,
       CASE WHEN sum(l_extendedprice * (1 - l_discount)) = 0 THEN NULL ELSE
         sum(CASE WHEN starts_with(p_type, 'PROMO') THEN l_extendedprice * (1 - l_discount) ELSE 0 END)
         / sum(l_extendedprice * (1 - l_discount)) END AS share
FROM flat GROUP BY 1 ORDER BY 1 NULLS FIRST""")


# --------------------------------------------------------------------------- per-line measures

def line_measures(flat: DataFrame) -> DataFrame:
    """Revenue, charge and profit of every flat row; a null operand gives null."""
    return flat.select(
        "o_orderkey", "l_linenumber",
        M.revenue().cast("double").alias("rev"),
        M.charge().cast("double").alias("charge"),
        M.profit().cast("double").alias("profit"),
    )


def line_measures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_measures(flat_from(spark, base_dir))


LINE_MEASURES_SQL = with_flat("""
SELECT o_orderkey, l_linenumber, l_extendedprice * (1 - l_discount) AS rev,
       l_extendedprice * (1 - l_discount) * (1 + l_tax) AS charge,
       l_extendedprice * (1 - l_discount) - ps_supplycost * l_quantity AS profit
FROM flat""")


# --------------------------------------------------------------------------- supplier skew

def supplier_volume_skew(lineitem: DataFrame, k: int = 20) -> DataFrame:
    """Share of lines and revenue of the ``k`` suppliers with most lines.

    Lines are counted per supplier with a partial aggregate, so a supplier
    holding a large share of lines costs no more than any other. The overall
    line count is a scalar subquery evaluated once; the top-k is fused.
    """
    lines = lineitem.where(F.col("l_suppkey").isNotNull())
    total = lines.agg(F.count(F.lit(1))).scalar()
    top = (
        lines.groupBy("l_suppkey")
        .agg(F.count(F.lit(1)).alias("lines"), M.sum_of(M.revenue()).alias("revenue"))
        .orderBy(F.col("lines").desc(), F.col("l_suppkey").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("lines").desc(), F.col("l_suppkey").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "l_suppkey", "lines",
        (F.col("lines") / total).alias("line_share"), "revenue",
    )


def supplier_volume_skew_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return supplier_volume_skew(read_extract(spark, base_dir, "lineitem"))


SUPPLIER_VOLUME_SKEW_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, l_suppkey)::INT AS rank, l_suppkey,
       count(*) AS lines,
       count(*) / (SELECT count(*) FROM order_line WHERE l_suppkey IS NOT NULL) AS line_share,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM order_line WHERE l_suppkey IS NOT NULL
GROUP BY l_suppkey ORDER BY lines DESC, l_suppkey LIMIT 20"""


# --------------------------------------------------------------------------- waiting suppliers

def waiting_suppliers(lineitem: DataFrame, orders: DataFrame, supplier: DataFrame, status: str = "F") -> DataFrame:
    """Suppliers who alone were late in a finished order of several suppliers, with their late lines.

    An order has several suppliers if its smallest and largest supplier key differ, and a single
    late one if those of its late lines do not. Such values are reduced before the shuffle and
    take little memory for each order.
    """
    late = F.coalesce(as_date("l_receiptdate") > as_date("l_commitdate"), F.lit(False))
    late_supplier = F.when(late, F.col("l_suppkey"))
    alone = (lineitem.where(F.col("l_suppkey").isNotNull()).groupBy("l_orderkey")
             .agg(F.min("l_suppkey").alias("first"), F.max("l_suppkey").alias("last"),
                  F.min(late_supplier).alias("late_first"), F.max(late_supplier).alias("late_last"),
                  F.count_distinct(F.when(late, F.struct("l_linenumber"))).alias("late"))
             .where("first < last AND late_first = late_last"))
    finished = orders.where(F.col("o_orderstatus") == status).select("o_orderkey")
    waits = (alone.join(finished, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
             .groupBy(F.col("late_last").alias("_supplier")).agg(F.sum("late").alias("numwait")))
    return (supplier.join(waits, F.col("s_suppkey") == F.col("_supplier")).select("s_suppkey", "s_name", "numwait")
            .orderBy(F.col("numwait").desc(), "s_name", "s_suppkey"))


def waiting_suppliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return waiting_suppliers(*[read_extract(spark, base_dir, t) for t in ("lineitem", "orders", "supplier")])


WAITING_SUPPLIERS_SQL = f"""
WITH line AS (SELECT DISTINCT ON (l_orderkey, l_linenumber) *,
                     coalesce({sql_date('l_receiptdate')} > {sql_date('l_commitdate')}, false) AS late
              FROM order_line WHERE l_suppkey IS NOT NULL)
SELECT s_suppkey, s_name, count(*) AS numwait
FROM line a JOIN maker ON s_suppkey = l_suppkey
WHERE late AND l_orderkey IN (SELECT o_orderkey FROM purchase WHERE o_orderstatus = 'F')
  AND EXISTS (SELECT 1 FROM line b WHERE b.l_orderkey = a.l_orderkey AND b.l_suppkey <> a.l_suppkey)
  AND NOT EXISTS (SELECT 1 FROM line b WHERE b.l_orderkey = a.l_orderkey AND b.l_suppkey <> a.l_suppkey AND b.late)
GROUP BY 1, 2 ORDER BY numwait DESC, s_name, s_suppkey"""


# --------------------------------------------------------------------------- customer distribution

def customer_distribution(customer: DataFrame, orders: DataFrame, without: str = "%special%requests%") -> DataFrame:
    """How many customers placed how many orders, none included, leaving out orders by comment."""
    counted = orders.where(~F.coalesce(F.col("o_comment").like(without), F.lit(False)))
    placed = counted.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("_orders"))
    customers = customer.select("c_custkey").distinct()
    return (customers.join(placed, F.col("c_custkey") == F.col("o_custkey"), "left")
            .groupBy(F.coalesce("_orders", F.lit(0)).cast("long").alias("c_count"))
            .agg(F.count(F.lit(1)).alias("custdist"))
            .orderBy(F.col("custdist").desc(), F.col("c_count").desc()))


def customer_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_distribution(read_extract(spark, base_dir, "customer"), read_extract(spark, base_dir, "orders"))


CUSTOMER_DISTRIBUTION_SQL = """
SELECT c_count, count(*) AS custdist
FROM (SELECT c_custkey, count(o_orderkey) AS c_count
      FROM (SELECT DISTINCT c_custkey FROM buyer)
      LEFT JOIN purchase ON c_custkey = o_custkey AND o_comment NOT LIKE '%special%requests%'
      GROUP BY 1)
GROUP BY 1 ORDER BY custdist DESC, c_count DESC"""


# --------------------------------------------------------------------------- cheapest suppliers

def cheapest_suppliers(star: dict[str, DataFrame], region: str = "EUROPE") -> DataFrame:
    """For each part, the suppliers of a region that offer it at the region's lowest cost, ties included.

    Repeated offers of one supplier count once. Tasks drop dearer offers before the shuffle by part.
    """
    near = (star["supplier"].join(star["nation"], F.col("s_nationkey") == F.col("n_nationkey"))
            .join(star["region"].where(F.col("r_name") == region), F.col("n_regionkey") == F.col("r_regionkey"), "left_semi")
            .select("s_suppkey", "s_name", "n_name", "s_acctbal"))
    offers = star["partsupp"].join(near, F.col("ps_suppkey") == F.col("s_suppkey"))
    lowest = F.rank().over(Window.partitionBy("ps_partkey").orderBy("ps_supplycost"))
    best = offers.withColumn("place", lowest).where("place = 1").dropDuplicates(["ps_partkey", "ps_suppkey"])
    return (star["part"].join(best, F.col("p_partkey") == F.col("ps_partkey"))
            .select("p_partkey", "s_suppkey", "p_mfgr", "s_name", "n_name", "s_acctbal", "ps_supplycost")
            .orderBy(F.desc("s_acctbal"), "n_name", "s_name", "p_partkey", "s_suppkey"))


def cheapest_suppliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cheapest_suppliers(read_star(spark, base_dir))


CHEAPEST_SUPPLIERS_SQL = """
WITH near AS (SELECT DISTINCT p_partkey, s_suppkey, p_mfgr, s_name, n_name, s_acctbal, ps_supplycost
  FROM offer JOIN product ON ps_partkey = p_partkey JOIN maker ON ps_suppkey = s_suppkey
  JOIN geo_nation ON s_nationkey = n_nationkey JOIN geo_region ON n_regionkey = r_regionkey WHERE r_name = 'EUROPE')
SELECT * FROM near n WHERE ps_supplycost = (SELECT min(ps_supplycost) FROM near m WHERE m.p_partkey = n.p_partkey)
ORDER BY s_acctbal DESC, n_name, s_name, p_partkey, s_suppkey"""
