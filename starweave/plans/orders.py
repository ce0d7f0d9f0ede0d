"""Reports per order from orders and lines that are stored side by side.

Both tables are divided into the same number of buckets by order key, so joining and
grouping by that key moves no rows: each task reads a bucket of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions import measures as M
from starweave.functions.dates import as_date
from starweave.plans.late_lines import LINE_KEY
from starweave.plans.reference_sql import sql_date
from starweave.sources.extracts import read_extract
from starweave.workspace import fresh_dir


def store_by_order(orders: DataFrame, lines: DataFrame, names: tuple[str, str], path: str,
                   buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Save both tables under ``path``, in equal buckets by order key, as catalog tables of these names.

    Existing tables are refused. Without ``buckets`` there are as many as the session has shuffle partitions.
    """
    spark = orders.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for rows, name, key in zip((orders, lines), names, ("o_orderkey", "l_orderkey")):
        (rows.repartition(buckets, key).write.mode("errorifexists").bucketBy(buckets, key).sortBy(key)
         .option("path", f"{path}/{name}").saveAsTable(name))
    return spark.table(names[0]), spark.table(names[1])


def fulfilment(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How each order was shipped, how late, and what its lines add up to.

    Repeats of a line count once. Orders without lines have zero counts and null dates.
    """
    ship, receipt, commit = (as_date(c) for c in ("l_shipdate", "l_receiptdate", "l_commitdate"))
    each = (lines.dropDuplicates(LINE_KEY).groupBy("l_orderkey").agg(
        F.count("*").alias("lines"), F.count_distinct(ship).alias("shipments"),
        F.count_if(receipt > commit).alias("late_lines"), F.min(ship).alias("first_ship"),
        F.max(receipt).alias("last_receipt"), F.sum(M.charge()).alias("lines_total")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return orders.join(each, F.col("o_orderkey") == F.col("l_orderkey"), "left").select(
        "o_orderkey", count("lines"), count("shipments"), count("late_lines"), "first_ship", "last_receipt",
        F.datediff("last_receipt", as_date("o_orderdate")).alias("days_taken"), "o_totalprice",
        F.coalesce("lines_total", F.lit(0.0)).alias("lines_total"))


def large_orders(orders: DataFrame, lines: DataFrame, quantity: float = 250.0) -> DataFrame:
    """Orders whose lines add up to more than ``quantity``, the dearest first. Repeats of a line count once."""
    total = lines.dropDuplicates(LINE_KEY).groupBy("l_orderkey").agg(F.sum("l_quantity").alias("sum_quantity"))
    return (orders.join(total.where(F.col("sum_quantity") > quantity), F.col("o_orderkey") == F.col("l_orderkey"))
            .select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", "sum_quantity")
            .orderBy(F.desc("o_totalprice"), F.asc_nulls_last("o_orderdate"), "o_orderkey"))


def fulfilment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the orders and lines side by side and report on every order from there."""
    path = fresh_dir(spark, "by-order")
    suffix = path.rsplit("-", 1)[1]
    return fulfilment(*store_by_order(read_extract(spark, base_dir, "orders"), read_extract(spark, base_dir, "lineitem"),
                                      (f"orders_{suffix}", f"lines_{suffix}"), path))


def large_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return large_orders(read_extract(spark, base_dir, "orders"), read_extract(spark, base_dir, "lineitem"))


_LINES_SQL = "lines AS (SELECT DISTINCT ON (l_orderkey, l_linenumber) * FROM order_line)"

FULFILMENT_SQL = f"""
WITH {_LINES_SQL},
dated AS (SELECT l_orderkey, l_extendedprice * (1 - l_discount) * (1 + l_tax) AS total, {sql_date('l_shipdate')} AS ship,
                 {sql_date('l_receiptdate')} AS receipt, {sql_date('l_commitdate')} AS due FROM lines)
SELECT o_orderkey, count(l_orderkey) AS lines, count(DISTINCT ship) AS shipments,
       count(*) FILTER (receipt > due) AS late_lines, min(ship) AS first_ship, max(receipt) AS last_receipt,
       (max(receipt) - {sql_date('any_value(o_orderdate)')})::INT AS days_taken, any_value(o_totalprice) AS o_totalprice,
       coalesce(sum(total), 0) AS lines_total
FROM purchase LEFT JOIN dated ON l_orderkey = o_orderkey GROUP BY o_orderkey"""

LARGE_ORDERS_SQL = f"""
WITH {_LINES_SQL}
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice, sum_quantity
FROM purchase JOIN (SELECT l_orderkey, sum(l_quantity) AS sum_quantity FROM lines GROUP BY 1) ON l_orderkey = o_orderkey
WHERE sum_quantity > 250 ORDER BY o_totalprice DESC, o_orderdate NULLS LAST, o_orderkey"""
