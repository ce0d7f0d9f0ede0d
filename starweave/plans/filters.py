"""Row filters: substring and prefix, regular expression, a caller's predicate,
column pairs and lists of half-open date intervals.

Each is a ``where`` Catalyst pushes as far down as it can: predicates on a
single extract's columns reach that extract's scan (below the flattening
joins), and plain comparisons reach Parquet as ``PushedFilters``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import DateLike, as_date, text_in_intervals
from starweave.plans.reference_sql import sql_date, with_flat
from starweave.plans.reports import flat_from
from starweave.sources.extracts import read_extract


def part_name_match(flat: DataFrame, word: str = "green", prefix: str = "s") -> DataFrame:
    """Flat rows whose part name contains ``word`` or starts with ``prefix``
    (exact characters: case matters, no trimming, null never matches)."""
    name = F.col("p_name")
    return flat.where(name.contains(word) | name.startswith(prefix)).select("o_orderkey", "l_linenumber", "p_name")


def part_name_match_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return part_name_match(flat_from(spark, base_dir))


PART_NAME_MATCH_SQL = with_flat("""
SELECT o_orderkey, l_linenumber, p_name FROM flat
WHERE contains(p_name, 'green') OR starts_with(p_name, 's')""")

PART_TYPE_PATTERN = "^(ECONOMY|PROMO) .*STEEL$"


def part_type_regex(flat: DataFrame, pattern: str = PART_TYPE_PATTERN) -> DataFrame:
    """Flat rows whose part type matches a Java regular expression anywhere in
    the value (case-sensitive, untrimmed)."""
    return flat.where(F.col("p_type").rlike(pattern)).select("o_orderkey", "l_linenumber", "p_type")


def part_type_regex_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return part_type_regex(flat_from(spark, base_dir))


PART_TYPE_REGEX_SQL = with_flat(f"""
SELECT o_orderkey, l_linenumber, p_type FROM flat WHERE regexp_matches(p_type, '{PART_TYPE_PATTERN}')""")


def order_date_before(text: Column) -> Column:
    """The default predicate: order date text before 1995-03-15 in code-point order."""
    return text < F.lit("1995-03-15")


def column_predicate(flat: DataFrame, column: str = "o_orderdate",
                     predicate: Callable[[Column], Column] = order_date_before) -> DataFrame:
    """Flat rows whose ``column`` passes a caller's predicate; null never passes.

    The predicate is a function from a Column to a boolean Column, so it runs
    inside generated code like any other filter.
    """
    cond = predicate(F.col(column))
    return flat.where(F.coalesce(cond, F.lit(False))).select("o_orderkey", "l_linenumber", column)


def column_predicate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_predicate(flat_from(spark, base_dir))


COLUMN_PREDICATE_SQL = with_flat("""
SELECT o_orderkey, l_linenumber, o_orderdate FROM flat WHERE o_orderdate < '1995-03-15'""")


def received_late(lines: DataFrame) -> DataFrame:
    """Lines received after their commit date, with the number of days late."""
    commit, receipt = as_date("l_commitdate"), as_date("l_receiptdate")
    return lines.where(commit < receipt).select(
        "l_orderkey", "l_linenumber", F.datediff(receipt, commit).cast("int").alias("days_late"))


def received_late_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return received_late(read_extract(spark, base_dir, "lineitem"))


RECEIVED_LATE_SQL = f"""
SELECT l_orderkey, l_linenumber,
       datediff('day', {sql_date('l_commitdate')}, {sql_date('l_receiptdate')})::INT AS days_late
FROM order_line WHERE {sql_date('l_commitdate')} < {sql_date('l_receiptdate')}"""

SHIP_INTERVALS: tuple[tuple[DateLike, DateLike], ...] = (
    ("1994-01-01", "1994-04-01"),
    ("1994-03-01", "1994-07-01"),
    ("1996-12-31", "1997-01-01"),
)


def shipped_in_intervals(lines: DataFrame,
                         intervals: Sequence[tuple[DateLike, DateLike]] = SHIP_INTERVALS) -> DataFrame:
    """Lines whose ship date lies in any half-open interval; overlaps keep a row once."""
    return lines.where(text_in_intervals("l_shipdate", intervals)).select(
        "l_orderkey", "l_linenumber", "l_shipdate")


def shipped_in_intervals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shipped_in_intervals(read_extract(spark, base_dir, "lineitem"))


SHIPPED_IN_INTERVALS_SQL = f"""
SELECT l_orderkey, l_linenumber, l_shipdate FROM order_line
WHERE ({sql_date('l_shipdate')} >= DATE '1994-01-01' AND {sql_date('l_shipdate')} < DATE '1994-04-01')
   OR ({sql_date('l_shipdate')} >= DATE '1994-03-01' AND {sql_date('l_shipdate')} < DATE '1994-07-01')
   OR ({sql_date('l_shipdate')} >= DATE '1996-12-31' AND {sql_date('l_shipdate')} < DATE '1997-01-01')"""
