"""Per-line measures and sums of money, rates and quantities.

All of them are stored as doubles of any size and precision, so measures are
computed and summed as doubles: nothing is rounded, capped or dropped, and a value
that is not a number shows in the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE = "double"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    return _col(c).cast(VALUE)


def rate(c: str | Column) -> Column:
    return _col(c).cast(VALUE)


def quantity(c: str | Column) -> Column:
    return _col(c).cast(VALUE)


def revenue(price: str | Column = "l_extendedprice", discount: str | Column = "l_discount") -> Column:
    """price * (1 - discount)."""
    return money(price) * (F.lit(1) - rate(discount))


def charge(price: str | Column = "l_extendedprice", discount: str | Column = "l_discount",
           tax: str | Column = "l_tax") -> Column:
    """price * (1 - discount) * (1 + tax)."""
    return revenue(price, discount) * (F.lit(1) + rate(tax))


def discount_amount(price: str | Column = "l_extendedprice",
                    discount: str | Column = "l_discount") -> Column:
    """price * discount."""
    return money(price) * rate(discount)


def tax_amount(price: str | Column = "l_extendedprice", discount: str | Column = "l_discount",
               tax: str | Column = "l_tax") -> Column:
    """price * (1 - discount) * tax."""
    return revenue(price, discount) * rate(tax)


def profit(price: str | Column = "l_extendedprice", discount: str | Column = "l_discount",
           supplycost: str | Column = "ps_supplycost", qty: str | Column = "l_quantity") -> Column:
    """price * (1 - discount) - supplycost * quantity."""
    return revenue(price, discount) - money(supplycost) * quantity(qty)


def sum_of(expr: Column) -> Column:
    """Sum of an expression as a double, null for no rows."""
    return F.sum(expr).cast("double")


def sum_money(c: str | Column) -> Column:
    """Sum of a stored money column."""
    return sum_of(money(c))


def mean(c: str | Column) -> Column:
    """Mean of non-null values as a double."""
    x = _col(c)
    return F.try_divide(F.sum(x.cast(VALUE)), F.count(x).cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as doubles; null when the divisor is zero or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def truncated_long_sum(c: str | Column) -> Column:
    """Sum of values each truncated toward zero to a whole number (2.5 counts 2).

    NaN, infinite and larger values than a long holds have no whole number and are left out.
    """
    return F.sum(_col(c).try_cast("long"))


def to_double(c: Column) -> Column:
    return c.cast("double")
