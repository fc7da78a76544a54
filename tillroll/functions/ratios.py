"""Ratio and mean expressions. All return null on division by zero.

The base functions return unrounded doubles. The ``rounded`` variants use decimal division, so a result such as
2.175 is an exact tie and rounds away from zero, which binary floating point cannot guarantee.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    count_if,
    lit,
    nullif,
    try_divide,
)

from tillroll.functions.columns import ColumnOrName, as_column


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return ratio(as_column(numerator) * 100, denominator)


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, nullif(divisor, lit(0)))


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    # These precisions give the quotient a scale of 16, enough to distinguish exact rounding ties from nearby values.
    quotient = try_divide(
        as_column(numerator).cast("decimal(22,2)"),
        as_column(denominator).cast("decimal(18,2)"),
    )
    return F.round(quotient, 2).cast("decimal(18,2)")


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return rounded_ratio(as_column(numerator) * 100, denominator)


def mean(value: ColumnOrName) -> Column:
    """Return the mean of the non-null values in a group, computed from their exact sum."""
    return ratio(F.sum(value), count(value))


def rounded_mean(value: ColumnOrName) -> Column:
    """Return the exact mean of the non-null values in a group, rounded to two decimal places."""
    return rounded_ratio(F.sum(value), count(value))


def percent_of_rows(flag: ColumnOrName) -> Column:
    """Return the percentage of rows in a group where ``flag`` is true."""
    return percent(count_if(flag), count("*"))
