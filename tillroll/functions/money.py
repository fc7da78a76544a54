"""Money expressions. Amounts are decimals or integer cents, so totals do not depend on partition merge order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, zeroifnull
from pyspark.sql.types import DecimalType

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.functions.ratios import ratio

MONEY = DecimalType(18, 2).simpleString()
RATE = DecimalType(9, 5).simpleString()


def money_or_zero(amount: ColumnOrName) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none.

    Uses integer cents because Spark widens a decimal sum beyond 64 bits, which is slower to add and to shuffle.
    """
    return from_cents(zeroifnull(F.sum(to_cents(amount))))


def money_mean(amount: ColumnOrName) -> Column:
    """Return the unrounded mean of the non-null amounts in a group, or null if there are none."""
    return ratio(money_sum(amount), count(amount))


def to_usd(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Convert to USD and round to cents, half away from zero. Return null if the rate is null."""
    return F.round(as_column(amount) * as_column(rate), 2).cast(MONEY)


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return (as_column(cents) * expr("0.01")).cast(MONEY)
