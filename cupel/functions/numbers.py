"""Exact monetary sums, means and rounded ratios.

An amount is a decimal with scale 2 and precision at most 15, which covers every price, total and
percentage in the source feeds. Amounts are aggregated as integer cents because Spark falls back
to slow BigDecimal arithmetic above 18 digits, and any decimal sum of them exceeds that precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

MONEY_TYPE = "decimal(38,2)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_cents(amount: str) -> Column:
    """Convert an amount to integer cents. Casting via double is exact for up to 15 digits."""
    return expr(f"CAST(rint(CAST({amount} AS DOUBLE) * 100) AS BIGINT)")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to `MONEY_TYPE`."""
    return (cents * expr("0.01")).cast(MONEY_TYPE)


def amount_sum(amount: str, condition: Column | None = None) -> Column:
    """Return the exact sum of an amount, optionally filtered, or 0 if no rows match.

    Supports sums up to 9e16, enough for one order, customer or day. Use `money_sum` for grand
    totals.
    """
    cents = to_cents(amount) if condition is None else when(condition, to_cents(amount))
    return from_cents(coalesce_zero(F.sum(cents)))


def amount_mean(amount: str) -> Column:
    """Return the unrounded mean of an amount. Integer cents make it independent of row order."""
    return avg(to_cents(amount)) / 100


def money_sum(column: str) -> Column:
    """Return the exact sum of any monetary column, or null if there are no rows."""
    return F.sum(column).cast(MONEY_TYPE)


def weighted_sum(column: str, weight: Column) -> Column:
    """Sum a column with integer weights, skipping the multiplication for the common weight of 1."""
    return F.sum(when(weight == 1, col(column)).otherwise(col(column) * weight))


def count_distinct_via_set(column: str) -> Column:
    """Return the exact count of distinct non-null values, for use alongside other aggregates.

    A plain distinct count shuffles the other aggregates once per distinct value. With a FILTER
    clause, Spark shuffles the values separately and the other aggregates once per group.
    """
    return expr(f"count(DISTINCT {column}) FILTER (WHERE {column} IS NOT NULL)")


def rounded_mean(column: str, scale: int = 2) -> Column:
    """Return the mean of an integer or decimal column, rounded half away from zero."""
    return rounded_ratio(F.sum(column), count(column), scale)


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide integers or decimals, rounding half away from zero. Return null for a zero divisor.

    Decimal division rounds its own result, so double rounding could turn 0.1249999 into 0.13.
    Truncating the quotient one digit past `scale` ensures it is rounded only once.
    """
    digits = scale + 1
    shifted = numerator * expr(f"{10**digits}L")
    truncated = call_function("div", shifted, when(denominator != 0, denominator))
    return (truncated * expr(f"1E-{digits}BD")).cast(f"decimal(18,{scale})")


def percent(part: Column, total: Column, scale: int = 2) -> Column:
    """Return 100 * part / total, rounded half away from zero, or null if the total is zero."""
    return rounded_ratio(part * 100, total, scale)
