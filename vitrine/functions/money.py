"""Money and ratio expressions, all in decimal so rounding is exact and half up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.schemas import MONEY, MONEY_TOTAL, PERCENT, RATIO


def to_money(col: Column | str) -> Column:
    """Round a floating-point amount half up to cents as DECIMAL(10,2).

    The cast goes through the shortest decimal text of the double, so 1.005
    becomes 1.01. Amounts of 100,000,000 or more do not fit and raise under
    ANSI mode.
    """
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def line_revenue(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times the already rounded unit price, as DECIMAL(10,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q * p).cast(MONEY)


def divide_half_up(numerator: Column, denominator: Column, dtype: T.DecimalType) -> Column:
    """numerator / denominator rounded half up to the scale of ``dtype``.

    Decimal division keeps at least six extra digits before the final
    rounding; a zero or NULL denominator gives NULL instead of an error.
    """
    return F.round(F.try_divide(numerator, denominator), dtype.scale).cast(dtype)


def average_ticket(revenue: Column, count: Column) -> Column:
    """Revenue per sale line, rounded half up to cents; NULL when count is 0."""
    return divide_half_up(revenue, count, MONEY)


def mean_to_cents(values: Column) -> Column:
    """Exact mean of a decimal column, rounded half up to cents (an aggregate)."""
    return average_ticket(F.sum(values), F.count(values))


def pct_difference(ours: Column, base: Column) -> Column:
    """round(100 * (ours - base) / base, 2), half up, as DECIMAL(10,2)."""
    return divide_half_up((ours - base) * F.lit(100), base, PERCENT)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half up to 4 decimals."""
    return divide_half_up(numerator, denominator, RATIO)


def money_total(col: Column) -> Column:
    """Sum of money that is 0.00, not NULL, over no rows (an aggregate)."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_TOTAL)
