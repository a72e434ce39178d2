"""Exact decimal arithmetic. Every result is rounded once, using HALF_UP (ties away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from deedbook import policy
from deedbook.schema.types import MONEY, MONEY_TOTAL, UNROUNDED_COMMISSION


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Return the aggregate sum of the amounts, or 0 if there are none."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL)


def difference(amount_col: str, deduction_col: str) -> Column:
    return (F.col(amount_col) - F.col(deduction_col)).cast(MONEY_TOTAL)


def round_to_cents(amount: Column | str) -> Column:
    return F.round(amount, 2).cast(MONEY)


def safe_divide(dividend: Column, divisor: Column, places: int = 2) -> Column:
    """Return the quotient rounded to ``places`` decimal places, or null if the divisor is 0.

    Decimal division already rounds its result, and double rounding can be off by one in the last digit.
    Truncating to one extra decimal place keeps enough precision to round correctly.
    """
    scaled = dividend.cast(DecimalType(28, 2)) * 10 ** (places + 1)
    truncated = F.call_function("div", scaled, F.nullif(divisor, F.lit(0)))
    return F.round(truncated * Decimal(1).scaleb(-places - 1), places).cast(
        DecimalType(22, places)
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    return safe_divide(numerator * 100, denominator)


def growth_pct(current_col: str, previous_col: str) -> Column:
    """Return the percentage change from the previous value, or null if that value is null or 0."""
    return percentage(F.col(current_col) - F.col(previous_col), F.col(previous_col))


def ratio(amount: Column, divisor_col: str) -> Column:
    """Return the amount per unit, to 16 decimal places so it can be averaged, or null if the divisor is 0."""
    return F.try_divide(
        amount.cast(MONEY_TOTAL), F.col(divisor_col).cast(DecimalType(13, 2))
    )


def mean_ratio(ratio_sum: Column, ratio_count: Column, factor: int = 1) -> Column:
    """Return the mean ratio times ``factor``, rounded to 2 decimal places, or null if there are no ratios.

    The mean is first rounded to 15 decimal places to remove the rounding error of the individual
    ratios, so that a mean of exactly half a cent rounds correctly.
    """
    mean = F.try_divide(ratio_sum, ratio_count).cast(DecimalType(30, 15))
    return F.round(mean * factor, 2).cast(MONEY_TOTAL)


def commission(price_col: str, rate_pct: Column) -> Column:
    """Compute the unrounded commission for a percentage rate with up to two decimal places."""
    return (F.col(price_col) * rate_pct * Decimal("0.01")).cast(UNROUNDED_COMMISSION)


def standard_expenses(unrounded_commission: Column) -> dict[str, Column]:
    """Compute the expenses charged against a commission by category, rounding each one independently."""
    return {
        category: round_to_cents(unrounded_commission * (policy.EXPENSE_SHARE * weight))
        for category, weight in policy.EXPENSE_SPLIT.items()
    }
