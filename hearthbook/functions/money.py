"""Exact arithmetic on monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(22,2)"
CENT = Decimal("0.01")
NEAR_LIMIT_RATIO = Decimal("0.9")
# The type of a single transaction's amount. Its value in cents fits in 40 bits.
AMOUNT_TYPE = "decimal(12,2)"
_HALF_BITS = 20


def as_money(amount: Column) -> Column:
    return amount.cast(MONEY_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Return the amount, replacing null with 0.00."""
    return as_money(F.coalesce(amount, F.lit(0)))


def sum_where(condition: Column, amount_col: str) -> Column:
    """Sum a column over the rows that match the condition, returning 0.00 if none match."""
    return coalesce_zero(F.sum(F.when(condition, F.col(amount_col))))


def split_cents(amount: Column) -> tuple[Column, Column]:
    """Split an ``AMOUNT_TYPE`` value, in cents, into high and low bits to be summed separately.

    Spark sums these amounts as wide decimals, which is several times slower. A plain bigint sum of cents could
    overflow much sooner than the decimal sum; the split sums can hold trillions of the largest amounts.
    """
    cents = (amount * 100).cast("bigint")
    return F.shiftright(cents, _HALF_BITS), cents.bitwiseAND((1 << _HALF_BITS) - 1)


def combine_cents(high_sum: Column, low_sum: Column) -> Column:
    """Reconstruct the exact amount from the sums of the two :func:`split_cents` columns."""
    return ((high_sum.cast("decimal(19,0)") * (1 << _HALF_BITS) + low_sum) * CENT).cast(
        "decimal(32,2)"
    )


def exact_ratio(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide two amounts or counts, rounding once, half away from zero. Return null for a zero divisor.

    Spark's decimal division already rounds to six places, so rounding its result can cause a double-rounding
    error. Truncating the exact quotient one digit past ``scale`` avoids this. The truncation is an integer
    division of cents, done in 64 bits when the operands fit and in much slower wide decimals otherwise.
    """
    scale_factor = 10 ** (scale + 1)
    numerator = dividend * (100 * scale_factor)
    denominator = divisor * 100
    bigint_quotient = F.call_function(
        "div", numerator.try_cast("bigint"), denominator.try_cast("bigint")
    )
    decimal_quotient = ((numerator - numerator % denominator) / denominator).cast(
        "decimal(30,0)"
    )
    rounded = F.round(
        F.coalesce(bigint_quotient, decimal_quotient) * (1 / Decimal(scale_factor)),
        scale,
    )
    return F.when(divisor != 0, rounded).cast(f"decimal(22,{scale})")


def percent_of(part: Column, total: Column) -> Column:
    """Return 100 x part / total to one decimal place, or null if the total is zero."""
    return exact_ratio(part * 100, total, 1)


def clamp_to_min_cent(amount: Column) -> Column:
    """Clamp the amount to at least 0.01 and round half-even to cents. Nulls are preserved."""
    return as_money(F.bround(F.when(amount < CENT, CENT).otherwise(amount), 2))


def budget_status(
    spend: Column, limit: Column, near_ratio: Decimal = NEAR_LIMIT_RATIO
) -> Column:
    """Return 'over' above the limit, 'near' from ``near_ratio`` x limit to the limit inclusive, else 'under'."""
    return (
        F.when(spend > limit, "over")
        .when(spend >= limit * near_ratio, "near")
        .otherwise("under")
    )
