"""Exact monetary arithmetic, and ratios that return null on division by zero."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    split,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(28,2)"
CONVERTED_MONEY_TYPE = "decimal(28,8)"
RATE_TYPE = "decimal(18,6)"

_SMALL_MONEY_TYPE = "decimal(8,2)"


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of amounts in whole cents, or null if all are null.

    Spark sums decimals with precision up to 8 as 64-bit integers, and wider ones much more slowly
    as objects. Whole millions, which few amounts have, are therefore summed separately.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    small_amount = amount.try_cast(_SMALL_MONEY_TYPE)
    millions = F.sum(when(small_amount.isNull(), integer_divide(amount, 1_000_000)))
    remainder = F.sum(
        coalesce(small_amount, (amount % 1_000_000).cast(_SMALL_MONEY_TYPE))
    )
    return coalesce(
        (millions.cast("decimal(19,0)") * 1_000_000 + remainder).cast(MONEY_TYPE),
        remainder,
    )


def sum_converted(amount: Column | str) -> Column:
    """Return the exact sum of currency-converted amounts, or null if all are null."""
    return F.sum(amount).cast(CONVERTED_MONEY_TYPE)


def convert_currency(amount: Column, rate: Column | Decimal) -> Column:
    """Multiply ``amount`` by ``rate``, preserving all eight decimal places.

    Direct multiplication would exceed the maximum precision of 38, and Spark would reduce the
    scale to 6. Expressing the rate in millionths keeps the product exact.
    """
    scaled_rate = (lit(rate).cast(RATE_TYPE) * 1_000_000).cast("decimal(18,0)")
    return ((amount * scaled_rate).cast(MONEY_TYPE) * lit(Decimal("0.000001"))).cast(
        CONVERTED_MONEY_TYPE
    )


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    return safe_divide(part * 100, total)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the integer quotient, exact even beyond the 53-bit precision of a double."""
    return call_function("div", numerator, lit(denominator))


def numeric_array_literal(
    values: Iterable[int | float | Decimal], element_type: str
) -> Column:
    """Build a non-empty array from a single string literal, regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
