"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of a decimal number as it may appear in a log field: sign,
# digits, optional fraction and optional exponent.  Of texts made of them
# alone, the cast to double accepts just these numbers.
DECIMAL_PATTERN = r"^[0-9.eE+-]+\z"


def round_even(x: Column, digits: int | None) -> Column:
    """Round to ``digits`` decimals with exact halves to even, as ``rint(x*10^d)/10^d``.

    ``None`` returns the value unchanged.
    """
    if digits is None:
        return x
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def finite_or_null(x: Column) -> Column:
    """Turn NaN and infinities into null (Spark orders NaN above every number)."""
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def decimal(text: Column) -> Column:
    """A decimal number from text, infinite when too large; anything else is null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_decimal(text: Column) -> Column:
    """A decimal number from text; anything else, or a non-finite value, is null."""
    return finite_or_null(decimal(text))
