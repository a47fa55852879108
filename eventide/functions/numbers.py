"""Number parsing and money arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.text import trim_space

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent. NaN, infinities and hex forms are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"


def parse_decimal(text: Column, trim: bool = True) -> Column:
    """Text as a double when it is a decimal number, else null."""
    t = trim_space(text) if trim else text
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """Text as a bigint when it is a whole number with optional sign, else null."""
    return F.when(text.rlike(WHOLE_PATTERN), text.try_cast("bigint"))


def cents(x: Column) -> Column:
    """A double rounded half-up to cents, as decimal(20,2).

    Rounding works on the shortest decimal form of the double, so a price
    carrying float noise such as 3.9899999999999998 becomes 3.99.
    """
    return F.round(x, 2).cast("decimal(20,2)")


def money_sum(x: Column, precision: int = 20) -> Column:
    """Sum of values rounded to cents, kept as an exact decimal."""
    return F.sum(cents(x)).cast(f"decimal({precision},2)")


def plain_double_text(x: Column) -> Column:
    """Shortest round-trip text of a double without exponent, at least one decimal.

    ``3800.079`` stays ``3800.079``; ``1.0E7`` becomes ``10000000.0``.
    """
    s = x.cast("string")
    part = lambda i: F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), "^0$", ""))
    point = part(4).try_cast("int") + 1  # digits before the decimal point; zeros fill up on either side
    filled = F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits) + 1))
    large = F.concat(filled.substr(F.lit(1), point), F.lit("."), filled.substr(point + 1, F.length(filled)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    return F.when(x.isNull(), None).when(~s.contains("E"), s).otherwise(F.concat(part(1), F.when(point > 0, large).otherwise(small)))
