"""Quantity expressions: rules for delivered numbers and texts, and percentages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.config import LEG_QUANTITY, QUANTITY_LIMIT, WIDE_VALUE

# A quantity text is numeric when it is an optional sign, ASCII digits with at most one
# point and at least one digit, and an optional exponent; nothing else, no white space.
NUMERIC_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _digits(c: Column) -> tuple[Column, Column]:
    """Significant digits of a decimal text, none for zero, and where the point stands before them.

    The value is 0.digits times ten to that power, whatever the length of the text or its exponent.
    """
    mantissa = F.regexp_replace(c, r"^[+-]|[eE].*$", "")
    whole = F.substring_index(mantissa, ".", 1)
    every = F.replace(mantissa, F.lit("."), F.lit(""))
    exponent = F.regexp_extract(c, r"[eE]([+-]?[0-9]+)$", 1)
    # an exponent beyond 18 digits only matters for its sign
    power = F.when(exponent == "", F.lit(0)).otherwise(
        F.coalesce(exponent.try_cast("long"), F.when(exponent.startswith("-"), F.lit(-10 ** 17)).otherwise(F.lit(10 ** 17))))
    significant = F.ltrim(every, F.lit("0"))
    return F.rtrim(significant, F.lit("0")), F.length(whole) + power - (F.length(every) - F.length(significant))


def is_numeric_text(c: Column | str) -> Column:
    """Whether a non-empty quantity text is a plain decimal number below 1e16 in size.

    NaN, infinities, grouping commas, white space and non-ASCII digits are not numeric. Most
    texts are decided by a cast; what it can't hold, or rounds up to the limit, by its digits.
    """
    c = _col(c)
    fits = F.coalesce(F.abs(c.try_cast(WIDE_VALUE)) < F.lit(QUANTITY_LIMIT).cast(WIDE_VALUE), F.lit(False))
    digits, point = _digits(c)
    return c.rlike(NUMERIC_TEXT) & F.when(fits, F.lit(True)).otherwise((digits == "") | (point <= QUANTITY_LIMIT.adjusted()))


def text_quantity(c: Column | str) -> Column:
    """A numeric quantity text as decimal(28,12), rounded half up; null when not numeric.

    A value so close to 1e16 that it rounds up to it becomes the largest quantity instead.
    """
    c = _col(c)
    digits, _ = _digits(c)
    largest = F.lit(QUANTITY_LIMIT - Decimal("1e-12")).cast(LEG_QUANTITY)
    beyond = F.when(digits == "", F.lit(0).cast(LEG_QUANTITY)).when(c.startswith("-"), -largest).otherwise(largest)
    return F.when(is_numeric_text(c), F.coalesce(c.try_cast(LEG_QUANTITY), beyond.cast(LEG_QUANTITY)))


def text_value(c: Column | str) -> Column:
    """A key that two numeric quantity texts share exactly when their values are equal; else null."""
    c = _col(c)
    digits, point = _digits(c)
    key = F.when(digits == "", "0").otherwise(F.concat(F.when(c.startswith("-"), "-").otherwise(""), digits, F.lit("e"), point.cast("string")))
    return F.when(is_numeric_text(c), key)


def percent_removed(before: Column, after: Column) -> Column:
    """100 * (before - after) / before for two counts, rounded half up to two places.

    The numerator is made an exact multiple of the denominator with integer arithmetic,
    so the quotient is a whole number of hundredths; null when before is 0.
    """
    n = (before - after).cast(T.LongType())
    d = before.cast(T.LongType())
    twice = F.lit(2) * d
    q = F.lit(20000) * F.abs(n) + d
    hundredths = F.round((q - F.pmod(q, twice)) / twice)
    return F.when(d != 0, F.signum(n) * hundredths / F.lit(100.0))
