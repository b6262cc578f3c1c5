"""Exact amounts: quantities whose sums and differences never round.

One decimal holds 38 digits, too few for quantities of 1e20 beside others near 1e-10. An
amount is therefore a struct of two decimals, the whole units (rounded down) and the rest, at
least 0 and below 1, to 26 places. That keeps every digit of a double above 1e-10 and leaves
room for a trillion rows in a sum. Both parts are summed as ordinary decimals, so aggregates
combine map-side, and amounts compare correctly as structs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.quantities import is_finite

WHOLE = T.DecimalType(38, 0)
PART = T.DecimalType(28, 26)
AMOUNT = T.StructType([T.StructField("whole", WHOLE), T.StructField("part", PART)])
# Doubles below this convert with all places; larger ones have at most six places.
_FINE_LIMIT = 1e10
# Smaller doubles round to 0 at 26 places.
_LEAST = 5e-27


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(whole: Column, part: Column) -> Column:
    """The amount whole + part, whatever the size and sign of part; null when whole is null."""
    one = F.lit(Decimal(1))
    return F.when(whole.isNotNull(), F.struct((whole + F.floor(part).cast(WHOLE)).cast(WHOLE).alias("whole"),
                                              F.pmod(part, one).cast(PART).alias("part")))


def amount_literal(value: Decimal | int | str) -> Column:
    """A constant amount."""
    value = Decimal(value)
    whole = value // 1 - (value % 1 < 0)
    return F.struct(F.lit(whole).cast(WHOLE).alias("whole"), F.lit(value - whole).cast(PART).alias("part"))


def exact_quantity(df: DataFrame, name: str = "quantity") -> Column:
    """A column of df as an amount: a double, a decimal, or an amount already.

    Null and non-finite values count 0. Doubles convert through their shortest decimal form;
    one of 1e32 or more fails the job, since leaving it out would change a total unnoticed.
    """
    c, dtype = F.col(name), df.schema[name].dataType
    none = amount_literal(0)
    if isinstance(dtype, T.StructType):
        return F.coalesce(c, none)
    if isinstance(dtype, T.DecimalType):
        return F.coalesce(_split(c), none)
    # the whole units come from the double itself, so the costly conversion to a decimal is done once
    below = F.floor(c)
    fine = F.struct(below.cast(WHOLE).alias("whole"),
                    (c.cast(T.DecimalType(37, 26)) - below.cast(T.DecimalType(11, 0))).cast(PART).alias("part"))
    return (F.when(~is_finite(c) | (F.abs(c) < F.lit(_LEAST)), none).when(F.abs(c) < F.lit(_FINE_LIMIT), fine)
            .otherwise(_split(c.cast(T.DecimalType(38, 6)))))


def _split(c: Column) -> Column:
    return F.when(c.isNotNull(), F.struct(F.floor(c).cast(WHOLE).alias("whole"),
                                          F.pmod(c, F.lit(Decimal(1))).cast(PART).alias("part")))


def total(c: Column | str) -> Column:
    """Aggregate: the exact sum of an amount column, 0 where it has no values."""
    c = _col(c)
    return amount(F.coalesce(F.sum(c["whole"]), F.lit(0).cast(WHOLE)), F.coalesce(F.sum(c["part"]), F.lit(0).cast(PART)))


def signed_for_sum(c: Column | str, positive: Column) -> Column:
    """An amount, or where positive is false its negative, as input of total only.

    Both parts of a negative are negative, which total puts right once instead of in every row.
    """
    c = _col(c)
    return F.when(positive, c).otherwise(F.struct((-c["whole"]).alias("whole"), (-c["part"]).alias("part")))


def opposite(c: Column | str) -> Column:
    """An amount with its sign turned."""
    c = _col(c)
    return amount(-c["whole"], -c["part"])


def minus(a: Column | str, b: Column | str) -> Column:
    """The difference of two amounts."""
    a, b = _col(a), _col(b)
    return amount(a["whole"] - b["whole"], a["part"] - b["part"])


def exceeds(a: Column | str, b: Column | str, eps: Decimal) -> Column:
    """Whether a is more than eps, at least 0 and below 1, above b.

    Filters use this in place of the difference, which Spark would work out many times over in them.
    """
    a, b = _col(a), _col(b)
    whole, part = a["whole"] - b["whole"], a["part"] - b["part"]
    return (whole > 1) | ((whole == 0) & (part > F.lit(eps))) | ((whole == 1) & (part > F.lit(eps - 1)))


def is_beyond(c: Column | str, limit: Decimal | int | str) -> Column:
    """Whether an amount without its sign is more than limit."""
    return (_col(c) > amount_literal(limit)) | (_col(c) < amount_literal(-Decimal(limit)))


def size_of(c: Column | str) -> Column:
    """An amount without its sign."""
    c = _col(c)
    return F.when(c["whole"] < 0, opposite(c)).otherwise(c)


def to_double(c: Column | str) -> Column:
    """An amount rounded once, to the nearest double."""
    c = _col(c)
    size = size_of(c)
    # one more than the part is always written without an exponent
    places = F.substring((size["part"] + F.lit(Decimal(1))).cast("string"), 2, 30)
    value = F.concat(size["whole"].cast("string"), places).cast("double")
    return F.when(c["whole"] < 0, -value).otherwise(value)


def to_decimal(c: Column | str, dtype: T.DecimalType) -> Column:
    """An amount as one decimal, rounded half up to its places."""
    c = _col(c)
    operand = T.DecimalType(dtype.precision - 1, dtype.scale)
    return (c["whole"].cast(operand) + c["part"].cast(operand)).cast(dtype)


def as_doubles(df: DataFrame, *names: str) -> DataFrame:
    """The named amounts rounded to the nearest double, the other columns unchanged."""
    return df.select([to_double(c).alias(c) if c in names else F.col(c) for c in df.columns])


def as_decimals(df: DataFrame, dtype: T.DecimalType, *names: str) -> DataFrame:
    """The named amounts as decimals, the other columns unchanged."""
    return df.select([to_decimal(c, dtype).alias(c) if c in names else F.col(c) for c in df.columns])
