"""Time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

def utc_instant(c: Column) -> Column:
    """The instant of a zone-less timestamp read as UTC, whatever the session time zone.

    A plain cast would read the wall clock in the session's zone; microseconds since the
    epoch taken between two zone-less values are the same in every zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, c))


def utc_date(c: Column | str) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c) if isinstance(c, str) else c) / 86400).cast("int"))
