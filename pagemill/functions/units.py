"""Size and time conversions. Calendar values are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1024 * 1024


def bytes_to_mib(n_bytes: str) -> Column:
    """Convert bytes to MiB using integer division."""
    return F.expr(f"{n_bytes} div {MIB}")


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start``, with each timestamp first converted to whole epoch milliseconds."""
    return F.unix_millis(end) - F.unix_millis(start)


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_week(timestamp: str) -> Column:
    """Return the Monday on or before a timestamp's UTC date."""
    return F.trunc(utc_day(timestamp), "week")


def utc_hour_of_day(timestamp: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.expr(f"pmod(unix_seconds({timestamp}), 86400) div 3600")
