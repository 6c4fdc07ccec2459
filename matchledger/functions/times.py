"""UTC timestamp functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3_600, 86_400

_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_utc(col_name: str) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as UTC, returning null if it is invalid."""
    text = F.col(col_name)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"),
    )


def format_utc(timestamp: Column, keep_fraction: bool = False) -> Column:
    """Format a timestamp as a UTC ``yyyy-MM-dd HH:mm:ss`` string, which sorts chronologically."""
    micros = (
        F.unix_micros(timestamp)
        if keep_fraction
        else F.unix_seconds(timestamp) * 1_000_000
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch).cast("string")


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``period_seconds`` since the epoch."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, period_seconds))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating each to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)
