"""Exact integer arithmetic, and timestamp truncation independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def ceil_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` up to the nearest multiple of ``step``."""
    return value + pmod(-value, lit(step))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_divide(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))
