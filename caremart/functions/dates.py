"""Helpers for day keys (yyyyMMdd integers) and UTC periods, independent of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    date_format,
    date_from_unix_date,
    dayofmonth,
    lit,
    make_date,
    pmod,
    unix_micros,
    when,
)

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def from_day_key(key: Column | str) -> Column:
    """Convert a day key to a date, or null if it is not a valid eight-digit date."""
    key = col(key) if isinstance(key, str) else key
    year = _integer_divide(key, 10_000)
    month = _integer_divide(key, 100) % 100
    day = key % 100
    # `make_date` raises on invalid dates, so build the first of the month and add the days.
    month_start = make_date(year, pmod(month - 1, lit(12)) + 1, lit(1))
    date = date_add(month_start, day - 1)
    is_in_month = day.between(1, 28) | (dayofmonth(date) == day)
    return when(
        key.between(10_000_000, 99_999_999) & month.between(1, 12) & is_in_month, date
    )


def month_key(key: Column | str) -> Column:
    """Truncate a day key to the first of the month. Invalid keys map to 0, also an invalid key."""
    key = col(key) if isinstance(key, str) else key
    return when(from_day_key(key).isNotNull(), key - key % 100 + 1).when(
        key.isNotNull(), 0
    )


def to_day_key(day: Column | str) -> Column:
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def month_name(day: Column | str) -> Column:
    """Return the full English month name; `monthname` would abbreviate it."""
    return date_format(day, "MMMM")


def display_date(day: Column | str) -> Column:
    """Format a date as dd/MM/yyyy for display to clinic staff."""
    return date_format(day, "dd/MM/yyyy")


def period_number(instant: Column | str, period_micros: int) -> Column:
    """Return the index, from the epoch, of the fixed-length period containing the timestamp."""
    epoch_micros = unix_micros(instant)
    return _integer_divide(
        epoch_micros - pmod(epoch_micros, lit(period_micros)), period_micros
    )


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(period_number(instant, DAY_MICROS).cast("int"))
