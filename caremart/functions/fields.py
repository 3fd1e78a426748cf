"""Validators for individual form fields.

Each `valid_*` function returns the value to store, or null if validation fails. Callers strip
whitespace themselves, so it is done only once when several validators read the same field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    lpad,
    regexp_replace,
    replace,
    substring,
    upper,
    when,
)

# Accepted formats. `\z` is used because `$` also matches before a trailing newline.
RUT_PATTERN = r"\A[0-9]{7,8}-[0-9Kk]\z"
NAME_PATTERN = r"\A\p{L}+\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}\z"
PHONE_PATTERN = r"\A(\+56)?9[0-9]{8,}\z"
ID_PATTERN = r"\A[0-9]+\z"

# Inclusive range of years in which an appointment can be booked.
BOOKING_YEARS = (1900, 2100)

# Modulo-11 checksum for the RUT, Chile's national ID: the digit weights from right to left,
# and the check character for each remainder of the weighted sum.
RUT_WEIGHTS = (2, 3, 4, 5, 6, 7, 2, 3)
RUT_CHECK_BY_REMAINDER = "0K987654321"

# Placeholders that staff enter for an unknown phone number or date of birth.
UNKNOWN_PHONE = "900000000"
UNKNOWN_BIRTH_DATE = "1900-01-01"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text)


def rut_check_character(rut: Column) -> Column:
    """Compute the expected check character of a RUT, or null if the RUT is malformed."""
    width = len(RUT_WEIGHTS)
    padded = lpad(rut, width + len("-K"), "0")
    weighted_sum = sum(
        (F.ascii(substring(padded, width - offset, 1)) - ord("0")) * weight
        for offset, weight in enumerate(RUT_WEIGHTS)
    )
    expected = substring(lit(RUT_CHECK_BY_REMAINDER), weighted_sum % 11 + 1, 1)
    return when(rut.rlike(RUT_PATTERN), expected)


def valid_rut(rut: Column) -> Column:
    """Validate a RUT's format and check character, preserving its original case."""
    return when(upper(substring(rut, -1, 1)) == rut_check_character(rut), rut)


def valid_name(name: Column) -> Column:
    """Validate that a name is a single word of Unicode letters."""
    return _null_unless_matches(name, NAME_PATTERN)


def valid_date(text: Column) -> Column:
    """Parse a year-month-day date. Each separator may be - or /, and zero padding is optional."""
    return replace(
        _null_unless_matches(text, DATE_PATTERN), lit("/"), lit("-")
    ).try_cast("date")


def valid_booking_date(text: Column) -> Column:
    """Parse a date with `valid_date`, requiring its year to be within `BOOKING_YEARS`."""
    year = substring(text, 1, 4).try_cast("int")
    return when(year.between(*BOOKING_YEARS), valid_date(text))


def valid_phone(phone: Column) -> Column:
    """Validate a mobile number after removing spaces and hyphens; +56 is kept but never added."""
    return _null_unless_matches(regexp_replace(phone, "[ -]", ""), PHONE_PATTERN)


def valid_id(text: Column) -> Column:
    """Parse a digits-only ID that fits in a bigint. A cast alone would accept a leading sign."""
    return _null_unless_matches(text, ID_PATTERN).try_cast("bigint")


def rut_key(rut: Column | str) -> Column:
    """Normalize a RUT, valid or not, to its digits and K so that matching ignores formatting."""
    return upper(regexp_replace(rut, "[^0-9Kk]", ""))


def phone_key(phone: Column | str) -> Column:
    """Return a phone number's last nine digits, or null if it has fewer or is the placeholder."""
    digits = substring(regexp_replace(phone, "[^0-9]", ""), -9, 9)
    return when((length(digits) == 9) & (digits != UNKNOWN_PHONE), digits)
