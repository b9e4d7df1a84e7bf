"""Strict parsers for string columns. Malformed input returns null, with or without ANSI mode.

Each parser validates the format with a regex and then casts. Casts alone are too permissive
(``1f``, ``NaN``, a date without a time), and format-string parsers are several times slower.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_CHARACTERS = r"^[0-9.eE +-]++\z"
_STARTS_WITH_TIME = r"^(?!0000)\d\d\d\d-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_REQUEST_DATE = r"^\d\d-\d\d-\d\d\z"
_REGISTRATION = r"^[A-Z]{2}-[A-Z]{3}\z"

# Two-digit years at or above the pivot map to the 1900s, the rest to the 2000s (the POSIX rule).
_CENTURY_PIVOT = "69"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # x % inf is x for finite x and NaN otherwise, and it evaluates x only once.
    return F.nanvl(value % math.inf, F.lit(None))


def readable_number(text: Column) -> Column:
    """Parse a finite ASCII number, allowing a sign, decimal point, exponent and space padding."""
    return finite_or_null(
        F.when(text.rlike(_DECIMAL_CHARACTERS), text.try_cast("double"))
    )


def readable_time(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss`` timestamp, ignoring trailing characters."""
    timestamp = F.substring(text, 1, _TIME_LENGTH).try_cast("timestamp_ntz")
    return F.when(text.rlike(_STARTS_WITH_TIME), timestamp)


def readable_day(text: Column) -> Column:
    """Return the date part of ``readable_time`` without the cost of building the timestamp."""
    return F.when(text.rlike(_STARTS_WITH_TIME), text.try_cast("date"))


def readable_second(text: Column) -> Column:
    """Return ``readable_time`` as epoch seconds without building the timestamp."""
    hour, minute, second = (
        F.substring(text, start, 2).try_cast("bigint") for start in (12, 15, 18)
    )
    return ((F.unix_date(readable_day(text)) * 24 + hour) * 60 + minute) * 60 + second


def full_year(short_year: Column) -> Column:
    """Expand a two-digit year: 69-99 map to 1969-1999 and 00-68 to 2000-2068."""
    return F.concat(
        F.when(short_year >= _CENTURY_PIVOT, "19").otherwise("20"), short_year
    )


def date_from_digit_pairs(day: Column, month: Column, year: Column) -> Column:
    """Build a date from two-digit day, month and year strings, or return null if it is invalid."""
    return F.concat_ws("-", full_year(year), month, day).try_cast("date")


def request_date(text: Column) -> Column:
    """Parse a date in strict ``dd-MM-yy`` format, with no leading or trailing characters."""
    day, month, year = (F.substring(text, start, 2) for start in (1, 4, 7))
    return F.when(text.rlike(_REQUEST_DATE), date_from_digit_pairs(day, month, year))


def is_registration(aircraft: Column) -> Column:
    """Check for the ``XX-XXX`` format in uppercase letters. Null input returns null."""
    return aircraft.rlike(_REGISTRATION)
