"""Parse flight metadata from sensor file names: ``ddMMyy-AAA-BBB-1234-XX-XXX.csv``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hangarcast.functions.parsing import date_from_digit_pairs, full_year

# Position of the aircraft registration in the file name (1-based).
_AIRCRAFT_START = 21
_AIRCRAFT_LENGTH = 6


def aircraft_from_file_name(file_name_col: str = "file_name") -> Column:
    """Extract the registration (characters 21-26) as is; truncated or empty for a short name."""
    return F.substring(file_name_col, _AIRCRAFT_START, _AIRCRAFT_LENGTH)


def date_from_file_name(file_name_col: str = "file_name") -> Column:
    """Parse the six-digit ``ddMMyy`` prefix as a date, or return null if it is invalid."""
    day, month, year = (F.substring(file_name_col, start, 2) for start in (1, 3, 5))
    return F.when(
        F.col(file_name_col).rlike(r"^\d{6}"), date_from_digit_pairs(day, month, year)
    )


def month_from_file_name(file_name_col: str = "file_name") -> Column:
    """Extract the month as ``yyyy-MM``, or ``undated``. Stable across versions of a file."""
    year = full_year(F.substring(file_name_col, 5, 2))
    month = F.substring(file_name_col, 3, 2)
    has_month = F.col(file_name_col).rlike(r"^\d\d(?:0[1-9]|1[0-2])\d\d")
    return F.when(has_month, F.concat_ws("-", year, month)).otherwise("undated")
