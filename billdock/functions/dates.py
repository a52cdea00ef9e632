"""Validate and parse dates in `yyyyMMdd` format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The claim system's placeholder for an empty required date.
PLACEHOLDER_DATE = "1900-01-01"

# Match valid dates from 1753 onward, the earliest year the claim system can store. A regex avoids the
# exception a parser throws for each of the many missing dates, and produces far less generated code.
_FROM_1753 = r"(?=175[3-9]|17[6-9]|1[89]|[2-9])"
_DAYS_1_TO_28 = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])"
_DAYS_29_AND_30 = r"(?:0[13-9]|1[0-2])(?:29|30)"
_DAY_31 = r"(?:0[13578]|1[02])31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_VALID_DATE_PATTERN = rf"{_FROM_1753}(?:\d{{4}}(?:{_DAYS_1_TO_28}|{_DAYS_29_AND_30}|{_DAY_31})|(?:{_LEAP_YEAR})0229)"


def is_required_date(text: Column) -> Column:
    """Check whether a string is empty or a valid date. All-zero strings are rejected."""
    return text.rlike(rf"\A(?:{_VALID_DATE_PATTERN})?\z")


def is_optional_date(text: Column) -> Column:
    """Check whether a string is empty, all zeros or a valid date."""
    return text.rlike(rf"\A(?:{_VALID_DATE_PATTERN}|0*)\z")


def parse_optional_date(text: Column) -> Column:
    """Parse a string that passes `is_optional_date`, returning null if it is empty or all zeros."""
    hyphen = F.lit("-")
    iso_date = F.overlay(F.overlay(text, hyphen, 7, 0), hyphen, 5, 0)
    return F.when(text >= "1", iso_date.try_cast("date"))


def parse_required_date(text: Column) -> Column:
    """Parse a string that passes `is_required_date`, returning `PLACEHOLDER_DATE` if it is empty."""
    return F.coalesce(parse_optional_date(text), F.lit(PLACEHOLDER_DATE).cast("date"))


def parse_date_if_real(text: Column) -> Column:
    """Parse an unvalidated string, returning null unless it is a valid date."""
    return F.when(is_required_date(text), parse_optional_date(text))
