"""Date parsing that never raises, and time arithmetic independent of the session time zone.

Valid dates are Gregorian dates in the years 1 to 9999; anything else parses to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# This half-open range covers every valid date. MIN_DATE is a Monday.
MIN_DATE = "0001-01-01"
MAX_DATE_EXCLUSIVE = "10000-01-01"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def date_literal(text: str) -> Column:
    return F.lit(text).cast("date")


def timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def is_valid_date(year: Column, month: Column, day: Column) -> Column:
    """Check whether the parts form a valid date; cheaper in a filter than building the date."""
    is_leap_year = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = (
        F.when(month == 2, 28 + is_leap_year.cast("int"))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    return year.between(1, 9999) & month.between(1, 12) & day.between(1, days_in_month)


def safe_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date, or null if invalid. Validates first because ``make_date`` would raise."""
    return F.make_date(year, month, F.when(is_valid_date(year, month, day), day))


def parse_compact_date(text: Column) -> Column:
    """Parse a date in ``yyyyMMdd`` format."""
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(
        text.rlike(rf"\A{_YEAR_PATTERN}[0-9]{{4}}\z"), iso_text.try_cast("date")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.when(
        text.rlike(rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"), text.try_cast("date")
    )


def parse_loose_date(text: Column) -> Column:
    """Parse a vendor date in ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` format.

    Ignores surrounding whitespace and, after a full date, any suffix starting with a space or ``T``.
    """
    pattern = rf"(?s)\A\s*{_YEAR_PATTERN}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?\s*\z"
    return F.when(text.rlike(pattern), text.try_cast("date"))


def year_month(date_col: Column) -> Column:
    """Return the year and month of a date as a ``yyyyMM`` integer."""
    return F.year(date_col) * 100 + F.month(date_col)
