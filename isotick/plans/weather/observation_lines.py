"""Parse and validate the fixed-width feed of daily readings, in batch or streaming queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.functions.dates import safe_make_date
from isotick.functions.fixed_width import Field
from isotick.functions.numbers import parse_decimal, parse_digits
from isotick.operators.once import with_columns_once

# Field positions in an observation line, the header prefix and the missing-value sentinel.
STATION_KEY = Field(1, 12)
YEAR = Field(15, 18)
MONTH = Field(19, 20)
DAY = Field(21, 22)
TEMPERATURE = Field(25, 30)
HEADER_MARKER = "STN---"
MISSING_TEMPERATURE = 9999.9

# A line is late if it is received more than this many days after its observation date.
MAX_DELAY_DAYS = 14


def validate_lines(
    lines: DataFrame, *, strict: bool = False, header_anywhere: bool = False
) -> DataFrame:
    """Drop headers, parse fields and add a rejection ``reason``, which is null for valid lines.

    Unparseable fields are null. With ``strict``, the first invalid line fails the job. With
    ``header_anywhere``, the header marker is matched anywhere in the line, not just at the start.
    """
    line = F.col("line")
    is_header = (
        line.contains(HEADER_MARKER)
        if header_anywhere
        else line.startswith(HEADER_MARKER)
    )
    required_fields = {
        "obs_year": parse_digits(YEAR.text, YEAR.width),
        "temperature": parse_decimal(TEMPERATURE.text),
    }
    reason = (
        F.when(TEMPERATURE.is_cut, "short")
        .when(F.isnull("obs_year"), "bad_year")
        .when(F.isnull("temperature"), "bad_temperature")
    )
    return with_columns_once(lines.filter(~is_header), required_fields).withColumns(
        {
            "station_name": STATION_KEY.text,
            "obs_month": parse_digits(MONTH.text, MONTH.width),
            "obs_day": parse_digits(DAY.text, DAY.width),
            "reason": _raise_if_invalid(reason) if strict else reason,
        }
    )


def date_parts() -> list[Column]:
    return [F.col(name) for name in ("obs_year", "obs_month", "obs_day")]


def with_reading_date(validated_lines: DataFrame) -> DataFrame:
    """Add ``obs_date``, which is null unless the line's year, month and day form a valid date."""
    return with_columns_once(
        validated_lines, {"obs_date": safe_make_date(*date_parts())}
    )


def filter_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate_lines``."""
    return validated_lines.filter(F.col("reason").isNull()).drop("reason")


def bad_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rows that failed ``validate_lines``, with their ``reason``."""
    return validated_lines.filter(F.col("reason").isNotNull())


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse observation lines and keep the valid ones."""
    return filter_valid_lines(validate_lines(lines))


def parse_dated_readings(lines: DataFrame) -> DataFrame:
    """Parse valid observation lines, add ``obs_date`` and drop rows with an invalid date."""
    return with_reading_date(parse_readings(lines)).filter(
        F.col("obs_date").isNotNull()
    )


def is_measured() -> Column:
    """Return whether the temperature differs from the missing-value sentinel."""
    return F.col("temperature") != MISSING_TEMPERATURE


def delay_days() -> Column:
    """Return the days from a reading's date to its arrival; negative if it arrived early."""
    return F.datediff(F.col("received_at").cast("date"), "obs_date")


def _raise_if_invalid(reason: Column) -> Column:
    message = F.format_string("bad observation line (%s): %s", reason, "line")
    return F.when(reason.isNotNull(), F.raise_error(message).cast("string"))
