"""Parse the fixed-width station list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.functions.dates import parse_compact_date
from isotick.functions.fixed_width import Field
from isotick.functions.numbers import parse_decimal

# Field positions in a station record.
STATION_KEY = Field(1, 12)
PLACE = Field(14, 42)
COUNTRY = Field(44, 45)
LATITUDE = Field(47, 53)
LONGITUDE = Field(55, 62)
ELEVATION = Field(64, 70)
FIRST_DAY = Field(72, 79)
LAST_DAY = Field(81, 88)


def parse_stations(lines: DataFrame) -> DataFrame:
    """Parse lines that start with a digit into typed rows, skipping titles and headers.

    The station key and country are left untrimmed to match the raw values in observations. Other
    fields are null if they cannot be parsed, so a malformed line never fails a job.
    """
    return lines.filter(F.substring("line", 1, 1).between("0", "9")).select(
        STATION_KEY.text.alias("station_name"),
        COUNTRY.text.alias("country"),
        F.trim(PLACE.text).alias("place"),
        parse_decimal(LATITUDE.text).alias("latitude"),
        parse_decimal(LONGITUDE.text).alias("longitude"),
        parse_decimal(ELEVATION.text).alias("height"),
        parse_compact_date(FIRST_DAY.text).alias("first_day"),
        parse_compact_date(LAST_DAY.text).alias("last_day"),
    )


def has_valid_coordinates() -> Column:
    """Check that a parsed station's latitude and longitude are both present and in range."""
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def station_countries(lines: DataFrame) -> DataFrame:
    """Return the distinct station and country pairs."""
    return parse_stations(lines).select("station_name", "country").distinct()
