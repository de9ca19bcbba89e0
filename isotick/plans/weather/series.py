"""Aggregate raw observations into daily and monthly temperature series per station."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotick.functions.dates import safe_make_date, is_valid_date
from isotick.functions.numbers import is_finite
from isotick.operators.daily import daily_maxima
from isotick.plans.weather.observation_lines import date_parts, is_measured

MIN_DAYS_PER_MONTH = 20


def valid_readings(observations: DataFrame) -> DataFrame:
    """Keep rows with a station, a valid date and a measured temperature, and add ``obs_date``."""
    has_temperature = is_finite(F.col("temperature")) & is_measured()
    is_valid = (
        F.col("station_name").isNotNull()
        & is_valid_date(*date_parts())
        & has_temperature
    )
    return observations.filter(is_valid).withColumn(
        "obs_date", safe_make_date(*date_parts())
    )


def station_days(observations: DataFrame) -> DataFrame:
    """Return the maximum valid ``temperature`` per station and day, partitioned by station."""
    return daily_maxima(
        valid_readings(observations), ["station_name"], "obs_date", ["temperature"]
    )


def aggregate_station_months(daily_df: DataFrame) -> DataFrame:
    """Compute ``mean_temp`` per station and month, dropping months with too few observed days."""
    return (
        daily_df.groupBy(
            "station_name", F.trunc("obs_date", "month").alias("month_start")
        )
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.avg("temperature").alias("mean_temp"),
        )
        .filter(F.col("day_count") >= MIN_DAYS_PER_MONTH)
    )


def station_date_window() -> WindowSpec:
    """Return a per-station window ordered by date. Requires one row per station and day."""
    return Window.partitionBy("station_name").orderBy("obs_date")
