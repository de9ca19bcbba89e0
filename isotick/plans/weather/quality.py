"""Data quality checks and gap filling for the daily series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.operators.daily import daily_maxima
from isotick.plans.weather.observation_lines import parse_dated_readings, is_measured
from isotick.plans.weather.series import (
    station_date_window,
    station_days,
    valid_readings,
)
from isotick.plans.weather.stations import parse_stations
from isotick.sources.archive import Archive


def measure_coverage(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute coverage metrics for every station in either the station list or the observations."""

    def count_by_station(df: DataFrame, count_col: str) -> DataFrame:
        keyed_rows = df.filter(F.col("station_name").isNotNull())
        return keyed_rows.groupBy("station_name").agg(F.count("*").alias(count_col))

    days_since_previous = F.datediff(
        "obs_date", F.lag("obs_date").over(station_date_window())
    )
    series_stats = (
        station_days(observations)
        .withColumn("gap", F.coalesce(days_since_previous - 1, F.lit(0)))
        .groupBy("station_name")
        .agg(
            F.count("*").alias("valid_days"),
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
            F.max("gap").alias("longest_gap"),
        )
    )
    return (
        count_by_station(stations, "list_lines")
        .join(
            count_by_station(observations, "observation_rows").join(
                series_stats, "station_name", "left"
            ),
            "station_name",
            "full",
        )
        .fillna(0, ["list_lines", "observation_rows", "valid_days"])
    )


def compare_feeds(lines: DataFrame, observations: DataFrame) -> DataFrame:
    """Count the days that match, differ or appear in only one feed, per station and year.

    The feeds are unioned and aggregated once instead of being aggregated separately and joined.
    """
    keys = ["station_name", "obs_date"]
    text_readings = parse_dated_readings(lines).filter(is_measured())
    unioned = text_readings.select(
        *keys, F.col("temperature").alias("text")
    ).unionByName(
        valid_readings(observations).select(*keys, F.col("temperature").alias("table")),
        allowMissingColumns=True,
    )
    text_temp = F.col("text")
    table_temp = F.col("table")
    return (
        daily_maxima(unioned, ["station_name"], "obs_date", ["text", "table"])
        .groupBy("station_name", F.year("obs_date").alias("obs_year"))
        .agg(
            F.count_if(text_temp == table_temp).alias("equal_days"),
            F.count_if(text_temp != table_temp).alias("differing_days"),
            F.count_if(table_temp.isNull()).alias("text_only_days"),
            F.count_if(text_temp.isNull()).alias("table_only_days"),
        )
    )


def flag_spikes(station_days: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Add ``is_spike``, true for days more than ``threshold`` above or below both adjacent days."""
    window = station_date_window()
    span_days = F.datediff(
        F.lead("obs_date").over(window), F.lag("obs_date").over(window)
    )
    with_adjacent = station_days.withColumns(
        {
            "previous_temp": F.lag("temperature").over(window),
            "next_temp": F.lead("temperature").over(window),
            "has_both": F.equal_null(span_days, F.lit(2)),
        }
    )
    temperature = F.col("temperature")
    adjacent_cols = ("previous_temp", "next_temp")
    deviation = F.greatest(
        temperature - F.greatest(*adjacent_cols), F.least(*adjacent_cols) - temperature
    )
    # Decimal rounding is slow, so short-circuit it for all but the few candidate spikes.
    is_spike = (
        F.col("has_both")
        & (deviation > threshold - 1)
        & (F.round(deviation, 1) > threshold)
    )
    return with_adjacent.withColumn("is_spike", is_spike).drop("has_both")


def interpolate_gaps(station_days: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Fill gaps of up to ``max_gap_days`` days by linear interpolation."""
    days_to_next = F.datediff(
        F.lead("obs_date").over(station_date_window()), "obs_date"
    )
    exploded = station_days.withColumns(
        {
            "length": F.when(days_to_next <= max_gap_days + 1, days_to_next).otherwise(
                1
            ),
            "next_temp": F.lead("temperature").over(station_date_window()),
        }
    ).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
    fraction = F.col("step") / F.col("length")
    interpolated_temp = (
        F.col("temperature") * (1 - fraction) + F.col("next_temp") * fraction
    )
    is_filled = F.col("step") > 0
    return exploded.select(
        "station_name",
        F.date_add("obs_date", "step").alias("obs_date"),
        F.when(is_filled, interpolated_temp)
        .otherwise(F.col("temperature"))
        .alias("temperature"),
        is_filled.alias("filled"),
    )


def station_coverage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report coverage and longest gap per station, including non-reporting and unlisted ones."""
    archive = Archive(spark, archive_dir)
    return measure_coverage(
        archive["observations"], parse_stations(archive["station_lines"])
    )


def observation_feed_compare(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile the text feed against the structured feed, per station and year."""
    archive = Archive(spark, archive_dir)
    return compare_feeds(archive["observation_lines"], archive["observations"])


def temperature_spikes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the days that are more than 20 degrees above or below both adjacent days."""
    flagged = flag_spikes(station_days(Archive(spark, archive_dir)["observations"]))
    return flagged.filter("is_spike").drop("is_spike")


def temperature_gap_fill(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each station's daily series with gaps of up to a week interpolated."""
    return interpolate_gaps(station_days(Archive(spark, archive_dir)["observations"]))
