"""Ingestion diagnostics: late-arriving lines, malformed keys and station list errors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotick.functions.labels import matching_labels
from isotick.plans.weather.observation_lines import (
    MAX_DELAY_DAYS,
    parse_dated_readings,
    delay_days,
)
from isotick.plans.weather.stations import (
    has_valid_coordinates,
    parse_stations,
    station_countries,
)
from isotick.sources.archive import Archive


def measure_delays(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute statistics of the days from observation to arrival, per country and month.

    The percentiles are exact. They come from a histogram with one bucket per day of delay, so
    window partition size is bounded by the number of distinct delays, regardless of line volume.
    """
    month_start = F.trunc("obs_date", "month").alias("month_start")
    country_month_window = Window.partitionBy("country", "month_start")
    delay, line_count = F.col("delay"), F.col("lines")

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("total") * percent, delay))

    return (
        readings.groupBy("station_name", month_start, delay_days().alias("delay"))
        .count()
        .join(countries, "station_name")
        .groupBy("country", "month_start", delay)
        .agg(F.sum("count").alias("lines"))
        .withColumn(
            "so_far", F.sum(line_count).over(country_month_window.orderBy(delay))
        )
        .withColumn("total", F.sum(line_count).over(country_month_window))
        .groupBy("country", "month_start")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(F.when(delay > MAX_DELAY_DAYS, line_count).otherwise(0)).alias(
                "late_lines"
            ),
            percentile(50).alias("median_delay"),
            percentile(99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def propose_key_repairs(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Find unlisted station keys that match exactly one listed key, ignoring spaces and punctuation.

    Digits are never corrected, because neighbouring stations have adjacent numbers.
    """
    normalised_key = F.regexp_replace("station_name", r"[^\p{L}\p{N}]", "").alias(
        "bare_key"
    )
    unambiguous_keys = (
        stations.groupBy(normalised_key)
        .agg(
            F.min("station_name").alias("listed_name"),
            F.max("station_name").alias("other"),
        )
        .filter("listed_name = other")
    )
    return (
        observations.groupBy("station_name")
        .agg(F.count("*").alias("observation_rows"))
        .withColumn("bare_key", normalised_key)
        .join(unambiguous_keys, "bare_key")
        .filter("station_name != listed_name")
        .select("station_name", "listed_name", "observation_rows")
    )


def find_station_problems(stations: DataFrame) -> DataFrame:
    """Return one row per station key and ``problem``, with the key's row count in ``list_lines``."""
    coordinates = F.when(has_valid_coordinates(), F.struct("latitude", "longitude"))
    checks = {
        "blank_country": F.bool_or(F.trim("country") == ""),
        "several_countries": F.min("country") < F.max("country"),
        "no_position": F.count(coordinates) == 0,
        "several_positions": F.min(coordinates) < F.max(coordinates),
        "ends_before_start": F.bool_or(F.col("first_day") > F.col("last_day")),
        "repeated": F.count("*") > 1,
    }
    return (
        stations.groupBy("station_name")
        .agg(
            matching_labels(checks).alias("problems"), F.count("*").alias("list_lines")
        )
        .select("station_name", F.explode("problems").alias("problem"), "list_lines")
    )


def station_validate(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report station list problems, such as missing locations or duplicates that fan out joins."""
    return find_station_problems(
        parse_stations(Archive(spark, archive_dir)["station_lines"])
    )


def delivery_delays(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report text feed delays per country and month, and how many lines miss the weekly cutoff."""
    archive = Archive(spark, archive_dir)
    readings = parse_dated_readings(archive["observation_lines"])
    return measure_delays(readings, station_countries(archive["station_lines"]))


def station_key_repairs(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Propose corrections for padded or malformed keys, with the number of rows each recovers."""
    archive = Archive(spark, archive_dir)
    return propose_key_repairs(
        archive["observations"], parse_stations(archive["station_lines"])
    )
