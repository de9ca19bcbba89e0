"""Jobs that upsert one delivery of observation lines into a stored table.

A delivery is a Parquet table with ``line`` and ``received_at`` columns. Merges are idempotent
and order-independent, so deliveries can be replayed or arrive out of order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.functions.dates import year_month
from isotick.plans.weather.maxima import COUNTRY_YEAR_KEY, find_earliest_maximum
from isotick.plans.weather.observation_lines import parse_dated_readings, parse_readings
from isotick.plans.weather.stations import station_countries
from isotick.sources import schemas
from isotick.sources.archive import Archive
from isotick.sources.deliveries import build_delivery_filters
from isotick.sources.formats import read_lines, read_table
from isotick.sources.merge_table import MergeTable
from isotick.sources.workspace import scratch_path


def reading_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table holding the latest reading per station and day.

    It is partitioned by month, so a delivery rewrites only the months it contains.
    """
    schema = "station_name string, obs_date date, temperature double, received_at timestamp_ntz"
    return MergeTable(spark, path, schema, year_month(F.col("obs_date")))


def maxima_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table of yearly maxima per country and when each was first received."""
    schema = "obs_year int, country string, max_temp double, reached_at timestamp_ntz"
    return MergeTable(spark, path, schema, F.col("obs_year"))


def merge_readings(table: MergeTable, lines_df: DataFrame) -> None:
    """Upsert the last received reading per station and day; ties keep the higher temperature."""
    merge_key = ["obs_date", "station_name"]

    def get_latest_readings(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("received_at", "temperature")).alias("last")
        return df.groupBy(merge_key).agg(latest).select(*merge_key, "last.*")

    table.merge(
        get_latest_readings(parse_dated_readings(lines_df)),
        merge_key,
        get_latest_readings,
    )


def merge_maxima(
    table: MergeTable, lines_df: DataFrame, countries_df: DataFrame
) -> None:
    """Update the stored maxima incrementally, without rereading earlier deliveries."""

    def get_maxima(df: DataFrame) -> DataFrame:
        return find_earliest_maximum(df, COUNTRY_YEAR_KEY, "reached_at")

    readings_df = parse_readings(lines_df).withColumnsRenamed(
        {"temperature": "max_temp", "received_at": "reached_at"}
    )
    station_max_df = find_earliest_maximum(
        readings_df, ["station_name", "obs_year"], "reached_at"
    )
    table.merge(
        get_maxima(station_max_df.join(countries_df, "station_name")),
        COUNTRY_YEAR_KEY,
        get_maxima,
    )


def upsert_observations(spark: SparkSession, delivery: str, table: str) -> DataFrame:
    """Upsert a delivery into the readings table, so corrections replace earlier values."""
    target_table = reading_table(spark, table)
    merge_readings(
        target_table, read_table(spark.read, delivery, schemas.OBSERVATION_LINES)
    )
    return target_table.read()


def refresh_maxima(
    spark: SparkSession, delivery: str, stations: str, table: str
) -> DataFrame:
    """Update the stored yearly maxima per country from a delivery."""
    target_table = maxima_table(spark, table)
    lines_df = read_table(spark.read, delivery, schemas.OBSERVATION_LINES)
    merge_maxima(target_table, lines_df, station_countries(read_lines(spark, stations)))
    return target_table.read()


def observation_upsert(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert each archived delivery and return the latest reading per station and day."""
    lines_df = Archive(spark, archive_dir)["observation_lines"]
    table = reading_table(spark, scratch_path(spark, "current-readings"))
    for delivery_filter in build_delivery_filters(lines_df):
        merge_readings(table, lines_df.filter(delivery_filter))
    return table.read()


def max_temperature_incremental(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute yearly maxima per country and their arrival times, one delivery at a time."""
    archive = Archive(spark, archive_dir)
    lines_df = archive["observation_lines"]
    countries_df = station_countries(archive["station_lines"])
    table = maxima_table(spark, scratch_path(spark, "stored-maxima"))
    for delivery_filter in build_delivery_filters(lines_df):
        merge_maxima(table, lines_df.filter(delivery_filter), countries_df)
    return table.read()
