"""The highest temperature per year and country, and reports built on it.

Readings are reduced to one peak per station and year before they meet the station list. The join
is then small, and a station with a third of all readings weighs no more than any other.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotick.plans.weather.quality import flag_spikes
from isotick.plans.weather.series import station_days, valid_readings
from isotick.plans.weather.stations import station_countries
from isotick.sources.archive import Archive

COUNTRY_YEAR_KEY = ["obs_year", "country"]

# A report line: year, country and the temperature with one decimal.
REPORT_FORMAT = "%d,%s,%.1f"


def compute_station_maxima(readings: DataFrame) -> DataFrame:
    """The highest temperature of each station and year, as ``max_temp``."""
    return readings.groupBy("station_name", "obs_year").agg(
        F.max("temperature").alias("max_temp")
    )


def compute_country_maxima(peaks: DataFrame, countries: DataFrame) -> DataFrame:
    """The highest peak per year and country. Peaks of unlisted stations count nowhere."""
    listed = peaks.join(countries, "station_name")
    return listed.groupBy(COUNTRY_YEAR_KEY).agg(F.max("max_temp").alias("max_temp"))


def format_report_lines(maxima: DataFrame) -> DataFrame:
    """The maxima as numbered text lines, in order of year and country.

    One task numbers them: there is a line per year and two-letter code, whatever the input's size.
    """
    return maxima.select(
        F.row_number()
        .over(Window.orderBy(*COUNTRY_YEAR_KEY))
        .cast("bigint")
        .alias("line_no"),
        F.format_string(REPORT_FORMAT, "obs_year", F.trim("country"), "max_temp").alias(
            "line"
        ),
    )


def find_earliest_maximum(rows: DataFrame, keys: list[str], moment: str) -> DataFrame:
    """Each key's highest ``max_temp``, a finite number, and the earliest ``moment`` with it."""
    best = F.min(F.struct((-F.col("max_temp")).alias("negated"), moment)).alias("best")
    return (
        rows.groupBy(keys)
        .agg(best)
        .select(*keys, (-F.col("best.negated")).alias("max_temp"), f"best.{moment}")
    )


def rank_hottest_stations(
    readings: DataFrame, countries: DataFrame, places: int = 3
) -> DataFrame:
    """The stations with the highest peaks per year and country; the earlier peak wins a tie.

    Spark keeps only the leading rows of each task before it shuffles for the ranking.
    """
    peaks = find_earliest_maximum(
        readings.withColumnRenamed("temperature", "max_temp"),
        ["station_name", "obs_year"],
        "obs_date",
    )
    ranking = Window.partitionBy(*COUNTRY_YEAR_KEY).orderBy(
        F.desc("max_temp"), "obs_date", "station_name"
    )
    return (
        peaks.join(countries, "station_name")
        .withColumn("place_no", F.row_number().over(ranking))
        .filter(F.col("place_no") <= places)
        .select(*COUNTRY_YEAR_KEY, "place_no", "station_name", "max_temp", "obs_date")
    )


def with_year_over_year_comparison(maxima: DataFrame) -> DataFrame:
    """Add the change on the calendar year before, and whether all earlier years were beaten."""
    years = Window.partitionBy("country").orderBy("obs_year")
    last_year = F.max("max_temp").over(years.rangeBetween(-1, -1))
    record = F.max("max_temp").over(years.rowsBetween(Window.unboundedPreceding, -1))
    return maxima.select(
        "country",
        "obs_year",
        "max_temp",
        (F.col("max_temp") - last_year).alias("year_change"),
        F.coalesce(F.col("max_temp") > record, F.lit(False)).alias("is_record"),
    )


def measure_spike_impact(days: DataFrame, countries: DataFrame) -> DataFrame:
    """The yearly country maxima without and with spikes, and how many days were spikes."""
    return (
        flag_spikes(days)
        .groupBy("station_name", F.year("obs_date").alias("obs_year"), "is_spike")
        .agg(F.max("temperature").alias("peak"), F.count("*").alias("days"))
        .join(countries, "station_name")
        .groupBy(COUNTRY_YEAR_KEY)
        .agg(
            F.max(F.when(~F.col("is_spike"), F.col("peak"))).alias("max_temp"),
            F.max("peak").alias("unscreened_max"),
            F.sum(F.when(F.col("is_spike"), F.col("days")).otherwise(0)).alias(
                "spike_days"
            ),
        )
    )


def max_temperature_screened(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The yearly country maxima once missing codes, NaN and one-day spikes are set aside."""
    archive = Archive(spark, archive_dir)
    days = station_days(archive["observations"])
    return measure_spike_impact(days, station_countries(archive["station_lines"]))


def max_temperature_record_holders(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The three hottest stations of each year and country, with the day of their peak."""
    archive = Archive(spark, archive_dir)
    readings = valid_readings(archive["observations"])
    return rank_hottest_stations(readings, station_countries(archive["station_lines"]))


def max_temperature_year_change(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Each country's yearly maximum against the year before, with all-time records marked."""
    archive = Archive(spark, archive_dir)
    peaks = compute_station_maxima(valid_readings(archive["observations"]))
    return with_year_over_year_comparison(
        compute_country_maxima(peaks, station_countries(archive["station_lines"]))
    )
