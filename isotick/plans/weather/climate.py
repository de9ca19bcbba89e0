"""Climate statistics of stations and countries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotick.functions.labels import rollup_grain
from isotick.operators.lookup import Lookup
from isotick.plans.weather.series import (
    station_date_window,
    station_days,
    aggregate_station_months,
    valid_readings,
)
from isotick.plans.weather.stations import station_countries
from isotick.sources.archive import Archive
from isotick.sources.workspace import cached, materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def roll_up_temperatures(days: DataFrame, countries: DataFrame) -> DataFrame:
    """Statistics of day values per country and month, with subtotals and a grand total.

    Days are condensed to station months first, so the rollup multiplies a thirtieth of the rows.
    """
    months = days.groupBy(
        "station_name",
        F.year("obs_date").alias("obs_year"),
        F.month("obs_date").alias("obs_month"),
    ).agg(
        F.count("*").alias("days"),
        F.min("temperature").alias("lowest"),
        F.sum("temperature").alias("total"),
        F.max("temperature").alias("highest"),
    )
    totals = (
        months.join(countries, "station_name")
        .rollup("country", "obs_year", "obs_month")
        .agg(
            rollup_grain("month", "year", "country", "total").alias("grain"),
            F.count_distinct("station_name").alias("stations"),
            F.sum("days").alias("station_days"),
            F.min("lowest").alias("min_temp"),
            (F.sum("total") / F.sum("days")).alias("mean_temp"),
            F.max("highest").alias("max_temp"),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def compute_monthly_anomalies(months: DataFrame) -> DataFrame:
    """Add the station's normal for the calendar month, if it rests on two years or more."""
    same_month = Window.partitionBy("station_name", F.month("month_start"))
    return (
        months.withColumns(
            {
                "normal_temp": F.avg("mean_temp").over(same_month),
                "years": F.count("*").over(same_month),
            }
        )
        .filter(F.col("years") >= 2)
        .withColumn("anomaly", F.col("mean_temp") - F.col("normal_temp"))
        .drop("years")
    )


def fit_trends(anomalies: DataFrame, min_months: int = 24) -> DataFrame:
    """The least-squares slope of each station's anomalies, in degrees per year."""
    time = F.year("month_start") + (F.month("month_start") - 1) / 12
    return (
        anomalies.groupBy("station_name")
        .agg(
            F.count("*").cast("int").alias("month_count"),
            F.regr_slope("anomaly", time).alias("slope"),
        )
        .filter(F.col("month_count") >= min_months)
    )


def find_heat_waves(days: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of calendar days above the station's own 90th percentile."""
    by_warmth = Window.partitionBy("station_name").orderBy("temperature")
    station = by_warmth.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_top_tenth = F.row_number().over(by_warmth) * 10 >= F.count("*").over(station) * 9
    return (
        days.withColumn("in_top_tenth", in_top_tenth)
        .filter("in_top_tenth")
        .withColumn("threshold", F.min("temperature").over(station))
        .filter(F.col("temperature") > F.col("threshold"))
        .withColumn(
            "run", F.unix_date("obs_date") - F.row_number().over(station_date_window())
        )
        .groupBy("station_name", "run")
        .agg(
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.max("temperature").alias("peak_temp"),
            F.max("threshold").alias("threshold"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("run")
    )


def fit_country_index(
    months: DataFrame, countries: DataFrame, iterations: int = 10
) -> DataFrame:
    """Split each monthly mean into an offset of its station and an index of its country's month.

    Offsets and index are fitted in turn, starting from an index of 0. A plain average would jump
    whenever a warm or a cold station opens or closes; the index does not.

    The means are partitioned by station once. While the index is small enough for Spark to
    broadcast, an iteration shuffles only partial sums per country and month.
    """
    station = ["station_name", "country"]
    country_month = ["country", "month_start"]
    mean = F.col("mean_temp")
    offset = F.avg(mean - F.col("temp_index")).over(Window.partitionBy(station))

    def refit(indexed_means: DataFrame) -> DataFrame:
        index = (
            indexed_means.withColumn("departure", mean - offset)
            .groupBy(country_month)
            .agg(F.count("*").alias("stations"), F.avg("departure").alias("temp_index"))
        )
        return materialize(index, "country-index")

    listed = months.drop("day_count").join(countries, "station_name")
    with cached(listed.repartition(*station).sortWithinPartitions(station)) as means:
        index = refit(means.withColumn("temp_index", F.lit(0.0)))
        for _ in range(iterations - 1):
            index = refit(means.join(index, country_month))
    return index


def estimate_quantiles(
    readings: DataFrame, countries: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Quantiles per year and country, each off by at most ``1 / accuracy`` of the rank.

    Each task sums up its readings in small mergeable sketches, and only those are shuffled.
    """
    estimates = F.percentile_approx("temperature", list(QUANTILES.values()), accuracy)
    return (
        Lookup(countries, ["station_name"])
        .join(readings)
        .groupBy("obs_year", "country")
        .agg(
            F.count("*").alias("readings"),
            *(estimates[place].alias(name) for place, name in enumerate(QUANTILES)),
        )
    )


def temperature_rollup(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Lowest, mean and highest temperature by country, year and month, with all totals."""
    archive = Archive(spark, archive_dir)
    days = station_days(archive["observations"])
    return roll_up_temperatures(days, station_countries(archive["station_lines"]))


def temperature_anomalies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Each station's monthly means against its own normal for that time of year."""
    days = station_days(Archive(spark, archive_dir)["observations"])
    return compute_monthly_anomalies(aggregate_station_months(days))


def station_trends(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The warming per year at each station with two years of anomalies or more."""
    return fit_trends(temperature_anomalies(spark, archive_dir))


def heat_waves(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Spells of three or more days that were unusually hot for their station."""
    return find_heat_waves(station_days(Archive(spark, archive_dir)["observations"]))


def country_temperature_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """A monthly index per country that is not swayed by which stations happened to report."""
    archive = Archive(spark, archive_dir)
    months = aggregate_station_months(station_days(archive["observations"]))
    return fit_country_index(months, station_countries(archive["station_lines"]))


def temperature_quantiles_approx(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The estimated median, 90th and 99th percentile of each year and country."""
    archive = Archive(spark, archive_dir)
    readings = valid_readings(archive["observations"])
    return estimate_quantiles(readings, station_countries(archive["station_lines"]))
