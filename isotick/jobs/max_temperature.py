"""Jobs that publish the maximum temperature per year and country.

The missing-value sentinel 9999.9 is treated as a reading unless ``skip_missing`` is set. Bad lines
are skipped and counted; with ``strict`` the first one fails the job. The output must not exist.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.jobs.outcome import TextJobResult, report_bad_lines
from isotick.plans.weather.maxima import (
    COUNTRY_YEAR_KEY,
    compute_country_maxima,
    format_report_lines,
    compute_station_maxima,
)
from isotick.plans.weather.observation_lines import (
    bad_lines,
    validate_lines,
    filter_valid_lines,
    is_measured,
)
from isotick.plans.weather.stations import parse_stations, station_countries
from isotick.plans.weather.views import YEARLY_MAXIMA_QUERY, create_views
from isotick.sources import schemas
from isotick.sources.archive import Archive
from isotick.sources.formats import to_single_sorted_partition, read_lines, read_table
from isotick.sources.storage import require_new_output
from isotick.sources.workspace import materialize, materialize_with_total, scratch_path


def maxima_from_text(
    spark: SparkSession,
    observations: str,
    stations: str,
    output: str,
    *,
    strict: bool = False,
    skip_missing: bool = False,
) -> TextJobResult:
    """Compute yearly country maxima from fixed-width files and write a single CSV file."""
    require_new_output(spark, output)
    validated = validate_lines(read_lines(spark, observations), strict=strict)
    result = _compute_maxima_from_lines(
        validated, read_lines(spark, stations), skip_missing
    )
    report_bad_lines(result.bad_lines, observations)
    _write_csv(result.rows, output)
    return result


def maxima_report(
    spark: SparkSession,
    observations: str,
    stations: str,
    output: str,
    *,
    strict: bool = False,
    skip_missing: bool = False,
) -> TextJobResult:
    """Compute yearly country maxima from fixed-width files and write a single sorted text file.

    Any line that contains a header is excluded, even if it starts with a reading.
    """
    require_new_output(spark, output)
    validated = validate_lines(
        read_lines(spark, observations), strict=strict, header_anywhere=True
    )
    maxima, bad_count = _compute_maxima_from_lines(
        validated, read_lines(spark, stations), skip_missing
    )
    report_bad_lines(bad_count, observations)
    report = format_report_lines(maxima)
    to_single_sorted_partition(report, "line_no").select("line").write.text(output)
    return TextJobResult(report, bad_count)


def maxima_in_sql(
    spark: SparkSession,
    observations: str,
    stations: str,
    output: str,
    *,
    strict: bool = False,
    skip_missing: bool = False,
) -> TextJobResult:
    """Register fixed-width files as SQL views and write their maxima as a single CSV file.

    The parsed observations are materialized, so later queries on the views do not reparse them.
    """
    require_new_output(spark, output)
    validated = validate_lines(read_lines(spark, observations), strict=strict)
    parsed, bad_count = materialize_with_total(
        validated.select("station_name", "obs_year", "temperature", "reason"),
        "parsed-lines",
        F.isnotnull("reason").cast("int"),
    )
    report_bad_lines(bad_count, observations)
    readings = filter_valid_lines(parsed)
    create_views(
        parse_stations(read_lines(spark, stations)),
        readings.filter(is_measured()) if skip_missing else readings,
    )
    maxima = materialize(spark.sql(YEARLY_MAXIMA_QUERY), "maxima")
    _write_csv(maxima, output)
    return TextJobResult(maxima, bad_count)


def maxima_from_table(
    spark: SparkSession,
    file_format: str,
    observations: str,
    stations: str,
    output: str,
    *,
    skip_missing: bool = False,
    **style: bool,
) -> DataFrame:
    """Compute yearly country maxima from structured observations and write one sorted CSV file."""
    require_new_output(spark, output)
    readings = read_table(
        spark.read, observations, schemas.OBSERVATIONS, file_format, **style
    )
    station_maxima = compute_station_maxima(
        readings.filter(is_measured()) if skip_missing else readings
    )
    countries = station_countries(read_lines(spark, stations))
    maxima = materialize(compute_country_maxima(station_maxima, countries), "maxima")
    _write_csv(maxima, output)
    return maxima


def _compute_maxima_from_lines(
    validated: DataFrame, station_lines: DataFrame, skip_missing: bool
) -> TextJobResult:
    """Compute the maxima and an exact count of bad lines in a single pass over the text."""
    is_valid = F.col("reason").isNull()
    if skip_missing:
        validated = validated.filter(~is_valid | is_measured())
    group_keys = [
        F.when(is_valid, F.col(name)).alias(name)
        for name in ("station_name", "obs_year")
    ]
    aggregated = validated.groupBy(*group_keys, "reason").agg(
        F.max("temperature").alias("max_temp"), F.count("*").alias("lines")
    )
    aggregated = materialize(aggregated, "station-peaks")
    bad_count = bad_lines(aggregated).agg(F.sum("lines")).first()[0] or 0
    maxima = compute_country_maxima(
        filter_valid_lines(aggregated), station_countries(station_lines)
    )
    return TextJobResult(materialize(maxima, "maxima"), bad_count)


def _write_csv(maxima: DataFrame, output: str) -> None:
    trimmed = to_single_sorted_partition(maxima, *COUNTRY_YEAR_KEY).withColumn(
        "country", F.trim("country")
    )
    trimmed.write.csv(output, emptyValue="")


def _text_job_paths(spark: SparkSession, archive_dir: str) -> tuple[str, str, str]:
    archive = Archive(spark, archive_dir)
    return (
        archive.restore_text("observation_lines"),
        archive.restore_text("station_lines"),
        scratch_path(spark, "maxima-output"),
    )


def max_temperature_text(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the maximum temperature per year and country from the fixed-width feed."""
    return maxima_from_text(spark, *_text_job_paths(spark, archive_dir)).rows


def max_temperature_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the numbered lines of the plain-text report of yearly country maxima."""
    return maxima_report(spark, *_text_job_paths(spark, archive_dir)).rows


def max_temperature_sql(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute yearly country maxima in SQL. The views stay registered in the session."""
    return maxima_in_sql(spark, *_text_job_paths(spark, archive_dir)).rows


def max_temperature_structured(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the maximum temperature per year and country from the structured feed."""
    archive = Archive(spark, archive_dir)
    return maxima_from_table(
        spark,
        "parquet",
        archive.path("observations"),
        archive.restore_text("station_lines"),
        scratch_path(spark, "maxima-output"),
    )
