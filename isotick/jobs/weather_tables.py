"""Jobs that convert raw weather files into tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from isotick.jobs.outcome import TextJobResult, report_bad_lines
from isotick.operators.lookup import Lookup
from isotick.plans.weather.observation_lines import (
    bad_lines,
    validate_lines,
    filter_valid_lines,
)
from isotick.plans.weather.stations import parse_stations
from isotick.sources import schemas
from isotick.sources.archive import Archive
from isotick.sources.formats import read_lines, read_table, write_table
from isotick.sources.workspace import scratch_path


def convert_stations(
    spark: SparkSession, stations: str, output: str, *, file_format: str = "parquet"
) -> DataFrame:
    """Write the fixed-width station list as a typed table."""
    return write_table(parse_stations(read_lines(spark, stations)), output, file_format)


def convert_observations(
    spark: SparkSession,
    observations: str,
    output: str,
    *,
    file_format: str = "parquet",
    strict: bool = False,
) -> TextJobResult:
    """Write fixed-width observation files as a structured table partitioned by year."""
    metrics = Observation()
    validated_df = validate_lines(read_lines(spark, observations), strict=strict)
    parsed_df = validated_df.select(
        *schemas.column_names(schemas.OBSERVATIONS), "reason"
    )
    valid_df = filter_valid_lines(
        parsed_df.observe(metrics, F.count("reason").alias("bad_lines"))
    )
    output_df = write_table(valid_df, output, file_format, partition_by=["obs_year"])
    report_bad_lines(metrics.get["bad_lines"], observations)
    return TextJobResult(output_df, metrics.get["bad_lines"])


def quarantine_observations(
    spark: SparkSession, received_lines: str, output: str
) -> DataFrame:
    """Write malformed observation lines to a quarantine table with their rejection reasons."""
    lines_df = read_table(spark.read, received_lines, schemas.OBSERVATION_LINES)
    return write_table(
        bad_lines(validate_lines(lines_df)).select(*lines_df.columns, "reason"), output
    )


def enrich_observations(
    spark: SparkSession,
    file_format: str,
    observations: str,
    stations: str,
    output: str,
    **style: bool,
) -> DataFrame:
    """Write observations enriched with country, one row per matching station list entry.

    The output is partitioned by year and its files are sorted by country, so queries that
    filter on year and country can skip most of the data.
    """
    readings_df = read_table(
        spark.read, observations, schemas.OBSERVATIONS, file_format, **style
    )
    countries_df = parse_stations(read_lines(spark, stations)).select(
        "station_name", "country"
    )
    enriched_df = Lookup(countries_df, ["station_name"]).join(readings_df)
    sorted_df = enriched_df.sortWithinPartitions("obs_year", "country")
    return write_table(sorted_df, output, file_format, partition_by=["obs_year"])


def station_parse(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Parse the archived station list into a typed table."""
    stations_path = Archive(spark, archive_dir).restore_text("station_lines")
    return convert_stations(spark, stations_path, scratch_path(spark, "stations"))


def observation_convert(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Convert the archived fixed-width feed to the structured observation schema."""
    lines_path = Archive(spark, archive_dir).restore_text("observation_lines")
    return convert_observations(
        spark, lines_path, scratch_path(spark, "observations")
    ).rows


def observation_rejects(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the quarantine table of malformed observation lines."""
    lines_path = Archive(spark, archive_dir).path("observation_lines")
    return quarantine_observations(
        spark, lines_path, scratch_path(spark, "rejected-lines")
    )


def observation_country_enrich(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Enrich the archived structured observations with their station's country."""
    archive = Archive(spark, archive_dir)
    return enrich_observations(
        spark,
        "parquet",
        archive.path("observations"),
        archive.restore_text("station_lines"),
        scratch_path(spark, "country-observations"),
    )
