"""Per-country temperature aggregates updated incrementally from a stream of observation lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from isotick.jobs.outcome import report_bad_lines
from isotick.operators.lookup import Lookup
from isotick.plans.weather.maxima import COUNTRY_YEAR_KEY, compute_station_maxima
from isotick.plans.weather.observation_lines import (
    MAX_DELAY_DAYS,
    validate_lines,
    parse_dated_readings,
    delay_days,
    filter_valid_lines,
    is_measured,
    parse_readings,
)
from isotick.plans.weather.stations import station_countries
from isotick.sources import schemas
from isotick.sources.archive import Archive
from isotick.sources.formats import read_lines, read_table
from isotick.sources.merge_table import MergeTable
from isotick.sources.workspace import cached, force_evaluation, materialize
from isotick.streaming.runtime import (
    StreamJob,
    backfill,
    bounded_stream_reader,
    read_batches,
    write_batch,
)

MAXIMA_SCHEMA = "obs_year int, country string, max_temp double"


def stream_maxima(
    spark: SparkSession, inbox: str, stations: str, output: str, *, strict: bool = False
) -> StreamJob:
    """Build a job that maintains yearly maximum temperatures per country from incoming text files.

    Each batch writes the maxima of its affected groups to ``output/maxima/batch=N`` and logs its
    bad line count. Lines are pre-aggregated to one maximum per station and year before the station
    join, so hot stations cause no skew. Late data is never dropped.
    """
    lines = bounded_stream_reader(spark).text(inbox).toDF("line")
    validated = validate_lines(lines, strict=strict).select(
        "station_name", "obs_year", "temperature", "reason"
    )
    readings = filter_valid_lines(
        validated.observe("lines", F.count("reason").alias("bad"))
    )
    countries = materialize(
        station_countries(read_lines(spark, stations)), "station-countries"
    )
    maxima_dir = f"{output}/maxima"
    snapshot_dir = f"{output}/standings"

    def read_snapshot(batch_id: int) -> DataFrame:
        """Read all maxima as of a batch. The size is bounded at one row per year and country."""
        reader = spark.read.schema(f"{MAXIMA_SCHEMA}, touched boolean")
        return reader.parquet(f"{snapshot_dir}/batch={batch_id}")

    def process_batch(station_maxima: DataFrame, batch_id: int) -> None:
        with cached(station_maxima):
            # Spark commits the state only if it is fully read, which a join does not guarantee.
            force_evaluation(station_maxima)
            candidates = station_maxima.join(countries, "station_name")
            if batch_id > 0:
                candidates = candidates.unionByName(
                    read_snapshot(batch_id - 1), allowMissingColumns=True
                )
            is_affected = (F.count("station_name") > 0).alias("touched")
            maxima = candidates.groupBy(COUNTRY_YEAR_KEY).agg(
                F.max("max_temp").alias("max_temp"), is_affected
            )
            write_batch(maxima, batch_id, snapshot_dir)
        write_batch(
            read_snapshot(batch_id).filter("touched").drop("touched"),
            batch_id,
            maxima_dir,
        )

    def read_current_maxima() -> DataFrame:
        emitted = read_batches(spark, maxima_dir, MAXIMA_SCHEMA)
        return emitted.groupBy(COUNTRY_YEAR_KEY).agg(
            F.max("max_temp").alias("max_temp")
        )

    def report_progress(progress: StreamingQueryProgress) -> None:
        bad_count = progress.observedMetrics["lines"]["bad"]
        report_bad_lines(bad_count, f"batch {progress.batchId} of {inbox}")

    writer = (
        compute_station_maxima(readings)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return StreamJob(
        spark, output, {"maxima": writer}, read_current_maxima, report_progress
    )


def weekly_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table written by ``stream_weekly_maxima``, partitioned by year."""
    schema = "week_start date, country string, readings bigint, max_temp double"
    return MergeTable(spark, f"{output}/weeks", schema, F.year("week_start"))


def stream_weekly_maxima(
    spark: SparkSession, inbox: str, stations: str, output: str
) -> StreamJob:
    """Build a job that maintains weekly maximum temperatures per country by event time.

    Lines received before their observation date or over 14 days after it go to ``output/untimely``
    instead. The target table is the only state, so files may arrive in any order. Each batch is
    pre-aggregated to one row per station and week before the station join.
    """
    countries = _load_country_lookup(spark, stations)
    table = weekly_table(spark, output)
    obs_date = F.col("obs_date")
    delay = delay_days()
    key_columns = ["week_start", "country"]
    is_timely = delay.between(0, MAX_DELAY_DAYS)

    def aggregate_weekly(df: DataFrame) -> DataFrame:
        aggregations = F.sum("readings").alias("readings"), F.max("max_temp").alias(
            "max_temp"
        )
        return df.groupBy(key_columns).agg(*aggregations)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        readings = parse_dated_readings(batch_df)
        untimely = readings.filter(~is_timely).select(
            "line", "received_at", delay.alias("delay_days")
        )
        write_batch(untimely, batch_id, f"{output}/untimely")
        station_weeks = (
            readings.filter(is_timely & is_measured())
            .groupBy(
                "station_name",
                F.date_sub(obs_date, F.weekday(obs_date)).alias("week_start"),
            )
            .agg(F.count("*").alias("readings"), F.max("temperature").alias("max_temp"))
        )
        table.merge(
            aggregate_weekly(countries.join(station_weeks)),
            key_columns,
            aggregate_weekly,
            batch_id,
        )

    lines = read_table(bounded_stream_reader(spark), inbox, schemas.OBSERVATION_LINES)
    writers = {"weeks": lines.writeStream.foreachBatch(process_batch)}
    return StreamJob(spark, output, writers, table.read)


def alert_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table written by ``stream_record_alerts``, partitioned by year."""
    schema = (
        "obs_year int, country string, received_at timestamp_ntz, "
        "max_temp double, previous_max double"
    )
    return MergeTable(spark, f"{output}/alerts", schema, F.col("obs_year"))


def find_records(arrivals: DataFrame) -> DataFrame:
    """Return the rows that set a new running maximum for their year and country.

    Only the first occurrence of a temperature can be a record high. Each window partition thus
    holds one row per distinct value of a six-character field, regardless of input volume.
    """
    window = Window.partitionBy(*COUNTRY_YEAR_KEY).orderBy(
        "received_at", F.desc("max_temp")
    )
    previous_max = F.max("max_temp").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        arrivals.groupBy(*COUNTRY_YEAR_KEY, "max_temp")
        .agg(F.min("received_at").alias("received_at"))
        .withColumn("previous_max", previous_max)
        .filter("previous_max IS NULL OR previous_max < max_temp")
    )


def stream_record_alerts(
    spark: SparkSession, inbox: str, stations: str, output: str
) -> StreamJob:
    """Build a job that writes an alert whenever a reading exceeds its country's yearly maximum.

    The alert table is the only state, since it holds all record highs so far.
    """
    countries = _load_country_lookup(spark, stations)
    table = alert_table(spark, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        readings = parse_readings(batch_df).filter(is_measured())
        candidates = readings.withColumnRenamed("temperature", "max_temp")
        table.merge(
            find_records(countries.join(candidates)), COUNTRY_YEAR_KEY, find_records
        )

    lines = read_table(bounded_stream_reader(spark), inbox, schemas.OBSERVATION_LINES)
    writers = {"alerts": lines.writeStream.foreachBatch(process_batch)}
    return StreamJob(spark, output, writers, table.read)


def _load_country_lookup(spark: SparkSession, stations: str) -> Lookup:
    """Load the station-to-country lookup once for reuse across batches."""
    countries = station_countries(read_lines(spark, stations))
    return Lookup.stored(countries, ["station_name"], "station-countries")


def max_temperature_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the yearly maxima per country after replaying the entire text feed."""
    archive = Archive(spark, archive_dir)
    stations = archive.restore_text("station_lines")
    return backfill(
        stream_maxima, [archive["observation_lines"]], stations, as_text=True
    )


def weekly_temperature_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the weekly maxima per country for lines that arrived within 14 days."""
    archive = Archive(spark, archive_dir)
    stations = archive.restore_text("station_lines")
    return backfill(stream_weekly_maxima, [archive["observation_lines"]], stations)


def record_alerts_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return an alert for each new record high temperature per country and year."""
    archive = Archive(spark, archive_dir)
    stations = archive.restore_text("station_lines")
    return backfill(stream_record_alerts, [archive["observation_lines"]], stations)
