"""Per-station tables updated incrementally from a stream of observation lines.

Both jobs use their target table as state. Spark's state store would have to retain every reading
for ingest deduplication, and would send all lines of a hot station to one task for sessionization.
"""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotick.functions.dates import date_literal, year_month
from isotick.plans.weather.observation_lines import (
    bad_lines,
    validate_lines,
    filter_valid_lines,
    parse_readings,
    with_reading_date,
)
from isotick.sources import schemas
from isotick.sources.archive import Archive
from isotick.sources.formats import read_table
from isotick.sources.merge_table import MergeTable
from isotick.sources.workspace import cached
from isotick.streaming.runtime import (
    StreamJob,
    backfill,
    bounded_stream_reader,
    write_batch,
)

READING_COLUMNS = ["station_name", "obs_date", "temperature"]

MAX_PRUNING_MONTHS = 24
SESSION_GAP = timedelta(hours=72)


def ingest_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of distinct readings written by ``stream_ingest``, partitioned by month."""
    schema = "station_name string, obs_date date, temperature double"
    month = year_month(F.col("obs_date"))
    return MergeTable(
        spark, f"{output}/readings", schema, month, sorted_by=["obs_date"]
    )


def stream_ingest(spark: SparkSession, inbox: str, output: str) -> StreamJob:
    """Build a job that deduplicates incoming readings and appends the new ones to a table.

    Each batch is deduplicated against the stored readings for the dates it covers. Invalid lines
    are written to ``output/quarantine`` with the rejection reason.
    """
    table = ingest_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reason = F.coalesce("reason", F.when(F.col("obs_date").isNull(), "bad_date"))
        validated = with_reading_date(validate_lines(batch_df)).withColumn(
            "reason", reason
        )
        rejected = bad_lines(validated).select(*batch_df.columns, "reason")
        write_batch(rejected, batch_id, f"{output}/quarantine")
        with cached(
            filter_valid_lines(validated).select(READING_COLUMNS).distinct()
        ) as readings:
            # Semi-join first so that a small batch is broadcast and stored data is only scanned.
            duplicates = _read_stored_date_ranges(table, readings).join(
                readings, READING_COLUMNS, "semi"
            )
            table.append(readings.join(duplicates, READING_COLUMNS, "anti"))

    lines = read_table(bounded_stream_reader(spark), inbox, schemas.OBSERVATION_LINES)
    writers = {"readings": lines.writeStream.foreachBatch(process_batch)}
    return StreamJob(spark, output, writers, table.read)


def _read_stored_date_ranges(table: MergeTable, readings: DataFrame) -> DataFrame:
    """Read the stored rows between the min and max date of ``readings`` in each month.

    The scan prunes all other dates. If the batch covers more than ``MAX_PRUNING_MONTHS`` months,
    those partitions are read in full.
    """
    obs_date = F.col("obs_date")
    month_bounds = (
        readings.groupBy(year_month(obs_date))
        .agg(F.min(obs_date), F.max(obs_date))
        .collect()
    )
    stored = table.read([month for month, _, _ in month_bounds])
    if len(month_bounds) > MAX_PRUNING_MONTHS:
        return stored
    predicates = (
        obs_date.between(*(date_literal(str(bound)) for bound in bounds))
        for _, *bounds in month_bounds
    )
    return stored.filter(reduce(operator.or_, predicates, F.lit(False)))


def session_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the session table, partitioned by end month to avoid rewriting old sessions."""
    schema = (
        "station_name string, first_received timestamp_ntz, last_received timestamp_ntz, "
        "line_count bigint"
    )
    return MergeTable(
        spark, f"{output}/spells", schema, year_month(F.col("last_received"))
    )


def build_partial_sessions(readings: DataFrame) -> DataFrame:
    """Pre-aggregate per station and ``SESSION_GAP``-wide bucket, too short to contain an outage."""
    bucket = F.floor(F.unix_date(F.col("received_at").cast("date")) / SESSION_GAP.days)
    return (
        readings.groupBy("station_name", bucket.alias("slot"))
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.count("*").alias("line_count"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each station's sessions that are at most ``SESSION_GAP`` apart."""
    window = Window.partitionBy("station_name").orderBy("first_received")
    previous_end = F.max("last_received").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_outage", F.col("first_received") - previous_end > SESSION_GAP
        )
        .withColumn("spell", F.count_if("after_outage").over(window))
        .groupBy("station_name", "spell")
        .agg(
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("line_count").alias("line_count"),
        )
        .drop("spell")
    )


def stream_uptime(spark: SparkSession, inbox: str, output: str) -> StreamJob:
    """Build a job that maintains each station's uptime sessions, including open ones."""
    table = session_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        with cached(
            build_partial_sessions(parse_readings(batch_df))
        ) as partial_sessions:
            start_month = partial_sessions.agg(
                year_month(F.min("first_received") - SESSION_GAP)
            ).first()[0]
            if start_month is not None:
                affected_months = [
                    month for month in table.partitions() if month >= start_month
                ]
                sessions = merge_sessions(
                    table.read(affected_months).unionByName(partial_sessions)
                )
                table.replace(affected_months, sessions, batch_id)

    lines = read_table(bounded_stream_reader(spark), inbox, schemas.OBSERVATION_LINES)
    writers = {"spells": lines.writeStream.foreachBatch(process_batch)}
    return StreamJob(spark, output, writers, table.read)


def observation_ingest_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the text feed's distinct readings, keeping both originals and their corrections."""
    return backfill(stream_ingest, [Archive(spark, archive_dir)["observation_lines"]])


def station_uptime_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each station's uptime sessions, split at gaps of more than 72 hours."""
    return backfill(stream_uptime, [Archive(spark, archive_dir)["observation_lines"]])
