"""Per-micro-batch behavior of the streaming jobs. Malformed lines are synthetic test data."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from isotick.sources import schemas
from isotick.streaming.prices import stream_late_mappings
from isotick.streaming.readings import stream_ingest, stream_uptime
from isotick.streaming.runtime import BATCH_BYTES_CONFIG_KEY
from isotick.streaming.temperatures import stream_maxima, stream_weekly_maxima
from tests.building import (
    HEADER,
    NOON,
    OPEN_END_DATE,
    write_parquet_file,
    write_text_file,
    make_observation_line,
    make_quote,
    station_key,
    make_station_line,
)
from tests.comparing import assert_same_rows

HOME, ABROAD = station_key(1), station_key(2)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def stations(tmp_path) -> str:
    lines = [make_station_line(HOME, "US"), make_station_line(ABROAD, "CA")]
    return write_text_file(tmp_path / "stations", lines)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


def test_each_batch_emits_maxima_only_for_its_input_keys(
    spark, inbox, stations, output
):
    job = stream_maxima(spark, str(inbox), stations, output)
    with job.started(interval_seconds=0) as (query,):
        for readings in ([(HOME, 70.0), (ABROAD, 60.0)], [(HOME, 50.0)]):
            write_text_file(
                inbox,
                [
                    make_observation_line(key, "20200101", temp)
                    for key, temp in readings
                ],
            )
            query.processAllAvailable()
    assert not query.isActive
    assert_same_rows(
        spark.read.parquet(f"{output}/maxima").select("batch", "country", "max_temp"),
        [(0, "US", 70.0), (0, "CA", 60.0), (1, "US", 70.0)],
    )


def test_backlog_is_drained_in_size_limited_batches(
    spark, configure, inbox, stations, output
):
    configure(BATCH_BYTES_CONFIG_KEY, "40")
    for year in (2020, 2021):
        write_text_file(inbox, [make_observation_line(HOME, f"{year}0101", 5)])
    job = stream_maxima(spark, str(inbox), stations, output)
    job.run(drain=True)
    assert_same_rows(job.result(), [(2020, "US", 5.0), (2021, "US", 5.0)])
    assert_same_rows(
        spark.read.parquet(f"{output}/maxima").select("batch"), [(0,), (1,)]
    )


def test_malformed_lines_are_logged_or_raise_in_strict_mode(
    spark, inbox, stations, output, caplog
):
    write_text_file(
        inbox, [HEADER, "cut", make_observation_line("unlisted", "20200101", "x")]
    )
    stream_maxima(spark, str(inbox), stations, f"{output}/lenient").run(drain=True)
    assert "2 bad lines in batch 0" in caplog.text
    with pytest.raises(StreamingQueryException, match="bad observation line"):
        stream_maxima(spark, str(inbox), stations, f"{output}/strict", strict=True).run(
            drain=True
        )


def test_ingest_deduplicates_and_quarantines_malformed_lines(spark, inbox, output):
    day = date(2020, 2, 29)
    job = stream_ingest(spark, str(inbox), output)
    batches = [
        [
            HEADER,
            "",
            make_observation_line(HOME, "20210229", 5),
            make_observation_line(HOME, day, "5.0"),
        ],
        [
            make_observation_line(HOME, day, "+5") + " again",
            make_observation_line(HOME, day, 6),
        ],
    ]
    for batch_index, lines in enumerate(batches):
        arrival_time = NOON.replace(year=2020 + 4 * batch_index)
        write_parquet_file(
            inbox, [(line, arrival_time) for line in lines], schemas.OBSERVATION_LINES
        )
        job.run(drain=True)
    assert_same_rows(job.result(), [(HOME, day, 5.0), (HOME, day, 6.0)])
    reasons_df = spark.read.parquet(f"{output}/quarantine").select("reason")
    assert_same_rows(reasons_df, [("short",), ("bad_date",)])


def test_uptime_session_splits_only_when_gap_exceeds_72_hours(spark, inbox, output):
    start = datetime(2024, 1, 30, 12)
    session_gap = timedelta(hours=72)
    timestamps = [start, start + session_gap, start + 2 * session_gap + ONE_MICROSECOND]
    job = stream_uptime(spark, str(inbox), output)
    line = make_observation_line(HOME, "20200101", 5)
    for batch in (timestamps[:1], timestamps[1:]):
        write_parquet_file(
            inbox, [(line, ts) for ts in batch], schemas.OBSERVATION_LINES
        )
        job.run(drain=True)
    assert_same_rows(
        job.result(),
        [(HOME, *timestamps[:2], 2), (HOME, timestamps[2], timestamps[2], 1)],
    )


def build_delayed_observation(observation_date: date, delay_days: int) -> tuple:
    arrival_time = datetime(
        observation_date.year, observation_date.month, observation_date.day, 23, 59
    ) + timedelta(delay_days)
    return make_observation_line(HOME, observation_date, delay_days), arrival_time


def test_future_dated_and_late_observations_are_quarantined(
    spark, inbox, stations, output
):
    sunday = date(2024, 1, 7)
    write_parquet_file(
        inbox,
        [build_delayed_observation(sunday, days) for days in (-1, 0, 14, 15)],
        schemas.OBSERVATION_LINES,
    )
    job = stream_weekly_maxima(spark, str(inbox), stations, output)
    job.run(drain=True)
    assert_same_rows(job.result(), [(date(2024, 1, 1), "US", 2, 14.0)])
    assert_same_rows(
        spark.read.parquet(f"{output}/untimely").select("delay_days"), [(-1,), (15,)]
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_file_arriving_two_months_out_of_order_is_counted(
    spark, inbox, stations, output
):
    mondays = [date(2024, 3, 11), date(2024, 1, 8)]
    for monday in mondays:
        job = stream_weekly_maxima(spark, str(inbox), stations, output)
        write_parquet_file(
            inbox, [build_delayed_observation(monday, 1)] * 3, schemas.OBSERVATION_LINES
        )
        job.run(drain=True)
    assert_same_rows(job.result(), [(monday, "US", 3, 1.0) for monday in mondays])


def test_quote_joins_mappings_arriving_up_to_one_week_later(
    spark, tmp_path, inbox, output
):
    week = timedelta(hours=168)
    updates_dir = tmp_path / "updates"

    def make_update(sec_id: int, arrival_time: datetime) -> tuple:
        return sec_id, "NEW", 1, "US", "2024-01-01", OPEN_END_DATE, arrival_time

    job = stream_late_mappings(
        spark,
        write_parquet_file(
            inbox, [make_quote("NEW", "2024-01-10")], schemas.PRICE_FEED
        ),
        write_parquet_file(
            updates_dir,
            [make_update(1, NOON - ONE_MICROSECOND), make_update(2, NOON)],
            schemas.MAPPING_UPDATES,
        ),
        write_parquet_file(tmp_path / "mappings", [], schemas.MAPPINGS),
        write_parquet_file(tmp_path / "exchanges", [(9, "N", "US")], schemas.EXCHANGES),
        output,
    )
    job.run(drain=True)
    late_updates = [
        make_update(3, NOON + week),
        make_update(4, NOON + week + ONE_MICROSECOND),
    ]
    write_parquet_file(updates_dir, late_updates, schemas.MAPPING_UPDATES)
    job.run(drain=True)
    assert_same_rows(job.result().select("sec_id"), [(2,), (3,)])

    # Files arrive two months out of order: first the mapping, then its matching quote.
    write_parquet_file(
        updates_dir, [make_update(5, NOON - 8 * week)], schemas.MAPPING_UPDATES
    )
    job.run(drain=True)
    write_parquet_file(
        inbox, [make_quote("NEW", "2024-01-02", at=NOON - 9 * week)], schemas.PRICE_FEED
    )
    job.run(drain=True)
    assert_same_rows(job.result().select("sec_id"), [(2,), (3,), (5,)])
