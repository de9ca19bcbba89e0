"""Every streaming job matches its reference SQL after a restart that replays a micro-batch."""

from pathlib import Path

import pytest

from isotick.sources.archive import TABLE_SCHEMAS, Archive
from isotick.streaming import prices, readings, temperatures
from tests.building import write_parquet_file, write_text_file, read_rows
from tests.comparing import assert_matches_statement

LINES = ["observation_lines"]
FEED = ["price_feed"]
STATIONS = ["station_lines"]
MAPPINGS = ["sec_id_external", "exchanges"]

# SQL statement name -> (job builder, streaming input tables, static input tables).
STREAMS = {
    "max_temperature_stream": (temperatures.stream_maxima, LINES, STATIONS),
    "weekly_temperature_stream": (temperatures.stream_weekly_maxima, LINES, STATIONS),
    "record_alerts_stream": (temperatures.stream_record_alerts, LINES, STATIONS),
    "observation_ingest_stream": (readings.stream_ingest, LINES, []),
    "station_uptime_stream": (readings.stream_uptime, LINES, []),
    "price_load_stream": (prices.stream_price_load, FEED, MAPPINGS),
    "latest_prices_stream": (prices.stream_latest_prices, FEED, MAPPINGS),
    "late_mapping_stream": (
        prices.stream_late_mappings,
        [*FEED, "sec_id_updates"],
        MAPPINGS,
    ),
}


def remove_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def deliver_input(input_dir: Path, rows: list[tuple], table: str, as_text: bool) -> str:
    if as_text:
        return write_text_file(input_dir, [line for line, _ in rows])
    return write_parquet_file(input_dir, rows, TABLE_SCHEMAS[table])


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_checkpoint_after_crash(
    spark, tmp_path, odd_archive, name
):
    build_job, streaming_tables, static_tables = STREAMS[name]
    archive = Archive(spark, odd_archive)
    output_dir = tmp_path / "output"
    static_paths = list(
        map(
            archive.restore_text if static_tables == STATIONS else archive.path,
            static_tables,
        )
    )
    rows_by_table = {table: read_rows(odd_archive, table) for table in streaming_tables}
    timestamps = sorted({row[-1] for rows in rows_by_table.values() for row in rows})
    cutoff = timestamps[len(timestamps) // 3]
    as_text = build_job is temperatures.stream_maxima

    for before_cutoff in (True, False):
        streaming_paths = [
            deliver_input(
                tmp_path / table,
                [r for r in rows if (r[-1] < cutoff) == before_cutoff],
                table,
                as_text,
            )
            for table, rows in rows_by_table.items()
        ]
        job = build_job(spark, *streaming_paths, *static_paths, str(output_dir))
        job.run(drain=True)
        remove_last_commit(output_dir)
    assert_matches_statement(job.result(), name, odd_archive)
