"""Tests that upserts are idempotent and independent of delivery order."""

import math
from datetime import date, timedelta

from isotick.jobs.price_tables import upsert_mappings, upsert_prices
from isotick.jobs.weather_upserts import refresh_maxima, upsert_observations
from isotick.sources import schemas
from isotick.sources.archive import Archive
from isotick.sources.merge_table import read_merged
from tests.building import (
    NOON,
    OPEN_END_DATE,
    write_parquet_file,
    make_quote,
    read_rows,
)
from tests.comparing import assert_matches_statement, assert_same_rows

LATER = NOON + timedelta(hours=1)


def mixed_deliveries(tmp_path, archive_dir: str) -> list[str]:
    """Split the lines into two out-of-order deliveries, followed by a replay of the first."""
    lines = read_rows(archive_dir, "observation_lines")
    first, second = (
        write_parquet_file(
            tmp_path / f"delivery-{part}", lines[part::2], schemas.OBSERVATION_LINES
        )
        for part in range(2)
    )
    return [first, second, first]


def test_observation_upsert_ignores_stale_updates(spark, tmp_path, odd_archive):
    for delivery in mixed_deliveries(tmp_path, odd_archive):
        table = upsert_observations(spark, delivery, f"{tmp_path}/table")
    assert_matches_statement(table, "observation_upsert", odd_archive)


def test_maxima_are_refreshed_incrementally(spark, tmp_path, odd_archive):
    stations = Archive(spark, odd_archive).restore_text("station_lines")
    for delivery in mixed_deliveries(tmp_path, odd_archive):
        table = refresh_maxima(spark, delivery, stations, f"{tmp_path}/table")
    assert_matches_statement(table, "max_temperature_incremental", odd_archive)


def test_price_upsert_keeps_latest_received_price(spark, tmp_path):
    dec_1 = date(2023, 12, 1)
    jan_1 = date(2024, 1, 1)
    jan_2 = date(2024, 1, 2)
    history_rows = [
        (1, 9, day, "close", price)
        for day in (dec_1, jan_1)
        for price in (9.0, math.nan)
    ]
    history = write_parquet_file(tmp_path / "history", history_rows, schemas.PRICES)
    static_paths = [
        write_parquet_file(
            tmp_path / "mappings",
            [(1, "A", 1, "US", "2020-01-01", OPEN_END_DATE)],
            schemas.MAPPINGS,
        ),
        write_parquet_file(tmp_path / "exchanges", [(9, "N", "US")], schemas.EXCHANGES),
    ]
    feeds = {
        "original": [
            make_quote("A", "2024-01-01", 5.0),
            make_quote("A", "2024-01-02", 6.0),
        ],
        "correction": [make_quote("A", "2024-01-02", 2.0, at=LATER)],
    }
    paths = [
        write_parquet_file(tmp_path / name, rows, schemas.PRICE_FEED)
        for name, rows in feeds.items()
    ]
    for feed in [*paths, paths[0]]:
        table = upsert_prices(
            spark, "parquet", feed, *static_paths, f"{tmp_path}/table", history=history
        )
    assert_same_rows(
        table.select("price_date", "price", "outcome"),
        [(dec_1, math.nan, "kept"), (jan_1, 5.0, "updated"), (jan_2, 2.0, "inserted")],
    )


def test_mapping_upsert_is_idempotent_and_quarantines_null_keys(spark, tmp_path):
    updated_key, unchanged_key, inserted_key = (
        (key, "A", 1, "US", "2020-01-01") for key in (1, 2, 3)
    )
    existing_rows = [
        (*updated_key, OPEN_END_DATE),
        (*updated_key, None),
        (*unchanged_key, OPEN_END_DATE),
        (*unchanged_key, OPEN_END_DATE),
    ]
    mappings = write_parquet_file(
        tmp_path / "mappings", existing_rows, schemas.MAPPINGS
    )
    null_key_row = (None, "A", 1, "US", "2020-01-01", OPEN_END_DATE, NOON)
    batches = {
        "newer": [
            (*updated_key, "2024-01-01", LATER),
            (*inserted_key, OPEN_END_DATE, LATER),
            null_key_row,
        ],
        "older": [(*updated_key, "2025-01-01", NOON)],
    }
    paths = [
        write_parquet_file(tmp_path / name, batches[name], schemas.MAPPING_UPDATES)
        for name in batches
    ]
    output_dirs = f"{tmp_path}/table", f"{tmp_path}/quarantine"
    for updates in [*paths, paths[0]]:
        table = upsert_mappings(
            spark, "parquet", updates, *output_dirs, mappings=mappings
        )
    upserted_rows = [
        (*updated_key, "2024-01-01", "updated"),
        (*inserted_key, OPEN_END_DATE, "inserted"),
    ]
    assert_same_rows(
        table.drop("received_at"),
        upserted_rows + [(*unchanged_key, OPEN_END_DATE, "kept")] * 2,
    )
    assert_same_rows(read_merged(spark, output_dirs[1]), [null_key_row])
