"""Tests for the price load's feed scan count when the mappings are too large to broadcast."""

from datetime import date, timedelta

from isotick.jobs.price_load import load_feed
from isotick.sources import schemas
from tests.building import OPEN_END_DATE, write_parquet_file, make_quote
from tests.measuring import measure_workloads

QUOTES, IDS, HOLDERS = 100_000, 2000, 80


def load_with_a_crowded_id(spark, folder):
    """Load a feed where hot key 0 is remapped every other day and quoted in its first gap."""

    def iso_date(offset_days: int) -> str:
        return (date(2024, 1, 1) + timedelta(offset_days)).isoformat()

    regular_mappings = [
        (n, str(n), 1, "US", iso_date(0), OPEN_END_DATE) for n in range(1, IDS)
    ]
    hot_key_mappings = [
        (IDS + n, "0", 1, "US", iso_date(2 * n), iso_date(2 * n + 1))
        for n in range(HOLDERS)
    ]
    quotes = [make_quote(str(n % IDS), iso_date(1)) for n in range(QUOTES)]
    load_feed(
        spark,
        "parquet",
        write_parquet_file(folder / "feed", quotes, schemas.PRICE_FEED),
        write_parquet_file(
            folder / "mappings", regular_mappings + hot_key_mappings, schemas.MAPPINGS
        ),
        write_parquet_file(folder / "exchanges", [(1, "N", "US")], schemas.EXCHANGES),
        f"{folder}/prices",
    )
    return f"{folder}/prices"


def test_hot_key_adds_no_scan_beyond_sampling_and_loading(spark, tmp_path):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    ((prices_path, tasks),) = measure_workloads(
        tmp_path, [load_with_a_crowded_id], settings
    ).values()
    assert spark.read.parquet(prices_path).count() == QUOTES
    assert sum(task.file_rows for task in tasks) // QUOTES == 2
