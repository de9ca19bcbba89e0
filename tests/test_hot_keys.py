"""Data skew tests: one hot key has a third of the rows, and no task may receive all of them.

All data is synthetic. Broadcast joins and adaptive query execution are disabled, so only the
jobs' own skew handling distributes the hot key. Streams are defined while their input
directories are empty.
"""

from datetime import timedelta
from pathlib import Path

import pytest

from isotick.operators.graph import connected_components, follow_chains
from isotick.operators.lookup import BROADCAST_SETTING
from isotick.plans.identifiers.mappings import find_superseded
from isotick.plans.weather.views import create_views
from isotick.sources import schemas
from isotick.streaming.prices import stream_late_mappings
from isotick.streaming.temperatures import stream_maxima, stream_weekly_maxima
from tests.building import (
    NOON,
    OPEN_END_DATE,
    write_parquet_file,
    write_text_file,
    make_observation_line,
    make_quote,
    station_key,
    make_station_line,
)
from tests.measuring import measure_workloads

ROWS, KEYS, FILES = 12_000, 500, 8
HOT_ROWS = ROWS // 3


def split_keys_by_file() -> list[list[int]]:
    keys = [0] * HOT_ROWS + [1 + row % (KEYS - 1) for row in range(ROWS - HOT_ROWS)]
    return [keys[file_index::FILES] for file_index in range(FILES)]


def build_keyed_df(spark):
    """Return rows with ``id`` starting at ``KEYS`` and a skewed ``key`` in ``[0, KEYS)``."""
    key_expr = f"if(id % 3 = 0, 0, id % {KEYS}) AS key"
    return spark.range(KEYS, KEYS + ROWS, numPartitions=FILES).selectExpr(
        "id", key_expr
    )


def create_empty_inbox(folder: Path) -> str:
    folder.mkdir()
    return str(folder)


def write_station_list(folder: Path) -> str:
    return write_text_file(
        folder, [make_station_line(station_key(key), "US") for key in range(KEYS)]
    )


def reading(key: int) -> str:
    return make_observation_line(station_key(key), NOON.date(), key)


def yearly_stream(spark, folder):
    input_path = create_empty_inbox(folder / "inbox")
    stations_path = write_station_list(folder / "stations")
    job = stream_maxima(spark, input_path, stations_path, f"{folder}/output")
    for keys in split_keys_by_file():
        write_text_file(folder / "inbox", map(reading, keys))
    job.run(drain=True)
    return job.result().first().max_temp


def weekly_stream(spark, folder):
    input_path = create_empty_inbox(folder / "inbox")
    stations_path = write_station_list(folder / "stations")
    job = stream_weekly_maxima(spark, input_path, stations_path, f"{folder}/output")
    for keys in split_keys_by_file():
        write_parquet_file(
            folder / "inbox",
            [(reading(key), NOON) for key in keys],
            schemas.OBSERVATION_LINES,
        )
    job.run(drain=True)
    return job.result().first().readings


def late_mapping_stream(spark, folder):
    job = stream_late_mappings(
        spark,
        create_empty_inbox(folder / "feed"),
        create_empty_inbox(folder / "updates"),
        write_parquet_file(
            folder / "mappings",
            [(-1, "OLD", 1, "US", "2020-01-01", OPEN_END_DATE)],
            schemas.MAPPINGS,
        ),
        write_parquet_file(folder / "exchanges", [(1, "N", "US")], schemas.EXCHANGES),
        f"{folder}/output",
    )
    for keys in split_keys_by_file():
        write_parquet_file(
            folder / "feed",
            [make_quote(str(k), "2024-01-10") for k in keys],
            schemas.PRICE_FEED,
        )
    update_time = NOON + timedelta(days=1)
    updates = [
        (key, str(key), 1, "US", "2024-01-01", OPEN_END_DATE, update_time)
        for key in range(KEYS)
    ]
    write_parquet_file(folder / "updates", updates, schemas.MAPPING_UPDATES)
    job.run(drain=True)
    return job.result().count()


def country_view(spark, folder):
    stations_df = spark.range(KEYS).selectExpr(
        "string(id) AS station_name", "'US' AS country"
    )
    create_views(
        stations_df, build_keyed_df(spark).selectExpr("string(key) AS station_name")
    )
    return spark.table("country_observations").count()


def superseded_mappings(spark, folder):
    for keys in split_keys_by_file():
        expired_mappings = [
            (key, "OLD", 1, "US", "2020-01-01", "2021-01-01") for key in keys
        ]
        write_parquet_file(folder, expired_mappings, schemas.MAPPINGS)
    successors = [
        (key, "NEW", 1, "US", "2021-01-01", OPEN_END_DATE) for key in range(KEYS)
    ]
    mappings_df = spark.read.parquet(
        write_parquet_file(folder, successors, schemas.MAPPINGS)
    )
    return find_superseded(mappings_df).count()


def giant_group(spark, folder):
    members_df = spark.range(KEYS + ROWS, numPartitions=FILES).selectExpr(
        "id AS member", "id AS node"
    )
    components_df = connected_components(
        members_df, build_keyed_df(spark).toDF("a", "b")
    )
    return components_df.select("group").distinct().count()


def common_chain_end(spark, folder):
    edges_df = build_keyed_df(spark).selectExpr(
        "id AS source", "key AS target", "'step' AS label"
    )
    return follow_chains(edges_df).filter("hops = 1").count()


EXPECTED_ROW_COUNTS = {
    yearly_stream: KEYS - 1,
    weekly_stream: ROWS,
    late_mapping_stream: ROWS,
    country_view: ROWS,
    superseded_mappings: ROWS,
    giant_group: KEYS,
    common_chain_end: ROWS,
}


@pytest.fixture(scope="module")
def measured(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.minPartitionNum": str(FILES),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_SETTING: "-1",
    }
    return measure_workloads(
        tmp_path_factory.mktemp("hot"), list(EXPECTED_ROW_COUNTS), spark_conf
    )


@pytest.mark.parametrize("work", EXPECTED_ROW_COUNTS)
def test_no_task_receives_all_hot_key_rows(measured, work):
    result, tasks = measured[work]
    assert result == EXPECTED_ROW_COUNTS[work]
    assert 0 < max(task.shuffled_rows for task in tasks) < HOT_ROWS
