"""Test that conflict detection is exact and keeps per-task load low. All prices are synthetic."""

import math
from datetime import date

import pytest

from isotick.plans.prices.history import find_conflicts
from isotick.sources import schemas
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.measuring import measure_workloads

ROWS = 300_000
DAY = date(2024, 1, 10)


def make_closes_df(spark, sec_id_expr: str, price_expr: str):
    return spark.range(ROWS, numPartitions=2).selectExpr(
        f"{sec_id_expr} AS sec_id",
        "1L AS exchange_id",
        f"DATE '{DAY}' AS price_date",
        "'close' AS price_type",
        f"double({price_expr}) AS price",
    )


def rare_conflicts(spark, folder):
    return len(
        find_conflicts(make_closes_df(spark, f"id % {ROWS - 100}", "id")).collect()
    )


def conflicts_everywhere(spark, folder):
    return len(find_conflicts(make_closes_df(spark, "id DIV 3", "id")).collect())


def flooded_keys(spark, folder):
    """Use two hot keys, each a third of the rows: one with distinct prices, one with duplicates."""
    prices = make_closes_df(
        spark, "if(id % 3 = 2, id, id % 3)", "if(id % 3 = 0, id, 1)"
    )
    return [tuple(row) for row in find_conflicts(prices).collect()]


EXPECTED_RESULTS = {
    rare_conflicts: 100,
    conflicts_everywhere: ROWS // 3,
    flooded_keys: [(0, 1, DAY, "close", ROWS // 3, ROWS // 3, 0.0, ROWS - 3.0)],
}


@pytest.fixture(scope="module")
def measured(tmp_path_factory):
    # Spark allocates memory in whole pages, so measuring so few rows requires a small page size.
    spark_conf = {
        "spark.buffer.pageSize": "256k",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    return measure_workloads(
        tmp_path_factory.mktemp("conflicts"), list(EXPECTED_RESULTS), spark_conf
    )


@pytest.mark.parametrize("work", [rare_conflicts, conflicts_everywhere])
def test_peak_task_memory_is_bounded_by_partition_size(measured, work):
    result, tasks = measured[work]
    assert result == EXPECTED_RESULTS[work]
    assert 0 < max(task.peak_bytes for task in tasks) < 200 * ROWS / 16


def test_hot_key_is_not_shuffled_to_single_task(measured):
    result, tasks = measured[flooded_keys]
    assert result == EXPECTED_RESULTS[flooded_keys]
    assert 0 < max(task.shuffled_rows for task in tasks) < ROWS / 10


@pytest.mark.parametrize("copies", [1, 1000])
def test_edge_case_prices_are_counted_consistently_for_regular_and_hot_keys(
    spark, copies
):
    prices_by_key = {
        1: [2.0, 1.0, 2.0],
        2: [0.0, -0.0, 0.0],
        3: [math.nan, math.nan],
        4: [math.nan, math.inf, -0.05, math.nan],
        5: [-0.0, 3.0, 0.0],
        6: [None, 5.0],
        7: [None, None],
        None: [4.0, None, 3.0],
    }
    rows = [
        (key, 1, DAY, "close", price)
        for key, prices in prices_by_key.items()
        for price in prices
    ]
    assert_same_rows(
        find_conflicts(make_df(spark, rows * copies, schemas.PRICES)),
        [
            (1, 1, DAY, "close", 3 * copies, 2, 1.0, 2.0),
            (4, 1, DAY, "close", 4 * copies, 3, -0.05, math.nan),
            (5, 1, DAY, "close", 3 * copies, 2, 0.0, 3.0),
            (None, 1, DAY, "close", 3 * copies, 2, 3.0, 4.0),
        ],
    )
