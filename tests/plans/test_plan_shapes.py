"""Tests for query plan properties that affect performance at scale but not query results."""

import re

import pytest

from isotick.plans.identifiers.checks import id_crosswalk, mapping_overlaps
from isotick.plans.identifiers.mappings import superseded_ids
from isotick.plans.identifiers.resolution import IdResolver
from isotick.plans.prices.history import stale_prices
from isotick.plans.prices.load import load_prices
from isotick.plans.prices.market import monthly_bars, returns_and_volatility
from isotick.plans.weather.climate import heat_waves, station_trends
from isotick.plans.weather.maxima import max_temperature_record_holders
from isotick.plans.weather.quality import temperature_gap_fill
from isotick.sources.archive import Archive
from tests.comparing import get_query_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


def test_price_feed_is_scanned_once_without_shuffle(spark, small_archive):
    archive = Archive(spark, small_archive)
    resolver = IdResolver(archive["sec_id_external"])
    plan = get_query_plan(
        load_prices(archive["price_feed"], archive["exchanges"], resolver)
    )
    assert plan.count("price_feed.parquet") == 1
    assert count_shuffles(plan) == 0
    assert "sec_name" not in plan


@pytest.mark.parametrize(
    "query",
    [
        heat_waves,
        station_trends,
        temperature_gap_fill,
        stale_prices,
        returns_and_volatility,
    ],
)
def test_windows_reuse_daily_series_partitioning(spark, small_archive, query):
    assert count_shuffles(get_query_plan(query(spark, small_archive))) == 2


def test_price_type_filter_is_pushed_down(spark, small_archive):
    plan = get_query_plan(monthly_bars(spark, small_archive))
    assert re.search(r"PushedFilters: .*EqualTo\(price_type,close\)", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, small_archive):
    plan = get_query_plan(max_temperature_record_holders(spark, small_archive))
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize("query", [mapping_overlaps, id_crosswalk, superseded_ids])
@pytest.mark.usefixtures("without_broadcasts")
def test_interval_queries_use_equi_joins(spark, small_archive, query):
    plan = get_query_plan(query(spark, small_archive))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)
