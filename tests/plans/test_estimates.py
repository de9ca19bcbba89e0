"""Test that approximate queries stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from isotick.jobs.price_tables import distinct_ids_approx
from isotick.plans.prices.duplicates import duplicate_series_approx
from isotick.plans.prices.profile import heavy_ids_approx, roll_up_ids, summarise_ids
from isotick.plans.weather.climate import QUANTILES, temperature_quantiles_approx
from tests.brute_force import jaccard
from tests.building import read_rows, write_archive
from tests.comparing import assert_same_rows, run_query, get_statement_rows


@pytest.fixture(params=["odd_archive", "medium_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_thousandth(spark, archive):
    query = """
        SELECT obs_year, country, list(temperature ORDER BY temperature)
        FROM valid_readings JOIN station_countries USING (station_name)
        GROUP BY ALL
    """
    groups = run_query(query, archive, "valid_readings", "station_countries")
    actual = {
        row[:2]: row for row in temperature_quantiles_approx(spark, archive).collect()
    }
    assert len(actual) == len(groups)
    for year, country, values in groups:
        row, size = actual[year, country], len(values)
        assert row.readings == size
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = size / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_distinct_id_counts_are_within_five_percent(spark, archive):
    query = """
        SELECT exchange_name, month_start, count(*), count(DISTINCT (external_id, id_type_id))
        FROM (SELECT *, date_trunc('month', received_at)::DATE AS month_start FROM price_feed)
        WHERE external_id IS NOT NULL AND id_type_id IS NOT NULL AND exchange_name IS NOT NULL
        GROUP BY ROLLUP (exchange_name, month_start)
    """
    groups = run_query(query, archive)
    actual = {row[1:3]: row for row in distinct_ids_approx(spark, archive).collect()}
    assert len(actual) == len(groups)
    for exchange_name, month, feed_rows, distinct_ids in groups:
        row = actual[exchange_name, month]
        assert row.grain == (
            "total" if exchange_name is None else "month" if month else "exchange"
        )
        assert row.feed_rows == feed_rows
        assert row.distinct_ids == pytest.approx(distinct_ids, rel=0.05, abs=2)


def test_merges_sketches_of_overlapping_feeds(spark):
    def make_summary(start_id: int, end_id: int):
        feed = spark.range(start_id, end_id).selectExpr(
            "string(id) AS external_id",
            "1L AS id_type_id",
            "'US:N' AS exchange_name",
            "timestamp_ntz'2024-01-05' AS received_at",
        )
        return summarise_ids(feed)

    summaries = make_summary(0, 200_000).union(make_summary(100_000, 300_000))
    assert all(len(row.id_sketch) < 20_000 for row in summaries.collect())
    total = roll_up_ids(summaries).filter("grain = 'total'").first()
    assert (total.feed_rows, total.distinct_ids) == (
        400_000,
        pytest.approx(300_000, rel=0.05),
    )


def test_finds_all_heavy_hitters_with_exact_counts(spark, archive):
    counts = Counter(
        row[0] for row in read_rows(archive, "price_feed") if row[0] is not None
    )
    expected = [
        (ext_id, count)
        for ext_id, count in counts.items()
        if count >= 0.0015 * counts.total()
    ]
    assert expected
    assert_same_rows(heavy_ids_approx(spark, archive), expected)


def test_duplicate_series_match_brute_force(spark, tmp_path, archive):
    prices = read_rows(archive, "price_history")
    copied_ids = {sec_id for sec_id, *_ in prices[:3]}
    copies = [
        (-1 - row[0], *row[1:])
        for row in prices
        if row[0] in copied_ids and row[2].day != 15
    ]
    archive = write_archive(tmp_path, price_history=prices + copies)

    series = defaultdict(set)
    for sec_id, exchange_id, day, close in get_statement_rows("daily_closes", archive):
        series[sec_id, exchange_id].add((day, close))
    listings = sorted(
        listing for listing, closes in series.items() if len(closes) >= 20
    )
    expected = [
        (*left, *right, similarity)
        for left, right in combinations(listings, 2)
        if left[0] != right[0]
        and (similarity := jaccard(series[left], series[right])) >= 0.8
    ]
    assert expected
    assert_same_rows(duplicate_series_approx(spark, archive), expected)
