"""Tests for the ML queries, using held-out data and synthetic data with known ground truth."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest

from isotick.plans.prices.corrections import price_correction_risk, score_corrections
from isotick.plans.weather.clusters import cluster_profiles, station_climate_clusters
from isotick.plans.weather.forecast import (
    forecast,
    compute_forecast_rmse,
    temperature_forecast,
)
from isotick.sources import schemas
from isotick.sources.archive import Archive
from tests.building import make_df, make_quote, read_rows
from tests.comparing import assert_same_rows, run_query

CONSECUTIVE_DAYS_QUERY = """
    SELECT today.*, eve.temperature
    FROM station_days AS today JOIN station_days AS eve
        ON eve.station_name = today.station_name AND eve.obs_date = today.obs_date - 1
    WHERE year(today.obs_date) >= {first_year}
"""

NEW_QUOTES_QUERY = """
    SELECT
        external_id, id_type_id, exchange_name, quote_date,
        first(close_price ORDER BY received_at, close_price DESC),
        first(close_price ORDER BY received_at DESC, close_price DESC)
    FROM feed_rows
    WHERE close_price > 0 AND isfinite(close_price) AND quote_date IS NOT NULL
        AND external_id IS NOT NULL AND id_type_id IS NOT NULL AND exchange_name IS NOT NULL
    GROUP BY ALL
    HAVING min(received_at) >= '{cutoff}'
"""


def test_forecast_beats_persistence_baseline(spark, medium_archive, caplog):
    caplog.set_level("INFO", "isotick")
    predictions = temperature_forecast(spark, medium_archive)
    expected = run_query(
        CONSECUTIVE_DAYS_QUERY.format(first_year=2023), medium_archive, "station_days"
    )
    assert_same_rows(predictions.drop("predicted_temp"), expected)
    rmse = compute_forecast_rmse(predictions)
    assert rmse.model < rmse.repeating
    assert "held-out RMSE" in caplog.text


@pytest.mark.parametrize(
    "first_year", [2018, 1], ids=["trained", "nothing to train on"]
)
def test_forecast_is_finite_for_edge_case_readings(spark, odd_archive, first_year):
    rows = forecast(Archive(spark, odd_archive)["observations"], first_year).collect()
    query = CONSECUTIVE_DAYS_QUERY.format(first_year=first_year)
    assert_same_rows(
        (row[:-1] for row in rows), run_query(query, odd_archive, "station_days")
    )
    assert all(math.isfinite(row.predicted_temp) for row in rows)


def test_forecast_does_not_leak_same_day_or_future_data(spark, odd_archive):
    def forecast_through_june_first(readings: list[tuple]) -> list[tuple]:
        predictions = forecast(make_df(spark, readings, schemas.OBSERVATIONS), 2018)
        return (
            predictions.filter("obs_date <= '2018-06-01'").drop("actual_temp").collect()
        )

    readings = read_rows(odd_archive, "observations")
    perturbed = [
        (name, year, month, day, value + 30 if (year, month) == (2018, 6) else value)
        for name, year, month, day, value in readings
    ]
    assert_same_rows(
        forecast_through_june_first(perturbed), forecast_through_june_first(readings)
    )


def load_profiles(archive_dir: str) -> dict[str, np.ndarray]:
    query = """
        SELECT station_name, list(mean ORDER BY month_no)
        FROM (
            SELECT station_name, month(obs_date) AS month_no, avg(temperature) AS mean
            FROM station_days
            GROUP BY ALL
        )
        GROUP BY ALL
        HAVING count(*) = 12
    """
    rows = run_query(query, archive_dir, "station_days")
    return {name: np.array(profile) for name, profile in rows}


@pytest.mark.parametrize("tables", ["odd_archive", "medium_archive"])
def test_stations_are_assigned_to_nearest_centroid(spark, request, tables):
    archive = request.getfixturevalue(tables)
    profiles = load_profiles(archive)
    rows = station_climate_clusters(spark, archive).collect()
    assert sorted(row.station_name for row in rows) == sorted(profiles)

    members = defaultdict(list)
    for row in rows:
        members[row.cluster_no].append(profiles[row.station_name])
    assert set(members) == set(range(6))
    centroids = np.array(
        [np.mean(members[cluster_no], axis=0) for cluster_no in range(6)]
    )
    for row in rows:
        distances = np.linalg.norm(centroids - profiles[row.station_name], axis=1)
        assert row.annual_mean == pytest.approx(profiles[row.station_name].mean())
        assert row.distance == pytest.approx(distances[row.cluster_no], abs=1e-9)
        assert row.distance == pytest.approx(distances.min(), abs=1e-9)


def test_clustering_recovers_imbalanced_clusters(spark):
    rng, sizes = Random(1), [300, 100, 30, 5, 2, 1]
    rows = [
        (f"{climate} {i}", [20.0 * climate + rng.gauss(0, 1) for _ in range(12)])
        for climate, size in enumerate(sizes)
        for i in range(size)
    ]
    clustered_df = cluster_profiles(
        make_df(spark, rows, "station_name string, profile array<double>")
    )
    pairs = {
        (row.station_name.split()[0], row.cluster_no) for row in clustered_df.collect()
    }
    assert len(pairs) == len({cluster for _, cluster in pairs}) == len(sizes)


def assert_new_quotes_scored(rows: list, archive_dir: str, cutoff: str) -> None:
    quotes = run_query(NEW_QUOTES_QUERY.format(cutoff=cutoff), archive_dir, "feed_rows")
    expected = [
        (*key, first, max(first, last) / min(first, last) > 1.05)
        for *key, first, last in quotes
    ]
    assert_same_rows((row[:-1] for row in rows), expected)
    assert rows and all(0 <= row.risk <= 1 for row in rows)


def test_corrected_closes_have_higher_risk_scores(spark, medium_archive):
    rows = price_correction_risk(spark, medium_archive).collect()
    assert_new_quotes_scored(rows, medium_archive, "2024-03-01")
    margins = np.subtract.outer(
        [row.risk for row in rows if row.corrected],
        [row.risk for row in rows if not row.corrected],
    )
    assert np.mean(np.sign(margins) + 1) / 2 >= 0.8


def test_edge_case_quotes_are_scored(spark, odd_archive):
    rows = score_corrections(
        Archive(spark, odd_archive)["price_feed"], "2024-01-12"
    ).collect()
    assert_new_quotes_scored(rows, odd_archive, "2024-01-12")


def test_risk_score_does_not_leak_future_data(spark):
    def make_feed_row(day_offset: int, close: float, delay_days: int = 0) -> tuple:
        quoted_at = datetime(2024, 2, 20, 18) + timedelta(day_offset)
        return make_quote(
            "A", str(quoted_at.date()), close, at=quoted_at + timedelta(delay_days)
        )

    def score_by_date(rows: list[tuple]) -> dict[date, float]:
        scored = score_corrections(make_df(spark, rows, schemas.PRICE_FEED)).collect()
        return {row.price_date: row.risk for row in scored}

    initial_rows = [
        make_feed_row(offset, 100.0 if offset == 16 else 10.0)
        for offset in range(0, 24, 2)
    ]
    before = score_by_date(initial_rows)
    after = score_by_date(
        [*initial_rows, make_feed_row(16, 10.0, 20), make_feed_row(15, 100.0, 20)]
    )
    assert before == {day: after[day] for day in before}
    assert max(before, key=before.get) == date(2024, 3, 7)
