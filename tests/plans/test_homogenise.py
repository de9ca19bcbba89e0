"""Test detection of level shifts injected into synthetic stations with a shared weather signal."""

import math
from datetime import date, timedelta
from random import Random

import pytest

from isotick.plans.weather.homogenise import (
    adjust_days,
    station_homogenise,
    station_level_shifts,
)
from tests.building import make_df, station_key, make_station_line, write_archive
from tests.comparing import assert_same_rows, get_statement_rows

INJECTED_SHIFTS = [
    (station_key(1), date(2020, 6, 17), 4.0),
    (station_key(2), date(2020, 4, 3), -3.0),
    (station_key(2), date(2022, 9, 21), 5.0),
]


def injected_offset(name: str, day: date) -> float:
    return sum(
        shift
        for station, shift_date, shift in INJECTED_SHIFTS
        if station == name and day >= shift_date
    )


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    """All stations warm by six degrees in 2021, which is a climate signal, not a level shift."""
    rng = Random(1)
    names = [station_key(index) for index in range(8)]
    lines = [
        make_station_line(name, "US", f"40.{index}", "-100.0")
        for index, name in enumerate(names[:-1])
    ]
    readings = [(None, 2020, 1, 1, 1.0), (names[0], 2021, 2, 30, 1.0)]
    anomaly = 0.0
    for day_offset in range(5 * 365):
        day = date(2019, 1, 1) + timedelta(day_offset)
        anomaly = 0.8 * anomaly + rng.gauss(0, 4)
        regional_temp = (
            50 - 20 * math.cos(day_offset / 58.1) + anomaly + 6 * (day.year >= 2021)
        )
        for bias, name in enumerate(names):
            value = round(
                regional_temp + bias + injected_offset(name, day) + rng.gauss(0, 0.7), 1
            )
            bad_values = [value + 30, 9999.9, math.nan, None]
            value = rng.choice(bad_values) if rng.random() < 0.02 else value
            readings += [(name, day.year, day.month, day.day, value)] * rng.choice(
                [1, 1, 2]
            )
    readings.append(("unlisted", 2020, 1, 1, 50.0))
    folder = tmp_path_factory.mktemp("shifted")
    return write_archive(
        folder, observations=readings, station_lines=[(line,) for line in lines]
    )


def test_detects_exactly_the_injected_shifts(spark, archive):
    actual = sorted(station_level_shifts(spark, archive).collect())
    assert [row.station_name for row in actual] == [
        name for name, _, _ in INJECTED_SHIFTS
    ]
    for row, (_, shift_date, shift) in zip(actual, INJECTED_SHIFTS):
        assert abs((row.shift_date - shift_date).days) <= 5
        assert row.shift == pytest.approx(shift, abs=0.4)


def test_adjusts_every_day_to_current_baseline(spark, archive):
    rows = station_homogenise(spark, archive).collect()
    assert_same_rows(
        (row[:3] for row in rows), get_statement_rows("station_days", archive)
    )

    def is_correctly_adjusted(
        name: str, day: date, temperature: float, _, adjusted: float
    ) -> bool:
        expected_adjustment = injected_offset(name, date.max) - injected_offset(
            name, day
        )
        return abs(adjusted - temperature - expected_adjustment) < 0.6

    assert sum(not is_correctly_adjusted(*row[:5]) for row in rows) <= 5 * len(
        INJECTED_SHIFTS
    )
    checked = {row.station_name for row in rows if row.checked}
    assert {
        name for name, _, _ in INJECTED_SHIFTS
    } < checked and "unlisted" not in checked


def test_adjusts_each_day_by_sum_of_later_shifts(spark):
    days = [("a", date(2020, 1, day), 10.0) for day in range(1, 5)]
    shifts = [("a", date(2020, 1, 2), 3.0), ("a", date(2020, 1, 4), -1.0)]
    adjusted = adjust_days(
        make_df(spark, days, "station_name string, obs_date date, temperature double"),
        make_df(spark, shifts, "station_name string, shift_date date, shift double"),
    )
    assert [row.adjusted_temp for row in sorted(adjusted.collect())] == [
        12.0,
        9.0,
        9.0,
        10.0,
    ]
