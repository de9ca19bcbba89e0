"""Query tests on small archives with hand-computed results, covering both sides of each boundary."""

import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from isotick.catalog import QUERIES
from tests.building import (
    NOON,
    OPEN_END_DATE,
    make_observation_line,
    make_quote,
    station_key,
    make_station_line,
    write_archive,
)
from tests.comparing import assert_same_rows, run_queries_concurrently

A, B, C, D = map(station_key, (1, 2, 3, 4))
STATIONS = [(make_station_line(key, "US"),) for key in (A, B, C, D)]
EXCHANGES = [(1, "N", "US"), (2, "T", "CA"), (3, "V", "CA")]
LN2 = math.log(2)


class Example(NamedTuple):
    """A query test case: input tables, output columns to compare, and expected rows."""

    tables: dict[str, list]
    columns: str
    rows: list[tuple]


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(offset)


def hours_after_noon(hours: int) -> datetime:
    return NOON + timedelta(hours=hours)


def series(
    key: str, values: Iterable[float | None], first: date = day(0)
) -> list[tuple]:
    readings = (
        (first + timedelta(offset), value) for offset, value in enumerate(values)
    )
    return [
        (key, obs_date.year, obs_date.month, obs_date.day, value)
        for obs_date, value in readings
    ]


def month(
    key: str, year: int, month_no: int, temperature: float, days: int = 20
) -> list[tuple]:
    return series(key, [temperature] * days, date(year, month_no, 1))


def build_weather_tables(
    *observations: list[tuple], stations: list[tuple] = STATIONS
) -> dict[str, list]:
    return {"observations": sum(observations, []), "station_lines": stations}


def build_close_price_rows(
    values: Iterable[float | None], sec_id: int = 1, exchange_id: int = 1
) -> list[tuple]:
    daily_closes = (
        (day(offset), value) for offset, value in enumerate(values) if value is not None
    )
    return [
        (sec_id, exchange_id, price_date, "close", value)
        for price_date, value in daily_closes
    ]


def build_price_tables(*prices: list[tuple]) -> dict[str, list]:
    reference_tables = {
        "securities": [(1, "Acme", "US"), (2, "Idle", "US")],
        "exchanges": EXCHANGES,
    }
    return {"price_history": sum(prices, [])} | reference_tables


def build_mapping_row(
    sec_id: int | None, external_id: str, start_year: int, end_year: int | None
) -> tuple:
    return (
        sec_id,
        external_id,
        1,
        "US",
        f"{start_year}-01-01",
        f"{end_year}-01-01" if end_year else OPEN_END_DATE,
    )


# OLD was renamed to NEW, GONE expired for two securities, and TWO maps to two securities at once.
LOAD_TABLES = {
    "exchanges": EXCHANGES,
    "sec_id_external": [
        build_mapping_row(1, "OLD", 2000, 2005),
        build_mapping_row(1, "NEW", 2005, None),
        build_mapping_row(2, "GONE", 2000, 2005),
        build_mapping_row(3, "GONE", 2005, 2008),
        build_mapping_row(4, "GONE", 2015, 2020),
        build_mapping_row(5, "TWO", 2000, None),
        build_mapping_row(6, "TWO", 2004, None),
        build_mapping_row(6, "QUIET", 2000, 2005),
    ],
    "price_feed": [
        make_quote("OLD", "2004-12-31"),
        make_quote("OLD", "2005-01-01"),
        make_quote("GONE", "2008-01-01"),
        make_quote("TWO", "2010-01-01"),
        make_quote("WHO", "2010-01-01"),
        make_quote("WHO", "2011"),
        make_quote("WHO", "soon"),
        make_quote("WHO", "2012", exchange="US:?"),
    ],
}
MAPPING_KEY = build_mapping_row(1, "A", 2000, None)[:5]

EXAMPLES = {
    "heat_waves": Example(
        build_weather_tables(series(A, [50] * 63 + [91, 93, 92, 50, 90, 90, None, 90])),
        "first_day last_day day_count peak_temp threshold",
        [(day(63), day(65), 3, 93.0, 50.0)],
    ),
    "temperature_anomalies": Example(
        build_weather_tables(
            month(A, 2020, 1, 10),
            month(A, 2021, 1, 14, days=31),
            month(A, 2022, 1, 99, days=19),
            month(A, 2020, 2, 50),
        ),
        "month_start day_count normal_temp anomaly",
        [(day(0), 20, 12.0, -2.0), (date(2021, 1, 1), 31, 12.0, 2.0)],
    ),
    # Anomalies step from -1 to 1 over 24 months; the time values (years) have variance 575/1728.
    "station_trends": Example(
        build_weather_tables(
            *(month(A, 2020 + n // 12, n % 12 + 1, 2 * (n // 12)) for n in range(24)),
            *(month(B, 2020 + n // 11, n % 11 + 1, n) for n in range(23)),
        ),
        "station_name month_count slope",
        [(A, 24, 864 / 575)],
    ),
    "temperature_rollup": Example(
        build_weather_tables(
            series(A, [10, 20]), series(A, [5, 9999.9]), series(B, [60], day(31))
        ),
        "grain obs_month stations station_days min_temp mean_temp max_temp",
        [
            ("month", 1, 1, 2, 10.0, 15.0, 20.0),
            ("month", 2, 1, 1, 60.0, 60.0, 60.0),
            *(
                (grain, None, 2, 3, 10.0, 30.0, 60.0)
                for grain in ("year", "country", "total")
            ),
        ],
    ),
    # Hot station B first reports in February. After k iterations, February's index is 2 - 2 / 4**k.
    "country_temperature_index": Example(
        build_weather_tables(
            month(A, 2020, 1, 10), month(A, 2020, 2, 16), month(B, 2020, 2, 80)
        ),
        "month_start stations temp_index",
        [(day(0), 1, -4 + 4 / 4**10), (day(31), 2, 2 - 2 / 4**10)],
    ),
    # Cell centres at 87.5 and 82.5 degrees are within range of the pole; those at 77.5 are not.
    "temperature_grid": Example(
        build_weather_tables(
            *(month(key, 2020, 1, 10) for key in (A, B, C)),
            *(month(key, 2021, 1, value) for key, value in ((A, 12), (B, 16), (C, 90))),
            stations=[
                *STATIONS,
                *((make_station_line(key, "US", "90", "7"),) for key in (A, B)),
            ],
        ),
        "cell_south cell_west month_start stations anomaly",
        [
            (south, west, date(year, 1, 1), 2, anomaly)
            for south in (80, 85)
            for west in range(-180, 180, 5)
            for year, anomaly in ((2020, -2.0), (2021, 2.0))
        ],
    ),
    "temperature_spikes": Example(
        build_weather_tables(
            series(A, [12.2, 32.2, 12.2, 32.3, 12.2, 12.2, -8, 12.2, None, 90, 10])
        ),
        "obs_date temperature",
        [(day(3), 32.3), (day(6), -8.0)],
    ),
    "temperature_gap_fill": Example(
        build_weather_tables(series(A, [0, *[None] * 7, 8, *[None] * 8, 17])),
        "obs_date temperature filled",
        [(day(n), float(n), 0 < n < 8) for n in (*range(9), 17)],
    ),
    "station_coverage": Example(
        build_weather_tables(
            series(A, [1, None, 9999.9, 2, 3]),
            series("x", [1]),
            stations=STATIONS[:2] * 2,
        ),
        "station_name list_lines observation_rows valid_days last_day longest_gap",
        [(A, 2, 5, 3, day(4), 2), (B, 2, 0, 0, None, None), ("x", 0, 1, 1, day(0), 0)],
    ),
    "observation_feed_compare": Example(
        build_weather_tables(series(A, [1, 2, None, None, 5, 6, 7]))
        | {
            "observation_lines": [
                (make_observation_line(A, day(n), 1), NOON) for n in (0, 0, 1, 2, 3)
            ]
        },
        "equal_days differing_days text_only_days table_only_days",
        [(1, 1, 2, 3)],
    ),
    "station_validate": Example(
        build_weather_tables(
            stations=[
                (make_station_line(A, "US", "90", "180"),),
                (make_station_line(B, "US", "1", "1"),),
                (make_station_line(B, "CA", "1", "2"),),
                (make_station_line(C, "", "90.1", "0"),),
            ]
        ),
        "station_name problem",
        [
            (B, "several_countries"),
            (B, "several_positions"),
            (B, "repeated"),
            (C, "blank_country"),
            (C, "no_position"),
        ],
    ),
    "delivery_delays": Example(
        build_weather_tables()
        | {
            "observation_lines": [
                (make_observation_line(A, NOON.date(), 5), hours_after_noon(24 * delay))
                for delay in (1, 2, 14, 15)
            ]
        },
        "line_count late_lines median_delay p99_delay max_delay",
        [(4, 1, 2, 15, 15)],
    ),
    "station_key_repairs": Example(
        build_weather_tables(
            *(
                series(key, [1, 2])
                for key in (A, f" {A}", "000002-99999", "000009 99999")
            )
        ),
        "station_name listed_name observation_rows",
        [(f" {A}", A, 2), ("000002-99999", B, 2)],
    ),
    "max_temperature_record_holders": Example(
        build_weather_tables(
            *map(series, (A, B, C, D), ([69, 9999.9], [9, 70], [9, 70], [70, 70]))
        ),
        "place_no station_name obs_date",
        [(1, D, day(0)), (2, B, day(1)), (3, C, day(1))],
    ),
    "max_temperature_year_change": Example(
        build_weather_tables(
            *(
                month(A, 2019 + n, 1, max_temp, 1)
                for n, max_temp in enumerate((70, 60, 70, None, 71))
            )
        ),
        "obs_year year_change is_record",
        [
            (2019, None, False),
            (2020, -10.0, False),
            (2021, 10.0, False),
            (2023, None, True),
        ],
    ),
    "max_temperature_screened": Example(
        build_weather_tables(series(A, [50, 120, 50, 70, 50, 9999.9, math.nan])),
        "max_temp unscreened_max spike_days",
        [(70.0, 120.0, 1)],
    ),
    "record_alerts_stream": Example(
        build_weather_tables()
        | {
            "observation_lines": [
                (make_observation_line(A, day(0), value), hours_after_noon(hours))
                for hours, value in (
                    (0, 40),
                    (0, 50),
                    (1, 50),
                    (2, 9999.9),
                    (3, 50.1),
                    (4, 45),
                )
            ]
        },
        "received_at max_temp previous_max",
        [(hours_after_noon(0), 50.0, None), (hours_after_noon(3), 50.1, 50.0)],
    ),
    "superseded_ids": Example(
        LOAD_TABLES,
        "sec_id external_id end_date successor_start",
        [(1, "OLD", date(2005, 1, 1), date(2005, 1, 1))],
    ),
    "price_drop_superseded": Example(
        LOAD_TABLES,
        "external_id sec_id",
        [("OLD", 1), ("GONE", None), ("TWO", 5), ("TWO", 6), *[("WHO", None)] * 3],
    ),
    "mapping_reopen": Example(
        LOAD_TABLES,
        "sec_id end_date reopened",
        [
            (1, "2005-01-01", False),
            (1, OPEN_END_DATE, False),
            (2, OPEN_END_DATE, True),
            (3, OPEN_END_DATE, True),
            (4, "2020-01-01", False),
            (5, OPEN_END_DATE, False),
            (6, OPEN_END_DATE, False),
            (6, "2005-01-01", False),
        ],
    ),
    "price_load_audit": Example(
        LOAD_TABLES,
        "exchange_name feed_rows rejected_rows reopened_rows ambiguous_rows output_rows",
        [("US:N", 7, 4, 1, 2, 5), ("US:?", 1, 1, 0, 0, 0)],
    ),
    "unmapped_ids": Example(
        LOAD_TABLES,
        "external_id feed_rows first_date last_date",
        [("WHO", 3, date(2010, 1, 1), date(2011, 1, 1))],
    ),
    "mapping_validate": Example(
        build_price_tables()
        | {
            "sec_id_external": [
                build_mapping_row(1, "SOUND", 2000, 2001),
                build_mapping_row(None, "BLANK", 2000, 2000),
                *[build_mapping_row(9, "TWICE", 2000, None)] * 2,
                (1, "DATES", 1, "US", "2000-1-1", None),
            ]
        },
        "external_id problem copies",
        [
            ("BLANK", "null_key", 1),
            ("BLANK", "empty_interval", 1),
            ("TWICE", "unknown_security", 2),
            ("TWICE", "repeated", 2),
            ("DATES", "bad_start", 1),
            ("DATES", "bad_end", 1),
        ],
    ),
    "mapping_versions": Example(
        {
            "sec_id_external": [
                (*MAPPING_KEY, "a"),
                (*MAPPING_KEY, "b"),
                (*MAPPING_KEY, "b"),
                (2, *MAPPING_KEY[1:], "c"),
            ],
            "sec_id_updates": [
                *(
                    (*MAPPING_KEY, end, hours_after_noon(hours))
                    for hours, end in ((0, "a"), (0, "b"), (1, "b"), (24, "b"))
                ),
                *(
                    (*MAPPING_KEY, end, hours_after_noon(hours))
                    for hours, end in ((25, None), (48, None), (49, "a"))
                ),
                (2, *MAPPING_KEY[1:], "c", hours_after_noon(0)),
                (None, *MAPPING_KEY[1:], "d", hours_after_noon(0)),
            ],
        },
        "end_date known_from known_until",
        [
            ("a", None, hours_after_noon(0)),
            ("b", None, hours_after_noon(0)),
            ("b", hours_after_noon(0), hours_after_noon(25)),
            (None, hours_after_noon(25), hours_after_noon(49)),
            ("a", hours_after_noon(49), None),
            ("c", None, None),
        ],
    ),
    "sec_price_wide": Example(
        build_price_tables(
            build_close_price_rows([5]),
            build_close_price_rows([6]),
            build_close_price_rows([math.nan]),
            [(7, 8, day(0), "bid", 0)],
        ),
        "sec_name exchange_code close_price bid_price",
        [("Acme", "N", 6.0, None), (None, None, None, 0.0)],
    ),
    "price_conflicts": Example(
        build_price_tables(
            build_close_price_rows([1, 0.0, math.nan]),
            build_close_price_rows([2, -0.0, math.nan]),
            build_close_price_rows([2]),
        ),
        "price_date price_rows distinct_prices low_price high_price",
        [(day(0), 3, 2, 1.0, 2.0)],
    ),
    "stale_prices": Example(
        build_price_tables(
            build_close_price_rows([7, 7, 7, 7, 8, 7, 7, None, 0, 7, 7, 7])
        ),
        "first_date last_date close_count",
        [(day(5), day(11), 5)],
    ),
    "close_forward_fill": Example(
        build_price_tables(
            build_close_price_rows([None, 5]),
            build_close_price_rows([0, 0, None, 0], 2),
            build_close_price_rows([None, None, 0], 1, 2),
        ),
        "sec_id price_date close_price close_date",
        [(1, day(1), 5.0, day(1)), (1, day(3), 5.0, day(1))],
    ),
    "monthly_bars": Example(
        build_price_tables(
            build_close_price_rows([4, 9, 1, *[None] * 27, 2, 7]),
            build_close_price_rows([3]),
        ),
        "day_count first_close last_close low_close high_close mean_close",
        [(4, 4.0, 2.0, 1.0, 9.0, 4.0), (1, 7.0, 7.0, 7.0, 7.0, 7.0)],
    ),
    "returns_and_volatility": Example(
        build_price_tables(build_close_price_rows([2, 1] * 10 + [2])),
        "log_return volatility drawdown",
        [
            (None, None, 0.0),
            *[(-LN2, None, 0.5)] * 10,
            *[(LN2, None, 0.0)] * 9,
            (LN2, LN2 * math.sqrt(20 / 19), 0.0),
        ],
    ),
    "exchange_index": Example(
        build_price_tables(
            build_close_price_rows([1, 2, 2]), build_close_price_rows([1, None, 9], 2)
        ),
        "price_date listings index_level",
        [(day(1), 1, 200.0), (day(2), 2, 600.0)],
    ),
    "consolidated_closes": Example(
        build_price_tables(
            build_close_price_rows([None, None, None, 10]),
            build_close_price_rows([20, None, 21, 22], exchange_id=2),
            build_close_price_rows([30, 30, 30, 30], exchange_id=3),
        ),
        "price_date exchange_id close_price at_home listings low_close high_close",
        [
            (day(0), 2, 20.0, False, 2, 20.0, 30.0),
            (day(1), 3, 30.0, False, 1, 30.0, 30.0),
            (day(2), 3, 30.0, False, 2, 21.0, 30.0),
            (day(3), 1, 10.0, True, 3, 10.0, 30.0),
        ],
    ),
    # The first day is a Wednesday.
    "exchange_closures": Example(
        build_price_tables(
            build_close_price_rows([1, 1, None, None, None, None, 1, 1]),
            build_close_price_rows([1] * 8, exchange_id=2),
        ),
        "exchange_id closed_on reopened_on",
        [(1, day(2), day(6)), (1, day(5), day(6))],
    ),
    "security_coverage": Example(
        build_price_tables(
            build_close_price_rows([1, 2]), build_close_price_rows([1], 9)
        )
        | {
            "securities": [(sec_id, None, None) for sec_id in (1, 2, 3)],
            "sec_id_external": [
                build_mapping_row(sec_id, "A", 2000, None) for sec_id in (1, 2, 2, None)
            ],
        },
        "sec_id status mapping_rows price_rows last_date",
        [
            (1, "covered", 1, 2, day(1)),
            (2, "unquoted", 2, 0, None),
            (3, "unmapped", 0, 0, None),
            (9, "unlisted", 0, 1, day(0)),
        ],
    ),
    "price_corrections": Example(
        {
            "price_feed": [
                make_quote(external_id, "2024-01-10", close, at=hours_after_noon(hours))
                for external_id, closes in (
                    ("FIXED", (50, 7, 5, -1)),
                    ("BACK", (5, 6, 5)),
                    ("ONCE", (5,)),
                )
                for hours, close in enumerate(closes)
            ]
        },
        "external_id first_close last_close first_received last_received",
        [("FIXED", 50.0, 5.0, hours_after_noon(0), hours_after_noon(2))],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list:
        archive = write_archive(folder / name, **EXAMPLES[name].tables)
        return (
            QUERIES[name](spark, archive)
            .select(EXAMPLES[name].columns.split())
            .collect()
        )

    return run_queries_concurrently(request, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)
