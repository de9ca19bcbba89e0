"""Random tables in which nearly every row is an edge case.

All values are synthetic, and many are deliberately malformed. They are sampled from small
pools, so that keys collide, intervals touch and overlap, and ties are common.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

from tests.building import (
    HEADER,
    OPEN_END_DATE,
    make_observation_line,
    station_key,
    make_station_line,
)

STATIONS = [*map(station_key, range(8)), "00000é 9999😀", "12"]
STATION_NAMES = [
    *STATIONS,
    "000001-99999",
    "000002 99999 ",
    "A00001 99999",
    "777777 77777",
    "",
]

IDS = ["A", "B", "C", "D", "E", "F", "G", "H", "a", " A", "", "é😀", None]
ID_TYPES = [1, 1, 1, 2, 2, None]
COUNTRIES = ["US", "US", "US", "CA", "", None]
EXCHANGES = [
    (1, "N", "US"),
    (2, "N", "US"),
    (3, "Q", "US"),
    (-4, "N", "CA"),
    (5, None, "US"),
    (6, "N", None),
    (7, "", ""),
    (8, "N:X", "US"),
]
EXCHANGE_NAMES = [
    *["US:N", "US:Q", "CA:N"] * 5,
    "US:N:X",
    "US",
    "us:n",
    ":",
    "",
    "XX:N",
    None,
]
EDGE_CASE_PRICES = [None, -1.0, -0.1, -0.05, 0.0, -0.0, math.nan, math.inf, -math.inf]
NAME_VARIANTS = [
    "Acme Corp",
    "ACME CORP",
    "acmecorp.",
    "Acne Corps",
    "Ácme Co",
    "ab",
    "b",
    " ",
    "",
]
SPECIAL_CHARACTER_NAMES = [
    'say "hi", \\ bye',
    "two\nlines",
    "two\r\nlines\r",
    " padded ",
    "\\",
    '""',
    None,
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = {
        "station_lines": _make_station_lines(rng),
        "observation_lines": _make_observation_lines(rng),
        "observations": _make_observations(rng),
        "price_feed": _make_feed(rng),
        "sec_id_external": [_make_mapping(rng, IDS) for _ in range(260)],
        "sec_id_updates": [],
        "price_history": _make_history(rng),
    }
    for _ in range(120):
        existing = rng.choice(tables["sec_id_external"])
        new = _make_mapping(rng, ["NEW", "NEW2"])
        key = rng.choice([existing, new])[:5]
        tables["sec_id_updates"].append(
            (*key, _make_mapping_date(rng), _make_arrival_time(rng))
        )
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    securities = [
        (sec_id, rng.choice([*NAME_VARIANTS, None]), rng.choice(COUNTRIES))
        for sec_id in range(3, 90)
    ]
    return tables | {"securities": securities, "exchanges": EXCHANGES}


def _make_station_lines(rng: Random) -> list[tuple]:
    latitudes = [
        "+10.000",
        "+10.005",
        "10.012",
        "-90.000",
        "+90.000",
        "+90.001",
        "1e1",
        "",
        "-0.0",
    ]
    longitudes = [
        "+179.999",
        "-179.998",
        "+180.000",
        "-180.000",
        "20",
        "+180.001",
        ".5",
        "",
    ]
    lines = ["", "Station list", "USAF   WBAN", "12", "٣٣٣٣٣٣ 99999", station_key(3)]
    lines += [
        make_station_line("A00001 99999", "US"),
        make_station_line("000002-99999", "US"),
    ]
    for key in [*STATIONS, *STATIONS[:4], *map(station_key, range(100, 160))]:
        country = rng.choice(["US", "US", "CA", "U ", " U", "  ", "É😀", '",'])
        line = make_station_line(
            key, country, rng.choice(latitudes), rng.choice(longitudes)
        )
        dates = rng.choices(
            ["20200229", "20210229", "00000101", "2020011 ", "99991231"], k=2
        )
        full_line = f"{line:62} {rng.choice(['+0012.5', '   -3  ', '    NaN'])} {' '.join(dates)}"
        lines.append(full_line[: rng.choice([44, 60, 75, 99, 99, 99, 99, 99])])
    return [(line,) for line in lines]


def _make_observation_lines(rng: Random) -> list[tuple]:
    dates = [
        "00000101",
        "00010101",
        "99991231",
        "20230229",
        "2023 1 1",
        "+0230101",
        "٢٠٢٣0101",
    ]
    temperatures = [
        "9999.9",
        "1e2",
        "NaN",
        "5.",
        ".5",
        "",
        "-0.0",
        "+7",
        "7     ",
        "1 2",
        "\t5.0",
    ]
    rows = []
    for _ in range(1500):
        # This range spans a year boundary and, in some time zones, a DST transition.
        day = date(2017, 12, 1) + timedelta(days=rng.randrange(100))
        line = make_observation_line(
            rng.choice([*STATION_NAMES, *[STATIONS[0]] * 7]),
            rng.choice(dates) if rng.random() < 0.08 else day,
            (
                rng.choice(temperatures)
                if rng.random() < 0.2
                else rng.randrange(-20, 80) / 2
            ),
        )
        line = rng.choice(
            [*[line] * 30, line[:29], line[:30], line + HEADER, HEADER, ""]
        )
        line = rng.choice([*[line] * 60, f" {HEADER}"])
        delay = timedelta(
            rng.choice([-1, 0, 1, 1, 1, 14, 15, 40]), 0, rng.choice([0, 0, 1])
        )
        rows.append((line, datetime(day.year, day.month, day.day) + delay))
    return rows


def _make_observations(rng: Random) -> list[tuple]:
    rows = []
    for name in [*STATIONS[:5], STATIONS[8], "777777 77777"]:
        baseline, anomaly = rng.uniform(30, 70), 0.0
        for day_offset in range(rng.randrange(200), 1150):
            day = date(2016, 1, 1) + timedelta(days=day_offset)
            anomaly = 0.8 * anomaly + rng.gauss(0, 3)
            spike = rng.choice([*[0] * 40, 20, -20, 26, -26])
            value = (
                round(
                    2 * (baseline - 15 * math.cos(day_offset / 58.1) + anomaly + spike)
                )
                / 2
            )
            if rng.random() > 0.15 and day_offset % 97 > day_offset % 11:
                rows.append((name, day.year, day.month, day.day, value))
    for _ in range(500):
        rows.append(
            (
                rng.choice([*STATION_NAMES, None]),
                rng.choice(
                    [2017, 2017, 2018, 2020, 1900, 1969, 1, 9999, 0, -5, 10000, None]
                ),
                rng.choice([1, 2, 2, 12, 0, 13, None]),
                rng.choice([1, 2, 28, 29, 31, 0, 32, None]),
                rng.choice(
                    [None, math.nan, math.inf, -math.inf, 9999.9, -0.0, 0.0, 50.0, 1e3]
                ),
            )
        )
    return rows


def _make_mapping_date(rng: Random) -> str | None:
    edge_cases = [
        None,
        "",
        "2024-1-5",
        "2024-02-30",
        " 2024-01-05",
        "0000-01-01",
        "0001-01-01",
    ]
    if rng.random() < 0.2:
        return rng.choice([*edge_cases, "9999-12-31", *[OPEN_END_DATE] * 6])
    return f"2024-01-{rng.randrange(1, 13):02d}"


def _make_mapping(rng: Random, ids: list) -> tuple:
    dates = [_make_mapping_date(rng), _make_mapping_date(rng)]
    if None not in dates and rng.random() < 0.9:
        dates.sort()
    sec_id = None if rng.random() < 0.1 else rng.randrange(70)
    return sec_id, rng.choice(ids), rng.choice(ID_TYPES), rng.choice(COUNTRIES), *dates


def _make_arrival_time(rng: Random) -> datetime:
    return datetime(2024, 1, 1) + timedelta(rng.randrange(20), 0, rng.choice([0, 0, 1]))


def _make_feed(rng: Random) -> list[tuple]:
    parseable_dates = [
        "2024",
        "2024-1",
        "2024-1-5",
        "\t2024-01-07\n",
        "2024-01-09T\nx",
        "2024-01-3 x",
    ]
    extreme_dates = [OPEN_END_DATE, "2299-12-30", "9999-12-31", "0001-01-01"]
    invalid_dates = [
        None,
        "",
        "2024-01 x",
        "+2024-01-05",
        "02024-01-05",
        "0000-01-01",
        "2024-02-30",
    ]
    return [
        (
            rng.choice([*IDS, *["A"] * 6, "NEW", "NEW2", "007"]),
            rng.choice(ID_TYPES),
            rng.choice(EXCHANGE_NAMES),
            (
                rng.choice([*parseable_dates, *extreme_dates, *invalid_dates])
                if rng.random() < 0.25
                else f"2024-01-{rng.randrange(1, 16):02d}"
            ),
            rng.choice([*NAME_VARIANTS, *SPECIAL_CHARACTER_NAMES]),
            *rng.choices([*EDGE_CASE_PRICES, 1.5, 2.5, 0.1 + 0.2, 5e-324], k=4),
            _make_arrival_time(rng),
        )
        for _ in range(1500)
    ] + [(*[None] * 9, _make_arrival_time(rng))]


def _make_history(rng: Random) -> list[tuple]:
    rows = []
    for sec_id in range(12):
        for exchange_id in rng.sample([1, 3, -4, 6, 99], 2):
            price = 64.0
            for day_offset in range(rng.randrange(30), 75):
                day = date(2023, 11, 1) + timedelta(days=day_offset)
                price *= rng.choice([*[1] * 30, *[1.03, 0.97] * 4, 0.5, 3])
                for price_type in ("close", "bid", "offer", "open", "Close"):
                    if day_offset % 9 and rng.random() < (
                        0.9 if price_type == "close" else 0.6
                    ):
                        factor = rng.choice([*[1] * 25, 1.01, 0.99, 10, 0.1])
                        value = rng.choice(
                            [*[price * factor] * 70, *EDGE_CASE_PRICES[1:]]
                        )
                        rows.append((sec_id, exchange_id, day, price_type, value))
    for *key, price in rng.choices(rows[::20], k=400):
        rows.append((*key, rng.choice([price * 0.98, *EDGE_CASE_PRICES[1:]])))
    return rows
