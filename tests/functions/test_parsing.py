"""Tests for strict date and number parsing. The malformed inputs are synthetic."""

import math
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from isotick.functions.dates import (
    safe_make_date,
    parse_compact_date,
    parse_iso_date,
    parse_loose_date,
)
from isotick.functions.fixed_width import Field
from isotick.functions.numbers import clamp, is_finite, parse_decimal, parse_digits
from tests.building import make_df


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string") -> list:
        df = make_df(spark, [(value,) for value in values], f"line {data_type}")
        return [row[0] for row in df.select(function(F.col("line"))).collect()]

    return evaluate


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parse_iso_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "0001-01-01": date.min,
                "9999-12-31": date.max,
            },
            [
                "2023-02-29",
                "0000-01-01",
                "2024-1-05",
                " 2024-01-05",
                "2024-01-05\n",
                "2024",
            ],
        ),
        (
            parse_compact_date,
            {"20000229": date(2000, 2, 29), "15821010": date(1582, 10, 10)},
            ["19000229", "00000101", "2024011", "202401011", "2024 101", "٢٠٢٤0101"],
        ),
        (
            parse_loose_date,
            {
                "2024": date(2024, 1, 1),
                " 2024-3\t": date(2024, 3, 1),
                "2024-3-7": date(2024, 3, 7),
                "2024-03-07T25:61": date(2024, 3, 7),
                "2024-03-07 any\ntext": date(2024, 3, 7),
            },
            [
                "2024-03 x",
                "2024T",
                "2024-03-07x",
                "2024-003-07",
                "+2024",
                "24-3-7",
                "2024-13",
            ],
        ),
        (
            parse_decimal,
            {"  76.1": 76.1, "+7 ": 7.0, "-010.50": -10.5},
            ["1e2", "NaN", "Infinity", "5.", ".5", "1 2", "- 1", "\t5", "5d", "٣"],
        ),
        (
            lambda text: parse_digits(text, 4),
            {"2024": 2024, "0000": 0, "9999": 9999},
            ["202", "202 ", " 202", "+202", "-202", "20.0", "20e1", "20245", "٢٠٢٤"],
        ),
    ],
    ids=["iso date", "compact date", "loose date", "decimal", "digits"],
)
def test_parses_valid_text_and_returns_null_otherwise(
    apply, parse, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert dict(zip(expected, apply(parse, expected))) == expected


def test_safe_make_date_matches_python_date(spark):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except (TypeError, ValueError):
            return None

    years = [None, -4, 0, 1, 1900, 2000, 2023, 2024, 9999, 10_000, 2**31 - 1]
    rows = list(product(years, [None, *range(14)], [None, 0, 1, 28, 29, 30, 31, 32]))
    df = make_df(spark, rows, "y int, m int, d int").repartition(2)
    for *date_parts, actual in df.select(
        "*", safe_make_date(df.y, df.m, df.d)
    ).collect():
        assert actual == date_or_none(*date_parts)


def test_fields_count_characters_not_bytes(apply):
    field = Field(2, 4)
    lines = ["é😀 üx", "abc", ""]
    assert apply(lambda _: field.text, lines) == ["😀 ü", "bc", ""]
    assert apply(lambda _: field.is_cut, lines) == [False, True, True]


def test_is_finite_and_clamp_handle_special_values(apply):
    numbers = [0.5, -7.0, math.inf, -math.inf, math.nan, None]
    assert apply(is_finite, numbers, "double") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]
    clamped = apply(lambda number: clamp(number, -1.0, 1.0), numbers, "double")
    assert clamped == [0.5, -1.0, 1.0, -1.0, 1.0, None]
