from collections import Counter
from datetime import date, timedelta
from itertools import product
from random import Random

import pytest

from isotick.operators.lookup import BROADCAST_SETTING
from isotick.operators.point_in_time import HOT_KEY_SPANS, SpanLookup
from isotick.operators.spans import (
    count_layers,
    join_covering,
    merge_runs,
    find_overlapping_pairs,
)
from tests.building import make_df
from tests.comparing import assert_same_rows

SPANS_SCHEMA = "key string, tag int, start_date date, end_date date"
POINTS_SCHEMA = "key string, day date"


def day(number: int) -> date:
    """Return the date ``number`` days from the Unix epoch, where day numbers change sign."""
    return date(1970, 1, 1) + timedelta(number)


def make_random_spans(keys: list[str | None], longest: int) -> list[tuple]:
    rng, spans = Random(1), []
    for key in keys:
        start = rng.randrange(-150, 150)
        length = rng.choice([-3, 0, 1, 1, 2, 7, 8, 9, 30, longest])
        spans.append((key, rng.randrange(3), day(start), day(start + length)))
    return spans + spans[:5]


def reference_range_join(points: list[tuple], spans: list[tuple]) -> list[tuple]:
    return [
        (key, point_date, tag)
        for (key, point_date), (span_key, tag, start, end) in product(points, spans)
        if None not in (key, point_date, start, end)
        and key == span_key
        and start <= point_date < end
    ]


@pytest.fixture(scope="module")
def points():
    days = [*map(day, range(-160, 300, 3)), day(2), day(2), date.min, date.max, None]
    return list(product(["busy", "calm", "unknown", None], days))


@pytest.fixture(scope="module")
def spans():
    edge_cases = [
        ("calm", 7, date.min, date.max),
        ("calm", 8, day(0), None),
        ("busy", 9, None, day(9)),
    ]
    keys = ["busy"] * (2 * HOT_KEY_SPANS) + ["calm"] * 12 + [None]
    return (
        make_random_spans(keys, longest=129)
        + make_random_spans(keys[-20:], longest=3000)
        + edge_cases
    )


def test_range_join_matches_brute_force(spark, points, spans):
    joined = join_covering(
        make_df(spark, points, POINTS_SCHEMA),
        make_df(spark, spans, SPANS_SCHEMA),
        ["key"],
        "day",
    )
    assert_same_rows(
        joined.select("key", "day", "tag"), reference_range_join(points, spans)
    )


@pytest.mark.parametrize("broadcast_limit", ["10000000", "-1"])
def test_point_in_time_join_handles_hot_key(
    spark, configure, points, spans, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure(BROADCAST_SETTING, broadcast_limit)
    lookup = SpanLookup(make_df(spark, spans, SPANS_SCHEMA), ["key"])
    matches = reference_range_join(points, spans)
    matched_points = {match[:2] for match in matches}
    unmatched = [(*point, None) for point in points if point not in matched_points]
    assert_same_rows(
        lookup.join(make_df(spark, points, POINTS_SCHEMA), "day", "left"),
        matches + unmatched,
    )


def test_merges_adjacent_nested_and_duplicate_spans(spark):
    bounds = [(0, 10), (0, 10), (2, 3), (5, 6), (10, 12), (13, 14)]
    df = make_df(
        spark, [("a", 0, day(start), day(end)) for start, end in bounds], SPANS_SCHEMA
    )
    expected = [("a", day(0), day(12), 5), ("a", day(13), day(14), 1)]
    assert_same_rows(merge_runs(df, ["key"]), expected)


def test_layer_counts_match_brute_force_for_each_day(spark):
    spans = make_random_spans(["a", "b"] * 30, longest=60)
    layered_df = make_df(spark, spans, SPANS_SCHEMA).selectExpr(
        "*", "if(tag = 0, 'low', 'high') AS layer", "tag + 1 AS copies"
    )
    actual, expected = Counter(), Counter()
    for key, tag, start, end in spans:
        for ordinal in range(start.toordinal(), end.toordinal()):
            expected[key, ordinal, "high" if tag else "low"] += tag + 1
    for segment in count_layers(layered_df, ["key"], ["low", "high"]).collect():
        for ordinal in range(
            segment.start_date.toordinal(), segment.end_date.toordinal()
        ):
            actual[segment.key, ordinal, "low"] += segment.low
            actual[segment.key, ordinal, "high"] += segment.high
    assert +actual == expected


def test_overlapping_pairs_match_brute_force(spark):
    spans = make_random_spans(["a"] * 60 + ["b"] * 10, longest=200)
    expected = {
        (low[0], low[1], high[1], max(low[2], high[2]), min(low[3], high[3]))
        for low, high in product(spans, spans)
        if low[0] == high[0]
        and low[1] < high[1]
        and max(low[2], high[2]) < min(low[3], high[3])
    }
    pairs = find_overlapping_pairs(make_df(spark, spans, SPANS_SCHEMA), ["key"], "tag")
    assert_same_rows(
        pairs.select("key", "low.tag", "high.tag", "start_date", "end_date"), expected
    )
