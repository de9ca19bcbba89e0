"""Tests for bad tick and split detection on explicit cases and random walks with injected splits."""

import math
from collections import defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from isotick.plans.prices.splits import (
    price_wrong_ticks,
    share_splits,
    split_adjusted_closes,
)
from tests.building import write_archive

# Each case is (daily closes with None for missing days, expected bad ticks, expected split ratios).
CASES = {
    "three for two": ([90, 90, 60, 60], [], [1.5]),
    "five for two": ([100, 100, 40, 40], [], [2.5]),
    "seven for two": ([70, 70, 20, 20], [], [3.5]),
    "one for two hundred": ([1, 1, 200, 200], [], [0.005]),
    "a split on a bad day": ([37.78, 17.96, 18.04, 17.30], [], [2]),
    "a plain loss": ([100, 100, 57, 57], [], []),
    "drift over a long gap": ([100, 102, 100, *[None] * 90, 50, 51, 50], [], []),
    "a tick of two days": ([100, 100, 1000, 1000, 100, 100], [1000, 1000], []),
    "two ticks close together": ([10, 10, 100, 10, 10, 100, 10, 10], [100, 100], []),
    "a doubling that reverts": ([100, 100, 200, 200, 100, 100], [], []),
    "a tick at the end": ([128.65, 127.12, 1291.86], [1291.86], []),
    "a tick at the start": ([1.2, 127, 128], [1.2], []),
    "all at once": (
        [120, 120, 1200, 120, 120, 60, 60, 60, 45, 45, 45, 450, 450],
        [1200],
        [2, 0.1],
    ),
}


def write_price_archive(folder, series: list[list]) -> str:
    history = [
        (sec_id, 9, date(2023, 7, 1) + timedelta(day_offset), "close", float(close))
        for sec_id, closes in enumerate(series)
        for day_offset, close in enumerate(closes)
        if close
    ]
    return write_archive(folder, price_history=history)


def group_by_listing(df, column: str) -> dict[int, list[float]]:
    values = defaultdict(list)
    for row in sorted(df.collect()):
        values[row.sec_id].append(row[column])
    return values


def test_distinguishes_bad_ticks_and_splits_from_real_price_moves(spark, tmp_path):
    archive = write_price_archive(tmp_path, [closes for closes, _, _ in CASES.values()])
    bad_ticks = group_by_listing(price_wrong_ticks(spark, archive), "close_price")
    ratios = group_by_listing(share_splits(spark, archive), "split_ratio")
    assert {
        name: (bad_ticks[sec_id], ratios[sec_id]) for sec_id, name in enumerate(CASES)
    } == {name: case[1:] for name, case in CASES.items()}
    closes = group_by_listing(split_adjusted_closes(spark, archive), "adjusted_close")
    adjusted = dict(zip(CASES, closes.values()))
    assert adjusted["all at once"] == pytest.approx([600] * 7 + [450] * 5)
    assert adjusted["a tick at the end"] == [128.65, 127.12]


def test_detects_injected_splits_without_false_positives(spark, tmp_path):
    rng, series, injected_splits = Random(0), [], {}
    for sec_id in range(300):
        ratio, price = rng.choice([1, 1, 1, 1.5, 2, 3, 10, 0.2]), 100.0
        steps = [math.exp(rng.gauss(0, 0.02)) for _ in range(100)]
        steps[rng.randrange(2, 98)] /= ratio
        series.append([price := price * step for step in steps])
        injected_splits |= {sec_id: [ratio]} if ratio != 1 else {}
    assert (
        group_by_listing(
            share_splits(spark, write_price_archive(tmp_path, series)), "split_ratio"
        )
        == injected_splits
    )
