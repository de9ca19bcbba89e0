import statistics
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from isotick.operators.daily import daily_maxima
from isotick.operators.median import exact_median
from isotick.operators.once import with_columns_once
from isotick.operators.regression import fit_linear
from tests.building import make_df
from tests.comparing import assert_same_rows, get_query_plan


@pytest.mark.parametrize("bins", [16, 8192], ids=["several passes", "one pass"])
def test_medians_are_exact(spark, bins):
    rng = Random(1)
    groups = {
        "one": [7.0],
        "even": [1.0, 2.0, 4.0, 8.0],
        "all equal": [0.25] * 200,
        "two heaps": [-3.0, 5.0] * 100,
        "long tail": [rng.lognormvariate(0, 3) for _ in range(501)],
        "extreme": [-1.7e308, 1.7e308, *(rng.random() for _ in range(40))],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, [*rows, ("only null", None)], "key string, value double")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(exact_median(df, ["key"], "value", bins), expected)


def test_daily_maxima_match_group_by(spark):
    rng = Random(1)
    days = [
        date.min,
        date.max,
        *(date(1969, 12, 1) + timedelta(offset) for offset in range(70)),
    ]
    rows = [
        (
            rng.choice("aab"),
            rng.choice(days),
            *rng.choices([None, None, -1.0, 2.0], k=2),
        )
        for _ in range(400)
    ]
    df = make_df(spark, rows, "key string, day date, x double, y double")
    grouped_df = df.groupBy("key", "day").agg(
        F.max("x").alias("x"), F.max("y").alias("y")
    )
    expected = grouped_df.dropna("all", subset=["x", "y"]).collect()
    assert_same_rows(daily_maxima(df, ["key"], "day", ["x", "y"]), expected)


def test_linear_fit_recovers_weights_or_falls_back_to_prior(spark):
    df = spark.range(500).selectExpr(
        "sin(id) AS x", "cos(id * 3) AS y", "2 * x - y / 2 AS z"
    )
    unit_vectors = make_df(spark, [(1.0, 0.0), (0.0, 1.0)], "x double, y double")

    def fit_weights(training_df) -> list[float]:
        prediction = fit_linear(training_df, "z", {"x": 1.0, "y": 3.0}, firmness=1e-6)
        return [row[0] for row in unit_vectors.select(prediction).collect()]

    assert fit_weights(df) == pytest.approx([2.0, -0.5])
    assert fit_weights(df.limit(0)) == pytest.approx([1.0, 3.0])


def test_filters_do_not_recompute_expensive_column(spark):
    df = with_columns_once(spark.range(10), {"root": F.cbrt("id")}).filter(
        "root BETWEEN 1 AND 2"
    )
    assert get_query_plan(df).count("CBRT") == 1
    assert [row.id for row in df.collect()] == list(range(1, 9))
