"""Next-day temperature forecasts from a single model trained on all stations.

After a warm or cold day the temperature tends to revert to its recent mean. A linear model
estimates the strength of this mean reversion, so a new station needs no training data of its own.
"""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from isotick.functions.numbers import clamp
from isotick.operators.regression import fit_linear
from isotick.plans.weather.series import station_date_window, station_days
from isotick.sources.archive import Archive
from isotick.sources.workspace import materialize

log = logging.getLogger(__name__)

FIRST_HOLDOUT_YEAR = 2023

# Row lags averaged to estimate the seasonal level, which is null if any exceeds the lookback limit.
LEVEL_LAGS = (3, 5, 7, 10, 14)
MAX_LOOKBACK_DAYS = 40

# In degrees. Real weather rarely deviates from the seasonal level by more than TYPICAL_TEMP_CHANGE.
# Differences are clamped to MAX_TEMP_CHANGE to limit the influence of outliers on the fit.
TYPICAL_TEMP_CHANGE = 15.0
MAX_TEMP_CHANGE = 150.0

# The prior on the coefficients carries about as much weight as fifty days of training data.
PRIOR_COEFFICIENTS = {"to_day_before": 0.0, "to_level": 0.2, "spike": 0.5}
PRIOR_STRENGTH = 1000.0


def build_forecast_examples(station_days: DataFrame) -> DataFrame:
    """Build the ``change`` label and features for each day with a reading on the previous day.

    Features use only earlier days. ``to_day_before`` and ``to_level`` are the differences from the
    previous day's temperature to the reading before it and to the seasonal level. ``spike`` is the
    part of ``to_level`` beyond normal weather variation, which marks the previous day as a spike.
    """

    def lag_temp(offset: int) -> Column:
        return F.lag("temperature", offset).over(station_date_window())

    def days_since_lag(offset: int) -> Column:
        return F.datediff(
            "obs_date", F.lag("obs_date", offset).over(station_date_window())
        )

    def diff_from_previous(col_name: str) -> Column:
        diff = F.coalesce(F.col(col_name) - F.col("previous_temp"), F.lit(0.0))
        return clamp(diff, -MAX_TEMP_CHANGE, MAX_TEMP_CHANGE)

    level = sum(map(lag_temp, LEVEL_LAGS)) / len(LEVEL_LAGS)
    to_level = F.col("to_level")
    return (
        station_days.select(
            "station_name",
            "obs_date",
            F.col("temperature").alias("actual_temp"),
            F.when(days_since_lag(1) == 1, lag_temp(1)).alias("previous_temp"),
            lag_temp(2).alias("day_before"),
            F.when(days_since_lag(max(LEVEL_LAGS)) <= MAX_LOOKBACK_DAYS, level).alias(
                "level"
            ),
        )
        .filter(F.col("previous_temp").isNotNull())
        .withColumns(
            {
                "to_day_before": diff_from_previous("day_before"),
                "to_level": diff_from_previous("level"),
            }
        )
        .withColumn(
            "spike",
            to_level - clamp(to_level, -TYPICAL_TEMP_CHANGE, TYPICAL_TEMP_CHANGE),
        )
        .withColumn("change", diff_from_previous("actual_temp"))
    )


def forecast(
    observations: DataFrame, first_holdout_year: int = FIRST_HOLDOUT_YEAR
) -> DataFrame:
    """Train on the years before ``first_holdout_year`` and predict from that year onward."""
    year = F.col("obs_year")
    month = F.col("obs_month")
    training = build_forecast_examples(
        station_days(observations.filter(year < first_holdout_year))
    )
    predicted_change = fit_linear(
        training, "change", PRIOR_COEFFICIENTS, PRIOR_STRENGTH
    )
    # Lag features for early January need data from the preceding two months.
    in_lookback = (year == first_holdout_year - 1) & (month >= 11)
    return (
        build_forecast_examples(
            station_days(
                observations.filter(in_lookback | (year >= first_holdout_year))
            )
        )
        .filter(F.year("obs_date") >= first_holdout_year)
        .withColumn("predicted_temp", F.col("previous_temp") + predicted_change)
        .select(
            "station_name", "obs_date", "actual_temp", "previous_temp", "predicted_temp"
        )
    )


def compute_forecast_rmse(predictions: DataFrame) -> Row:
    """Compute the RMSE of the forecast (``model``) and the persistence baseline (``repeating``)."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_temp")) ** 2))

    return predictions.agg(
        rmse("predicted_temp").alias("model"), rmse("previous_temp").alias("repeating")
    ).first()


def temperature_forecast(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Predict next-day temperatures from 2023 on, training on earlier years, and log the RMSE."""
    predictions = materialize(
        forecast(Archive(spark, archive_dir)["observations"]), "forecast"
    )
    rmse = compute_forecast_rmse(predictions)
    log.info(
        "held-out RMSE: model %s, repeating the day before %s",
        rmse.model,
        rmse.repeating,
    )
    return predictions
