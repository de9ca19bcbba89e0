"""Detect vendor corrections to close prices and score the correction risk of new closes.

A quote is the set of rows for one ID, exchange name and date. A close that is later corrected tends
to deviate from the other prices in its row and from the ID's recent closes. Some IDs are erratic,
and large deliveries are more prone to mixed-up rows. A logistic regression combines these features.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotick.functions.dates import timestamp_literal
from isotick.functions.numbers import is_finite
from isotick.operators.lookup import Lookup
from isotick.plans.prices.feed import SERIES_KEY, with_parsed_date
from isotick.sources.archive import Archive
from isotick.sources.workspace import materialize

SCORING_START_DATE = "2024-03-01"
CORRECTION_RATIO = 1.05

SOURCE_KEY = ["exchange_name", "id_type_id"]
RISK_FEATURES = ["off_row", "off_series", "erratic", "late"]


def aggregate_quote_history(feed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each quote's ``first`` and ``last`` row with a valid close, plus ``extra_aggs``.

    Ties on ``received_at`` are broken by the highest close.
    """
    close = F.col("close_price")
    other_prices = ["open_price", "bid_price", "offer_price"]
    first = F.min(F.struct("received_at", (-close).alias("negated"), *other_prices))
    return (
        with_parsed_date(feed.filter((close > 0) & is_finite(close)))
        .dropna(subset=[*SERIES_KEY, "price_date"])
        .groupBy(*SERIES_KEY, "price_date")
        .agg(
            first.alias("first"),
            F.max(F.struct("received_at", close)).alias("last"),
            *extra_aggs,
        )
        .withColumn("first_close", -F.col("first.negated"))
    )


def find_corrections(feed: DataFrame) -> DataFrame:
    """Return quotes whose last close differs from their first close by any amount."""
    quotes = aggregate_quote_history(feed).select(
        *SERIES_KEY,
        "price_date",
        "first_close",
        F.col("last.close_price").alias("last_close"),
        F.col("first.received_at").alias("first_received"),
        F.col("last.received_at").alias("last_received"),
    )
    return quotes.filter("first_close != last_close")


def label_quotes(feed: DataFrame, cutoff: Column) -> DataFrame:
    """Label each quote's first row with whether it was ``corrected``, overall and by ``cutoff``."""
    pre_cutoff_row = F.when(
        F.col("received_at") < cutoff, F.struct("received_at", "close_price")
    )

    def is_corrected(later_close: str) -> Column:
        ratio = F.greatest("first_close", later_close) / F.least(
            "first_close", later_close
        )
        return ratio > CORRECTION_RATIO

    return (
        aggregate_quote_history(feed, F.max(pre_cutoff_row).alias("last_known"))
        .withColumn("corrected", is_corrected("last.close_price"))
        .withColumn("corrected_by_cutoff", is_corrected("last_known.close_price"))
        .drop("last", "last_known")
    )


def with_risk_features(quotes: DataFrame) -> DataFrame:
    """Add the ``RISK_FEATURES``, each in [0, 1], from the quote's first row and earlier rows."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "first.received_at", "price_date"
    )

    def deviation(*prices: str) -> Column:
        """Score the gap to the nearest price: 0 if equal or absent, 0.5 at ``CORRECTION_RATIO``."""
        gaps = [
            F.log("first_close") - F.log(F.when(is_finite(F.col(p)), F.col(p)))
            for p in prices
        ]
        min_gap = F.coalesce(F.least(*map(F.abs, gaps)), F.lit(0.0))
        return 1 - 1 / (1 + (min_gap / math.log(CORRECTION_RATIO)) ** 2)

    row_prices = [
        f"first.{price_type}_price" for price_type in ("open", "bid", "offer")
    ]
    # Compare against two previous closes, since the most recent one may itself be wrong.
    lagged_closes = {
        f"close_{n}": F.lag("first_close", n).over(series_window) for n in (1, 2)
    }
    avg_dev = F.avg("off_series").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_late = F.col("first.received_at").cast("date") != F.col("price_date")
    return (
        quotes.withColumns(lagged_closes)
        .withColumns(
            {"off_row": deviation(*row_prices), "off_series": deviation(*lagged_closes)}
        )
        .withColumns(
            {"erratic": F.coalesce(avg_dev, F.lit(0.0)), "late": is_late.cast("double")}
        )
        .drop(*lagged_closes)
    )


def with_source_size(quotes: DataFrame, training: DataFrame) -> DataFrame:
    """Add the log-scaled count of training quotes with the same exchange name and ID type."""
    sizes = training.groupBy(SOURCE_KEY).agg(F.log1p(F.count("*")).alias("source_size"))
    joined = Lookup(materialize(sizes, "source-sizes"), SOURCE_KEY).join(quotes, "left")
    return joined.fillna(0.0, "source_size")


def fit_risk_model(training: DataFrame) -> Column:
    """Fit a logistic regression and return the predicted risk as a column expression.

    Two synthetic examples act as a prior, so even an empty training set can be fitted: a corrected
    close with every risk feature set and an uncorrected one with none. Real data soon outweighs it.
    """
    label = F.col("corrected_by_cutoff")
    features = [*RISK_FEATURES, "source_size"]
    prior = training.sparkSession.range(2, numPartitions=1).select(
        *(F.col("id").cast("double") for _ in RISK_FEATURES),
        F.lit(0.0),
        F.col("id") == 1,
    )
    labelled = training.select(*features, label).union(prior)
    labelled = labelled.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def score_corrections(
    feed: DataFrame, cutoff_date: str = SCORING_START_DATE
) -> DataFrame:
    """Train on data received before ``cutoff_date`` and score quotes first received since."""
    cutoff = timestamp_literal(cutoff_date)
    is_new = F.col("first.received_at") >= cutoff
    quotes = materialize(with_risk_features(label_quotes(feed, cutoff)), "quote-signs")
    quotes = with_source_size(quotes, quotes.filter(~is_new))
    risk = fit_risk_model(quotes.filter(~is_new))
    return quotes.filter(is_new).select(
        *SERIES_KEY, "price_date", "first_close", "corrected", risk.alias("risk")
    )


def price_corrections(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return closes the vendor corrected, with their first and last values and timestamps."""
    return find_corrections(Archive(spark, archive_dir)["price_feed"])


def price_correction_risk(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Score each quote from March 2024 onward with the risk that its first close is corrected."""
    return score_corrections(Archive(spark, archive_dir)["price_feed"])
