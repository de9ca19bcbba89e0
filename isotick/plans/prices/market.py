"""Market statistics from the price history table, not adjusted for splits or bad ticks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotick.operators.median import exact_median
from isotick.plans.prices.history import (
    LISTING_KEY,
    daily_closes,
    listing_date_window,
    highest,
    filter_valid_prices,
)
from isotick.plans.prices.load import LISTING_DAY_KEY
from isotick.sources.archive import Archive
from isotick.sources.workspace import materialize

EXCHANGE_DAY_KEY = ["exchange_id", "price_date"]


def with_returns(closes: DataFrame) -> DataFrame:
    """Add the ``log_return`` since the listing's previous close, regardless of the date gap."""
    log_price = F.log("close_price")
    return closes.withColumn(
        "log_return", log_price - F.lag(log_price).over(listing_date_window())
    )


def with_risk_metrics(returns: DataFrame, lookback: int = 20) -> DataFrame:
    """Add the rolling ``volatility`` of returns and the ``drawdown`` from the running peak."""
    rolling_window = listing_date_window().rowsBetween(1 - lookback, 0)
    peak = F.max("close_price").over(
        listing_date_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    has_full_window = F.row_number().over(listing_date_window()) > lookback
    return returns.withColumns(
        {
            "volatility": F.when(
                has_full_window, F.stddev_samp("log_return").over(rolling_window)
            ),
            "drawdown": 1 - F.col("close_price") / peak,
        }
    )


def aggregate_monthly_closes(closes: DataFrame) -> DataFrame:
    """Return the first, last, lowest, highest and mean close per listing and month."""
    return closes.groupBy(
        *LISTING_KEY, F.trunc("price_date", "month").alias("month_start")
    ).agg(
        F.count("*").cast("int").alias("day_count"),
        F.min_by("close_price", "price_date").alias("first_close"),
        F.max_by("close_price", "price_date").alias("last_close"),
        F.min("close_price").alias("low_close"),
        F.max("close_price").alias("high_close"),
        F.avg("close_price").alias("mean_close"),
    )


def compute_chained_index(returns: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute an index per exchange by compounding the daily mean log return of its listings."""
    cumulative = Window.partitionBy("exchange_id").orderBy("price_date")
    return (
        returns.filter(F.col("log_return").isNotNull())
        .groupBy(EXCHANGE_DAY_KEY)
        .agg(F.count("*").alias("listings"), F.avg("log_return").alias("mean_return"))
        .withColumn(
            "index_level", base_level * F.exp(F.sum("mean_return").over(cumulative))
        )
    )


def measure_spreads(prices: DataFrame) -> DataFrame:
    """Aggregate relative bid-offer spreads per exchange and day. Crossed quotes are only counted."""
    bid = F.col("bid_price")
    offer = F.col("offer_price")
    spread = F.when(bid <= offer, (offer - bid) / ((offer + bid) / 2))
    quotes = (
        filter_valid_prices(prices, "bid", "offer")
        .groupBy(LISTING_DAY_KEY)
        .agg(highest("bid"), highest("offer"))
        .dropna()
        .select(*EXCHANGE_DAY_KEY, spread.alias("spread"))
    )
    quotes = materialize(quotes, "spreads")
    totals = quotes.groupBy(EXCHANGE_DAY_KEY).agg(
        F.count("*").alias("quotes"),
        F.count_if(F.col("spread").isNull()).alias("crossed_quotes"),
        F.avg("spread").alias("mean_spread"),
    )
    medians = exact_median(quotes, EXCHANGE_DAY_KEY, "spread")
    return totals.join(
        medians.withColumnRenamed("median", "median_spread"), EXCHANGE_DAY_KEY, "left"
    )


def returns_and_volatility(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each close with its log return, 20-period rolling volatility and drawdown."""
    return with_risk_metrics(
        with_returns(daily_closes(Archive(spark, archive_dir)["price_history"]))
    )


def monthly_bars(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate daily closes into one bar per listing and month."""
    return aggregate_monthly_closes(
        daily_closes(Archive(spark, archive_dir)["price_history"])
    )


def exchange_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return an equal-weighted daily index per exchange, with a base level of 100."""
    return compute_chained_index(
        with_returns(daily_closes(Archive(spark, archive_dir)["price_history"]))
    )


def quote_spreads(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the mean spread, median spread and crossed quote count per exchange and day."""
    return measure_spreads(Archive(spark, archive_dir)["price_history"])
