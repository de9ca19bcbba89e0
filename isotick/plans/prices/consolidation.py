"""Consolidate closing prices across exchanges into one close per security and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotick.operators.lookup import Lookup
from isotick.plans.prices.history import listing_date_window


def select_primary_market_closes(
    closes: DataFrame, securities: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Return each security's daily primary market close and its close range across all markets.

    Markets with a close that day are ranked by home country first, then most closes to date, then
    lowest exchange id. Later prices never change the selection.
    """
    home_country_lookup = Lookup(
        securities.select("sec_id", F.col("country").alias("home")), ["sec_id"]
    )
    exchange_lookup = Lookup(
        exchanges.select("exchange_id", "country"), ["exchange_id"]
    )
    is_foreign = F.coalesce(F.col("home") != F.col("country"), F.lit(True)).alias(
        "is_abroad"
    )
    sort_key = F.struct(
        is_foreign, -F.col("closes_so_far"), "exchange_id", "close_price"
    )
    numbered_closes = closes.withColumn(
        "closes_so_far", F.row_number().over(listing_date_window())
    )
    return (
        home_country_lookup.join(exchange_lookup.join(numbered_closes, "left"), "left")
        .groupBy("sec_id", "price_date")
        .agg(
            F.min(sort_key).alias("main"),
            F.count("*").alias("listings"),
            F.min("close_price").alias("low_close"),
            F.max("close_price").alias("high_close"),
        )
        .select(
            "sec_id",
            "price_date",
            "main.exchange_id",
            "main.close_price",
            (~F.col("main.is_abroad")).alias("at_home"),
            "listings",
            "low_close",
            "high_close",
        )
    )
