"""Daily closes, data quality checks and reshaped views of the price history table.

The table has no unique key, so most plans first deduplicate it to one price per listing and day.
That step uses map-side aggregation and bounds each listing's series by the number of dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from isotick.functions.numbers import is_finite
from isotick.operators.daily import daily_maxima
from isotick.operators.lookup import Lookup
from isotick.operators.partitioning import partition_by_key
from isotick.operators.point_in_time import SpanLookup
from isotick.operators.spans import merge_runs
from isotick.plans.identifiers.mappings import ID, get_usable_mappings
from isotick.plans.prices.feed import PRICE_COLUMNS, PRICE_TYPES
from isotick.plans.prices.load import LISTING_DAY_KEY, PRICE_KEY
from isotick.sources.archive import Archive
from isotick.sources.workspace import materialize

LISTING_KEY = ["sec_id", "exchange_id"]


def listing_date_window() -> WindowSpec:
    """Return a per-listing window ordered by date. Requires one row per listing and day."""
    return Window.partitionBy(*LISTING_KEY).orderBy("price_date")


def filter_valid_prices(prices: DataFrame, *price_types: str) -> DataFrame:
    """Keep rows of the given price types whose price is finite and positive."""
    price = F.col("price")
    return prices.filter(
        F.col("price_type").isin(*price_types) & (price > 0) & is_finite(price)
    )


def highest(price_type: str) -> Column:
    """Return an aggregate expression for the maximum finite price of the given type."""
    is_eligible = (F.col("price_type") == price_type) & is_finite(F.col("price"))
    return F.max(F.when(is_eligible, F.col("price"))).alias(f"{price_type}_price")


def daily_closes(prices: DataFrame) -> DataFrame:
    """Return the maximum valid ``close_price`` per listing and day, partitioned by listing."""
    closes = filter_valid_prices(prices, "close").withColumnRenamed(
        "price", "close_price"
    )
    return daily_maxima(closes, LISTING_KEY, "price_date", ["close_price"])


def pivot_prices(
    prices: DataFrame, securities: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Pivot price types to columns per listing and day, adding security name and exchange code."""
    quotes = prices.groupBy(LISTING_DAY_KEY).agg(*map(highest, PRICE_TYPES))
    return (
        _with_exchange_column(quotes, exchanges, "exchange_code")
        .join(securities.select("sec_id", "sec_name"), "sec_id", "left")
        .select(*LISTING_DAY_KEY, "sec_name", "exchange_code", *PRICE_COLUMNS)
    )


def find_conflicts(prices: DataFrame) -> DataFrame:
    """Return keys with more than one distinct price.

    Most keys have one or two rows, so hash aggregation would build tables as large as the input
    without reducing it. They are sorted in bounded partitions instead; only hot keys are grouped.
    """
    regular_rows, hot_rows = partition_by_key(
        prices.select(*PRICE_KEY, "price"), PRICE_KEY
    )
    counts = _count_by_sorting(regular_rows).unionByName(_count_by_grouping(hot_rows))
    return counts.filter(F.col("distinct_prices") > 1)


def _count_by_sorting(prices: DataFrame) -> DataFrame:
    """Compute counts and price range per key. The top price's dense rank is the distinct count."""
    price_window = Window.partitionBy(*PRICE_KEY).orderBy(F.asc_nulls_last("price"))
    full_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_highest = F.row_number().over(price_window) == F.count("price").over(full_window)
    ranked = prices.select(
        *PRICE_KEY,
        F.count("*").over(full_window).alias("price_rows"),
        F.dense_rank().over(price_window).cast("long").alias("distinct_prices"),
        F.min("price").over(full_window).alias("low_price"),
        F.col("price").alias("high_price"),
        is_highest.alias("is_highest"),
    )
    return ranked.filter("is_highest").drop("is_highest")


def _count_by_grouping(prices: DataFrame) -> DataFrame:
    """Compute counts and price range per key, combining map-side and shuffling by key and price."""
    return prices.groupBy(PRICE_KEY).agg(
        F.count("*").alias("price_rows"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )


def find_stale_runs(closes: DataFrame, min_closes: int = 5) -> DataFrame:
    """Return runs of at least ``min_closes`` consecutive identical closes per listing."""
    has_changed = F.col("close_price") != F.lag("close_price").over(
        listing_date_window()
    )
    return (
        closes.withColumn("moved", has_changed)
        .withColumn("run", F.count_if("moved").over(listing_date_window()))
        .groupBy(*LISTING_KEY, "run")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            F.count("*").cast("int").alias("close_count"),
            F.max("close_price").alias("close_price"),
        )
        .filter(F.col("close_count") >= min_closes)
        .drop("run")
    )


def forward_fill_closes(prices: DataFrame) -> DataFrame:
    """Forward-fill each listing's closes over its exchange's trading days, from its first close.

    Trading days are numbered, and each close is exploded over the day numbers until the next close.
    This generates only the output rows and avoids a cross join of all listings and days.
    """
    exchange_window = Window.partitionBy("exchange_id")
    day_numbers = {
        "day_no": F.row_number().over(exchange_window.orderBy("price_date")),
        "last_day_no": F.count("*").over(exchange_window).cast("int"),
    }
    trading_days = prices.select("exchange_id", "price_date").distinct()
    calendar = materialize(trading_days.withColumns(day_numbers), "trading-days")
    fill_end = F.coalesce(
        F.lead("day_no").over(listing_date_window()) - 1, "last_day_no"
    )
    filled = (
        daily_closes(prices)
        .join(calendar, ["exchange_id", "price_date"])
        .withColumn("last_day_no", fill_end)
        .select(
            *LISTING_KEY,
            "close_price",
            F.col("price_date").alias("close_date"),
            F.explode(F.sequence("day_no", "last_day_no")).alias("day_no"),
        )
    )
    with_dates = filled.join(calendar, ["exchange_id", "day_no"])
    return with_dates.select(*LISTING_DAY_KEY, "close_price", "close_date")


def with_external_ids(
    closes: DataFrame, exchanges: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Join each close to every ID valid for its security on that date in the exchange's country.

    Unmatched closes are kept with a null ID. Each ID's mapping intervals are merged first, so it
    matches a date at most once and the much larger output does not need deduplication.
    """
    merged_mappings = merge_runs(get_usable_mappings(mappings), ["sec_id", *ID])
    return (
        SpanLookup(merged_mappings.drop("source_rows"), ["sec_id", "country"])
        .join(_with_exchange_column(closes, exchanges, "country"), "price_date", "left")
        .select(*LISTING_DAY_KEY, "id_type_id", "external_id", "close_price")
    )


def _with_exchange_column(
    df: DataFrame, exchanges: DataFrame, column: str
) -> DataFrame:
    return Lookup(exchanges.select("exchange_id", column), ["exchange_id"]).join(
        df, "left"
    )


def sec_price_wide(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the price history in wide format, with security name and exchange code."""
    archive = Archive(spark, archive_dir)
    return pivot_prices(
        archive["price_history"], archive["securities"], archive["exchanges"]
    )


def price_conflicts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find conflicting prices left by earlier loads for the same listing, day and price type."""
    return find_conflicts(Archive(spark, archive_dir)["price_history"])


def stale_prices(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return runs of five or more identical closes, which can indicate a frozen feed."""
    return find_stale_runs(daily_closes(Archive(spark, archive_dir)["price_history"]))


def close_forward_fill(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return a forward-filled close per listing and trading day, for valuing holdings."""
    return forward_fill_closes(Archive(spark, archive_dir)["price_history"])
