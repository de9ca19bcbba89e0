"""Detect price series loaded under multiple securities because of an ambiguous ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.operators.set_similarity import find_similar_sets
from isotick.plans.prices.history import LISTING_KEY, daily_closes
from isotick.sources.archive import Archive


def find_duplicate_series(
    closes: DataFrame, min_similarity: float = 0.8, min_closes: int = 20
) -> DataFrame:
    """Return pairs of listings of different securities that share most (date, close) points.

    A listing has one close per day, so each collected array is bounded by the number of dates.
    """
    point_hashes = F.sort_array(F.collect_list(F.xxhash64("price_date", "close_price")))
    series = (
        closes.groupBy(LISTING_KEY)
        .agg(point_hashes.alias("items"))
        .filter(F.size("items") >= min_closes)
        .select(F.struct(*LISTING_KEY).alias("owner"), "items")
    )
    key_cols = [
        F.col(side)[name].alias(f"{name}_{side}")
        for side in "ab"
        for name in LISTING_KEY
    ]
    pairs = find_similar_sets(series, min_similarity).select(*key_cols, "similarity")
    return pairs.filter("sec_id_a != sec_id_b")


def duplicate_series_approx(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return pairs of listings whose close series are similar enough to be likely duplicates."""
    return find_duplicate_series(
        daily_closes(Archive(spark, archive_dir)["price_history"])
    )
