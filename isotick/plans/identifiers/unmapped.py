"""Ids that appear in the feed but are missing from the mapping table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.operators.edit_distance import join_within_two_edits
from isotick.operators.lookup import join_summary
from isotick.plans.identifiers.mappings import ID, get_known_ids
from isotick.plans.identifiers.names import plain_name
from isotick.plans.prices.feed import with_exchange_count, with_parsed_date
from isotick.sources.archive import Archive
from isotick.sources.workspace import materialize


def count_unmapped(
    feed: DataFrame, exchanges: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return the feed row count and date range for each unmapped id."""
    id_stats = (
        _with_full_id(with_parsed_date(feed), exchanges)
        .groupBy(ID)
        .agg(
            F.count("*").alias("feed_rows"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
    )
    return id_stats.join(get_known_ids(mappings), ID, "anti")


def match_names(
    feed: DataFrame, exchanges: DataFrame, mappings: DataFrame, securities: DataFrame
) -> DataFrame:
    """Match unmapped ids to same-country securities by normalized name, within two ``edits``."""
    normalized_name = plain_name().alias("text")
    vendor_names = _with_full_id(feed, exchanges).select(*ID, "sec_name").distinct()
    unmapped = join_summary(vendor_names, get_known_ids(mappings), ID, "anti").select(
        *ID, normalized_name
    )
    matches = join_within_two_edits(
        materialize(unmapped.filter("text != ''").distinct(), "unmapped-names"),
        securities.select("country", "sec_id", normalized_name).filter("text != ''"),
        ["country"],
    )
    return matches.groupBy(*ID, "sec_id").agg(F.min("edits").alias("edits"))


def _with_full_id(feed: DataFrame, exchanges: DataFrame) -> DataFrame:
    return with_exchange_count(feed, exchanges).dropna(subset=[*ID, "exchanges"])


def unmapped_ids(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report ids missing from the mapping table and the number of feed rows each affects."""
    archive = Archive(spark, archive_dir)
    return count_unmapped(
        archive["price_feed"], archive["exchanges"], archive["sec_id_external"]
    )


def unmapped_name_matches(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Suggest candidate securities for unmapped ids by fuzzy-matching the vendor-supplied name."""
    archive = Archive(spark, archive_dir)
    tables = ("price_feed", "exchanges", "sec_id_external", "securities")
    return match_names(*(archive[table] for table in tables))
