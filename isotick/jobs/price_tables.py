"""Jobs that maintain, compact and export the mapping and price tables.

See ``formats.read_records`` for the ``style`` reader options.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.functions.dates import year_month
from isotick.plans.identifiers.checks import compact
from isotick.plans.identifiers.resolution import IdResolver
from isotick.plans.identifiers.updates import (
    MAPPING_KEY,
    apply_updates,
    mark_untouched,
    has_null_key,
    merged_outcome,
)
from isotick.plans.identifiers.versions import VERSIONS_SCHEMA, build_version_history
from isotick.plans.prices.consolidation import select_primary_market_closes
from isotick.plans.prices.feed import match_exchanges, unpivot_latest_prices
from isotick.plans.prices.history import daily_closes, with_external_ids
from isotick.plans.prices.load import LISTING_DAY_KEY
from isotick.plans.prices.profile import roll_up_ids, summarise_ids
from isotick.sources import schemas
from isotick.sources.archive import Archive
from isotick.sources.deliveries import build_delivery_filters
from isotick.sources.formats import require_received_at, make_table_reader, write_table
from isotick.sources.merge_table import MergeTable
from isotick.sources.storage import require_new_output
from isotick.sources.workspace import scratch_path

_MAINTENANCE_COLUMNS = "outcome string, received_at timestamp_ntz"
_PRICE_KEY_BY_DATE = ["price_date", "sec_id", "exchange_id", "price_type"]


def price_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table holding the current price per listing, date and price type.

    It is partitioned by month, so a merge rewrites only the months present in the feed.
    """
    schema = f"{schemas.PRICES}, {_MAINTENANCE_COLUMNS}"
    return MergeTable(spark, path, schema, year_month(F.col("price_date")))


def mapping_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the current mapping table, kept in one partition since updates span the whole table."""
    return MergeTable(spark, path, f"{schemas.MAPPINGS}, {_MAINTENANCE_COLUMNS}")


def rejected_update_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the quarantine table of deduplicated mapping updates that could not be applied."""
    return MergeTable(spark, path, schemas.MAPPING_UPDATES, F.year("received_at"))


def upsert_prices(
    spark: SparkSession,
    file_format: str,
    feed: str,
    mappings: str,
    exchanges: str,
    table: str,
    *,
    history: str = "",
    **style: bool,
) -> DataFrame:
    """Load a feed and upsert it into the stored price table.

    Keeps the most recently received price per key, breaking ties by highest price. A new table is
    seeded from ``history``, using the highest price per key. A feed without ``received_at``
    timestamps is rejected.
    """
    prices = price_table(spark, table)
    read = make_table_reader(spark, file_format, **style)
    if history and not prices.partitions():
        history_df = read(history, schemas.PRICES)
        max_prices = history_df.groupBy(_PRICE_KEY_BY_DATE).agg(
            F.max("price").alias("price")
        )
        prices.append(mark_untouched(max_prices))

    quotes = match_exchanges(
        require_received_at(read(feed, schemas.PRICE_FEED)),
        read(exchanges, schemas.EXCHANGES),
    )
    resolver = IdResolver(read(mappings, schemas.MAPPINGS))
    new_prices = unpivot_latest_prices(
        resolver.resolve(quotes), LISTING_DAY_KEY, ["received_at"]
    )
    prices.merge(
        new_prices.withColumn("outcome", F.lit("inserted")),
        _PRICE_KEY_BY_DATE,
        _get_latest_prices,
    )
    return prices.read()


def _get_latest_prices(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(_PRICE_KEY_BY_DATE)
        .agg(F.max(F.struct("received_at", "price")).alias("latest"), merged_outcome())
        .select(*_PRICE_KEY_BY_DATE, "latest.*", "outcome")
    )


def upsert_mappings(
    spark: SparkSession,
    file_format: str,
    updates: str,
    table: str,
    quarantine: str,
    *,
    mappings: str = "",
    **style: bool,
) -> DataFrame:
    """Apply updates to the stored mapping table.

    A new table is seeded from ``mappings``. Updates with a null key column are merged into the
    ``quarantine`` table instead.
    """
    read = make_table_reader(spark, file_format, **style)
    updates_df = require_received_at(read(updates, schemas.MAPPING_UPDATES))
    rejects = updates_df.filter(has_null_key()).distinct()
    merge_key = ["received_at", *MAPPING_KEY]
    rejected_update_table(spark, quarantine).merge(
        rejects, merge_key, lambda rows: rows.distinct()
    )

    target = mapping_table(spark, table)
    current_mappings = target.read()
    if mappings and not target.partitions():
        current_mappings = mark_untouched(read(mappings, schemas.MAPPINGS))
    target.replace(target.partitions(), apply_updates(current_mappings, updates_df))
    return target.read()


def version_mappings(
    spark: SparkSession,
    file_format: str,
    updates: str,
    output: str,
    *,
    mappings: str = "",
    **style: bool,
) -> DataFrame:
    """Merge updates into ``output/versions``, the system-time version history of each mapping.

    A new table is seeded from ``mappings``. The full change log is kept in ``output/log``, because
    a no-op update can become significant when an older update arrives late.
    """
    read = make_table_reader(spark, file_format, **style)
    change_log = MergeTable(spark, f"{output}/log", schemas.MAPPING_UPDATES)
    versions = MergeTable(spark, f"{output}/versions", VERSIONS_SCHEMA)
    if mappings and not change_log.partitions():
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        change_log.append(
            read(mappings, schemas.MAPPINGS).withColumn("received_at", null_timestamp)
        )
    change_log.append(
        require_received_at(read(updates, schemas.MAPPING_UPDATES)).filter(
            ~has_null_key()
        )
    )
    versions.replace(versions.partitions(), build_version_history(change_log.read()))
    return versions.read()


def compact_mappings(
    spark: SparkSession, file_format: str, mappings: str, output: str, **style: bool
) -> DataFrame:
    """Write the valid mappings, merging duplicate, adjacent and overlapping validity intervals."""
    rows = make_table_reader(spark, file_format, **style)(mappings, schemas.MAPPINGS)
    return write_table(compact(rows), output, file_format)


def export_closes(
    spark: SparkSession,
    file_format: str,
    prices: str,
    mappings: str,
    exchanges: str,
    output_format: str,
    output: str,
    **style: bool,
) -> DataFrame:
    """Export stored closing prices with the external ids valid as of each price date."""
    require_new_output(spark, output)
    read = make_table_reader(spark, file_format, **style)
    closes = with_external_ids(
        daily_closes(read(prices, schemas.PRICES)),
        read(exchanges, schemas.EXCHANGES),
        read(mappings, schemas.MAPPINGS),
    )
    return write_table(closes, output, output_format)


def consolidate_closes(
    spark: SparkSession,
    file_format: str,
    prices: str,
    securities: str,
    exchanges: str,
    output: str,
    **style: bool,
) -> DataFrame:
    """Write the primary-market close per security and day, with the range across all markets."""
    require_new_output(spark, output)
    read = make_table_reader(spark, file_format, **style)
    closes = select_primary_market_closes(
        daily_closes(read(prices, schemas.PRICES)),
        read(securities, schemas.SECURITIES),
        read(exchanges, schemas.EXCHANGES),
    )
    return write_table(closes, output, file_format)


def summarise_feed(
    spark: SparkSession, file_format: str, feed: str, output: str, **style: bool
) -> DataFrame:
    """Write a mergeable sketch of the feed's ids per exchange name and month as Parquet."""
    rows = make_table_reader(spark, file_format, **style)(feed, schemas.PRICE_FEED)
    return write_table(summarise_ids(rows), output)


def sec_price_upsert(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the price table after upserting the feed, with the merge outcome for each key."""
    archive = Archive(spark, archive_dir)
    input_paths = map(archive.path, ("price_feed", "sec_id_external", "exchanges"))
    table = scratch_path(spark, "price-table")
    history = archive.path("price_history")
    return upsert_prices(spark, "parquet", *input_paths, table, history=history).drop(
        "received_at"
    )


def mapping_upsert(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the mapping table after applying pending updates, with each row's merge outcome."""
    archive = Archive(spark, archive_dir)
    output_dir = scratch_path(spark, "mapping-table")
    updated_mappings = upsert_mappings(
        spark,
        "parquet",
        archive.path("sec_id_updates"),
        f"{output_dir}/table",
        f"{output_dir}/quarantine",
        mappings=archive.path("sec_id_external"),
    )
    return updated_mappings.drop("received_at")


def mapping_versions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the system-time version history of each mapping, applying one delivery at a time."""
    archive = Archive(spark, archive_dir)
    output = scratch_path(spark, "mapping-versions")
    updates = archive["sec_id_updates"]
    mappings = archive.path("sec_id_external")
    for delivery_filter in build_delivery_filters(updates):
        updates.filter(delivery_filter).write.parquet(
            delivery_path := scratch_path(spark, "delivery")
        )
        versions = version_mappings(
            spark, "parquet", delivery_path, output, mappings=mappings
        )
    return versions


def consolidated_closes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the primary-market close per security and day, with the range across all markets."""
    input_paths = map(
        Archive(spark, archive_dir).path, ("price_history", "securities", "exchanges")
    )
    return consolidate_closes(
        spark, "parquet", *input_paths, scratch_path(spark, "consolidated")
    )


def mapping_compact(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per contiguous validity interval of each id-to-security mapping."""
    mappings = Archive(spark, archive_dir).path("sec_id_external")
    return compact_mappings(
        spark, "parquet", mappings, scratch_path(spark, "compact-mappings")
    )


def price_export_external_ids(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return stored closing prices with the external ids valid as of each price date."""
    archive = Archive(spark, archive_dir)
    input_paths = map(archive.path, ("price_history", "sec_id_external", "exchanges"))
    return export_closes(
        spark, "parquet", *input_paths, "parquet", scratch_path(spark, "export")
    )


def distinct_ids_approx(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the feed's distinct id count per exchange name and month, per name, and overall."""
    feed = Archive(spark, archive_dir).path("price_feed")
    return roll_up_ids(
        summarise_feed(spark, "parquet", feed, scratch_path(spark, "id-sketches"))
    )
