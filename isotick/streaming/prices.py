"""Streaming price ingestion from feed files. Mappings and exchanges are treated as static.

See ``formats.read_records`` for the input file ``style`` options.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.operators.lookup import Lookup
from isotick.operators.spans import covers
from isotick.plans.identifiers.mappings import ID, get_known_ids, get_usable_mappings
from isotick.plans.identifiers.resolution import IdResolver
from isotick.plans.prices.feed import (
    build_exchange_lookup,
    match_exchanges,
    unpivot_latest_prices,
    unpivot_prices,
)
from isotick.plans.prices.load import LISTING_DAY_KEY
from isotick.sources import schemas
from isotick.sources.archive import Archive
from isotick.sources.formats import read_table, require_received_at, make_table_reader
from isotick.sources.merge_table import MergeTable
from isotick.sources.workspace import cached
from isotick.streaming.runtime import (
    StreamJob,
    backfill,
    bounded_stream_reader,
    read_batches,
    write_batch,
)

MAX_WAIT = timedelta(hours=168)

_ID_SCHEMA = "external_id string, id_type_id bigint, country string"
PENDING_QUOTES_SCHEMA = f"{_ID_SCHEMA}, exchange_id bigint, price_date date, close_price double, received_at timestamp_ntz"
UPDATES_SCHEMA = f"{_ID_SCHEMA}, sec_id bigint, start_date date, end_date date, mapped_at timestamp_ntz"
RECOVERED_QUOTES_SCHEMA = (
    "sec_id bigint, exchange_id bigint, external_id string, id_type_id bigint, price_date date, "
    "close_price double, received_at timestamp_ntz, mapped_at timestamp_ntz"
)


def stream_price_load(
    spark: SparkSession,
    inbox: str,
    mappings: str,
    exchanges: str,
    output: str,
    *,
    file_format: str = "parquet",
    **style: bool,
) -> StreamJob:
    """Ingest incoming feed files, writing each batch's prices to ``output/prices/batch=N``."""
    resolve = _make_feed_resolver(
        make_table_reader(spark, file_format, **style), mappings, exchanges
    )
    prices_dir = f"{output}/prices"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            unpivot_prices(resolve(batch_df), LISTING_DAY_KEY), batch_id, prices_dir
        )

    feed = read_table(
        bounded_stream_reader(spark), inbox, schemas.QUOTES, file_format, **style
    )
    writers = {"prices": feed.writeStream.foreachBatch(process_batch)}
    return StreamJob(
        spark, output, writers, lambda: read_batches(spark, prices_dir, schemas.PRICES)
    )


def latest_price_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the latest-price table. Batches only append, so cost is independent of table size."""
    schema = (
        "sec_id bigint, exchange_id bigint, price_type string, "
        "price_date date, price double, received_at timestamp_ntz"
    )
    order_cols = ["price_date", "received_at", "price"]
    return MergeTable(spark, f"{output}/latest", schema, newest_by=order_cols)


def stream_latest_prices(
    spark: SparkSession,
    inbox: str,
    mappings: str,
    exchanges: str,
    output: str,
    *,
    file_format: str = "parquet",
    **style: bool,
) -> StreamJob:
    """Upsert the latest price per security, exchange and price type from incoming feed files.

    The latest price date takes precedence, with ties broken by latest arrival, then highest price.
    A correction therefore replaces the price for the same date, while a late quote for an older
    date has no effect. Rows without ``received_at`` fail the job.
    """
    resolve = _make_feed_resolver(
        make_table_reader(spark, file_format, **style), mappings, exchanges
    )
    table = latest_price_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            key_cols = ["sec_id", "exchange_id"]
            order_cols = ["price_date", "received_at"]
            table.append(
                unpivot_latest_prices(
                    resolve(require_received_at(batch_df)), key_cols, order_cols
                ),
                batch_id,
            )

    feed = read_table(
        bounded_stream_reader(spark), inbox, schemas.PRICE_FEED, file_format, **style
    )
    writers = {"latest": feed.writeStream.foreachBatch(process_batch)}
    return StreamJob(spark, output, writers, table.read)


def stream_late_mappings(
    spark: SparkSession,
    feed_inbox: str,
    update_inbox: str,
    mappings: str,
    exchanges: str,
    output: str,
    *,
    file_format: str = "parquet",
    **style: bool,
) -> StreamJob:
    """Recover quotes with unknown IDs into ``output/rescued`` if a mapping arrives within a week.

    Quotes and updates for unknown IDs are stored partitioned by arrival week. Each batch is joined
    to the partitions in its time range, so files may land in any order and with any delay.
    """
    read = make_table_reader(spark, file_format, **style)
    exchange_lookup = build_exchange_lookup(read(exchanges, schemas.EXCHANGES))
    known_ids = Lookup.stored(
        get_known_ids(read(mappings, schemas.MAPPINGS)), ID, "known-ids"
    )
    pending_table = MergeTable(
        spark, f"{output}/waiting", PENDING_QUOTES_SCHEMA, _epoch_week("received_at")
    )
    updates_table = MergeTable(
        spark, f"{output}/updates", UPDATES_SCHEMA, _epoch_week("mapped_at")
    )
    recovered_dir = f"{output}/rescued"

    def select_unknown_ids(df: DataFrame, schema: str) -> DataFrame:
        return known_ids.join(
            df.select(schemas.column_names(schema)).dropna(subset=ID), "anti"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed, changes = (
            batch_df.filter(F.isnotnull(c)).select(f"{c}.*")
            for c in ("quote", "update")
        )
        changes = get_usable_mappings(changes).withColumnRenamed(
            "received_at", "mapped_at"
        )
        with (
            cached(
                select_unknown_ids(
                    match_exchanges(feed, exchange_lookup), PENDING_QUOTES_SCHEMA
                )
            ) as quotes,
            cached(select_unknown_ids(changes, UPDATES_SCHEMA)) as updates,
        ):
            # Skip committed steps on replay. Matches are written before either input is stored.
            if not pending_table.has_batch(batch_id):
                write_batch(
                    _find_new_matches(quotes, updates, pending_table, updates_table),
                    batch_id,
                    recovered_dir,
                )
                pending_table.append(quotes, batch_id)
            if not updates_table.has_batch(batch_id):
                updates_table.append(updates, batch_id)

    def read_stream_as_struct(inbox: str, schema: str, alias: str) -> DataFrame:
        df = read_table(
            bounded_stream_reader(spark), inbox, schema, file_format, **style
        )
        return require_received_at(df).select(F.struct("*").alias(alias))

    combined_stream = read_stream_as_struct(
        feed_inbox, schemas.PRICE_FEED, "quote"
    ).unionByName(
        read_stream_as_struct(update_inbox, schemas.MAPPING_UPDATES, "update"),
        allowMissingColumns=True,
    )
    writers = {"rescued": combined_stream.writeStream.foreachBatch(process_batch)}
    return StreamJob(
        spark,
        output,
        writers,
        lambda: read_batches(spark, recovered_dir, RECOVERED_QUOTES_SCHEMA),
    )


def _epoch_day(timestamp_col: str) -> Column:
    return F.unix_date(F.col(timestamp_col).cast("date"))


def _epoch_week(timestamp_col: str) -> Column:
    return F.floor(_epoch_day(timestamp_col) / MAX_WAIT.days)


def _find_new_matches(
    quotes: DataFrame,
    updates: DataFrame,
    pending_table: MergeTable,
    updates_table: MergeTable,
) -> DataFrame:
    """Join quotes to mapping updates, keeping matches where at least one side is new.

    Updates, the much smaller side, are exploded over each day of their lookback window, so a quote
    joins only to updates in the week after it. Skewed IDs are salted based on the current batch.
    """

    def union_with_new_flag(
        new_df: DataFrame, stored_df: DataFrame, flag_col: str
    ) -> DataFrame:
        old_df = stored_df.withColumn(flag_col, F.lit(False))
        return new_df.withColumn(flag_col, F.lit(True)).unionByName(old_df)

    quote_weeks = {
        week - offset
        for week in updates_table.partitions_of(updates)
        for offset in (0, 1)
    }
    update_weeks = {
        week + offset
        for week in pending_table.partitions_of(quotes)
        for offset in (0, 1)
    }
    lookback_day = F.explode(
        F.sequence(_epoch_day("mapped_at") - MAX_WAIT.days, _epoch_day("mapped_at"))
    )
    candidate_updates = union_with_new_flag(
        updates, updates_table.read(update_weeks), "is_new_update"
    ).withColumn("day", lookback_day)
    candidate_quotes = union_with_new_flag(
        quotes, pending_table.read(quote_weeks), "is_new_quote"
    )
    candidate_quotes = candidate_quotes.withColumn("day", _epoch_day("received_at"))
    join_condition = (
        (F.col("is_new_quote") | F.col("is_new_update"))
        & covers("price_date")
        & (F.col("mapped_at") - F.col("received_at")).between(timedelta(0), MAX_WAIT)
    )
    return (
        Lookup(candidate_updates, [*ID, "day"])
        .join(candidate_quotes, condition=join_condition, spread_by=["received_at"])
        .select(schemas.column_names(RECOVERED_QUOTES_SCHEMA))
    )


def _make_feed_resolver(
    read: Callable[[str, str], DataFrame], mappings: str, exchanges: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that resolves exchange and security IDs, reusing lookups across batches."""
    resolver = IdResolver(read(mappings, schemas.MAPPINGS))
    exchange_lookup = build_exchange_lookup(read(exchanges, schemas.EXCHANGES))
    return lambda feed: resolver.resolve(match_exchanges(feed, exchange_lookup))


def _static_paths(archive: Archive) -> tuple[str, str]:
    return archive.path("sec_id_external"), archive.path("exchanges")


def price_load_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Backfill from the archived feed and return the prices in long format."""
    archive = Archive(spark, archive_dir)
    return backfill(stream_price_load, [archive["price_feed"]], *_static_paths(archive))


def latest_prices_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Backfill from the archived feed and return the latest price per listing and price type."""
    archive = Archive(spark, archive_dir)
    return backfill(
        stream_latest_prices, [archive["price_feed"]], *_static_paths(archive)
    )


def late_mapping_stream(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return quotes with unknown IDs that a mapping update resolved within a week of arrival."""
    archive = Archive(spark, archive_dir)
    feeds = [archive["price_feed"], archive["sec_id_updates"]]
    return backfill(stream_late_mappings, feeds, *_static_paths(archive))
