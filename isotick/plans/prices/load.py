"""Load the vendor feed into the long-format price table and expose the intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.functions.dates import parse_iso_date
from isotick.operators.lookup import join_summary
from isotick.operators.point_in_time import SpanLookup
from isotick.plans.identifiers.mappings import ID, OPEN_END
from isotick.plans.identifiers.resolution import (
    SPAN_KEY,
    IdResolver,
    build_id_phases,
    resolve_as_of,
)
from isotick.plans.identifiers.updates import apply_updates, mark_untouched
from isotick.plans.prices.feed import (
    read_archived_quotes,
    match_exchanges,
    unpivot_prices,
)
from isotick.sources.archive import Archive
from isotick.sources.workspace import materialize

LISTING_DAY_KEY = ["sec_id", "exchange_id", "price_date"]
PRICE_KEY = [*LISTING_DAY_KEY, "price_type"]


def load_prices(
    feed: DataFrame, exchanges: DataFrame, resolver: IdResolver
) -> DataFrame:
    """Transform a feed into long-format price rows.

    Rows with no exchange, security or price are dropped; ``find_rejected_rows`` gives the reasons.
    """
    return unpivot_prices(
        resolver.resolve(match_exchanges(feed, exchanges)), LISTING_DAY_KEY
    )


def reopen_mappings(mappings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Set ``end_date`` to ``OPEN_END`` on mappings that expired by the date of a pending quote."""
    pending_spans = build_id_phases(mappings).filter(
        (F.col("retries") > 0) & ~F.col("blocked")
    )
    latest_pending = (
        SpanLookup(pending_spans.select(SPAN_KEY), ID)
        .join(quotes, "price_date")
        .groupBy(ID)
        .agg(F.max("price_date").alias("last_waiting"))
    )
    should_reopen = (
        F.col("sec_id").isNotNull()
        & parse_iso_date(F.col("start_date")).isNotNull()
        & (parse_iso_date(F.col("end_date")) <= F.col("last_waiting"))
    )
    return (
        join_summary(mappings, latest_pending, ID, "left")
        .select(
            *mappings.columns, F.coalesce(should_reopen, F.lit(False)).alias("reopened")
        )
        .withColumn(
            "end_date", F.when(F.col("reopened"), OPEN_END).otherwise(F.col("end_date"))
        )
    )


def restate_prices(
    quotes: DataFrame, old_mappings: DataFrame, new_mappings: DataFrame
) -> DataFrame:
    """Return prices whose loaded row count differs between two versions of the mappings.

    The versions are diffed first. The feed is then joined once, and only for the securities
    whose spans differ, which avoids running two full loads.
    """
    versions = {"rows_before": old_mappings, "rows_after": new_mappings}
    old, new = (
        IdResolver(mappings).outcomes(quotes).withColumnRenamed("copies", count_col)
        for count_col, mappings in versions.items()
    )
    totals = [
        F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col)
        for count_col in versions
    ]
    has_changed = F.col("rows_before") != F.col("rows_after")

    spans = (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*SPAN_KEY, "sec_id")
        .agg(*totals)
    )
    spans = materialize(spans, "compared-spans")
    affected = join_summary(
        spans, spans.filter(has_changed).select("sec_id").distinct(), ["sec_id"]
    )
    resolved = SpanLookup(affected, ID).join(quotes, "price_date")
    prices = unpivot_prices(resolved, [*LISTING_DAY_KEY, *versions])
    return prices.groupBy(*PRICE_KEY, "price").agg(*totals).filter(has_changed)


def price_resolve_as_of(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Resolve each quote's ID to a security as of the price date, or to null if unmatched."""
    archive = Archive(spark, archive_dir)
    return resolve_as_of(read_archived_quotes(archive), archive["sec_id_external"])


def price_drop_superseded(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run the first resolution pass and drop unresolved quotes whose ID was superseded."""
    archive = Archive(spark, archive_dir)
    return IdResolver(archive["sec_id_external"]).first_pass(
        read_archived_quotes(archive)
    )


def price_second_pass(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return all quotes that resolve to a security, flagging those whose ID had to be reopened."""
    archive = Archive(spark, archive_dir)
    return IdResolver(archive["sec_id_external"]).resolve(read_archived_quotes(archive))


def mapping_reopen(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the mapping table with expired IDs reopened where quotes show they are still in use."""
    archive = Archive(spark, archive_dir)
    return reopen_mappings(archive["sec_id_external"], read_archived_quotes(archive))


def price_restatement(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the prices to insert or delete once the pending mapping updates are applied."""
    archive = Archive(spark, archive_dir)
    before = archive["sec_id_external"]
    after = apply_updates(mark_untouched(before), archive["sec_id_updates"]).select(
        before.columns
    )
    return restate_prices(
        read_archived_quotes(archive), before, materialize(after, "updated-mappings")
    )
