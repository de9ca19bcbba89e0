"""Audit the price load's outcome for each feed row, without join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.operators.point_in_time import SpanLookup
from isotick.plans.identifiers.mappings import ID
from isotick.plans.identifiers.resolution import IdResolver, build_id_phases
from isotick.plans.prices.feed import (
    with_exchange_count,
    valid_price_count,
    with_parsed_date,
)
from isotick.sources.archive import Archive


def find_rejected_rows(
    feed: DataFrame, exchanges: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return the raw feed rows that produce no price row, with the first applicable ``reason``."""
    return with_reject_reason(feed, exchanges, mappings).filter(
        F.col("reason").isNotNull()
    )


def with_reject_reason(
    feed: DataFrame, exchanges: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Add a reject ``reason`` to each raw feed row, or null if it produces a price row."""
    reason = (
        F.when(F.col("output_rows") > 0, F.lit(None).cast("string"))
        .when(F.col("exchanges").isNull(), "no_exchange")
        .when(F.col("price_date").isNull(), "bad_date")
        .when(F.col("securities").isNull(), "unknown_id")
        .when(F.col("securities") > 0, "no_price")
        .when(F.col("blocked"), "superseded")
        .otherwise("not_covered")
    )
    return (
        _trace_feed_rows(
            feed.withColumn("date_text", F.col("price_date")),
            exchanges,
            build_id_phases(mappings),
        )
        .withColumns({"reason": reason, "price_date": F.col("date_text")})
        .select(*feed.columns, "reason")
    )


def audit_load(feed: DataFrame, exchanges: DataFrame, mappings: DataFrame) -> DataFrame:
    """Count input and output rows per received date and raw vendor exchange name."""
    return (
        _trace_feed_rows(feed, exchanges, IdResolver(mappings).phases_with_ambiguity())
        .groupBy(
            F.col("received_at").cast("date").alias("received_date"), "exchange_name"
        )
        .agg(
            F.count("*").alias("feed_rows"),
            F.count_if(F.col("output_rows") == 0).alias("rejected_rows"),
            F.count_if(F.col("reopened") > 0).alias("reopened_rows"),
            F.count_if("ambiguous").alias("ambiguous_rows"),
            F.sum("output_rows").alias("output_rows"),
        )
    )


def _trace_feed_rows(
    feed: DataFrame, exchanges: DataFrame, phases: DataFrame
) -> DataFrame:
    """Annotate each feed row with its id's phase and its ``securities`` and output row counts."""
    quotes = with_exchange_count(with_parsed_date(feed), exchanges)
    output_rows = F.col("exchanges") * F.col("securities") * valid_price_count()
    return (
        SpanLookup(phases, ID)
        .join(quotes, "price_date", "left")
        .withColumn("securities", F.col("covering") + F.col("reopened"))
        .withColumn("output_rows", F.coalesce(output_rows, F.lit(0)))
    )


def price_load_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile the price load's feed, rejected, reopened, ambiguous and output row counts."""
    archive = Archive(spark, archive_dir)
    return audit_load(
        archive["price_feed"], archive["exchanges"], archive["sec_id_external"]
    )
