"""Profile the feed's IDs while keeping shuffles small regardless of ID cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.functions.labels import rollup_grain
from isotick.plans.prices.feed import SERIES_KEY
from isotick.sources.archive import Archive

# 2^14 registers take 8 KB and give a standard error of 0.8 percent.
SKETCH_PRECISION = 14

NUM_HASH_BUCKETS = 1 << 14


def summarise_ids(feed: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of IDs per exchange name and month received."""
    month = F.trunc(F.col("received_at").cast("date"), "month").alias("month_start")
    sketch = F.hll_sketch_agg(F.xxhash64("external_id", "id_type_id"), SKETCH_PRECISION)
    return (
        feed.dropna(subset=SERIES_KEY)
        .groupBy("exchange_name", month)
        .agg(F.count("*").alias("feed_rows"), sketch.alias("id_sketch"))
    )


def roll_up_ids(summaries: DataFrame) -> DataFrame:
    """Estimate distinct IDs at every rollup grain using only the summaries of one or more feeds."""
    totals = summaries.rollup("exchange_name", "month_start").agg(
        rollup_grain("month", "exchange", "total").alias("grain"),
        F.sum("feed_rows").alias("feed_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("id_sketch")).alias("distinct_ids"),
    )
    return totals.select(
        "grain", "exchange_name", "month_start", "feed_rows", "distinct_ids"
    )


def find_heavy_hitter_ids(feed: DataFrame, min_fraction: float = 0.0015) -> DataFrame:
    """Return IDs that account for at least ``min_fraction`` of the rows with a non-null ID.

    The first pass hashes IDs into a fixed number of buckets and counts rows per bucket. A heavy
    hitter's bucket must meet the threshold, and at most ``1 / min_fraction`` buckets can. The second
    pass counts the IDs in those buckets exactly (Fang et al., "Computing Iceberg Queries
    Efficiently", 1998).
    """
    bucket = F.pmod(F.xxhash64("external_id"), NUM_HASH_BUCKETS).alias("counter")
    ids = feed.filter(F.col("external_id").isNotNull()).select("external_id", bucket)
    counts = ids.groupBy("counter").count()
    threshold = counts.agg(F.sum("count") * min_fraction).scalar()
    heavy_buckets = (
        counts.withColumn("needed", threshold).filter("count >= needed").drop("count")
    )
    return (
        ids.join(F.broadcast(heavy_buckets), "counter")
        .groupBy("external_id", "needed")
        .agg(F.count("*").alias("estimated_rows"))
        .filter("estimated_rows >= needed")
        .drop("needed")
    )


def heavy_ids_approx(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the feed's heavy-hitter external IDs, including invalid ones."""
    return find_heavy_hitter_ids(Archive(spark, archive_dir)["price_feed"])
