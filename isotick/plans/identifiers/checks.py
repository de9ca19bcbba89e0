"""Data quality checks and cleaned views for the mapping table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotick.functions.dates import parse_iso_date
from isotick.functions.labels import matching_labels
from isotick.operators.lookup import Lookup
from isotick.operators.spans import merge_runs, find_overlapping_pairs
from isotick.plans.identifiers.mappings import ID, get_usable_mappings
from isotick.sources.archive import Archive


def find_problems(mappings: DataFrame, securities: DataFrame) -> DataFrame:
    """Return one row per distinct mapping and ``problem``, with its row count in ``copies``."""
    start, end = (parse_iso_date(F.col(name)) for name in ("start_date", "end_date"))
    checks = {
        "null_key": F.greatest(*(F.isnull(name) for name in ("sec_id", *ID))),
        "bad_start": start.isNull(),
        "bad_end": end.isNull(),
        "empty_interval": start >= end,
        "unknown_security": F.col("sec_id").isNotNull() & F.col("is_listed").isNull(),
        "repeated": F.col("copies") > 1,
    }
    return (
        Lookup(securities.select("sec_id", F.lit(True).alias("is_listed")), ["sec_id"])
        .join(
            mappings.groupBy(mappings.columns).agg(F.count("*").alias("copies")), "left"
        )
        .select(
            *mappings.columns,
            F.explode(matching_labels(checks)).alias("problem"),
            "copies",
        )
    )


def find_overlaps(mappings: DataFrame) -> DataFrame:
    """Return the periods in which an id maps to two securities, one row per pair and period."""
    return find_overlapping_pairs(get_usable_mappings(mappings), ID, "sec_id").select(
        *ID,
        F.col("low.sec_id").alias("sec_id_a"),
        F.col("high.sec_id").alias("sec_id_b"),
        F.col("start_date").alias("overlap_start"),
        F.col("end_date").alias("overlap_end"),
    )


def find_gaps(mappings: DataFrame) -> DataFrame:
    """Return the coverage gaps between each id's first start date and last end date."""
    next_start = F.lead("start_date").over(
        Window.partitionBy(*ID).orderBy("start_date")
    )
    return (
        merge_runs(get_usable_mappings(mappings), ID)
        .select(*ID, F.col("end_date").alias("gap_start"), next_start.alias("gap_end"))
        .filter(F.col("gap_end").isNotNull())
        .withColumn("gap_days", F.datediff("gap_end", "gap_start"))
    )


def compact(mappings: DataFrame) -> DataFrame:
    """Merge the usable mappings into the fewest intervals that cover the same dates."""
    return merge_runs(get_usable_mappings(mappings), ["sec_id", *ID])


def build_crosswalk(mappings: DataFrame) -> DataFrame:
    """Pair ids of different types for the same security and country, with their overlap period."""
    pairs = find_overlapping_pairs(
        get_usable_mappings(mappings), ["sec_id", "country"], "id_type_id"
    )
    return pairs.select(
        "sec_id",
        "country",
        F.col("low.id_type_id").alias("from_type_id"),
        F.col("low.external_id").alias("from_id"),
        F.col("high.id_type_id").alias("to_type_id"),
        F.col("high.external_id").alias("to_id"),
        "start_date",
        "end_date",
    )


def mapping_validate(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report invalid mappings and the checks they fail, for review before a load."""
    archive = Archive(spark, archive_dir)
    return find_problems(archive["sec_id_external"], archive["securities"])


def mapping_overlaps(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report periods in which an id maps to two securities, so its quotes load under both."""
    return find_overlaps(Archive(spark, archive_dir)["sec_id_external"])


def mapping_gaps(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report the coverage gaps between each id's mappings."""
    return find_gaps(Archive(spark, archive_dir)["sec_id_external"])


def id_crosswalk(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the crosswalk between tickers, registry codes and vendor numbers."""
    return build_crosswalk(Archive(spark, archive_dir)["sec_id_external"])
