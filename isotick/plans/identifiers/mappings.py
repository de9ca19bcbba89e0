"""The effective-dated mapping table from external ids to securities, per country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotick.functions.dates import parse_iso_date
from isotick.operators.lookup import Lookup
from isotick.operators.once import with_columns_once
from isotick.sources.archive import Archive

# An id is keyed by value, type and country. A security has one id history per type and country.
ID = ["external_id", "id_type_id", "country"]
ID_HISTORY_KEY = ["sec_id", "id_type_id", "country"]

# Sentinel end date for open-ended mappings.
OPEN_END = "2299-12-31"


def parse_mappings(mappings: DataFrame) -> DataFrame:
    """Parse the start and end dates; a malformed date becomes null and matches nothing."""
    parsed_dates = {
        name: parse_iso_date(F.col(name)) for name in ("start_date", "end_date")
    }
    return with_columns_once(mappings, parsed_dates)


def get_usable_mappings(mappings: DataFrame) -> DataFrame:
    """Return the parsed mappings that have no nulls and cover at least one day."""
    parsed = parse_mappings(mappings.dropna())
    return parsed.filter(F.col("start_date") < F.col("end_date"))


def get_known_ids(mappings: DataFrame) -> DataFrame:
    """Return the distinct ids that have a mapping, regardless of its security and dates."""
    return mappings.select(ID).dropna().distinct()


def find_superseded(mappings: DataFrame) -> DataFrame:
    """Return the mappings that have a successor with the same security, id type and country.

    ``successor_start`` is the first start on or after the mapping's end date. It is computed over
    the distinct dates in the security's id history to avoid a self-join. Duplicates are preserved.
    """
    parsed = parse_mappings(mappings.dropna(subset=ID_HISTORY_KEY))
    boundaries = parsed.unpivot(
        ID_HISTORY_KEY, ["start_date", "end_date"], "edge", "day"
    )
    boundary_dates = boundaries.groupBy(*ID_HISTORY_KEY, "day").agg(
        F.bool_or(F.col("edge") == "start_date").alias("is_start")
    )
    lookahead_window = Window.partitionBy(*ID_HISTORY_KEY).orderBy(F.desc("day"))
    next_start = F.min(F.when(F.col("is_start"), F.col("day"))).over(lookahead_window)
    successor_starts = boundary_dates.select(
        *ID_HISTORY_KEY,
        F.col("day").alias("end_date"),
        next_start.alias("successor_start")
    ).filter(F.col("successor_start").isNotNull())
    return (
        Lookup.stored(successor_starts, [*ID_HISTORY_KEY, "end_date"], "successions")
        .join(parsed.filter(F.col("external_id").isNotNull()))
        .select("sec_id", *ID, "end_date", "successor_start")
    )


def superseded_ids(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report expired ids that cannot be reopened because their security has a successor mapping."""
    return find_superseded(Archive(spark, archive_dir)["sec_id_external"]).distinct()
