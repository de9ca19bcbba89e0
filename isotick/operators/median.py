"""Exact median for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotick.sources.workspace import materialize

HISTOGRAM_BINS = 8192


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute the ``median`` of a column of finite numbers per non-null key, ignoring nulls.

    Spark's built-in ``median`` collects a group's values in one task. This searches for each middle
    value instead: each pass builds a histogram of the range containing it, and the next pass
    narrows to a single bin. No task sees more than about ``num_bins`` rows of a group. ``df`` is
    scanned once per pass, so it should be materialized.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    values = df.select(*keys, F.col(value_col).alias("value")).dropna()
    stats = [
        F.count("*").alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    half_width = high / 2 - low / 2
    needs_binning = (F.col("size") > num_bins) & (half_width > 0)

    def narrow_ranges(ranges: DataFrame) -> DataFrame:
        """Narrow each [``low``, ``high``] range of ``size`` values to the bin holding ``rank``."""
        search_keys = [*keys, "middle", "rank"]
        normalized = (value / 2 - low / 2) / F.when(needs_binning, half_width)
        bin_key = F.coalesce(F.floor(normalized * num_bins).cast("double"), value)
        cumulative_count = F.sum("size").over(
            Window.partitionBy(*search_keys).orderBy("bin")
        )
        return (
            values.join(ranges, list(keys))
            .filter(value.between(low, high))
            .groupBy(*search_keys, bin_key.alias("bin"))
            .agg(*stats)
            .withColumn("rank", F.col("rank") - cumulative_count + F.col("size"))
            .filter(F.col("rank").between(1, F.col("size")))
            .drop("bin")
        )

    middle_ranks = F.array_distinct(F.expr("array((size + 1) div 2, size div 2 + 1)"))
    groups = (
        values.groupBy(*keys).agg(*stats).withColumn("middle", F.explode(middle_ranks))
    )
    ranges = materialize(groups.withColumn("rank", F.col("middle")), "median-searches")
    while not ranges.filter(needs_binning).isEmpty():
        ranges = materialize(narrow_ranges(ranges), "median-searches")
    return narrow_ranges(ranges).groupBy(*keys).agg(F.avg(low).alias("median"))
