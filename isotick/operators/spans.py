"""Operators on spans: rows valid over the half-open interval [``start_date``, ``end_date``).

Every window in this module runs over the distinct dates of one key, so its size is bounded by the
number of days, regardless of how many rows share the key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bin widths in days for the range join. The last is wide enough for any span.
CELL_WIDTHS = (8, 128, 2048, 1 << 22)


def covers(date_col: str) -> Column:
    """Return a predicate that is true when a row's span contains the date in ``date_col``."""
    return (F.col("start_date") <= F.col(date_col)) & (
        F.col(date_col) < F.col("end_date")
    )


def join_covering(
    points: DataFrame, spans: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Range join each point to the spans with the same key that cover its ``date_col``.

    Each span is assigned to the one or two date bins it overlaps, at the smallest width that fits
    its length, and each point probes its own bin at every width. A point is therefore compared only
    with nearby spans, and a key with a long history is distributed across many tasks.
    """

    def get_bin(date: Column) -> Column:
        return F.floor(F.unix_date(date) / F.col("_width"))

    length = F.datediff("end_date", "start_date")
    candidate_widths = [F.when(length <= width, width) for width in CELL_WIDTHS[:-1]]
    span_bins = F.sequence(
        get_bin(F.col("start_date")), get_bin(F.date_sub("end_date", 1))
    )
    binned_spans = (
        spans.filter(length > 0)
        .withColumn("_width", F.coalesce(*candidate_widths, F.lit(CELL_WIDTHS[-1])))
        .withColumn("_cell", F.explode(span_bins))
    )
    probes = points.withColumn("_width", F.explode(F.lit(list(CELL_WIDTHS))))
    return (
        probes.withColumn("_cell", get_bin(F.col(date_col)))
        .join(binned_spans, [*keys, "_width", "_cell"])
        .filter(covers(date_col))
        .drop("_width", "_cell")
    )


def merge_runs(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent spans per key; ``source_rows`` counts the spans in a run."""
    starts = spans.groupBy(*keys, "start_date").agg(
        F.max("end_date").alias("end_date"), F.count("*").alias("source_rows")
    )
    window = Window.partitionBy(*keys).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        starts.withColumn("_after_gap", F.col("start_date") > prev_max_end)
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("source_rows").alias("source_rows"),
        )
        .drop("_run")
    )


def count_layers(
    spans: DataFrame, keys: Sequence[str], layers: Sequence[str]
) -> DataFrame:
    """Split each key's timeline at every span boundary and count the active spans per segment.

    Each span has one of ``layers`` in its ``layer`` column and is weighted by ``copies``. The
    result contains non-overlapping spans with one count column per layer.
    """
    events = F.array(
        F.struct(F.col("start_date").alias("day"), F.col("copies").alias("step")),
        F.struct(F.col("end_date").alias("day"), (-F.col("copies")).alias("step")),
    )
    net_deltas = [
        F.sum(F.when(F.col("layer") == layer, F.col("step")).otherwise(0)).alias(layer)
        for layer in layers
    ]
    window = Window.partitionBy(*keys).orderBy("day")
    return (
        spans.filter(F.col("start_date") < F.col("end_date"))
        .select(*keys, "layer", F.inline(events))
        .groupBy(*keys, "day")
        .agg(*net_deltas)
        .select(
            *keys,
            F.col("day").alias("start_date"),
            F.lead("day").over(window).alias("end_date"),
            *(F.sum(layer).over(window).alias(layer) for layer in layers),
        )
        .filter(F.col("end_date").isNotNull())
    )


def find_overlapping_pairs(
    spans: DataFrame, keys: Sequence[str], side_col: str
) -> DataFrame:
    """Return the distinct overlaps between spans that share a key but differ in ``side_col``.

    The result contains the keys, the overlapping interval, and the remaining columns of both spans
    as the structs ``low`` and ``high``, ordered by ``side_col``.

    Two spans overlap if one starts within the other. Each start date is first joined to the merged
    runs of every side, then only to the spans of the other sides it matched. Disjoint spans and
    spans on the same side are therefore never paired.
    """
    payload_cols = [
        name for name in spans.columns if name not in (*keys, "start_date", "end_date")
    ]
    spans = spans.filter(F.col("start_date") < F.col("end_date")).distinct()
    starts = spans.select(
        *keys,
        F.struct(*payload_cols).alias("_later"),
        F.col("start_date").alias("_from"),
        F.col("end_date").alias("_until"),
    )
    later = F.col("_later")
    earlier = F.struct(*payload_cols)
    candidates = (
        join_covering(starts, merge_runs(spans, [*keys, side_col]), keys, "_from")
        .filter(later[side_col] != F.col(side_col))
        .select(*starts.columns, side_col)
    )
    later_is_low = later[side_col] < F.col(side_col)
    return (
        join_covering(candidates, spans, [*keys, side_col], "_from")
        .select(
            *keys,
            F.when(later_is_low, later).otherwise(earlier).alias("low"),
            F.when(later_is_low, earlier).otherwise(later).alias("high"),
            F.col("_from").alias("start_date"),
            F.least("_until", "end_date").alias("end_date"),
        )
        .distinct()
    )
