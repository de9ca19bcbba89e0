"""Detect jumps in close prices that are not real returns: bad ticks and share splits.

A bad tick, such as a misplaced decimal point, reverts within a few closes. A split persists, is far
larger than the listing's typical move, and changes the price by a simple ratio.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotick.plans.prices.history import LISTING_KEY, daily_closes, listing_date_window
from isotick.sources.archive import Archive

# Up to BAD_TICK_CLOSES consecutive closes are bad ticks if they deviate by more than
# BAD_TICK_FACTOR, in the same direction, from both the preceding and the following close.
BAD_TICK_FACTOR = 3
BAD_TICK_CLOSES = 3

# In standard deviations of a listing's return between two closes: the smallest jump that normal
# market movement cannot explain, and how far that movement may shift a split from its exact ratio.
MIN_JUMP = 6
MARKET_MOVE = 4
MIN_VOLATILITY = 0.01
# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
MAD_SCALE_FACTOR = 1.4826


def flag_bad_ticks(closes: DataFrame) -> DataFrame:
    """Add ``previous_close``, ``next_close`` and the ``is_wrong`` flag for bad ticks.

    A listing's first and last closes are compared with their two nearest closes. A large split on
    the last day is therefore flagged as a bad tick until the next close confirms it.
    """

    def is_outlier(offsets: range, ref_a: int, ref_b: int) -> Column:
        values = F.array(*map(_close_at_offset, offsets))
        low = F.array_min(values) / BAD_TICK_FACTOR
        high = F.array_max(values) * BAD_TICK_FACTOR
        too_high = (low > _close_at_offset(ref_a)) & (low > _close_at_offset(ref_b))
        return too_high | (
            (high < _close_at_offset(ref_a)) & (high < _close_at_offset(ref_b))
        )

    def in_bad_run(length: int) -> Column:
        """Check for an outlier run. Shorter runs go first so valid closes between them are kept."""
        runs = (range(first, first + length) for first in range(1 - length, 1))
        conditions = (
            is_outlier(run, run.start - 1, run.stop)
            & ~_is_bad_tick_at_offset(run.start - 1)
            & ~_is_bad_tick_at_offset(run.stop)
            for run in runs
        )
        return reduce(operator.or_, conditions)

    def is_bad_endpoint(inward: int) -> Column:
        is_eligible = (
            _close_at_offset(-inward).isNull()
            & ~_is_bad_tick_at_offset(inward)
            & ~_is_bad_tick_at_offset(2 * inward)
        )
        return is_eligible & is_outlier(range(1), inward, 2 * inward)

    flagged = closes.withColumns(
        {
            "previous_close": _close_at_offset(-1),
            "next_close": _close_at_offset(1),
            "is_wrong": F.lit(False),
        }
    )
    for check in (
        *map(in_bad_run, range(1, BAD_TICK_CLOSES + 1)),
        is_bad_endpoint(1) | is_bad_endpoint(-1),
    ):
        flagged = flagged.withColumn(
            "is_wrong", F.col("is_wrong") | check.eqNullSafe(True)
        )
    return flagged


def detect_splits(closes: DataFrame) -> DataFrame:
    """Drop bad ticks and add a ``split_ratio`` to the first close after each split.

    The ratio is the number of new shares per old share, so it is below 1 for a reverse split. A
    split needs a second close to confirm it, and must not reverse a recent jump or revert shortly
    afterwards. The allowed price drift grows with the time since the listing's previous close.
    """
    jump = F.col("jump")
    jump_size = F.abs("jump")
    drift = F.col("drift")
    gap_days = F.datediff("price_date", F.lag("price_date").over(listing_date_window()))
    time_scale = F.sqrt(F.greatest((gap_days - 2) * 5 / 7, F.lit(1)))
    median_move = F.median(jump_size / F.col("pace")).over(
        Window.partitionBy(*LISTING_KEY)
    )
    volatility = F.greatest(MAD_SCALE_FACTOR * median_move, F.lit(MIN_VOLATILITY))

    steps = range(1, BAD_TICK_CLOSES + 1)
    spans = [(-1 - step, 0) for step in steps] + [(-1, step) for step in steps]
    net_moves = (
        F.abs(F.log(_close_at_offset(last)) - F.log(_close_at_offset(first)))
        for first, last in spans
    )
    is_persistent = _close_at_offset(1).isNotNull() & (
        F.least(*net_moves) > jump_size / 3
    )

    ratio = _round_split_ratio(F.exp(jump_size), MARKET_MOVE * drift)
    is_split = is_persistent & (jump_size >= MIN_JUMP * drift)
    split_ratio = F.when(is_split, F.when(jump < 0, ratio).otherwise(1 / ratio))
    return (
        flag_bad_ticks(closes)
        .filter(~F.col("is_wrong"))
        .withColumns(
            {
                "jump": F.log("close_price") - F.log(_close_at_offset(-1)),
                "pace": time_scale,
            }
        )
        .withColumn("drift", volatility * F.col("pace"))
        .select(*closes.columns, split_ratio.alias("split_ratio"))
    )


def _round_split_ratio(factor: Column, tolerance: Column) -> Column:
    """Round ``factor`` within ``tolerance``, trying steps from a power of ten down to 0.5."""

    def round_to_multiple(step: Column | float) -> Column:
        ratio = F.rint(factor / step) * step
        return F.when(
            (ratio > 1) & (F.abs(F.log(ratio) - F.log(factor)) <= tolerance), ratio
        )

    magnitude = F.pow(10, F.floor(F.log10(factor)))
    return F.coalesce(*map(round_to_multiple, (10 * magnitude, magnitude, 5, 1, 0.5)))


def adjust_for_splits(closes: DataFrame) -> DataFrame:
    """Add ``adjusted_close``, the close divided by the product of all later split ratios."""
    latest_first = Window.partitionBy(*LISTING_KEY).orderBy(F.desc("price_date"))
    later_dates = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("split_ratio").over(later_dates), F.lit(1.0))
    return closes.withColumn("adjusted_close", F.col("close_price") / factor).drop(
        "split_ratio"
    )


def _close_at_offset(offset: int) -> Column:
    return F.lead("close_price", offset).over(listing_date_window())


def _is_bad_tick_at_offset(offset: int) -> Column:
    return F.lead("is_wrong", offset).over(listing_date_window())


def price_wrong_ticks(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return bad ticks: up to three consecutive closes more than 3x off the surrounding closes."""
    flagged = flag_bad_ticks(daily_closes(Archive(spark, archive_dir)["price_history"]))
    return flagged.filter("is_wrong").drop("is_wrong")


def share_splits(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return splits and reverse splits inferred from closes, with the first close after each."""
    closes = detect_splits(daily_closes(Archive(spark, archive_dir)["price_history"]))
    return closes.filter(F.col("split_ratio").isNotNull())


def split_adjusted_closes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return split-adjusted closes with bad ticks removed, so they are comparable over time."""
    closes = daily_closes(Archive(spark, archive_dir)["price_history"])
    return adjust_for_splits(detect_splits(closes))
