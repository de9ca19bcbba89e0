"""Aggregate raw rows into daily time series for use with window functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_DAYS = 8


def daily_maxima(
    df: DataFrame, keys: Sequence[str], date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum of each of ``value_cols`` per key and date, dropping all-null days.

    Map-side aggregation reduces a hot key to its distinct days before the shuffle. The maxima are
    packed ``BLOCK_DAYS`` to a row to avoid repeating the key for every value, and are unpacked
    only after repartitioning by key. Downstream per-key windows and aggregations need no further
    shuffle, and their size is bounded by the number of days.
    """
    slot = F.pmod(F.unix_date(date_col), BLOCK_DAYS)
    slotted_df = df.select(
        *keys,
        *value_cols,
        F.date_sub(date_col, slot).alias(date_col),
        slot.alias("_slot"),
    )

    def build_maxima_sql(index: int) -> str:
        fields = (
            f"max(if(_slot = {index}, `{name}`, NULL)) AS `{name}`"
            for name in value_cols
        )
        return f"struct({', '.join(fields)})"

    block = F.expr(f"array({', '.join(map(build_maxima_sql, range(BLOCK_DAYS)))})")
    return (
        slotted_df.groupBy(*keys, date_col)
        .agg(block.alias("_block"))
        .repartition(*keys)
        .select(*keys, date_col, F.posexplode_outer("_block").alias("_slot", "_maxima"))
        .select(*keys, F.date_add(date_col, "_slot").alias(date_col), "_maxima.*")
        .filter(F.coalesce(*value_cols).isNotNull())
    )
