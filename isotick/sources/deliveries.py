"""Split archived feeds into delivery batches for backfilling incremental jobs."""

from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.functions.dates import timestamp_literal

BACKFILL_DELIVERIES = 2


def build_delivery_filters(
    *feeds: DataFrame, count: int = BACKFILL_DELIVERIES
) -> list[Column]:
    """Build filters that split all feed rows into ``count`` equal ``received_at`` intervals.

    The filters are in chronological order, and rows with the same timestamp share an interval.
    """
    received_at = F.col("received_at")
    arrivals_df = reduce(DataFrame.union, (feed.select(received_at) for feed in feeds))
    min_ts, max_ts = arrivals_df.agg(F.min(received_at), F.max(received_at)).first()
    if min_ts is None:
        return [F.lit(True)]

    def received_since(timestamp: datetime) -> Column:
        return received_at >= timestamp_literal(timestamp.isoformat())

    starts = [min_ts + (max_ts - min_ts) * i // count for i in range(count)]
    return [
        *(
            received_since(start) & ~received_since(end)
            for start, end in pairwise(starts)
        ),
        received_since(starts[-1]),
    ]
