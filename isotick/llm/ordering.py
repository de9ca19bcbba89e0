"""Running aggregates over a globally ordered table, without moving all rows to one partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotick.sources.workspace import materialize


def with_running_aggregate(
    df: DataFrame,
    order_by: Sequence[str],
    column: str,
    aggregate: Callable[[str], Column],
) -> DataFrame:
    """Replace ``column`` with its running ``aggregate`` in ``order_by`` order, current row included.

    ``aggregate`` is ``sum``, ``min`` or ``max``. Rows are range-partitioned and processed in
    parallel, with each partition seeded by one extra row that aggregates all preceding partitions.
    The partitions are materialized first, so they stay the same across task retries.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = (
        partitioned.groupBy("_range")
        .agg(aggregate(column).alias(column))
        .withColumns(
            {column: aggregate(column).over(preceding_window), "_carried": F.lit(True)}
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(F.col("_carried").asc_nulls_last(), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(column, aggregate(column).over(running_window))
        .filter(F.col("_carried").isNull())
        .select(df.columns)
    )
