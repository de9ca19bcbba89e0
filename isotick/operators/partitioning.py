"""Repartition by key while keeping partition size bounded as the table grows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotick.operators.lookup import find_hot_keys
from isotick.session import get_parallelism

# Sorting this many rows of a few short columns takes about 200 MB.
ROWS_PER_TASK = 2_000_000


def partition_by_key(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular rows, repartitioned by ``keys``, and unshuffled hot-key rows.

    Counts the rows and raises the partition count above the session's parallelism if partitions
    would otherwise exceed ``rows_per_task``. Hot keys would cause skewed partitions, so they are
    left for the caller to aggregate map-side. All rows of a key end up in the same DataFrame.
    """
    num_partitions = max(
        get_parallelism(df.sparkSession), math.ceil(df.count() / rows_per_task)
    )
    hot_keys = F.broadcast(find_hot_keys(df, list(keys), num_partitions))
    is_hot = F.xxhash64(*keys) == F.col("_key_hash")
    regular_df = df.join(hot_keys, is_hot, "anti").repartition(num_partitions, *keys)
    return regular_df, df.join(hot_keys, is_hot, "semi")
