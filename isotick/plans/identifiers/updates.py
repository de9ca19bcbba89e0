"""Upsert a feed of new and changed mappings.

The target table has two extra columns. ``outcome`` is a row's status relative to the initial
table: ``kept``, ``updated`` or ``inserted``. ``received_at`` is the arrival time of the update
that set its end date, so that an older, out-of-order update cannot overwrite a newer one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.operators.lookup import Lookup

# The merge key that identifies a mapping; an update sets its end_date.
MAPPING_KEY = ["sec_id", "external_id", "id_type_id", "country", "start_date"]


def has_null_key() -> Column:
    """Return whether an update has a null key column and so cannot identify a mapping."""
    return F.greatest(*(F.isnull(name) for name in MAPPING_KEY))


def mark_untouched(df: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``received_at`` with their initial, pre-merge values."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return df.withColumns({"outcome": F.lit("kept"), "received_at": null_timestamp})


def merged_outcome() -> Column:
    """Return the aggregate ``outcome`` for a key whose rows are merged into one."""
    all_equal = F.min("outcome") == F.max("outcome")
    return F.when(all_equal, F.min("outcome")).otherwise("updated").alias("outcome")


def apply_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one row per updated key with its latest update's end date; other rows are unchanged.

    Ties on ``received_at`` go to the greatest end date. Updates with a null key column are ignored.
    """
    valid_updates = updates.filter(~has_null_key()).withColumn(
        "outcome", F.lit("inserted")
    )
    updated_keys = Lookup.stored(
        valid_updates.select(MAPPING_KEY).distinct(), MAPPING_KEY, "updated-keys"
    )
    upserted = (
        updated_keys.join(target, "semi")
        .unionByName(valid_updates)
        .groupBy(MAPPING_KEY)
        .agg(
            F.max(F.struct("received_at", "end_date")).alias("latest"), merged_outcome()
        )
        .select(*MAPPING_KEY, "latest.end_date", "outcome", "latest.received_at")
    )
    return upserted.unionByName(updated_keys.join(target, "anti"))
