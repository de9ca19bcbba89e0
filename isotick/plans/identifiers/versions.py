"""Version history (SCD Type 2) of the mapping table, for auditing earlier loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotick.operators.lookup import join_summary
from isotick.plans.identifiers.updates import MAPPING_KEY
from isotick.sources import schemas
from isotick.sources.workspace import materialize

VERSIONS_SCHEMA = (
    f"{schemas.MAPPINGS}, known_from timestamp_ntz, known_until timestamp_ntz"
)


def build_version_history(change_log: DataFrame) -> DataFrame:
    """Return every version of each mapping, current from ``known_from`` up to ``known_until``.

    ``change_log`` holds the initial mappings (null ``received_at``) and all updates with a complete
    key. Ties on ``received_at`` go to the greatest end date. An update closes all current versions
    of its key, unless there is only one and it already has that end date.
    """
    initial = change_log.filter(F.isnull("received_at")).drop("received_at").distinct()
    unique_end = F.when(
        F.count("*") == 1, F.struct(F.max("end_date").alias("end_date"))
    )
    initial_ends = initial.groupBy(MAPPING_KEY).agg(unique_end.alias("standing"))
    updates = (
        change_log.filter(F.isnotnull("received_at"))
        .groupBy(*MAPPING_KEY, F.col("received_at").alias("known_from"))
        .agg(F.max("end_date").alias("end_date"))
    )
    changes = (
        join_summary(
            _with_adjacent(updates, "end_date", -1), initial_ends, MAPPING_KEY, "left"
        )
        .filter(~F.coalesce("adjacent", "standing").eqNullSafe(F.struct("end_date")))
        .select(updates.columns)
    )
    changes = materialize(changes, "mapping-changes")
    first_changes = changes.groupBy(MAPPING_KEY).agg(
        F.min("known_from").alias("known_until")
    )
    later_versions = _with_adjacent(changes, "known_from", 1)
    return (
        later_versions.withColumn("known_until", F.col("adjacent.known_from"))
        .unionByName(join_summary(initial, first_changes, MAPPING_KEY, "left"), True)
        .select(schemas.column_names(VERSIONS_SCHEMA))
    )


def _with_adjacent(updates: DataFrame, column: str, offset: int) -> DataFrame:
    """Add an ``adjacent`` struct with ``column`` from the previous (-1) or next (1) update, if any.

    The window is partitioned by key and day, and day boundaries are bridged using each day's first
    or last update. This avoids skew by spreading a hot key over many tasks.
    """
    daily_key = [*MAPPING_KEY, "day"]
    value = F.struct(column)
    dated_updates = updates.withColumn("day", F.col("known_from").cast("date"))
    boundary_value = (F.min_by if offset > 0 else F.max_by)(value, "known_from")
    adjacent_day_value = F.lead("edge", offset).over(
        Window.partitionBy(*MAPPING_KEY).orderBy("day")
    )
    same_day_value = F.lead(value, offset).over(
        Window.partitionBy(*daily_key).orderBy("known_from")
    )
    day_boundaries = (
        dated_updates.groupBy(daily_key)
        .agg(boundary_value.alias("edge"))
        .withColumn("edge", adjacent_day_value)
    )
    adjacent = F.coalesce(same_day_value, "edge").alias("adjacent")
    return dated_updates.join(day_boundaries, daily_key).select(
        *updates.columns, adjacent
    )
