"""Point-in-time join: match each fact to the spans with the same key that cover its date.

Most keys have few spans, so checking each fact against all of them is cheapest. For a hot key that
would cost O(facts * spans), so its date range is split into slots with roughly equal numbers of
span starts, and the slot is added to the join key. The slots do not depend on the facts, so they
are computed once and reused across joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.operators.lookup import Lookup
from isotick.operators.spans import covers

HOT_KEY_SPANS = 64
# A span is replicated to every slot it overlaps, so this caps the replication factor.
MAX_SLOTS = 256


class SpanLookup:
    """A materialized span table that can be reused across point-in-time joins."""

    def __init__(self, spans: DataFrame, keys: Sequence[str]):
        valid_spans = spans.dropna(subset=keys).filter(
            F.col("start_date") < F.col("end_date")
        )
        self._spans = Lookup.stored(valid_spans, keys, "spans")
        self.rows = self._spans.rows
        hot_keys = (
            self.rows.groupBy(*keys).count().filter(F.col("count") > HOT_KEY_SPANS)
        )
        self.has_crowded_keys = not hot_keys.isEmpty()
        if self.has_crowded_keys:
            hot_spans = Lookup.stored(hot_keys, keys, "crowded-keys").join(
                self.rows, "semi"
            )
            self._cuts = Lookup.stored(
                _compute_slot_boundaries(hot_spans, keys), keys, "calendar-cuts"
            )
            slots = F.sequence(
                _slot_index(F.col("start_date")), _slot_index(F.date_sub("end_date", 1))
            )
            slotted_df = self._cuts.join(self.rows, "left").withColumn(
                "_slot", F.explode(slots)
            )
            self._spans = Lookup.stored(
                slotted_df.drop("_cuts"), [*keys, "_slot"], "slotted-spans"
            )

    def join(self, facts: DataFrame, date_col: str, how: str = "inner") -> DataFrame:
        """Return one row per fact and covering span. A ``left`` join keeps unmatched facts once."""
        if self.has_crowded_keys:
            facts = self._cuts.join(facts, "left").withColumn(
                "_slot", _slot_index(F.col(date_col))
            )
        joined = self._spans.join(
            facts.drop("_cuts"), how, covers(date_col), spread_by=[date_col]
        )
        return joined.drop("start_date", "end_date", "_slot")


def _compute_slot_boundaries(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the dates on which a new slot begins for each key, as ``_cuts``."""
    quantiles = [slot / MAX_SLOTS for slot in range(1, MAX_SLOTS)]
    stride = F.ceil(MAX_SLOTS * HOT_KEY_SPANS / 2 / F.col("count"))
    boundaries = F.filter("days", lambda _, i: (i + 1) % stride == 0)
    return (
        spans.groupBy(*keys)
        .agg(
            F.percentile_approx("start_date", quantiles).alias("days"),
            F.count("*").alias("count"),
        )
        .select(*keys, F.array_distinct(boundaries).alias("_cuts"))
    )


def _slot_index(date: Column) -> Column:
    return F.zeroifnull(
        F.array_size(F.filter("_cuts", lambda boundary: boundary <= date))
    )
