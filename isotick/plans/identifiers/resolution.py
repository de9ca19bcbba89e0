"""Rules for resolving an external id to securities as of a given date.

1. The id resolves to the security of every mapping that covers the date.
2. The quote is retried once if no mapping covers the date, and once for each covering mapping
   whose security is null.
3. A retry fails if the id is superseded: one of its expired mappings has a successor.
4. Otherwise the id is reopened and resolves to the security of every expired mapping.

The rules do not depend on the quotes, so they are precomputed on the mapping table as date spans
with the same outcome. The much larger feed then needs only a single point-in-time join.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotick.functions.dates import MAX_DATE_EXCLUSIVE, MIN_DATE, date_literal
from isotick.operators.lookup import join_summary
from isotick.operators.point_in_time import HOT_KEY_SPANS, SpanLookup
from isotick.operators.spans import count_layers, join_covering, merge_runs
from isotick.plans.identifiers.mappings import (
    ID,
    ID_HISTORY_KEY,
    OPEN_END,
    parse_mappings,
)
from isotick.sources.workspace import materialize

SPAN_KEY = [*ID, "start_date", "end_date"]


def resolve_as_of(quotes: DataFrame, mappings: DataFrame) -> DataFrame:
    """Apply rule 1 only: return a row per covering mapping, or a null ``sec_id`` if unmatched."""
    spans = parse_mappings(mappings).select(*SPAN_KEY, "sec_id")
    return SpanLookup(spans, ID).join(quotes, "price_date", "left")


def build_id_phases(mappings: DataFrame) -> DataFrame:
    """Split each known id's full timeline into phases in which it resolves the same way.

    ``covering`` counts first-pass matches, ``retries`` counts retries, and ``reopened`` counts the
    matches from those retries. ``blocked`` is true if a retry is needed but the id is superseded.
    """
    return _build_phases(_distinct_mappings(mappings))


class IdResolver:
    """Resolve ids against one mapping table; reusable across batches of quotes.

    With ``latest_only``, a reopened id uses only the most recently expired mappings.
    """

    def __init__(self, mappings: DataFrame, *, latest_only: bool = False):
        self._mappings = materialize(_distinct_mappings(mappings), "mappings")
        self._complete = self._mappings.select(*SPAN_KEY, "sec_id", "copies").dropna()
        self._holders = self._complete.filter(F.col("start_date") < F.col("end_date"))
        self._latest_only = latest_only

    def resolve(self, quotes: DataFrame) -> DataFrame:
        """Return a row per quote and resolved ``sec_id``; ``pass_no`` is 2 for a retry, else 1."""
        return _explode_copies(
            self._with_former_holders(self._spans.join(quotes, "price_date"))
        )

    def first_pass(self, quotes: DataFrame) -> DataFrame:
        """Apply rules 1 to 3: ``resolve_as_of`` without unresolved rows whose retry would fail.

        An unmatched quote defaults to one pending row, so only phases that differ are joined.
        """
        copies = F.when(F.col("blocked"), 0).otherwise(F.col("retries"))
        is_non_default = (F.col("retries") > 0) & (
            (copies != 1) | (F.col("covering") > 0)
        )
        pending = (
            _build_phases(self._mappings)
            .filter(is_non_default)
            .select(*SPAN_KEY, copies.alias("copies"))
        )
        spans = self._holders.unionByName(pending, allowMissingColumns=True)
        matched = SpanLookup(spans, ID).join(quotes, "price_date", "left")
        return _explode_copies(matched.fillna(1, "copies"))

    def phases_with_ambiguity(self) -> DataFrame:
        """Return ``build_id_phases`` with an ``ambiguous`` flag for multiple distinct securities."""
        group_cols = [*ID, "sec_id"]
        holders = merge_runs(self._holders, group_cols)
        # A reopened id resolves through every mapping that has started, whether or not it ended.
        ever_held = self._complete.groupBy(group_cols).agg(
            F.min("start_date").alias("start_date"),
            date_literal(MAX_DATE_EXCLUSIVE).alias("end_date"),
        )
        phases = _build_phases(self._mappings, holders=holders, ever_held=ever_held)
        security_count = F.when(F.col("reopened") > 0, F.col("ever_held")).otherwise(
            F.col("holders")
        )
        return phases.withColumn("ambiguous", security_count > 1).drop(
            "holders", "ever_held"
        )

    def outcomes(self, quotes: DataFrame) -> DataFrame:
        """Return the spans in which an id resolves to ``sec_id``, with ``copies`` and ``pass_no``.

        For hot keys (ids with very many gaps), gaps are expanded only for the dates in ``quotes``.
        """
        spans = self._spans.rows
        if self._deferred_holders is None:
            return spans
        quote_dates = quotes.select(*ID, "price_date").distinct()
        gaps = join_covering(
            quote_dates, spans.filter(F.isnull("sec_id")), ID, "price_date"
        )
        day_bounds = {
            "start_date": F.col("price_date"),
            "end_date": F.date_add("price_date", 1),
        }
        daily_spans = self._with_former_holders(gaps.drop(*day_bounds)).withColumns(
            day_bounds
        )
        return spans.dropna(subset="sec_id").unionByName(daily_spans.drop("price_date"))

    @cached_property
    def _spans(self) -> SpanLookup:
        """Lookup of valid mapping spans, plus each id's gaps joined to its expired mappings.

        That join would be quadratic for an id with very many gaps. Its gaps keep a null ``sec_id``,
        and ``_with_former_holders`` later joins only the quotes that fall within them.
        """
        lapsed_ids = self._mappings.filter(_has_lapsed()).select(ID)
        gaps = (
            _build_phases(self._mappings.join(lapsed_ids, ID, "semi"))
            .filter(F.col("reopened") > 0)
            .select(
                *ID,
                F.col("start_date").alias("gap_start"),
                F.col("end_date").alias("gap_end"),
                "retries",
                (F.count("*").over(Window.partitionBy(*ID)) > HOT_KEY_SPANS).alias(
                    "deferred"
                ),
            )
        )
        resolved_gaps = join_covering(
            gaps.filter("NOT deferred"), self._former_holders(), ID, "gap_start"
        )
        deferred_gaps = gaps.filter("deferred").withColumn("copies", F.lit(1))
        reopened = resolved_gaps.unionByName(
            deferred_gaps, allowMissingColumns=True
        ).select(
            *ID,
            F.col("gap_start").alias("start_date"),
            F.col("gap_end").alias("end_date"),
            "sec_id",
            (F.col("copies") * F.col("retries")).alias("copies"),
            F.lit(2).alias("pass_no"),
        )
        return SpanLookup(
            self._holders.withColumn("pass_no", F.lit(1)).unionByName(reopened), ID
        )

    @cached_property
    def _deferred_holders(self) -> SpanLookup | None:
        """Lookup of expired mappings for ids whose gaps have a null ``sec_id``, if any exist."""
        deferred_ids = self._spans.rows.filter(F.isnull("sec_id")).select(ID)
        if not self._spans.has_crowded_keys or deferred_ids.isEmpty():
            return None
        holders = self._former_holders().join(deferred_ids.distinct(), ID)
        renamed = holders.withColumnsRenamed(
            {"sec_id": "former_id", "copies": "former_copies"}
        )
        return SpanLookup(
            renamed.withColumn("deferred", F.lit(True)), [*ID, "deferred"]
        )

    def _with_former_holders(self, matched: DataFrame) -> DataFrame:
        if self._deferred_holders is None:
            return matched
        flagged = matched.withColumn("deferred", F.isnull("sec_id"))
        copies = F.col("copies") * F.coalesce("former_copies", F.lit(1))
        return (
            self._deferred_holders.join(flagged, "price_date", "left")
            .withColumns(
                {"sec_id": F.coalesce("sec_id", "former_id"), "copies": copies}
            )
            .select(matched.columns)
        )

    def _former_holders(self) -> DataFrame:
        """Return the span in which each lapsed mapping can match a retry."""
        valid_to = date_literal(OPEN_END)
        lapsed = self._mappings.filter(_has_lapsed()).withColumn(
            "since", _expired_from()
        )
        if self._latest_only:
            later_ends_window = (
                Window.partitionBy(*ID)
                .orderBy(F.desc("end_date"))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            cutoff_dates = (
                lapsed.groupBy(*ID, "end_date")
                .agg(F.min("since").alias("first"))
                .select(
                    *ID,
                    "end_date",
                    F.min("first").over(later_ends_window).alias("ousted_on"),
                )
            )
            lapsed = lapsed.join(cutoff_dates, [*ID, "end_date"])
            valid_to = F.coalesce("ousted_on", valid_to)
        return lapsed.select(
            *ID,
            F.col("since").alias("start_date"),
            valid_to.alias("end_date"),
            "sec_id",
            "copies",
        )


def _distinct_mappings(mappings: DataFrame) -> DataFrame:
    """Parse and deduplicate mappings with a complete id, adding ``copies`` and ``has_successor``.

    A mapping has a successor if the last start in its security's id history is on or after its end.
    """
    parsed = parse_mappings(mappings)
    last_starts = parsed.groupBy(ID_HISTORY_KEY).agg(
        F.max("start_date").alias("last_start")
    )
    deduplicated = (
        parsed.dropna(subset=ID)
        .groupBy(*SPAN_KEY, "sec_id")
        .agg(F.count("*").alias("copies"))
    )
    has_successor = F.coalesce(F.col("end_date") <= F.col("last_start"), F.lit(False))
    return (
        join_summary(deduplicated, last_starts, ID_HISTORY_KEY, "left")
        .withColumn("has_successor", has_successor)
        .drop("last_start")
    )


def _build_phases(mappings: DataFrame, **extra_layers: DataFrame) -> DataFrame:
    """Build the phases, adding a span count column named after each of ``extra_layers``."""
    start = F.col("start_date")
    end = F.col("end_date")
    has_sec_id = F.col("sec_id").isNotNull()
    max_date = date_literal(MAX_DATE_EXCLUSIVE)

    def make_span(layer_name: Column, valid_from: Column, valid_to: Column) -> Column:
        return F.struct(
            valid_from.alias("start_date"),
            valid_to.alias("end_date"),
            layer_name.alias("layer"),
        )

    base_spans = F.array(
        make_span(F.lit("known"), date_literal(MIN_DATE), max_date),
        make_span(F.when(has_sec_id, "covering").otherwise("blank"), start, end),
        make_span(
            F.lit("expired"),
            F.when(has_sec_id, _expired_from()),
            date_literal(OPEN_END),
        ),
        make_span(F.lit("superseded"), F.when(F.col("has_successor"), end), max_date),
    )
    spans = mappings.select(*ID, F.inline(base_spans), "copies")
    for layer, layer_spans in extra_layers.items():
        layer_cols = {"layer": F.lit(layer), "copies": F.lit(1)}
        spans = spans.unionByName(layer_spans.select(SPAN_KEY).withColumns(layer_cols))

    is_uncovered = F.col("covering") + F.col("blank") == 0
    retries = F.col("blank") + is_uncovered.cast("int")
    is_blocked = (retries > 0) & (F.col("superseded") > 0)
    layers = ["covering", "blank", "expired", "superseded", *extra_layers]
    return count_layers(spans, ID, layers).select(
        *SPAN_KEY,
        "covering",
        retries.alias("retries"),
        is_blocked.alias("blocked"),
        F.when(is_blocked, 0).otherwise(retries * F.col("expired")).alias("reopened"),
        *extra_layers,
    )


def _expired_from() -> Column:
    """Return the later of a mapping's start and end dates, or null if either is null."""
    start = F.col("start_date")
    end = F.col("end_date")
    return F.when(start <= end, end).when(start > end, start)


def _has_lapsed() -> Column:
    """Return whether a mapping with a non-null ``sec_id`` has expired without a successor."""
    has_ended = _expired_from() < date_literal(OPEN_END)
    return F.col("sec_id").isNotNull() & has_ended & ~F.col("has_successor")


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    copies = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return df.withColumn("copies", F.explode(copies)).drop("copies")
