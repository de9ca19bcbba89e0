"""Finding and removing level shifts, such as a moved mast or a new thermometer leave behind.

Each month is compared with the same month a year earlier, which cancels the seasons and the
station's own level. Taking away the median change at its neighbours cancels the weather, and
outvotes a neighbour that has a shift itself. What remains is noise, except in the twelve months
after a shift, where it equals the shift. A record thus needs about a year on either side of a
shift to show it, and two shifts within a year are seen as one.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotick.functions.dates import MIN_DATE, date_literal
from isotick.functions.numbers import clamp, is_finite
from isotick.operators.lookup import Lookup
from isotick.operators.point_in_time import SpanLookup
from isotick.operators.spatial import nearest_neighbours
from isotick.plans.weather.geography import get_station_locations
from isotick.plans.weather.series import (
    station_date_window,
    station_days,
    aggregate_station_months,
)
from isotick.plans.weather.stations import parse_stations
from isotick.sources.archive import Archive
from isotick.sources.workspace import materialize

# Of the nearest stations with a long record, those that share the weather best act as witnesses.
NUM_NEIGHBOURS = 12
MAX_REFERENCE_STATIONS = 5
MIN_RECORD_MONTHS = 12
MIN_CORRELATION = 0.7

# Fewer witnesses than this cannot outvote a shift of their own.
MIN_REFERENCE_STATIONS = 3

# A shift counts from this many degrees, standard errors and months of evidence.
MIN_SHIFT = 1.5
MIN_SCORE = 6.0
MIN_EVIDENCE_MONTHS = 8

# The exact day is sought this many days on either side of the month in which a shift was found.
SEARCH_DAYS = 92


class LevelShiftResult(NamedTuple):
    """Each shift with its first day, degrees and standard errors; and the stations checked."""

    shifts: DataFrame
    checked: DataFrame


def find_level_shifts(days: DataFrame, stations: DataFrame) -> LevelShiftResult:
    """Check every station that shares a long record, and the weather, with a neighbour.

    ``days`` is read several times and should be a stored table.
    """
    months = aggregate_station_months(days).select(
        "station_name",
        F.col("month_start").alias("obs_date"),
        F.col("mean_temp").alias("value"),
    )
    changes = materialize(_compute_year_over_year_changes(months), "yearly-changes")
    witnesses = materialize(_select_reference_stations(changes, stations), "witnesses")
    unexplained = _compute_residuals(changes, changes, witnesses)
    record = months.join(unexplained, ["station_name", "obs_date"], "left")
    shifts = _estimate_shift_dates(
        materialize(_find_shift_months(record), "shift-months"), days, witnesses
    )
    return LevelShiftResult(shifts, witnesses.select("station_name").distinct())


def adjust_days(days: DataFrame, shifts: DataFrame) -> DataFrame:
    """Bring every day to the level at which its station measures now.

    A day's ``adjustment`` is the sum of the shifts after it, so new readings never need one.
    """
    latest_first = Window.partitionBy("station_name").orderBy(F.desc("shift_date"))
    earlier_shift = F.lead("shift_date").over(latest_first)
    eras = shifts.select(
        "station_name",
        F.coalesce(earlier_shift, date_literal(MIN_DATE)).alias("start_date"),
        F.col("shift_date").alias("end_date"),
        F.sum("shift").over(latest_first).alias("adjustment"),
    )
    return (
        SpanLookup(eras, ["station_name"])
        .join(days, "obs_date", "left")
        .fillna(0.0, "adjustment")
        .withColumn("adjusted_temp", F.col("temperature") + F.col("adjustment"))
    )


def _compute_year_over_year_changes(series: DataFrame) -> DataFrame:
    """The ``change`` of each ``value`` on the same date of the year before."""
    same_date = Window.partitionBy(
        "station_name", F.month("obs_date"), F.day("obs_date")
    )
    year_before = F.max("value").over(
        same_date.orderBy(F.year("obs_date")).rangeBetween(-1, -1)
    )
    change = (F.col("value") - year_before).alias("change")
    return series.select("station_name", "obs_date", change).dropna()


def _join_reference_changes(
    own: DataFrame, changes: DataFrame, witnesses: DataFrame
) -> DataFrame:
    theirs = changes.toDF("witness", "obs_date", "witness_change")
    return own.join(witnesses, "station_name").join(theirs, ["witness", "obs_date"])


def _select_reference_stations(changes: DataFrame, stations: DataFrame) -> DataFrame:
    """Kinship is judged on the steps from month to month, of which a shift spoils only two."""
    records = (
        changes.groupBy("station_name")
        .count()
        .filter(F.col("count") >= MIN_RECORD_MONTHS)
    )
    nearby = nearest_neighbours(
        get_station_locations(stations.join(records, "station_name", "semi")),
        NUM_NEIGHBOURS,
    )
    nearby = nearby.select("name", "neighbour").toDF("station_name", "witness")
    steps = changes.withColumn(
        "change", F.col("change") - F.lag("change").over(station_date_window())
    )
    steps = steps.dropna()
    spreads = F.stddev_pop("change") * F.stddev_pop("witness_change")
    correlation = F.try_divide(F.covar_pop("change", "witness_change"), spreads)
    best_first = Window.partitionBy("station_name").orderBy(
        F.desc("correlation"), "witness"
    )
    return (
        _join_reference_changes(steps, steps, nearby)
        .groupBy("station_name", "witness")
        .agg(F.round(correlation, 6).alias("correlation"), F.count("*").alias("months"))
        .filter(F.col("months") >= MIN_RECORD_MONTHS)
        .filter(F.col("correlation").between(MIN_CORRELATION, 1))
        .withColumn("place", F.row_number().over(best_first))
        .filter(F.col("place") <= MAX_REFERENCE_STATIONS)
        .select("station_name", "witness")
    )


def _compute_residuals(
    own: DataFrame, changes: DataFrame, witnesses: DataFrame
) -> DataFrame:
    """The ``excess`` of each change in ``own`` over the median of at most ``WITNESSES`` others."""
    return (
        _join_reference_changes(own, changes, witnesses)
        .groupBy(own.columns)
        .agg(
            F.median("witness_change").alias("weather"), F.count("*").alias("witnesses")
        )
        .withColumn("excess", F.col("change") - F.col("weather"))
    )


def _find_shift_months(record: DataFrame) -> DataFrame:
    """The months that start a year of large and steady excess, the strongest within any year.

    Without a quorum of witnesses, the station is blamed only if it moved more than they did.
    """
    by_month = Window.partitionBy("station_name").orderBy("month_no")
    year_ahead = by_month.rangeBetween(0, 11)
    strength = F.abs("shift") * F.sqrt("months")
    ranking = F.struct(strength.alias("strength"), "obs_date")
    moved, witnesses_moved = (
        F.abs(F.avg(name).over(year_ahead)) for name in ("change", "weather")
    )
    has_quorum = F.min("witnesses").over(year_ahead) >= MIN_REFERENCE_STATIONS
    return (
        record.withColumn("month_no", F.year("obs_date") * 12 + F.month("obs_date"))
        .withColumns(
            {
                "shift": F.avg("excess").over(year_ahead),
                "scatter": F.stddev_samp("excess").over(year_ahead),
                "months": F.count("excess").over(year_ahead),
                "to_blame": has_quorum | (moved > witnesses_moved),
            }
        )
        .withColumn("score", strength / F.greatest("scatter", F.lit(0.1)))
        .filter(
            (F.col("months") >= MIN_EVIDENCE_MONTHS) & (F.abs("shift") >= MIN_SHIFT)
        )
        .filter((F.col("score") >= MIN_SCORE) & is_finite(F.col("score")))
        .withColumn("best", F.max(ranking).over(by_month.rangeBetween(-11, 11)))
        .filter((F.col("obs_date") == F.col("best.obs_date")) & F.col("to_blame"))
        .select(
            "station_name", F.col("obs_date").alias("shift_month"), "shift", "score"
        )
    )


def _estimate_shift_dates(
    shifts: DataFrame, days: DataFrame, witnesses: DataFrame
) -> DataFrame:
    """Pin each shift to the day from which the daily excess fits it better than it fits 0."""
    shift_columns = shifts.columns
    involved = shifts.join(witnesses, "station_name").select(
        F.explode(F.array("station_name", "witness")).alias("station_name")
    )
    series = days.join(involved, "station_name", "semi").withColumnRenamed(
        "temperature", "value"
    )
    changes = materialize(_compute_year_over_year_changes(series), "daily-changes")
    around = shifts.join(changes, "station_name").filter(
        F.abs(F.datediff("obs_date", "shift_month")) <= SEARCH_DAYS
    )
    from_then_on = Window.partitionBy("station_name", "shift_month").orderBy(
        F.desc("obs_date")
    )
    best_days = (
        _compute_residuals(around, changes, witnesses)
        .withColumn("fit", F.sum(_shift_evidence_score()).over(from_then_on))
        .groupBy(shift_columns)
        .agg(F.max(F.struct("fit", "obs_date"))["obs_date"].alias("best_day"))
    )
    return shifts.join(best_days, shift_columns, "left").select(
        "station_name",
        F.coalesce("best_day", "shift_month").alias("shift_date"),
        F.round("shift", 2).alias("shift"),
        F.round("score", 1).alias("score"),
    )


def _shift_evidence_score() -> Column:
    """How far a day's excess speaks for the shift, limited so that a spike cannot decide."""
    return clamp(F.col("excess") / F.col("shift") - 0.5, -2.0, 2.0)


def station_level_shifts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """When and by how much stations began to measure differently from their neighbours."""
    archive = Archive(spark, archive_dir)
    days = materialize(station_days(archive["observations"]), "station-days")
    return find_level_shifts(days, parse_stations(archive["station_lines"])).shifts


def station_homogenise(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every station-day with its level shifts taken out, so that years can be compared.

    Where ``checked`` is false the station had no witness, so its adjustment of 0 proves nothing.
    """
    archive = Archive(spark, archive_dir)
    days = materialize(station_days(archive["observations"]), "station-days")
    shifts, checked = find_level_shifts(days, parse_stations(archive["station_lines"]))
    marks = Lookup(checked.withColumn("checked", F.lit(True)), ["station_name"])
    return adjust_days(
        marks.join(days, "left").fillna(False, "checked"), shifts
    ).select(*days.columns, "adjustment", "adjusted_temp", "checked")
