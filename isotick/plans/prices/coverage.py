"""Completeness checks for missing IDs per delivery, days per exchange and prices per security."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotick.operators.lookup import Lookup
from isotick.plans.prices.feed import SERIES_KEY, with_parsed_date
from isotick.sources.archive import Archive
from isotick.sources.workspace import materialize

EXCHANGE_DAY_KEY = ["exchange_name", "price_date"]
SATURDAY = 5

FULL_DAY_RATIO = 0.8
SPARSE_DAY_RATIO = 0.2
RECENT_DAYS = 10
# After a longer gap, an exchange name is treated as reactivated and the gap is not marked missing.
MAX_GAP_DAYS = 92


def measure_completeness(feed: DataFrame) -> DataFrame:
    """Return the ``status``, ID count and ID churn for each exchange name and date.

    ``added_ids`` and ``dropped_ids`` are relative to ``baseline_date``, the previous ``full`` day.
    They are null when there is no baseline and on ``stray`` days, which do not count as deliveries.
    """
    ids = with_parsed_date(feed.select(*SERIES_KEY, "price_date")).dropna().distinct()
    ids = materialize(ids, "quoted-ids")
    is_new_id = F.col("price_date") == F.min("price_date").over(
        Window.partitionBy(*SERIES_KEY)
    )
    counts = F.count("*").alias("quoted_ids"), F.count_if("is_debut").alias("debuts")
    days = _classify_days(
        ids.withColumn("is_debut", is_new_id).groupBy(EXCHANGE_DAY_KEY).agg(*counts)
    )
    days = Lookup.stored(days, EXCHANGE_DAY_KEY, "feed-days")
    baseline = ids.withColumnRenamed("price_date", "baseline_date")
    retained = (
        days.join(ids)
        .join(baseline, baseline.columns, "semi")
        .groupBy(EXCHANGE_DAY_KEY)
        .count()
    )
    retained_count = F.when(F.col("baseline_date").isNotNull(), F.zeroifnull("count"))
    return days.rows.join(retained, EXCHANGE_DAY_KEY, "left").select(
        *EXCHANGE_DAY_KEY,
        "status",
        "quoted_ids",
        "baseline_date",
        (F.col("quoted_ids") - retained_count).alias("added_ids"),
        (F.col("baseline_ids") - retained_count).alias("dropped_ids"),
    )


def _classify_days(days: DataFrame) -> DataFrame:
    """Assign each day a ``status`` and baseline, and add rows for ``missing`` weekdays.

    A day is ``cut`` if its ID count is below ``FULL_DAY_RATIO`` times the trailing median.
    """
    day = F.col("price_date")
    n_ids = F.col("quoted_ids")
    date_window = Window.partitionBy("exchange_name", "is_stray").orderBy(day)
    median_ids = F.percentile(n_ids, 0.5).over(
        date_window.rowsBetween(-RECENT_DAYS, -1)
    )
    status = F.when(F.col("is_stray"), "stray").when(
        n_ids < FULL_DAY_RATIO * median_ids, "cut"
    )
    gap_days = F.datediff(F.lead(day).over(date_window), day)
    skipped = F.when(
        ~F.col("is_stray") & (gap_days <= MAX_GAP_DAYS), gap_days - 1
    ).otherwise(0)
    is_quoted = F.col("step") == 0
    full_day = F.when(F.col("status") == "full", F.struct(day, n_ids))
    baseline = F.max(full_day).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _flag_outlier_days(days)
        .withColumns({"status": status.otherwise("full"), "skipped": skipped})
        .withColumn("step", F.explode(F.sequence(F.lit(0), "skipped")))
        .withColumn("price_date", F.date_add(day, "step"))
        .filter(is_quoted | (F.weekday(day) < SATURDAY))
        .withColumn("quoted_ids", F.when(is_quoted, n_ids).otherwise(0))
        .withColumn("status", F.when(is_quoted, F.col("status")).otherwise("missing"))
        .select(
            *EXCHANGE_DAY_KEY,
            "status",
            n_ids,
            baseline["price_date"],
            baseline["quoted_ids"],
        )
        .toDF(
            *EXCHANGE_DAY_KEY, "status", "quoted_ids", "baseline_date", "baseline_ids"
        )
    )


def _flag_outlier_days(days: DataFrame) -> DataFrame:
    """Set ``is_stray`` on sparse weekend days, sparse days before a feed starts and isolated days.

    An exchange name whose IDs rarely recur is treated as a misspelling, so all its days are flagged.
    """
    day = F.col("price_date")
    n_ids = F.col("quoted_ids")
    exchange_window = Window.partitionBy("exchange_name")
    date_window = exchange_window.orderBy(F.unix_date(day))
    nearby = date_window.rangeBetween(-RECENT_DAYS, RECENT_DAYS)
    is_sparse_weekend = (F.weekday(day) >= SATURDAY) & (
        2 * n_ids < F.max(n_ids).over(nearby)
    )
    lookahead = date_window.rangeBetween(0, MAX_GAP_DAYS)
    is_pre_start = F.max(n_ids).over(date_window) < SPARSE_DAY_RATIO * F.max(
        n_ids
    ).over(lookahead)
    other_days = F.count("*").over(exchange_window) - 1
    is_isolated = (F.count("*").over(nearby) == 1) & (other_days > 0)
    repeats_per_id = (
        F.sum(n_ids).over(exchange_window) / F.sum("debuts").over(exchange_window) - 1
    )
    is_misspelt = repeats_per_id < F.least(other_days / RECENT_DAYS, F.lit(1))
    return days.withColumn(
        "is_stray", is_sparse_weekend | is_pre_start | is_isolated | is_misspelt
    )


def find_exchange_closures(prices: DataFrame) -> DataFrame:
    """Return weekdays with no prices between each exchange's first and last price date."""
    day = F.col("price_date")
    next_day = F.lead(day).over(Window.partitionBy("exchange_id").orderBy(day))
    gap_offsets = F.sequence(F.lit(1), F.datediff("reopened_on", day) - 1)
    return (
        prices.select("exchange_id", day)
        .distinct()
        .withColumn("reopened_on", next_day)
        .filter(F.datediff("reopened_on", day) > 1)
        .withColumn("step", F.explode(gap_offsets))
        .select(
            "exchange_id", F.date_add(day, "step").alias("closed_on"), "reopened_on"
        )
        .filter(F.weekday("closed_on") < SATURDAY)
    )


def reconcile_securities(
    securities: DataFrame, mappings: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return every security found in any input table, with the first matching ``status``.

    The status is ``unlisted`` if it is not in ``securities``, ``unmapped`` if no ID maps to it,
    ``unquoted`` if it has no prices, and ``covered`` otherwise.
    """
    mapping_counts = (
        mappings.filter(F.col("sec_id").isNotNull())
        .groupBy("sec_id")
        .agg(F.count("*").alias("mapping_rows"))
    )
    price_stats = prices.groupBy("sec_id").agg(
        F.count("*").alias("price_rows"), F.max("price_date").alias("last_date")
    )
    status = (
        F.when(F.isnull("is_listed"), "unlisted")
        .when(F.isnull("mapping_rows"), "unmapped")
        .when(F.isnull("price_rows"), "unquoted")
        .otherwise("covered")
    )
    return (
        securities.select("sec_id", F.lit(True).alias("is_listed"))
        .join(mapping_counts, "sec_id", "full")
        .join(price_stats, "sec_id", "full")
        .select(
            "sec_id", status.alias("status"), "mapping_rows", "price_rows", "last_date"
        )
        .fillna(0, ["mapping_rows", "price_rows"])
    )


def feed_completeness(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Mark each exchange name's days full, cut, missing or stray; diff against the last full day."""
    return measure_completeness(Archive(spark, archive_dir)["price_feed"])


def exchange_closures(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return weekdays on which an exchange has no prices, due to a holiday or a lost delivery."""
    return find_exchange_closures(Archive(spark, archive_dir)["price_history"])


def security_coverage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile securities with mappings and prices to flag unlisted, unmapped or unquoted ones."""
    archive = Archive(spark, archive_dir)
    tables = ("securities", "sec_id_external", "price_history")
    return reconcile_securities(*(archive[table] for table in tables))
