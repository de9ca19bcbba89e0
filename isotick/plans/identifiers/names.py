"""Cross-check id resolution against the security names supplied by the vendor."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.plans.identifiers.mappings import ID
from isotick.plans.identifiers.resolution import IdResolver
from isotick.plans.prices.feed import match_exchanges
from isotick.sources.archive import Archive

MAX_TYPOS = 2


def plain_name(name: Column | str = "sec_name") -> Column:
    """Lowercase a name and remove its spaces, since vendors are inconsistent about both."""
    return F.replace(F.lower(name), F.lit(" "))


def names_match(left_name: Column, right_name: Column) -> Column:
    """Fuzzy-match two names, ignoring case, spaces, typos and a missing last word.

    The edit distance must be at most ``MAX_TYPOS`` and less than half the shorter name's length.
    """

    def drop_last_word(name: Column) -> Column:
        return F.regexp_replace(F.trim(name), r" [^ ]++\z", "")

    def is_fuzzy_match(left: Column, right: Column) -> Column:
        edit_distance = F.levenshtein(left, right, MAX_TYPOS)
        max_edits = (F.least(F.length(left), F.length(right)) - 1) / 2
        return (left == right) | edit_distance.between(0, max_edits)

    pairs = (
        (left_name, right_name),
        (drop_last_word(left_name), right_name),
        (left_name, drop_last_word(right_name)),
    )
    return reduce(
        operator.or_, (is_fuzzy_match(*map(plain_name, pair)) for pair in pairs)
    )


def find_name_mismatches(resolved: DataFrame, securities: DataFrame) -> DataFrame:
    """Return ids that resolve to a security whose name matches none of the vendor's spellings.

    Quotes and securities without a name are ignored.
    """
    group_cols = [*ID, "sec_id", "pass_no"]
    has_name = plain_name() != ""
    listed_names = securities.filter(has_name).select(
        "sec_id", F.col("sec_name").alias("listed_name")
    )
    return (
        resolved.groupBy(*group_cols, "sec_name")
        .count()
        .filter(has_name)
        .join(listed_names, "sec_id")
        .groupBy(*group_cols, "listed_name")
        .agg(
            F.min("sec_name").alias("quoted_name"),
            F.sum("count").alias("quotes"),
            F.bool_or(names_match(F.col("sec_name"), F.col("listed_name"))).alias(
                "agrees"
            ),
        )
        .filter(~F.col("agrees"))
        .drop("agrees")
    )


def resolved_name_mismatches(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report ids whose quotes load under a differently named security, e.g. if wrongly reopened."""
    archive = Archive(spark, archive_dir)
    quotes = match_exchanges(archive["price_feed"], archive["exchanges"])
    resolved = IdResolver(archive["sec_id_external"]).resolve(quotes)
    return find_name_mismatches(resolved, archive["securities"])
