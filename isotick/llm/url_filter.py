"""Match URLs against an allow/block list of any size using a sort-merge range join.

With its host reversed, a rule is a prefix of the keys it matches and so covers an interval of the
sorted keys. Any two intervals are disjoint or nested, so rules and URLs can be sorted together and
matched in one sweep. Neither side is broadcast, and a hot host is spread across range partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.llm.arrays import bind_once
from isotick.llm.corpus import ascii_lower, null_to_empty, unpack_row
from isotick.llm.ordering import with_running_aggregate
from isotick.operators.lookup import Lookup
from isotick.sources.workspace import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in valid UTF-8, so it sorts after anything that can follow a prefix.
_UPPER_BOUND_SUFFIX = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url`` in ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, then
    the one with more host labels, then ``block`` over ``allow``. Rules without a host or verdict
    are ignored, and a null path matches every path.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks
    ``://`` gets an empty host and path. All rows are preserved, and existing columns with any of
    the four output names are overwritten.
    """
    rules = materialize(_normalize_rules(rules), "url-rules")
    url = null_to_empty("url")
    parsed_pages = pages.select(
        F.struct("*").alias("row"),
        ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    matches = materialize(
        _match_rules(parsed_pages.select("host", "path").distinct(), rules),
        "url-winners",
    )
    return unpack_row(
        Lookup(matches, ["host", "path"]).join(parsed_pages, "left"),
        {name: F.col(name) for name in ("host", "path", "rule")}
        | {"verdict": F.coalesce("verdict", F.lit(default))},
    )


def _reversed_host_labels(host_col: str) -> Column:
    """Split a host into labels, starting with the top-level domain."""
    return F.reverse(F.split(host_col, r"\."))


def _sort_key(labels: Column, path_col: str) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), path_col).cast("binary")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate to one ``rule`` struct per ``key``. Larger structs take precedence."""
    rule_text = F.concat("host", "path")
    rule = F.struct(
        F.length(rule_text).alias("length"),
        F.size(_reversed_host_labels("host")).alias("n_labels"),
        rule_text.alias("rule"),
        "verdict",
    )
    return (
        rules.select(
            ascii_lower(F.col("host")).alias("host"), null_to_empty("path"), "verdict"
        )
        .toDF("host", "path", "verdict")
        .filter((F.col("host") != "") & F.col("verdict").isNotNull())
        .groupBy(_sort_key(_reversed_host_labels("host"), "path").alias("key"))
        .agg(F.max(rule).alias("rule"))
    )


def _find_active_rules(rules: DataFrame) -> DataFrame:
    """Return the innermost active ``rule`` at each ``key`` where it changes.

    Open intervals form a stack: a start pushes its rule and an end pops it, so a running sum gives
    the stack height. The active rule is the one most recently pushed at that height.
    """
    start_events = rules.select("key", "rule", F.lit(1).alias("height"))
    end_events = rules.select(
        F.concat("key", F.lit(_UPPER_BOUND_SUFFIX)).alias("key"),
        F.lit(-1).alias("height"),
    )
    events = with_running_aggregate(
        start_events.unionByName(end_events, allowMissingColumns=True),
        ["key"],
        "height",
        F.sum,
    )
    stack_entry = F.when(F.col("rule").isNotNull(), F.struct("height", "key", "rule"))
    active_rules = with_running_aggregate(
        events.withColumn("top", stack_entry), ["height", "key"], "top", F.max
    )
    return active_rules.select("key", "top.rule")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and ``verdict`` for each matched ``host`` and ``path``.

    Each URL is exploded into one probe key per domain level, up to the maximum depth of the rules.
    """
    max_depth = rules.agg(F.max("rule.n_labels")).first()[0] or 1

    def build_domain_keys(labels: Column) -> Column:
        depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_depth)))
        return F.transform(
            depths, lambda n_labels: _sort_key(F.slice(labels, 1, n_labels), "path")
        )

    probes = urls.withColumn(
        "key", F.explode(bind_once(_reversed_host_labels("host"), build_domain_keys))
    )
    boundaries = _find_active_rules(rules).select(
        "key", F.struct("key", "rule").alias("top")
    )
    # Boundary rows have a null host, so they sort before probes with the same key.
    merged = boundaries.unionByName(probes, allowMissingColumns=True)
    return (
        with_running_aggregate(merged, ["key", "host"], "top", F.max)
        .filter(F.col("top.rule").isNotNull())
        .groupBy("host", "path")
        .agg(F.max("top.rule").alias("winner"))
        .filter(F.col("host").isNotNull())
        .select("host", "path", "winner.rule", "winner.verdict")
    )
