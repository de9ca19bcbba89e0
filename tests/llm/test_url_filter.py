import random
import re

import pytest
from pyspark.sql import functions as F

from isotick.llm.ordering import with_running_aggregate
from isotick.llm.queries import URL_RULES
from isotick.llm.url_filter import apply_url_rules
from tests.building import make_df
from tests.llm.corpora import COLLIDING_COLUMNS, to_multiset, preserves_extra_columns

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def reference_classify_url(url: str | None, rules: list[tuple]) -> tuple:
    without_scheme = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", without_scheme).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_applies_longest_matching_rule(spark):
    expected = {
        "https://M.Example.org/es/x?a=/#b": (
            "m.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/1": (
            "example.org",
            "/en/1",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.com/de/a://b": ("É.com", "/de/a://b", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_df(spark, enumerate(expected), PAGES_SCHEMA)
    pages_df = pages_df.select(
        "*", *(F.lit(name).alias(name) for name in [*COLLIDING_COLUMNS, "host", "rule"])
    )
    classified_df = apply_url_rules(pages_df, spark.sql(URL_RULES))
    actual = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert {row.url: row[1:] for row in actual} == expected
    assert preserves_extra_columns(classified_df)


@pytest.mark.usefixtures("without_broadcasts")
def test_deeply_nested_rules_match_reference_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "7")
    rng = random.Random(2)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "".join(["/", *rng.choices("ab/\U0010ffff", k=4)][: rng.randint(0, 5)])

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [f"http://{random_host()}{random_path()}" for _ in range(1000)] + [
        "http://a.a/a"
    ] * 500
    urls.append("http://" + "a." * 20_000 + "ab/" + "a" * 20_000)
    rows = [(index % 900 or None, url) for index, url in enumerate(urls)]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("a", "/aaaaaaaa", None)]
    classified_df = apply_url_rules(
        make_df(spark, rows, PAGES_SCHEMA),
        make_df(spark, rules + invalid_rules, RULES_SCHEMA),
    )
    assert to_multiset(classified_df) == to_multiset(
        (*row, *reference_classify_url(row[1], rules)) for row in rows
    )


def test_handles_empty_rules_or_pages(spark):
    pages_df = make_df(spark, [(1, "http://a/")], PAGES_SCHEMA)
    empty_rules_df = make_df(spark, [], RULES_SCHEMA)
    assert apply_url_rules(pages_df, empty_rules_df, default="block").first()[-2:] == (
        None,
        "block",
    )
    assert apply_url_rules(pages_df.limit(0), spark.sql(URL_RULES)).isEmpty()


def test_running_aggregate_accumulates_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals_df = with_running_aggregate(
        spark.range(100).withColumn("n", F.col("id")), ["id"], "n", F.sum
    )
    assert to_multiset(totals_df) == to_multiset(
        (n, n * (n + 1) // 2) for n in range(100)
    )
