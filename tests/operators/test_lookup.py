import pytest
from pyspark.sql import functions as F

from isotick.operators.lookup import BROADCAST_SETTING, Lookup
from tests.building import make_df
from tests.comparing import assert_same_rows, get_query_plan

FACT_ROWS = 12_000


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows share one key, and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 499 END AS key"
    return spark.range(FACT_ROWS, numPartitions=12).selectExpr(key_expr)


@pytest.fixture
def names(spark):
    rows = [
        *((key, f"name {key}") for key in range(400)),
        (0, "again"),
        (None, "nobody"),
    ]
    return make_df(spark, rows, "key bigint, name string")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_matches_unsalted_join(facts, names, how):
    salted = Lookup(names, ["key"]).join(facts, how)
    assert_same_rows(salted, facts.join(names, "key", how).collect())


def test_small_table_is_joined_without_shuffle(facts, names):
    joined = Lookup(names, ["key"]).join(facts)
    assert "hashpartitioning" not in get_query_plan(joined)
    assert_same_rows(joined, facts.join(names, "key").collect())


def test_table_over_broadcast_size_limit_is_salted(spark, facts, configure):
    configure(BROADCAST_SETTING, "10000")
    oversized_df = make_df(spark, [(0, "x" * 20_000)], "key bigint, name string")
    assert "_salt" in get_query_plan(Lookup(oversized_df, ["key"]).join(facts))


@pytest.mark.parametrize(
    "value", ["struct(name)", "array(name, NULL)", "array(struct(name))"]
)
def test_size_estimate_includes_nested_values(spark, facts, configure, value):
    configure(BROADCAST_SETTING, "10000")
    for length, is_salted in ((20, False), (20_000, True)):
        df = make_df(spark, [(0, "x" * length)], "key bigint, name string")
        lookup = Lookup(df.selectExpr("key", f"{value} AS nested"), ["key"])
        assert ("_salt" in get_query_plan(lookup.join(facts))) == is_salted


def test_only_tiny_tables_are_broadcast_when_auto_broadcast_is_off(
    spark, facts, names, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "_salt" not in get_query_plan(Lookup(names, ["key"]).join(facts))
    assert "_salt" in get_query_plan(
        Lookup(spark.range(10_000).toDF("key"), ["key"]).join(facts)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_keys_are_distributed_across_partitions(facts, names, configure):
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.adaptive.enabled", "false")
    joined = Lookup(names.filter("name != 'again'"), ["key"]).join(facts, "left")
    sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == FACT_ROWS
    assert max(sizes) < FACT_ROWS / 5


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_in_single_partition_is_salted_by_another_column(
    spark, names, configure
):
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.adaptive.enabled", "false")
    facts = spark.range(FACT_ROWS, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 1, id) AS key", "id"
    )
    joined = Lookup(names, ["key"]).join(facts, "left", spread_by=["id"])
    sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == FACT_ROWS
    assert max(sizes) < FACT_ROWS / 5
