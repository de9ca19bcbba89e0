import pytest
from pyspark.sql import functions as F

from isotick.operators.partitioning import partition_by_key
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("row_count", [10_000, 50_000])
def test_partition_size_stays_bounded_as_table_grows(spark, row_count):
    regular_df, _ = partition_by_key(spark.range(row_count), ["id"], rows_per_task=2000)
    partition_sizes = regular_df.groupBy(F.spark_partition_id()).count()
    assert 0 < partition_sizes.agg(F.max("count")).first()[0] < 2400


def test_isolates_all_rows_of_hot_keys(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    regular_df, hot_df = partition_by_key(
        spark.range(12_000).selectExpr(key_expr), ["key"]
    )
    assert_same_rows(regular_df, [(key,) for key in range(1, 12_000, 3)])
    assert_same_rows(hot_df, [(0,), (None,)] * 4000)
