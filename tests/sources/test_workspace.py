from datetime import timedelta
from unittest.mock import Mock

import pytest

from isotick.sources.deliveries import build_delivery_filters
from isotick.sources.workspace import materialize, get_checkpoint_folder
from tests.building import NOON, make_df


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


@pytest.mark.parametrize(
    ("hours", "sizes"),
    [([0, 0, 1, 3, 3, 9], [3, 2, 1]), ([5, 5], [0, 0, 2]), ([], [0])],
)
def test_delivery_filters_match_each_row_exactly_once(spark, hours, sizes):
    rows = [(NOON + timedelta(hours=hour),) for hour in hours]
    feed = make_df(spark, rows, "received_at timestamp_ntz")
    assert [
        feed.filter(predicate).count()
        for predicate in build_delivery_filters(feed, count=3)
    ] == sizes
