"""Test that a salted join returns the same rows after an executor's shuffle files are lost.

A local session becomes unusable soon after losing these files, so the join runs in a subprocess.
"""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

from isotick.operators.lookup import BROADCAST_SETTING, Lookup
from isotick.session import session_builder
from tests.comparing import assert_same_rows


def join_before_and_after_the_loss(folder: Path) -> tuple[list, list]:
    spark_conf = {
        "spark.master": "local[4]",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_SETTING: "-1",
    }
    with session_builder().config(map=spark_conf).getOrCreate() as spark:
        facts = spark.range(12_000, numPartitions=12).selectExpr(
            "if(id % 3 = 0, 0, id % 499) key"
        )
        names = spark.range(499).selectExpr("id AS key", "string(id) AS name")
        joined = Lookup(names, ["key"]).join(facts)
        before = joined.collect()
        shuffle_files = list((folder / "executor").rglob("shuffle_*"))
        assert shuffle_files
        for file in shuffle_files:
            file.unlink(missing_ok=True)
        return before, joined.collect()


def test_salted_join_recovers_from_lost_shuffle_files(tmp_path, monkeypatch):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", f"{tmp_path}/executor")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        before, after = pool.submit(join_before_and_after_the_loss, tmp_path).result()
    assert len(before) == 12_000
    assert_same_rows(after, before)
