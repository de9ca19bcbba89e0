"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive any executor. The library never deletes them, because the DataFrames it returns
read from them; give the folder a retention rule.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="isotick-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/isotick/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and get size statistics."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_total(
    rows: DataFrame, label: str, expr: Column
) -> tuple[DataFrame, int]:
    """Return the materialized ``rows`` and the sum of ``expr``, computed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.sum(expr).alias("total")), label
    )
    return materialized_df, observation.get["total"] or 0


def total(rows: DataFrame, expr: Column) -> int:
    """Sum ``expr`` over all rows in a single stage."""
    observation = Observation()
    force_evaluation(rows.observe(observation, F.sum(expr).alias("total")))
    return observation.get["total"] or 0


def force_evaluation(rows: DataFrame) -> None:
    """Fully evaluate ``rows`` by writing to the ``noop`` sink."""
    rows.write.save(format="noop", mode="overwrite")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
