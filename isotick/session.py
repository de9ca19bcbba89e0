"""Spark session builder and configuration helpers."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
TUNING_CONFIG = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would mask skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative jobs and micro-batches reuse more generated classes than the 100 cached by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "isotick") -> SparkSession.Builder:
    """Return a tuned builder. Master, memory and parallelism are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=TUNING_CONFIG)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def get_config_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``256k`` or ``10MB``, in bytes."""
    number, unit = re.match(
        r"\s*(-?[0-9]+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** ("bkmgtp".index(unit or "b"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Estimate task concurrency, with shuffle partitions as a floor in case executors are pending."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
