"""Helpers for running Python functions in Spark tasks on size-limited Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Spark's default suits narrow rows; a batch of full documents expands severalfold in worker memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
OUTPUT_ROWS = 2048


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and add the library to local workers' PYTHONPATH.

    On a cluster, install the library on the executors or ship it with ``--py-files``.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    if spark.sparkContext.master.startswith("local"):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            _package_parent(),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


def _package_parent() -> str:
    return str(Path(__file__).resolve().parents[2])


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a vectorized UDF that calls ``func`` with one Arrow array per input column."""
    prepare_workers(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(apply, return_type)


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with each row's values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(_column_to_list, columns))), arrow_type)

    return make_batch_udf(apply, return_type)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes and yields rows as tuples."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*map(_column_to_list, batch.columns))
        )
        output_rows = iter(func(input_rows))
        while chunk := list(islice(output_rows, OUTPUT_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow column to a list, with array values as NumPy views, not Python lists."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_pylist()
    bounds = zip(column.is_valid().to_pylist(), offsets, offsets[1:])
    return [values[start:end] if is_valid else None for is_valid, start, end in bounds]
