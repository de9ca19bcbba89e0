"""Read text files, and read and write tables in CSV, JSON or any other format Spark supports."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from isotick.operators.once import with_columns_once
from isotick.session import get_parallelism
from isotick.sources import csv_records
from isotick.sources.schemas import FEEDS, column_names, to_camel_case_schema
from isotick.sources.workspace import force_evaluation

# Spark's built-in formats. The text formats can contain malformed records.
TEXT_FORMATS = ("csv", "json")
FILE_FORMATS = (*TEXT_FORMATS, "parquet", "orc")

# By default, Spark truncates timestamps to milliseconds when writing text formats.
_EXACT_TIMESTAMPS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_WRITE_OPTIONS = {
    # Readers strip a byte order mark (BOM) at the start of a file. Setting it as the comment
    # character forces the writer to quote a row's first value if it starts with a BOM.
    "csv": {
        **csv_records.DIALECT,
        **_EXACT_TIMESTAMPS,
        "comment": "\N{BYTE ORDER MARK}",
    },
    "json": _EXACT_TIMESTAMPS,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into a DataFrame with one ``line`` per row."""
    return spark.read.text(path).toDF("line")


def read_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: str,
    file_format: str,
    *,
    camel_case: bool = False,
    one_line_rows: bool = False,
    multi_line_rows: bool = False,
    backslash_quotes: bool = False,
) -> DataFrame:
    """Read all records, capturing the raw text of invalid ones in the ``malformed`` column.

    The keyword-only arguments are the *style* options. Set ``camel_case`` if the files use camelCase
    column names, and ``backslash_quotes`` if CSV quotes are backslash-escaped instead of doubled.
    CSV is read as one record per line, keeping files splittable, unless ``multi_line_rows`` is set.
    The vendor feed has free-text names, so it is read as multiline unless ``one_line_rows`` is set.
    """
    file_schema = to_camel_case_schema(schema) if camel_case else schema
    if file_format.lower() == "csv":
        is_feed = schema in FEEDS
        read_csv = csv_records.read_one_line_records
        if multi_line_rows or (is_feed and not one_line_rows):
            read_csv = csv_records.read_multi_line_records
        field_counts = [
            len(column_names(feed_schema)) for feed_schema in FEEDS if is_feed
        ]
        escape = "\\" if backslash_quotes else '"'
        df = read_csv(
            reader, path, StructType.fromDDL(file_schema), escape, field_counts
        )
    elif file_format.lower() == "json":
        reader = reader.schema(f"{file_schema}, malformed string")
        df = reader.json(path, columnNameOfCorruptRecord="malformed")
    else:
        df = reader.schema(file_schema).format(file_format).load(path)
        df = df.withColumn("malformed", F.lit(None).cast("string"))
    return df.select(*column_names(file_schema), "malformed").toDF(
        *column_names(schema), "malformed"
    )


def read_table(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **style: bool,
) -> DataFrame:
    """Read files with an explicit schema, using a fresh ``spark.read`` or ``spark.readStream``.

    A malformed record raises an error when the DataFrame is evaluated; only blank lines are skipped.
    """
    df = read_records(reader, path, schema, file_format, **style)
    if file_format.lower() not in TEXT_FORMATS:
        return df.drop("malformed")
    raw, (first_col, *other_cols) = F.col("malformed"), column_names(schema)
    message = F.concat(F.lit(f"malformed record in {path}: "), F.left(raw, F.lit(200)))
    validated = {
        first_col: F.when(raw.isNull(), F.col(first_col)).otherwise(
            F.raise_error(message)
        )
    }
    # Block predicate pushdown so later filters cannot drop a malformed record before validation.
    return with_columns_once(
        df.filter(~F.trim(raw).eqNullSafe("")),
        validated | {name: F.col(name) for name in other_cols},
    ).drop("malformed")


def make_table_reader(
    spark: SparkSession, file_format: str, *, check_first: bool = False, **style: bool
) -> Callable[[str, str], DataFrame]:
    """Return a ``read_table`` wrapper that takes a path and schema, for use on all job inputs.

    ``check_first`` validates eagerly, so malformed records fail before any output is overwritten.
    """

    def read(path: str, schema: str) -> DataFrame:
        df = read_table(spark.read, path, schema, file_format, **style)
        if check_first and file_format.lower() in TEXT_FORMATS:
            force_evaluation(df)
        return df

    return read


def require_received_at(df: DataFrame) -> DataFrame:
    """Fail on a null ``received_at``, for jobs that depend on arrival order."""
    error = F.raise_error(
        "a row lacks received_at, which this job needs to order corrections"
    )
    return with_columns_once(df, {"received_at": F.coalesce("received_at", error)})


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    max_files: int | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame that reads it back.

    ``max_files`` limits the number of files. If it is below the session's parallelism, the data is
    shuffled first so that coalescing reduces parallelism only for the write, not for upstream work.
    """
    if max_files:
        needs_shuffle = max_files < get_parallelism(df.sparkSession)
        df = (df.hint("rebalance") if needs_shuffle else df).coalesce(max_files)
    options = _WRITE_OPTIONS.get(file_format.lower(), {})
    df.write.save(path, file_format, mode, list(partition_by) or None, **options)
    schema = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    return read_table(
        df.sparkSession.read, path, schema, file_format, multi_line_rows=True
    )


def to_single_sorted_partition(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Coalesce and sort a small report so that it is written as a single sorted file.

    ``df`` must be materialized, or the upstream computation would also run in a single task.
    """
    return df.coalesce(1).sortWithinPartitions(*sort_cols)
