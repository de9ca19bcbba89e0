"""Builders for small test inputs. All test stations, securities and prices are synthetic."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from isotick.sources.archive import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}

HEADER = "STN--- WBAN   YEARMODA    TEMP"
NOON = datetime(2024, 1, 10, 12)
OPEN_END_DATE = "2299-12-31"


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = dict(column.split() for column in schema.split(", "))
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows],
        pa.schema({name: ARROW_TYPES[data_type] for name, data_type in fields.items()}),
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_archive(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write an archive with the given rows per table, leaving unspecified tables empty."""
    directory.mkdir(exist_ok=True)
    for table_name in {*TABLE_SCHEMAS, *tables}:
        arrow_table = make_arrow_table(
            tables.get(table_name, []), TABLE_SCHEMAS[table_name]
        )
        pq.write_table(arrow_table, directory / f"{table_name}.parquet")
    return str(directory)


def read_rows(archive_dir: str, table_name: str) -> list[tuple]:
    rows = pq.read_table(f"{archive_dir}/{table_name}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def write_parquet_file(directory: Path, rows: Iterable[Sequence], schema: str) -> str:
    """Add a Parquet file to a directory and return the directory path."""
    directory.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), directory / f"{uuid.uuid4().hex}.parquet"
    )
    return str(directory)


def write_text_file(directory: Path, lines: Iterable[str]) -> str:
    """Add a text file to a directory and return the directory path."""
    directory.mkdir(exist_ok=True)
    text = "".join(f"{line}\n" for line in lines)
    (directory / f"{uuid.uuid4().hex}.txt").write_text(text, encoding="utf-8")
    return str(directory)


def list_data_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*"))


def read_output_lines(directory: Path) -> list[str]:
    """Read the lines of an output directory that must contain exactly one data file."""
    (file,) = list_data_files(directory)
    return file.read_text(encoding="utf-8").splitlines()


def station_key(number: int) -> str:
    return f"{number:06d} 99999"


def make_station_line(
    key: str, country: str, latitude: str = "", longitude: str = ""
) -> str:
    return f"{key:12} {'SOMEWHERE':29} {country:2} {latitude:>7} {longitude:>8}".rstrip().ljust(
        45
    )


def make_observation_line(
    key: str, obs_date: date | str, temperature: float | str
) -> str:
    compact_date = (
        obs_date if isinstance(obs_date, str) else obs_date.isoformat().replace("-", "")
    )
    return f"{key:12}  {compact_date:8}  {temperature:>6} 24"


def make_quote(
    external_id: str | None,
    price_date: str | None,
    close: float | None = 1.0,
    *,
    exchange: str | None = "US:N",
    at: datetime = NOON,
    name: str | None = None,
) -> tuple:
    """Build a price feed row with ID type 1 and only the close price populated."""
    return external_id, 1, exchange, price_date, name, None, close, None, None, at
