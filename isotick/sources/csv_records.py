"""CSV readers that flag malformed records without letting them corrupt adjacent records.

Both readers add a ``malformed`` column. It holds the raw text of any record with an unclosed
quote, the wrong number of fields or an unparseable value, and is null for valid records.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from isotick.operators.once import with_columns_once

# Headerless CSV that round-trips every value: quotes are doubled, whitespace and line breaks
# are preserved, null is an empty field and the empty string is "".
DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Regexes for quoted fields and the escape sequences inside them, keyed by escape character.
_QUOTED_FIELD_PATTERNS = {'"': r'"(?:[^"]++|"")*+"', "\\": r'"(?:[^"\\]++|\\.)*+"'}
_ESCAPE_PATTERNS = {'"': '"(")', "\\": r'\\(["\\])'}

# Spark reads any string equal to nullValue as null, and nullValue defaults to the empty string.
# A sentinel that never occurs in the data ensures that only unquoted empty fields become null.
_UNUSED_NULL_MARKER = uuid.uuid4().hex


def read_one_line_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    escape: str,
    other_widths: Collection[int],
) -> DataFrame:
    """Read CSV with one record per line. Files are splittable and lines are parsed independently.

    ``other_widths`` lists additional field counts to accept.
    """
    lines = reader.text(path, lineSep="\n")
    partition_fields = [field for field in schema if field.name in lines.columns[1:]]
    data_fields = [field for field in schema if field not in partition_fields]
    exprs = {
        field.name: F.col(field.name).cast(field.dataType) for field in partition_fields
    }
    exprs |= {
        field.name: _parse_field(i, field, escape)
        for i, field in enumerate(data_fields)
    }
    df = with_columns_once(_with_fields(lines, "value", escape), exprs)
    is_valid = _is_well_formed([len(data_fields), *other_widths])
    for i, field in enumerate(data_fields):
        is_valid &= _is_parseable(i, F.col(field.name))
    return df.select(
        *schema.names, F.when(~is_valid, F.col("_record")).alias("malformed")
    )


def read_multi_line_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    escape: str,
    other_widths: Collection[int],
) -> DataFrame:
    """Read CSV whose quoted values may contain line breaks, which makes files non-splittable.

    An unescaped quote fails the read because the next record boundary is ambiguous. Other records
    that Spark marks as corrupt are revalidated to allow ``other_widths`` and CRLF line endings.
    """
    options = {
        "escape": escape,
        "multiLine": True,
        "nullValue": _UNUSED_NULL_MARKER,
        "unescapedQuoteHandling": "RAISE_ERROR",
        "columnNameOfCorruptRecord": "_raw",
    }
    reader = reader.schema(StructType([*schema, StructField("_raw", StringType())]))
    df = _with_fields(reader.options(**DIALECT | options).csv(path), "_raw", escape)
    is_valid = _is_well_formed([len(schema), *other_widths])
    for i, name in enumerate(schema.names):
        is_valid &= _is_parseable(i, F.col(name))
    return df.select(
        *schema.names, F.when(~is_valid, F.col("_record")).alias("malformed")
    )


def _with_fields(df: DataFrame, line_col: str, escape: str) -> DataFrame:
    """Add ``_record`` (line ending stripped) and ``_fields`` (up to the first malformed field)."""
    record = F.rtrim(line_col, F.lit("\r\n"))
    field_pattern = rf'(?s)\G({_QUOTED_FIELD_PATTERNS[escape]}|[^",][^,]*+|),'
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(field_pattern))
    return with_columns_once(df, {"_record": record, "_fields": fields})


def _is_well_formed(field_counts: list[int]) -> Column:
    is_fully_parsed = F.octet_length(F.concat_ws(",", "_fields")) == F.octet_length(
        "_record"
    )
    return F.size("_fields").isin(field_counts) & is_fully_parsed


def _is_parseable(index: int, value: Column) -> Column:
    return value.isNotNull() | F.coalesce(F.get("_fields", index), F.lit("")).isin(
        "", '""'
    )


def _parse_field(index: int, field: StructField, escape: str) -> Column:
    raw = F.get("_fields", index)
    unquoted = F.regexp_replace(
        F.substring(raw, 2, F.length(raw) - 2), _ESCAPE_PATTERNS[escape], "$1"
    )
    text = F.when(raw.startswith('"'), unquoted).when(raw != "", raw)
    return text.try_cast(field.dataType)
