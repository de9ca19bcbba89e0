"""Evaluate expensive column expressions only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expression once. Supports streaming.

    Predicate pushdown inlines the expression behind every column a filter references, so expensive
    work such as date parsing can run many times per row. Filters on a generator's output cannot be
    pushed below it, so the columns are passed through a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    input_cols = df.columns
    passthrough_cols = [name for name in input_cols if name not in columns]
    return (
        df.select(*passthrough_cols, values.alias("_once"))
        .select(*passthrough_cols, F.inline(F.array("_once")))
        .select(*dict.fromkeys([*input_cols, *columns]))
    )
