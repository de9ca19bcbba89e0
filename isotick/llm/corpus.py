"""Helpers for reading corpus tables and joining results back to their rows."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.session import setting
from isotick.sources.workspace import materialize

# A ``doc_id`` may be null or shared by several texts, so the row key includes a hash of the text.
ROW_KEY = ["doc_id", "version"]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's documents: ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(f"{archive_dir}/documents.parquet")


def read_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{archive_dir}/pages.parquet")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster, but is only equivalent for ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash of the text; 64-bit hashes would collide in a large corpus."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def materialize_with_shuffle_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files, which may hold all the text."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df, label)


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select each document's ``ROW_KEY`` and ``text``, treating null text as empty."""
    text = null_to_empty("text")
    return documents_df.select(
        "doc_id", F.xxhash64(text).alias("version"), text.alias("text")
    )


def enrich_documents(
    documents_df: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add or replace document columns using ``results_df`` (at most one row per ``ROW_KEY``).

    ``build_columns`` receives the non-null text and may reference columns of ``results_df``, which
    are null for unmatched documents. The documents' own column names cannot collide with these.
    """
    text = null_to_empty("row.text")
    packed_df = documents_df.select(F.struct("*").alias("row"))
    join_condition = [
        F.equal_null("row.doc_id", "doc_id"),
        F.xxhash64(text) == F.col("version"),
    ]
    return unpack_row(
        packed_df.join(results_df, join_condition, "left"), build_columns(text)
    )


def unpack_row(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing fields with the same name."""
    names = df.schema["row"].dataType.names
    names = (name.lower() if name.lower() in columns else name for name in names)
    fields = {name: F.col("row")[name] for name in names} | columns
    # Apply the final names last, or a column reference could resolve to a field of the same name.
    positional_columns = (
        column.alias(f"_{i}") for i, column in enumerate(fields.values())
    )
    return df.select(*positional_columns).toDF(*fields)
