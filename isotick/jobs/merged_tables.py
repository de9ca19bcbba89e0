"""Export and maintenance jobs for the merge tables written by upserts and streams."""

from pyspark.sql import DataFrame, SparkSession

from isotick.sources.formats import write_table
from isotick.sources.merge_table import list_obsolete_folders, read_merged


def export_table(
    spark: SparkSession, table: str, output: str, *, output_format: str = "parquet"
) -> DataFrame:
    """Export the current snapshot of a merge table to a directory of plain data files."""
    return write_table(read_merged(spark, table), output, output_format)


def list_obsolete(spark: SparkSession, table: str) -> None:
    """Print the directories referenced only by earlier versions of a merge table.

    They are safe to delete once those versions have no readers; no job here deletes them.
    """
    for folder in list_obsolete_folders(spark, table):
        print(folder)
