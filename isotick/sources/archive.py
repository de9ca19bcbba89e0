"""Read the archive, a directory that stores each input table under ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from isotick.sources import schemas
from isotick.sources.workspace import scratch_path

TABLE_SCHEMAS = {
    "station_lines": schemas.STATION_LINES,
    "observation_lines": schemas.OBSERVATION_LINES,
    "observations": schemas.OBSERVATIONS,
    "price_feed": schemas.PRICE_FEED,
    "sec_id_external": schemas.MAPPINGS,
    "sec_id_updates": schemas.MAPPING_UPDATES,
    "securities": schemas.SECURITIES,
    "exchanges": schemas.EXCHANGES,
    "price_history": schemas.PRICES,
}


@dataclass(frozen=True)
class Archive:
    """``Archive(spark, folder)["observations"]`` reads that table with its declared schema."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def restore_text(self, table: str) -> str:
        """Write a table's archived lines back to text files and return the output directory."""
        output_dir = scratch_path(self.spark, table)
        self[table].select("line").write.text(output_dir)
        return output_dir
