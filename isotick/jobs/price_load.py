"""Jobs that load the vendor price feed, quarantine its rejected rows and convert its format.

See ``formats.read_records`` for the ``style`` reader options.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.jobs.outcome import report_bad_lines
from isotick.plans.identifiers.resolution import IdResolver
from isotick.plans.prices.audit import find_rejected_rows, with_reject_reason
from isotick.plans.prices.load import load_prices
from isotick.sources import schemas
from isotick.sources.archive import Archive
from isotick.sources.formats import (
    FILE_FORMATS,
    read_records,
    make_table_reader,
    write_table,
)
from isotick.sources.storage import exists, require_new_output, require_safe_overwrite
from isotick.sources.workspace import materialize_with_total, scratch_path

MAX_PRICE_FILES = 50


def load_feed(
    spark: SparkSession,
    file_format: str,
    feed: str,
    mappings: str,
    exchanges: str,
    output: str,
    *,
    latest_only: bool = False,
    max_files: int = MAX_PRICE_FILES,
    **style: bool,
) -> DataFrame:
    """Load a wide vendor feed into the long-format price table, overwriting existing output.

    Inputs and output use the same file format and column naming convention. A malformed record
    fails the load and leaves existing output intact. With ``latest_only``, an expired id falls back
    only to the security it was last mapped to. Setting ``max_files`` to 0 removes the file limit; a
    large feed then loads without a shuffle, provided the mappings can be broadcast.
    """
    require_safe_overwrite(spark, output, feed, mappings, exchanges)
    read = make_table_reader(
        spark, file_format, check_first=exists(spark, output), **style
    )
    prices = load_prices(
        read(feed, schemas.QUOTES),
        read(exchanges, schemas.EXCHANGES),
        IdResolver(read(mappings, schemas.MAPPINGS), latest_only=latest_only),
    )
    return _overwrite_prices(
        prices, output, file_format, max_files, style.get("camel_case", False)
    )


def _overwrite_prices(
    prices: DataFrame, output: str, file_format: str, max_files: int, camel_case: bool
) -> DataFrame:
    if camel_case:
        prices = prices.toDF(
            *schemas.column_names(schemas.to_camel_case_schema(schemas.PRICES))
        )
    return write_table(
        prices, output, file_format, mode="overwrite", max_files=max_files
    )


def take_in_feed(
    spark: SparkSession,
    file_format: str,
    feed: str,
    mappings: str,
    exchanges: str,
    output: str,
    *,
    strict: bool = False,
    tables_format: str = "",
    max_files: int = MAX_PRICE_FILES,
    **style: bool,
) -> DataFrame:
    """Ingest raw vendor files and classify every record as loaded, rejected or malformed.

    Overwrites ``output/prices``, ``output/rejected`` (full rows with a reject reason) and
    ``output/malformed`` (raw lines), and returns each record with its ``outcome``. CSV is read one
    record per line unless ``multi_line_rows`` is set, so a malformed record cannot corrupt others.
    With ``strict``, any malformed record fails the job before anything is overwritten.
    """
    output_dirs = {
        name: f"{output}/{name}" for name in ("prices", "rejected", "malformed")
    }
    for output_dir in output_dirs.values():
        require_safe_overwrite(spark, output_dir, feed, mappings, exchanges)
    style["one_line_rows"] = True
    is_malformed = F.col("malformed").isNotNull()
    records = read_records(spark.read, feed, schemas.QUOTES, file_format, **style)
    records, n_malformed = materialize_with_total(
        records, "records", is_malformed.cast("int")
    )
    report_bad_lines(n_malformed, feed)
    if strict and n_malformed:
        raise ValueError(f"{n_malformed} malformed records in {feed}")

    read = make_table_reader(spark, tables_format or file_format, **style)
    quotes = records.filter(~is_malformed).drop("malformed")
    malformed = records.filter(is_malformed)
    exchanges_df = read(exchanges, schemas.EXCHANGES)
    mappings_df = read(mappings, schemas.MAPPINGS)
    validated = with_reject_reason(quotes, exchanges_df, mappings_df)
    prices = load_prices(quotes, exchanges_df, IdResolver(mappings_df))

    write_table(
        malformed.select("malformed").toDF("line"),
        output_dirs["malformed"],
        mode="overwrite",
    )
    write_table(
        validated.dropna(subset="reason"), output_dirs["rejected"], mode="overwrite"
    )
    _overwrite_prices(
        prices, output_dirs["prices"], file_format, max_files, style.get("camel_case")
    )
    parsed_rows = validated.fillna("loaded", "reason").withColumnRenamed(
        "reason", "outcome"
    )
    malformed_rows = malformed.select(F.lit("malformed").alias("outcome"))
    return parsed_rows.unionByName(malformed_rows, allowMissingColumns=True)


def quarantine_feed(
    spark: SparkSession,
    file_format: str,
    feed: str,
    mappings: str,
    exchanges: str,
    output: str,
    **style: bool,
) -> DataFrame:
    """Write the feed rows that the load would reject, with all columns and the reject reason."""
    require_new_output(spark, output)
    read = make_table_reader(spark, file_format, **style)
    rejects = find_rejected_rows(
        read(feed, schemas.PRICE_FEED),
        read(exchanges, schemas.EXCHANGES),
        read(mappings, schemas.MAPPINGS),
    )
    return write_table(rejects, output, file_format)


def convert_feed(
    spark: SparkSession,
    file_format: str,
    feed: str,
    output_format: str,
    output: str,
    *,
    max_files: int = 0,
    **style: bool,
) -> DataFrame:
    """Losslessly convert a feed's quotes to another format, overwriting existing output."""
    require_safe_overwrite(spark, output, feed)
    read = make_table_reader(
        spark, file_format, check_first=exists(spark, output), **style
    )
    quotes = read(feed, schemas.QUOTES)
    return write_table(
        quotes, output, output_format, mode="overwrite", max_files=max_files
    )


def _build_load_arguments(
    spark: SparkSession, archive_dir: str, label: str
) -> tuple[str, ...]:
    archive = Archive(spark, archive_dir)
    input_paths = map(archive.path, ("price_feed", "sec_id_external", "exchanges"))
    return ("parquet", *input_paths, scratch_path(spark, label))


def price_load(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the vendor feed and return the long-format price table."""
    return load_feed(spark, *_build_load_arguments(spark, archive_dir, "prices"))


def price_load_latest_expired(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the price table, with expired ids falling back only to their last mapped security."""
    return load_feed(
        spark, *_build_load_arguments(spark, archive_dir, "prices"), latest_only=True
    )


def price_rejects(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the feed rows rejected by the load, with their reject reasons."""
    rejects = quarantine_feed(
        spark, *_build_load_arguments(spark, archive_dir, "rejected-quotes")
    )
    return rejects.select(
        "external_id",
        "id_type_id",
        "exchange_name",
        "price_date",
        "received_at",
        "reason",
    )


def price_feed_formats(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Round-trip the feed through each of the four file formats and union the results."""
    feed = Archive(spark, archive_dir).path("price_feed")
    output_dir = scratch_path(spark, "feeds")

    def round_trip(file_format: str) -> DataFrame:
        converted = convert_feed(
            spark, "parquet", feed, file_format, f"{output_dir}/{file_format}"
        )
        return converted.select(F.lit(file_format).alias("file_format"), "*")

    return reduce(DataFrame.unionByName, map(round_trip, FILE_FORMATS))
