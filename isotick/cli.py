"""Command-line interface with one subcommand per job, generated from the job's signature.

Positional parameters become positional arguments, and keyword-only parameters become options.
Jobs that accept ``**style`` also expose the keyword-only parameters of ``read_records``.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from isotick.catalog import QUERIES
from isotick.jobs import (
    max_temperature,
    merged_tables,
    price_load,
    price_tables,
    weather_tables,
    weather_upserts,
)
from isotick.session import session_builder
from isotick.sources.formats import read_records, write_table
from isotick.sources.storage import require_new_output
from isotick.streaming import prices, readings, temperatures
from isotick.streaming.runtime import INTERVAL_SECONDS, StreamJob


def query(
    spark: SparkSession,
    name: str,
    archive: str,
    output: str,
    *,
    output_format: str = "parquet",
) -> DataFrame:
    """Run a named query on an archive directory and write its result."""
    require_new_output(spark, output)
    return write_table(QUERIES[name](spark, archive), output, output_format)


JOBS = (
    max_temperature.maxima_from_text,
    max_temperature.maxima_report,
    max_temperature.maxima_in_sql,
    max_temperature.maxima_from_table,
    weather_tables.convert_stations,
    weather_tables.convert_observations,
    weather_tables.quarantine_observations,
    weather_tables.enrich_observations,
    weather_upserts.upsert_observations,
    weather_upserts.refresh_maxima,
    price_load.load_feed,
    price_load.take_in_feed,
    price_load.quarantine_feed,
    price_load.convert_feed,
    price_tables.upsert_prices,
    price_tables.upsert_mappings,
    price_tables.version_mappings,
    price_tables.compact_mappings,
    price_tables.consolidate_closes,
    price_tables.export_closes,
    price_tables.summarise_feed,
    temperatures.stream_maxima,
    temperatures.stream_weekly_maxima,
    temperatures.stream_record_alerts,
    readings.stream_ingest,
    readings.stream_uptime,
    prices.stream_price_load,
    prices.stream_latest_prices,
    prices.stream_late_mappings,
    merged_tables.export_table,
    merged_tables.list_obsolete,
    query,
)

CHOICES = {"name": sorted(QUERIES)}

HELP = {
    "archive": "folder with each input table as <table>.parquet",
    "backslash_quotes": "quotes in CSV values follow a backslash, as Spark writes them by default",
    "camel_case": "the files name their columns in camel case",
    "delivery": "Parquet table of line and received_at",
    "exchanges": "the exchange table",
    "feed": "the vendor's price feed",
    "feed_inbox": "folder in which feed files arrive",
    "file_format": "csv, json, parquet, orc or any other format that Spark knows",
    "history": "price table to start a new table from",
    "inbox": "folder in which files arrive",
    "latest_only": "give a closed id back to its last holder only",
    "mappings": "the table of id mappings",
    "max_files": "most files to write, 0 for no limit (default: %(default)s)",
    "multi_line_rows": "values in any CSV file may hold line breaks",
    "name": "one of %(choices)s",
    "observations": "observation files",
    "one_line_rows": "no value in a CSV feed holds a line break, so large files can be split",
    "output": "folder to write to",
    "output_format": "csv, json, parquet, orc or any other format that Spark knows",
    "prices": "the long price table",
    "quarantine": "folder of the merged table of refused rows",
    "received_lines": "Parquet table of line and received_at",
    "securities": "the list of securities",
    "skip_missing": "ignore readings with the missing code 9999.9",
    "stations": "the fixed-width station list",
    "strict": "fail on the first bad line",
    "table": "folder of the merged table",
    "tables_format": "format of the mappings and exchanges, if not that of the feed",
    "update_inbox": "folder in which mapping updates arrive",
    "updates": "the table of mapping updates",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each job in ``JOBS``."""
    parser = argparse.ArgumentParser(
        prog="isotick",
        description="Spark jobs for weather readings and security prices.",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    signature = inspect.signature(job)
    _session, *parameters = signature.parameters.values()
    if parameters[-1].kind is inspect.Parameter.VAR_KEYWORD:
        reader_params = inspect.signature(read_records).parameters.values()
        parameters[-1:] = [
            param for param in reader_params if param.kind is param.KEYWORD_ONLY
        ]
    for parameter in parameters:
        name, default = parameter.name, parameter.default
        option = "--" + name.replace("_", "-")
        choices = CHOICES.get(name)
        if parameter.kind is not parameter.KEYWORD_ONLY:
            subparser.add_argument(
                name, choices=choices, metavar=name.upper(), help=HELP[name]
            )
        elif default is False:
            subparser.add_argument(option, action="store_true", help=HELP[name])
        else:
            subparser.add_argument(
                option,
                type=type(default),
                default=default,
                choices=choices,
                help=HELP[name],
            )
    if signature.return_annotation is StreamJob:
        subparser.add_argument(
            "--drain",
            action="store_true",
            help="stop once the files present at the start are done",
        )
        subparser.add_argument(
            "--interval-seconds",
            type=int,
            default=INTERVAL_SECONDS,
            help="least time between two batches (default: %(default)s)",
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 2 for invalid arguments and 1 for a failed job."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    drain = arguments.pop("drain", False)
    interval_seconds = arguments.pop("interval_seconds", INTERVAL_SECONDS)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("isotick").setLevel(logging.INFO)
    try:
        result = job(
            session_builder(f"isotick {job.__name__}").getOrCreate(), **arguments
        )
        if isinstance(result, StreamJob):
            result.run(drain=drain, interval_seconds=interval_seconds)
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"isotick: {error}", file=sys.stderr)
        return 1
    return 0
