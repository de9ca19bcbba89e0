"""Result type and bad-line logging for jobs that parse text."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class TextJobResult(NamedTuple):
    """A job's output rows and the number of unparseable lines it skipped."""

    rows: DataFrame
    bad_lines: int


def report_bad_lines(count: int, source: str) -> None:
    """Log the number of bad lines at WARNING level, or at INFO if there are none."""
    log.log(
        logging.WARNING if count else logging.INFO, "%d bad lines in %s", count, source
    )
