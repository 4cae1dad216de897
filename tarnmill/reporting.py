"""Data quality reports: rows that a job could not process, saved for review."""

import logging

from pyspark.sql import DataFrame

from tarnmill.sources.table import Table

log = logging.getLogger(__name__)


def report(df: DataFrame, location: str, description: str) -> int:
    """Write `df` to a table at `location`, then log and return the row count."""
    row_count = Table.create_as(df, location).read().count()
    log.log(
        logging.WARNING if row_count else logging.INFO,
        "%s: %d, see %s",
        description,
        row_count,
        location,
    )
    return row_count
