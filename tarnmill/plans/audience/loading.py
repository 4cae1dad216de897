"""Load log files, each a JSON array of events, as raw documents or as typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.documents import text_at
from tarnmill.functions.text import length_violation_message
from tarnmill.functions.times import parse_wall_time, utc_now
from tarnmill.sources.inputs import SCHEMAS
from tarnmill.sources.json_files import explode_json_arrays
from tarnmill.sources.loader import Loader
from tarnmill.sources.stage import Stage
from tarnmill.sources.table import TableLayout, Table

LINEAGE_COLUMNS = ("log_file_name", "log_file_row_id")
RAW_LOGS = TableLayout("log_file_name string, log_file_row_id bigint, raw_log variant")
UNREADABLE_LOGS = TableLayout("log_file_name string, problem string")
LOADED_LOGS = TableLayout(SCHEMAS["game_logs"], partition_by="load_ltz")
LOG_QUARANTINE = TableLayout(
    """log_file_name string, log_file_row_id bigint, load_ltz timestamp_ntz,
    problem string, rejected_log string"""
)

# Maximum length in characters for each column of the typed table.
MAX_LENGTHS = {
    "log_file_name": 100,
    "user_event": 25,
    "user_login": 100,
    "ip_address": 100,
}


def parse_log_documents(files: DataFrame) -> DataFrame:
    """Parse files with `explode_json_arrays` and rename the columns to match the log tables."""
    return explode_json_arrays(files).withColumnsRenamed(
        {
            "relative_path": "log_file_name",
            "row_no": "log_file_row_id",
            "document": "raw_log",
        }
    )


def log_fields() -> dict[str, Column]:
    """Return expressions that extract the typed fields from `raw_log`.

    The original feed schema had `agent`; the current one has `ip_address`.
    """
    raw_log = F.col("raw_log")
    keys = ("agent", "ip_address", "user_event", "user_login")
    event_time = parse_wall_time(text_at(raw_log, "$.datetime_iso8601"))
    return {key: text_at(raw_log, f"$.{key}") for key in keys} | {
        "datetime_iso8601": event_time
    }


def load_raw(stage: Stage, raw: Table, report_location: str) -> Loader:
    """Append each array element of every new file as a document, and report unreadable files."""
    loader = Loader(
        raw,
        Table.declare(raw.spark, report_location, UNREADABLE_LOGS),
        LINEAGE_COLUMNS[:1],
    )
    loader.load(
        stage,
        lambda listing: _with_loader_columns(parse_log_documents(stage.read(listing))),
    )
    return loader


def parse_and_validate_logs(files: DataFrame) -> DataFrame:
    """Parse files into typed rows with lineage. Rows to quarantine have a non-null `problem`."""
    has_record_or_error = (
        F.col("log_file_row_id").isNotNull() | F.col("problem").isNotNull()
    )
    parsed = (
        parse_log_documents(files).filter(has_record_or_error).withColumns(log_fields())
    )
    validated = parsed.withColumn(
        "problem", F.coalesce("problem", length_violation_message(MAX_LENGTHS))
    )
    return validated.select(
        *LINEAGE_COLUMNS,
        utc_now().alias("load_ltz"),
        "datetime_iso8601",
        "user_event",
        "user_login",
        "ip_address",
        "problem",
        F.when(F.col("problem").isNotNull(), F.to_json("raw_log")).alias(
            "rejected_log"
        ),
    )


def load_new_files(stage: Stage, target: Table, quarantine: Table) -> None:
    """Incrementally load new files as typed rows, and quarantine invalid records.

    If the table already has rows before its first load, their lineage columns are used once to
    bootstrap the load history.
    """
    loader = Loader(target, quarantine, LINEAGE_COLUMNS)
    if not (loader.has_history() or target.is_blank()):
        loader.adopt(_with_loader_columns(target.read()))
    loader.load(
        stage,
        lambda listing: _with_loader_columns(
            parse_and_validate_logs(stage.read(listing))
        ),
    )


def _with_loader_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict(zip(("relative_path", "row_no"), map(F.col, LINEAGE_COLUMNS)))
    )
