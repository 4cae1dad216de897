"""Streaming version of the event job: ingest new files, enrich the events, and merge them."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tarnmill.operators.changes import get_latest_per_key
from tarnmill.plans.audience.enrichment import (
    ENRICHED_EVENTS,
    EVENT_KEY,
    LOG_KEY,
    Enricher,
)
from tarnmill.plans.audience.loading import (
    LINEAGE_COLUMNS,
    LOADED_LOGS,
    LOG_QUARANTINE,
    parse_and_validate_logs,
)
from tarnmill.plans.audience.maintenance import find_unmerged_logs
from tarnmill.sources.arrivals import FileArrivalStream, create_stream_reader
from tarnmill.sources.stage import Stage
from tarnmill.sources.table import TableLayout, Table
from tarnmill.streaming.runs import (
    EVERY_FIVE_MINUTES,
    PollingStream,
    Schedule,
    append_to_folder,
    for_each_batch,
)


class LogPipe:
    """Loads every log file that arrives in a stage exactly once, into tables under `location`.

    The typed table and the quarantine are two partitions of one file sink, so each file is parsed
    once and its valid and rejected rows are committed atomically.
    """

    _COLUMNS = (
        f"{LOADED_LOGS.columns}, problem string, rejected_log string, accepted boolean"
    )

    def __init__(self, stage: Stage, location: str):
        self._spark = stage.spark
        self._arrivals = FileArrivalStream(stage, f"{location}/arrivals")
        self._rows = f"{location}/rows"
        self._checkpoint = f"{location}/checkpoint"

    def start(self, every: Schedule = EVERY_FIVE_MINUTES) -> PollingStream:
        """Start ingestion, resuming from the checkpoint if there is one."""

        def start_query() -> StreamingQuery:
            parsed_df = parse_and_validate_logs(self._arrivals.stream())
            flagged_df = parsed_df.withColumn("accepted", F.col("problem").isNull())
            return append_to_folder(
                flagged_df, self._rows, self._checkpoint, every, "accepted"
            )

        return PollingStream(self._spark, self._arrivals.discover, start_query, every)

    def loaded(self) -> DataFrame:
        """Read the valid, typed rows loaded so far."""
        return self._part(
            self._spark.read.schema(self._COLUMNS), "accepted", LOADED_LOGS
        )

    def follow(self) -> DataFrame:
        """Stream the loaded rows to a downstream job. The pipe must have been started."""
        return self._part(
            create_stream_reader(self._spark, self._COLUMNS), "accepted", LOADED_LOGS
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected records and unreadable files, including zero-byte files."""
        return self._part(
            self._spark.read.schema(self._COLUMNS), "NOT accepted", LOG_QUARANTINE
        )

    def _part(
        self,
        reader: DataFrameReader | DataStreamReader,
        condition: str,
        layout: TableLayout,
    ) -> DataFrame:
        return reader.parquet(self._rows).filter(condition).select(layout.schema.names)


def append_enriched(
    logs_df: DataFrame,
    enrich: Enricher,
    folder: str,
    checkpoint: str,
    every: Schedule = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Enrich a log stream and append it to a Parquet folder, keeping the lineage columns."""
    return append_to_folder(
        enrich(logs_df, keep=LINEAGE_COLUMNS), folder, checkpoint, every
    )


def read_appended_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events written by `append_enriched`."""
    schema = f"log_file_name string, log_file_row_id bigint, {ENRICHED_EVENTS.columns}"
    return spark.read.schema(schema).parquet(folder)


def merge_enriched(
    logs_df: DataFrame,
    enrich: Enricher,
    enriched_table: Table,
    checkpoint: str,
    every: Schedule = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Insert new, deduplicated events into the enriched table. Batch replays are idempotent."""

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        batch_df.persist()
        try:
            new_events_df = enrich(find_unmerged_logs(enriched_table, batch_df))
            enriched_table.append(
                get_latest_per_key(new_events_df, EVENT_KEY, ["ip_address"])
            )
        finally:
            batch_df.unpersist()

    return for_each_batch(
        logs_df.select(*LOG_KEY, "ip_address"), merge_batch, checkpoint, every
    )
