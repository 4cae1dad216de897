"""Start streaming queries on a schedule, or once on demand."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarnmill.workspace import new_folder_url

EVERY_FIVE_MINUTES = timedelta(minutes=5)

# Pass as `every` to process all available data and then stop (the `availableNow` trigger).
ONCE = None

Schedule = timedelta | None


def start(writer: DataStreamWriter, checkpoint: str, every: Schedule) -> StreamingQuery:
    """Start a streaming query. Restart with the same `checkpoint` to resume a stopped query."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every is ONCE:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{every.total_seconds()} seconds").start()


def append_to_folder(
    df: DataFrame, folder: str, checkpoint: str, every: Schedule, *partition_by: str
) -> StreamingQuery:
    """Append a stream to a Parquet folder using Spark's exactly-once file sink."""
    writer = df.writeStream.format("parquet").option("path", folder)
    return start(writer.partitionBy(*partition_by), checkpoint, every)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: Schedule,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and a label that is stable across replays."""
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"{checkpoint}#{batch_id}")
    )
    return start(writer, checkpoint, every)


class PollingStream:
    """Runs a streaming query and its source poller on one schedule. They stop and fail together."""

    def __init__(
        self,
        spark: SparkSession,
        poll: Callable[[], None],
        start_stream: Callable[[], StreamingQuery],
        every: Schedule,
    ):
        poll()
        self.query = start_stream()
        self._queries = [self.query]
        if every is not ONCE:
            ticks_df = (
                spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", 1)
                .load()
            )
            self._queries.append(
                for_each_batch(
                    ticks_df, lambda *_: poll(), new_folder_url(spark, "ticks"), every
                )
            )

    def awaitTermination(self) -> None:
        """Block until the query or the poller terminates, propagating an error from either."""
        try:
            while not any(query.awaitTermination(1) for query in self._queries):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in reversed(self._queries):
            query.stop()
