"""Utilities for transferring text between Spark and Python in size-limited Arrow batches."""

import ctypes
import sys
import threading
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# A text batch grows about 20x in memory during processing, so Spark's default is too large.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 * 2**20

STALL_SECONDS = 3


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless it is already configured for the session."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def share(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast `value` with its classes and return a loader that unpickles a new copy per call."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(pickled.value)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], columns: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, using size-limited batches."""

    def process_partition(batches: Batches) -> Batches:
        yield from prefetch_on_stall(func, batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, columns)


def prefetch_on_stall(func: Callable[[Batches], Batches], batches: Batches) -> Batches:
    """Yield from `func(batches)`, prefetching an input batch whenever sending a result stalls.

    Spark fills a worker's socket with input before it reads any output. With both buffers full,
    Linux can drop the TCP acknowledgements that the output is waiting for, and the task then hangs
    until some input is consumed.
    """
    reader = ThreadPoolExecutor(1)
    prefetched = deque()
    stop_event = threading.Event()
    read_lock, send_started_at = threading.Lock(), None

    def next_batch() -> pa.RecordBatch | None:
        with read_lock:
            return prefetched.popleft().result() if prefetched else next(batches, None)

    def monitor_stalls() -> None:
        while not stop_event.wait(STALL_SECONDS):
            with read_lock:
                started = send_started_at
                is_stalled = (
                    started is not None and time.monotonic() - started >= STALL_SECONDS
                )
                if is_stalled and all(future.done() for future in prefetched):
                    prefetched.append(reader.submit(next, batches, None))

    threading.Thread(target=monitor_stalls, daemon=True).start()
    try:
        for result in func(iter(next_batch, None)):
            send_started_at = time.monotonic()
            yield result
            send_started_at = None
    finally:
        stop_event.set()
        reader.shutdown(wait=False)


def release_memory() -> None:
    """Release freed memory to the OS. An idle Python worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := sys.platform == "linux" and getattr(
        ctypes.CDLL(None), "malloc_trim", None
    ):
        malloc_trim(0)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], columns: str
) -> DataFrame:
    """Stream each partition's rows through `func`, buffering one batch's results at a time."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_partition(batches: Batches) -> Batches:
        batches_read = 0

        def iter_rows() -> Iterator[tuple]:
            nonlocal batches_read
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))
                batches_read += 1

        results, batches_flushed = [], 0
        for result in func(iter_rows()):
            results.append(result)
            if batches_flushed < batches_read:
                yield to_batch(results, schema)
                results, batches_flushed = [], batches_read
        if results:
            yield to_batch(results, schema)

    return map_batches(df, process_partition, columns)


def to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        distinct: The dictionary of unique words.
        codes: The index into `distinct` of each word occurrence, in order across all texts.
        offsets: The start offset of each text in `codes`, followed by the final end offset.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode them. Texts must be non-null."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in `codes` to the index of the text that contains it."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand `[start, end)` ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(lengths))[range_indices],
    )
