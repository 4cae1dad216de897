"""Expose landing directories as DataFrames with one row per file.

Spark's file sources hold the full listing on the driver, skip empty files and names starting
with `_`, and fail the job on a single corrupt compressed file. A loader must account for every
file, so `Stage` lists and reads files on the executors instead. The listing is a regular
DataFrame that can be filtered or anti-joined so that only the remaining files are opened.
"""

import math
import re
from collections.abc import Callable
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tarnmill.functions.text import replace_literals
from tarnmill.sources import transfer
from tarnmill.sources.paths import SharedPath
from tarnmill.workspace import checkpoint, new_folder_url

cloudpickle.register_pickle_by_value(transfer)

# Path segments that would allow directory traversal or be mistaken for sidecar files are stored
# with an escape prefix, which every reader in this module strips.
ESCAPE_MARKER = "%~"
UNSAFE_SEGMENT_PATTERN = (
    rf"^(?=(\.{{0,2}}|{transfer.SIDECAR_FILE_PATTERN})\z|{ESCAPE_MARKER})"
)

URL_ORIGIN_PATTERN = r"^[\w+.-]+:(//[^/]*)?"
ARCHIVE_SUFFIX_PATTERN = rf"\.({'|'.join(transfer.CODECS)})\z"

# Columns that distinguish a file from a later version at the same path.
FILE_KEY_COLUMNS = ["relative_path", "size_bytes", "last_modified"]

# Directory levels to distribute across the cluster before each task lists its subtree recursively.
SPREAD_LEVELS = 2

# Input size per task. Opening a file is weighted the same as reading `OPEN_COST_BYTES`.
OPEN_COST_BYTES = 128 * 2**10
MIN_BYTES_PER_TASK = 16 * 2**20
MAX_BYTES_PER_TASK = 256 * 2**20
SPLIT_BYTES = 16 * 2**20


class Stage:
    """A directory of data files on storage shared by all executors."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.url = SharedPath(spark, location).url.rstrip("/")

    def list(self) -> DataFrame:
        """List `file_url`, `relative_path`, `size_bytes` and `last_modified`; opens no files."""
        # Start from an RDD, whose size the planner cannot estimate. With a one-row DataFrame, it
        # would treat the listing and everything parsed from it as small enough to broadcast.
        root_rdd = self.spark.sparkContext.parallelize([("", True, None, None)], 1)
        schema = "name string, is_folder boolean, size_bytes bigint, last_modified timestamp_ntz"
        entries_df = self.spark.createDataFrame(root_rdd, schema)
        for _ in range(SPREAD_LEVELS):
            expanded_df = entries_df.mapInArrow(
                partial(transfer.list_entries, self.url, False), schema
            )
            entries_df = expanded_df.repartition("name")
        files_df = entries_df.mapInArrow(
            partial(transfer.list_entries, self.url, True), schema
        )
        return files_df.where(~F.col("is_folder")).select(
            F.concat(F.lit(f"{self.url}/"), "name").alias("file_url"),
            _unescape_path(F.col("name")).alias("relative_path"),
            "size_bytes",
            "last_modified",
        )

    def read(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Read the listed files (all by default) as text into `body`. The listing may be a stream.

        Files ending in `.gz`, `.bz2` or `.zst` are decompressed; corrupt ones get a null `body`.
        A leading byte order mark is stripped.
        """
        repartitioned_df = self._spread(
            self.list() if listing_df is None else listing_df
        )
        files_df = self.open_each(
            repartitioned_df, transfer.read_contents, transfer.CONTENT_SCHEMA
        )
        return files_df.withColumn("body", F.col("content").cast("string")).drop(
            "content"
        )

    def read_chunks(
        self, listing_df: DataFrame, separator: str, split_bytes: int = SPLIT_BYTES
    ) -> DataFrame:
        """Read text in chunks ending with `separator` to avoid holding whole files in memory.

        Returns `relative_path`, `text` and the sort keys `start` and `number`. Uncompressed files
        are split across tasks every `split_bytes`. For a corrupt compressed file, the last chunk
        has a null `text`.
        """
        size = F.col("size_bytes")
        is_compressed = F.col("file_url").rlike(ARCHIVE_SUFFIX_PATTERN)
        max_offset = F.when(is_compressed, 0).otherwise(F.greatest(size - 1, F.lit(0)))
        splits_df = listing_df.select(
            "file_url",
            "relative_path",
            F.least(size, F.when(~is_compressed, split_bytes)).alias("size_bytes"),
            F.explode(F.sequence(F.lit(0), max_offset, F.lit(split_bytes))).alias(
                "start"
            ),
        )
        repartitioned_df = self._spread(
            splits_df.withColumn("end", F.col("start") + split_bytes)
        )
        chunks_df = self.open_each(
            repartitioned_df,
            transfer.read_chunks,
            transfer.CHUNK_SCHEMA,
            separator.encode(),
        )
        text = F.col("content").cast("string").alias("text")
        return chunks_df.select("relative_path", "start", "number", text)

    def open_each(
        self,
        listing_df: DataFrame,
        reader: Callable,
        added_schema: pa.Schema,
        *reader_args,
    ) -> DataFrame:
        """Apply a `transfer` reader to the listed files, adding the columns in `added_schema`."""
        input_df = listing_df.withColumn("name", self._stored_name())
        schema = StructType([*input_df.schema, *from_arrow_schema(added_schema)])
        return input_df.mapInArrow(
            partial(reader, self.url, *reader_args), schema
        ).drop("name")

    def scanned_path(self) -> Column:
        """Return the `relative_path` column for rows a Spark file source read from this stage."""
        url = F.url_decode(replace_literals(F.col("_metadata.file_path"), {"+": "%2B"}))
        start_pos = len(re.sub(URL_ORIGIN_PATTERN, "", self.url)) + 2
        escaped_path = F.substr(
            F.regexp_replace(url, URL_ORIGIN_PATTERN, ""), F.lit(start_pos)
        )
        return _unescape_path(escaped_path).alias("relative_path")

    def write(self, files_df: DataFrame) -> None:
        """Write each row's `body` to `relative_path`, compressed according to its extension."""
        self._write(files_df, F.col("body").cast("binary"), F.lit(None), pack=True)

    def restore(self, files_df: DataFrame) -> None:
        """Write each row's raw `content`, preserving `last_modified` on mounted file systems."""
        self._write(files_df, F.col("content"), F.col("last_modified"), pack=False)

    def _write(
        self, files_df: DataFrame, content: Column, mtime: Column, pack: bool
    ) -> None:
        stage_dir = SharedPath(self.spark, self.url)
        stage_dir.filesystem.mkdirs(stage_dir.path)
        escaped_path = _escape_path(F.col("relative_path"))
        contents_df = files_df.select(
            escaped_path, content, mtime.cast("timestamp_ntz")
        )
        writer = partial(transfer.write_contents, self.url, pack)
        self._run(writer, contents_df.toDF("name", "content", "last_modified"))

    def _spread(self, listing_df: DataFrame) -> DataFrame:
        """Repartition the listing, deriving a batch listing's partition count from its file sizes.

        Batch listings are checkpointed, so a retried task gets the same files even if more arrive.
        """
        if listing_df.isStreaming:
            return listing_df.repartition("file_url")
        snapshot_df = checkpoint(listing_df)
        cost_bytes = (
            snapshot_df.agg(F.sum(F.col("size_bytes") + OPEN_COST_BYTES)).first()[0]
            or 1
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            cost_bytes / MAX_BYTES_PER_TASK,
            min(parallelism, cost_bytes / MIN_BYTES_PER_TASK),
        )
        return snapshot_df.repartition(math.ceil(num_partitions), *snapshot_df.columns)

    def _stored_name(self) -> Column:
        return F.substr("file_url", F.lit(len(self.url) + 2)).alias("name")

    @staticmethod
    def _run(operation: Callable, df: DataFrame) -> None:
        df.mapInArrow(operation, "name string").write.format("noop").mode(
            "append"
        ).save()


class Inbox(Stage):
    """A stage created and populated by the job itself, and therefore safe for it to purge."""

    def __init__(self, files_df: DataFrame):
        super().__init__(
            files_df.sparkSession, new_folder_url(files_df.sparkSession, "inbox")
        )
        self._written = []
        self.write(files_df)

    def purge(self, stored: DataFrame) -> None:
        """Delete the files listed in `stored` that were written by this inbox and are unchanged."""
        owned_df = self.list().join(
            reduce(DataFrame.union, self._written), "relative_path", "left_semi"
        )
        purgeable_df = self._spread(
            owned_df.join(
                stored.select(*FILE_KEY_COLUMNS), FILE_KEY_COLUMNS, "left_semi"
            )
        )
        self._run(
            partial(transfer.remove_files, self.url),
            purgeable_df.select(self._stored_name()),
        )

    def _write(
        self, files_df: DataFrame, content: Column, mtime: Column, pack: bool
    ) -> None:
        super()._write(files_df, content, mtime, pack)
        self._written.append(checkpoint(files_df.select("relative_path")))


def _escape_path(path: Column) -> Column:
    def escape_segment(segment: Column) -> Column:
        return F.regexp_replace(segment, UNSAFE_SEGMENT_PATTERN, ESCAPE_MARKER)

    return F.array_join(F.transform(F.split(path, "/"), escape_segment), "/")


def _unescape_path(escaped_path: Column) -> Column:
    return F.regexp_replace(escaped_path, f"(^|/){ESCAPE_MARKER}", "$1")
