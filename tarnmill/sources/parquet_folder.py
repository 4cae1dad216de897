"""Query externally written Parquet directories in place, like external tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnmill.operators.columns import with_column_evaluated_once
from tarnmill.operators.joins import get_shuffle_partitions
from tarnmill.sources import transfer
from tarnmill.sources.arrivals import create_stream_reader
from tarnmill.sources.stage import Stage


class ParquetFolder:
    """Read a stage's files with the DDL schema `columns`, adding each row's `relative_path`.

    Uses Spark's native reader, which supports pruning and skips names starting with `_` or `.` as
    in-progress writes. Use `read_parquet_documents` to read files regardless of name.
    """

    def __init__(self, stage: Stage, columns: str):
        self._stage = stage
        self._columns = columns

    def read(self) -> DataFrame:
        """Read the current files, adding each row's 1-based position in its file as `row_no`."""
        reader = self._stage.spark.read.schema(self._columns)
        df = reader.parquet(self._stage.url, recursiveFileLookup=True)
        row_no = (F.col("_metadata.row_index") + 1).alias("row_no")
        return df.select("*", self._stage.scanned_path(), row_no)

    def stream(self) -> DataFrame:
        """Stream rows as files arrive, processing each file once."""
        reader = create_stream_reader(self._stage.spark, self._columns)
        df = reader.parquet(self._stage.url, recursiveFileLookup=True)
        return df.select("*", self._stage.scanned_path())


def read_parquet_documents(stage: Stage) -> DataFrame:
    """Read each record as `file_name`, `row_no` and a variant `value`, regardless of file schema.

    The directory is listed on every query, so a view over the result picks up new files and
    columns. Large files are split across tasks by row group. A corrupt or incomplete file is
    skipped entirely, including its valid row groups.
    """
    error_count = F.count("problem").over(Window.partitionBy("file_url"))
    splits_df = _validate_parts(stage).withColumn("problems", error_count)
    valid_df = _spread(splits_df.filter(F.col("problems") == 0), "first_row_no")
    records_df = stage.open_each(
        valid_df, transfer.read_parquet_records, transfer.RECORD_SCHEMA
    )
    documents_df = with_column_evaluated_once(
        records_df, "value", F.parse_json("record")
    )
    return documents_df.select(
        F.col("relative_path").alias("file_name"), "row_no", "value"
    )


def find_unreadable_parquet_files(stage: Stage) -> DataFrame:
    """Return `relative_path` and the first `problem` of files `read_parquet_documents` skips."""
    errors_by_file = (
        _validate_parts(stage)
        .dropna(subset="problem")
        .groupBy("file_url", "relative_path")
    )
    return errors_by_file.agg(
        F.min_by("problem", "first_row_no").alias("problem")
    ).drop("file_url")


def _validate_parts(stage: Stage) -> DataFrame:
    files_df = _spread(stage.list().select("file_url", "relative_path"))
    splits_df = stage.open_each(
        files_df, transfer.split_parquet_files, transfer.PART_SCHEMA
    )
    repartitioned_df = _spread(splits_df, "first_row_no")
    return stage.open_each(
        repartitioned_df, transfer.check_parquet_parts, transfer.PROBLEM_SCHEMA
    )


def _spread(files_df: DataFrame, *partition_cols: str) -> DataFrame:
    return files_df.repartition(
        get_shuffle_partitions(files_df), "file_url", *partition_cols
    )
