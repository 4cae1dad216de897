"""Load each file in a landing directory into a table exactly once."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.operators.changes import find_new_rows, delete_where, get_latest_per_key
from tarnmill.sources.paths import AppendOnlyLog
from tarnmill.sources.stage import FILE_KEY_COLUMNS, Stage
from tarnmill.sources.table import TableLayout, Table
from tarnmill.workspace import checkpoint

log = logging.getLogger(__name__)

LOAD_HISTORY = TableLayout(
    """relative_path string, size_bytes bigint, last_modified timestamp_ntz, run_no int,
    problem string"""
)
REJECTIONS = TableLayout("relative_path string, row_no bigint, problem string")
WRITER_ID = "loader"


class Loader:
    """Incrementally load staged files into `target`, keeping a per-file load history alongside it.

    New files are detected by path. A rejected file is retried only after it has changed.
    `lineage_cols` is the quarantine table's key. Its first column is the file path in both tables.

    The target is committed last, atomically with the run number. History from uncommitted runs is
    ignored, so a run can be interrupted at any point and safely retried.
    """

    def __init__(
        self,
        target: Table,
        quarantine: Table,
        lineage_cols: Sequence[str] = ("relative_path", "row_no"),
    ):
        self.target, self.quarantine = target, quarantine
        self._lineage = lineage_cols
        self._history = Table.declare(
            target.spark, f"{target.location}/_loads", LOAD_HISTORY
        )
        self._runs = AppendOnlyLog(target.spark, f"{target.location}/_runs")

    def has_history(self) -> bool:
        return self._last_stored_run() > 0

    def history(self) -> DataFrame:
        """Return the files from committed runs, with `run_no` and, if rejected, `problem`."""
        return self._history.read().filter(F.col("run_no") <= self._last_stored_run())

    def files(self) -> DataFrame:
        """Return each file's latest history record, with its target row count as `rows_stored`."""
        counts_df = (
            self.target.read()
            .groupBy(F.col(self._lineage[0]).alias("relative_path"))
            .count()
        )
        latest_df = get_latest_per_key(self.history(), ["relative_path"], ["run_no"])
        joined_df = latest_df.join(counts_df, "relative_path", "left")
        return joined_df.select(
            *latest_df.columns, F.zeroifnull("count").alias("rows_stored")
        )

    def load(self, stage: Stage, parse: Callable[[DataFrame], DataFrame]) -> None:
        """Load new files from `stage`. No other files are opened, and each row is written once.

        `parse` turns a listing into rows with `relative_path`, `row_no`, `problem` and the columns
        of both tables. A row with a `problem` is quarantined; if its `row_no` is null, the whole
        file is marked as rejected. Other rows with a null `row_no` are dropped.
        """
        run_no = self._begin_run()
        listing_df = checkpoint(self._untaken(stage.list()))
        if listing_df.isEmpty():
            return
        parsed_df = parse(listing_df).filter(
            F.col("row_no").isNotNull() | F.col("problem").isNotNull()
        )
        rejection_cols = {
            *REJECTIONS.schema.names,
            *self.quarantine.layout.schema.names,
        }
        rejection = F.struct(
            *(name for name in parsed_df.columns if name in rejection_cols)
        )
        data_dirs, rejected_df = self.target.draft(
            parsed_df, F.when(F.col("problem").isNotNull(), rejection)
        )
        if rejected_df is None:
            processed_df = listing_df
        else:
            log.warning("files or rows were refused, see %s", self.quarantine.location)
            self.quarantine.append(
                find_new_rows(self.quarantine, rejected_df, self._lineage)
            )
            rejected_files_df = rejected_df.filter(F.col("row_no").isNull()).select(
                "relative_path", "problem"
            )
            processed_df = listing_df.join(rejected_files_df, "relative_path", "left")
        self._store_run(run_no, processed_df, data_dirs)

    def adopt(self, files_df: DataFrame) -> None:
        """Mark each `relative_path` as loaded, for a table populated outside this loader."""
        self._store_run(
            self._begin_run(), files_df.select("relative_path").distinct(), []
        )

    def _begin_run(self) -> int:
        if self._history.last_batch(WRITER_ID) != self.target.last_batch(WRITER_ID):
            delete_where(self._history, F.col("run_no") > self._last_stored_run())
        run_no = self._runs.last() + 1
        self._runs.write(run_no, "")
        return run_no

    def _store_run(
        self, run_no: int, processed_df: DataFrame, data_dirs: list[str]
    ) -> None:
        self._history.append(
            processed_df.withColumn("run_no", F.lit(run_no)), f"{WRITER_ID}#{run_no}"
        )
        self.target.commit(data_dirs, f"{WRITER_ID}#{run_no}")

    def _last_stored_run(self) -> int:
        return int(self.target.last_batch(WRITER_ID) or 0)

    def _untaken(self, listing_df: DataFrame) -> DataFrame:
        if self._history.is_blank():
            return listing_df
        processed_df = self.history().select(F.struct("*").alias("taken"))
        same_path, same_size, same_mtime = (
            F.col(column) == F.col("taken")[column] for column in FILE_KEY_COLUMNS
        )
        return listing_df.join(
            processed_df,
            same_path & (F.col("taken.problem").isNull() | same_size & same_mtime),
            "anti",
        )
