"""Export tables for external tools as plain Parquet directories with only the current rows."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tarnmill.sources.paths import SharedPath
from tarnmill.sources.table import TableLayout

log = logging.getLogger(__name__)


class Export:
    """A Parquet export at `location`, usable as a table by `update_where` and `delete_where`.

    New data is written to a sibling staging directory and renamed into place, so a failed write
    leaves the old rows readable. Data not written by this instance is backed up, not deleted.
    """

    def __init__(self, spark: SparkSession, location: str, layout: TableLayout):
        self.spark = spark
        self.location = location.rstrip("/")
        self.layout = layout
        self._own_files = None

    def read(self, partitions: None = None) -> DataFrame:
        """Read the exported rows. The DataFrame is valid until the export is overwritten."""
        return self.spark.read.schema(self.layout.schema).parquet(self.location)

    def partitions_of(self, rows: DataFrame) -> None:
        """Return None, since exports are not partitioned."""

    def replace(self, rows: DataFrame, partitions: None = None) -> None:
        """Overwrite the export with `rows`, which may be derived from its current contents."""
        target_dir = SharedPath(self.spark, self.location)
        staging_dir = self._sibling("draft")
        backup_dir = self._sibling("replaced")
        try:
            self.layout.conform(rows).write.parquet(staging_dir.url)
            if target_dir.exists():
                target_dir.rename(backup_dir)
            staging_dir.rename(target_dir)
        finally:
            if backup_dir.exists() and not target_dir.exists():
                backup_dir.rename(target_dir)
            staging_dir.filesystem.delete(staging_dir.path, True)

        if backup_dir.exists() and backup_dir.names() == self._own_files:
            backup_dir.filesystem.delete(backup_dir.path, True)
        elif backup_dir.exists():
            log.warning(
                "what %s held before is now in %s", self.location, backup_dir.url
            )
        self._own_files = target_dir.names()

    def _sibling(self, purpose: str) -> SharedPath:
        parent, _, name = SharedPath(self.spark, self.location).url.rpartition("/")
        return SharedPath(self.spark, f"{parent}/{name}-{purpose}-{uuid4().hex}")
