"""Incremental reads of the rows appended to a table since a consumer's last committed offset."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.sources.table import Table


class ChangeFeed:
    """A named consumer's feed of table appends. Its offset is persisted alongside the table.

    A new consumer starts at the current version, or at version 0 if `from_start` is set. Only
    appended directories are read, so cost scales with the size of the change, not of the table.
    The table rejects updates and deletes while there are unconsumed rows.
    """

    def __init__(self, table: Table, consumer: str, from_start: bool = False):
        self._table = table
        self._positions = table.consumer_positions(consumer)
        if not self._positions.last():
            self._move_to(0 if from_start else table.version)

    def pending(self) -> DataFrame:
        """Return unconsumed rows with a `change_action` column, without advancing the offset."""
        appended_rows = self._table.read_appended(self._position(), self._table.version)
        return appended_rows.withColumn("change_action", F.lit("INSERT"))

    def has_pending(self) -> bool:
        return not self.pending().isEmpty()

    def consume(self, handler: Callable[[DataFrame], None]) -> None:
        """Pass any pending rows to `handler` and commit the offset only if it succeeds."""
        offset = self._position()
        latest_version = self._table.version
        if self._table.appended_folders(offset, latest_version):
            handler(self._table.read_appended(offset, latest_version))
            self._move_to(latest_version)

    def maintain(
        self,
        apply_batch: Callable[[DataFrame, str], None],
        rebuild: Callable[[DataFrame], None],
    ) -> None:
        """Incrementally refresh a result derived from the table.

        `apply_batch` receives each pending append and a batch ID that is stable across retries. If
        rows were updated or deleted since the last offset, `rebuild` gets the full table instead.
        """
        offset = self._position()
        latest_version = self._table.version
        if self._table.was_rewritten(offset, latest_version):
            rebuild(self._table.read())
            self._move_to(latest_version)
            return
        for version in range(offset + 1, latest_version + 1):
            if self._table.appended_folders(version - 1, version):
                apply_batch(
                    self._table.read_appended(version - 1, version),
                    f"{self._table.location}#{version}",
                )
                self._move_to(version)

    def _position(self) -> int:
        return int(self._positions.read(self._positions.last()))

    def _move_to(self, version: int) -> None:
        self._positions.write(self._positions.last() + 1, str(version))
