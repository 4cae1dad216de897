"""Versioned Parquet tables with atomic commits and snapshot isolation for readers.

Plain Parquet has no row-level updates, and overwriting a folder deletes the old rows before the
new ones exist. Each write therefore goes to a new folder and is committed by a small pointer file
that lists the folders in the new version. A failed job never updates the pointer.

A table supports one writer at a time. Commits never delete files, so a DataFrame stays valid after
the table changes, until the folders listed by `superseded_folders` are cleaned up.
"""

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType, VarcharType

from tarnmill.sources.paths import AppendOnlyLog, SharedPath

# Id partitioning groups consecutive ids into blocks, with a bounded number of partitions.
IDS_PER_BLOCK = 10_000_000
ID_BLOCKS = 1024

WRITE_SALTS = 4

# Tiered compaction: this many folders in one partition and tier are merged into one folder in the
# next tier. Folder count and write amplification both grow logarithmically with the append count.
FOLDERS_PER_TIER = 8
TIER_MARKER = "~"
WRITE_NAME_PATTERN = f"[0-9a-f]{{32}}{TIER_MARKER}*"

# The physical partition column, and the partition value that Spark uses for nulls.
PARTITION = "table_partition"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ASIDE = "set_aside"


class ConsumerLagError(RuntimeError):
    """Raised on an attempt to rewrite rows while a consumer still has unconsumed appends."""


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning and column defaults.

    Attributes:
        columns: The schema as a DDL string. Writing a value too long for a `varchar(n)` fails.
        partition_by: A date or timestamp column (one partition per day), an id column (one per
            id block) or a string column (hashed into `hash_partitions` buckets). Changes read
            and rewrite only the affected partitions.
        defaults: SQL expressions for the columns omitted from an insert.
    """

    columns: str
    partition_by: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    hash_partitions: int = 16

    @property
    def schema(self) -> StructType:
        schema = StructType.fromDDL(self.columns)
        for column in schema:
            if isinstance(column.dataType, VarcharType):
                column.dataType = StringType()
        return schema

    @property
    def lengths(self) -> dict[str, int]:
        """The maximum length of each `varchar` column, in characters."""
        columns = StructType.fromDDL(self.columns)
        return {
            c.name: c.dataType.length
            for c in columns
            if isinstance(c.dataType, VarcharType)
        }

    def conform(self, rows: DataFrame) -> DataFrame:
        """Match columns by name, ignoring case; fill omitted ones and drop unknown ones."""
        input_columns = {name.lower() for name in rows.columns}
        default_exprs = {
            n: F.expr(sql)
            for n, sql in self.defaults.items()
            if n.lower() not in input_columns
        }
        length_checks = {
            name: F.when(
                F.length(name) > max_length,
                F.raise_error(f"{name} is longer than {max_length} characters"),
            ).otherwise(F.col(name))
            for name, max_length in self.lengths.items()
        }
        return (
            rows.withColumns(default_exprs).to(self.schema).withColumns(length_checks)
        )

    def partition(self) -> Column:
        """Return an expression for each row's partition value."""
        column = self.partition_by
        data_type = column and self.schema[column].dataType
        if data_type is None:
            value = F.lit(None)
        elif isinstance(data_type, IntegralType):
            value = F.expr(f"pmod(`{column}` div {IDS_PER_BLOCK}, {ID_BLOCKS})")
        elif isinstance(data_type, StringType):
            value = F.pmod(F.xxhash64(column), self.hash_partitions)
        else:
            value = F.col(column).cast("date")
        return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION)).alias(PARTITION)


@dataclass(frozen=True)
class _Pointer:
    version: int
    layout: TableLayout
    folders: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    rewritten: bool = False
    added_columns: list[str] = field(default_factory=list)
    batches: dict[str, str] = field(default_factory=dict)


class Table:
    """A versioned Parquet table stored at `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._pointers = AppendOnlyLog(spark, f"{location}/_versions")
        self._own_writes = set()

    @classmethod
    def declare(
        cls, spark: SparkSession, location: str, layout: TableLayout
    ) -> "Table":
        """Open the table, creating an empty one if it does not exist."""
        table = cls(spark, location)
        if not table.exists():
            table._point_to(_Pointer(0, layout))
        return table

    @classmethod
    def create_as(
        cls, rows: DataFrame, location: str, layout: TableLayout | None = None
    ) -> "Table":
        """Create or replace a table from `rows`, using their schema by default."""
        table = cls(rows.sparkSession, location)
        layout = layout or TableLayout(rows.schema.toNullable().toDDL())
        table._require_consumers_current()
        folders = table._write(layout.conform(rows), layout)
        table._point_to(
            _Pointer(table.version, layout), folders=folders, rewritten=True
        )
        return table

    @property
    def version(self) -> int:
        """The current version, incremented on each commit, or 0 if the table does not exist."""
        return self._pointers.last()

    @property
    def layout(self) -> TableLayout:
        return self._pointer().layout

    def exists(self) -> bool:
        return self.version > 0

    def is_blank(self) -> bool:
        """Return whether the table has no data files, without running a Spark job."""
        return not self._pointer().folders

    def has_batch(self, batch: str) -> bool:
        """Return whether `batch`, a `writer#name` label, is that writer's last committed batch."""
        writer, _, name = batch.rpartition("#")
        return self.last_batch(writer) == name

    def last_batch(self, writer: str) -> str | None:
        return self._pointer().batches.get(writer)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to `partitions`, e.g. `{"2024-03-01"}`."""
        pointer = self._pointer()
        return self._scan(pointer, _filter_by_partitions(pointer.folders, partitions))

    def read_outside(self, partitions: Collection[str] | None) -> DataFrame:
        """Read the current rows that `read(partitions)` excludes."""
        pointer = self._pointer()
        return self._scan(
            pointer,
            _exclude_folders(
                pointer.folders, _filter_by_partitions(pointer.folders, partitions)
            ),
        )

    def read_appended(self, after: int, through: int) -> DataFrame:
        """Read the rows appended in the version range (`after`, `through`]."""
        return self._scan(self._pointer(), self.appended_folders(after, through))

    def appended_folders(self, after: int, through: int) -> list[str]:
        return [
            name
            for pointer in self._pointers_in(after, through)
            for name in pointer.appended
        ]

    def was_rewritten(self, after: int, through: int) -> bool:
        """Return whether rows were replaced or deleted in the version range (`after`, `through`]."""
        return any(pointer.rewritten for pointer in self._pointers_in(after, through))

    def consumer_positions(self, consumer: str) -> AppendOnlyLog:
        """Return the offset log in which a `ChangeFeed` records its last consumed version."""
        return AppendOnlyLog(self.spark, f"{self.location}/_consumers/{consumer}")

    def partitions_of(self, rows: DataFrame) -> set[str] | None:
        """Return the partition values of `rows`, or None (all) if they have no partition column.

        Collects at most one value per day, id block or hash bucket, regardless of row count.
        """
        layout = self.layout
        if layout.partition_by not in rows.columns:
            return None
        return {
            name for (name,) in rows.select(layout.partition()).distinct().collect()
        }

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows, matching columns by name. `batch` labels the write for `has_batch`."""
        pointer = self._pointer()
        new_folders = self._write(pointer.layout.conform(rows), pointer.layout)
        # Empty input produces no folders when partitioned, but an empty file when unpartitioned.
        if new_folders and (
            pointer.layout.partition_by
            or not self._scan(pointer, new_folders).isEmpty()
        ):
            self.commit(new_folders, batch)

    def draft(
        self, rows: DataFrame, rejection: Column
    ) -> tuple[list[str], DataFrame | None]:
        """Stage rows for `commit`, quarantining those with a non-null `rejection` in the same pass.

        Returns the folders to commit and a DataFrame of the `rejection` struct's fields, or None
        in its place if no rows were rejected.
        """
        layout = self.layout
        is_valid = F.col(ASIDE).isNull()
        flagged_df = rows.withColumn(ASIDE, rejection)
        masked_df = flagged_df.withColumns(
            {name: F.when(is_valid, F.col(name)) for name in rows.columns}
        )
        staging_layout = replace(
            layout,
            columns=f"{layout.columns}, {flagged_df.select(ASIDE).schema.toDDL()}",
        )
        partition = F.when(is_valid, layout.partition()).otherwise(ASIDE)
        folders = self._write(staging_layout.conform(masked_df), layout, partition)
        rejected_folders = _filter_by_partitions(folders, {ASIDE})
        rejections_df = (
            self._scan(_Pointer(0, staging_layout), rejected_folders).select(
                f"{ASIDE}.*"
            )
            if rejected_folders
            else None
        )
        return [
            folder for folder in folders if folder not in rejected_folders
        ], rejections_df

    def commit(self, folders: list[str], batch: str | None = None) -> None:
        """Commit staged folders and compact any tiers that are full."""
        pointer = self._pointer()
        active_folders = pointer.folders + folders
        while to_compact := _select_folders_to_compact(active_folders):
            tier = to_compact[0].count(TIER_MARKER) + 1
            df = self._scan(pointer, to_compact)
            df = df if pointer.layout.partition_by else df.hint("rebalance")
            active_folders = _exclude_folders(active_folders, to_compact) + self._write(
                df, pointer.layout, tier=tier
            )
        self._point_to(pointer, batch, folders=active_folders, appended=folders)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch: str | None = None,
    ) -> None:
        """Overwrite the table or the given partitions with `rows`, which may read from the table."""
        self._require_consumers_current()
        pointer = self._pointer()
        retained_folders = _exclude_folders(
            pointer.folders, _filter_by_partitions(pointer.folders, partitions)
        )
        folders = retained_folders + self._write(
            pointer.layout.conform(rows), pointer.layout
        )
        self._point_to(pointer, batch, folders=folders, rewritten=True)

    def compact(self) -> None:
        """Rewrite the whole table in as few files as its size allows."""
        pointer = self._pointer()
        self._point_to(
            pointer, folders=self._write(self.read().hint("rebalance"), pointer.layout)
        )

    def truncate(self) -> None:
        """Delete all rows, keeping the layout. Clears the batch history, so files are reloaded."""
        self._require_consumers_current()
        self._point_to(self._pointer(), folders=[], rewritten=True, batches={})

    def superseded_folders(self) -> list[str]:
        """List the data folders that neither the current version nor any consumer needs."""
        referenced = {*self._pointer().folders, *self._unconsumed_folders()}
        table_path = SharedPath(self.spark, self.location)
        superseded = []
        for name in (
            name
            for name in table_path.names()
            if re.fullmatch(WRITE_NAME_PATTERN, name)
        ):
            subfolders = [
                f"{name}/{child}"
                for child in table_path.child(name).names()
                if "=" in child
            ]
            if name not in referenced:
                superseded += (
                    _exclude_folders(subfolders, referenced)
                    if referenced.intersection(subfolders)
                    else [name]
                )
        return superseded

    def clean_up(self) -> list[str]:
        """Delete the superseded folders written by this instance.

        Returns the URLs of those from earlier runs, to be deleted with external storage tools.
        """
        remaining_urls = []
        for folder in self.superseded_folders():
            path = SharedPath(self.spark, f"{self.location}/{folder}")
            if folder.partition("/")[0] in self._own_writes:
                path.filesystem.delete(path.path, True)
            else:
                remaining_urls.append(path.url)
        return remaining_urls

    def add_column(self, name: str, data_type: str, default: str | None = None) -> None:
        """Add a column without rewriting data files. Existing rows get the constant `default`."""
        pointer = self._pointer()
        layout = pointer.layout
        if name.lower() in map(str.lower, layout.schema.names):
            raise ValueError(f"{self.location} already has a column {name}")
        new_layout = replace(
            layout,
            columns=StructType.fromDDL(
                f"{layout.columns}, `{name}` {data_type}"
            ).toDDL(),
            defaults={**layout.defaults, name: default or "NULL"},
        )
        self._point_to(
            pointer, layout=new_layout, added_columns=[*pointer.added_columns, name]
        )

    def copy_to(self, location: str) -> "Table":
        """Write a deep copy to `location`. Later changes to one table do not affect the other."""
        return Table.create_as(self.read(), location, self.layout)

    def _scan(self, pointer: _Pointer, folders: list[str]) -> DataFrame:
        schema = pointer.layout.schema
        for name in pointer.added_columns:
            # Spark's Parquet reader supplies this value for files that lack the column.
            schema[name].metadata["EXISTS_DEFAULT"] = pointer.layout.defaults[name]
        paths = [f"{self.location}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        rows: DataFrame,
        layout: TableLayout,
        partition: Column | None = None,
        tier: int = 0,
    ) -> list[str]:
        """Write rows to a new, uncommitted path and return the data folders."""
        name = uuid4().hex + TIER_MARKER * tier
        path = f"{self.location}/{name}"
        self._own_writes.add(name)
        if partition is None and layout.partition_by is None:
            rows.write.parquet(path)
            return [name]
        output_df = rows.withColumn(
            PARTITION, layout.partition() if partition is None else partition
        )
        if layout.partition_by:
            # Rebalancing avoids small files and splits partitions that are large in bytes.
            # Salting also splits those with many rows but few bytes, such as duplicate rows.
            salted_df = output_df.withColumn(
                "_salt", F.pmod(F.spark_partition_id(), WRITE_SALTS)
            )
            output_df = salted_df.hint("rebalance", PARTITION, "_salt").drop("_salt")
        output_df.write.partitionBy(PARTITION).parquet(path)
        return [
            f"{name}/{child}"
            for child in SharedPath(self.spark, path).names()
            if "=" in child
        ]

    def _unconsumed_folders(self) -> list[str]:
        consumers_path = SharedPath(self.spark, f"{self.location}/_consumers")
        if not consumers_path.exists():
            return []
        offset_logs = [
            log
            for log in map(self.consumer_positions, consumers_path.names())
            if log.last()
        ]
        min_offset = min(
            (int(log.read(log.last())) for log in offset_logs), default=self.version
        )
        return self.appended_folders(min_offset, self.version)

    def _require_consumers_current(self) -> None:
        if self._unconsumed_folders():
            raise ConsumerLagError(
                f"a consumer of {self.location} must first take its pending rows"
            )

    def _pointer(self, version: int | None = None) -> _Pointer:
        version = version or self.version
        if not version:
            raise FileNotFoundError(f"there is no table at {self.location}")
        metadata = json.loads(self._pointers.read(version))
        return _Pointer(**{**metadata, "layout": TableLayout(**metadata["layout"])})

    def _pointers_in(self, after: int, through: int) -> Iterator[_Pointer]:
        return map(self._pointer, range(after + 1, through + 1))

    def _point_to(
        self, previous: _Pointer, batch: str | None = None, **changes
    ) -> None:
        pointer = replace(
            previous, version=previous.version + 1, appended=[], rewritten=False
        )
        if batch:
            writer, _, name = batch.rpartition("#")
            changes["batches"] = {**previous.batches, writer: name}
        self._pointers.write(
            pointer.version, json.dumps(asdict(replace(pointer, **changes)))
        )


def _get_partition_value(folder: str) -> str:
    return folder.partition("=")[2] or NULL_PARTITION


def _filter_by_partitions(
    folders: list[str], partitions: Collection[str] | None
) -> list[str]:
    if partitions is None:
        return folders
    return [folder for folder in folders if _get_partition_value(folder) in partitions]


def _exclude_folders(folders: list[str], excluded: Collection[str]) -> list[str]:
    excluded = set(excluded)
    return [folder for folder in folders if folder not in excluded]


def _select_folders_to_compact(folders: list[str]) -> list[str]:
    """Return the folders in the lowest full tier, from each partition where that tier is full."""
    groups = defaultdict(list)
    for folder in folders:
        groups[folder.count(TIER_MARKER), _get_partition_value(folder)].append(folder)
    eligible_keys = sorted(
        key for key, group in groups.items() if len(group) >= FOLDERS_PER_TIER
    )
    return [
        folder
        for key in eligible_keys
        if key[0] == eligible_keys[0][0]
        for folder in groups[key]
    ]
