from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarnmill.functions.times import timestamp_ntz_literal
from tarnmill.operators.changes import delete_where, update_where
from tarnmill.sources.change_feed import ChangeFeed
from tarnmill.sources.paths import AppendOnlyLog
from tarnmill.sources.table import WRITE_SALTS, TableLayout, Table
from tests.support import assert_same_rows, column, rows

SCHEMA = "id bigint, name string"
DAILY_LAYOUT = TableLayout("id bigint, time timestamp_ntz", partition_by="time")
MONDAY = datetime(2024, 3, 4, 23, 59)
TUESDAY = datetime(2024, 3, 5)


@pytest.fixture
def table(frame, tmp_path):
    return Table.create_as(
        frame([(1, "a"), (2, None)], SCHEMA), str(tmp_path / "table")
    )


def test_declare_creates_empty_table_and_preserves_existing_data(
    spark, frame, tmp_path
):
    assert not Table(spark, str(tmp_path)).exists()
    table = Table.declare(spark, str(tmp_path), TableLayout(SCHEMA))
    assert table.read().columns == ["id", "name"] and table.read().isEmpty()
    table.append(frame([(1, "a")], SCHEMA))
    assert rows(Table.declare(spark, str(tmp_path), TableLayout(SCHEMA)).read()) == [
        (1, "a")
    ]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_plain_append_is_not_idempotent(table):
    table.append(table.read())
    assert table.read().count() == 4


def test_append_matches_columns_by_name_and_fills_defaults(spark, frame, tmp_path):
    layout = TableLayout(
        "id bigint, name string, open boolean", defaults={"open": "true"}
    )
    table = Table.declare(spark, str(tmp_path), layout)
    table.append(frame([("unknown", 3)], "extra string, ID int"))
    table.append(frame([(4, None)], "id int, open boolean"))
    assert_same_rows(table.read(), [(3, None, True), (4, None, None)])


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    failing_expr = F.when(F.col("id") == 99, F.raise_error("broken")).otherwise("x")
    with pytest.raises(Exception, match="broken"):
        write(table, spark.range(100).withColumn("name", failing_expr))
    assert_same_rows(table.read(), [(1, "a"), (2, None)])


def test_truncate_does_not_affect_existing_snapshots_or_copies(table, tmp_path):
    snapshot_df = table.read()
    table_copy = table.copy_to(str(tmp_path / "copy"))
    table.truncate()
    assert (table.read().count(), snapshot_df.count(), table_copy.read().count()) == (
        0,
        2,
        2,
    )


def test_create_as_replaces_existing_data_and_schema(frame, table):
    Table.create_as(frame([(True,)], "flag boolean"), table.location)
    assert rows(table.read()) == [(True,)]


def test_added_column_default_applies_to_existing_and_new_rows(frame, table):
    table.add_column("filled", "boolean", default="false")
    table.add_column("note", "string")
    table.append(frame([(3, "c")], SCHEMA))
    table.append(frame([(4, None)], "id bigint, filled boolean"))
    assert_same_rows(
        table.read().drop("name"),
        [(1, False, None), (2, False, None), (3, False, None), (4, None, None)],
    )
    assert table.read().filter("NOT filled").count() == 3
    with pytest.raises(ValueError, match="already has"):
        table.add_column("FILLED", "boolean")


def test_partitions_are_read_and_replaced_independently(frame, tmp_path):
    initial_df = frame([(1, MONDAY), (2, TUESDAY), (3, None)], DAILY_LAYOUT.columns)
    table = Table.create_as(initial_df, str(tmp_path), DAILY_LAYOUT)
    affected_partitions = table.partitions_of(initial_df.filter("id <> 2"))
    assert_same_rows(table.read(affected_partitions), [(1, MONDAY), (3, None)])
    table.replace(frame([(4, TUESDAY)], DAILY_LAYOUT.columns), affected_partitions)
    assert_same_rows(table.read(), [(2, TUESDAY), (4, TUESDAY)])
    assert table.partitions_of(initial_df.select("id")) is None


def test_skewed_partition_is_written_by_multiple_tasks(spark, configure, tmp_path):
    skewed_df = spark.range(20_000, numPartitions=16).withColumn(
        "time", timestamp_ntz_literal(MONDAY)
    )

    def write_and_count_files(name):
        return len(
            Table.create_as(skewed_df, str(tmp_path / name), DAILY_LAYOUT)
            .read()
            .inputFiles()
        )

    assert write_and_count_files("too small to divide") == 1
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "64"})
    assert write_and_count_files("salted") == WRITE_SALTS
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"})
    assert write_and_count_files("split by size") > WRITE_SALTS


def test_partition_is_not_a_reserved_column_name(frame, tmp_path):
    layout = TableLayout("id bigint, partition string", partition_by="id")
    table = Table.create_as(
        frame([(-1, "mine")], layout.columns), str(tmp_path), layout
    )
    assert rows(table.read()) == [(-1, "mine")]


def test_compact_preserves_rows_and_reduces_file_count(table):
    table.append(table.read())
    before_df = table.read()
    table.compact()
    assert len(table.read().inputFiles()) == 1 < len(before_df.inputFiles())
    assert_same_rows(table.read(), rows(before_df))


def test_batch_id_persists_across_writes_without_batch_id(table):
    table.append(table.read(), batch="stream#1")
    table.replace(table.read())
    assert table.has_batch("stream#1") and not table.has_batch("stream#2")


def test_append_only_log_tracks_last_entry_and_rejects_overwrites(spark, tmp_path):
    log = AppendOnlyLog(spark, str(tmp_path / "notes"))
    for i in range(10):
        assert log.last() == i
        log.write(i + 1, f"é{i}")
    with pytest.raises(FileExistsError):
        log.write(3, "again")
    assert log.read(3) == "é2"


def test_varchar_length_is_enforced_on_append_replace_and_update(
    spark, frame, tmp_path
):
    table = Table.declare(
        spark, str(tmp_path), TableLayout("id bigint, name varchar(3)")
    )
    table.append(frame([(1, "é🙂é"), (2, None)], SCHEMA))
    too_long_df = frame([(3, "abc ")], SCHEMA)
    update = partial(update_where, table, F.col("id") == 2, {"name": F.lit("abcd")})
    for write in (
        partial(table.append, too_long_df),
        partial(table.replace, too_long_df),
        update,
    ):
        with pytest.raises(Exception, match="name is longer than 3"):
            write()
    assert_same_rows(table.read(), [(1, "é🙂é"), (2, None)])


@pytest.mark.parametrize("partition_by", ["time", None])
def test_repeated_appends_trigger_auto_compaction(
    spark, frame, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr("tarnmill.sources.table.FOLDERS_PER_TIER", 3)
    table = Table.declare(
        spark, str(tmp_path), TableLayout(DAILY_LAYOUT.columns, partition_by)
    )
    feed = ChangeFeed(table, "slow")
    for row_id in range(10):
        table.append(frame([(row_id, TUESDAY)], DAILY_LAYOUT.columns))
    assert len({url.rpartition("/")[0] for url in table.read().inputFiles()}) == 2
    table.clean_up()
    assert (
        sorted(column(table.read()))
        == sorted(column(feed.pending()))
        == list(range(10))
    )


def test_clean_up_removes_only_superseded_folders_from_current_run(
    spark, frame, tmp_path
):
    def read_ids_on_disk():
        arrow_tables = map(pq.read_table, tmp_path.rglob("*.parquet"))
        return sorted(
            row_id
            for arrow_table in arrow_tables
            for row_id in arrow_table["id"].to_pylist()
        )

    Table.create_as(
        frame([(1, MONDAY), (2, TUESDAY)], DAILY_LAYOUT.columns),
        str(tmp_path),
        DAILY_LAYOUT,
    )
    table = Table(spark, str(tmp_path))
    table.append(frame([(3, MONDAY), (4, TUESDAY)], DAILY_LAYOUT.columns))
    (tmp_path / "notes").mkdir()
    delete_where(table, F.col("id") % 2 == 1)
    [previous_run_dir] = table.clean_up()
    assert column(spark.read.parquet(previous_run_dir)) == [1]
    assert read_ids_on_disk() == [1, 2, 4] and (tmp_path / "notes").exists()
    assert sorted(column(table.read())) == [2, 4]
