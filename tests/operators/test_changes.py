from datetime import date

import pytest
from pyspark.sql import functions as F

from tarnmill.operators import changes
from tarnmill.sources.table import TableLayout, Table
from tarnmill.workspace import materialize
from tests.support import assert_same_rows, executed_plans, max_partition_fraction

SCHEMA = "day date, name string, note string"
KEY_COLUMNS = ["day", "name"]
ONE, TWO = date(2024, 3, 1), date(2024, 3, 2)
EXISTING_ROWS = [
    (ONE, "a", "old"),
    (ONE, "a", "old"),
    (ONE, None, "old"),
    (TWO, "b", None),
]


@pytest.fixture(params=["day", None], ids=["partitioned", "whole"])
def table(request, frame, tmp_path):
    return Table.create_as(
        frame(EXISTING_ROWS, SCHEMA), str(tmp_path), TableLayout(SCHEMA, request.param)
    )


def test_update_assignments_use_pre_update_values(table):
    changes.update_where(
        table, F.col("name") > "a", {"name": F.col("note"), "note": F.col("name")}
    )
    assert_same_rows(table.read(), [*EXISTING_ROWS[:3], (TWO, None, "b")])


def test_update_can_move_rows_between_partitions(table):
    changes.update_where(table, F.col("name") == "b", {"day": F.lit(ONE)})
    assert_same_rows(table.read(), [*EXISTING_ROWS[:3], (ONE, "b", None)])


def test_delete_keeps_rows_where_predicate_is_null(table):
    changes.delete_where(table, F.col("name") >= "a")
    assert_same_rows(table.read(), [(ONE, None, "old")])


def test_unaffected_partitions_are_not_rewritten(frame, tmp_path):
    table = Table.create_as(
        frame(EXISTING_ROWS, SCHEMA), str(tmp_path), TableLayout(SCHEMA, "day")
    )
    first_day_files = table.read({str(ONE)}).inputFiles()
    changes.delete_where(table, F.col("name") == "b")
    assert table.read().inputFiles() == first_day_files


def test_noop_change_does_not_create_new_version(table):
    version = table.version
    changes.delete_where(table, F.col("name") == "nobody")
    changes.merge_insert(table, table.read(), KEY_COLUMNS)
    assert table.version == version


def test_merge_insert_keeps_source_duplicates_and_is_idempotent(table, frame):
    new_rows = [(None, "c", "new"), (None, "c", "new"), (TWO, "a", "new")]
    source = frame([(ONE, "a", "new"), (ONE, None, "new"), *new_rows], SCHEMA)
    for _ in range(2):
        changes.merge_insert(table, source, KEY_COLUMNS)
    assert_same_rows(table.read(), EXISTING_ROWS + new_rows)


def test_merge_insert_scans_source_twice(spark, table):
    source = spark.range(7777).selectExpr(f"DATE '{ONE}' AS day", "string(id) AS name")
    with executed_plans(spark) as plans:
        changes.merge_insert(table, source, KEY_COLUMNS)
    assert sum("Range (0, 7777" in plan for plan in plans) == 2


def test_merge_insert_spreads_hot_key_across_partitions(spark, table, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    source = spark.range(0, 80_000, 1, 8).selectExpr(
        f"DATE '{ONE}' AS day", "'guest' AS name"
    )
    assert (
        max_partition_fraction(
            changes.find_new_rows(table, materialize(source), KEY_COLUMNS)
        )
        < 0.7
    )


def test_merge_update_writes_null_values_and_never_matches_null_keys(table, frame):
    source = frame([(ONE, "a", None), (ONE, None, "new"), (TWO, "z", "new")], SCHEMA)
    changes.merge_update(table, source, KEY_COLUMNS, {"note": F.col("source.note")})
    assert_same_rows(
        table.read(), [(ONE, "a", None), (ONE, "a", None), *EXISTING_ROWS[2:]]
    )


def test_merge_update_fails_on_multiple_matches_without_latest_by(table, frame):
    source = frame([(TWO, "b", "y", 1), (TWO, "b", "x", 2)], f"{SCHEMA}, sent int")
    assignments = {"note": F.col("source.note")}
    with pytest.raises(Exception, match="several source rows"):
        changes.merge_update(table, source, KEY_COLUMNS, assignments)
    assert_same_rows(table.read(), EXISTING_ROWS)

    changes.merge_update(table, source, KEY_COLUMNS, assignments, latest_by=["sent"])
    assert_same_rows(table.read(), [*EXISTING_ROWS[:3], (TWO, "b", "x")])


def test_upsert_reports_outcome_per_row(frame):
    target = frame(
        [("a", "old", 1), ("b", "old", 2)], "name string, note string, own int"
    )
    source = frame([("b", "new"), ("c", "new")], "name string, note string")
    assert_same_rows(
        changes.apply_upsert(target, source, ["name"], {"note": F.col("source.note")}),
        [
            ("a", "old", 1, "untouched"),
            ("b", "new", 2, "matched"),
            ("c", "new", None, "inserted"),
        ],
    )


def test_null_keys_never_violate_uniqueness(frame):
    df = frame([*EXISTING_ROWS, (ONE, None, "again")], SCHEMA)
    assert_same_rows(changes.find_duplicate_keys(df, KEY_COLUMNS), [(ONE, "a", 2)])
