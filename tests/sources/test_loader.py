import pytest
from pyspark.sql import functions as F

from tarnmill.sources.json_files import explode_json_arrays
from tarnmill.sources.loader import REJECTIONS, Loader
from tarnmill.sources.table import TableLayout, Table
from tests.support import assert_same_rows, column, executed_plans

DOCUMENTS_LAYOUT = TableLayout("relative_path string, row_no bigint, document variant")

# Synthetic files; one is deliberately truncated.
STAGED_FILES = {"a": "[1, 1]", "_none": "[]", "cut": "[1"}


@pytest.fixture
def loader(spark, tmp_path):
    target = Table.declare(spark, str(tmp_path / "documents"), DOCUMENTS_LAYOUT)
    return Loader(target, Table.declare(spark, str(tmp_path / "refused"), REJECTIONS))


def load(loader, stage):
    """Run the loader and return the sorted relative paths of the files it read."""
    read_paths = []

    def parse(listing_df):
        read_paths.extend(column(listing_df, "relative_path"))
        return explode_json_arrays(stage.read(listing_df))

    loader.load(stage, parse)
    return sorted(read_paths)


def history(loader):
    return loader.files().select(
        "relative_path", "run_no", "rows_stored", F.isnull("problem")
    )


def test_file_is_reprocessed_only_if_rejected_and_modified(loader, land):
    assert load(loader, land(STAGED_FILES)) == sorted(STAGED_FILES)
    assert load(loader, land({})) == []
    later_files = {"a": "[2]", "copy of a": "[1, 1]", "cut": "[1]"}
    assert load(loader, land(later_files)) == ["copy of a", "cut"]
    assert_same_rows(
        history(loader),
        [
            ("a", 1, 2, True),
            ("_none", 1, 0, True),
            ("copy of a", 3, 2, True),
            ("cut", 3, 1, True),
        ],
    )


@pytest.mark.parametrize("after", [False, True], ids=["before the commit", "after it"])
def test_crash_recovery_loads_each_file_exactly_once(loader, land, crash_once, after):
    stage = land(STAGED_FILES)
    crash_once(loader.target, "commit", after)
    with pytest.raises(RuntimeError, match="simulated crash"):
        load(loader, stage)
    assert loader.history().count() == 3 * after

    load(Loader(loader.target, loader.quarantine), stage)
    run_no = 1 if after else 2
    expected = [
        ("a", run_no, 2, True),
        ("_none", run_no, 0, True),
        ("cut", run_no, 0, False),
    ]
    assert_same_rows(history(loader), expected)
    assert loader.history().count() == 3 and column(loader.quarantine.read()) == ["cut"]


def test_truncated_table_is_reloaded(loader, land):
    stage = land(STAGED_FILES)
    load(loader, stage)
    loader.target.truncate()
    assert (
        load(loader, stage) == sorted(STAGED_FILES)
        and loader.target.read().count() == 2
    )


def test_files_are_parsed_only_by_target_write_job(spark, loader, land):
    with executed_plans(spark) as plans:
        load(loader, land(STAGED_FILES))
    [parse_plan] = [plan for plan in plans if "from_json" in plan]
    assert loader.target.location in parse_plan
