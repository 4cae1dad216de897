import json
from datetime import date

import pytest

from tarnmill.plans.audience import audits, loading, maintenance
from tarnmill.plans.audience.dashboard import AudienceWarehouse
from tarnmill.sources.table import ConsumerLagError, Table
from tests.game_data import at, make_event, game_logs, ip_locations, make_log_json
from tests.support import assert_same_rows, column, rows, corrupt_input_files

# Synthetic log files, some deliberately malformed.
MIXED_FILES = {
    "mixed.json": json.dumps(
        [{"user_login": 7, "User_Event": 1}, {"user_event": "x" * 26}, None]
    ),
    "cut.json": '[{"user_login": "a"},',
    "blank.json": "",
    "none.json": "[]",
}
INITIAL_FILES = {
    "first.json": make_log_json(("ann", "03-01 10:00"), ("ann", "03-01 10:45"))
}
LATE_FILES = {
    "late.json": make_log_json(("ann", "03-01 10:15"), ("ann", "03-01 10:45"))
}


def test_load_raw_keeps_all_array_elements_and_reports_malformed_files(
    spark, land, tmp_path
):
    raw_table = Table.declare(spark, str(tmp_path / "raw"), loading.RAW_LOGS)
    for batch in (MIXED_FILES, {}):
        loading.load_raw(land(batch), raw_table, str(tmp_path / "report"))
    assert sorted(column(raw_table.read().select("log_file_row_id"))) == [1, 2, 3]
    report_df = Table(spark, str(tmp_path / "report")).read()
    assert sorted(column(report_df)) == ["blank.json", "cut.json"]


def test_load_quarantines_invalid_rows_once_and_ingests_repaired_file(
    spark, land, tmp_path
):
    warehouse = AudienceWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.load(land(MIXED_FILES))
    warehouse.load(land({"cut.json": '[{"user_login": "a"}]'}))
    assert_same_rows(
        warehouse.loaded.read().select(
            *loading.LINEAGE_COLUMNS, "user_login", "user_event"
        ),
        [
            ("mixed.json", 1, "7", None),
            ("mixed.json", 3, None, None),
            ("cut.json", 1, "a", None),
        ],
    )
    assert_same_rows(
        warehouse.quarantine.read().selectExpr(
            *loading.LINEAGE_COLUMNS, "length(rejected_log) > 26"
        ),
        [("mixed.json", 2, True), ("cut.json", None, None), ("blank.json", None, None)],
    )


def test_job_resumes_between_layers_and_rerun_is_noop(spark, land, tmp_path):
    location = str(tmp_path / "warehouse")
    ip_ranges = ip_locations(spark)
    AudienceWarehouse(spark, location).load(land(INITIAL_FILES))
    AudienceWarehouse(spark, location).enrich(ip_ranges)

    warehouse = AudienceWarehouse(spark, location)
    expected = [
        ("10 to 19 mins", "Mid-morning", 1),
        ("30 to 39 mins", "Mid-morning", 1),
    ]
    assert_same_rows(warehouse.run(land(LATE_FILES), ip_ranges), expected)

    tables = (
        warehouse.loaded,
        warehouse.quarantine,
        warehouse.enriched,
        warehouse.heatmap,
    )
    versions = [table.version for table in tables]
    assert_same_rows(warehouse.run(land({}), ip_ranges), expected)
    assert [table.version for table in tables] == versions


def test_incremental_run_skips_earlier_days_and_retry_does_not_double_count(
    spark, land, tmp_path, crash_once
):
    warehouse = AudienceWarehouse(spark, str(tmp_path / "warehouse"))
    ip_ranges = ip_locations(spark)
    warehouse.run(land(INITIAL_FILES), ip_ranges)
    corrupt_input_files(warehouse.loaded.read())
    corrupt_input_files(warehouse.enriched.read())

    crash_once(warehouse.heatmap, "replace", after=True)
    with pytest.raises(RuntimeError, match="simulated crash"):
        warehouse.run(
            land({"second.json": make_log_json(("ann", "03-09 10:00"))}), ip_ranges
        )
    counts = warehouse.run(
        land({"third.json": make_log_json(("ann", "03-09 10:05"))}), ip_ranges
    )
    assert_same_rows(
        counts, [("> 40 mins", "Mid-morning", 2), ("< 10 mins", "Mid-morning", 1)]
    )


def test_erased_gamer_is_not_reingested(spark, land, tmp_path):
    warehouse = AudienceWarehouse(spark, str(tmp_path / "warehouse"))
    ip_ranges = ip_locations(spark)
    stage = land(
        INITIAL_FILES
        | {"bob.json": make_log_json(("bob", "03-01 10:00"), ("bob", "03-01 10:05"))}
    )
    warehouse.load(stage)
    with pytest.raises(ConsumerLagError):
        maintenance.erase_gamer(warehouse.loaded, warehouse.enriched, "ann")

    warehouse.erase("ann", ip_ranges)
    assert rows(warehouse.run(stage, ip_ranges)) == [("< 10 mins", "Mid-morning", 1)]
    assert column(warehouse.loaded.read(), "user_login") == ["bob", "bob"]
    assert column(warehouse.enriched.read(), "gamer_name") == ["bob", "bob"]


def test_ingest_status_returns_one_row_per_file(spark, land):
    loads = [("mixed.json", "03-01"), ("mixed.json", "03-02"), ("gone.json", "03-01")]
    logs = game_logs(
        spark,
        *(
            make_event("a", None, file=file, loaded=loaded_at)
            for file, loaded_at in loads
        )
    )
    status_df = audits.ingest_status(land(MIXED_FILES).read(), logs)
    assert_same_rows(
        status_df.select("log_file_name", "status", "load_count"),
        [
            ("mixed.json", "loaded", 2),
            ("gone.json", "archived", 1),
            ("none.json", "waiting", 0),
            ("cut.json", "unreadable", 0),
            ("blank.json", "unreadable", 0),
        ],
    )


def test_unreadable_and_empty_files_count_toward_expected_rows(spark, land):
    counts = audits.reconcile_layers(
        land(MIXED_FILES | INITIAL_FILES).read(), ip_locations(spark), 1
    )
    assert rows(counts.drop("arrival_date")) == [(5, 5, 5, 2, 2, True, False, True)]


def test_schema_drift_reports_added_removed_and_null_fields(frame):
    log_files = [
        (at("03-01 10:00"), '[{"old": 1}, {}, 5]'),
        (at("03-02 10:00"), '[{"new": null}]'),
    ]
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    assert_same_rows(
        audits.detect_schema_drift(
            frame(log_files, "last_modified timestamp_ntz, body string")
        ),
        [
            (first_day, "old", 2, 1, 1),
            (first_day, "new", 2, 0, 0),
            (second_day, "old", 1, 0, 0),
            (second_day, "new", 1, 1, 0),
        ],
    )
