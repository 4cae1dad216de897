from datetime import datetime

import pytest

from tarnmill.plans.vehicles import decoding, inventory, lookups
from tarnmill.sources.table import Table
from tests.support import assert_same_rows, column, get_physical_plan, rows

# Synthetic lookup files and VINs.
LOOKUP_TEXTS = {
    "wmi_to_manuf.csv": "h\nAAA,1,Maker,,Car\nBBB,n/a,Lost",
    "manuf_to_make.csv": "h\n1,Make,10\n1,Sister,11",
    "model_year.csv": "h\nY,2020",
    "manuf_plants.csv": "h\n10,P,Plant\n11,Q,Other",
    "make_model_vds.csv": "h\n10,1,One,CLEAR\n10,2,Two,CLEAR\n10,3,X,TRIMS,Sport\n10,3,X,TRIMS",
}
VALID_VIN = "AAACLEAR0YP1"
FAILED_LOOKUP_BY_VIN = {
    "aaaCLEAR0YP1": "maker",
    "BBBCLEAR0YP1": "make",
    "AAA": "plant",
    "AAACLEAR0ZP1": "year",
    "AAACLEAR0YQ1": "model",
    "AAATRIMS0YP1": "ambiguous",
}
STOCK_SCHEMA = "vin string, manuf_name string, model_name string, desc1 string"


@pytest.fixture(scope="module")
def codes(files):
    return lookups.read_lookups(files(LOOKUP_TEXTS))


@pytest.fixture
def stock(frame, tmp_path):
    undecodable = [(vin, None, None, "note") for vin in (*FAILED_LOOKUP_BY_VIN, None)]
    vehicles = [
        (VALID_VIN, None, "Typed", "note"),
        (VALID_VIN, "", None, "note"),
        *undecodable,
    ]
    initial_df = frame(vehicles, STOCK_SCHEMA)
    return Table.create_as(initial_df, str(tmp_path / "stock"), inventory.INVENTORY)


def test_load_lookups_reports_type_mismatches(spark, files, tmp_path):
    lookups.load_lookups(files(LOOKUP_TEXTS), str(tmp_path))
    cast_errors_df = Table(spark, str(tmp_path / "misfits")).read()
    assert rows(cast_errors_df) == [("wmi_to_manuf.csv", 2, "manuf_id", "n/a")]


def test_sql_function_decodes_single_vin_or_whole_table(spark, codes, stock):
    decoding.register_decoder(spark, codes)
    single_vin_df = spark.sql("SELECT * FROM decode_vin(:vin)", args={"vin": VALID_VIN})
    assert len(single_vin_df.columns) == 16 and sorted(
        column(single_vin_df, "model_name")
    ) == ["One", "Two"]

    all_vins_df = spark.sql(
        "SELECT d.* FROM {stock} s, LATERAL decode_vin(s.vin) d", stock=stock.read()
    )
    assert_same_rows(
        all_vins_df,
        rows(decoding.decode(stock.read(), codes).select(*single_vin_df.columns)),
    )


def test_small_lookups_are_broadcast_when_auto_broadcast_is_disabled(
    codes, stock, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Exchange hashpartitioning" not in get_physical_plan(
        decoding.decode(stock.read(), codes)
    )


def test_decode_handles_lookups_too_large_to_broadcast(codes, stock, no_broadcasts):
    decoded_df = decoding.decode(stock.read(), codes)
    assert "Broadcast" not in get_physical_plan(decoded_df)
    assert sorted(column(decoded_df, "model_name")) == [
        "One",
        "One",
        "Two",
        "Two",
        "X",
        "X",
    ]


def test_diagnosis_reports_first_failed_lookup(codes, stock):
    reasons_df = inventory.diagnose_undecoded_vins(stock.read(), codes)
    assert dict(rows(reasons_df.select("vin", "reason"))) == FAILED_LOOKUP_BY_VIN


def test_backfill_updates_only_pending_rows_with_unambiguous_match(
    spark, codes, stock, tmp_path
):
    report_path = str(tmp_path / "ambiguous")
    assert inventory.backfill(stock, codes, report_path)[:2] == (8, 7)
    backfilled_df = stock.read()
    assert_same_rows(
        backfilled_df.filter(backfilled_df.vin == VALID_VIN).select(
            "manuf_name", "model_name", "desc1"
        ),
        [("Maker", "Typed", None), ("", None, "note")],
    )
    assert column(Table(spark, report_path).read(), "vin") == ["AAATRIMS0YP1"]

    version = stock.version
    assert inventory.backfill(stock, codes, report_path)[:2] == (7, 7)
    assert stock.version == version
    assert_same_rows(stock.read(), rows(backfilled_df))


def test_upsert_applies_latest_record_without_overwriting_with_nulls(
    frame, land, tmp_path
):
    initial_df = frame(
        [("V1", "red", "tan")], "vin string, exterior string, interior string"
    )
    stock = Table.create_as(initial_df, str(tmp_path / "stock"), inventory.INVENTORY)
    newer_csv = "Exterior,VIN\ngrey,V1\nblue,V1\nnone,"
    older_csv = "vin,interior\nV1,black\nV2,tan"
    stage = land({"a": newer_csv, "b": older_csv})
    modified_times = [("a", datetime(2024, 3, 2)), ("b", datetime(2024, 3, 1))]
    listing_df = frame(
        modified_times, "relative_path string, last_modified timestamp_ntz"
    )
    for _ in range(2):
        records_df = inventory.read_stock_files(stage, str(tmp_path / "damaged"))
        inventory.upsert_stock(stock, records_df, listing_df)
    merged_df = stock.read().select(*initial_df.columns)
    assert_same_rows(merged_df, [("V1", "blue", "tan"), ("V2", None, "tan")])


def test_stock_files_can_populate_any_inventory_column(spark, land, tmp_path):
    stock = Table.declare(spark, str(tmp_path / "stock"), inventory.INVENTORY)
    quarantine = Table.declare(
        spark, str(tmp_path / "quarantine"), inventory.STOCK_QUARANTINE
    )
    stage = land({"a": "MPG,lot_row,vin\n30,7,V1"})
    for _ in range(2):
        inventory.load_stock_files(stage, stock, quarantine)
    assert rows(stock.read()) == [("V1", *[None] * 16, "30")]


def test_single_row_upsert_rewrites_one_partition(spark, land, tmp_path):
    initial_df = spark.range(200).selectExpr("'V' || id AS vin")
    stock = Table.create_as(initial_df, str(tmp_path / "stock"), inventory.INVENTORY)
    files_before = set(stock.read().inputFiles())
    stage = land({"a": "vin,exterior\nV7,red"})
    records_df = inventory.read_stock_files(stage, str(tmp_path / "damaged"))
    outcomes_df = (
        inventory.upsert_stock(stock, records_df, stage.list())
        .groupBy("outcome")
        .count()
    )
    assert dict(rows(outcomes_df)) == {"matched": 1, "untouched": 199}
    assert (
        len(files_before) == 16
        and len(files_before - set(stock.read().inputFiles())) == 1
    )


def test_values_exceeding_max_length_are_rejected_not_truncated(files, land, tmp_path):
    trims_csv = f"h\n10,1,{'n' * 26},CLEAR,{'é' * 25}\n10,2,Two,WORDY,fits,{'w' * 26},{'w' * 26}"
    codes = lookups.read_lookups(
        files(LOOKUP_TEXTS | {"make_model_vds.csv": trims_csv})
    )
    records = [
        VALID_VIN,
        "AAAWORDY0YP1,red",
        f"{VALID_VIN},{'r' * 51},{'9' * 26}",
        "," + "r" * 50,
    ]
    stage = land(
        {"a": "\n".join(["vin,exterior,mpg", *records]), "damaged": b"vin\n\xe9"}
    )
    result_df = inventory.ingest_stock(stage, codes, str(tmp_path / "intake"))
    assert_same_rows(
        result_df.select("row_no", "outcome", "overlong_column", "exterior", "desc1"),
        [
            (1, "filled", None, None, "é" * 25),
            (2, "fill_refused", "desc2", "red", None),
            (3, "refused", "exterior", "r" * 51, None),
            (4, "unchanged", None, "r" * 50, None),
        ],
    )
