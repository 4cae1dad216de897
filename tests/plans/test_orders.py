import gzip
from datetime import datetime
from fractions import Fraction

import pytest

from tarnmill.operators.ordering import with_sequence
from tarnmill.plans.orders import book, fruit
from tarnmill.sources.inputs import SCHEMAS
from tarnmill.sources.stage import Inbox
from tarnmill.sources.table import Table
from tests.support import assert_same_rows, column, rows


def order(form_id, ingredients, name="Ann", hour=9):
    return form_id, datetime(2024, 3, 1, hour), "order", name, ingredients, None, None


def make_order_edit(form_id, order_uid, filled, hour=9):
    return form_id, datetime(2024, 3, 1, hour), "kitchen", None, None, order_uid, filled


@pytest.fixture
def forms(frame):
    return lambda *submissions: frame(submissions, SCHEMAS["order_forms"])


@pytest.fixture
def orders(spark, tmp_path):
    return Table.declare(spark, str(tmp_path / "book"), book.ORDER_BOOK)


def test_place_orders_continues_sequence_and_deduplicates_across_batches(
    spark, forms, orders, tmp_path
):
    quarantine = Table.declare(spark, str(tmp_path / "refused"), book.FORM_QUARANTINE)
    valid_forms = [
        order(1, ["b", "a", "b"], hour=10),
        order(2, ["a"], None),
        order(2, ["a"], None),
    ]
    invalid_ingredients = [None, [], ["a"] * 6, ["a", None], ["a" * 200]]
    invalid_forms = [
        order(n, items) for n, items in enumerate(invalid_ingredients, 10)
    ] + [order(15, ["a"], "n" * 101)]

    first_batch = book.place_orders(
        orders, forms(*valid_forms, *invalid_forms), quarantine
    )
    assert_same_rows(
        first_batch.select("order_uid", "form_id", "ingredients", "order_filled"),
        [(1, 2, "a ", False), (3, 1, "b a b ", False)],
    )
    second_batch = book.place_orders(
        orders, forms(*valid_forms, *invalid_forms, order(3, ["c"], hour=1)), quarantine
    )
    assert rows(second_batch.select("order_uid", "form_id")) == [(5, 3)]
    assert sorted(column(quarantine.read(), "form_id")) == list(range(10, 16))


def test_conflicting_concurrent_insert_aborts_batch(
    spark, frame, forms, orders, tmp_path, monkeypatch
):
    def sequence_with_concurrent_insert(*args):
        orders.append(frame([(1,)], "order_uid bigint"))
        return with_sequence(*args)

    monkeypatch.setattr(book, "with_sequence", sequence_with_concurrent_insert)
    quarantine = Table.declare(spark, str(tmp_path / "refused"), book.FORM_QUARANTINE)
    with pytest.raises(ValueError, match="ambiguous"):
        book.place_orders(orders, forms(order(1, ["a"])), quarantine)
    assert orders.read().count() == 1


def test_order_timestamp_defaults_to_current_time(frame, orders):
    orders.append(frame([(1,)], "order_uid bigint"))
    [(filled, order_ts)] = rows(orders.read().select("order_filled", "order_ts"))
    assert filled is False and abs(datetime.now() - order_ts).days < 1


def test_fulfil_orders_applies_latest_edit_even_if_null(spark, frame, forms, orders):
    existing_orders = [(1, False), (3, True), (5, False)]
    orders.append(frame(existing_orders, "order_uid bigint, order_filled boolean"))
    edits = [
        make_order_edit(9, 1, True),
        make_order_edit(1, 1, None, hour=10),
        make_order_edit(2, 3, True),
        make_order_edit(3, 3, False),
    ]
    book.fulfil_orders(
        orders,
        forms(*edits, make_order_edit(4, 77, True), make_order_edit(5, None, True)),
    )
    filled_flags = dict(rows(orders.read().select("order_uid", "order_filled")))
    assert filled_flags == {1: None, 3: False, 5: False}
    assert sorted(column(book.pending_orders(orders.read()))) == [3, 5]
    assert not spark.catalog.tableExists("kitchen_edits")


def test_legacy_table_migration_backfills_filled_flag_and_corrects_name(
    frame, tmp_path
):
    names = frame([(None,), ("",), ("Quo ",), ("Quo  ",)], "name_on_order string")
    legacy_table = Table.create_as(names, str(tmp_path))
    book.add_filled_flag(legacy_table)
    book.correct_name(legacy_table, "Quo ", "Quo")
    assert_same_rows(
        legacy_table.read(),
        [(None, True), ("", False), ("Quo", False), ("Quo  ", False)],
    )


def test_file_with_invalid_record_is_rejected_and_kept_in_inbox(spark, files, tmp_path):
    invalid_records = {
        "three": "a%1%2",
        "one": "a",
        "long": "a" * 26 + "%1",
        "sign": "a%-1",
        "cr": "a%1\r",
    }
    invalid_files = {
        name: f"x\ny\nfine%1\n{record}" for name, record in invalid_records.items()
    }
    inbox = Inbox(files(invalid_files | {"good": "100%%\n\n Fig %07\n\n%\n"}))
    options = Table.declare(spark, str(tmp_path / "fruit"), fruit.FRUIT_OPTIONS)
    fruit.load_fruit(inbox, options, str(tmp_path / "aborted"))

    assert_same_rows(options.read(), [("good", 7, " Fig "), ("good", None, None)])
    assert set(column(inbox.list(), "relative_path")) == invalid_records.keys()
    assert (
        set(column(Table(spark, str(tmp_path / "aborted")).read()))
        == invalid_records.keys()
    )


def test_files_are_not_purged_when_load_fails(spark, files, tmp_path):
    inbox = Inbox(files({"good": "x\ny\nFig%1"}))
    missing_table = Table(spark, str(tmp_path / "none"))
    with pytest.raises(FileNotFoundError):
        fruit.load_fruit(inbox, missing_table, str(tmp_path / "aborted"))
    assert inbox.list().count() == 1


def test_retry_after_failed_purge_is_idempotent_and_keeps_late_and_corrupt_files(
    spark, frame, files, tmp_path, crash_once, monkeypatch
):
    inbox = Inbox(files({"good": "x\ny\nFig%1"}))
    report_path = str(tmp_path / "aborted")
    # Synthetic gzip file, deliberately truncated.
    truncated_files = [("cut.gz", gzip.compress(b"x\ny\nLime%2")[:-9], None)]
    inbox.restore(
        frame(
            truncated_files,
            "relative_path string, content binary, last_modified timestamp_ntz",
        )
    )
    options = Table.declare(spark, str(tmp_path / "fruit"), fruit.FRUIT_OPTIONS)
    crash_once(inbox, "purge", after=False)
    with pytest.raises(RuntimeError, match="simulated crash"):
        fruit.load_fruit(inbox, options, report_path)

    def add_late_file_then_purge(loaded_files):
        inbox.write(files({"late": "x\ny\nPlum%3"}))
        Inbox.purge(inbox, loaded_files)

    monkeypatch.setattr(inbox, "purge", add_late_file_then_purge)
    fruit.load_fruit(inbox, options, report_path)
    assert rows(options.read()) == [("good", 1, "Fig")]
    assert sorted(column(inbox.list(), "relative_path")) == ["cut.gz", "late"]
    assert column(Table(spark, report_path).read()) == ["cut.gz"]


def test_frequent_itemsets_min_support_is_inclusive(forms):
    submissions = [
        order(1, ["b", "a", "a"]),
        order(1, ["b", "a", "a"]),
        order(2, ["a", "c", "b"]),
    ]
    submissions += [order(3, ["a"]), order(4, ["d"]), order(5, [])]
    itemsets = fruit.find_frequent_itemsets(forms(*submissions), Fraction(1, 2))
    assert_same_rows(
        itemsets, [("a", 1, 3, 0.75), ("b", 1, 2, 0.5), ("a | b", 2, 2, 0.5)]
    )
