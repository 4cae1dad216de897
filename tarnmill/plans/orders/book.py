"""The orders table, with inserts from customer forms and updates from kitchen forms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.text import length_violation_message
from tarnmill.operators.changes import (
    merge_insert,
    merge_update,
    find_duplicate_keys,
    update_where,
)
from tarnmill.operators.ordering import with_sequence
from tarnmill.sources.inputs import SCHEMAS
from tarnmill.sources.table import TableLayout, Table
from tarnmill.workspace import scratch_table

# `form_id` identifies an order's source form and serves as the idempotency key for inserts.
ORDER_BOOK = TableLayout(
    f"{SCHEMAS['smoothie_orders']}, form_id bigint",
    partition_by="order_uid",
    defaults={
        "order_filled": "false",
        "order_ts": "TIMESTAMP_NTZ '1970-01-01' + unix_seconds(now()) * INTERVAL 1 SECOND",
    },
)
FORM_QUARANTINE = TableLayout(
    """form_id bigint, submitted_at timestamp_ntz, name_on_order string, picks array<string>,
    problem string"""
)

EDIT_SORT_COLUMNS = ("submitted_at", "form_id")
FIRST_UID = 1
UID_STEP = 2
MAX_PICKS = 5
MAX_LENGTHS = {"ingredients": 200, "name_on_order": 100}


def order_forms(forms: DataFrame) -> DataFrame:
    """Filter to customer order forms."""
    return forms.filter(F.col("form_kind") == "order")


def picks_validation_error() -> Column:
    """Return the validation error for a form's `picks`, or null if they are valid."""
    pick_count = F.coalesce(F.array_size("picks"), F.lit(0))
    return F.coalesce(
        F.when(
            ~pick_count.between(1, MAX_PICKS), f"an order takes 1 to {MAX_PICKS} picks"
        ),
        F.when(F.exists("picks", lambda pick: pick.isNull()), "a pick is missing"),
    )


def place_orders(orders_table: Table, forms: DataFrame, quarantine: Table) -> DataFrame:
    """Insert valid order forms that are not already in the table, and return the new rows.

    IDs continue the table's sequence in submission order. Invalid forms are quarantined.
    """
    validated = (
        order_forms(forms)
        .select("form_id", "submitted_at", "name_on_order", "picks")
        .withColumn("ingredients", F.concat(F.array_join("picks", " "), F.lit(" ")))
        .withColumn(
            "problem",
            F.coalesce(picks_validation_error(), length_violation_message(MAX_LENGTHS)),
        )
    )
    merge_insert(
        quarantine,
        validated.filter(F.col("problem").isNotNull()).distinct(),
        ["form_id"],
    )

    existing_orders = orders_table.read()
    new_forms = (
        validated.filter(F.col("problem").isNull())
        .select(
            "form_id",
            "ingredients",
            "name_on_order",
            F.col("submitted_at").alias("order_ts"),
        )
        .distinct()
        .join(existing_orders.select("form_id"), "form_id", "left_anti")
    )
    max_uid = existing_orders.agg(F.max("order_uid")).first()[0]
    next_uid = FIRST_UID if max_uid is None else max_uid + UID_STEP
    new_orders = with_sequence(
        new_forms, "order_uid", ["order_ts", "form_id"], next_uid, UID_STEP
    )

    # Re-read the table in case orders were inserted manually while IDs were being assigned.
    concurrent_uids = (
        orders_table.read().filter(F.col("order_uid") >= next_uid).select("order_uid")
    )
    if not find_duplicate_keys(
        concurrent_uids.union(new_orders.select("order_uid")), ["order_uid"]
    ).isEmpty():
        raise ValueError("the new orders would make order_uid ambiguous")
    previous_version = orders_table.version
    orders_table.append(new_orders)
    return orders_table.read_appended(
        after=previous_version, through=orders_table.version
    )


def pending_orders(orders: DataFrame) -> DataFrame:
    """Return orders where `order_filled` is false, excluding nulls."""
    unfilled = orders.filter(~F.col("order_filled"))
    return unfilled.select("order_uid", "ingredients", "name_on_order", "order_ts")


def kitchen_edits(forms: DataFrame) -> DataFrame:
    """Return all kitchen status edits. `EDIT_SORT_COLUMNS` determines an order's latest edit."""
    edits = forms.filter(
        (F.col("form_kind") == "kitchen") & F.col("order_uid").isNotNull()
    )
    return edits.select("order_uid", "order_filled", *EDIT_SORT_COLUMNS)


def fulfil_orders(orders_table: Table, forms: DataFrame) -> None:
    """Update `order_filled` from each order's latest edit, even if the value is null or false."""
    assignments = {"order_filled": F.col("source.order_filled")}
    with scratch_table(kitchen_edits(forms), "kitchen_edits") as edits:
        merge_update(
            orders_table, edits, ["order_uid"], assignments, latest_by=EDIT_SORT_COLUMNS
        )


def add_filled_flag(orders_table: Table) -> None:
    """Add and backfill the `order_filled` column on a legacy orders table.

    Orders with a null name predate the form's name field and have already been filled.
    """
    orders_table.add_column("order_filled", "boolean", default="false")
    update_where(
        orders_table, F.col("name_on_order").isNull(), {"order_filled": F.lit(True)}
    )


def correct_name(orders_table: Table, old_name: str, new_name: str) -> None:
    """Set `name_on_order` to `new_name` wherever it exactly matches `old_name`."""
    update_where(
        orders_table,
        F.col("name_on_order") == old_name,
        {"name_on_order": F.lit(new_name)},
    )
