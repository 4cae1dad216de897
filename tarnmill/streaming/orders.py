"""Update order status from a stream of kitchen edits, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnmill.operators.changes import merge_update
from tarnmill.plans.orders.book import EDIT_SORT_COLUMNS, kitchen_edits
from tarnmill.sources.table import TableLayout, Table
from tarnmill.streaming.runs import EVERY_FIVE_MINUTES, Schedule, for_each_batch

ORDER_STATUS = TableLayout(
    "order_uid bigint, order_filled boolean, last_form_id bigint, last_edit_at timestamp_ntz",
    partition_by="order_uid",
)


def stream_order_status(
    forms_df: DataFrame,
    status_table: Table,
    checkpoint: str,
    every: Schedule = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Update an `ORDER_STATUS` table from a stream of forms."""
    return for_each_batch(
        forms_df,
        lambda batch_df, _: upsert_order_status(status_table, batch_df),
        checkpoint,
        every,
    )


def upsert_order_status(status_table: Table, forms_df: DataFrame) -> None:
    """Merge newer edits into the status table, ignoring stale and replayed ones."""
    is_newer = F.expr(
        "last_form_id IS NULL"
        " OR struct(source.submitted_at, source.form_id) > struct(last_edit_at, last_form_id)"
    )
    assignments = {
        "order_filled": F.col("source.order_filled"),
        "last_form_id": F.col("source.form_id"),
        "last_edit_at": F.col("source.submitted_at"),
    }
    edits_df = kitchen_edits(forms_df)
    merge_update(
        status_table,
        edits_df,
        ["order_uid"],
        assignments,
        condition=is_newer,
        latest_by=EDIT_SORT_COLUMNS,
    )
