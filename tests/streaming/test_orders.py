from datetime import datetime

from tarnmill.sources.inputs import SCHEMAS
from tarnmill.sources.table import Table
from tarnmill.streaming.orders import ORDER_STATUS, stream_order_status
from tarnmill.streaming.runs import ONCE
from tests.support import assert_same_rows

NINE = datetime(2024, 3, 1, 9)
TEN = datetime(2024, 3, 1, 10)


def test_out_of_order_update_does_not_overwrite_newer_status(
    frame, deliver, checkpoint, tmp_path
):
    orders_df = frame(
        [(1, False), (3, False), (5, True)], "order_uid bigint, order_filled boolean"
    )
    status = Table.create_as(orders_df, str(tmp_path / "status"), ORDER_STATUS)
    first_batch = [(1, TEN, 1, None), (2, NINE, 3, False)]
    second_batch = [(3, NINE, 1, True), (4, NINE, 3, True), (5, TEN, 99, True)]
    for updates in (first_batch, second_batch, first_batch):
        forms = [
            (form_id, time, "kitchen", None, None, uid, filled)
            for form_id, time, uid, filled in updates
        ]
        stream = deliver("order_forms", frame(forms, SCHEMAS["order_forms"]))
        stream_order_status(stream, status, checkpoint, ONCE).awaitTermination()
    assert_same_rows(
        status.read(), [(1, None, 1, TEN), (3, True, 4, NINE), (5, True, None, None)]
    )
