import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarnmill.operators import ordering
from tests.support import assert_same_rows, column, max_partition_fraction, rows

KEY_WINDOW_SPEC = "PARTITION BY key ORDER BY time"


@pytest.fixture
def events(frame):
    """Return events with hot, null, sparse and single-row keys. Times are unique per key."""
    rng = random.Random(1)
    rows_per_key = {"hot": 1500, None: 40, "sparse": 5, "lone": 1}
    event_rows = [
        (key, time, rng.randint(1, 3))
        for key, n_rows in rows_per_key.items()
        for time in rng.sample(range(-2000, 2000), n_rows)
    ]
    return frame(event_rows, "key string, time bigint, amount bigint")


@pytest.mark.parametrize("width", [1, 50, 10**6])
def test_next_row_matches_lead_across_slices(events, width):
    result = ordering.with_next_row(
        events, "next", ["key"], ["time"], F.floor(events.time / width)
    )
    expected = events.withColumn("next", F.expr(f"lead(time) OVER ({KEY_WINDOW_SPEC})"))
    assert_same_rows(result.withColumn("next", F.col("next.time")), rows(expected))


def test_next_row_spreads_hot_key_across_partitions(events, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = ordering.with_next_row(
        events, "next", ["key"], ["time"], F.floor(events.time / 50)
    )
    assert max_partition_fraction(result.filter("next IS NOT NULL")) < 0.3


@pytest.mark.parametrize("width", [1, 50, 10**6])
def test_prefix_sum_accumulates_across_slices(events, width):
    slice_id = F.floor(events.time / width)
    result = ordering.with_exclusive_prefix_sum(
        events, "total", "amount", ["key"], ["time"], slice_id
    )
    expected = events.withColumn(
        "total", F.expr(f"sum(amount) OVER ({KEY_WINDOW_SPEC}) - amount")
    )
    assert_same_rows(result, rows(expected))


def test_sequence_has_no_gaps_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).withColumn("time", F.greatest(F.lit(0), 500 - F.col("id")))
    numbered = ordering.with_sequence(df, "uid", ["time", "id"], start=2**40, step=2)
    row_index = F.row_number().over(Window.orderBy("time", "id")) - 1
    assert_same_rows(numbered, rows(df.withColumn("uid", 2**40 + 2 * row_index)))
    assert ordering.with_sequence(df.limit(0), "uid", ["id"]).isEmpty()


@pytest.mark.parametrize("different", [0, 3, 5, 6, 500])
def test_top_n_distinct_ignores_duplicates(spark, different):
    scores = spark.range(different * 3).selectExpr(
        "id div 6 AS score", "id div 3 AS item"
    )
    top_n = ordering.top_n_distinct(scores, "rank", ["score", "item"], 5)
    assert rows(top_n) == [
        (item + 1, item // 2, item) for item in range(min(different, 5))
    ]


def test_expand_sorted_repeats_rows_in_order(frame):
    large_count = 2 * ordering.COPIES_PER_CHUNK + 1
    value_counts = frame(
        [(3, 2), (1, 1), (2, large_count), (0, 0)], "value int, copies bigint"
    )
    assert column(ordering.expand_sorted(value_counts, "copies", ["value"])) == [
        1,
        *[2] * large_count,
        3,
        3,
    ]
