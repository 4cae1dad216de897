import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tarnmill.operators.ranges import RangeIndex
from tarnmill.streaming.runs import ONCE, append_to_folder
from tests.support import assert_same_rows, get_physical_plan

NUMBERS = st.integers(-20, 80) | st.sampled_from([None, -(2**63), 2**63 - 1])


@pytest.mark.parametrize("limit_bytes", [2**20, -1], ids=["broadcast", "shuffled"])
@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(NUMBERS, max_size=40), st.lists(st.tuples(NUMBERS, NUMBERS), max_size=20)
)
@example([7, 8, 9, 16, 17, None, 99], [(8, 16), (8, 16), (9, 9), (17, 7), (0, 2**62)])
def test_range_join_matches_nested_loop_join(frame, limit_bytes, values, ranges):
    ranges_df = frame(ranges, "low bigint, high bigint")
    index = RangeIndex(
        ranges_df, "low", "high", 3, 6, broadcast_limit_bytes=limit_bytes
    )
    joined = index.join(
        frame([(value,) for value in values], "value bigint"), "value", "left"
    )

    def find_matching_ranges(value):
        return [r for r in ranges if None not in (value, *r) and r[0] <= value <= r[1]]

    assert_same_rows(
        joined,
        [(v, *r) for v in values for r in find_matching_ranges(v) or [(None, None)]],
    )


@pytest.mark.parametrize(
    "limit_bytes, join", [(2**20, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_measured_size_determines_join_strategy(spark, frame, limit_bytes, join):
    ranges = frame([(1, 9999)], "low bigint, high bigint")
    index = RangeIndex(ranges, "low", "high", broadcast_limit_bytes=limit_bytes)
    assert join in get_physical_plan(index.join(spark.range(9), "id"))


def test_wide_overlapping_ranges_use_larger_blocks(spark, frame):
    def build_index(n_ranges):
        full_ranges = frame([(0, 2**32 - 1)] * n_ranges, "low bigint, high bigint")
        return RangeIndex(full_ranges, "low", "high")

    assert build_index(1).block_bits == 12
    assert (
        build_index(300).block_bits == 20
        and build_index(300).join(spark.range(2), "id").count() == 600
    )


def test_streaming_join_spreads_hot_key_across_partitions(
    spark, frame, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source, sink, checkpoint = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    spark.range(0, 800, 1, 8).selectExpr("5L AS value").write.parquet(source)
    ranges = frame([(0, 9), (5, 5), (6, 7)], "low bigint, high bigint")
    index = RangeIndex(ranges, "low", "high", broadcast_limit_bytes=0)
    joined = index.join(
        spark.readStream.schema("value bigint").parquet(source), "value"
    )
    append_to_folder(joined, sink, checkpoint, ONCE).awaitTermination()
    result = spark.read.parquet(sink)
    assert_same_rows(result, [(5, 0, 9), (5, 5, 5)] * 800)
    assert result.select("_metadata.file_name").distinct().count() > 1
