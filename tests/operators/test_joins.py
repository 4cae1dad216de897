import pytest
from pyspark.sql import functions as F

from tarnmill.operators import joins
from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    get_physical_plan,
    rows,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half of the rows have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") > 9, F.col("id"))
    return spark.range(4000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def labels(frame):
    return frame(
        [(0, "hot"), (0, "again"), (11, "cold"), (None, "none")],
        "key int, label string",
    )


def test_find_hot_keys_returns_only_frequent_keys(facts):
    assert len(joins.find_hot_keys(facts, ["key"], min_rows=100)) == 1
    assert joins.find_hot_keys(facts, ["id"], min_rows=100) == []
    assert joins.find_hot_keys(facts.filter("id < 0"), ["key"]) == []


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(facts, labels, how, null_safe):
    hot_keys = joins.find_hot_keys(facts, ["key"], min_rows=100)
    join_condition = (
        facts.key.eqNullSafe(labels.key) if null_safe else facts.key == labels.key
    )
    assert_same_rows(
        joins.salted_join(
            facts, labels, ["key"], how, hot=hot_keys, null_safe=null_safe
        ),
        rows(facts.join(labels, join_condition, how).drop(labels.key)),
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_bloom_filter_preserves_join_results(
    facts, labels, how, null_safe, no_broadcasts
):
    assert_same_rows(
        joins.sparse_join(facts, labels, ["key"], how, null_safe=null_safe),
        rows(joins.salted_join(facts, labels, ["key"], how, null_safe=null_safe)),
    )


def test_sparse_join_rejects_left_outer_join(facts, labels):
    with pytest.raises(ValueError):
        joins.sparse_join(facts, labels, ["key"], "left")


# 128 words give four bits per key, for a theoretical false positive rate of 15%.
@pytest.mark.parametrize(
    "words, most_others", [(2**20, 100), (128, 32_000), (1, 198_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(joins, "MOST_FILTER_WORDS", words)
    filtered = joins.apply_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 100), ["id"]
    )
    assert filtered.filter("id % 100 = 0").count() == 2000
    assert filtered.filter("id % 100 > 0").count() <= most_others


def test_salting_spreads_hot_key_across_partitions(facts, labels, configure):
    configure(NO_BROADCAST | NO_COALESCING)
    hot_keys = joins.find_hot_keys(facts, ["key"], min_rows=100)
    assert max_partition_fraction(facts.join(labels, "key", "left")) > 0.6
    assert (
        max_partition_fraction(
            joins.salted_join(facts, labels, ["key"], "left", hot=hot_keys)
        )
        < 0.35
    )


def test_aqe_splits_skewed_join_with_aggregated_side(facts, configure):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    configure(NO_BROADCAST | low_skew_thresholds)
    joined = joins.salted_join(facts, facts.groupBy("key").count(), ["key"])
    joined.collect()
    assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize("right_bytes, broadcast", [(None, True), (2**40, False)])
def test_lookup_join_broadcasts_only_small_tables(
    facts, labels, configure, right_bytes, broadcast
):
    configure(NO_BROADCAST)
    joined = joins.lookup_join(facts, labels, ["key"], right_bytes=right_bytes)
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == broadcast
    assert joined.count() == 4001


def test_total_bytes_are_measured_from_column_values(frame):
    wide_df = frame(
        [("x" * 1000, ["y" * 1000]), (None, None)], "text string, texts array<string>"
    )
    assert 2000 < joins.measure_total_bytes(wide_df) < 2200
    assert joins.measure_total_bytes(wide_df.limit(0)) == 0


def test_tiled_join_emits_each_match_once_and_balances_partitions(spark):
    left = spark.range(300).selectExpr("id AS a", "if(id < 200, 0, id) AS key")
    right = spark.range(250).selectExpr("id AS b", "if(id < 100, 0, id) AS key")
    joined = joins.tiled_join(left, right, "key", tile_rows=20)
    assert_same_rows(joined, rows(left.join(right, "key")))
    assert max_partition_fraction(joined) < 0.3
