"""Shuffle rows uniformly into exact-size shards using a hypergeometric communication matrix.

In a uniform permutation, the row counts sent from each partition to each shard follow a
multivariate hypergeometric distribution (Gustedt, 2008), so that small matrix is sampled first.
Each partition then permutes its rows locally and assigns them to shards according to its matrix
row. After one exchange, each shard permutes the rows it received. Rows are processed only by
built-in Spark functions.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnmill.operators.ordering import ROW_BITS, exclusive_prefix_sum
from tarnmill.workspace import materialize

# Caps the size of the matrix and the segment offset table, which are both broadcast.
MAX_CELLS = 2**20

# Shards are permuted in segments so that no task has to sort an entire shard.
ROWS_PER_SEGMENT = 20_000
MIN_SEGMENTS = 64


def assign_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Add or replace `shard` (zero-based) and `slot` (zero-based and contiguous within a shard).

    If the rows do not divide evenly, the first shards get one extra row. Assignment ignores row
    values, so nulls, duplicates and hot keys are treated like any other row. The result is
    deterministic for a given seed and partitioning of `df`, and is stable across task retries.
    """
    if not 1 <= num_shards <= MAX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_CELLS}")
    permuted_df = _permute_within_partitions(df.coalesce(MAX_CELLS // num_shards), seed)
    partition_sizes = dict(sorted(permuted_df.groupBy("partition").count().collect()))
    base_size, remainder = divmod(sum(partition_sizes.values()), num_shards)
    shard_sizes = [base_size + (shard < remainder) for shard in range(num_shards)]
    matrix = communication_matrix(
        list(partition_sizes.values()), shard_sizes, np.random.default_rng(seed)
    )

    bounds = [
        {"partition": p, "ends": counts.cumsum().tolist()}
        for p, counts in zip(partition_sizes, matrix)
    ]
    bounds = F.from_json(
        F.lit(json.dumps(bounds)), "array<struct<partition:long, ends:array<long>>>"
    )
    bounds_df = df.sparkSession.range(0, 1, 1, 1).select(F.inline(bounds))
    num_segments = min(
        max(MIN_SEGMENTS, base_size // ROWS_PER_SEGMENT), MAX_CELLS // num_shards
    )
    sort_key = F.xxhash64(F.lit(seed), "partition", "rank")
    sharded_df = permuted_df.join(F.broadcast(bounds_df), "partition").withColumns(
        {
            "shard": _shard_of_rank(num_shards),
            "segment": F.pmod(sort_key, num_segments),
            "lot": sort_key,
        }
    )

    shard_window = Window.partitionBy("shard").orderBy("segment")
    counts_df = sharded_df.groupBy("shard", "segment").count()
    offsets_df = counts_df.select(
        "shard", "segment", exclusive_prefix_sum("count", shard_window).alias("offset")
    )
    segment_window = Window.partitionBy("shard", "segment").orderBy(
        "lot", "partition", "rank"
    )
    slot = F.col("offset") + F.row_number().over(segment_window) - 1
    indexed_df = sharded_df.join(
        F.broadcast(offsets_df), ["shard", "segment"]
    ).withColumn("slot", slot)
    data_cols = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return indexed_df.select(*data_cols, "shard", "slot")


def write_shards(df: DataFrame, path: str, num_shards: int, *, seed: int = 0) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Rows within each file are sorted by `slot`.
    """
    sharded_df = assign_shards(df, num_shards, seed=seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path)


def communication_matrix(
    partition_sizes: list[int], shard_sizes: list[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the row counts sent from each partition to each shard under a uniform permutation."""
    matrix = np.zeros((len(partition_sizes), len(shard_sizes)), np.int64)
    remaining_capacity = list(shard_sizes)
    for partition, remaining_rows in enumerate(partition_sizes):
        later_capacity = sum(remaining_capacity)
        for shard in range(len(remaining_capacity)):
            later_capacity -= remaining_capacity[shard]
            num_assigned = sample_hypergeometric(
                remaining_capacity[shard], later_capacity, remaining_rows, rng
            )
            matrix[partition, shard] = num_assigned
            remaining_capacity[shard] -= num_assigned
            remaining_rows -= num_assigned
    return matrix


def sample_hypergeometric(
    num_good: int, num_bad: int, num_draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items in `num_draws` draws without replacement, by inverse CDF.

    NumPy's sampler rejects counts of a billion or more. The tails truncated here have a total
    probability below 1e-31 by Hoeffding's bound.
    """
    mean = num_draws * num_good // max(num_good + num_bad, 1)
    max_deviation = 6 * math.isqrt(min(num_draws, num_good)) + 7
    lower = max(0, num_draws - num_bad, mean - max_deviation)
    upper = min(num_draws, num_good, mean + max_deviation)
    k = np.arange(lower, upper, dtype=np.float64)
    pmf_ratios = (
        (num_good - k) * (num_draws - k) / ((k + 1) * (num_bad - num_draws + k + 1))
    )
    log_weights = np.concatenate([[0], np.log(pmf_ratios).cumsum()])
    cum_weights = np.exp(log_weights - log_weights.max()).cumsum()
    return lower + int(np.searchsorted(cum_weights, rng.random() * cum_weights[-1]))


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Give each `row` a random `rank` within its `partition`, materialized to keep both stable."""
    sort_key = F.xxhash64(F.monotonically_increasing_id(), F.lit(seed))
    permuted_df = df.select(
        F.struct("*").alias("row"), sort_key.alias("lot")
    ).sortWithinPartitions("lot")
    materialized_df = materialize(
        permuted_df.select("row", F.monotonically_increasing_id().alias("place"))
    )
    return materialized_df.select(
        "row",
        F.shiftright("place", ROW_BITS).alias("partition"),
        F.col("place").bitwiseAND(2**ROW_BITS - 1).alias("rank"),
    )


def _shard_of_rank(num_shards: int) -> Column:
    """Find a row's shard by binary search: the number of its partition's `ends` <= its `rank`."""

    def search_step(index: Column, step: Column) -> Column:
        can_advance = F.get("ends", index + step - 1) <= F.col("rank")
        return F.when(can_advance, index + step).otherwise(index)

    steps = [2**bit for bit in reversed(range(num_shards.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), search_step)
