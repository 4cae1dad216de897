"""Equi-joins that stay balanced when the join keys are heavily skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tarnmill.operators.sketches import find_frequent_items
from tarnmill.workspace import materialize

BROADCAST_LIMIT_BYTES = 32 * 2**20

# A key is hot when it accounts for at least this fraction and this number of a table's rows.
HOT_KEY_MIN_FRACTION = 0.005
HOT_KEY_MIN_ROWS = 50_000

TILE_ROWS = 2_000

# The Bloom filter is a table of 64-bit words. Capping the word count bounds its broadcast size.
MOST_FILTER_WORDS = 2**20
MAX_BITS_PER_KEY = 6


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row of `df` in a broadcast hash table."""
    size_exprs = [str(32 + 12 * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(" + ".join(size_exprs))


def measure_total_bytes(*dfs: DataFrame) -> int:
    """Measure the total size of `dfs` by scanning their rows rather than using planner estimates."""
    row_sizes = reduce(
        DataFrame.union,
        (df.select(estimate_row_bytes(df).alias("bytes")) for df in dfs),
    )
    return row_sizes.agg(F.sum("bytes")).first()[0] or 0


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> list[int]:
    """Return the hashes of keys that are too frequent for a single task.

    There are at most a few hundred, and none for a small table.
    """
    if df.count() < 10 * min_rows:
        return []
    frequent_keys = find_frequent_items(
        df, F.xxhash64(*keys), HOT_KEY_MIN_FRACTION, error=HOT_KEY_MIN_FRACTION / 2
    )
    return [
        row["item"]
        for row in frequent_keys.filter(F.col("count") >= min_rows).collect()
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: Sequence[int] = (),
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys`, allowing left rows with the same key to be spread across tasks.

    Left rows with `hot` keys (see `find_hot_keys`) are salted, and the matching right rows are
    replicated for every salt. Remaining skew is left to adaptive query execution, which can split a
    partition only if both sides come directly from a shuffle. The salt column guarantees this, even
    when the right side has just been grouped by `keys`.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. The join keys appear once in the output,
    with the left side's data types.
    """
    right_keys = [f"_partner_{key}" for key in keys]
    right = right.select(
        *(
            F.col(key).cast(left.schema[key].dataType).alias(alias)
            for key, alias in zip(keys, right_keys)
        ),
        *(name for name in right.columns if name not in keys),
    )
    left_hash = F.xxhash64(*keys)
    right_hash = F.xxhash64(*right_keys)
    if hot:
        num_salts = get_shuffle_partitions(left)
        # Salt by input partition ID, which is stable across task retries, unlike a random number.
        salt = F.pmod(F.spark_partition_id(), num_salts)
        left_hash = left_hash.bitwiseXOR(
            F.when(left_hash.isin(*hot), salt).otherwise(0)
        )
        max_salt = F.when(right_hash.isin(*hot), num_salts - 1).otherwise(0)
        right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
        right_hash = right_hash.bitwiseXOR(F.col("_salt"))

    keys_equal = F.equal_null if null_safe else lambda a, b: F.col(a) == F.col(b)
    join_conditions = [
        F.col("_slot") == F.col("_partner_slot"),
        *map(keys_equal, keys, right_keys),
    ]
    joined_df = left.withColumn("_slot", left_hash).join(
        right.withColumn("_partner_slot", right_hash),
        join_conditions if condition is None else [*join_conditions, condition],
        how,
    )
    return joined_df.drop("_slot", "_partner_slot", "_salt", *right_keys)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    right_bytes: int | None = None,
) -> DataFrame:
    """Join by broadcasting `right` if it is small enough, or else salting the hot keys of `left`.

    `right` is measured unless `right_bytes` gives an upper bound on its size. Choosing a strategy
    requires an extra scan, so both sides should be materialized, cached or cheap to compute.
    """
    if (
        measure_total_bytes(right) if right_bytes is None else right_bytes
    ) <= BROADCAST_LIMIT_BYTES:
        return salted_join(left, F.broadcast(right), keys, how, null_safe=null_safe)
    hot_keys = find_hot_keys(left, keys)
    return salted_join(
        left, right.hint("merge"), keys, how, hot=hot_keys, null_safe=null_safe
    )


def sparse_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Run an `inner` or `left_semi` `lookup_join` for a very large `left` with few matching rows.

    If `right` is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only
    the left rows that pass it are materialized and shuffled. Either way, `left` is computed once.
    """
    if how not in ("inner", "left_semi"):
        raise ValueError(f"a {how} join needs the rows without a partner")
    right_bytes = measure_total_bytes(right)
    if right_bytes > BROADCAST_LIMIT_BYTES:
        left = materialize(apply_bloom_filter(left, right, keys))
    return lookup_join(
        left, right, keys, how, null_safe=null_safe, right_bytes=right_bytes
    )


def apply_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `left`, without shuffling it, to rows whose `keys` are in `right` plus false positives.

    Each key sets a few bits of one word (a blocked Bloom filter; Putze et al., 2007). Beyond about
    ten million keys the filter saturates and the false positive rate rises.
    """
    num_keys = max(right.count(), 1)
    num_words = min(num_keys, MOST_FILTER_WORDS)
    bits_per_key = min(max(32 * num_words // num_keys, 1), MAX_BITS_PER_KEY)
    word_idx = F.pmod(F.shiftrightunsigned("_key", 6 * MAX_BITS_PER_KEY), num_words)
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_key, {6 * bit}) & 63))"
        for bit in range(bits_per_key)
    )
    mask = F.expr(" | ".join(bit_exprs))

    def with_key_hash(df: DataFrame) -> DataFrame:
        cast_keys = (F.col(key).cast(left.schema[key].dataType) for key in keys)
        return df.withColumn("_key", F.xxhash64(*cast_keys))

    bloom_df = (
        with_key_hash(right)
        .groupBy(word_idx.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_idx == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return (
        with_key_hash(left)
        .join(F.broadcast(bloom_df), might_contain, "left_semi")
        .drop("_key")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames of distinct rows on a key that may be skewed on both sides.

    The matches of a hot key form a large Cartesian product. It is split into tiles of about
    `tile_rows` rows per side, distributed across tasks. Every match falls in exactly one tile.
    """

    def count_hot_key_buckets(df: DataFrame, output_col: str) -> DataFrame:
        num_buckets = F.ceil(F.count("*") / tile_rows).cast("int").alias(output_col)
        return df.groupBy(key).agg(num_buckets).filter(F.col(output_col) > 1)

    grid_df = count_hot_key_buckets(left, "_rows").join(
        count_hot_key_buckets(right, "_columns"), key, "full"
    )

    def partition_by_tile(
        df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucket_id = F.pmod(F.hash(*df.columns), F.coalesce(bucket_col, F.lit(1)))
        replica_ids = F.sequence(F.lit(0), F.coalesce(replica_col, F.lit(1)) - 1)
        bucketed_df = df.join(grid_df, key, "left").withColumn(bucket_col, bucket_id)
        # Set the partition count explicitly: cost depends on the number of matches, not input size.
        return bucketed_df.withColumn(replica_col, F.explode(replica_ids)).repartition(
            get_shuffle_partitions(df), key, "_rows", "_columns"
        )

    joined_df = partition_by_tile(left, "_rows", "_columns").join(
        partition_by_tile(right, "_columns", "_rows").hint("merge"),
        [key, "_rows", "_columns"],
    )
    return joined_df.drop("_rows", "_columns")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
