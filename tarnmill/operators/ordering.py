"""Skew-resistant ordering operators that avoid processing all rows of a key in one task.

A standard window sorts each key in a single task. The windows here are partitioned into *slices*
by a caller-supplied expression, such as the minute of a timestamp, which must be non-null and
non-decreasing in sort order. Each slice is processed independently, and one row per slice
propagates the result across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarnmill.operators.columns import prepend_key_hash
from tarnmill.workspace import materialize

# `monotonically_increasing_id` stores the row number in these low bits and the partition ID above.
ROW_BITS = 33
COPIES_PER_CHUNK = 50_000
BUCKETS_PER_RESULT_ROW = 8


def with_next_row(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Add `output_col`, a struct of the next row's `order_by` columns (null on a key's last row)."""
    order_struct = F.struct(*order_by)
    slice_window = Window.partitionBy(*prepend_key_hash(*keys, "_slice")).orderBy(
        *order_by
    )
    first_row = F.nth_value(order_struct, 1).over(_cumulative_window(slice_window))
    sliced_df = df.withColumn("_slice", slice_by).withColumns(
        {output_col: F.lead(order_struct).over(slice_window), "_head": first_row}
    )
    # Only each slice's last row is unresolved. Window those by key; keep the rest split by slice.
    resolved_slice = F.when(F.col(output_col).isNotNull(), F.col("_slice"))
    boundary_window = Window.partitionBy(
        *prepend_key_hash(*keys, resolved_slice)
    ).orderBy("_slice")
    next_row = F.coalesce(output_col, F.lead("_head").over(boundary_window))
    return sliced_df.withColumn(output_col, next_row).drop("_slice", "_head")


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over a key's preceding rows (0 on its first row)."""
    # A struct key makes the join null-safe and lets the join and the window share one shuffle.
    sliced_df = df.withColumn("_slice", F.struct(*keys, slice_by.alias("_number")))
    sliced_df = sliced_df.withColumn("_hash", F.xxhash64("_slice")).drop(*keys)
    slice_keys = ["_hash", "_slice"]
    key_cols = {key: F.col("_slice")[key] for key in keys}

    slice_totals = sliced_df.groupBy(*slice_keys).agg(F.sum(value_col).alias(value_col))
    key_window = Window.partitionBy(*prepend_key_hash(*key_cols.values())).orderBy(
        "_slice._number"
    )
    offsets = slice_totals.select(
        *slice_keys, exclusive_prefix_sum(value_col, key_window).alias("_offset")
    )

    prefix_sum = F.col("_offset") + exclusive_prefix_sum(
        value_col, Window.partitionBy(*slice_keys).orderBy(*order_by)
    )
    joined_df = sliced_df.join(offsets, slice_keys).withColumns(
        {output_col: prefix_sum, **key_cols}
    )
    return joined_df.select(*df.columns, output_col)


def with_sequence(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Add `output_col`, a gapless sequence `start`, `start + step`, ... following a total order.

    Rows are range-sorted and numbered within each partition. Only the partition row counts are
    summed in a single task, and the resulting offsets are broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_partition", F.shiftright("_place", ROW_BITS))
    row_counts = sorted_df.groupBy("_partition").count()
    offset = exclusive_prefix_sum("count", Window.orderBy("_partition")).alias(
        "_offset"
    )
    row_index = F.col("_offset") + F.col("_place").bitwiseAND(2**ROW_BITS - 1)
    joined_df = sorted_df.join(
        F.broadcast(row_counts.select("_partition", offset)), "_partition"
    )
    return joined_df.select(*df.columns, (start + step * row_index).alias(output_col))


def top_n_distinct(
    df: DataFrame, rank_col: str, order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` distinct rows by `order_by`, with their rank in `rank_col`.

    The first sort column must be non-null. Duplicates hash to the same bucket, so the minima of
    different buckets come from distinct rows, and `n` of them give an upper bound for the top `n`.
    Filtering on that bound leaves only a few rows to shuffle.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), BUCKETS_PER_RESULT_ROW * n)
    minima = (
        df.groupBy(bucket)
        .agg(F.min(order_by[0]).alias("least"))
        .orderBy("least")
        .limit(n)
    )
    upper_bound = minima.agg(F.when(F.count("*") == n, F.max("least"))).scalar()
    candidates = df.filter(F.col(order_by[0]) <= F.coalesce(upper_bound, order_by[0]))
    top_df = candidates.distinct().orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), *df.columns
    )


def expand_sorted(
    df: DataFrame, count_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows, then repeat each one the number of times given in `count_col`.

    Large counts are split into chunks, which are distributed by hash among rows with equal sort keys.
    """
    chunk_offsets = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_CHUNK))
    chunked_df = df.filter(F.col(count_col) > 0).withColumn(
        "_done", F.explode(chunk_offsets)
    )
    sorted_df = chunked_df.orderBy(*order_by, F.xxhash64(*chunked_df.columns))
    chunk_size = F.least(
        F.col(count_col) - F.col("_done"), F.lit(COPIES_PER_CHUNK)
    ).cast("int")
    expanded_df = sorted_df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), chunk_size))
    )
    return expanded_df.drop(count_col, "_done", "_copy")


def exclusive_prefix_sum(value_col: str, window: WindowSpec) -> Column:
    """Sum `value_col` over the preceding rows of an ordered window (0 on the first row)."""
    return F.sum(value_col).over(_cumulative_window(window)) - F.col(value_col)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
