"""Approximate frequent items (heavy hitters) without counting every distinct value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def find_frequent_items(
    df: DataFrame, value: Column, min_support: float, error: float
) -> DataFrame:
    """Return each non-null `item` with at least `min_support` of `total`, and its estimated `count`.

    Items with support below `min_support - error` are never reported, and counts are accurate to
    within `error * total`. Runs in a single pass, and the sketch size depends only on `error`.
    """
    # A sketch with m counters has an error of at most 3.5 / m of the total. Keeping that below
    # `error / 2` lets a midpoint threshold separate `min_support` from `min_support - error`.
    num_counters = math.ceil(8 / error)
    num_candidates = math.ceil(1 / (min_support - error))
    merge_group = F.pmod(F.spark_partition_id(), MERGE_GROUPS)
    items = df.select(value.alias("item")).dropna().withColumn("group", merge_group)
    sketches = items.groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate(item, {num_counters}) AS sketch"),
        F.count("*").alias("total"),
    )
    # Group by a constant so empty input produces no rows; combining zero sketches would fail.
    merged_df = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("total").alias("total"),
    )
    top_items = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_candidates}))", "total"
    )
    return top_items.filter(
        F.col("count") >= F.col("total") * (min_support - error / 2)
    )
