"""`UPDATE`, `DELETE` and `MERGE` for stored tables.

Each operation reads and rewrites only the partitions it can affect, and commits atomically: if it
fails, the table is left unchanged.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.operators.columns import prepend_key_hash
from tarnmill.operators.joins import (
    HOT_KEY_MIN_ROWS,
    HOT_KEY_MIN_FRACTION,
    lookup_join,
    measure_total_bytes,
    salted_join,
)
from tarnmill.sources.table import Table

Assignments = Mapping[str, Column]


def update_where(table: Table, condition: Column, assignments: Assignments) -> None:
    """Update the rows where `condition` is true. All expressions use the pre-update values."""
    _rewrite_where(
        table, condition, lambda df: _apply_assignments(df, condition, assignments)
    )


def delete_where(table: Table, condition: Column) -> None:
    """Delete the rows where `condition` is true. Rows where it is null are kept."""
    _rewrite_where(table, condition, lambda df: df.filter(~condition.eqNullSafe(True)))


def merge_insert(table: Table, source: DataFrame, keys: Sequence[str]) -> None:
    """Insert the source rows whose key is not in the table. The operation is idempotent."""
    table.append(find_new_rows(table, source, keys))


def find_new_rows(table: Table, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the source rows whose key is not in the table, including duplicates.

    Key comparison is null-safe. The source keys are scanned once up front to find the affected
    partitions and hot keys, so cache the source if they are expensive to compute.
    """
    if table.is_blank():
        return source
    partitions, hot_keys = _partitions_and_hot_keys(table, source.select(*keys))
    existing_keys = table.read(partitions).select(*keys).distinct()
    return salted_join(
        source, existing_keys, keys, "left_anti", hot=hot_keys, null_safe=True
    )


def merge_update(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Assignments,
    *,
    condition: Column | None = None,
    latest_by: Sequence[str] = (),
) -> None:
    """Update table rows that match a source row. See `apply_matched_updates` for the arguments."""
    affected_partitions = table.partitions_of(source.select(*keys))
    if affected_partitions != set():
        target = table.read(affected_partitions)
        updated_df = apply_matched_updates(
            target, source, keys, assignments, condition, latest_by
        )
        table.replace(updated_df, affected_partitions)


def apply_matched_updates(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Assignments,
    condition: Column | None = None,
    latest_by: Sequence[str] = (),
) -> DataFrame:
    """Apply `WHEN MATCHED [AND condition] THEN UPDATE` and add a `matched` flag to all target rows.

    Expressions refer to target columns unqualified, and to non-key source columns as
    `source.<name>`. Null keys never match, and assigning null overwrites the existing value. If
    several source rows match, the one with the greatest `latest_by` values is used; without
    `latest_by` the job fails.
    """
    values = F.struct(*latest_by, *source.drop(*keys, *latest_by).columns)
    deduplicated_source = (
        source.groupBy(*prepend_key_hash(*keys))
        .agg(F.max(values).alias("source"), F.count("*").alias("_matches"))
        .select(*keys, "source", "_matches")
    )
    joined_df = lookup_join(
        target,
        deduplicated_source,
        keys,
        "left",
        right_bytes=measure_total_bytes(source),
    )
    is_matched = F.col("_matches").isNotNull()
    if not latest_by:
        multiple_match_error = F.raise_error("several source rows match one target row")
        is_matched = F.when(F.col("_matches") > 1, multiple_match_error).otherwise(
            is_matched
        )
    should_update = (
        F.col("matched") if condition is None else F.col("matched") & condition
    )
    updated_df = _apply_assignments(
        joined_df.withColumn("matched", is_matched), should_update, assignments
    )
    return updated_df.select(*target.columns, "matched")


def apply_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], assignments: Assignments
) -> DataFrame:
    """Run `apply_matched_updates`, append unmatched source rows and tag each row's `outcome`."""
    outcome = (
        F.when(F.col("matched"), "matched").otherwise("untouched").alias("outcome")
    )
    updated_df = apply_matched_updates(target, source, keys, assignments).select(
        *target.columns, outcome
    )
    inserts_df = salted_join(source, target.select(*keys).distinct(), keys, "left_anti")
    return updated_df.unionByName(
        inserts_df.withColumn("outcome", F.lit("inserted")), allowMissingColumns=True
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, using map-side aggregation."""
    values = F.struct(*order_by, *df.drop(*keys, *order_by).columns)
    latest_df = df.groupBy(*prepend_key_hash(*keys)).agg(F.max(values).alias("_latest"))
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that violate a unique constraint, with row counts in `copies`."""
    key_counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("copies"))
    )
    return key_counts.filter(F.col("copies") > 1)


def _partitions_and_hot_keys(
    table: Table, keys_df: DataFrame
) -> tuple[set[str] | None, list[int]]:
    """Combine `Table.partitions_of` and `find_hot_keys` in a single aggregation.

    Hot keys are found with one top-k sketch per table partition.
    """
    layout = table.layout
    top_k = round(1 / HOT_KEY_MIN_FRACTION)
    has_partition_col = layout.partition_by in keys_df.columns
    top_keys = F.expr(f"approx_top_k(hash, {top_k}, {16 * top_k})")
    hashed_df = keys_df.withColumn("hash", F.xxhash64(*keys_df.columns))
    partition_stats = hashed_df.groupBy(
        layout.partition() if has_partition_col else F.lit("")
    ).agg(
        F.count("*"), F.filter(top_keys, lambda key: key["count"] >= HOT_KEY_MIN_ROWS)
    )
    partition_stats = partition_stats.collect()
    min_count = HOT_KEY_MIN_FRACTION * sum(
        row_count for _, row_count, _ in partition_stats
    )
    hot_keys = [
        key["item"]
        for _, _, candidates in partition_stats
        for key in candidates
        if key["count"] >= min_count
    ]
    return (
        {name for name, _, _ in partition_stats} if has_partition_col else None
    ), hot_keys


def _rewrite_where(
    table: Table, condition: Column, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply `transform` to the partitions that contain a row matching `condition`."""
    matching_df = table.read().filter(condition)
    affected_partitions = table.partitions_of(matching_df)
    if affected_partitions or (
        affected_partitions is None and not matching_df.isEmpty()
    ):
        table.replace(transform(table.read(affected_partitions)), affected_partitions)


def _apply_assignments(
    df: DataFrame, condition: Column, assignments: Assignments
) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )
