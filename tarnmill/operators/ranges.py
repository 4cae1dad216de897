"""Point-in-interval range joins on integers, without a nested loop join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.operators.joins import find_hot_keys, estimate_row_bytes, salted_join

# Set high because broadcasting the index avoids shuffling the entire probe side.
INDEX_BROADCAST_LIMIT_BYTES = 256 * 2**20
COARSENING_BITS = 4

# Skew in a stream cannot be measured in advance, so every block gets a few salt buckets.
STREAM_SALTS = 8


class RangeIndex:
    """A reusable join index over ranges with inclusive bounds.

    Values are bucketed into blocks of size `2 ** block_bits`, and each range is exploded into one
    row per block it overlaps. This turns `value BETWEEN low AND high` into an equi-join on the
    block. Values outside `0 .. 2 ** value_bits` are assigned to the first or last block and still
    match exactly.

    The index size is estimated before it is built. Non-overlapping ranges add at most one row per
    block; if wide, overlapping ranges would add more, the block size is increased. The index is
    broadcast if it fits the limit. Otherwise it uses a shuffle join with hot blocks salted.
    """

    def __init__(
        self,
        ranges: DataFrame,
        low_col: str,
        high_col: str,
        block_bits: int = 12,
        value_bits: int = 32,
        broadcast_limit_bytes: int = INDEX_BROADCAST_LIMIT_BYTES,
    ):
        self._low, self._high = low_col, high_col
        self._largest_value = 2**value_bits - 1
        self.block_bits = block_bits
        ranges = ranges.filter(F.col(low_col) <= F.col(high_col))

        extra_rows, size_bytes = self._measure(ranges)
        while extra_rows > 2 ** (value_bits - block_bits + 1):
            self.block_bits += COARSENING_BITS
            extra_rows, size_bytes = self._measure(ranges)

        block_ids = F.sequence(self._block(low_col), self._block(high_col))
        self._blocks = ranges.withColumn("_block", F.explode(block_ids))
        self._fits_broadcast = size_bytes <= broadcast_limit_bytes

    def join(self, df: DataFrame, value_col: str, how: str = "inner") -> DataFrame:
        """Join each row to every range containing `value_col`. `how="left"` keeps unmatched rows."""
        df = df.withColumn("_block", self._block(value_col))
        in_range = F.col(value_col).between(F.col(self._low), F.col(self._high))
        if self._fits_broadcast:
            blocks = F.broadcast(self._blocks.withColumnRenamed("_block", "_listed"))
            joined_df = df.join(
                blocks, (F.col("_block") == F.col("_listed")) & in_range, how
            )
        elif df.isStreaming:
            salts = F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALTS - 1)))
            blocks = self._blocks.withColumn("_share", salts).hint("merge")
            salted_df = df.withColumn(
                "_share", F.pmod(F.spark_partition_id(), STREAM_SALTS)
            )
            joined_df = salted_join(
                salted_df, blocks, ["_block", "_share"], how, condition=in_range
            )
        else:
            hot_keys = find_hot_keys(df, ["_block"])
            blocks = self._blocks.hint("merge")
            joined_df = salted_join(
                df, blocks, ["_block"], how, hot=hot_keys, condition=in_range
            )
        return joined_df.drop("_block", "_listed", "_share")

    def _measure(self, ranges: DataFrame) -> tuple[int, int]:
        """Return the number of rows added by exploding `ranges` and the estimated index bytes."""
        extra_blocks = self._block(self._high) - self._block(self._low)
        extra_rows, size_bytes = ranges.agg(
            F.sum(extra_blocks), F.sum((extra_blocks + 1) * estimate_row_bytes(ranges))
        ).first()
        return extra_rows or 0, size_bytes or 0

    def _block(self, column: str) -> Column:
        clamped = f"least(greatest(`{column}`, 0L), {self._largest_value}L)"
        return F.expr(f"shiftright({clamped}, {self.block_bits})")
