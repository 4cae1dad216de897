"""Incrementally update daily hashtag counts, handling late and duplicate posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnmill.plans.posts import entities
from tarnmill.sources.table import TableLayout, Table
from tarnmill.streaming.runs import EVERY_FIVE_MINUTES, Schedule, for_each_batch
from tarnmill.workspace import scratch_table

COUNTED_USES = TableLayout(
    "created_date date, hashtag_used string, tweet_id bigint",
    partition_by="created_date",
)
DAILY_COUNTS = TableLayout(
    "created_date date, hashtag_used string, posts bigint", partition_by="created_date"
)


class DailyHashtags:
    """Maintains post counts per day and hashtag under `location`.

    A second table tracks the hashtag uses already counted, for deduplication. Both are partitioned
    by day, so a batch reads and rewrites only the partitions for its posts' dates.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.counts = Table.declare(spark, f"{location}/counts", DAILY_COUNTS)
        self.uses = Table.declare(spark, f"{location}/counted_uses", COUNTED_USES)
        self._checkpoint = f"{location}/checkpoint"

    def start(
        self, raw_posts_df: DataFrame, every: Schedule = EVERY_FIVE_MINUTES
    ) -> StreamingQuery:
        """Start consuming a stream of raw posts, skipping malformed documents."""
        return for_each_batch(raw_posts_df, self.apply, self._checkpoint, every)

    def apply(self, raw_posts_df: DataFrame, batch_label: str) -> None:
        """Process one micro-batch. Counts are written first, as they need the pre-batch uses."""
        posts_df = entities.parse_posts(raw_posts_df)
        uses_df = entities.hashtags(
            posts_df, entities.created_date(), entities.tweet_id()
        ).dropna()
        with scratch_table(uses_df.distinct(), "arrived_uses") as incoming_df:
            partitions = self.uses.partitions_of(incoming_df)
            new_uses_df = incoming_df.join(
                self.uses.read(partitions), incoming_df.columns, "left_anti"
            )
            if not self.counts.has_batch(batch_label):
                self.counts.replace(
                    _add_hashtag_counts(self.counts.read(partitions), new_uses_df),
                    partitions,
                    batch_label,
                )
            self.uses.append(new_uses_df)


def _add_hashtag_counts(counts_df: DataFrame, uses_df: DataFrame) -> DataFrame:
    increments_df = uses_df.select(
        "created_date", "hashtag_used", F.lit(1).alias("posts")
    )
    grouped = counts_df.unionByName(increments_df).groupBy(
        "created_date", "hashtag_used"
    )
    return grouped.agg(F.sum("posts").alias("posts"))
