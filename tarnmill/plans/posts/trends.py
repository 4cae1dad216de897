"""Hashtag frequency and co-occurrence analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnmill.operators.joins import (
    lookup_join,
    measure_total_bytes,
    get_shuffle_partitions,
)
from tarnmill.operators.sketches import find_frequent_items
from tarnmill.workspace import materialize


def count_hashtag_pairs(hashtags: DataFrame, chunk_tags: int = 2_000) -> DataFrame:
    """For each co-occurring tag pair, count the posts with both tags and the posts with each tag.

    The output needs every pair, so each is generated once per post and partially aggregated before
    the shuffle. A post's sorted tags are paired within one row. Only posts with more than
    `chunk_tags` tags are split into chunks, which are self-joined and distributed across tasks.
    """
    post_tags = (
        hashtags.selectExpr("tweet_id AS post", "hashtag_used AS tag")
        .dropna()
        .distinct()
    )
    index = F.row_number().over(Window.partitionBy("post").orderBy("tag")) - 1
    by_chunk = post_tags.withColumn("chunk", F.floor(index / chunk_tags)).groupBy(
        "post", "chunk"
    )
    chunks = materialize(by_chunk.agg(F.collect_list("tag").alias("tags")))

    later_chunks = chunks.filter(F.col("chunk") > 0).toDF(
        "post", "later_chunk", "others"
    )
    chunk_pairs = chunks.join(later_chunks, "post").filter("chunk < later_chunk")
    chunk_pairs = chunk_pairs.repartition(
        get_shuffle_partitions(hashtags), "post", "chunk", "later_chunk"
    )
    tag_arrays = chunks.selectExpr("tags", "tags AS others").union(
        chunk_pairs.select("tags", "others")
    )
    exploded = tag_arrays.withColumn("tag_a", F.explode("tags")).withColumn(
        "tag_b", F.explode("others")
    )
    by_pair = exploded.filter("tag_a < tag_b").groupBy("tag_a", "tag_b")
    pair_counts = by_pair.agg(F.count("*").alias("posts_together"))

    tag_counts = materialize(
        chunks.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    )
    lookup_bytes = measure_total_bytes(tag_counts)
    for suffix in "ab":
        lookup = tag_counts.toDF(f"tag_{suffix}", f"posts_{suffix}")
        pair_counts = lookup_join(
            pair_counts, lookup, [f"tag_{suffix}"], right_bytes=lookup_bytes
        )
    return pair_counts


def find_frequent_hashtags(
    hashtags: DataFrame, min_support: float, max_error: float
) -> DataFrame:
    """Find tags with relative frequency >= `min_support`, within `find_frequent_items` bounds."""
    frequent_tags = find_frequent_items(
        hashtags, F.col("hashtag_used"), min_support, max_error
    )
    return frequent_tags.toDF("hashtag_used", "estimated_uses", "total_uses")
