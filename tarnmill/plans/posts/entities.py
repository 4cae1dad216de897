"""Flatten nested post fields. The input has one parsed post per row, in `document`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.documents import array_at, id_at, json_at, text_at
from tarnmill.functions.times import parse_leading_date
from tarnmill.sources.json_files import with_document
from tarnmill.workspace import materialize


def parse_posts(raw_posts: DataFrame) -> DataFrame:
    """Parse `raw_status` into `document`, dropping rows with invalid JSON."""
    parsed = with_document(raw_posts, "raw_status").drop("raw_status")
    return parsed.filter(F.col("document").isNotNull())


def tweet_id() -> Column:
    """Extract the post ID without losing precision above 2 ** 53."""
    return id_at(F.col("document"), "$.id").alias("tweet_id")


def user_name() -> Column:
    """Extract the name of the post's author."""
    return text_at(F.col("document"), "$.user.name").alias("user_name")


def created_date() -> Column:
    """Extract the post's creation date without time zone conversion."""
    return parse_leading_date(text_at(F.col("document"), "$.created_at")).alias(
        "created_date"
    )


def hashtags(posts: DataFrame, *post_columns: Column) -> DataFrame:
    """Return one row per hashtag occurrence, with `post_columns` and `hashtag_used`."""
    return _explode_entities(
        posts, post_columns, "$.entities.hashtags", "$.text", "hashtag_used"
    )


def explode_links(posts: DataFrame, *post_columns: Column) -> DataFrame:
    """Return one row per link, with `post_columns` and `url_used`."""
    return _explode_entities(
        posts, post_columns, "$.entities.urls", "$.display_url", "url_used"
    )


def extract_first_hashtags(posts: DataFrame) -> DataFrame:
    """Return each tagged post's first hashtag, sorted by ascending date with nulls last."""
    first_tag = text_at(F.col("document"), "$.entities.hashtags[0].text").alias(
        "first_hashtag"
    )
    tagged = posts.select(tweet_id(), created_date(), first_tag).dropna(
        subset="first_hashtag"
    )
    # A sort scans its input twice, first to sample it. Checkpoint to avoid parsing the JSON twice.
    return materialize(tagged).orderBy(F.asc_nulls_last("created_date"), "tweet_id")


def summarize_entities(posts: DataFrame) -> DataFrame:
    """Return each post's entities as a JSON string, with hashtag and URL counts."""
    document = F.col("document")

    def count_elements(path: str) -> Column:
        return F.array_size(array_at(document, path)).cast("bigint")

    return posts.select(
        tweet_id(),
        "received_at",
        json_at(document, "$.entities").alias("entities_json"),
        count_elements("$.entities.hashtags").alias("hashtag_count"),
        count_elements("$.entities.urls").alias("url_count"),
    )


def _explode_entities(
    posts: DataFrame,
    post_columns: tuple[Column, ...],
    array_path: str,
    field_path: str,
    output_col: str,
) -> DataFrame:
    # Project post columns before exploding so they are evaluated once per post, not per element.
    projected = posts.select(
        *post_columns, array_at(F.col("document"), array_path).alias("elements")
    )
    exploded = projected.withColumn("element", F.explode("elements"))
    return exploded.withColumn(output_col, text_at(F.col("element"), field_path)).drop(
        "elements", "element"
    )
