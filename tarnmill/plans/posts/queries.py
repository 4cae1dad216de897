"""Social post queries over the input tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnmill.plans.posts import entities, loading, trends
from tarnmill.sources.inputs import read_input, unpack_stage
from tarnmill.sources.loader import Loader
from tarnmill.sources.table import Table
from tarnmill.workspace import new_folder_url


def load_post_files_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load plain and compressed post files, rejecting any that are not strictly valid JSON."""
    return loading.get_file_statuses(_ingest(spark, sf_dir))


def hashtags_from_post_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the post files and return one row per hashtag with its source file path."""
    posts_table = _ingest(spark, sf_dir).target
    file_path = F.col("relative_path")
    return entities.hashtags(
        posts_table.read(), file_path, entities.user_name(), entities.tweet_id()
    )


def hashtags_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per hashtag with author and post ID; register view `hashtags_normalized`."""
    hashtags = entities.hashtags(
        _read_posts(spark, sf_dir), entities.user_name(), entities.tweet_id()
    )
    hashtags.createOrReplaceTempView("hashtags_normalized")
    return hashtags


def urls_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per link with author and post ID; register view `urls_normalized`."""
    links = entities.explode_links(
        _read_posts(spark, sf_dir), entities.user_name(), entities.tweet_id()
    )
    links.createOrReplaceTempView("urls_normalized")
    return links


def first_hashtag_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each tagged post's first hashtag, sorted by post date."""
    return entities.extract_first_hashtags(_read_posts(spark, sf_dir))


def post_entities_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each post's entities as a JSON string, with hashtag and URL counts."""
    return entities.summarize_entities(_read_posts(spark, sf_dir))


def hashtag_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hashtag co-occurrences within posts."""
    return trends.count_hashtag_pairs(
        entities.hashtags(_read_posts(spark, sf_dir), entities.tweet_id())
    )


def approx_frequent_hashtags(
    spark: SparkSession,
    sf_dir: str,
    min_support: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Estimate the most frequent hashtags without keeping a count for every tag."""
    return trends.find_frequent_hashtags(
        entities.hashtags(_read_posts(spark, sf_dir)), min_support, max_error
    )


def _ingest(spark: SparkSession, sf_dir: str) -> Loader:
    base_url = new_folder_url(spark, "ingested-posts")
    posts_table = Table.declare(spark, f"{base_url}/posts", loading.INGESTED_POSTS)
    quarantine = Table.declare(spark, f"{base_url}/quarantine", loading.FILE_QUARANTINE)
    stage = unpack_stage(spark, sf_dir, "posts")
    return loading.load_valid_files(stage, posts_table, quarantine)


def _read_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return entities.parse_posts(read_input(spark, sf_dir, "raw_posts"))
