"""Ingest post files, loading each file atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.sources.json_files import explode_json_arrays
from tarnmill.sources.loader import Loader
from tarnmill.sources.stage import Stage
from tarnmill.sources.table import TableLayout, Table

INGESTED_POSTS = TableLayout("relative_path string, row_no bigint, document variant")
FILE_QUARANTINE = TableLayout("relative_path string, file_url string, problem string")


def load_valid_files(stage: Stage, posts_table: Table, quarantine: Table) -> Loader:
    """Append posts from new files that pass strict validation, and quarantine those that fail."""
    loader = Loader(posts_table, quarantine, ["relative_path"])
    loader.load(stage, lambda listing: explode_json_arrays(stage.read(listing)))
    return loader


def get_file_statuses(loader: Loader) -> DataFrame:
    """Return one row per processed file, with `accepted`, `post_count` and any `problem`."""
    return loader.files().select(
        "relative_path",
        F.col("problem").isNull().alias("accepted"),
        F.col("rows_stored").alias("post_count"),
        "problem",
    )
