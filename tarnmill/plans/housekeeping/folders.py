"""File statistics for the landing folders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize_folders(listing: DataFrame, *group_cols: str) -> DataFrame:
    """Return the file count, total size and latest file of each folder that directly contains files.

    `listing` has the columns of `Stage.list`, plus any in `group_cols`. File contents are not read.
    """
    folder = F.regexp_extract("relative_path", r"(?s)^(.*)/", 1).alias("folder")
    latest_file = F.max(F.struct("last_modified", "relative_path"))
    return listing.groupBy(*group_cols, folder).agg(
        F.count("*").alias("files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("total_bytes"),
        latest_file["last_modified"].alias("newest"),
        latest_file["relative_path"].alias("newest_file"),
    )
