"""Incrementally ingest landed files into the raw log, post and inventory tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.plans.audience.loading import RAW_LOGS, load_raw
from tarnmill.plans.posts.loading import (
    INGESTED_POSTS,
    FILE_QUARANTINE,
    load_valid_files,
)
from tarnmill.plans.vehicles.inventory import INVENTORY_WITH_LINEAGE, load_stock_files
from tarnmill.sources.loader import REJECTIONS
from tarnmill.sources.stage import Stage
from tarnmill.sources.table import TableLayout, Table


def load_new_files(stages: Mapping[str, Stage], location: str) -> DataFrame:
    """Load new files from the `logs`, `posts` and `lots` stages into tables under `location`.

    Returns one row per file processed by any run, with its `run_no`, its `status` (`loaded` or
    `refused`), its current row count in the target table, and any `problem`.
    """
    logs, posts, lots = (stages[name] for name in ("logs", "posts", "lots"))

    def declare_table(name: str, layout: TableLayout) -> Table:
        return Table.declare(logs.spark, f"{location}/{name}", layout)

    loaders = {
        "logs": load_raw(
            logs, declare_table("logs", RAW_LOGS), f"{location}/refused_logs"
        ),
        "posts": load_valid_files(
            posts,
            declare_table("posts", INGESTED_POSTS),
            declare_table("refused_posts", FILE_QUARANTINE),
        ),
        "lots": load_stock_files(
            lots,
            declare_table("lots", INVENTORY_WITH_LINEAGE),
            declare_table("refused_lots", REJECTIONS),
        ),
    }
    load_histories = (
        loader.files().withColumn("stage", F.lit(name))
        for name, loader in loaders.items()
    )
    status = (
        F.when(F.col("problem").isNull(), "loaded").otherwise("refused").alias("status")
    )
    return reduce(DataFrame.union, load_histories).select(
        "stage", "relative_path", "run_no", status, "rows_stored", "problem"
    )
