"""Inventory queries over the input tables in a source directory."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tarnmill.plans.housekeeping import folders
from tarnmill.sources.catalog import Namespace
from tarnmill.sources.inputs import SCHEMAS, read_input
from tarnmill.workspace import new_folder_url

PUBLISHED_TABLES = (
    "game_logs",
    "ip_locations",
    "lot_stock",
    "sweatsuits",
    "smoothie_orders",
)
EXPECTED_TABLES = (*PUBLISHED_TABLES, "logs_backup")


def list_stage_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the file count, total bytes and latest arrival time for each landing folder."""
    return folders.summarize_folders(read_input(spark, sf_dir, "stage_files"), "stage")


def table_inventory(
    spark: SparkSession, sf_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the main tables to a namespace (a new one by default) and return its inventory."""
    namespace_name = namespace or f"tarnmill_{uuid4().hex[:12]}"
    target_namespace = Namespace(
        spark, namespace_name, new_folder_url(spark, "namespace")
    )
    for table_name in PUBLISHED_TABLES:
        target_namespace.declare(table_name, SCHEMAS[table_name])
        target_namespace.insert(table_name, read_input(spark, sf_dir, table_name))
    return target_namespace.inventory(EXPECTED_TABLES)
