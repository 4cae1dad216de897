"""Utilities for storing intermediate results on storage shared by all executors.

Intermediate results are written under `spark.checkpoint.dir`, so they survive executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tarnmill.session import is_local
from tarnmill.sources.paths import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMPRESSION = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnmill-"))
    return sc.getCheckpointDir()


def new_folder_url(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory URL on shared storage."""
    return SharedPath(
        spark, f"{get_shared_folder(spark)}/tarnmill/{prefix}-{uuid4().hex}"
    ).url


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage to truncate its lineage and avoid recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage as Parquet to truncate its lineage and avoid recomputation.

    Unlike `checkpoint`, this allows downstream column pruning, and the planner chooses broadcast
    joins from actual file sizes instead of its earlier estimate.
    """
    return _write_and_read(df, new_folder_url(df.sparkSession, "intermediate"))


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize `df` bucketed by `key`, so joins and aggregations on `key` do not shuffle it.

    Each task writes one file per bucket in its partition, so partitions should span few buckets.
    """
    spark = df.sparkSession
    table_name = f"tarnmill_{uuid4().hex}"
    writer = df.write.bucketBy(num_buckets, key).option("compression", COMPRESSION)
    writer.saveAsTable(
        table_name, "parquet", path=new_folder_url(spark, "intermediate")
    )
    bucketed_df = spark.table(table_name)
    # This drops only the catalog entry. The DataFrame has already resolved its files and buckets.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def scratch_table(df: DataFrame, view_name: str) -> Iterator[DataFrame]:
    """Snapshot `df` to a scratch table and create or replace the temp view `view_name` over it.

    The view and its files are removed if the block succeeds, and kept for debugging if it fails.
    """
    spark = df.sparkSession
    scratch_url = new_folder_url(spark, "scratch")
    snapshot_df = _write_and_read(df, scratch_url)
    snapshot_df.createOrReplaceTempView(view_name)
    yield snapshot_df
    spark.catalog.dropTempView(view_name)
    scratch_path = SharedPath(spark, scratch_url)
    scratch_path.filesystem.delete(scratch_path.path, True)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
