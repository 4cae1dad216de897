"""Helpers for reading corpus tables and joining per-document results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnmill.operators.joins import lookup_join, sparse_join

# Composite key that distinguishes documents even when an id is null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read `<sf_dir>/<name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)


def assign_fold(n_folds: int) -> Column:
    """Assign each document to one of `n_folds` folds by hashing its id. A null id gives null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def document_key() -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join materialized `results` on `DOCUMENT_KEY`, shuffling texts only if `results` is large.

    Document columns are nested in the `document` struct to avoid name collisions.
    """
    keyed_docs = docs.select(*document_key(), F.struct("*").alias("document"))
    join_fn = sparse_join if how in ("inner", "left_semi") else lookup_join
    return join_fn(keyed_docs, results, DOCUMENT_KEY, how, null_safe=True)
