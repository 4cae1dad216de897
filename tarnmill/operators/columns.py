"""Column helpers that speed up Spark queries without changing their results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but evaluate `expr` once per row however the column is used downstream.

    Catalyst inlines a column's expression into each predicate it pushes down, so a document would
    be parsed again for every condition on it. A filter cannot be pushed below the generator that
    produces its input, and exploding a single-element array leaves the rows unchanged.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def prepend_key_hash(*keys: Column | str) -> list[Column | str]:
    """Prepend a hash of `keys` to speed up sort-based operators without changing the grouping.

    Spark's sort resolves most comparisons on an eight-byte prefix of the first key, which is
    ineffective when many rows share that key or its prefix.
    """
    return [F.xxhash64(*keys), *keys]
