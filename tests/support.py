"""Helpers for comparing DataFrames with expected rows or SQL results and inspecting query plans."""

import json
import math
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnmill.sources.inputs import local_rows


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in `folder` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, sql: str, folder: str, json_columns: Collection[str] = ()
) -> None:
    """Assert that `result` has the same columns, types and rows as the SQL result.

    Row order is ignored, and `json_columns` are compared by parsed value.
    """
    assert_same_table(result.toArrow(), run_sql(sql, folder), json_columns)


def assert_same_table(
    actual: pa.Table, expected: pa.Table, json_columns: Collection[str] = ()
) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        _to_tuples(actual, json_columns), _to_tuples(expected, json_columns)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_row_sort_key
    )
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    return _to_tuples(df.toArrow(), ())


def column(df: DataFrame, name: str | int = 0) -> list:
    return df.toArrow().column(name).to_pylist()


def evaluate_expression(
    spark: SparkSession,
    expression: Callable,
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column expression to each value and return a mapping of input to result."""
    input_df = local_rows(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        rows(input_df.select("value", expression(input_df["value"]).alias("result")))
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    sizes = column(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the block, including writes.

    The yielded list is populated when the block exits.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > baseline_id, iter_executions()
    )
    plans.extend(execution.physicalPlanDescription() for execution in new_executions)


def corrupt_input_files(df: DataFrame) -> None:
    """Overwrite a test DataFrame's input files so that reading them fails."""
    for url in df.inputFiles():
        Path(unquote(urlsplit(url).path)).write_bytes(b"not to be read")


def _to_tuples(table: pa.Table, json_columns: Collection[str]) -> list[tuple]:
    columns = [
        (
            [
                text and json.dumps(json.loads(text, parse_int=float), sort_keys=True)
                for text in values
            ]
            if name in json_columns
            else values
        )
        for name, values in zip(
            table.column_names, (c.to_pylist() for c in table.columns)
        )
    ]
    return list(zip(*columns))


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b
