"""Spark catalog namespaces for tables that are queried by name in SQL."""

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Namespace:
    """A catalog database, created if it does not exist, with table data stored under `location`."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION :location",
            args={"location": location},
        )

    def declare(self, table: str, schema: str, comment: str = "") -> None:
        """Create an empty external table, replacing any existing one without deleting its files.

        `schema` is a DDL string and may use `VARCHAR(n)` and `DEFAULT`.
        """
        existing_table = self.holds(table) and self.spark.catalog.getTable(
            self._id(table)
        )
        if existing_table and existing_table.tableType == "MANAGED":
            raise ValueError(
                f"replacing the managed table {table} would remove its files"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {self._id(table)}")
        self.spark.sql(
            f"CREATE TABLE {self._id(table)} ({schema}) USING parquet"
            " LOCATION :location COMMENT :comment",
            args={"location": f"{self.location}/{uuid4().hex}", "comment": comment},
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows by column name. Omitted columns take their defaults."""
        self.spark.sql(
            f"INSERT INTO {self._id(table)} BY NAME SELECT * FROM {{rows}}", rows=df
        )

    def holds(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._id(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._id(table))

    def inventory(self, expected_tables: Sequence[str]) -> DataFrame:
        """Return whether each expected table exists and, if so, its row and column counts."""
        return reduce(DataFrame.union, map(self._describe, expected_tables))

    def _describe(self, table: str) -> DataFrame:
        exists = self.holds(table)
        df = self.read(table) if exists else self.spark.range(0)
        return df.agg(
            F.lit(table).alias("table_name"),
            F.lit(exists).alias("table_exists"),
            F.when(F.lit(exists), F.count("*")).alias("row_count"),
            F.when(F.lit(exists), len(df.columns)).alias("column_count"),
        )

    def _id(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
