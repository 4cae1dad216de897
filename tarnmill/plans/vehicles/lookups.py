"""The five lookup tables used to decode a VIN."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.reporting import report
from tarnmill.sources.delimited import CSV_FORMAT, LINEAGE_COLUMNS, TextFile
from tarnmill.sources.table import TableLayout, Table

Lookups = Mapping[str, DataFrame]

# DDL schema for each lookup, with columns in file order.
LOOKUP_COLUMNS = {
    "wmi_to_manuf": """
        wmi string, manuf_id bigint, manuf_name string, country string, vehicle_type string""",
    "manuf_to_make": "manuf_id bigint, make_name string, make_id bigint",
    "model_year": "model_year_code string, model_year_name string",
    "manuf_plants": "make_id bigint, plant_code string, plant_name string",
    "make_model_vds": """
        make_id bigint, model_id bigint, model_name string, vds string,
        desc1 string, desc2 string, desc3 string, desc4 string, desc5 string,
        body_style string, engine string, drive_type string, transmission string, mpg string""",
}
LOOKUP_FILES = {
    name: TextFile(f"{name}.csv", CSV_FORMAT, columns)
    for name, columns in LOOKUP_COLUMNS.items()
}


def read_lookups(files: DataFrame) -> Lookups:
    """Read the lookups directly from their source files and return them keyed by name."""
    return {name: file.read(files) for name, file in LOOKUP_FILES.items()}


def load_lookups(files: DataFrame, location: str) -> Lookups:
    """Write each lookup to a typed table with a `row_no`, and report values that fail to cast."""
    tables, cast_failures = {}, []
    for name, file in LOOKUP_FILES.items():
        records = file.read_checked(files)
        cast_failures.append(
            records.select(
                *LINEAGE_COLUMNS, F.explode("misfits").alias("column_name", "value")
            )
        )
        layout = TableLayout(f"row_no bigint, {file.columns}")
        tables[name] = Table.create_as(records, f"{location}/{name}", layout).read()
    report(
        reduce(DataFrame.union, cast_failures),
        f"{location}/misfits",
        "values of the wrong type",
    )
    return tables


def unpivot_lookups(lookups: Lookups) -> DataFrame:
    """Unpivot all stored lookups to one row per record and column, with values cast to string."""

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        string_columns = [
            F.col(column).cast("string")
            for column in table.columns
            if column != "row_no"
        ]
        wide_df = table.select(
            F.lit(name).alias("table_name"), "row_no", *string_columns
        )
        return wide_df.unpivot(["table_name", "row_no"], None, "column_name", "cell")

    return reduce(
        DataFrame.union, (unpivot_table(name, table) for name, table in lookups.items())
    )
