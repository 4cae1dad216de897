"""Read delimited text with arbitrary separators, mapping fields by position or per-file header.

Reading has two steps. `read_records` (for a directory) or `split_records` (for files held as rows)
returns one row per record with its `fields`. Then `select_by_position` or `select_by_header` maps
the fields to columns, or `copy_into` loads them into a table.

Spark's CSV reader is unsuitable here: it uses one header for all files, skips at most one line,
and does not number the records.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tarnmill.functions.text import sql_string_literal, whole_number
from tarnmill.operators.columns import with_column_evaluated_once
from tarnmill.operators.joins import lookup_join
from tarnmill.operators.ordering import exclusive_prefix_sum
from tarnmill.sources.stage import SPLIT_BYTES, Stage
from tarnmill.sources.table import Table
from tarnmill.workspace import materialize

LINEAGE_COLUMNS = ("relative_path", "row_no")
CHUNK_KEY = ("relative_path", "start", "number")


@dataclass(frozen=True)
class TextFormat:
    """Reusable parsing options for a delimited format, applied regardless of file extension.

    Attributes:
        field_separator: Field delimiter, or None if each record is a single field.
        record_separator: Record terminator. Empty records are skipped.
        crlf: Whether a carriage return before the record separator is part of the separator.
        header_lines: Number of header lines at the start of each file.
        quoted: Whether fields may be enclosed in double quotes. Quoted fields can contain the
            field separator and escaped (doubled) quotes.
        trimmed: Whether to trim leading and trailing spaces from fields.
    """

    field_separator: str | None = ","
    record_separator: str = "\n"
    crlf: bool = False
    header_lines: int = 0
    quoted: bool = False
    trimmed: bool = False

    def lines_sql(self, body: str) -> str:
        """Return SQL that splits a file's contents into lines."""
        separator = re.escape(self.record_separator)
        line_end_pattern = rf"\r?{separator}|\r\z" if self.crlf else separator
        return f"split({body}, {sql_string_literal(line_end_pattern)})"

    def fields_sql(self, line: str) -> str:
        """Return SQL that parses a line into fields, converting empty fields to null."""
        field = "trim(piece)" if self.trimmed else "piece"
        if self.quoted:
            unquoted = (
                f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
            )
            field = f"""if({field} LIKE '"%"', {unquoted}, {field})"""
        return f"transform({self._pieces_sql(line)}, piece -> nullif({field}, ''))"

    def header_sql(self, first_line: str) -> str:
        """Return SQL that parses a header into column names, lowercasing ASCII letters only."""
        if not self.header_lines:
            return "CAST(NULL AS array<string>)"
        lowercase_name = (
            f"translate(name, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        )
        return f"transform({self.fields_sql(first_line)}, name -> {lowercase_name})"

    def _pieces_sql(self, line: str) -> str:
        if self.field_separator is None:
            return f"array({line})"
        separator = re.escape(self.field_separator)
        if not self.quoted:
            return f"split({line}, {sql_string_literal(separator)})"
        padding = " *+" if self.trimmed else ""
        field_pattern = (
            rf'(?s)({padding}"[^"]*+(?:""[^"]*+)*+"{padding}|.*?){separator}'
        )
        terminated_line = f"concat({line}, {sql_string_literal(self.field_separator)})"
        return f"regexp_extract_all({terminated_line}, {sql_string_literal(field_pattern)})"


CSV_FORMAT = TextFormat(crlf=True, header_lines=1, quoted=True, trimmed=True)
DEFAULT_FORMAT = TextFormat(crlf=True)


@dataclass(frozen=True)
class TextFile:
    """A delimited file with a known name, format and schema (a DDL string, matched by position)."""

    name: str
    text_format: TextFormat
    columns: str

    def read(self, files: DataFrame) -> DataFrame:
        """Read this file's typed records from a DataFrame of `relative_path` and `body`."""
        return self.read_checked(files).drop(*LINEAGE_COLUMNS, "misfits")

    def read_checked(self, files: DataFrame) -> DataFrame:
        """Read typed records with lineage and a `misfits` map of the values that failed to cast."""
        schema = StructType.fromDDL(self.columns)
        file_df = files.filter(F.col("relative_path") == self.name)
        raw_df = select_by_position(
            split_records(file_df, self.text_format), schema.names
        )
        casts = {
            c.name: _cast_field(c)
            for c in schema
            if not isinstance(c.dataType, StringType)
        }
        invalid_values = [
            F.when(value.isNull(), F.col(name)) for name, value in casts.items()
        ]
        invalid_by_column = F.map_from_arrays(
            F.lit(list(casts)), F.array(*invalid_values)
        )
        cast_failures = F.map_filter(
            invalid_by_column.cast("map<string, string>"), lambda _, v: v.isNotNull()
        )
        return raw_df.withColumns({**casts, "misfits": cast_failures})


def split_records(files: DataFrame, text_format: TextFormat) -> DataFrame:
    """Split each file's `body` into rows of `relative_path`, `row_no`, `header` and `fields`."""
    without_bom = files.withColumn("body", F.regexp_replace("body", "^\ufeff", ""))
    lines = without_bom.selectExpr(
        "relative_path", f"{text_format.lines_sql('body')} AS lines"
    )
    header_metadata = {
        "first_line": F.get("lines", 0),
        "skip": F.lit(text_format.header_lines),
    }
    return _parse_chunks(
        lines.withColumns({**header_metadata, "earlier": F.lit(0)}), text_format
    )


def read_records(
    stage: Stage,
    text_format: TextFormat,
    listing: DataFrame | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Parse the listed stage files (all by default) like `split_records`, adding a null `problem`.

    A corrupt archive or non-UTF-8 file yields a single row with only `relative_path` and `problem`.
    All files are read in chunks, with one task per `split_bytes` for uncompressed files. A small
    metadata row per chunk propagates the header, row numbering and errors across chunks.
    """
    listing = stage.list() if listing is None else listing
    chunks = stage.read_chunks(listing, text_format.record_separator, split_bytes)
    text = F.col("text")
    lines = F.expr(text_format.lines_sql("try_validate_utf8(text)"))
    read_error = F.when(text.isNull(), "the archive is damaged")
    chunks = with_column_evaluated_once(chunks, "lines", lines).select(
        *CHUNK_KEY,
        "lines",
        read_error.when(F.col("lines").isNull(), "the file is not valid UTF-8").alias(
            "damage"
        ),
        (F.array_size("lines") - 1).alias("ended_lines"),
        F.array_size(F.array_remove("lines", "")).alias("filled_lines"),
        F.slice("lines", 1, text_format.header_lines).alias("leading_lines"),
    )
    chunks = materialize(chunks)

    file_window = Window.partitionBy("relative_path")
    ordered_window = file_window.orderBy("start", "number")
    lines_to_skip = F.greatest(
        text_format.header_lines - exclusive_prefix_sum("ended_lines", ordered_window),
        F.lit(0),
    )
    nonempty_header_lines = F.array_size(
        F.array_remove(F.slice("leading_lines", 1, F.col("skip")), "")
    )
    chunks_with_skip = chunks.withColumn("skip", lines_to_skip.cast("int"))
    chunk_metadata = chunks_with_skip.withColumn(
        "records", F.col("filled_lines") - nonempty_header_lines
    ).select(
        *CHUNK_KEY,
        "skip",
        exclusive_prefix_sum("records", ordered_window).alias("earlier"),
        F.first(F.get("leading_lines", 0)).over(ordered_window).alias("first_line"),
        F.min("damage").over(file_window).alias("problem"),
    )
    chunk_metadata = materialize(chunk_metadata)
    valid_metadata = chunk_metadata.filter(F.col("problem").isNull())
    valid_chunks = lookup_join(
        chunks.select(*CHUNK_KEY, "lines"), valid_metadata, CHUNK_KEY
    )
    corrupt_files = (
        chunk_metadata.select("relative_path", "problem").dropna().distinct()
    )
    return _parse_chunks(valid_chunks, text_format).unionByName(
        corrupt_files, allowMissingColumns=True
    )


def copy_into(
    table: Table,
    records: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    by_name: bool = False,
) -> None:
    """Append records to a table, enforcing its column types and length limits.

    Any invalid value or corrupt file aborts the load.
    Fields map to `columns` (all by default) by position, or by header name if `by_name` is set.
    """
    schema = table.layout.schema
    column_names = columns or schema.names

    def cast_or_raise(name: str) -> Column:
        value = _cast_field(schema[name])
        message = F.format_string(
            "%s, record %s: unfit %s", *LINEAGE_COLUMNS, F.lit(name)
        )
        return F.coalesce(
            value, F.when(F.col(name).isNotNull(), F.raise_error(message))
        )

    if "problem" in records.columns:
        read_error = F.raise_error(F.concat_ws(": ", "relative_path", "problem"))
        records = records.filter(
            F.when(F.col("problem").isNull(), True).otherwise(read_error)
        )
        records = records.drop("problem")
    raw_df = (
        select_by_header(records, column_names)
        if by_name
        else select_by_position(records, column_names)
    )
    columns_to_cast = [
        name
        for name in column_names
        if not isinstance(schema[name].dataType, StringType)
    ]
    table.append(
        raw_df.withColumns({name: cast_or_raise(name) for name in columns_to_cast})
    )


def select_by_position(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Map fields to columns by position. Missing fields are null and extra fields are ignored."""
    select_exprs = [
        f"get(fields, {position}) AS `{name}`"
        for position, name in enumerate(column_names)
    ]
    return records.selectExpr(*_origin(records), *select_exprs)


def select_by_header(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select fields by the names in each file's header, ignoring column order and ASCII case."""
    select_exprs = [
        f"get(fields, int(array_position(header, {sql_string_literal(name.lower())})) - 1) AS `{name}`"
        for name in column_names
    ]
    return records.selectExpr(*_origin(records), *select_exprs)


def _origin(records: DataFrame) -> list[str]:
    return [name for name in (*LINEAGE_COLUMNS, "problem") if name in records.columns]


def _parse_chunks(chunks: DataFrame, text_format: TextFormat) -> DataFrame:
    """Parse the non-empty `lines` after the first `skip`, offsetting row numbers by `earlier`."""
    with_header = chunks.withColumn(
        "header", F.expr(text_format.header_sql("first_line"))
    )
    data_lines = "array_remove(slice(lines, skip + 1, array_size(lines)), '')"
    records = with_header.selectExpr(
        "relative_path",
        "earlier",
        "header",
        f"posexplode({data_lines}) AS (place, line)",
    )
    return records.selectExpr(
        "relative_path",
        "earlier + place + 1L AS row_no",
        "header",
        f"{text_format.fields_sql('line')} AS fields",
    )


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    value = (
        whole_number(raw_value)
        if isinstance(field.dataType, IntegralType)
        else raw_value
    )
    return value.try_cast(field.dataType)
