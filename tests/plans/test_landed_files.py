"""Compare queries over raw landed files with plain Python reference implementations."""

import json
import math
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tarnmill.plans.trails.queries import external_point_documents
from tarnmill.plans.vehicles.duckdb_sql import DECODINGS
from tarnmill.plans.vehicles.queries import stock_intake_with_limits
from tests.landed import read_staged_files, parse_stock_records, text_of
from tests.support import assert_same_rows, rows, run_sql


def degrees(value):
    if value is None or not math.isfinite(value) or abs(value) >= 1000:
        return None
    return Decimal(repr(value)).quantize(Decimal("1e-8"), ROUND_HALF_UP)


def test_complete_parquet_files_yield_one_document_per_record(spark, sf_dir):
    records = {}
    for file in read_staged_files(sf_dir, "points"):
        if file["content"].endswith(b"PAR1"):
            file_rows = pq.read_table(pa.BufferReader(file["content"])).to_pylist()
            records |= {
                (file["relative_path"], n): row
                for n, row in enumerate(file_rows, start=1)
            }

    result = rows(external_point_documents(spark, sf_dir))
    assert sorted(row[:2] for row in result) == sorted(records)
    for path, row_no, value, *typed_values in result:
        record = records[path, row_no]
        assert json.loads(value) == json.loads(json.dumps(record), parse_constant=str)
        assert typed_values == [
            ",".join(sorted(key for key in record if record[key] is not None)),
            *map(record.get, ("sequence_1", "trail_name")),
            *map(degrees, map(record.get, ("latitude", "longitude"))),
        ]
    sql_count = spark.sql(
        "SELECT count(value:device.model::string) FROM point_documents"
    ).first()[0]
    assert sql_count == sum(
        bool((row.get("device") or {}).get("model")) for row in records.values()
    )


def test_each_stock_record_is_rejected_filled_or_unchanged(spark, sf_dir, tmp_path):
    schema = pq.read_schema(f"{sf_dir}/lot_stock.parquet")
    records = {
        (file["relative_path"], row_no): {
            name: record.get(name) for name in schema.names
        }
        for file in read_staged_files(sf_dir, "lots")
        for row_no, record in enumerate(
            parse_stock_records(text_of(file) or ""), start=1
        )
    }
    stock = pa.Table.from_pylist([*records.values()], schema)
    pq.write_table(stock, tmp_path / "lot_stock.parquet")
    (tmp_path / "lookup_files.parquet").symlink_to(Path(sf_dir, "lookup_files.parquet"))
    unambiguous_decodings = run_sql(
        f"FROM {DECODINGS} QUALIFY count(*) OVER (PARTITION BY vin) = 1", tmp_path
    )
    decodings_by_vin = {row["vin"]: row for row in unambiguous_decodings.to_pylist()}

    def find_oversized_column(row):
        max_lengths = {
            name: 50 if name in ("exterior", "interior") else 25 for name in row
        }
        return next(
            (name for name in row if len(row[name] or "") > max_lengths[name]), None
        )

    def get_expected_result(row):
        if find_oversized_column(row):
            return "refused", find_oversized_column(row), *row.values()
        if row["manuf_name"] is not None or row["vin"] not in decodings_by_vin:
            return "unchanged", None, *row.values()
        filled_row = row | decodings_by_vin[row["vin"]]
        if find_oversized_column(filled_row):
            return "fill_refused", find_oversized_column(filled_row), *row.values()
        return "filled", None, *filled_row.values()

    expected = [
        (*record_key, *get_expected_result(row)) for record_key, row in records.items()
    ]
    assert len({row[2] for row in expected}) == 4
    assert_same_rows(stock_intake_with_limits(spark, sf_dir), expected)
