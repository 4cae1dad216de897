"""Helpers for reading staged files without Spark."""

import csv
import gzip
import zlib

import pyarrow.parquet as pq


def read_staged_files(data_dir: str, stage: str) -> list[dict]:
    files = pq.read_table(
        f"{data_dir}/landed_files.parquet", filters=[("stage", "=", stage)]
    )
    return files.to_pylist()


def text_of(file: dict) -> str | None:
    """Return the decoded text of a staged file, or None if the file is corrupt."""
    content = file["content"]
    try:
        if file["relative_path"].endswith(".gz"):
            content = gzip.decompress(content or b"cut")
        return content.decode("utf-8-sig")
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def parse_stock_records(text: str) -> list[dict]:
    """Parse CSV into dicts keyed by lowercase column name, keeping the first of any duplicates."""
    header, *records = csv.reader(text.split("\n"), skipinitialspace=True)
    columns = [name.strip(" ").lower() for name in header]
    padded_rows = (record + [""] * len(columns) for record in records if record)
    return [
        {name: row[columns.index(name)].strip(" ") or None for name in columns}
        for row in padded_rows
    ]
