import math

import pyarrow as pa
import pyarrow.parquet as pq

from tarnmill.sources.parquet_folder import (
    ParquetFolder,
    read_parquet_documents,
    find_unreadable_parquet_files,
)
from tarnmill.sources.stage import Stage
from tests.support import assert_same_rows, column


def test_read_includes_new_files_with_lineage_columns(spark, tmp_path):
    folder = ParquetFolder(Stage(spark, str(tmp_path)), "name string")
    pq.write_table(pa.table({"name": ["a", "b"]}), tmp_path / "first file.parquet")
    assert folder.read().count() == 2

    pq.write_table(pa.table({"other": [1], "name": ["c"]}), tmp_path / "second.parquet")
    expected = [("a", "first file.parquet", 1), ("b", "first file.parquet", 2)]
    assert_same_rows(folder.read(), [*expected, ("c", "second.parquet", 1)])


def test_document_view_includes_new_files_with_any_name_or_schema(spark, tmp_path):
    stage = Stage(spark, str(tmp_path))
    read_parquet_documents(stage).createOrReplaceTempView("in_place")
    assert spark.sql("SELECT * FROM in_place").isEmpty()

    pq.write_table(
        pa.table({"name": ["a", None], "x": [math.nan, 0.5]}), tmp_path / "_first"
    )
    pq.write_table(
        pa.table({"device": [{"tags": [1, 2]}]}), tmp_path / ".second.parquet"
    )
    # Synthetic corrupt files.
    valid_bytes = (tmp_path / "_first").read_bytes()
    corrupt_files = {
        "cut": valid_bytes[:-20],
        "empty": b"",
        "bad page": valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:],
    }
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(
        spark.sql("SELECT file_name, row_no, to_json(value) FROM in_place"),
        [
            ("_first", 1, '{"name":"a","x":"NaN"}'),
            ("_first", 2, '{"name":null,"x":0.5}'),
            (".second.parquet", 1, '{"device":{"tags":[1,2]}}'),
        ],
    )
    assert set(column(find_unreadable_parquet_files(stage))) == corrupt_files.keys()


def test_large_file_is_split_across_tasks_and_fully_rejected_if_corrupt(
    spark, tmp_path
):
    n_rows = 210_000
    pq.write_table(
        pa.table({"n": range(1, n_rows + 1)}), tmp_path / "large", row_group_size=25_000
    )
    # Corrupt two widely separated row groups in a copy of the file.
    content = bytearray((tmp_path / "large").read_bytes())
    for row_group in (3, 8):
        offset = (
            pq.read_metadata(tmp_path / "large")
            .row_group(row_group)
            .column(0)
            .data_page_offset
        )
        content[offset : offset + 40] = b"\xff" * 40
    (tmp_path / "damaged").write_bytes(content)

    stage = Stage(spark, str(tmp_path))
    columns = (
        "file_name",
        "row_no",
        "value:n::bigint AS n",
        "spark_partition_id() AS task",
    )
    result = (
        read_parquet_documents(stage)
        .selectExpr(*columns)
        .toArrow()
        .sort_by("row_no")
        .to_pydict()
    )
    assert set(result["file_name"]) == {"large"}
    assert result["row_no"] == result["n"] == list(range(1, n_rows + 1))
    assert len(set(result["task"])) > 1
    assert column(find_unreadable_parquet_files(stage)) == ["damaged"]
