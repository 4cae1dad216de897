import bz2
import gzip
import os
from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import functions as F

from tarnmill.sources import transfer
from tarnmill.sources.arrivals import FileArrivalStream
from tarnmill.sources.stage import Inbox, Stage
from tarnmill.streaming.runs import ONCE, append_to_folder
from tarnmill.workspace import checkpoint
from tests.support import column, get_physical_plan, rows

EDGE_CASE_FILE_NAMES = (
    *(
        "plain.json",
        "a/b/c/d/deep.json",
        "with space+plus%20.json",
        "é/ü.json",
        "[glob]*.json",
    ),
    *(
        "_leading.json",
        "_folder/.hidden",
        "12:30.json",
        "../escape",
        "%~marked",
        "_packed.gz",
    ),
    *("half._COPYING_", "/rooted//twice", "_1+1:" + "é" * 100, ".a.crc", "a/./b"),
)


def collect_bodies_by_path(files_df):
    return dict(rows(files_df.select("relative_path", "body")))


def test_list_returns_all_data_files_with_size_and_utc_mtime(land, tmp_path):
    stage = land({"_a.png": "12345", "x/y/z/empty.png": "", "x/.b.crc": "checksum"})
    os.utime(tmp_path / "landing zone" / "_a.png", (0, 86400))
    metadata_by_path = {path: metadata for _, path, *metadata in rows(stage.list())}
    assert metadata_by_path.keys() == {"_a.png", "x/y/z/empty.png"}
    assert metadata_by_path["_a.png"] == [5, datetime(1970, 1, 2)]


def test_empty_stage_yields_no_rows(land):
    assert land({}).read().isEmpty()


def test_read_decompresses_files_and_isolates_corrupt_archives(land):
    # One archive is deliberately truncated.
    compressed = gzip.compress(b"zipped " * 50)
    stage = land(
        {
            "a.gz": compressed,
            "cut.gz": compressed[:-12],
            "b.bz2": bz2.compress(b"b"),
            "gz": "c",
        }
    )
    assert collect_bodies_by_path(stage.read()) == {
        "a.gz": "zipped " * 50,
        "cut.gz": None,
        "b.bz2": "b",
        "gz": "c",
    }


def test_read_returns_only_listed_files(land):
    stage = land({"new/a": "1", "old/b": "2"})
    new_files_df = stage.list().filter(F.col("relative_path").startswith("new/"))
    assert collect_bodies_by_path(stage.read(new_files_df)) == {"new/a": "1"}


def test_file_names_round_trip_in_batch_and_stream_without_path_traversal(
    spark, files, tmp_path
):
    bodies_by_path = {name: f"body of {name}" for name in EDGE_CASE_FILE_NAMES}
    stage = Stage(spark, str(tmp_path / "in box"))
    stage.write(files(bodies_by_path))
    assert os.listdir(tmp_path) == ["in box"]
    assert collect_bodies_by_path(stage.read()) == bodies_by_path

    output_dir = str(tmp_path / "copy")
    arrivals = FileArrivalStream(stage, str(tmp_path / "arrivals"))
    arrivals.discover()
    append_to_folder(
        arrivals.stream(), output_dir, str(tmp_path / "checkpoint"), ONCE
    ).awaitTermination()
    assert collect_bodies_by_path(spark.read.parquet(output_dir)) == bodies_by_path


def test_inbox_purges_only_its_own_loaded_unmodified_files(files):
    inbox = Inbox(files({"done": "1", "_done": "2", "failed": "3", "sent again": "4"}))
    Path(urlsplit(inbox.url).path, "foreign").write_text("5")
    loaded_files_df = checkpoint(inbox.list().filter("relative_path <> 'failed'"))
    inbox.write(files({"sent again": "44", "late": "6"}))
    inbox.purge(loaded_files_df)
    assert set(column(inbox.list(), "relative_path")) == {
        "failed",
        "foreign",
        "sent again",
        "late",
    }


def test_restore_preserves_name_content_and_mtime(spark, frame, tmp_path):
    file_rows = [("_a/.b.gz", b"not packed", datetime(1970, 1, 2))]
    schema = "relative_path string, content binary, last_modified timestamp_ntz"
    Stage(spark, str(tmp_path)).restore(frame(file_rows, schema))
    file = tmp_path / "_a" / ".b.gz"
    assert (file.read_bytes(), file.stat().st_mtime) == (b"not packed", 86400)


def test_read_handles_bom_multi_member_gzip_and_bad_checksums(land):
    # Synthetic corrupt archives.
    compressed = gzip.compress("\ufeffa".encode())
    bad_checksum = compressed[:-8] + b"sum!" + compressed[-4:]
    corrupt_files = {
        "empty.gz": b"",
        "sum.gz": bad_checksum,
        "second.gz": compressed + compressed[:-3],
    }
    stage = land(
        {
            "marked": "\ufeffa",
            "members.gz": compressed + gzip.compress(b"b"),
            **corrupt_files,
        }
    )
    assert collect_bodies_by_path(stage.read()) == {
        "marked": "a",
        "members.gz": "ab",
        **dict.fromkeys(corrupt_files),
    }


def test_flat_folder_is_listed_in_bounded_batches(land, monkeypatch):
    monkeypatch.setattr(transfer, "BATCH_ROWS", 10)
    stage = land({str(i): "" for i in range(25)})
    root_batch = pa.RecordBatch.from_pylist(
        [{"name": "", "is_folder": True}], transfer.ENTRY_SCHEMA
    )
    assert [*map(len, transfer.list_entries(stage.url, True, [root_batch]))] == [
        0,
        10,
        10,
        5,
    ]


def test_file_contents_are_not_auto_broadcast(spark, land):
    paths_df = spark.range(10**9).selectExpr("string(id) AS relative_path")
    assert "Broadcast" not in get_physical_plan(
        paths_df.join(land({"a": "1"}).read(), "relative_path")
    )
