"""Executor-side file operations for `Stage`, applied to Arrow batches of file names.

This module imports nothing from the package and is pickled by value, so executors need PyArrow
but not Tarnmill.
"""

import base64
import json
import math
import os
import re
from codecs import BOM_UTF8
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import timezone
from itertools import islice
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "last_modified": pa.timestamp("us"),
    }
)
CONTENT_SCHEMA = pa.schema({"content": pa.binary()})
CHUNK_SCHEMA = pa.schema({"number": pa.int64(), "content": pa.binary()})
PART_SCHEMA = pa.schema(
    {"start": pa.int32(), "end": pa.int32(), "first_row_no": pa.int64()}
)
PROBLEM_SCHEMA = pa.schema({"problem": pa.string()})
RECORD_SCHEMA = pa.schema({"row_no": pa.int64(), "record": pa.string()})

CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
TEMP_SUFFIX = ".tarnmill-draft"
SIDECAR_FILE_PATTERN = rf"\..*(\.crc|{re.escape(TEMP_SUFFIX)})"

BATCH_ROWS = 10_000
BATCH_BYTES = 16 * 2**20
REQUEST_BYTES = 8 * 2**20

# Keep chunks small: they are stored as rows, which Spark reads back thousands at a time.
CHUNK_BYTES = 2**14

# Each part of a Parquet file requires a footer read, so small row groups are combined.
PART_ROWS = 50_000

# Prefetch small files concurrently, as each one costs a round trip to storage.
MAX_PREFETCH_FILES = 16
SMALL_FILE_BYTES = 2**20


class CorruptFileError(Exception):
    """Raised for corrupt file content, as opposed to a storage or network failure."""


def list_entries(url: str, recursive: bool, batches: Batches) -> Batches:
    """Pass file entries through and expand each folder entry into its contents."""
    filesystem, root = _resolve_filesystem(url)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(ENTRY_SCHEMA)
        folders = batch["name"].filter(is_folder).to_pylist()
        while folders:
            for page in _list_directory_pages(
                filesystem, f"{root}/{folders.pop()}".rstrip("/")
            ):
                rows = [
                    (
                        info.path[len(root) + 1 :],
                        not info.is_file,
                        info.size,
                        info.mtime and info.mtime.astimezone(timezone.utc),
                    )
                    for info in page
                    if info.type != fs.FileType.NotFound
                    and not re.fullmatch(SIDECAR_FILE_PATTERN, info.base_name)
                ]
                folders += [
                    name for name, is_folder, _, _ in rows if is_folder and recursive
                ]
                yield _to_batch(rows, ENTRY_SCHEMA)


def read_contents(url: str, batches: Batches) -> Batches:
    """Add each file's decompressed `content` with any BOM removed, or null if it is corrupt."""

    def read_content(file: pa.NativeFile, entry: dict) -> Iterator[tuple]:
        try:
            yield (
                b"".join(
                    _read_decompressed_chunks(file, _infer_codec(entry["name"]))
                ).removeprefix(BOM_UTF8),
            )
        except CorruptFileError:
            yield (None,)

    return _flat_map_files(url, batches, read_content, CONTENT_SCHEMA)


def read_chunks(url: str, separator: bytes, batches: Batches) -> Batches:
    """Read the lines that begin in each file's byte range [`start`, `end`) as numbered chunks.

    A compressed file is always read in full. If it is corrupt, its last chunk has null `content`.
    """

    def read_file_chunks(file: pa.NativeFile, entry: dict) -> Iterator[tuple]:
        codec = _infer_codec(entry["name"])
        chunk_index = 0
        if codec:
            raw_chunks = _read_decompressed_chunks(file, codec)
        else:
            start, end = (
                _find_line_start(file, entry[bound], separator)
                for bound in ("start", "end")
            )
            raw_chunks = _pieces(_open_buffered_stream(file, start, end))
        try:
            for chunk in _align_chunks_to_lines(raw_chunks, separator):
                yield chunk_index, chunk.removeprefix(
                    b"" if chunk_index or entry["start"] else BOM_UTF8
                )
                chunk_index += 1
        except CorruptFileError:
            yield chunk_index, None

    return _flat_map_files(url, batches, read_file_chunks, CHUNK_SCHEMA)


def split_parquet_files(url: str, batches: Batches) -> Batches:
    """Split each file into row group ranges [`start`, `end`). Null bounds mean the whole file."""

    def split_file(file: pa.NativeFile, _: dict) -> Iterator[tuple]:
        try:
            footer = pq.ParquetFile(file).metadata
        except (OSError, pa.ArrowInvalid):
            # Validating this part later distinguishes a corrupt file from a storage failure.
            yield None, None, 1
            return
        start, first_row_no, n_rows = 0, 1, 0
        for end in range(1, footer.num_row_groups + 1):
            n_rows += footer.row_group(end - 1).num_rows
            if n_rows >= PART_ROWS or end == footer.num_row_groups:
                yield start, end, first_row_no
                start = end
                first_row_no = first_row_no + n_rows
                n_rows = 0

    return _flat_map_files(url, batches, split_file, PART_SCHEMA)


def check_parquet_parts(url: str, batches: Batches) -> Batches:
    """Validate each Parquet part and add a `problem` column, which is null for valid parts."""

    def validate_part(file: pa.NativeFile, part: dict) -> Iterator[tuple]:
        yield (_get_parquet_error(file, part),)

    return _flat_map_files(url, batches, validate_part, PROBLEM_SCHEMA)


def read_parquet_records(url: str, batches: Batches) -> Batches:
    """Read each row of the validated parts as a JSON `record`, with its `row_no` in the file."""

    def read_records(file: pa.NativeFile, part: dict) -> Iterator[tuple]:
        record_batches = _read_parquet_batches(file, part)
        rows = (row for batch in record_batches for row in batch.to_pylist())
        for row_no, row in enumerate(rows, start=part["first_row_no"]):
            yield row_no, json.dumps(_to_json_compatible(row), default=str)

    return _flat_map_files(url, batches, read_records, RECORD_SCHEMA)


def write_contents(url: str, pack: bool, batches: Batches) -> Batches:
    """Write each file to a temporary path and then rename it, so task retries are idempotent."""
    filesystem, root = _resolve_filesystem(url)
    temp_path = f"{root}/.{uuid4().hex}{TEMP_SUFFIX}"
    for batch in batches:
        paths = [f"{root}/{name}" for name in batch["name"].to_pylist()]
        for folder in {path.rpartition("/")[0] for path in paths}:
            filesystem.create_dir(folder)
        for path, content, mtime in zip(
            paths, batch["content"], batch["last_modified"].to_pylist()
        ):
            with filesystem.open_output_stream(
                temp_path, _infer_codec(path) if pack else None
            ) as stream:
                stream.write(content.as_py() or b"")
            if mtime and isinstance(filesystem, fs.LocalFileSystem):
                os.utime(
                    temp_path, (mtime.replace(tzinfo=timezone.utc).timestamp(),) * 2
                )
            filesystem.move(temp_path, path)
        yield batch.select(["name"])


def remove_files(url: str, batches: Batches) -> Batches:
    """Delete the named files, skipping any already deleted by an earlier task attempt."""
    filesystem, root = _resolve_filesystem(url)
    for batch in batches:
        for info in filesystem.get_file_info(
            [f"{root}/{name}" for name in batch["name"].to_pylist()]
        ):
            if info.is_file:
                filesystem.delete_file(info.path)
        yield batch


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = re.fullmatch(r"([\w+.-]+):(?://([^/]*))?(.*)", url).groups("")
    filesystem, root = fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )
    return filesystem, root.rstrip("/")


def _list_directory_pages(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[list[fs.FileInfo]]:
    """Yield pages of direct children. Local listings are streamed; others use one Arrow call."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            while paths := [entry.path for entry in islice(entries, BATCH_ROWS)]:
                yield filesystem.get_file_info(paths)
    else:
        entries = iter(filesystem.get_file_info(fs.FileSelector(folder)))
        while page := list(islice(entries, BATCH_ROWS)):
            yield page


def _flat_map_files(
    url: str, batches: Batches, read_fn: Callable, schema: pa.Schema
) -> Batches:
    """Combine each file's input row with every row `read_fn` yields, in size-bounded batches."""
    filesystem, root = _resolve_filesystem(url)

    def build_output_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        columns = batch.take(source_indices).columns + _to_batch(rows, schema).columns
        return pa.record_batch(columns, batch.column_names + schema.names)

    for batch in batches:
        entries, source_indices, rows, buffered_bytes = batch.to_pylist(), [], [], 0
        for index, file in enumerate(
            _prefetch_files(filesystem, [f"{root}/{e['name']}" for e in entries])
        ):
            with file:
                for row in read_fn(file, entries[index]):
                    source_indices.append(index)
                    rows.append(row)
                    buffered_bytes += sum(
                        len(value) for value in row if isinstance(value, (bytes, str))
                    )
                    if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield build_output_batch(batch, source_indices, rows)
                        source_indices, rows, buffered_bytes = [], [], 0
        if rows:
            yield build_output_batch(batch, source_indices, rows)


def _prefetch_files(
    filesystem: fs.FileSystem, paths: list[str]
) -> Iterator[pa.NativeFile]:
    def fetch(path: str) -> pa.NativeFile:
        file = filesystem.open_input_file(path)
        if file.size() > SMALL_FILE_BYTES:
            return file
        with file:
            return pa.BufferReader(file.read())

    with ThreadPoolExecutor(MAX_PREFETCH_FILES) as pool:
        futures = deque()
        for path in paths:
            futures.append(pool.submit(fetch, path))
            if len(futures) == MAX_PREFETCH_FILES:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _infer_codec(name: str) -> str | None:
    _, dot, extension = name.rpartition(".")
    return CODECS.get(extension) if dot else None


def _open_buffered_stream(
    file: pa.NativeFile, start: int = 0, end: int | None = None
) -> pa.NativeFile:
    """Open a byte range of the file, buffered so that storage is read in large requests."""
    length = (file.size() if end is None else end) - start
    return pa.BufferedInputStream(
        file.get_stream(start, length), min(length + 1, REQUEST_BYTES)
    )


def _pieces(stream: pa.NativeFile) -> Iterator[bytes]:
    return iter(lambda: stream.read(CHUNK_BYTES), b"")


def _read_decompressed_chunks(
    file: pa.NativeFile, codec: str | None
) -> Iterator[bytes]:
    if codec is None:
        yield from _pieces(_open_buffered_stream(file))
        return
    if not file.size():
        raise CorruptFileError
    try:
        yield from _pieces(pa.CompressedInputStream(_open_buffered_stream(file), codec))
    except OSError as error:
        _require_readable(file)
        raise CorruptFileError from error


def _require_readable(file: pa.NativeFile) -> None:
    """Read the raw bytes so storage errors fail the task; Arrow reports them like corrupt data."""
    deque(_pieces(_open_buffered_stream(file)), maxlen=0)


def _find_line_start(file: pa.NativeFile, offset: int, separator: bytes) -> int:
    """Return the byte position of the first line that starts at or after `offset`."""
    if offset == 0:
        return 0
    for position in range(max(offset - len(separator), 0), file.size(), CHUNK_BYTES):
        separator_index = file.read_at(CHUNK_BYTES + len(separator), position).find(
            separator
        )
        if separator_index >= 0:
            return position + separator_index + len(separator)
    return file.size()


def _align_chunks_to_lines(
    chunks: Iterable[bytes], separator: bytes
) -> Iterator[bytes]:
    """Rechunk a byte stream so that it is split only after line separators."""
    buffer = []
    for chunk in chunks:
        lines, last_separator, remainder = chunk.rpartition(separator)
        if last_separator and len(chunk) == CHUNK_BYTES:
            yield b"".join([*buffer, lines, last_separator])
            buffer, chunk = [], remainder
        buffer.append(chunk)
    yield b"".join(buffer)


def _read_parquet_batches(file: pa.NativeFile, part: dict) -> Batches:
    reader = pq.ParquetFile(file, page_checksum_verification=True)
    row_groups = None if part["start"] is None else range(part["start"], part["end"])
    return reader.iter_batches(BATCH_ROWS, row_groups, use_threads=False)


def _get_parquet_error(file: pa.NativeFile, part: dict) -> str | None:
    try:
        for batch in _read_parquet_batches(file, part):
            batch.validate(full=True)
    except (OSError, pa.ArrowInvalid) as error:
        _require_readable(file)
        return f"the file is not whole Parquet: {error}"
    return None


def _to_json_compatible(value: object) -> object:
    """Recursively convert NaN, infinities and bytes to strings, as JSON cannot represent them."""
    if isinstance(value, dict):
        return {key: _to_json_compatible(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [*map(_to_json_compatible, value)]
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return base64.b64encode(value).decode() if isinstance(value, bytes) else value
