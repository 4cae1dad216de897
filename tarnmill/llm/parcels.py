"""Serialize lists of small integers into compressed payloads, much smaller than Spark rows."""

import numpy as np
import pyarrow as pa

from tarnmill.llm.batches import lengths_to_offsets

INT_LIST_TYPE = pa.list_(pa.int32())
PAYLOAD_ROW_SCHEMA = pa.schema({"position": pa.int32(), "numbers": INT_LIST_TYPE})


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress int32 values with zstd, byte-shuffling first so the high bytes compress well."""
    byte_planes = numbers.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def unpack_numbers(packed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.input_stream(packed.as_buffer(), "zstd").read(), np.uint8
    )
    return byte_planes.reshape(4, -1).T.ravel().view("<i4")


def pack_payloads(
    positions: np.ndarray, lists: pa.ListArray, sizes: np.ndarray
) -> pa.Array:
    """Pack lists and their positions into payloads of `sizes` rows. Positions ascend within each."""
    payloads = []
    for start, size in zip(lengths_to_offsets(sizes), sizes):
        chunk = lists.slice(start, size)
        deltas = np.diff(positions[start : start + size], prepend=0)
        payloads.append(
            pack_numbers(
                np.hstack([size, deltas, chunk.value_lengths(), chunk.flatten()])
            )
        )
    return pa.array(payloads, pa.binary())


def unpack_parcel(parcel: pa.BinaryScalar) -> pa.RecordBatch:
    numbers = unpack_numbers(parcel)
    deltas, lengths, values = np.split(numbers[1:], [numbers[0], 2 * numbers[0]])
    lists = pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
    return pa.record_batch([deltas.cumsum(), lists], schema=PAYLOAD_ROW_SCHEMA)


def to_byte_lists(words: pa.StringArray) -> pa.ListArray:
    _, offsets, data = words.buffers()
    values = pa.array(np.frombuffer(data, np.uint8))
    return pa.Array.from_buffers(
        pa.list_(pa.uint8()),
        len(words),
        [None, offsets],
        offset=words.offset,
        children=[values],
    )


def from_byte_lists(lists: pa.ListArray) -> pa.StringArray:
    buffers = lists.offsets.to_numpy(), lists.values.to_numpy().astype(np.uint8)
    return pa.StringArray.from_buffers(len(lists), *map(pa.py_buffer, buffers))
