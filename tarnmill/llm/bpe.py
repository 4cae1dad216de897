"""Byte-level BPE tokenization using a lookup table of distinct words.

Spark splits the texts into words, and each distinct word in the corpus is encoded once. Joining
that table to every occurrence would shuffle many times the corpus size, with about 5% skewed to the
task for "the". Instead, texts are stored in dictionary-encoded blocks, and only the dictionaries
are shuffled, as compressed payloads partitioned by each word's hash bucket. Each bucket builds its
partition of the word table and returns the token ids keyed by dictionary position.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from tarnmill.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    release_memory,
    share,
)
from tarnmill.llm.corpus import text_or_empty
from tarnmill.llm.parcels import (
    INT_LIST_TYPE,
    PAYLOAD_ROW_SCHEMA,
    from_byte_lists,
    pack_numbers,
    pack_payloads,
    to_byte_lists,
    unpack_numbers,
    unpack_parcel,
)
from tarnmill.operators.joins import BROADCAST_LIMIT_BYTES, get_shuffle_partitions
from tarnmill.workspace import materialize_bucketed

# A word includes its leading whitespace and ends at the next whitespace or at punctuation after
# letters. The byte-level pre-tokenizer also splits there, so no token spans two words. Finer splits
# are left to the pre-tokenizer, so they do not depend on the JVM's Unicode version.
PUNCTUATION = ".,;:!?"
WORD_PATTERN = rf"(?U)\s*+(?:\p{{L}}++(?:(?=[{PUNCTUATION}])|\S*+)|\S++)|\s++"

BYTES_PER_BLOCK = 26 * 2**20
WORDS_PER_BATCH = 100_000
BLOCK_SCHEMA = (
    "doc_ids array<bigint>, n_words array<int>, positions binary, words array<string>"
)

# Each bucket's word table is held in memory, but too many buckets produce very small payloads.
WORD_BYTES_PER_BUCKET = 12 * 2**20
TARGET_BUCKETS = 1024
WORDS_PER_CALL = 2_000
PAYLOAD_SCHEMA = "bucket bigint, block bigint, parcel binary"

# Per-row overhead far exceeds the cost of a lookup, so the decode join handles several ids per row.
IDS_PER_ROW = 8


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary, stored in the JSON format of the `tokenizers` library."""

    definition: str

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Load a file from `folder` (default `$TOKENIZER_DIR`). Only the driver needs access."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text("utf-8")
        )

    def __post_init__(self):
        if len(self.definition) > BROADCAST_LIMIT_BYTES:
            raise ValueError("the vocabulary is too large to broadcast")
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["normalizer"] is None
        )
        if not is_plain_byte_level or any(map(_may_span_words, config["added_tokens"])):
            raise ValueError(
                "only a plain byte-level vocabulary can be encoded word by word"
            )

    def pieces(self) -> pa.Table:
        """Return a lookup table from each token `id` to its raw bytes (`piece`)."""
        config = json.loads(self.definition)
        # The vocabulary stores printable bytes as themselves, and the rest in order from U+0100.
        escaped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(escaped_bytes, start=0x100))
        pieces = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in config["model"]["vocab"].items()
        }
        pieces |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        return pa.table(
            {"id": pa.array(pieces, pa.int32()), "piece": list(pieces.values())}
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and token `ids` for each text, with no truncation, padding or extra tokens.

    `packed` holds the same ids as little-endian unsigned 32-bit integers, the format that trainers
    memory-map. A special token's string in a text is encoded as that token. Null and empty texts
    have no ids. Each input row produces one output row, even with a null or duplicate `doc_id`.
    Other columns are ignored.
    """
    doc_words = docs.select(
        F.col("doc_id").cast("bigint"),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0).alias("words"),
    )
    blocks = map_batches(doc_words, _pack_blocks, BLOCK_SCHEMA)
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    n_partitions = get_shuffle_partitions(docs)
    blocks = materialize_bucketed(blocks, "block", n_partitions)

    words = blocks.select(F.explode("words").alias("word"))
    n_bytes = words.agg(
        F.approx_count_distinct("word") * F.avg(F.octet_length("word"))
    ).first()[0]
    n_buckets = max(
        int(n_bytes or 0) // WORD_BYTES_PER_BUCKET + 1,
        min(n_partitions, TARGET_BUCKETS),
    )
    dictionaries = blocks.select("block", "words")
    requests = map_batches(
        dictionaries, partial(_build_bucket_requests, n_buckets), PAYLOAD_SCHEMA
    )
    requests = requests.repartition(n_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    encoder = partial(
        _encode_bucket_requests, share(docs.sparkSession, vocabulary.definition)
    )
    responses = map_batches(requests, encoder, PAYLOAD_SCHEMA).groupBy("block")
    responses = responses.agg(F.collect_list("parcel").alias("parcels"))
    joined = blocks.drop("words").join(responses.hint("merge"), "block", "left")
    return map_batches(
        joined, _unpack_blocks, "doc_id bigint, ids array<int>, packed binary"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `ids` column with the decoded `text`, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. All rows and other columns
    are preserved, except that an existing `text` column is replaced. The vocabulary is broadcast
    to avoid a shuffle, so each row's tokens remain contiguous and in order after the join.
    """
    other_cols = [encoded[f"`{name}`"] for name in encoded.drop("ids", "text").columns]
    rows = encoded.select(
        F.struct(F.lit(True).alias("ids"), *other_cols).alias("row"), "ids"
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.array_size("ids"), F.lit(1)), F.lit(IDS_PER_ROW)
    )
    id_chunks = F.transform(starts, lambda start: F.slice("ids", start, IDS_PER_ROW))
    indices = range(IDS_PER_ROW)
    tokens = rows.select("row", F.posexplode(id_chunks).alias("number", "run")).select(
        F.when(F.col("number") == 0, F.col("row")).alias("opening"),
        *(F.get("run", index).alias(f"id_{index}") for index in indices),
    )
    pieces = F.broadcast(encoded.sparkSession.createDataFrame(vocabulary.pieces()))
    for index in indices:
        tokens = tokens.join(
            pieces.toDF(f"id_{index}", f"piece_{index}"), f"id_{index}", "left"
        )
    chunk_bytes = F.concat(
        *(F.coalesce(f"piece_{index}", F.lit(b"")) for index in indices)
    )
    chunks = tokens.select("opening", chunk_bytes.alias("piece"))
    schema = StructType([chunks.schema["opening"], StructField("text", StringType())])
    return (
        map_batches(chunks, _concatenate_chunks, schema)
        .select("opening.*", "text")
        .drop("ids")
    )


def _may_span_words(token: dict) -> bool:
    has_delimiter = any(
        char.isspace() or char in PUNCTUATION for char in token["content"]
    )
    return has_delimiter or token["lstrip"] or token["rstrip"] or token["single_word"]


def _pack_blocks(batches: Batches) -> Batches:
    doc_ids = []
    n_words = []
    word_arrays = []
    n_bytes = 0
    for batch in batches:
        # Copy the values, since a view would keep the whole batch in memory.
        doc_ids += batch["doc_id"].to_pylist()
        n_words += batch["words"].value_lengths().to_pylist()
        word_arrays.append(batch["words"].flatten().dictionary_encode())
        n_bytes += batch.nbytes
        if n_bytes >= BYTES_PER_BLOCK:
            yield _block(doc_ids, n_words, word_arrays)
            doc_ids = []
            n_words = []
            word_arrays = []
            n_bytes = 0
            release_memory()
    if doc_ids:
        yield _block(doc_ids, n_words, word_arrays)


def _block(
    doc_ids: list, n_words: list, word_arrays: list[pa.DictionaryArray]
) -> pa.RecordBatch:
    """Pack texts into one row, sorting the dictionary by frequency to keep most indices small."""
    chunks = pa.chunked_array(word_arrays).unify_dictionaries().chunks
    word_arrays.clear()
    release_memory()
    words = chunks[0].dictionary
    chunk_indices = [chunk.indices.to_numpy() for chunk in chunks]
    counts = sum(
        np.bincount(indices, minlength=len(words)) for indices in chunk_indices
    )
    sort_keys = [("count", "descending"), ("word", "ascending")]
    order = pc.sort_indices(
        pa.table({"count": counts, "word": words}), sort_keys
    ).to_numpy()
    ranks = np.argsort(order).astype(np.int32)
    positions = np.concatenate([ranks[indices] for indices in chunk_indices])
    return pa.record_batch(
        {
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "n_words": pa.array([n_words], pa.list_(pa.int32())),
            "positions": [pack_numbers(positions)],
            "words": pa.ListArray.from_arrays([0, len(words)], words.take(order)),
        }
    )


def _build_bucket_requests(n_buckets: int, batches: Batches) -> Batches:
    """Hash-partition each block's dictionary into one request payload per bucket."""
    for batch in batches:
        for block, words in zip(batch["block"], batch["words"]):
            word_bytes = words.values.cast(pa.binary()).to_numpy(zero_copy_only=False)
            buckets = (
                np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.int64)
                % n_buckets
            )
            order = np.argsort(buckets, kind="stable")
            bucket_ids, bucket_sizes = np.unique(buckets, return_counts=True)
            payloads = pack_payloads(
                order, to_byte_lists(words.values.take(order)), bucket_sizes
            )
            block_ids = pa.repeat(block, len(bucket_ids))
            yield pa.record_batch(
                {"bucket": bucket_ids, "block": block_ids, "parcel": payloads}
            )


def _encode_bucket_requests(
    get_definition: Callable[[], str], batches: Batches
) -> Batches:
    """Replace the words in each payload with their token ids. Input must be sorted by bucket."""
    bucket_batches = (
        (bucket, batch.filter(pc.equal(batch["bucket"], bucket)))
        for batch in batches
        for bucket in batch["bucket"].unique()
    )
    for _, group in groupby(bucket_batches, key=itemgetter(0)):
        yield from _encode_with_word_table(
            _load_tokenizer(get_definition()), map(itemgetter(1), group)
        )


def _load_tokenizer(definition: str) -> Tokenizer:
    # A task has one core; the library would otherwise start one thread per core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the cache: each word is encoded once, and it would outlive this tokenizer in the worker.
    tokenizer.model._resize_cache(0)
    return tokenizer


def _encode_with_word_table(tokenizer: Tokenizer, batches: Batches) -> Batches:
    """Look up one bucket's requests in its word table, tokenizing each word when first seen."""
    table = pa.schema({"word": pa.string(), "ids": INT_LIST_TYPE}).empty_table()
    for batch in batches:
        requests = [unpack_parcel(payload) for payload in batch["parcel"]]
        positions, word_bytes = pa.concat_batches(requests).columns
        requested = from_byte_lists(word_bytes)
        new_words = requested.filter(
            pc.invert(pc.is_in(requested, table["word"]))
        ).unique()
        for start in range(0, len(new_words), WORDS_PER_CALL):
            words = new_words[start : start + WORDS_PER_CALL]
            encodings = tokenizer.encode_batch_fast(
                words.to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            table = pa.concat_tables(
                [table, pa.table([words, ids], schema=table.schema)]
            )

        ids = table["ids"].take(pc.index_in(requested, table["word"])).combine_chunks()
        responses = pack_payloads(
            positions.to_numpy(), ids, np.array([*map(len, requests)])
        )
        yield batch.drop_columns("parcel").append_column("parcel", responses)


def _unpack_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for block in batch.to_struct_array():
            yield from _unpack_block(block)


def _unpack_block(block: pa.StructScalar) -> Batches:
    """Expand a block's dictionary indices into the token ids of each document."""
    responses = pa.Table.from_batches(
        map(unpack_parcel, block["parcels"].values or ()), PAYLOAD_ROW_SCHEMA
    )
    ids_by_word = responses.sort_by("position")["numbers"].combine_chunks()
    doc_ids = block["doc_ids"].values
    starts = lengths_to_offsets(block["n_words"].values.to_numpy())
    positions = unpack_numbers(block["positions"])
    release_memory()

    batch_starts = np.flatnonzero(np.diff(starts[:-1] // WORDS_PER_BATCH, prepend=-1))
    for first, last in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
        word_tokens = ids_by_word.take(positions[starts[first] : starts[last]])
        offsets = word_tokens.offsets.take(starts[first : last + 1] - starts[first])
        ids = pa.ListArray.from_arrays(offsets, word_tokens.values)
        buffers = 4 * offsets.to_numpy(), word_tokens.values.to_numpy().astype(
            "<i4", copy=False
        )
        packed = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )
        yield pa.record_batch(
            {"doc_id": doc_ids[first:last], "ids": ids, "packed": packed}
        )


def _concatenate_chunks(batches: Batches) -> Batches:
    """Concatenate chunks into texts. Each starts at a non-null `opening` and may span batches."""

    def build_batch(headers: pa.Array, texts: list[bytearray]) -> pa.RecordBatch:
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        return pa.record_batch({"opening": headers, "text": decoded})

    headers, texts = [], []
    for batch in batches:
        chunks = batch["piece"].fill_null(b"")
        starts = pc.indices_nonzero(batch["opening"].is_valid())
        chunk_groups = pa.ListArray.from_arrays(
            [0, *starts.to_pylist(), len(batch)], chunks
        )
        continuation, *new_texts = pc.binary_join(chunk_groups, b"").to_pylist()
        if continuation:
            texts[-1] += continuation
        texts += map(bytearray, new_texts)
        pending_headers = pa.concat_arrays([*headers, batch["opening"].take(starts)])
        yield build_batch(pending_headers[:-1], texts[:-1])
        headers, texts = [pending_headers[-1:]], texts[-1:]
    if texts:
        yield build_batch(headers[0], texts)
