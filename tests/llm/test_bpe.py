import hashlib
import random
import struct

import pytest
from tokenizers import Tokenizer

from tarnmill.llm import bpe, queries
from tarnmill.llm.bpe import Vocabulary, decode, encode
from tests.llm.texts import generate_text
from tests.support import assert_same_rows, get_physical_plan, rows

# Text fragments that exercise pre-tokenization boundaries. U+1E290 is a letter as of Unicode 14.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u3000\0'.,;:!?<|>",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "word",
        "É",
        "e\u0301",
        "42",
        "½",
        "日本語",
        "🙂",
        "\U0001e290",
    ],
    *["<|endoftext|>", "<|endoftext", "...", "it's", "\ufeff", "\ufffd"],
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_query_matches_reference_tokenizer(spark, sf_dir, corpus, library):
    def build_expected_row(doc_id, text):
        ids = encode_token_ids(library, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result_df = queries.token_round_trip(spark, sf_dir)
    assert_same_rows(result_df, map(build_expected_row, corpus, corpus.values()))


def test_adversarial_texts_round_trip_across_many_blocks(
    documents, vocabulary, library, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    monkeypatch.setattr(bpe, "BYTES_PER_BLOCK", 5000)
    monkeypatch.setattr(bpe, "WORDS_PER_BATCH", 70)
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)]
    encoded_df = encode(documents(texts), vocabulary).drop("packed")
    assert_same_rows(
        encoded_df,
        [(n, encode_token_ids(library, text)) for n, text in enumerate(texts)],
    )
    assert_same_rows(decode(encoded_df, vocabulary), enumerate(texts))


def test_handles_nulls_duplicates_and_long_texts(documents, vocabulary, library):
    docs = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "x"),
        (3, "x"),
        (3, "y"),
        (4, generate_text(80_000, 0)),
    ]
    docs += [(5, "z" * 50_000), (6, " " * 50_000)]
    encoded_df = encode(documents(docs), vocabulary)
    assert all(
        packed == struct.pack(f"<{len(ids)}I", *ids)
        for _, ids, packed in rows(encoded_df)
    )
    encoded_df = encoded_df.drop("packed")
    assert_same_rows(
        encoded_df, [(doc_id, encode_token_ids(library, text)) for doc_id, text in docs]
    )
    assert_same_rows(
        decode(encoded_df, vocabulary), [(doc_id, text or "") for doc_id, text in docs]
    )


def test_handles_empty_input(documents, vocabulary):
    assert rows(decode(encode(documents([]), vocabulary), vocabulary)) == []


def test_decode_matches_reference_tokenizer_without_shuffle(frame, vocabulary, library):
    rng = random.Random(0)
    sequences = [[rng.randrange(400) for _ in range(12)] for _ in range(300)]
    sequences += [[], [50256, 60_000, 64], list(range(50_257))]
    records = [(n, ids, "old") for n, ids in enumerate(sequences)] + [
        (-1, None, ""),
        (-2, [None], ""),
    ]
    decoded_df = decode(
        frame(records, "piece int, ids array<int>, text string"), vocabulary
    )
    expected = [(n, library.decode(ids, False)) for n, ids in enumerate(sequences)]
    assert_same_rows(decoded_df, [*expected, (-1, ""), (-2, "")])
    assert "BroadcastHashJoin" in get_physical_plan(
        decoded_df
    ) and "hashpartitioning" not in get_physical_plan(decoded_df)


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")
