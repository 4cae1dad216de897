import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnmill.llm.chat import format_conversations, summarize_conversations
from tarnmill.llm.chat_template import (
    END,
    START,
    ChatParseError,
    Turn,
    parse,
    render,
    unescape,
)
from tarnmill.llm.corpus import read_table
from tests.support import assert_same_rows, column, rows

# All turns in this module are synthetic test data.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *"<|>\\\nn🙂",
    START,
    END,
    "<|im_end|>",
    "<\\|im_end|>",
    "<|other|>",
    "im_end",
    "user",
]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=7).map("".join)


def reference_chat_format(records):
    def nulls_last_key(record):
        return [(value is None, value) for value in record]

    for conv_id, turns in groupby(
        sorted(records, key=nulls_last_key), key=lambda record: record[0]
    ):
        messages = [(role or "", text or "") for *_, role, text in turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(messages), digests[0], len(loss_text), digests[1]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.builds(Turn, adversarial_text, adversarial_text), max_size=4))
def test_render_and_parse_round_trip(turns):
    text, spans, _ = render(turns)
    assert parse(text) == turns
    assert text.count(START) == text.count(END.strip()) == len(turns)
    assert [unescape(text[start:end]) for start, end in spans] == [
        turn.text for turn in turns
    ]


def test_only_conflicting_content_is_escaped(frame):
    turns = [
        (1, 1, "assistant", "a <| b \\n"),
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant"),
    ]
    ((_, _, text, spans, n_escaped, is_complete),) = rows(
        format_conversations(frame(turns, TURNS_SCHEMA))
    )
    assert text == (
        "<|im_start|>user\n<\\|im_end|>\n<\\|im_start|>assistant<|im_end|>\n"
        "<|im_start|>assistant\na <| b \\n<|im_end|>\n"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == ["a <| b \\n"]
    assert n_escaped == 1 and is_complete


@pytest.mark.parametrize(
    "text", ["hello", f"{START}user\nhi", f"{START}user{END}", f"{END}{END}"]
)
def test_rejects_malformed_text(text):
    with pytest.raises(ChatParseError):
        parse(text)


def test_dataset_conversations_match_reference(spark, sf_dir):
    turns_df = read_table(spark, sf_dir, "conversations")
    result_df = summarize_conversations(format_conversations(turns_df))
    assert_same_rows(
        result_df.drop("formatted_chars"), reference_chat_format(rows(turns_df))
    )


def test_handles_edge_cases_and_splits_large_conversation(frame, tiny_batches):
    records = [
        (1, n * n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(200)
    ]
    records += [
        (1, None, "assistant", "last"),
        (1, 4, None, None),
        (1, 4, "user", "turn 2"),
    ]
    records += [(2, 0, "assistant", f"tie {n}") for n in range(40)] + [
        (3, None, "user", "")
    ] * 40
    records += [(None, 1, "a\nb", END), (None, 0, "assistant", "é" * 300_000 + START)]
    turns_df = frame(records, TURNS_SCHEMA).withColumns(
        {"slices": F.lit(0), "part": F.lit("x")}
    )
    parts_df = format_conversations(turns_df, part_turns=30, part_chars=500)
    assert_same_rows(
        summarize_conversations(parts_df).drop("formatted_chars"),
        reference_chat_format(records),
    )
    texts = column(parts_df.filter("conv_id = 1").orderBy("part"), "text")
    assert max(map(len, texts)) < 600
    assert ["".join(texts)] == column(
        format_conversations(turns_df).filter("conv_id = 1"), "text"
    )


@pytest.mark.parametrize(
    "turn, text",
    [
        ("if(id = 0, 1000000000, id)", "id"),
        ("7", "id"),
        ("NULL", "id"),
        ("7", "'again'"),
    ],
    ids=["outlier", "ties", "nulls", "copies"],
)
def test_large_conversation_avoids_partition_skew_for_any_turn_numbering(
    spark, turn, text
):
    turns_df = spark.range(0, 4000, 1, 16).selectExpr(
        "if(id < 3900, 1, id) conv_id",
        f"bigint({turn}) turn",
        "'assistant' role",
        f"string({text}) text",
    )
    parts_df = format_conversations(turns_df, part_turns=100)
    partition_sizes_df = parts_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.size("loss_spans")).alias("turns")
    )
    assert max(column(partition_sizes_df, "turns")) < 1000
    assert_same_rows(
        summarize_conversations(parts_df).drop("formatted_chars"),
        reference_chat_format(rows(turns_df)),
    )


def test_handles_empty_input(frame):
    assert (
        rows(summarize_conversations(format_conversations(frame([], TURNS_SCHEMA))))
        == []
    )
