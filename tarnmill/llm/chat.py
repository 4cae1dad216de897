"""Format conversations for training, with round-trip parsing to verify that nothing is lost.

Text containing the template's control strings could inject a fake turn, causing user content to be
trained on as assistant output. Every rendered conversation is therefore parsed and compared with
its source, and conflicting content is escaped until the two are identical (see `chat_template`).
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.llm.batches import map_rows
from tarnmill.llm.chat_template import END, START, Turn, parse, render, unescape
from tarnmill.llm.corpus import text_or_empty
from tarnmill.operators.joins import lookup_join, get_shuffle_partitions
from tarnmill.workspace import materialize

FORMATTED_SCHEMA = """
    conv_id bigint, part bigint, text string, loss_spans array<struct<start: int, end: int>>,
    n_escaped bigint, is_whole boolean"""
SUMMARY_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""
PARTS_PER_SLICE = 2**32


def format_conversations(
    turns: DataFrame,
    *,
    loss_role: str = "assistant",
    part_turns: int = 10_000,
    part_chars: int = 4_000_000,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`, usually into one row per conversation.

    Returns `conv_id`, `part`, `text`, `n_escaped` and `loss_spans`, the zero-based, end-exclusive
    code point offsets of `loss_role` content in `text`. A conversation with more than `part_turns`
    turns is split across tasks, and a part ends with the turn that reaches `part_chars` characters.
    Concatenating a conversation's rows in `part` order gives its full text. `is_whole` is true if
    it was not split by either limit.

    Turns are ordered by `turn` (nulls last), then `role` and `text`. Duplicate rows are kept. A
    null role or text is treated as empty, and null ids form one conversation. Other columns are
    ignored.
    """
    turns = turns.select(F.col("conv_id").cast("bigint"), "turn", "role", "text")
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(F.col("count") > part_turns).select("conv_id")
    )
    sort_keys = [F.asc_nulls_last(name) for name in turns.columns]

    def sort_turns(partitioned: DataFrame, slice_id: Column) -> DataFrame:
        fields = slice_id.alias("slice"), text_or_empty("role"), text_or_empty()
        return partitioned.sortWithinPartitions(*sort_keys).select("conv_id", *fields)

    short_convs = lookup_join(
        turns, long_conv_ids, ["conv_id"], "left_anti", null_safe=True
    )
    rows = sort_turns(short_convs.repartition("conv_id"), F.lit(0))
    if not long_conv_ids.isEmpty():
        # Range partitioning balances rows regardless of how turns are numbered. The source
        # partition id acts as a salt to spread identical rows.
        long_convs = lookup_join(
            turns, long_conv_ids, ["conv_id"], "left_semi", null_safe=True
        )
        long_convs = long_convs.withColumn("origin", F.spark_partition_id())
        slices = long_convs.repartitionByRange(
            get_shuffle_partitions(turns), *sort_keys, "origin"
        )
        rows = rows.union(sort_turns(slices, F.spark_partition_id() + 1))
    return map_rows(
        rows, partial(_format_parts, loss_role, part_chars), FORMATTED_SCHEMA
    )


def summarize_conversations(formatted: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` and compute counts and digests per conversation.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns`
    turns. `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask. Digests must
    be computed sequentially, so a conversation's parts stream through one task, one at a time.
    Unsplit conversations are processed in their existing partitions, without a shuffle.
    """
    parts = formatted.filter(~F.col("is_whole")).repartition("conv_id")
    ordered = formatted.filter("is_whole").union(
        parts.sortWithinPartitions("conv_id", "part")
    )
    return map_rows(
        ordered.select("conv_id", "text", "loss_spans"),
        _summarize_partition,
        SUMMARY_SCHEMA,
    )


def _format_parts(
    loss_role: str, part_chars: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for (conv_id, slice_id), slice_rows in groupby(rows, key=lambda row: row[:2]):
        parts = _chunk_turns((Turn(*row[2:]) for row in slice_rows), part_chars)
        part_pairs = pairwise(chain(parts, [None]))
        for part_id, (turns, next_part) in enumerate(
            part_pairs, start=slice_id * PARTS_PER_SLICE
        ):
            text, spans, n_escaped = render(turns)
            loss_spans = [
                span for span, turn in zip(spans, turns) if turn.role == loss_role
            ]
            yield conv_id, part_id, text, loss_spans, n_escaped, part_id == 0 and next_part is None


def _chunk_turns(turns: Iterator[Turn], part_chars: int) -> Iterator[list[Turn]]:
    part, n_chars = [], 0
    for turn in turns:
        if n_chars >= part_chars:
            yield part
            part, n_chars = [], 0
        part.append(turn)
        n_chars += sum(map(len, (START, *turn, END)))
    yield part


def _summarize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, key=lambda row: row[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, loss_spans in parts:
            turns = parse(text)
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in loss_spans
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
