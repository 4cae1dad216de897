import re
from collections import Counter
from fractions import Fraction

import pytest

from tarnmill.llm import decontamination, queries
from tarnmill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import replace_random_words, generate_text, shingles
from tests.support import assert_same_rows, column, rows

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_contamination(docs, items, threshold_percent=80):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    shingled_items = [
        (item_id, shingles(tokenize(text), 5))
        for item_id, text in set(items)
        if tokenize(text)
    ]
    shingle_sizes = {
        len(next(iter(item_shingles))) for _, item_shingles in shingled_items
    }
    for doc_id, text in docs:
        doc_shingles = set().union(
            *(shingles(tokenize(text), size) for size in shingle_sizes)
        )
        for item_id, item_shingles in shingled_items:
            if 100 * len(item_shingles & doc_shingles) >= threshold_percent * len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles & doc_shingles), len(
                    item_shingles
                ), len(item_shingles & doc_shingles) / len(item_shingles)


def test_query_matches_brute_force(spark, sf_dir, corpus, table):
    items = [(row["item_id"], row["text"]) for row in table("benchmark")]
    expected = list(reference_contamination(corpus.items(), items))
    assert expected
    assert_same_rows(queries.benchmark_leaks(spark, sf_dir), expected)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_no_false_negatives_near_threshold_in_any_size_partition(
    documents, frame, percent
):
    items = [
        (size, generate_text(size, size))
        for size in (3, 5, 9, 14, 20, 21, 36, 37, 69, 300)
    ]
    texts = [
        f"{generate_text(200, edits)} {replace_random_words(text, min(edits, size), edits)} {generate_text(50, size + 1000)}"
        for size, text in items
        for edits in (0, 1, 2, 3, 5, 12, 14, 40)
    ]
    texts += [" ".join(text.split()[: size * 4 // 5 + 1]) for size, text in items]
    matches_df = find_contamination(
        documents(texts), frame(items, ITEMS_SCHEMA), threshold=percent / 100
    )
    assert_same_rows(
        matches_df, reference_contamination(enumerate(texts), items, percent)
    )


def test_handles_document_containing_full_benchmark_with_shared_instruction(
    documents, frame
):
    instruction = generate_text(25, 999)
    items = [
        (n, f"{instruction} {generate_text(2 if n < 3 else 30, n)}") for n in range(300)
    ]
    texts = [
        "\n".join(replace_random_words(text, n % 4, n) for n, text in items),
        instruction,
        items[7][1],
    ]
    matches_df = find_contamination(documents(texts), frame(items, ITEMS_SCHEMA))
    assert_same_rows(matches_df, reference_contamination(enumerate(texts), items))


def test_sketches_exclude_shared_instruction(frame):
    items_df = frame(
        [(n, f"{generate_text(25, 999)} {generate_text(30, n)}") for n in range(300)],
        ITEMS_SCHEMA,
    )
    sketches_df = decontamination._build_sketches(
        decontamination._prepare_benchmark_items(items_df, 5, Fraction(4, 5))
    )
    assert (
        max(Counter(column(sketches_df, "hash")).values())
        <= decontamination.COMMON_SHINGLE_THRESHOLD
    )


def test_handles_nulls_duplicates_and_long_texts(documents, frame, no_broadcasts):
    item = "Qué color tiene el cielo, y por qué es así?"
    items = [(1, item), (1, item), (None, "two words"), (2, None), (3, ""), (4, "?!")]
    docs = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(60_000, 0)} QUÉ COLOR\ntiene el cielo y por qué - es así"),
        (4, "Two words."),
        (4, "Two words."),
        (4, "two other words"),
        (None, item),
        (None, "clean"),
    ]
    benchmark_df = frame(items, ITEMS_SCHEMA)
    assert_same_rows(
        find_contamination(documents(docs), benchmark_df),
        reference_contamination(docs, items),
    )
    expected_df = documents([docs[0], docs[1], docs[5], docs[7]])
    decontaminated_df = drop_contaminated(documents(docs), benchmark_df)
    assert decontaminated_df.columns == expected_df.columns
    assert_same_rows(decontaminated_df, rows(expected_df))


def test_handles_empty_input(documents, frame):
    assert (
        rows(find_contamination(documents([]), frame([(1, "a b")], ITEMS_SCHEMA))) == []
    )
    assert drop_contaminated(documents(["a b"]), frame([], ITEMS_SCHEMA)).count() == 1
