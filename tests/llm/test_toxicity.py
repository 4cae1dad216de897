import random
import string
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnmill.llm import queries
from tarnmill.llm.lexicon_trie import LexiconTrie
from tarnmill.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    with_toxicity,
)
from tests.llm.texts import replace_random_words, generate_text
from tests.support import assert_same_rows, column, rows

# All insults and sentences here are synthetic test data.
LEXICON = Lexicon({"nitwit": (1.0, 4.0), "dunderhead": (0.5, 0.5, 4.0)}, bias=-4.0)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def score(text, lexicon=LEXICON):
    return lexicon.probabilities(pa.array([text]))[0]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé🙂", min_size=1, max_size=7), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abcé🙂", min_size=1, max_size=9), max_size=12),
)
def test_trie_finds_exactly_the_terms_within_edit_distance(max_edits, words):
    trie = LexiconTrie(list(max_edits), list(max_edits.values()))
    expected = [
        [word_index, term_index, distance(word, term)]
        for word_index, word in enumerate(words)
        for term_index, term in enumerate(max_edits)
        if distance(word, term) <= max_edits[term]
    ]
    assert sorted(trie.search(pa.array(words, pa.string())).tolist()) == expected


def test_max_length_term_matches_longer_word_within_edit_distance():
    words = pa.array(["a" * 31, "a" * 32, "a" * 10_000])
    assert LexiconTrie(["a" * 29], [2]).search(words).tolist() == [[0, 0, 2]]


@pytest.mark.parametrize(
    "text",
    [
        "a NITWIT!!",
        "what a n1twit",
        "nit*it",
        "ok,nitwitt",
        "dundrhed",
        "you said it, nitwit",
    ],
)
def test_flags_spelling_variants_of_toxic_terms(text):
    assert score(text) >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "",
        "outwit them",
        'the sign read "go home, nitwit" in red',
        "the word nitwit",
        "«nitwit»",
    ],
)
def test_does_not_flag_quotations_or_benign_words(text):
    assert score(text) < TOXICITY_THRESHOLD


def test_context_is_limited_to_window_and_document():
    assert score("you nitwit") > score("a nitwit") > score('he said "you nitwit"')
    assert (
        score('"fine" nitwit "fine"')
        == score(f"said {generate_text(20, 0)} nitwit")
        == score("nitwit")
    )
    assert LEXICON.probabilities(pa.array(['said "a', "nitwit", 'b"']))[1] == score(
        "nitwit"
    )


def test_learns_toxic_term_without_overfitting_to_near_duplicates(documents, frame):
    base_text = (
        f"{generate_text(60, 999)} quokka zeppelin {generate_text(9, 998)} blorthead"
    )
    texts = [generate_text(80, seed) for seed in range(150)]
    texts += [
        f"{generate_text(30, seed)} blorthead {generate_text(30, -seed)}"
        for seed in range(200, 230)
    ]
    texts += [replace_random_words(base_text, 1, seed) for seed in range(60)]
    labels = frame([(n, int(n >= 150)) for n in range(len(texts))], LABELS_SCHEMA)
    lexicon = learn_lexicon(documents(texts), labels, max_terms=5, fit_rows=200)
    assert (
        score("such a blorthed", lexicon)
        >= TOXICITY_THRESHOLD
        > score("quokka zeppelin", lexicon)
    )


def test_learns_all_toxic_terms_in_large_vocabulary(documents, frame):
    insults = [
        "".join(random.Random(n).choices(string.ascii_lowercase, k=10))
        for n in range(700)
    ]
    texts = [
        f"{generate_text(3, n)} {word} {generate_text(3, n + 10**6)}"
        for n, word in enumerate(8 * insults)
    ]
    labels = frame(
        [(n, int(n < len(texts))) for n in range(2 * len(texts))], LABELS_SCHEMA
    )
    texts += [generate_text(30, n) for n in range(len(texts))]
    lexicon = learn_lexicon(documents(texts), labels)
    assert sum(lexicon.probabilities(pa.array(insults)) >= TOXICITY_THRESHOLD) == len(
        insults
    )
    assert score(generate_text(30, 10**7), lexicon) < TOXICITY_THRESHOLD


def test_similar_benign_word_does_not_disable_fuzzy_matching(documents, frame):
    texts = [
        f"{generate_text(20, n)} {'snarf' if n < 30 else 'scarf'} {generate_text(9, -n)}"
        for n in range(120)
    ]
    labels = frame([(n, int(n < 30)) for n in range(120)], LABELS_SCHEMA)
    lexicon = learn_lexicon(documents(texts), labels)
    assert score("a sn4rf", lexicon) >= TOXICITY_THRESHOLD > score("a scarf", lexicon)


def test_similar_benign_word_is_allowlisted_regardless_of_frequency_rank(
    documents, frame
):
    frequent_word_texts = [
        "".join(4 * f"item{n} " for n in range(start, 60_000, 87))
        for start in range(87)
    ]
    bodies = 30 * ["snarf"] + 3 * ["scarf"] + frequent_word_texts
    texts = [
        f"{generate_text(20, n)} {body} {generate_text(9, -n)}"
        for n, body in enumerate(bodies)
    ]
    labels = frame([(n, int(n < 30)) for n in range(len(texts))], LABELS_SCHEMA)
    lexicon = learn_lexicon(documents(texts), labels)
    assert "scarf" in lexicon.ordinary
    assert score("a sn4rf", lexicon) >= TOXICITY_THRESHOLD > score("a scarf", lexicon)


def test_query_meets_f1_threshold_on_held_out_labels(spark, sf_dir, table, corpus):
    result = queries.toxicity_scores(spark, sf_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(corpus)
    for row in result:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = {row["doc_id"]: row["toxic"] for row in table("labels")}
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in result
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.7


def test_handles_edge_case_rows(documents, frame, no_broadcasts):
    long_text = f"{generate_text(100_000, 0)} nitwit"
    docs = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, "nitwit"),
        (3, "nitwit"),
        (None, long_text),
    ]
    assert_same_rows(drop_toxic(documents(docs), LEXICON), rows(documents(docs[:3])))
    scored = with_toxicity(documents(docs), LEXICON, "count")
    assert [value >= TOXICITY_THRESHOLD for value in column(scored, "count")] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    labels = frame(
        [(1, 1), (2, 0), (2, 0), (None, 1), (3, 1), (3, None), (9, 1)], LABELS_SCHEMA
    )
    assert set(learn_lexicon(documents(docs), labels).weights) <= {"nitwit"}


@pytest.mark.parametrize(
    "texts, labels", [([], []), (["a b"], []), (["a b"], [(0, 0)])]
)
def test_flags_nothing_without_toxic_training_examples(documents, frame, texts, labels):
    lexicon = learn_lexicon(documents(texts), frame(labels, LABELS_SCHEMA))
    assert lexicon.weights == {} and drop_toxic(
        documents(texts), lexicon
    ).count() == len(texts)
