from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tarnmill.llm import queries
from tarnmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tarnmill.llm.shingle_sets import (
    HalfKeyHasher,
    build_members,
    shingle_set,
    spanning_links,
)
from tests.llm.texts import (
    replace_random_words,
    split_lowercase_words,
    generate_text,
    shingles,
)
from tests.support import assert_same_rows, rows


def reference_duplicate_groups(texts, width, threshold_pct):
    shingle_sets = {
        doc_id: shingles(split_lowercase_words(text), width)
        for doc_id, text in texts.items()
    }
    component_ids = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                low, high = sorted((component_ids[left_id], component_ids[right_id]))
                component_ids = {
                    n: low if label == high else label
                    for n, label in component_ids.items()
                }
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in component_ids.items()
    ]


def test_query_matches_brute_force(spark, sf_dir, corpus):
    assert_same_rows(
        queries.near_duplicate_groups(spark, sf_dir),
        reference_duplicate_groups(corpus, 3, 85),
    )


@pytest.mark.parametrize("tile_shingles", [500_000, 3_000])
def test_large_noisy_cluster_and_chain_match_brute_force(documents, tile_shingles):
    base_text = generate_text(150, 0)
    chain = [generate_text(200, 1)]
    texts = [replace_random_words(base_text, seed % 9, seed) for seed in range(150)]
    texts += [
        replace_random_words(text, 1, 1000 + seed)
        for seed, text in enumerate(texts[:60])
    ]
    texts += [
        f"{base_text} {generate_text(seed, 2000 + seed % 20)}" for seed in range(30, 90)
    ]
    for seed in range(40):
        chain.append(replace_random_words(chain[-1], 4, seed))
    texts = dict(enumerate(reversed(texts + chain), start=-5))
    config = SimilarityConfig(tile_shingles=tile_shingles)
    expected = reference_duplicate_groups(texts, 5, 80)
    assert 10 < sum(row[3] for row in expected) < 200
    assert_same_rows(find_near_duplicates(documents(texts.items()), config), expected)


def test_similarity_threshold_is_inclusive_and_exact(documents):
    words = [f"w{i}" for i in range(102)]
    texts = [" ".join(part) for part in (words, words[:87], words[16:])]
    result = find_near_duplicates(documents(texts), queries.NEAR_DUPLICATE_CONFIG)
    assert_same_rows(result, [(0, 100, 0, True), (1, 85, 0, False), (2, 84, 2, True)])


def test_handles_edge_case_rows(documents, no_broadcasts, tiny_batches):
    long_text = generate_text(60_000, 0)
    retained = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (6, "b a"),
        (7, "É"),
        (8, "é"),
        (9, long_text),
    ]
    retained += [(None, "a b"), (None, None), (4, "another text")]
    duplicates = [
        (5, "a\tB"),
        (10, replace_random_words(long_text, 50, 0)),
        (11, "Another text"),
    ]
    docs = documents([*retained, *duplicates, (4, "A b"), (5, "a\tB")])
    result = find_near_duplicates(docs).select("doc_id", "component_id", "kept")
    expected = [(doc_id, doc_id, True) for doc_id, _ in [*retained, (4, "")]]
    assert_same_rows(
        result, [*expected, *[(5, 4, False)] * 2, (10, 9, False), (11, 4, False)]
    )
    assert_same_rows(drop_near_duplicates(docs), rows(documents(retained)))


def test_handles_empty_input(documents):
    assert rows(drop_near_duplicates(documents([]))) == []


def test_half_key_collision_rate_matches_theoretical_rate():
    hasher = HalfKeyHasher(24, 4, seed=0)
    collision_counts = []
    for seed in range(400):
        words = [f"{seed}-{i}" for i in range(100)]
        left, right = (
            shingle_set(" ".join(part).encode(), 1) for part in (words[:92], words[7:])
        )
        collision_counts.append((hasher.of(left) == hasher.of(right)).sum())
    assert np.mean(collision_counts) == pytest.approx(24 * 0.85**4, rel=0.03)
    assert np.var(collision_counts) == pytest.approx(
        24 * 0.85**4 * (1 - 0.85**4), rel=0.2
    )


def test_near_duplicate_group_yields_spanning_tree_instead_of_all_pairs():
    shingle_sets = [
        shingle_set(replace_random_words(generate_text(300, 0), 1, seed).encode(), 5)
        for seed in range(500)
    ]
    assert (
        len(
            list(
                spanning_links(build_members(range(500), shingle_sets), Fraction(4, 5))
            )
        )
        == 499
    )
