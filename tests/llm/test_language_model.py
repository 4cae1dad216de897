import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tarnmill.llm import language_model, queries
from tarnmill.llm.language_model import LanguageModel
from tarnmill.llm.log_bilinear import LogBilinear
from tests.llm.texts import split_lowercase_words, generate_text
from tests.support import assert_same_rows, rows


def reference_unigram_scores(train_texts, docs):
    def tokenize(text):
        return [*split_lowercase_words(text), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sf_dir, corpus
):
    held_out_ids = {
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [
        text for doc_id, text in corpus.items() if doc_id not in held_out_ids
    ]
    result = queries.language_model_scores(spark, sf_dir).collect()
    unigram_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in result
    ]
    assert_same_rows(
        unigram_scores, reference_unigram_scores(train_texts, corpus.items())
    )
    held_out_rows = [row for row in result if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert result[0].train_tokens == sum(
        row.n_tokens for row in result if not row.held_out
    )
    gain = sum(row.score - row.base_score for row in held_out_rows)
    assert gain / sum(row.n_tokens for row in held_out_rows) > 0.1


def test_learns_word_order(documents):
    words = generate_text(30, 0).split()
    model = LanguageModel.train(documents([" ".join(words * 40)] * 200))
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, 30))]
    ordered, shuffled = sorted(model.score(documents(texts)).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score + 20 > shuffled.score


def test_handles_edge_cases_and_tail_words(documents, monkeypatch, tiny_batches):
    monkeypatch.setattr(language_model, "ENDING_SYMBOLS", 4)
    train_docs = [
        (1, "A b\tb É é"),
        (2, None),
        (None, "b " + "x" * 99),
        (3, "c\xa0d"),
        (3, "c\xa0d"),
    ]
    docs = [
        *train_docs,
        (4, ""),
        (5, " \n"),
        (6, "unknown a"),
        (7, generate_text(50_000, 0)),
    ]
    model = LanguageModel.train(documents(train_docs), head_words=2)
    scored_rows = rows(model.score(documents(docs)))
    expected = reference_unigram_scores([text for _, text in train_docs], docs)
    assert_same_rows([row[:4] for row in scored_rows], expected)
    assert all(-math.inf < row[4] < 0 for row in scored_rows)

    # Within each symbol, the probabilities of the known tokens and one unknown token sum to 1.
    tokens, counts = zip(*rows(model.counts))
    symbols = model.vocabulary.symbols
    totals = model.vocabulary.totals
    smoothed_counts = np.bincount(
        symbols.of(pa.array(tokens)), np.array(counts) + 0.1, len(totals)
    )
    smoothed_counts[len(symbols.words) :] += 0.1
    assert smoothed_counts == pytest.approx(totals)


def test_score_is_independent_of_preceding_documents(documents):
    model = LanguageModel.train(
        documents([generate_text(300, seed) for seed in range(20)])
    )
    texts = [
        generate_text(9, 1),
        "",
        generate_text(9, 1),
        generate_text(1, 2),
        generate_text(9, 1),
        generate_text(5, 3),
    ]
    scores = [
        row.score for row in sorted(model.score(documents(texts).coalesce(1)).collect())
    ]
    assert scores[0] == pytest.approx(scores[2]) == scores[4]


def test_handles_empty_input(documents):
    model = LanguageModel.train(documents([]))
    assert rows(model.score(documents([]))) == []
    assert_same_rows(model.score(documents(["a b"])), [(0, 3, 0, 0.0, 0.0)])


def test_probabilities_sum_to_one_in_every_context():
    network = LogBilinear.untrained(np.array([0.5, 0.3, 0.15, 0.05]), seed=0)
    network.weights *= 4
    examples = np.array(list(np.ndindex(4, 4, 4)))
    probabilities = np.exp(
        network.log_probabilities(examples, network.log_normalisers())
    )
    assert probabilities.reshape(16, 4).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_gradient_matches_finite_difference_of_nce_loss():
    prior = np.array([0.5, 0.3, 0.2])
    noise = np.array([0, 0, 2])
    examples = np.array([[0, 1, 2], [1, 1, 0], [2, 0, 0]])
    network = LogBilinear.untrained(prior, seed=0)
    initial_weights = network.weights.astype(np.float64)

    def nce_loss(weights):
        def odds(context, symbol):
            unnormalised = LogBilinear(prior, weights, weights)
            score = unnormalised.log_probabilities(
                np.array([[*context, symbol]]), np.zeros((3, 3))
            )
            return math.exp(score[0]) / (len(noise) * prior[symbol])

        return sum(
            math.log1p(1 / odds(context, target))
            + sum(math.log1p(odds(context, n)) for n in noise)
            for *context, target in examples
        )

    step = np.random.default_rng(1).normal(0, 1e-6, initial_weights.shape)
    finite_diff = (
        nce_loss(initial_weights + step) - nce_loss(initial_weights - step)
    ) / 2
    assert (network.gradient(examples, noise) * step).sum() == pytest.approx(
        finite_diff, rel=1e-3
    )
