"""Score texts for toxicity with a lexicon that tolerates misspellings and down-weights quotations.

The lexicon is learned from labelled documents: Spark counts every word by label, and the words
most associated with toxic texts become candidate terms. A term's features are its mentions within
edit distance 0, 1 and 2, weighted by their context windows. A sparse logistic regression then
selects the terms and the edit distance allowed for each. Common words that resemble a term are
excluded from fuzzy matching.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.llm.batches import (
    Batches,
    expand_ranges,
    limit_arrow_batch_size,
    map_batches,
)
from tarnmill.llm.corpus import document_key, join_documents, text_or_empty
from tarnmill.llm.lexicon_trie import MAX_TERM_LENGTH, MAX_EDIT_DISTANCE, LexiconTrie
from tarnmill.llm.mentions import Spellings, find_mentions
from tarnmill.operators.joins import lookup_join
from tarnmill.workspace import materialize

TOXICITY_THRESHOLD = 0.3

# Minimum term lengths for fuzzy matching at edit distance 1 and 2.
EDIT_LENGTH_THRESHOLDS = (4, 6)
NUM_RADII = MAX_EDIT_DISTANCE + 1

# Every word whose G statistic is significant at the 0.1% level is a candidate term. With few labels
# hardly any qualify, so the next best words pad the candidates to this minimum count.
SIGNIFICANT_G, LEAST_TERMS = 10.83, 500

# A word that occurs this often in clean texts is not treated as a misspelling.
COMMON_WORD_THRESHOLD = 3

# L1 and L2 penalties, applied to the sum of the weights and half the sum of their squares.
SPARSITY, SHRINKAGE = 0.3, 0.05
FIT_STEPS = 400

# A long toxic text contains many incidental words, so each is a weaker training signal. Beyond this
# many characters, its feature values are scaled down with the square root of its length.
SHORT_TEXT_CHARS = 600


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, learned by `learn_lexicon` or written by hand.

    Attributes:
        weights: Maps each lowercase term to the log-odds added by a match within edit distance 0,
            1 and at most 2. An exact match adds all of the term's weights.
        bias: The log-odds of a text with no mentions.
        ordinary: Allowlist of words never treated as misspellings, however close to a term.
    """

    weights: dict[str, tuple[float, ...]]
    bias: float
    ordinary: Sequence[str] = ()

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probabilities for a batch of non-null texts."""
        radii = np.array([len(row) - 1 for row in self.weights.values()], np.int64)
        weights = np.ravel(
            [[*row, *[0.0] * NUM_RADII][:NUM_RADII] for row in self.weights.values()]
        )
        text_idx, feature_idx, values = _build_feature_matrix(
            texts, list(self.weights), radii, self.ordinary
        )
        return _sigmoid(
            self.bias + np.bincount(text_idx, weights[feature_idx] * values, len(texts))
        )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_terms: int | None = None,
    fit_rows: int = 20_000,
) -> Lexicon:
    """Learn a lexicon from `docs` joined on `doc_id` to `labels`, where `toxic` is 0 or 1.

    Candidate terms are counted over all labelled texts. Unless `max_terms` is given, their number
    depends on how many are statistically significant. Weights are fitted on at most `fit_rows`
    texts, sampled by hash. Duplicate texts count once, with their majority label (toxic on a tie).
    Null IDs and labels are ignored. Without toxic examples the lexicon is empty, and no text
    reaches the threshold.
    """
    docs = docs.select("doc_id", "text")
    examples = materialize(_deduplicate_examples(docs, labels))
    word_counts = materialize(_word_counts(_join_example_texts(examples, docs)))
    terms = _select_candidate_terms(word_counts, max_terms)
    radii = np.searchsorted(EDIT_LENGTH_THRESHOLDS, [*map(len, terms)], side="right")
    allowlist = _find_false_positive_words(word_counts, LexiconTrie(terms, radii))

    sample_df = materialize(examples.orderBy("text_hash").limit(fit_rows))
    extract_features = partial(_describe, terms, radii, allowlist)
    schema = "text_hash bigint, toxic boolean, features array<int>, values array<float>"
    training_data = map_batches(
        _join_example_texts(sample_df, docs), extract_features, schema
    )
    training_data = (
        training_data.dropDuplicates(["text_hash"]).toArrow().sort_by("text_hash")
    )
    weights, bias = _fit_logistic_regression(training_data, NUM_RADII * len(terms))
    term_weights = zip(
        terms, (np.trim_zeros(row, "b") for row in weights.reshape(-1, NUM_RADII))
    )
    return Lexicon(
        {term: tuple(row.tolist()) for term, row in term_weights if len(row)},
        bias,
        allowlist,
    )


def with_toxicity(
    docs: DataFrame, lexicon: Lexicon, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the probability, from 0 to 1, that the whole text is toxic.

    Reads only `text` and preserves all rows. Null and empty texts score the same as any text with
    no mentions.
    """
    return docs.withColumn(output_col, _score(docs, lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    return docs.filter(_score(docs, lexicon) < threshold)


def _score(docs: DataFrame, lexicon: Lexicon) -> Column:
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(lexicon.probabilities(texts))

    limit_arrow_batch_size(docs.sparkSession)
    return F.arrow_udf(predict_toxicity, "double")(text_or_empty())


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    labelled_df = lookup_join(docs.select(*document_key()), valid_labels, ["doc_id"])
    return labelled_df.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).alias("toxic")
    )


def _join_example_texts(examples: DataFrame, docs: DataFrame) -> DataFrame:
    joined_df = join_documents(docs, examples, "inner").select(
        "text_hash", "toxic", "document.text"
    )
    return joined_df.select("text_hash", "toxic", text_or_empty())


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count the occurrences of each `word` in `toxic` and in `clean` texts.

    Toxic occurrences count once per distinct pair of neighbouring words. An insult appears in many
    different contexts, whereas the rare words of a heavily duplicated toxic text do not.
    """
    occurrences = map_batches(
        examples,
        _count_word_occurrences,
        "word string, neighbours bigint, clean bigint",
    )
    occurrences = occurrences.filter(F.length("word") <= MAX_TERM_LENGTH)
    return (
        occurrences.groupBy("word", "neighbours")
        .agg(F.sum("clean").alias("clean"))
        .groupBy("word")
        .agg(F.count("neighbours").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _find_false_positive_words(word_counts: DataFrame, trie: LexiconTrie) -> list[str]:
    """Return the common words that fuzzy matching would mistake for a misspelled term."""
    common_words = word_counts.filter(
        (F.col("clean") >= COMMON_WORD_THRESHOLD) & (F.col("clean") > F.col("toxic"))
    )
    fuzzy_matches = map_batches(
        common_words.select("word"), partial(_filter_fuzzy_matches, trie), "word string"
    )
    return sorted(fuzzy_matches.toArrow()["word"].to_pylist())


def _filter_fuzzy_matches(trie: LexiconTrie, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.take(np.unique(trie.search(batch["word"])[:, 0]))


def _select_candidate_terms(word_counts: DataFrame, max_terms: int | None) -> list[str]:
    """Return the words most significantly overrepresented in toxic texts, by G statistic."""
    total_toxic, total_clean = (
        word_counts.agg(F.sum("toxic"), F.sum("clean")).fillna(0).first()
    )
    base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)

    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(toxic_rate / base_rate) + clean * F.zeroifnull(
        F.log((1 - toxic_rate) / (1 - base_rate))
    )
    candidates = word_counts.filter(toxic_rate > base_rate)
    if max_terms is None:
        max_terms = max(
            candidates.filter(2 * log_likelihood_ratio >= SIGNIFICANT_G).count(),
            LEAST_TERMS,
        )
    top_terms = candidates.orderBy(
        log_likelihood_ratio.desc(), F.xxhash64("word")
    ).limit(max_terms)
    return [row["word"] for row in top_terms.collect()]


def _count_word_occurrences(batches: Batches) -> Batches:
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        clean = Spellings.of(batch["text"].filter(~is_toxic))
        counts = np.bincount(clean.words.codes)[clean.word]
        null_neighbours = pa.nulls(len(counts), pa.int64())
        yield pa.record_batch(
            {"word": clean.values, "neighbours": null_neighbours, "clean": counts}
        )

        toxic = Spellings.of(batch["text"].filter(is_toxic))
        positions, spelling_idx = toxic.occurrences(np.arange(len(toxic.values)))
        vocabulary = toxic.words.distinct.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), np.int64)
        padded_hashes = np.pad(word_hashes[toxic.words.codes], 1)
        text_idx = toxic.words.text_of(positions)
        prev_hashes = padded_hashes[positions] * (
            positions > toxic.words.offsets[text_idx]
        )
        next_hashes = padded_hashes[positions + 2] * (
            positions + 1 < toxic.words.offsets[text_idx + 1]
        )
        yield pa.record_batch(
            {
                "word": toxic.values.take(spelling_idx),
                "neighbours": 3 * prev_hashes + next_hashes,
                "clean": np.zeros(len(positions), np.int64),
            }
        )


def _build_feature_matrix(
    texts: pa.Array, terms: list[str], radii: np.ndarray, allowlist: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Build a sparse COO matrix as (text indices, feature indices, values), sorted by text.

    A feature is a (term, edit radius) pair. Its value is the maximum context score of the text's
    mentions within that radius, scaled logarithmically by the mention count.
    """
    mentions = find_mentions(texts, LexiconTrie(terms, radii), allowlist)
    mention_idx, radius = expand_ranges(mentions.edits, radii[mentions.term] + 1)
    num_features = max(NUM_RADII * len(radii), 1)
    flat_idx = (
        mentions.text[mention_idx] * num_features
        + mentions.term[mention_idx] * NUM_RADII
        + radius
    )
    flat_idx, inverse_idx, counts = np.unique(
        flat_idx, return_inverse=True, return_counts=True
    )
    max_scores = np.zeros(len(flat_idx))
    np.maximum.at(max_scores, inverse_idx, mentions.context[mention_idx])
    return *np.divmod(flat_idx, num_features), max_scores * np.log2(1 + counts)


def _describe(
    terms: list[str], radii: np.ndarray, allowlist: Sequence[str], batches: Batches
) -> Batches:
    for batch in batches:
        text_idx, feature_idx, values = _build_feature_matrix(
            batch["text"], terms, radii, allowlist
        )
        clamped_lengths = np.maximum(
            pc.utf8_length(batch["text"]).to_numpy(), SHORT_TEXT_CHARS
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        values *= np.where(is_toxic, np.sqrt(SHORT_TEXT_CHARS / clamped_lengths), 1)[
            text_idx
        ]
        offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "text_hash": batch["text_hash"],
                "toxic": is_toxic,
                "features": pa.ListArray.from_arrays(
                    offsets, feature_idx.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
            }
        )


def _fit_logistic_regression(
    training_data: pa.Table, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights using projected RMSProp."""
    labels = training_data["toxic"].to_numpy()
    features = training_data["features"].combine_chunks()
    text_idx = features.value_parent_indices().to_numpy()
    feature_idx = features.flatten().to_numpy()
    values = training_data["values"].combine_chunks().flatten().to_numpy()
    is_mostly_toxic = (
        np.bincount(feature_idx, np.where(labels[text_idx], 1, -1), num_features)[
            feature_idx
        ]
        > 0
    )
    text_idx = text_idx[is_mostly_toxic]
    feature_idx = feature_idx[is_mostly_toxic]
    values = values[is_mostly_toxic]

    # The last weight is the bias, capped so that a text with no mentions is never classed as toxic.
    weights = np.zeros(num_features + 1)
    squared_grads = np.full(num_features + 1, 1e-9)
    for step in range(FIT_STEPS):
        weights[-1] = min(weights[-1], np.log(TOXICITY_THRESHOLD / 2))
        logits = weights[-1] + np.bincount(
            text_idx, weights[feature_idx] * values, len(labels)
        )
        error = _sigmoid(logits) - labels
        loss_gradient = np.bincount(feature_idx, error[text_idx] * values, num_features)
        gradient = np.append(
            loss_gradient + SPARSITY + SHRINKAGE * weights[:-1], error.sum()
        )
        squared_grads = 0.9 * squared_grads + gradient**2
        weights -= (1 - step / FIT_STEPS) * gradient / np.sqrt(squared_grads)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights[:-1], float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
