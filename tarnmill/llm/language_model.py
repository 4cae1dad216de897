"""Train a class-based log-bilinear language model on a corpus, and score texts with it.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The most
frequent tokens each get their own symbol, and all other words are grouped by suffix:

    P(token | context) = P(symbol | last two symbols) * P(token | symbol)

The first factor is the neural model, and the second comes from exact counts of all training
tokens. The counts stay in Spark. Only a bounded set of the most frequent tokens (the head) is
broadcast, which keeps hot keys out of the join that looks up the rest (the tail).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.llm.batches import Batches, Words, map_batches, lengths_to_offsets, share
from tarnmill.llm.corpus import text_or_empty
from tarnmill.llm.log_bilinear import EMBEDDING_DIM, LogBilinear
from tarnmill.operators.joins import salted_join
from tarnmill.workspace import materialize

# Words are never empty, so "" is a safe end token. It also pads the context at the start of a text.
END = ""
SMOOTHING = 0.1

NUM_WORD_SYMBOLS = 1024
ENDING_SYMBOLS = 511
SUFFIX_LENGTH = 2
MAX_HEAD_WORD_BYTES = 64

# Training runs for one epoch. Per-task models are averaged at these percentages of the data.
AVERAGING_POINTS = (0, 10, 40, 100)

HEAD_SCORE_SCHEMA = """
    doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double,
    tail array<string>"""


@dataclass(frozen=True)
class SymbolTable:
    """Maps tokens to symbols: one per word in `words`, one per suffix in `endings`, one default."""

    words: pa.Array
    endings: pa.Array

    def of_endings(self, tokens: pa.Array) -> np.ndarray:
        suffix_ids = pc.index_in(
            pc.utf8_slice_codeunits(tokens, -SUFFIX_LENGTH), self.endings
        )
        return len(self.words) + suffix_ids.fill_null(len(self.endings)).to_numpy()

    def of(self, tokens: pa.Array) -> np.ndarray:
        word_ids = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        return np.where(word_ids >= 0, word_ids, self.of_endings(tokens)).astype(
            np.int16
        )

    def examples(self, tokens: Words) -> np.ndarray:
        """Return one row per token: its two context symbols followed by its target symbol."""
        symbols = self.of(tokens.distinct)
        end, current = symbols[-1], symbols[tokens.codes]
        prev1 = np.roll(current, 1)
        prev2 = np.where(
            np.roll(tokens.codes, 1) == len(symbols) - 1, end, np.roll(current, 2)
        )
        return np.column_stack([prev2, prev1, current])


@dataclass(frozen=True)
class Vocabulary:
    """Token statistics that are broadcast to tasks.

    Attributes:
        head: The most frequent tokens and their `count`.
        totals: The smoothed token count per symbol, including an unknown token.
        n_tokens: The number of training tokens.
        n_distinct: The number of distinct training tokens.
    """

    symbols: SymbolTable
    head: pa.Table
    totals: np.ndarray
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` holds every training `token` and its `count`."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: LogBilinear

    @classmethod
    def train(
        cls, docs: DataFrame, *, head_words: int = 200_000, seed: int = 0
    ) -> "LanguageModel":
        """Train on all tokens in `docs`. A null text is treated as empty: just the end token.

        `head_words` limits the broadcast counts and does not affect results once it exceeds
        `NUM_WORD_SYMBOLS`. The network depends on `seed` and on how `docs` is partitioned. If
        `docs` is empty, every token maps to the unknown token.
        """
        texts = docs.select("doc_id", text_or_empty())
        subtotals = map_batches(
            texts.select("text"), _count_tokens, "token string, count bigint"
        )
        counts = materialize(
            subtotals.groupBy("token").agg(F.sum("count").alias("count"))
        )
        vocabulary = _build_vocabulary(counts, head_words)

        network = LogBilinear.untrained(
            vocabulary.totals / vocabulary.totals.sum(), seed
        )
        bucket = F.pmod(F.xxhash64("doc_id"), 100)
        for start, end in pairwise(AVERAGING_POINTS):
            round_texts = texts.filter((bucket >= start) & (bucket < end)).select(
                "text"
            )
            network = _train_and_average(
                round_texts, vocabulary.symbols, network, [seed, start]
            )
        return cls(counts, vocabulary, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs`.

        `score` is the model's log10 probability of the whole text, and `base_score` that of the
        smoothed unigram model. A null text is treated as empty. Rows with null or duplicate ids are
        preserved. Other columns are ignored.
        """
        model = (self.vocabulary, self.network, self.network.log_normalisers())
        scorer = partial(_score_head, share(docs.sparkSession, model))
        texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
        scored = map_batches(texts, scorer, HEAD_SCORE_SCHEMA)
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

        # Tail tokens were scored as unknown. Correct the scores of those seen in training.
        tail = scored.select("row", F.explode("tail").alias("token"))
        corrections = (
            salted_join(tail, self.counts.hint("merge"), ["token"])
            .groupBy("row")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("gain"),
            )
        )
        return scored.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("found")).alias("n_known"),
            (F.col("base_score") + F.zeroifnull("gain")).alias("base_score"),
            (F.col("score") + F.zeroifnull("gain")).alias("score"),
        )


def _build_vocabulary(counts: DataFrame, head_words: int) -> Vocabulary:
    n_tokens, n_distinct = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    head = _get_top_tokens(
        counts.filter(F.octet_length("token") <= MAX_HEAD_WORD_BYTES), head_words
    )
    suffixes = (
        counts.groupBy(F.right("token", F.lit(SUFFIX_LENGTH)).alias("ending"))
        .agg((F.sum("count") + SMOOTHING * F.count("*")).alias("total"))
        .orderBy(F.desc("total"), "ending")
        .limit(ENDING_SYMBOLS)
        .toArrow()
    )
    words = head.take(np.arange(min(NUM_WORD_SYMBOLS, len(head))))
    symbols = SymbolTable(
        words["token"].combine_chunks(), suffixes["ending"].combine_chunks()
    )

    word_totals = words["count"].to_numpy() + SMOOTHING
    suffix_totals = suffixes["total"].to_numpy()
    remainder = n_tokens + SMOOTHING * n_distinct - suffix_totals.sum()
    totals = np.concatenate(
        [word_totals, suffix_totals + SMOOTHING, [remainder + SMOOTHING]]
    )
    np.subtract.at(totals, symbols.of_endings(symbols.words), word_totals)
    return Vocabulary(
        symbols, head, np.maximum(totals, SMOOTHING), n_tokens, n_distinct
    )


def _get_top_tokens(counts: DataFrame, k: int) -> pa.Table:
    """Return the `k` most frequent tokens, prefiltering to avoid merging `k` rows per partition."""
    magnitude = F.floor(F.log2("count")).alias("magnitude")
    histogram = sorted(counts.groupBy(magnitude).count().collect(), reverse=True)
    running_totals = accumulate(tokens for _, tokens in histogram)
    cutoff = next(
        (row.magnitude for row, total in zip(histogram, running_totals) if total >= k),
        0,
    )
    top_tokens = (
        counts.filter(magnitude >= cutoff).orderBy(F.desc("count"), "token").limit(k)
    )
    return top_tokens.toArrow().combine_chunks()


def _train_and_average(
    texts: DataFrame, symbols: SymbolTable, network: LogBilinear, seed: list[int]
) -> LogBilinear:
    """Train one model replica per task and average the replicas, weighted by token count."""
    initial_model = share(texts.sparkSession, (symbols, network))
    schema = "row bigint, state array<float>, tokens double"
    replicas = map_batches(
        texts, partial(_train_local_model, initial_model, seed), schema
    )
    means = [
        F.sum(F.col("state")[i] * F.col("tokens")) / F.sum("tokens")
        for i in range(2 * EMBEDDING_DIM + 1)
    ]
    rows = (
        replicas.groupBy("row")
        .agg(F.array(*means).alias("state"))
        .toArrow()
        .sort_by("row")
    )
    if not len(rows):
        return network
    state = np.array(rows["state"].to_pylist(), np.float32)
    weights, squared_grads, seen = np.split(
        state, [EMBEDDING_DIM, 2 * EMBEDDING_DIM], axis=1
    )
    return LogBilinear(
        network.prior, weights.copy(), squared_grads.copy(), float(seen[0, 0])
    )


def _tokenize(texts: pa.Array) -> Words:
    """Tokenize each text and append the end token, which is the last entry of `distinct`."""
    words = Words.of(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in batches:
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _train_local_model(start: Callable, seed: list[int], batches: Batches) -> Batches:
    symbols, network = start()
    seen_before = network.seen
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    for batch in batches:
        network.learn(symbols.examples(_tokenize(batch["text"])), rng)
    if network.seen > seen_before:
        n_rows = len(network.weights)
        seen = np.full((n_rows, 1), network.seen, np.float32)
        state = np.hstack([network.weights, network.squares, seen])
        offsets = np.arange(n_rows + 1) * state.shape[1]
        yield pa.record_batch(
            {
                "row": np.arange(n_rows),
                "state": pa.ListArray.from_arrays(offsets, state.ravel()),
                "tokens": np.full(n_rows, network.seen - seen_before, np.float64),
            }
        )


def _score_head(model: Callable, batches: Batches) -> Batches:
    vocabulary, network, log_normalisers = model()
    for batch in batches:
        tokens = _tokenize(batch["text"])
        head_indices = pc.index_in(tokens.distinct, vocabulary.head["token"])
        counts = vocabulary.head["count"].take(head_indices).fill_null(0).to_numpy()
        in_tail = (counts == 0)[tokens.codes]

        examples = vocabulary.symbols.examples(tokens)
        symbol_scores = network.log_probabilities(examples, log_normalisers)
        symbol_scores -= np.log(vocabulary.totals)[examples[:, 2]]
        starts = tokens.offsets[:-1]
        n_tokens = np.diff(tokens.offsets)
        log_count_sums = np.add.reduceat(
            np.log10(counts + SMOOTHING)[tokens.codes], starts
        )
        smoothed_total = vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
        n_tail = np.add.reduceat(in_tail, starts, dtype=np.int64)
        tail = tokens.distinct.take(tokens.codes[in_tail])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_known": n_tokens - n_tail,
                "base_score": log_count_sums - n_tokens * math.log10(smoothed_total),
                "score": log_count_sums
                + np.add.reduceat(symbol_scores, starts) / math.log(10),
                "tail": pa.ListArray.from_arrays(lengths_to_offsets(n_tail), tail),
            }
        )
