"""Filter texts with a cascade of quality rules that short-circuits on the first rejection.

Each rule's cost and selectivity are measured on a sample, and the rules are run in order of
rejections per second, counting only the texts that pass earlier rules (Babu et al., SIGMOD 2004).
Rule order affects performance but never which texts are kept.
"""

import string
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tarnmill.llm.batches import limit_arrow_batch_size, map_rows
from tarnmill.llm.corpus import text_or_empty

WHITESPACE = string.whitespace.encode()
SYMBOLS = b"#*$%&|<>"
# In UTF-8, 0x80-0xBF are continuation bytes; higher values are lead bytes of non-ASCII characters.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
LETTERS = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
REPEAT_WINDOW = 5


class TextMetrics(dict):
    """Cached metrics for one UTF-8 encoded `text`. Each of `METRICS` is computed on first access."""

    def __missing__(self, name: str):
        value = self[name] = METRICS[name](self)
        return value


def _count_chars(characters: bytes, metrics: TextMetrics) -> int:
    return len(metrics["text"]) - len(metrics["text"].translate(None, characters))


def _count_duplicate_lines(metrics: TextMetrics) -> int:
    return len(metrics["lines"]) - len(set(metrics["lines"]))


def _count_repeated_words(metrics: TextMetrics) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    ngrams = list(zip(*(metrics["words"][offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    total = covered_end = 0
    if len(ngram_counts) < len(ngrams):
        for end, ngram in enumerate(ngrams, start=REPEAT_WINDOW):
            if ngram_counts[ngram] > 1:
                total += min(REPEAT_WINDOW, end - covered_end)
                covered_end = end
    return total


METRICS: dict[str, Callable[[TextMetrics], object]] = {
    "words": lambda m: m["text"].split(),
    "lines": lambda m: [line for line in m["text"].split(b"\n") if line.strip()],
    "n_words": lambda m: len(m["words"]),
    "n_lines": lambda m: len(m["lines"]),
    "word_chars": lambda m: len(
        m["text"].translate(None, WHITESPACE + UTF8_CONTINUATION_BYTES)
    ),
    "n_symbols": partial(_count_chars, SYMBOLS),
    "n_letters": partial(_count_chars, LETTERS),
    "n_capitals": partial(_count_chars, string.ascii_uppercase.encode()),
    "n_echoes": lambda m: sum(map(bytes.__eq__, m["words"], m["words"][1:])),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns true when a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 10),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("stuttering", lambda m: 100 * m["n_echoes"] > 30 * m["n_words"]),
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 6 * m["word_chars"]),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 60 * m["n_letters"]),
    Rule("few_letters", lambda m: 100 * m["n_letters"] < 40 * m["word_chars"]),
    Rule("overlong_words", lambda m: m["word_chars"] > 20 * m["n_words"]),
)


@dataclass(frozen=True)
class RuleProfile:
    """Rule cost and selectivity measured on a sample.

    Attributes:
        seconds: CPU time per rule, keyed by rule name.
        outcomes: Text counts, keyed by the set of rules that rejected the text.
    """

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[Rule]) -> list[Rule]:
        """Greedily order rules by rejections per second among the texts not yet rejected."""
        remaining_outcomes, pending_rules, ordered_rules = (
            dict(self.outcomes),
            list(rules),
            [],
        )

        def rejections_per_second(rule: Rule) -> float:
            n_rejected = sum(
                n for names, n in remaining_outcomes.items() if rule.name in names
            )
            # Smooth by 0.5 so that rules with no rejections are ordered by cost.
            return (n_rejected + 0.5) / max(self.seconds.get(rule.name, 0), 1e-9)

        while pending_rules:
            best = max(pending_rules, key=rejections_per_second)
            pending_rules.remove(best)
            ordered_rules.append(best)
            remaining_outcomes = {
                names: n
                for names, n in remaining_outcomes.items()
                if best.name not in names
            }
        return ordered_rules


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> RuleProfile:
    """Profile each rule on about `sample_rows` random texts, excluding the cost of `report` metrics."""
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    results = map_rows(
        sample.select(text_or_empty().cast("binary")),
        partial(_profile_partition, rules, report),
        "rejecting array<string>, seconds array<double>",
    )
    total_seconds = F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules))))
    groups = results.groupBy("rejecting").agg(F.count("*"), total_seconds).collect()
    seconds = map(sum, zip(*(costs for _, _, costs in groups)))
    return RuleProfile(
        dict(zip((rule.name for rule in rules), seconds)),
        {frozenset(names): n_texts for names, n_texts, _ in groups},
    )


def with_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """Add or replace a `quality` struct with the metrics in `report`, `kept` and `rejected_by`.

    A text is kept if no rule rejects it. `rejected_by` names the first rule to reject it, so it
    depends on the profiled order when several apply. A null text is treated as empty and is
    therefore too short. All rows and other columns are preserved.
    """
    ordered_rules = profile_rules(
        docs, rules, report=report, sample_rows=sample_rows
    ).order(rules)
    fields = [(name, pa.int64()) for name in report]
    result_type = pa.struct(
        [*fields, ("kept", pa.bool_()), ("rejected_by", pa.string())]
    )

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text=text)
        rejected_by = next(
            (rule.name for rule in ordered_rules if rule.rejects(metrics)), None
        )
        return *(metrics[name] for name in report), rejected_by is None, rejected_by

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(evaluate_text, texts.to_pylist()), result_type)

    limit_arrow_batch_size(docs.sparkSession)
    quality_udf = F.arrow_udf(evaluate_batch, from_arrow_type(result_type))
    return docs.withColumn("quality", quality_udf(text_or_empty().cast("binary")))


def _profile_partition(
    rules: Sequence[Rule], report: Sequence[str], rows: Iterator[tuple]
):
    for (text,) in rows:
        precomputed = TextMetrics(text=text)
        precomputed.update({name: precomputed[name] for name in report})
        rejected_by, seconds = [], []
        for rule in rules:
            metrics = TextMetrics(precomputed)
            start = time.thread_time()
            if rule.rejects(metrics):
                rejected_by.append(rule.name)
            seconds.append(time.thread_time() - start)
        yield rejected_by, seconds
