import random
from collections import Counter

from tarnmill.llm import queries
from tarnmill.llm.quality import (
    RULES,
    TextMetrics,
    RuleProfile,
    Rule,
    profile_rules,
    with_quality,
)
from tests.llm.texts import generate_text, split_words
from tests.support import assert_same_rows, column, rows


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_query_matches_brute_force_and_agrees_with_labels(spark, sf_dir, corpus, table):
    result = queries.quality_verdicts(spark, sf_dir).collect()
    assert_same_rows(
        [row[:-1] for row in result], map(brute_force, corpus, corpus.values())
    )
    assert not any(row.kept and row.base_failed for row in result)
    labels = {row["doc_id"]: row["quality"] for row in table("labels")}
    eval_rows = [row for row in result if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) > 0.98 * len(
        eval_rows
    )


def test_fuzzed_and_edge_case_rows_match_brute_force(spark, documents, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", *"\n\n\r é🙂\xa0\x1c\x85#\x0b"]
    docs = [(n, "".join(rng.choices(fragments, k=60))) for n in range(400)]
    docs += [(None, None), (1, ""), (1, ""), (2, generate_text(40_000, 0) * 2)]
    documents(docs).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.quality_verdicts(spark, str(tmp_path)).drop("kept")
    assert_same_rows(result, [brute_force(*doc) for doc in docs])


def test_each_rule_rejects_its_target_quality_issue(documents):
    words = generate_text(40, 0).split()
    texts_by_rule = {
        None: " ".join(words),
        "too_short": "just a few words",
        "repeated_passages": " ".join(words * 2),
        "repeated_lines": " ".join(words) + "\nmenu" * 4,
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "symbols": " | ".join(words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(map(str, range(40))),
        "overlong_words": " ".join(word * 6 for word in words),
    }
    assert set(texts_by_rule) == {None, *(rule.name for rule in RULES)}
    docs = documents(texts_by_rule.values())
    result = with_quality(docs)
    assert rows(result.select("quality.*")) == [
        (name is None, name) for name in texts_by_rule
    ]
    assert rows(result.drop("quality")) == rows(docs)


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, bool) for name in ("idle", "costly", "twin", "other", "best")]
    profile = RuleProfile(
        {"idle": 1, "costly": 100, "twin": 1.1, "other": 1, "best": 1},
        {
            frozenset({"best", "twin"}): 50,
            frozenset({"other"}): 10,
            frozenset({"costly"}): 90,
        },
    )
    assert [
        rule.name for rule in profile.order(rules)
    ] == "best other costly idle twin".split()


def test_cheapest_profiled_rule_runs_first_and_short_circuits(documents):
    rules = [
        Rule("slow", lambda m: sum(range(200_000)) > 0),
        Rule("quick", lambda m: True),
    ]
    docs = documents(["text"] * 40)
    assert profile_rules(docs, rules).outcomes == {frozenset({"slow", "quick"}): 40}
    assert set(column(with_quality(docs, rules).select("quality.rejected_by"))) == {
        "quick"
    }


def test_metrics_are_computed_lazily():
    metrics = TextMetrics(text=b"too short")
    assert RULES[0].rejects(metrics) and set(metrics) == {"text", "words", "n_words"}


def test_handles_empty_input(documents):
    assert rows(with_quality(documents([]))) == []
