"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the `labels` and `benchmark` tables.
All but the last preserve the columns of `docs`. Null and empty texts pass every filter and produce
no tokens. Rows with null ids are filtered on their text, but never treated as near-duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnmill.llm.bpe import Vocabulary, decode, encode
from tarnmill.llm.corpus import read_table
from tarnmill.llm.decontamination import drop_contaminated
from tarnmill.llm.near_duplicates import drop_near_duplicates
from tarnmill.llm.queries import VOCABULARY_FILE
from tarnmill.llm.secret_scan import find_secrets, redact
from tarnmill.llm.toxicity import drop_toxic, learn_lexicon
from tarnmill.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents."""
    return drop_toxic(docs, learn_lexicon(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials and recompute `n_chars`. Widely copied examples are not redacted."""
    redacted = redact(docs, find_secrets(docs).filter(F.col("verdict") == "live"))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `n_tokens`, token `ids` and the decoded `text`."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    encoded = encode(docs, vocabulary).select(
        "doc_id", "ids", F.col("ids").alias("tokens")
    )
    return decode(encoded, vocabulary).select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.col("tokens").alias("ids"),
        "text",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
