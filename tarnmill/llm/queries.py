"""Queries that run each corpus operator on the full tables in a source directory."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnmill.llm.bpe import Vocabulary, decode, encode
from tarnmill.llm.corpus import DOCUMENT_KEY, document_key, assign_fold, read_table
from tarnmill.llm.decontamination import find_contamination
from tarnmill.llm.language_model import LanguageModel
from tarnmill.llm.main_text import extract_main_text
from tarnmill.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tarnmill.llm.quality import BASE_RULES, with_quality
from tarnmill.llm.secret_scan import BASE_SECRET_TYPES, SECRET_TYPES, find_secrets
from tarnmill.llm.sharding import assign_shards
from tarnmill.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, with_toxicity
from tarnmill.operators.joins import salted_join

VOCABULARY_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 16
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=3, threshold=0.85)
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row for each document and benchmark item that it contains."""
    return find_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning hashes of its token ids and decoded text."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE, tokenizer_dir)
    encoded = encode(_read_documents(spark, sf_dir), vocabulary).withColumns(
        {"n_tokens": F.size("ids").cast("bigint"), "ids_sha256": F.sha2("packed", 256)}
    )
    return decode(encoded.drop("packed"), vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a language model, holding out 10% of them from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = assign_fold(10).eqNullSafe(0)
    model = LanguageModel.train(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 25% of the labels from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = assign_fold(4).eqNullSafe(2)
    lexicon = learn_lexicon(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = with_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the credentials in each document as comma-separated `kind:start:end` spans.

    `spans` contains all matches of the base secret types plus live matches of the other types.
    `live_spans` contains matches that appear in few sources and look real. `n_examples` counts the
    matches classified as widely copied examples.
    """
    docs = _read_documents(spark, sf_dir)
    base_names = [secret_type.name for secret_type in BASE_SECRET_TYPES]
    is_base = F.col("kind").isin(base_names)
    is_live = F.col("verdict") == "live"
    type_order = F.array_position(
        F.lit([secret_type.name for secret_type in SECRET_TYPES]), F.col("kind")
    )
    span = F.struct(
        "start", type_order, F.concat_ws(":", "kind", "start", "end").alias("label")
    )

    def collect_spans(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, span)))["label"], ","
        )

    findings = find_secrets(docs).distinct().groupBy(*DOCUMENT_KEY)
    findings = findings.agg(
        *(F.count_if(F.col("kind") == name).alias(f"n_{name}") for name in base_names),
        collect_spans(is_base).alias("base"),
        collect_spans(is_base | is_live).alias("spans"),
        collect_spans(is_live).alias("live_spans"),
        F.count_if(F.col("verdict") == "example").alias("n_examples"),
    )
    joined = salted_join(
        docs.select(*document_key()), findings, DOCUMENT_KEY, "left", null_safe=True
    )
    result_cols = findings.drop(*DOCUMENT_KEY).columns
    joined = joined.fillna(0, result_cols).fillna("", result_cols)
    return joined.select(
        "doc_id",
        *(f"n_{name}" for name in base_names),
        F.sha2("base", 256).alias("base_sha256"),
        "spans",
        "live_spans",
        "n_examples",
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into shards of equal row count."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(_read_documents(spark, sf_dir), NUM_SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicates(_read_documents(spark, sf_dir), NEAR_DUPLICATE_CONFIG)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes all quality rules."""
    evaluated = with_quality(_read_documents(spark, sf_dir), report=REPORTED_METRICS)
    base_failed = reduce(or_, (rule.rejects(F.col("quality")) for rule in BASE_RULES))
    metric_cols = [f"quality.{name}" for name in REPORTED_METRICS]
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "quality.kept"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page, with its length and counts of removed blocks."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_template", "n_furniture"
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")
