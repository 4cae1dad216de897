"""Detect benchmark contamination with size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so their
signatures would rarely match. Only the item is therefore reduced to a MinHash sketch (its smallest
shingle hashes), and every document shingle probes the sketches (Koslicki and Zabeti, 2019).

Items are bucketed by size into powers of two, and each bucket's upper bound sets its sketch size
(compare Zhu et al., VLDB 2016). The sketch is larger than the number of shingles a matching
document may be missing, so every such document hits it and there are no false negatives.
Candidates are then verified against the exact shingles. Only built-in Spark functions are used.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnmill.llm.corpus import DOCUMENT_KEY, document_key, join_documents
from tarnmill.operators.columns import with_column_evaluated_once
from tarnmill.operators.joins import lookup_join, sparse_join, salted_join
from tarnmill.workspace import materialize

# Matching ignores case, punctuation and line breaks.
WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Sketch hashes beyond the allowed misses, so one common phrase does not produce a candidate.
EXTRA_SKETCH_HASHES = 3

# A shingle found in more items than this is boilerplate, e.g. the instruction before each question.
COMMON_SHINGLE_THRESHOLD = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8
) -> DataFrame:
    """Return the (document, benchmark item) pairs with shingle containment of at least `threshold`.

    The columns are `doc_id`, `item_id`, `n_shared`, `n_item_shingles` and `containment`. An item
    with fewer than `shingle_words` words must appear in full. Null texts and texts without words
    never match. Null ids are preserved. Duplicate documents are each reported, while duplicate
    items are reported once. Other columns are ignored.
    """
    return _matches(docs, benchmark, shingle_words, threshold).drop("text_hash")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, leaving the rest unchanged."""
    matches = _matches(docs, benchmark, shingle_words, threshold)
    contaminated_keys = materialize(matches.select(*DOCUMENT_KEY))
    return join_documents(docs, contaminated_keys, "left_anti").select("document.*")


def _matches(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    docs = docs.select("doc_id", "text")
    items = materialize(
        _prepare_benchmark_items(benchmark, width, Fraction(str(threshold)))
    )
    widths = items.agg(F.collect_set("width")).first()[0] or [width]

    candidates = materialize(
        _find_candidates(docs, materialize(_build_sketches(items)), widths)
    )
    size = F.size("shingles").cast("bigint").alias("n_item_shingles")
    shared_counts = _count_shared_shingles(docs, candidates, items, widths)
    pairs = salted_join(
        shared_counts, items.select("item", "item_id", "needed", size), ["item"]
    )
    return pairs.filter(F.col("n_shared") >= F.col("needed")).select(
        *DOCUMENT_KEY,
        "item_id",
        "n_shared",
        "n_item_shingles",
        (F.col("n_shared") / F.col("n_item_shingles")).alias("containment"),
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each item's shingles, hashes, minimum overlap (`needed`) and sketch parameters."""

    def max_missing(size: Column) -> Column:
        ratio = 1 - threshold
        return F.floor(size.cast("bigint") * ratio.numerator / ratio.denominator).cast(
            "int"
        )

    tokenized = benchmark.select(
        "item_id", _extract_words("text").alias("words")
    ).distinct()
    tokenized = tokenized.filter(F.size("words") > 0)
    item_width = F.least(F.size("words"), F.lit(width))
    starts = F.sequence(F.lit(0), F.size("words") - item_width)
    hashes = F.transform(starts, lambda start: _shingle_hash(start, width))
    items = tokenized.select(
        "item_id",
        item_width.alias("width"),
        F.array_distinct(_build_shingles(item_width)).alias("shingles"),
        F.array_distinct(hashes).alias("hashes"),
    )
    size = F.size("shingles")
    bucket_bound = F.pow(2, F.ceil(F.log2(size)))
    sketch_size = F.least(
        F.size("hashes"), max_missing(bucket_bound) + EXTRA_SKETCH_HASHES
    )
    return items.select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        "width",
        "shingles",
        "hashes",
        (size - max_missing(size)).alias("needed"),
        sketch_size.alias("sketch_size"),
        (sketch_size - max_missing(size)).alias("least_hits"),
    )


def _build_sketches(items: DataFrame) -> DataFrame:
    """Return the `sketch_size` smallest hashes of each item, one per row.

    Boilerplate shingles rank last. Recall does not depend on the ordering, and this one avoids
    pairing a document that contains a common phrase with every item that shares it.
    """
    hashes = items.withColumn("hash", F.explode("hashes"))
    common_hashes = (
        hashes.groupBy("hash").count().filter(F.col("count") > COMMON_SHINGLE_THRESHOLD)
    )
    window = Window.partitionBy("item").orderBy(F.asc_nulls_first("count"), "hash")
    ranked = salted_join(hashes, common_hashes, ["hash"], "left")
    ranked = ranked.withColumn("rank", F.row_number().over(window))
    return ranked.filter("rank <= sketch_size").select(
        "item", "needed", "least_hits", "hash"
    )


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the (document, item) pairs with at least `least_hits` matching sketch hashes."""
    tokenized = docs.select(*document_key(), _extract_words("text").alias("words"))
    exploded = tokenized.select("*", F.posexplode_outer("words").alias("start", "word"))
    hashes = F.array(*(_shingle_hash(F.col("start"), width) for width in widths))
    probes = exploded.select(
        *DOCUMENT_KEY, F.size("words").alias("n_words"), hashes.alias("hashes")
    ).select(*DOCUMENT_KEY, "n_words", F.explode_outer("hashes").alias("hash"))

    hits = sparse_join(probes, sketches, ["hash"]).filter(
        F.col("n_words") >= F.col("needed")
    )
    return (
        hits.groupBy(*DOCUMENT_KEY, "item", "least_hits")
        .agg(F.count_distinct("hash").alias("hits"))
        .filter(F.col("hits") >= F.col("least_hits"))
        .select(*DOCUMENT_KEY, "item")
    )


def _count_shared_shingles(
    docs: DataFrame, candidates: DataFrame, items: DataFrame, widths: list[int]
) -> DataFrame:
    """Compute the exact shingle overlap (`n_shared`) of each document row and its candidate items.

    Each document is shingled once, even if it contains an entire benchmark, and only shingles that
    occur in a candidate item leave the task.
    """
    candidate_items = items.join(
        candidates.select("item").distinct(), "item", "left_semi"
    )
    targets = materialize(
        candidate_items.select("item", F.explode("shingles").alias("shingle"))
    )

    candidate_docs = join_documents(docs, candidates.select(*DOCUMENT_KEY), "left_semi")
    tokenized = with_column_evaluated_once(
        candidate_docs, "words", _extract_words("document.text")
    )
    shingle_array = F.array_distinct(
        F.concat(*(_build_shingles(F.lit(width)) for width in widths))
    )
    shingles = tokenized.withColumn("row", F.monotonically_increasing_id()).select(
        "row", *DOCUMENT_KEY, F.explode_outer(shingle_array).alias("shingle")
    )
    hits = sparse_join(
        shingles, targets.select("shingle").distinct(), ["shingle"], "left_semi"
    )

    expected = lookup_join(candidates, targets, ["item"]).hint("merge")
    shared = salted_join(
        materialize(hits), expected, [*DOCUMENT_KEY, "shingle"], null_safe=True
    )
    return shared.groupBy("row", *DOCUMENT_KEY, "item").agg(
        F.count("*").alias("n_shared")
    )


def _extract_words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(WORD_PATTERN), 0)


def _shingle_hash(start: Column, width: int) -> Column:
    """Hash up to `width` words beginning at index `start`."""
    return F.xxhash64(*(F.get("words", start + offset) for offset in range(width)))


def _build_shingles(width: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, width), " ")
    )
