"""Group near-duplicates using MinHash LSH with tensored banding, verifying edges on full shingle sets.

Standard banding computes new MinHash values for each hash table. Here each text has a small set of
half keys, and every pair of them forms the key of one table (Andoni and Indyk, 2006), so `m` half
keys yield `m(m-1)/2` tables.

Buckets are never expanded into candidate pairs. Each bucket selects its most central member as the
pivot, and buckets with the same pivot are merged into a group. A task compares one bounded tile of
a group and returns only spanning edges. A group too large for one tile is processed in two passes:
each strip is compared with the pivot, then members not connected to the pivot are compared with all
the others. The second pass stores each member as its difference from the pivot, so a tile can hold
many thousands of near-duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, groupby

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.llm.batches import map_rows
from tarnmill.llm.corpus import DOCUMENT_KEY, document_key, join_documents
from tarnmill.llm.shingle_sets import (
    HalfKeyHasher,
    Member,
    build_members,
    shingle_set,
    spanning_links,
)
from tarnmill.operators.components import to_star_forest
from tarnmill.operators.joins import lookup_join, get_shuffle_partitions, salted_join
from tarnmill.workspace import materialize

SKETCH_SCHEMA = """
    doc_id bigint, text_hash bigint, n_shingles bigint, fingerprint binary, halves array<bigint>"""
# Each row is either an edge from `node` to `parent`, or a member `node` of the large group `pivot`.
COMPARISON_SCHEMA = (
    "node bigint, parent bigint, pivot bigint, size bigint, difference array<bigint>"
)

# Fixed overhead that a text or a difference adds to a tile's load, on top of its shingle count.
TEXT_LOAD, DIFFERENCE_LOAD = 1000, 30

# Comparisons grow faster than data size, so even a group that fits one tile is split into a few strips.
FEW_STRIPS, MEMBERS_PER_CUT = 4, 400


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH tuning parameters for near-duplicate detection.

    Texts are split into words on ASCII whitespace, and A-Z is lowercased.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity between two shingle sets.
        miss_rate: Maximum probability that a pair exactly at the threshold shares no bucket.
        half_key_hashes: MinHash values per half key; a table key has twice as many. Higher values
            cost more hashing, but keep texts that only share a passage in separate buckets.
        tile_shingles: Approximate number of shingles per tile side. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    half_key_hashes: int = 4
    tile_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.miss_rate > 0):
            raise ValueError("threshold must be in (0, 1] and miss_rate above 0")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def half_keys(self) -> int:
        """The minimum half-key count for near-duplicates to share at least two, within `miss_rate`."""
        match_prob = self.threshold**self.half_key_hashes
        return next(
            n_keys
            for n_keys in count(2)
            if (1 - match_prob) ** (n_keys - 1) * (1 - match_prob + n_keys * match_prob)
            <= self.miss_rate
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and `kept` is true for that id.
    Null texts and texts without words have no edges. Neither does a row with a null id: it has a
    null component and is kept. Rows that share an id are treated as one document with the edges of
    all its texts. Other columns are ignored.
    """
    labelled = _find_components(docs, similarity)
    return labelled.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, unchanged.

    Kept rows are also deduplicated by id and text.
    """
    duplicates = (
        _find_components(docs, similarity).groupBy(*DOCUMENT_KEY, "kept").count()
    )
    duplicates = materialize(
        duplicates.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    unique_docs = join_documents(docs, duplicates, "left_anti")
    if duplicates.filter("kept").isEmpty():
        return unique_docs.select("document.*")
    repeated_docs = join_documents(docs, duplicates.filter("kept"), "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(list(DOCUMENT_KEY))).select(
        "document.*"
    )


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    texts = docs.select(*document_key(), F.col("text").cast("binary"))
    sketches = materialize(
        map_rows(texts, partial(_compute_sketches, similarity), SKETCH_SCHEMA)
    )

    # Link documents with identical shingle sets directly; only the smallest id proceeds to LSH.
    eligible = sketches.dropna(subset=["doc_id", "fingerprint"])
    id_bounds = F.min("doc_id").alias("parent"), F.max("doc_id").alias("last")
    canonical_ids = (
        eligible.groupBy("fingerprint")
        .agg(*id_bounds)
        .filter("parent < last")
        .drop("last")
    )
    eligible = lookup_join(
        eligible, materialize(canonical_ids), ["fingerprint"], "left"
    )
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("parent"), F.lit(False))
    exact_edges = eligible.filter(is_duplicate).select(
        F.col("doc_id").alias("node"), "parent"
    )

    members = materialize(_build_candidate_groups(eligible.filter(~is_duplicate)))
    comparisons = _compare_with_pivots(members, docs, similarity)
    comparisons = materialize(
        comparisons.withColumn("member", F.monotonically_increasing_id())
    )
    forest = to_star_forest(
        exact_edges.union(comparisons.select("node", "parent").dropna())
    )
    large_group_members = comparisons.drop("parent").dropna(subset=["pivot"])
    if not large_group_members.isEmpty():
        candidates = _prune_isolated_members(large_group_members, similarity)
        forest = to_star_forest(
            forest.union(_link_unmatched_members(candidates, forest, similarity))
        )

    labelled = salted_join(
        sketches, forest.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return labelled.withColumns(
        {
            "component_id": F.coalesce("parent", "doc_id"),
            "kept": F.col("parent").isNull(),
        }
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return each document and its `load` once per distinct `pivot` of its shared buckets."""
    load = (F.col("n_shingles") + TEXT_LOAD).alias("load")
    half_keys = sketches.select(*DOCUMENT_KEY, load, F.explode("halves").alias("half"))
    # A unique half key cannot be part of a shared bucket key, so this filters out most documents.
    shared_half_keys = materialize(
        half_keys.groupBy("half").count().filter(F.col("count") > 1)
    )
    candidates = (
        lookup_join(half_keys, shared_half_keys, ["half"])
        .groupBy(*DOCUMENT_KEY, "load")
        .agg(F.collect_set("half").alias("halves"), F.sum("count").alias("centrality"))
        .filter(F.size("halves") > 1)
    )
    bucket_keys = (
        materialize(candidates)
        .withColumn("left", F.explode("halves"))
        .withColumn("right", F.explode("halves"))
        .filter(F.col("left") < F.col("right"))
        .select(
            F.xxhash64("left", "right").alias("key"),
            *DOCUMENT_KEY,
            "load",
            "centrality",
        )
    )
    pivot = F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("pivot")
    buckets = bucket_keys.groupBy("key").agg(pivot, F.count("*").alias("size"))
    shared_buckets = materialize(
        buckets.filter(F.col("size") > 1).select("key", "pivot")
    )
    return (
        lookup_join(bucket_keys, shared_buckets, ["key"])
        .select("pivot", *DOCUMENT_KEY, "load")
        .distinct()
    )


def _num_strips(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return the number of strips (tile sides) needed for the members matching `condition`."""
    load = F.zeroifnull(F.sum(F.when(condition, F.col("load"))))
    n_members = F.count_if(condition)
    min_strips = F.least(n_members / MEMBERS_PER_CUT, F.lit(FEW_STRIPS))
    return F.least(
        F.ceil(F.greatest(load / similarity.tile_shingles, min_strips)), n_members
    ).cast("int")


def _compare_with_pivots(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Hash-partition each group into strips, replicate the pivot to all, and compare within each."""
    strip_counts = members.groupBy("pivot").agg(
        _num_strips(F.lit(True), similarity).alias("strips")
    )
    joined = lookup_join(
        members,
        materialize(strip_counts.filter(F.col("strips") > 1)),
        ["pivot"],
        "left",
    )
    n_strips = F.coalesce("strips", F.lit(1))
    is_pivot = F.col("doc_id") == F.col("pivot")
    member_strip = F.array(F.pmod(F.hash(*DOCUMENT_KEY), n_strips))
    strip = F.explode(
        F.when(is_pivot, F.sequence(F.lit(0), n_strips - 1)).otherwise(member_strip)
    )
    assignments = joined.select(
        "pivot", strip.alias("strip"), (n_strips > 1).alias("large"), *DOCUMENT_KEY
    )

    text = F.col("document.text").cast("binary").alias("text")
    texts = join_documents(docs, materialize(assignments), "inner").select(
        *assignments.columns, text
    )
    tiles = _repartition_and_sort(texts, ["pivot", "strip"], ~is_pivot, "text_hash")
    return map_rows(tiles, partial(_compare_texts, similarity), COMPARISON_SCHEMA)


def _prune_isolated_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that differ too much from the rest of their group to meet the threshold.

    This eliminates the many texts that only share a common passage, without pairwise comparison.
    It does not affect results, and is skipped for groups where comparing is cheaper than counting.
    """
    group_loads = members.groupBy("pivot").agg(
        F.sum(F.size("difference")).alias("load")
    )
    large_groups = materialize(
        group_loads.filter(F.col("load") > FEW_STRIPS * similarity.tile_shingles)
    )
    if large_groups.isEmpty():
        return members
    shingles = lookup_join(members, large_groups, ["pivot"]).withColumn(
        "shingle", F.explode("difference")
    )
    shingle_counts = shingles.groupBy("pivot", "shingle").agg(
        F.count("*").alias("holders"),
        F.min("member").alias("member"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        shingle_counts.filter(F.col("holders") == 1).groupBy("member", "size").count()
    )
    max_ratio = 1 / similarity.exact_threshold - 1
    isolated = unique_counts.filter(
        F.col("count") * max_ratio.denominator > F.col("size") * max_ratio.numerator
    )
    return materialize(members.join(isolated, "member", "left_anti"))


def _link_unmatched_members(
    members: DataFrame, forest: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each member outside its pivot's component with the rest of its group, tile by tile."""
    for join_key, label_col in (("node", "component"), ("pivot", "home")):
        labelled = lookup_join(
            members, forest.toDF(join_key, label_col), [join_key], "left"
        )
        members = labelled.withColumn(label_col, F.coalesce(label_col, join_key))
    is_unmatched = F.col("component") != F.col("home")
    n_rows = F.col("rows")
    n_cols = F.col("columns")
    members = materialize(
        members.withColumn("load", F.size("difference") + DIFFERENCE_LOAD)
    )
    grid_shapes = members.groupBy("pivot").agg(
        _num_strips(is_unmatched, similarity).alias("rows"),
        _num_strips(~is_unmatched, similarity).alias("columns"),
    )
    joined = lookup_join(
        members, materialize(grid_shapes.filter(n_rows > 0)), ["pivot"]
    )

    node_hash = F.hash("node")
    member_strip = F.when(is_unmatched, F.pmod(node_hash, n_rows)).otherwise(
        n_rows + F.pmod(node_hash, n_cols)
    )
    other_strips = F.sequence(
        F.lit(0), F.when(is_unmatched, n_rows + n_cols).otherwise(n_rows) - 1
    )
    assignments = joined.withColumn("other", F.explode(other_strips)).withColumns(
        {
            "row": F.least(member_strip, "other"),
            "column": F.greatest(member_strip, "other"),
        }
    )
    tile_key = ["pivot", "row", "column"]
    tiles = _repartition_and_sort(assignments, tile_key, is_unmatched).select(
        *tile_key, "component", "size", "difference"
    )
    return map_rows(
        tiles, partial(_compare_members, similarity), "node bigint, parent bigint"
    )


def _repartition_and_sort(
    rows: DataFrame, tile_key: list[str], *sort_cols: Column | str
) -> DataFrame:
    # Set the partition count explicitly, since cost depends on comparisons rather than data size.
    return rows.repartition(
        get_shuffle_partitions(rows), *tile_key
    ).sortWithinPartitions(*tile_key, *sort_cols)


def _compute_sketches(
    similarity: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    hasher = HalfKeyHasher(
        similarity.half_keys, similarity.half_key_hashes, similarity.seed
    )
    for doc_id, text_hash, text in rows:
        shingles = shingle_set(text, similarity.shingle_words)
        if len(shingles):
            fingerprint = xxhash.xxh3_128_digest(shingles)
            yield doc_id, text_hash, len(shingles), fingerprint, hasher.of(shingles)
        else:
            yield doc_id, text_hash, 0, None, None


def _compare_texts(
    similarity: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for (pivot, _, is_large), tile in groupby(rows, key=lambda row: row[:3]):
        shingles_by_doc = {
            (doc_id, text_hash): shingle_set(text, similarity.shingle_words)
            for *_, doc_id, text_hash, text in tile
        }
        members = build_members(
            [doc_id for doc_id, _ in shingles_by_doc], list(shingles_by_doc.values())
        )
        for edge in spanning_links(members, similarity.exact_threshold):
            yield *edge, None, None, None
        for doc_id, size, difference in members if is_large else ():
            yield doc_id, None, pivot, size, difference.view(np.int64)


def _compare_members(
    similarity: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    for _, tile in groupby(rows, key=lambda row: row[:3]):
        members = [Member(*row[3:5], np.array(row[5], np.int64)) for row in tile]
        yield from spanning_links(members, similarity.exact_threshold)
