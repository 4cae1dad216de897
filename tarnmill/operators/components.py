"""Connected components using the alternating star operations of Kiveris et al. (SoCC 2014).

The number of iterations is logarithmic in the length of the longest chain. No step collects a
node's neighbours: each consists of a min aggregation, combined map-side, and a splittable join.
Between iterations, every task also contracts its local edges, which speeds up convergence.
"""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.operators import edge_chunks
from tarnmill.operators.columns import prepend_key_hash
from tarnmill.operators.joins import lookup_join, salted_join
from tarnmill.workspace import materialize

cloudpickle.register_pickle_by_value(edge_chunks)


def find_connected_components(
    df: DataFrame, node_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Group the nodes that are transitively connected by equal values in `link_cols`.

    Returns one row per node, with its component's minimum node (`least`) and size (`members`).
    """
    links_df = df.select(F.col(node_col).alias("node"), *link_cols)
    parents_df = (
        links_df.groupBy(*prepend_key_hash(*link_cols))
        .agg(F.min("node").alias("parent"), F.max("node").alias("last"))
        .filter(F.col("parent") != F.col("last"))
        .select(*link_cols, "parent")
    )
    star_edges = to_star_forest(
        lookup_join(links_df, materialize(parents_df), link_cols)
    )

    component_sizes = star_edges.groupBy(F.col("parent").alias("least")).agg(
        (F.count("*") + 1).alias("members")
    )
    nodes = links_df.select("node").distinct().join(star_edges, "node", "left")
    labelled_df = nodes.select("node", F.coalesce("parent", "node")).toDF(
        node_col, "least"
    )
    return salted_join(labelled_df, component_sizes, ["least"], "left").fillna(
        {"members": 1}
    )


def to_star_forest(edges: DataFrame) -> DataFrame:
    """Rewrite edges from `node` to a smaller `parent` until each points to its component minimum."""
    while True:
        distinct_edges = (
            edges.select("node", "parent")
            .filter(F.col("node") != F.col("parent"))
            .distinct()
        )
        edges = materialize(
            distinct_edges.mapInArrow(edge_chunks.collapse, distinct_edges.schema)
        )
        if _is_star_forest(edges):
            return edges
        edges = _link_to_grandparent(_link_to_min_parent(edges))


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Link each node, and all its other parents, to its minimum parent."""
    joined_df = salted_join(edges, _get_min_parents(edges, "node"), ["node"])
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(child.alias("node"), F.col("least").alias("parent"))


def _link_to_grandparent(edges: DataFrame) -> DataFrame:
    """Link each node to its parent's minimum parent, if there is one."""
    joined_df = salted_join(
        edges, _get_min_parents(edges, "parent"), ["parent"], "left"
    )
    return joined_df.select("node", F.coalesce("least", "parent").alias("parent"))


def _get_min_parents(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(node_alias)).agg(
        F.min("parent").alias("least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.max("has_parent").alias("is_leaf")
    )
    return degrees.filter(F.col("is_leaf") & (F.col("edges") > 1)).isEmpty()
