"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
roughly halves path lengths, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.scratch import materialize

# Number of salt buckets: one node's edges are distributed across up to this many tasks.
_SALTS = 256


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from edges with ``node`` > ``parent``.

    Returns one row per non-root node, with ``parent`` set to the root (the component's minimum).
    """
    edges = materialize(edges.select("node", "parent").distinct(), "edges")
    while not _are_stars(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's lowest parent, if there is one."""
    joined = _with_lowest_parent(edges, of="parent")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's lowest parent, and link its other parents to that one."""
    joined = _with_lowest_parent(edges, of="node")
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("parent")).distinct()


def _with_lowest_parent(edges: DataFrame, of: str) -> DataFrame:
    """Add ``lowest``, the lowest parent of the endpoint in column ``of``, using a salted join.

    Lookup rows are replicated only for the salts in use, so only high-degree nodes add overhead.
    """
    salt = F.pmod(F.hash("node", "parent"), F.lit(_SALTS))
    salted_edges = edges.withColumns({"end": F.col(of), "salt": salt})
    parents_and_salts = salted_edges.selectExpr(
        "stack(2, node, parent, NULL, end, NULL, salt) AS (end, parent, salt)"
    )
    parent_lookup = (
        parents_and_salts.groupBy("end")
        .agg(F.min("parent").alias("lowest"), F.collect_set("salt").alias("salts"))
        .dropna(subset="lowest")
        .select("end", F.explode("salts").alias("salt"), "lowest")
    )
    return salted_edges.join(parent_lookup, ["end", "salt"], "left")


def _are_stars(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (end, has_parent)"
    )
    degrees = endpoints.groupBy("end").agg(
        F.bool_or("has_parent").alias("has_parent"), F.count("*").alias("edges")
    )
    return degrees.filter(F.col("has_parent") & (F.col("edges") > 1)).isEmpty()
