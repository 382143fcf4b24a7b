"""Distributed connected components using hooking, pointer jumping and contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from wickwork.llm.documents import checkpoint_to_storage
from wickwork.operators.lookup import lookup


def find_connected_components(
    edges: DataFrame, known_roots: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id reachable over ``edges`` (``low``, ``high``).

    Nodes that are their own root are omitted. Pass an earlier result as ``known_roots`` to extend it incrementally.
    Each iteration hooks every node to its smallest neighbour with a lower id, then contracts the resulting trees to
    their roots. Any two iterations halve the number of nodes that still have edges.
    """
    roots = (
        edges.selectExpr("high AS node", "low AS root").limit(0)
        if known_roots is None
        else known_roots
    )
    while True:
        if known_roots is not None:
            contracted = with_root(
                with_root(edges, known_roots, "low", "low"), known_roots, "high", "high"
            ).filter("low != high")
            edges = checkpoint_to_storage(contracted.select("low", "high"), "links")
        if edges.isEmpty():
            return roots
        hooks = edges.groupBy(greatest("low", "high").alias("node")).agg(
            F.min(least("low", "high")).alias("root")
        )
        known_roots = _compress_paths(checkpoint_to_storage(hooks, "hooks"))
        roots = checkpoint_to_storage(
            with_root(roots, known_roots, "root", "root").unionByName(known_roots),
            "roots",
        )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col``. Nodes missing from ``roots`` are their own root."""
    joined = lookup(
        df,
        roots.select(col("node").alias(node_col), col("root").alias("_root")),
        [node_col],
        "left",
    )
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at the root of its tree. Each pointer-jumping pass halves the tree depth."""
    while True:
        grandparents = checkpoint_to_storage(
            with_root(forest, forest, "root", "above"), "jumps"
        )
        forest = grandparents.select("node", col("above").alias("root"))
        if grandparents.filter("above != root").isEmpty():
            return forest
