"""Distributed union-find over an edge list, using only joins and aggregations.

Each round attaches every root to its smallest neighbouring root, compresses paths by pointer
jumping, and relabels the edges with the new roots. The number of trees at least halves every two
rounds, and no component is ever collected onto a single node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import checkpoint_to_scratch
from wardflow.sources.workspace import delete_scratch_tables

_EDGES_PER_TASK = 250_000


def with_root(
    df: DataFrame, roots: DataFrame, vertex_col: str, output_col: str
) -> DataFrame:
    """Set `output_col` to the root of `vertex_col`. A vertex not in `roots` is its own root."""
    joined = df.join(roots.toDF(vertex_col, "found_root"), vertex_col, "left")
    return joined.withColumn(output_col, F.coalesce("found_root", vertex_col)).drop(
        "found_root"
    )


def _compress_paths(parents: DataFrame, n_partitions: int) -> DataFrame:
    """Point each `vertex` of a forest at the `root` of its tree, halving path lengths each pass."""
    forest = checkpoint_to_scratch(parents.coalesce(n_partitions), "forest")
    while True:
        pointers = forest.select("vertex", "root")
        compressed = with_root(pointers, pointers, "root", "next").selectExpr(
            "vertex", "next AS root", "next != root AS moved"
        )
        prev_forest = forest
        forest = checkpoint_to_scratch(compressed.coalesce(n_partitions), "forest")
        delete_scratch_tables(prev_forest)
        if forest.filter("moved").isEmpty():
            return forest.drop("moved")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `vertex` of a two-column edge list to `root`, the smallest vertex in its component.

    The result is checkpointed and omits the roots themselves. Vertices may have any orderable type.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    canonical_edges = checkpoint_to_scratch(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS vertex", "least(a, b) AS root"
        ).distinct(),
        "links",
    )
    n_edges = canonical_edges.count()
    if not n_edges:
        return canonical_edges.limit(0)
    parents = canonical_edges.groupBy("vertex").agg(F.min("root").alias("root"))
    roots = add_edges(
        _compress_paths(parents, n_edges // _EDGES_PER_TASK + 1), canonical_edges
    )
    delete_scratch_tables(canonical_edges)
    return roots


def add_edges(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the result of `find_connected_components` updated with additional edges."""
    root_edges = with_root(
        with_root(edges.toDF("a", "b"), roots, "a", "a"), roots, "b", "b"
    )
    merged = find_connected_components(root_edges)
    if merged.isEmpty():
        return roots
    return checkpoint_to_scratch(
        merged.unionByName(with_root(roots, merged, "root", "root")), "roots"
    )
