"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration maps every vertex to the one with the smallest hash among itself and its neighbours.
This shrinks the graph by a constant factor, so even a long chain needs only O(log n) iterations,
each on fewer edges than the last. No component is ever collected on a single node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import skew_join
from wardflow.sources.workspace import materialize, delete_scratch_tables


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each vertex's representative. IDs are single longs, so their hashes never collide."""
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS vertex",
            f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS choice",
        )
        .groupBy("vertex")
        .agg(F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("a", "leader_a"), "a")
        .join(representatives.toDF("b", "leader_b"), "b")
        .filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def find_component_representatives(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Map each `vertex` in a two-column edge list to its component's representative (`leader`)."""
    edges = materialize(edges.toDF("a", "b"), "edges")
    if edges.isEmpty():
        return edges.toDF("vertex", "leader").limit(0)
    representatives = materialize(_choose_representatives(edges, seed), "leaders")
    roots = find_component_representatives(
        _contract_edges(edges, representatives), seed + 1
    ).toDF("leader", "final")
    delete_scratch_tables(edges)
    return representatives.join(roots, "leader", "left").selectExpr(
        "vertex", "coalesce(final, leader) AS leader"
    )


def assign_connected_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each member's `group_id` (the smallest subject ID in its component) and `group_size`.

    `members` maps each `subject_id` to a `vertex`; several subjects may share a vertex.
    """
    assignments = materialize(
        members.join(
            find_component_representatives(edges), "vertex", "left"
        ).selectExpr("subject_id", "coalesce(leader, vertex) AS leader"),
        "groups",
    )
    groups = assignments.groupBy("leader").agg(
        F.min("subject_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(assignments, groups, "leader").drop("leader")
