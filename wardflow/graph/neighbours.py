"""Approximate nearest neighbours for every patient, with cost linear in the number of edges.

Patients are blocked by code and sorted by a MinHash of their other rare codes, so those who share
several codes sort close together (the sorted-neighbourhood method; Hernandez and Stolfo, 1995).
Exact similarity is computed between each patient and the next few in the block. A close neighbour
shares many codes and so has many independent chances to become a candidate, while even the most
frequent code costs no more per patient than a rare one.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.graph.code_sets import with_similarity
from wardflow.session import spread
from wardflow.sources.workspace import materialize

_SKETCH_LENGTH = 2
_SORT_COLUMNS = ("sketch", "lot", "subject_id")


def _links_with_minhashes(code_sets: DataFrame) -> DataFrame:
    """Return a row per patient and code, with a MinHash of the rarer half of their other codes."""
    other_tokens_expr = (
        "array_remove(slice(tokens, 1, int(size(tokens) / 2) + 1), token)"
    )
    hashes_expr = (
        f"sort_array(transform({other_tokens_expr}, other -> hash(token, other)))"
    )
    return (
        spread(code_sets, "subject_id")
        .selectExpr("*", "explode(tokens) AS token")
        .selectExpr(
            "subject_id",
            "token",
            f"slice({hashes_expr}, 1, {_SKETCH_LENGTH}) AS sketch",
        )
    )


def _pair_with_next_rows(
    df: DataFrame, partition_cols: list[str], reach: int
) -> DataFrame:
    """Pair each row with the next `reach` rows in its window partition, as the struct `other`."""
    window = Window.partitionBy(*partition_cols).orderBy(*_SORT_COLUMNS)
    other = F.struct("subject_id", "part")
    next_rows = F.array(
        *(F.lead(other, offset + 1).over(window) for offset in range(reach))
    )
    pairs = df.withColumn("followers", next_rows).withColumn(
        "other", F.explode("followers")
    )
    return pairs.filter("other IS NOT NULL").select("subject_id", "part", "other")


def _candidate_pairs(edges: DataFrame, reach: int) -> DataFrame:
    """Return distinct pairs of patients at most `reach` rows apart in any code's sorted block.

    Rows are range-partitioned, so a frequent code's block spans many partitions. A second, smaller
    pass over the first and last rows of each partition finds the pairs that cross a boundary, so
    the result does not depend on the partition boundaries.
    """
    df = edges.withColumn("lot", F.hash("token", "subject_id"))
    df = df.repartitionByRange("token", *_SORT_COLUMNS).withColumn(
        "part", F.spark_partition_id()
    )
    blocks = materialize(df, "lines")
    window = Window.partitionBy("token", "part").orderBy(*_SORT_COLUMNS)
    is_inner = F.isnotnull(
        F.lag("part", reach).over(window) + F.lead("part", reach).over(window)
    )
    boundary_rows = blocks.withColumn("is_inner", is_inner).filter("NOT is_inner")
    return (
        _pair_with_next_rows(blocks, ["token", "part"], reach)
        .union(
            _pair_with_next_rows(boundary_rows, ["token"], reach).filter(
                "part != other.part"
            )
        )
        .selectExpr(
            "least(subject_id, other.subject_id) AS subject_a",
            "greatest(subject_id, other.subject_id) AS subject_b",
        )
        .distinct()
    )


def find_nearest_neighbours(
    code_sets: DataFrame, k: int = 10, candidate_factor: int = 3
) -> DataFrame:
    """Return up to k neighbours per patient: `subject_id`, `position`, `neighbour_id`, `similarity`.

    Similarities are exact, but true neighbours may be missed. Each patient is compared with about
    `candidate_factor * k` candidates across all their codes; a higher factor improves recall.
    """
    # Use the harmonic mean so that a few huge sets do not leave small sets with too few candidates.
    harmonic_mean_expr = "coalesce(1 / avg(1 / size(tokens)), 1)"
    (mean_size,) = code_sets.selectExpr(harmonic_mean_expr).first()
    candidates = _candidate_pairs(
        _links_with_minhashes(code_sets), reach=ceil(candidate_factor * k / mean_size)
    )

    directions_expr = "stack(2, subject_a, subject_b, subject_b, subject_a) AS (subject_id, neighbour_id)"
    rank_window = Window.partitionBy("subject_id").orderBy(
        F.desc("similarity"), "neighbour_id"
    )
    return (
        with_similarity(candidates, code_sets)
        .selectExpr(directions_expr, "similarity")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= k)
        .select("subject_id", "position", "neighbour_id", "similarity")
    )
