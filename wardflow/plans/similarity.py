"""Patient graph and similarity jobs.

A patient's codes are their distinct diagnoses, drugs and lab items. Patients are compared by the
Jaccard similarity of their code sets: the intersection size divided by the union size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.graph import overlap, property_graph, random_walk, similarity_join
from wardflow.graph.affinities import minhash_affinity
from wardflow.graph.clustering import cluster_pairs, cluster_patients
from wardflow.graph.code_sets import CodeSets, build_code_sets
from wardflow.graph.components import assign_connected_groups
from wardflow.graph.neighbours import find_nearest_neighbours
from wardflow.operators.comorbidity import with_comorbidity_flags
from wardflow.operators.series import of_subjects
from wardflow.presets import COMORBIDITIES
from wardflow.sources.tables import TableLoader, parquet_tables
from wardflow.sources.workspace import materialize


def _load_coded_events(load_table: TableLoader) -> DataFrame:
    return property_graph.coded_events(
        *map(load_table, ("diagnoses_icd", "medications", "labevents"))
    )


def _load_patient_events(load_table: TableLoader) -> DataFrame:
    return of_subjects(_load_coded_events(load_table), load_table("patients"))


def _load_patient_codes(load_table: TableLoader) -> DataFrame:
    """Load each known patient's distinct codes, deduplicating before the join to avoid skew."""
    return of_subjects(
        _load_coded_events(load_table).distinct(), load_table("patients")
    )


def _load_code_sets(load_table: TableLoader) -> CodeSets:
    return build_code_sets(_load_coded_events(load_table), load_table("patients"))


def _get_min_subject_id(df: DataFrame) -> int | None:
    return df.agg(F.min("subject_id")).first()[0]


def _rank_top_k(
    source_id: int | None, scored: DataFrame, score: str, k: int
) -> DataFrame:
    source_col = F.lit(source_id).cast("long")
    top_k = overlap.top_ranked(
        scored.filter(F.col("subject_id") != source_col), score, k
    )
    return top_k.select(source_col.alias("source_id"), "*")


def latest_event_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest diagnosis, medication or lab event per patient and code."""
    load_table = parquet_tables(spark, data_dir)
    sources = map(
        load_table, ("diagnoses_icd", "admissions", "medications", "labevents")
    )
    return of_subjects(
        property_graph.get_latest_events(*sources), load_table("patients")
    )


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph vertices: every patient and every code linked to a patient."""
    load_table = parquet_tables(spark, data_dir)
    return property_graph.build_vertices(
        load_table("patients"), _load_patient_codes(load_table)
    )


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bidirectional patient-code edges, each with its latest event."""
    return property_graph.build_edges(latest_event_per_code(spark, data_dir))


def code_degree_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count per code to identify high-degree vertices."""
    return property_graph.estimate_code_degrees(
        _load_patient_events(parquet_tables(spark, data_dir))
    )


def jaccard_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of each readmission's diagnoses to the prior admission's."""
    load_table = parquet_tables(spark, data_dir)
    return overlap.readmission_overlap(
        load_table("admissions"), load_table("diagnoses_icd")
    )


def jaccard_top_k(
    spark: SparkSession, data_dir: str, source_id: int | None = None, k: int = 10
) -> DataFrame:
    """Rank the k patients most similar to `source_id` (default: lowest patient ID with a code)."""
    load_table = parquet_tables(spark, data_dir)
    if source_id is None:
        subjects_with_codes = (
            _load_coded_events(load_table).select("subject_id").distinct()
        )
        source_id = _get_min_subject_id(
            of_subjects(subjects_with_codes, load_table("patients"))
        )
    scored = overlap.similarity_to(
        source_id, _load_coded_events(load_table), load_table("patients")
    )
    return _rank_top_k(source_id, scored, "similarity", k)


def jaccard_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity of all patient pairs that share a code. Output size is quadratic."""
    return overlap.overlapping_pairs(
        _load_code_sets(parquet_tables(spark, data_dir)).sets
    )


def jaccard_similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find all patient pairs at or above `threshold` using an exact similarity join."""
    sets = _load_code_sets(parquet_tables(spark, data_dir)).sets
    return similarity_join.similar_pairs(sets, threshold)


def jaccard_pairs_approx(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, miss_rate: float = 0.05
) -> DataFrame:
    """Find similar pairs at lower cost, missing each with probability at most `miss_rate`."""
    sets = _load_code_sets(parquet_tables(spark, data_dir)).sets
    return similarity_join.similar_pairs(sets, threshold, miss_rate).drop("n_shared")


def patient_neighbours_approx(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find each patient's approximate k nearest neighbours without scoring all pairs."""
    return find_nearest_neighbours(
        _load_code_sets(parquet_tables(spark, data_dir)).sets, k
    )


def similar_patient_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Group patients by connected component of the similarity graph."""
    load_table = parquet_tables(spark, data_dir)
    sets = _load_code_sets(load_table).sets
    distinct_sets = similarity_join.distinct_sets(sets)
    edges = similarity_join.similar_sets(distinct_sets, threshold).select(
        "subject_a", "subject_b"
    )
    patient_vertices = (
        load_table("patients")
        .join(
            similarity_join.with_representative(sets, distinct_sets),
            "subject_id",
            "left",
        )
        .selectExpr("subject_id", "coalesce(representative, subject_id) AS vertex")
    )
    return assign_connected_groups(patient_vertices, edges)


def pic_clusters(
    spark: SparkSession, data_dir: str, k: int = 3, rounds: int = 3
) -> DataFrame:
    """Assign patients to k clusters using power iteration clustering on their similarities.

    Similarities are exact, so runtime is quadratic in the number of distinct code sets.
    """
    return cluster_patients(
        _load_code_sets(parquet_tables(spark, data_dir)).sets, k, rounds
    )


def pic_clusters_approx(
    spark: SparkSession, data_dir: str, k: int = 3, rounds: int = 3
) -> DataFrame:
    """Cluster a large population in linear time using MinHash similarity estimates.

    Patients with zero estimated similarity to all other patients are omitted.
    """
    sets = _load_code_sets(parquet_tables(spark, data_dir)).sets
    return cluster_patients(sets, k, rounds, minhash_affinity)


def similarity_table_clusters(
    spark: SparkSession,
    data_dir: str,
    pairs_dir: str | None = None,
    k: int = 3,
    rounds: int = 10,
    seed: int | None = None,
) -> DataFrame:
    """Assign the IDs in a stored similarity table to k clusters using power iteration clustering.

    `pairs_dir` is a Parquet table whose first two columns are IDs and whose last is their
    similarity. It defaults to the result of `jaccard_similar_pairs` on `data_dir`. Each ID is
    initialized from its total similarity (weighted degree), or randomly if `seed` is set.
    """
    if pairs_dir:
        pairs = spark.read.parquet(pairs_dir)
    else:
        pairs = materialize(jaccard_similar_pairs(spark, data_dir), "similar-pairs")
    return cluster_pairs(pairs.select(pairs[0], pairs[1], pairs[-1]), k, rounds, seed)


def random_walk_top_k(
    spark: SparkSession, data_dir: str, source_id: int | None = None, k: int = 10
) -> DataFrame:
    """Rank the top k patients by a ten-step random walk with restart from a source patient."""
    code_sets = _load_code_sets(parquet_tables(spark, data_dir))
    if source_id is None:
        source_id = _get_min_subject_id(code_sets.sets)
    scored = random_walk.walk_scores(
        code_sets, code_sets.sets.filter(F.col("subject_id") == source_id)
    )
    return _rank_top_k(source_id, scored.filter("score > 0"), "score", k)


def random_walk_from_list(
    spark: SparkSession, data_dir: str, condition: str = "mets"
) -> DataFrame:
    """Score each patient's proximity to those with `condition` using a converged random walk."""
    load_table = parquet_tables(spark, data_dir)
    flagged = with_comorbidity_flags(
        load_table("patients").select("subject_id"),
        load_table("diagnoses_icd"),
        {"listed": COMORBIDITIES[condition]},
    ).selectExpr("subject_id", "listed = 1 AS is_source")
    patients = materialize(flagged, "walk-patients")
    scored = random_walk.compute_stationary_scores(
        _load_code_sets(load_table), patients.filter("is_source")
    )
    return patients.join(scored, "subject_id", "left").fillna(0.0, "score")
