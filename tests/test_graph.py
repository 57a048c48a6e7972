"""Test the patient graph and similarity measures on hand-built graphs and against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    time_at,
    make_df,
    rows_of,
    run_named_query,
    write_tables,
)
from wardflow.graph import random_walk
from wardflow.graph.components import assign_connected_groups
from wardflow.graph.neighbours import find_nearest_neighbours
from wardflow.plans import similarity
from wardflow.session import temporary_settings

NESTED_CODE_SETS = {1: "abc", 2: "ab", 3: "a"}


def write_graph_tables(data_dir, codes) -> str:
    return write_tables(
        data_dir,
        patients=[{"subject_id": subject} for subject in codes],
        diagnoses_icd=[
            (subject, 1, 1, code) for subject in codes for code in codes[subject]
        ],
    )


def make_code_sets_df(spark, code_sets):
    rows = [(subject, sorted(tokens)) for subject, tokens in code_sets.items()]
    return make_df(spark, "subject_id bigint, tokens array<bigint>", rows)


def read_code_sets(data_dir) -> dict[int, set]:
    code_sets = defaultdict(set)
    for subject, code in rows_of(
        run_named_query(data_dir, "patient_links"), "subject_id", "code"
    ):
        code_sets[subject].add(code)
    return code_sets


def pairwise_jaccard(sets) -> dict[tuple[int, int], float]:
    pairs = combinations(sorted(sets), 2)
    return {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs}


@pytest.fixture(scope="module")
def families() -> dict[int, set]:
    """Code sets of 1 to 300 codes sampled from shared base sets, plus many identical sets."""
    rng = random.Random(0)
    code_sets = [{0, 1, 2}] * 30
    for size in [1, 2, 3, 4, 6, 9, 15, 17, 30, 33, 60, 70, 130, 300] * 3:
        base_codes = rng.sample(range(600), size)
        code_sets += [
            set(rng.sample(base_codes, rng.randint(-(-size // 3), size)))
            for _ in range(14)
        ]
    rng.shuffle(code_sets)
    return dict(enumerate(code_sets, -5))


def test_edges_are_bidirectional_and_use_latest_event_per_patient(spark, tmp_path):
    labs = [
        (1, 1, None, 7, time_at(3), "new"),
        (2, 1, None, 7, time_at(1), "old"),
        (3, -2, None, 7, None, "x"),
    ]
    data_dir = write_tables(
        tmp_path,
        patients=[{"subject_id": subject} for subject in (1, -2, 7)],
        labevents=labs,
        medications=[(1, time_at(0), "7"), (99, time_at(0), "of a stranger")],
    )
    assert rows_of(
        similarity.graph_vertices(spark, data_dir), "kind", "vertex_key"
    ) == [
        ("lab", "7"),
        ("medication", "7"),
        ("patient", "-2"),
        ("patient", "1"),
        ("patient", "7"),
    ]
    assert rows_of(similarity.graph_edges(spark, data_dir)) == [
        ("lab", "7", "patient", "-2", None, "x"),
        ("lab", "7", "patient", "1", time_at(3), "new"),
        ("medication", "7", "patient", "1", time_at(0), None),
        ("patient", "-2", "lab", "7", None, "x"),
        ("patient", "1", "lab", "7", time_at(3), "new"),
        ("patient", "1", "medication", "7", time_at(0), None),
    ]


@pytest.mark.parametrize(
    ("source", "by_overlap", "by_walk"),
    [(1, [2, 3], [2, 3]), (2, [1, 3], [1, 3]), (3, [2, 1], [1, 2])],
)
def test_rankings_on_nested_sets(spark, tmp_path, source, by_overlap, by_walk):
    data_dir = write_graph_tables(tmp_path, NESTED_CODE_SETS | {4: ""})

    def get_ranking(job):
        return [subject for _, _, subject, _ in rows_of(job(spark, data_dir, source))]

    assert get_ranking(similarity.jaccard_top_k) == [*by_overlap, 4]
    assert get_ranking(similarity.random_walk_top_k) == by_walk


def test_top_k_limits_to_ten_and_breaks_ties_by_id(spark, tmp_path):
    ranking = similarity.jaccard_top_k(
        spark, write_graph_tables(tmp_path, dict.fromkeys(range(15), "a")), 4
    )
    assert rows_of(ranking) == [
        (4, n, s, 1) for n, s in enumerate([0, 1, 2, 3, *range(5, 11)], 1)
    ]


def assert_neighbour_quality(actual, code_sets):
    similarities = pairwise_jaccard(code_sets)
    exact_scores = defaultdict(list)
    neighbours = defaultdict(list)
    for pair, score in similarities.items():
        for subject in pair:
            exact_scores[subject].append(score)
    for subject, rank, neighbour, score in rows_of(actual):
        assert (
            0 < score == similarities[min(subject, neighbour), max(subject, neighbour)]
        )
        neighbours[subject].append((-score, neighbour))
        assert rank == len(neighbours[subject]) <= 10
    assert all(entries == sorted(set(entries)) for entries in neighbours.values())
    optimal_total = sum(sum(sorted(scores)[-10:]) for scores in exact_scores.values())
    assert (
        -sum(score for entries in neighbours.values() for score, _ in entries)
        >= 0.9 * optimal_total
    )


def test_approx_neighbours_are_near_optimal(run_job, any_dir):
    actual = run_job(similarity.patient_neighbours_approx, any_dir).rows
    assert_neighbour_quality(actual, read_code_sets(any_dir))


def test_neighbours_are_unchanged_when_frequent_codes_span_partitions(spark, families):
    code_sets = {subject: codes | {1000, 1001} for subject, codes in families.items()}
    code_sets |= dict.fromkeys(range(1000, 1300), {1000, 1001})

    def compute_neighbours(n_partitions):
        settings = {
            "spark.sql.shuffle.partitions": str(n_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with temporary_settings(spark, settings):
            return find_nearest_neighbours(
                make_code_sets_df(spark, code_sets)
            ).toArrow()

    baseline = compute_neighbours(1)
    assert_neighbour_quality(baseline, code_sets)
    assert rows_of(compute_neighbours(60)) == rows_of(baseline)


def test_neighbours_are_independent_of_partitioning(spark, run_job, medium_dir):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    expected = rows_of(run_job(similarity.patient_neighbours_approx, medium_dir).rows)
    with temporary_settings(spark, settings):
        assert (
            rows_of(similarity.patient_neighbours_approx(spark, medium_dir)) == expected
        )


def reference_components(subjects, edges) -> list[tuple]:
    components = {subject: {subject} for subject in subjects}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (subject, min(members), len(members)) for subject, members in components.items()
    )


def test_connected_components_of_long_chain_and_star(spark):
    edges = [(n, n + 1) for n in range(400)] + [(700, n) for n in range(500, 700)]
    members_df = spark.range(800).selectExpr("id AS subject_id", "id AS vertex")
    components_df = assign_connected_groups(
        members_df, make_df(spark, "a bigint, b bigint", edges)
    )
    assert rows_of(components_df) == reference_components(range(800), edges)


def assert_stationary(actual, data_dir):
    code_sets = read_code_sets(data_dir)
    flags = rows_of(
        run_named_query(data_dir, "comorbidity_flags"), "subject_id", "mets"
    )
    codes = sorted(set().union(*code_sets.values()))
    adjacency = np.array(
        [[code in code_sets[s] for code in codes] for s, _ in flags], float
    )
    adjacency = adjacency.reshape(len(flags), len(codes))
    two_step_transition = (adjacency / adjacency.sum(0)) @ (
        adjacency.T / np.maximum(adjacency.sum(1), 1)
    )
    sources = np.array([flag for _, flag in flags], float)
    restart = 0.15 * sources / max(1, sources.sum())
    stationary_scores = np.linalg.solve(
        np.eye(len(flags)) - 0.85**2 * two_step_transition, restart
    )
    assert rows_of(actual) == [
        (subject, bool(flag), pytest.approx(score, rel=5e-4, abs=0))
        for (subject, flag), score in zip(flags, stationary_scores)
    ]


def test_random_walk_from_list_converges_to_stationary_scores(run_job, any_dir):
    assert_stationary(run_job(similarity.random_walk_from_list, any_dir).rows, any_dir)


def test_random_walk_converges_for_distant_vertices_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(random_walk, "MAX_BROADCAST_CODES", 0)
    chain = {n: [f"c{n}", f"c{n + 1}"] for n in range(1, 6)}
    data_dir = write_graph_tables(
        tmp_path, {0: ["199", "c1"], **chain, 8: ["apart"], 9: []}
    )
    assert_stationary(similarity.random_walk_from_list(spark, data_dir), data_dir)


def test_patients_with_identical_codes_share_a_cluster(spark, tmp_path):
    data_dir = write_graph_tables(tmp_path, NESTED_CODE_SETS | {4: "a", 5: "z", 6: ""})
    assignments = dict(rows_of(similarity.pic_clusters(spark, data_dir)))
    assert sorted(assignments) == [1, 2, 3, 4]
    assert assignments[3] == assignments[4]
    assert set(assignments.values()) == {0, 1, 2}


def assert_denser_within_than_across(actual, code_sets):
    assignments = dict(rows_of(actual))
    similarities = pairwise_jaccard(code_sets)
    connected_subjects = {
        subject for pair, score in similarities.items() if score for subject in pair
    }
    assert set(assignments) == connected_subjects
    assert set(assignments.values()) == {0, 1, 2}
    intra_cluster, inter_cluster = [], []
    for a, b in combinations(assignments, 2):
        (intra_cluster if assignments[a] == assignments[b] else inter_cluster).append(
            similarities[a, b]
        )
    assert np.mean(intra_cluster) > np.mean(inter_cluster)


def test_intra_cluster_similarity_exceeds_inter_cluster(run_job, filled_dir):
    actual = run_job(similarity.pic_clusters, filled_dir).rows
    assert_denser_within_than_across(actual, read_code_sets(filled_dir))


def test_large_cohort_is_clustered_by_exact_similarity(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    subjects, clusters = map(
        np.array, zip(*rows_of(similarity.pic_clusters(spark, data_dir)))
    )
    code_sets = read_code_sets(data_dir)
    rows_by_code = defaultdict(list)
    for row, subject in enumerate(subjects):
        for code in code_sets[subject]:
            rows_by_code[code].append(row)
    overlap = np.zeros((len(subjects),) * 2, np.int16)
    for rows in rows_by_code.values():
        overlap[np.ix_(rows, rows)] += 1
    affinity = overlap / (overlap.diagonal()[:, None] + overlap.diagonal() - overlap)
    np.fill_diagonal(affinity, 0)
    embedding = degrees = affinity.sum(1)
    for _ in range(3):
        embedding = affinity @ embedding / degrees
    assert np.count_nonzero(np.diff(clusters[np.argsort(embedding)])) == 2


def test_approx_intra_cluster_similarity_exceeds_inter_cluster(spark, medium_dir):
    actual = similarity.pic_clusters_approx(spark, medium_dir)
    assert_denser_within_than_across(actual, read_code_sets(medium_dir))


def random_small_graph(seed: int) -> list[set]:
    rng = random.Random(seed)
    return [set(rng.sample(range(6), rng.randint(2, 3))) for _ in range(5 + seed)]


def assert_nearest_centroid_assignment(actual, pairs):
    subjects, degrees, clusters = map(np.array, zip(*rows_of(actual)))
    assert set(subjects) == {subject for pair in pairs for subject in pair[:2]}
    affinity = np.zeros((len(subjects),) * 2)
    for *pair, weight in pairs:
        affinity[tuple(subjects.searchsorted(pair))] = weight
    affinity += affinity.T
    assert degrees == pytest.approx(affinity.sum(1))
    embedding = np.linalg.matrix_power(affinity / degrees[:, None], 10) @ degrees
    centroids = np.array(
        [embedding[clusters == cluster].mean() for cluster in range(3)]
    )
    assert (np.abs(embedding[:, None] - centroids).argmin(1) == clusters).all()


def test_any_stored_similarity_table_can_be_clustered(spark, tmp_path):
    def write_and_cluster(name, rows, **options):
        pq.write_table(
            make_arrow_table("x int, y bigint, weight double", rows), tmp_path / name
        )
        return similarity.similarity_table_clusters(
            spark, "", str(tmp_path / name), **options
        )

    pairs = [(2, 1, 0.5), (2, 3, 0.6), (4, 5, 0.9), (7, 6, 0.91), (8, 9, 1e6)]
    invalid_pairs = [
        (1, 1, 1.0),
        (None, 3, 1.0),
        (3, 4, 0.0),
        (10, 11, None),
        (1, 9, float("nan")),
    ]
    assert_nearest_centroid_assignment(
        write_and_cluster("some", pairs + invalid_pairs), pairs
    )
    assert rows_of(write_and_cluster("one", pairs[:1], rounds=1)) == [
        (1, 0.5, 0),
        (2, 0.5, 0),
    ]
    assert rows_of(write_and_cluster("none", invalid_pairs, rounds=1)) == []


def test_empty_input_produces_no_clusters(run_job, empty_dir):
    assert run_job(similarity.pic_clusters, empty_dir).rows.num_rows == 0


def test_code_degrees(run_job, any_dir):
    events = rows_of(
        run_named_query(any_dir, "coded_events"), "kind", "code", "subject_id"
    )
    n_events, n_patients = (
        Counter(row[:2] for row in rows) for rows in (events, set(events))
    )
    assert rows_of(run_job(similarity.code_degree_approx, any_dir).rows) == [
        (*code, n_events[code], pytest.approx(n_patients[code], rel=0.03))
        for code in n_events
    ]
