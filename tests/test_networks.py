"""Test the sequence networks: numerical correctness, training on Spark and end-to-end jobs."""

import tracemalloc
from itertools import product
from math import inf

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_same_rows, make_df, rows_of, run_named_query
from tests.messy_data import generate_messy_tables
from wardflow.models import sequence
from wardflow.models.experiments import run_sequence_experiment
from wardflow.models.networks import FEED_FORWARD, RECURRENT, Network
from wardflow.plans import modelling
from wardflow.plans.grids import hourly_grid

EXAMPLES_SCHEMA = "subject_id bigint, seq array<array<float>>, label int"
SMALL_RECURRENT = Network(
    input_width=6, recurrent_widths=(5, 4), learning_rate=0.03, n_features=2
)
SMALL_FEED_FORWARD = Network(
    input_width=6, recurrent_widths=(), learning_rate=0.03, n_features=2
)
SMALL_NETWORKS = pytest.mark.parametrize(
    "network", [SMALL_RECURRENT, SMALL_FEED_FORWARD], ids=["recurrent", "feed-forward"]
)


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )


def reference_gru_score(weights, seq) -> float:
    """Score one sequence with a reference three-layer GRU, one time step at a time."""
    states = {name: np.zeros(64) for name in ("gru1", "gru2", "gru3")}
    for row in seq:
        x = np.tanh(
            weights["input.weight"] @ [value or 0 for value in row]
            + weights["input.bias"]
        )
        for name, h in states.items():
            gates_x = np.split(
                weights[f"{name}.weight_x"] @ x + weights[f"{name}.bias_x"], 3
            )
            gates_h = np.split(
                weights[f"{name}.weight_h"] @ h + weights[f"{name}.bias_h"], 3
            )
            reset = sigmoid(gates_x[0] + gates_h[0])
            update = sigmoid(gates_x[1] + gates_h[1])
            x = states[name] = (1 - update) * np.tanh(
                gates_x[2] + reset * gates_h[2]
            ) + update * h
    neg_logit, pos_logit = weights["output.weight"] @ x + weights["output.bias"]
    return sigmoid(pos_logit - neg_logit)


@SMALL_NETWORKS
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    weights = {name: rng.normal(size=shape) for name, shape in network.shapes.items()}
    batch = rng.normal(size=(5, 3, 2)), np.array([5, 2, 1]), np.array([1, 0, 1])
    _, gradients = network.loss_and_gradients(weights, *batch)
    for name, tensor in weights.items():
        delta = 1e-6 * rng.normal(size=tensor.shape)
        loss_plus, _ = network.loss_and_gradients(
            weights | {name: tensor + delta}, *batch
        )
        loss_minus, _ = network.loss_and_gradients(
            weights | {name: tensor - delta}, *batch
        )
        assert (gradients[name] * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_training_step_peak_memory_is_bounded():
    weights = {
        name: t.astype(np.float32) for name, t in RECURRENT.initial_weights(0).items()
    }
    inputs = np.random.default_rng(0).normal(size=(48, 32, 13)).astype(np.float32)
    tracemalloc.start()
    try:
        RECURRENT.loss_and_gradients(
            weights, inputs, np.full(32, 48), np.arange(32) % 2
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12e6


@SMALL_NETWORKS
def test_padding_does_not_change_logits(spark, network):
    short_seq = [[1.0, 2.0]]
    long_seq = [[3.0, None], [0.5, 1.0], [2.0, 2.0]]
    schema = "subject_id bigint, seq array<array<double>>"
    weights = network.initial_weights(0)
    unpadded, padded = (
        rows_of(
            sequence.predict_logits(
                make_df(spark, schema, rows).coalesce(1), network, weights
            )
        )
        for rows in ([(1, short_seq)], [(1, short_seq), (2, long_seq)])
    )
    assert padded[0][-1] == pytest.approx(unpadded[0][-1])


@pytest.fixture(scope="module")
def drifting(spark):
    """Labelled sequences with a large offset; the first feature drifts upward in class 1."""
    rng = np.random.default_rng(0)
    rows = []
    for subject in range(900):
        seq = 1000 + 10 * rng.normal(size=(8, 2))
        seq[:, 0] += (subject % 2) * np.linspace(0, 25, 8)
        rows.append((subject, seq.tolist(), subject % 2))
    return make_df(spark, EXAMPLES_SCHEMA, rows)


@SMALL_NETWORKS
def test_training_learns_synthetic_signal(drifting, network):
    train_df = drifting.filter("subject_id < 600")
    test_df = drifting.filter("subject_id >= 600")
    weights = sequence.train(network, train_df, sequence.TrainingConfig(epochs=5))[-1]
    outputs = rows_of(
        sequence.predict_logits(test_df, network, weights), "label", "logits"
    )
    is_correct = [
        (pos_logit > neg_logit) == label for label, (neg_logit, pos_logit) in outputs
    ]
    assert np.mean(is_correct) > 0.9


def test_training_is_independent_of_partitioning(drifting):
    coalesced_weights, repartitioned_weights = (
        sequence.train(SMALL_FEED_FORWARD, df, sequence.TrainingConfig(epochs=2))[-1]
        for df in (drifting.coalesce(1), drifting.repartition(5))
    )
    for name in coalesced_weights:
        np.testing.assert_array_equal(
            coalesced_weights[name], repartitioned_weights[name]
        )


def test_nan_loss_raises_divergence_error(spark):
    examples = make_df(
        spark, EXAMPLES_SCHEMA, [(1, [[inf, 1.0]], 0), (2, [[0.0, 2.0]], 1)]
    )
    with pytest.raises(sequence.DivergenceError, match="epoch 0"):
        sequence.train(SMALL_FEED_FORWARD, examples)


@pytest.mark.parametrize("huge", [1e40, 1e200])
def test_training_tolerates_extreme_outlier(spark, huge):
    rows = [(n, [[float(n), huge if n == 3 else 1.0]], n % 2) for n in range(20)]
    examples = make_df(spark, EXAMPLES_SCHEMA.replace("float", "double"), rows)
    (weights,) = sequence.train(
        SMALL_FEED_FORWARD, examples, sequence.TrainingConfig(epochs=1)
    )
    outputs = sequence.predict_logits(examples, SMALL_FEED_FORWARD, weights)
    assert np.isfinite(rows_of(outputs, "logits")).all()


def test_multi_round_epochs_use_each_example_once_and_converge(drifting):
    config = sequence.TrainingConfig(epochs=2, shards=2, batches_per_task=4)
    sharded_df, n_parts = sequence.shard_examples(drifting, 900, config)
    task_groups = sharded_df.selectExpr(
        "part", "spark_partition_id() AS shard"
    ).groupBy("part", "shard")
    task_counts = rows_of(task_groups.count())
    assert [row[:2] for row in task_counts] == list(product(range(n_parts), range(2)))
    assert (
        sum(n for *_, n in task_counts) == 900
        and max(n for *_, n in task_counts) < 5 * 32
    )

    weights = sequence.train(SMALL_FEED_FORWARD, drifting, config)[-1]
    outputs = sequence.predict_logits(drifting, SMALL_FEED_FORWARD, weights)
    assert outputs.filter("int(logits[1] > logits[0]) = label").count() > 0.9 * 900


def test_gru_exceeds_minimum_auc_on_test_split(spark, data_root):
    predictions = modelling.gru_training(spark, str(data_root / "sf0.1"))
    assert (
        roc_auc(*zip(*rows_of(predictions.filter("split = 'test'"), "label", "score")))
        > 0.72
    )


def test_job_selects_best_epoch_and_auc_is_comparable_to_logistic(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    predictions = modelling.sequence_model_job(
        spark, data_dir, str(tmp_path / "network")
    )
    splits = run_named_query(data_dir, "ordered_split").drop_columns("position")
    assert_same_rows(predictions.select("subject_id", "split"), splits)

    stored_curve = pq.read_table(tmp_path / "network/learning_curve")
    curve = rows_of(stored_curve, "split", "epoch", "accuracy_pct")
    assert [row[:2] for row in curve] == list(
        product(["train", "validation"], range(10))
    )
    best_epoch = int(np.argmax([accuracy for _, _, accuracy in curve[10:]]))
    assert set(rows_of(predictions, "best_epoch")) == {(best_epoch,)}

    test_df = predictions.filter("split = 'test'")
    network_auc = roc_auc(*zip(*rows_of(test_df, "label", "score")))
    report_row = spark.read.csv(
        str(tmp_path / "network/reports/test_roc_auc"), header=True
    ).first()
    assert float(report_row.auc) == pytest.approx(network_auc)

    modelling.logistic_fit(spark, data_dir, str(tmp_path / "logistic"))
    logistic_df = modelling.logistic_predict(
        spark, data_dir, str(tmp_path / "logistic/model")
    )
    logistic_test_df = logistic_df.join(test_df, "subject_id", "left_semi")
    assert (
        network_auc > roc_auc(*zip(*rows_of(logistic_test_df, "label", "score"))) - 0.05
    )


def test_saved_gru_model_reproduces_scores(spark, messy_dir, tmp_path):
    original_df = modelling.gru_training(spark, messy_dir, str(tmp_path))
    rescored_df = modelling.sequence_score(spark, messy_dir, str(tmp_path / "model"))
    columns = ["subject_id", "label", "score"]
    assert_same_rows(
        original_df.select(columns), rescored_df.select(columns), tolerance=1e-3
    )


def test_experiment_avoids_label_leakage_and_handles_degenerate_labels(
    spark, messy_dir, tmp_path
):
    grid_df = hourly_grid(spark, messy_dir)
    patients = generate_messy_tables(seed=0)["patients"]

    def run_with_labels(name, label_fn):
        labels_df = make_df(
            spark, "patients", [p | {"expire_flag": label_fn(p)} for p in patients]
        )
        predictions = run_sequence_experiment(
            grid_df, labels_df, FEED_FORWARD, str(tmp_path / name)
        )
        return rows_of(predictions.drop("label"))

    baseline = run_with_labels("honest", lambda patient: patient["expire_flag"])
    test_ids = {subject for subject, split, *_ in baseline if split == "test"}
    assert (
        run_with_labels(
            "flipped", lambda p: p["expire_flag"] ^ (p["subject_id"] in test_ids)
        )
        == baseline
    )
    assert {row[2:] for row in run_with_labels("one class", lambda patient: 1)} == {
        (None, None, None)
    }
    with pytest.raises(PySparkException, match="has no label"):
        run_with_labels("unlabelled", lambda patient: None)
