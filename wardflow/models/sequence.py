"""Distributed training and inference for sequence networks.

Training uses local SGD with periodic model averaging (Zinkevich et al., 2010; Stich, 2019). Spark
partitions the sequences into shards and splits each shard into parts, reshuffled every epoch.
Each task runs Adam over the batches of one part, starting from the shared weights, and a Spark
aggregation averages the results. Only that fixed-size average is collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, isnan, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.models.networks import Network
from wardflow.operators.datasets import BATCH_SIZE, count_trainable_rows
from wardflow.sources.tensors import Tensors

_SCORING_BATCH = 32  # Larger batches do not fit in the CPU cache and are slower.
_MIN_BATCHES_PER_SHARD = 4
_ADAM_DECAYS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8
# An empty part leaves the weights unchanged.
_WEIGHTED_MEAN = "coalesce(try_divide(sum(double(weight) * n), sum(n)), max(weight))"


class DivergenceError(ArithmeticError):
    """Raised when the training loss becomes NaN."""


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: epochs, batching, and the seed for weight initialization and shuffling.

    Attributes:
        shards: Number of parallel training tasks. Fewer are used only if there are too few
            examples to give each task several batches.
        batches_per_task: Approximate maximum number of batches per task before the weights are
            averaged. Each epoch runs as many rounds as needed to process every example once.
    """

    epochs: int = 10
    batch_size: int = BATCH_SIZE
    seed: int = 1
    shards: int = 8
    batches_per_task: int = 256


@dataclass(frozen=True)
class _ScalingStats:
    """Per-feature mean and scale. Unscaled values would saturate the first layer."""

    mean: np.ndarray
    spread: np.ndarray

    def folded_into(self, weights: Tensors) -> Tensors:
        """Fold the scaling into the input layer so the returned weights accept unscaled input."""
        weight = weights["input.weight"].astype(np.float64) / self.spread
        bias = weights["input.bias"] - weight @ self.mean
        return {**weights, "input.weight": weight, "input.bias": bias}


def _compute_scaling_stats(examples: DataFrame, n_features: int) -> _ScalingStats:
    def aggregate_per_feature(agg_func: str) -> Column:
        return F.expr(
            f"array({', '.join(f'{agg_func}(step[{i}])' for i in range(n_features))})"
        )

    steps = examples.select(F.explode("seq").alias("step"))
    moments = steps.agg(
        aggregate_per_feature("avg"), aggregate_per_feature("stddev_pop")
    ).first()
    # Round off the low-order bits, which depend on the summation order.
    mantissas, exponents = np.frexp(np.array(moments))
    mean, stddev = np.ldexp(mantissas.astype(np.float32).astype(np.float64), exponents)
    # Squaring very large values overflows; in that case, scale by the absolute mean instead.
    is_valid = np.isfinite(stddev) & (stddev > 0)
    return _ScalingStats(mean, np.where(is_valid, stddev, np.maximum(np.abs(mean), 1)))


def _flatten(network: Network, tensors: Tensors) -> np.ndarray:
    return np.concatenate(
        [tensors[name].ravel() for name in network.shapes], dtype=np.float32
    )


def _unflatten(network: Network, vector: np.ndarray) -> Tensors:
    end_offsets = np.cumsum([prod(shape) for shape in network.shapes.values()])
    parts = zip(network.shapes.items(), np.split(vector, end_offsets[:-1]))
    return {name: part.reshape(shape) for (name, shape), part in parts}


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def _pad_sequences(seq: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded sequences (steps x subjects x features) and lengths. Nulls become 0."""
    lengths = seq.value_lengths().to_numpy()
    rows = seq.flatten().flatten().fill_null(0).to_numpy().reshape(lengths.sum(), -1)
    padded = np.zeros((len(lengths), lengths.max(), rows.shape[1]), rows.dtype)
    padded[np.arange(lengths.max()) < lengths[:, None]] = rows
    return padded.swapaxes(0, 1), lengths


def _train_shard(
    network: Network,
    scaling: _ScalingStats,
    start: np.ndarray,
    batch_size: int,
    shard: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one Adam pass over a shard and yield one row per weight, all NaN if the loss is NaN."""
    flat_weights, n_examples = start.copy(), 0
    weights = _unflatten(network, flat_weights)
    moments = np.zeros((2, len(flat_weights)), flat_weights.dtype)
    decays = np.array(_ADAM_DECAYS, flat_weights.dtype)[:, None]
    for n_steps, batch in enumerate(_slice_batches(shard, batch_size), 1):
        inputs, lengths = _pad_sequences(batch["seq"])
        scaled = ((inputs - scaling.mean) / scaling.spread).astype(flat_weights.dtype)
        labels = batch["label"].to_numpy()
        loss, gradients = network.loss_and_gradients(weights, scaled, lengths, labels)
        if isnan(loss):
            flat_weights[:], n_examples = np.nan, batch.num_rows
            break
        gradient = _flatten(network, gradients)
        moments = decays * moments + (1 - decays) * np.array([gradient, gradient**2])
        m_hat, v_hat = moments / (1 - decays**n_steps)
        flat_weights -= network.learning_rate * m_hat / (np.sqrt(v_hat) + _ADAM_EPSILON)
        n_examples += batch.num_rows
    yield pa.record_batch(
        {
            "place": np.arange(len(flat_weights)),
            "weight": flat_weights,
            "n": np.full(len(flat_weights), n_examples),
        }
    )


def shard_examples(
    examples: DataFrame, n_examples: int, config: TrainingConfig
) -> tuple[DataFrame, int]:
    """Repartition the examples into shards and assign each example to a `part` of the epoch.

    Returns the DataFrame, with one partition per shard, and the number of parts.
    """
    n_batches = ceil(n_examples / config.batch_size)
    n_shards = min(config.shards, ceil(n_batches / _MIN_BATCHES_PER_SHARD))
    n_parts = ceil(n_batches / (n_shards * config.batches_per_task))
    part = F.pmod(F.xxhash64(F.lit(config.seed), "subject_id"), n_parts).alias("part")
    sharded = examples.select("subject_id", "seq", "label", part).repartition(
        n_shards, "subject_id"
    )
    # Sorting by part lets each round skip the cached blocks of the other parts.
    return sharded.sortWithinPartitions("part"), n_parts


def train(
    network: Network, examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> list[Tensors]:
    """Train the network and return the weights after each epoch, adjusted for unscaled input.

    `examples` must have `subject_id`, `label` and a `seq` without nulls. Returns an empty list if
    either class is missing. Scaling uses double precision, so any finite value is supported. The
    result depends on `config`, but not on the cluster or the input partitioning.
    """
    n_examples = count_trainable_rows(examples)
    if not n_examples:
        return []
    shards, n_parts = shard_examples(examples, n_examples, config)
    shards.persist()
    try:
        scaling = _compute_scaling_stats(shards, network.n_features)
        flat_weights = _flatten(network, network.initial_weights(config.seed))
        rng = np.random.default_rng(config.seed)
        history = []
        for epoch in range(config.epochs):
            shuffle_key = F.expr(f"xxhash64({config.seed:d}, {epoch}, subject_id)")
            for part in rng.permutation(n_parts):
                train_func = partial(
                    _train_shard, network, scaling, flat_weights, config.batch_size
                )
                averaged = (
                    shards.filter(f"part = {part}")
                    .sortWithinPartitions(shuffle_key)
                    .mapInArrow(train_func, "place bigint, weight float, n bigint")
                    .groupBy("place")
                    .agg(F.expr(f"float({_WEIGHTED_MEAN}) AS weight"))
                )
                flat_weights = averaged.toArrow().sort_by("place")["weight"].to_numpy()
                if np.isnan(flat_weights).any():
                    raise DivergenceError(
                        f"The training loss became NaN in epoch {epoch}"
                    )
            history.append(scaling.folded_into(_unflatten(network, flat_weights)))
        return history
    finally:
        shards.unpersist()


def _predict_batches(
    network: Network, versions: Sequence[Tensors], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, _SCORING_BATCH):
        inputs, lengths = _pad_sequences(batch["seq"])
        logit_offsets = np.arange(0, 2 * batch.num_rows + 1, 2)
        for epoch, weights in enumerate(versions):
            logits = network.logits(weights, inputs, lengths).astype(np.float64)
            yield (
                batch.drop_columns("seq")
                .append_column(
                    "epoch", pa.array(np.full(batch.num_rows, epoch, np.int32))
                )
                .append_column(
                    "logits", pa.ListArray.from_arrays(logit_offsets, logits.ravel())
                )
            )


def predict_logits(
    sequences: DataFrame, network: Network, *versions: Tensors
) -> DataFrame:
    """Replace `seq` with predicted `logits`, one row per weight version, indexed by `epoch`.

    All versions are scored in a single pass over the sequences, using the precision of `seq`.
    """
    is_float32 = (
        sequences.schema["seq"].dataType.simpleString() == "array<array<float>>"
    )
    dtype = np.float32 if is_float32 else np.float64
    cast_versions = [
        {name: t.astype(dtype) for name, t in weights.items()} for weights in versions
    ]
    prediction_schema = StructType.fromDDL("epoch int, logits array<double>")
    schema = StructType([*sequences.drop("seq").schema, *prediction_schema])
    return sequences.mapInArrow(
        partial(_predict_batches, network, cast_versions), schema
    )
