"""The arithmetic of the two sequence classifiers on one small batch, as run inside a task.

A batch is an array of steps x subjects x features, zero-padded, with the true length of each
sequence. A layer returns its output and a function that takes the gradient of that output,
records the gradients of the layer's weights, and returns the gradient of its input.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from wardflow.presets import FEATURES
from wardflow.sources.tensors import Shapes, Tensors

BackwardFn = Callable[[np.ndarray, Tensors], np.ndarray]
LayerOutput = tuple[np.ndarray, BackwardFn]

_SMALL_BATCH_THRESHOLD = (
    6  # up to here, BLAS multiplies by a transposed matrix without copying it
)


def _store_linear_gradients(
    gradients: Tensors,
    weight: str,
    bias: str,
    inputs: np.ndarray,
    d_outputs: np.ndarray,
) -> None:
    """Note the gradients of a linear map, summed over steps and subjects."""
    d_flat = d_outputs.reshape(-1, d_outputs.shape[-1])
    gradients[weight] = d_flat.T @ inputs.reshape(-1, inputs.shape[-1])
    gradients[bias] = d_flat.sum(axis=0)


def _linear(
    weights: Tensors, weight: str, bias: str, inputs: np.ndarray
) -> LayerOutput:
    def backward(d_outputs: np.ndarray, gradients: Tensors) -> np.ndarray:
        _store_linear_gradients(gradients, weight, bias, inputs, d_outputs)
        return np.tensordot(d_outputs, weights[weight], 1)

    outputs = np.tensordot(inputs, weights[weight].T, 1)
    outputs += weights[bias]
    return outputs, backward


def _tanh(inputs: np.ndarray) -> LayerOutput:
    """The tanh of the inputs, which it overwrites."""
    outputs = np.tanh(inputs, out=inputs)

    def backward(d_outputs: np.ndarray, _: Tensors) -> np.ndarray:
        slope = np.square(outputs)
        return np.multiply(d_outputs, np.subtract(1, slope, out=slope), out=slope)

    return outputs, backward


def _gru_layer(weights: Tensors, name: str, inputs: np.ndarray) -> LayerOutput:
    """The states of a GRU layer.

    The arrays of a step are so small that strided access and temporaries would cost more than the
    arithmetic. The reset, update and candidate thirds are thus kept apart, and updated in place.
    """
    weight_x = weights[f"{name}.weight_x"]
    weight_h = weights[f"{name}.weight_h"]
    n_steps, n_subjects, width = *inputs.shape[:2], weight_h.shape[1]
    from_x, from_h = (
        weight.reshape(3, width, -1).mT for weight in (weight_x, weight_h)
    )
    if n_subjects > _SMALL_BATCH_THRESHOLD:
        from_h = from_h.copy()
    projected = (inputs.reshape(n_steps * n_subjects, -1) @ from_x).reshape(
        3, n_steps, -1, width
    )
    bias_x, bias_h = (
        weights[f"{name}.bias_{side}"].reshape(3, 1, width).repeat(n_subjects, 1)
        for side in "xh"
    )
    states = np.zeros((n_steps + 1, n_subjects, width), inputs.dtype)
    history = np.empty((n_steps, 4, n_subjects, width), inputs.dtype)
    drive = np.empty((3, n_subjects, width), inputs.dtype)
    gate_drive, candidate_drive = drive[:2], drive[2]
    half = np.array(0.5, inputs.dtype)
    one = np.array(1, inputs.dtype)
    steps = [
        (own[:2], own[0], own[1], own[2], own[3], before)
        for own, before in zip(history, states)
    ]
    for step, (feedback, state) in enumerate(zip(history[:, :3], states[1:])):
        gates, reset, update, recalled, candidate, before = steps[step]
        np.add(projected[:, step], bias_x, out=drive)
        np.matmul(before, from_h, out=feedback)
        feedback += bias_h
        gates += gate_drive
        gates *= half
        np.tanh(gates, out=gates)
        gates *= half
        gates += half
        np.multiply(reset, recalled, out=candidate)
        candidate += candidate_drive
        np.tanh(candidate, out=candidate)
        np.subtract(before, candidate, out=state)
        state *= update
        state += candidate

    def backward(d_states: np.ndarray, gradients: Tensors) -> np.ndarray:
        d_thirds = np.empty((n_steps, n_subjects, 3, width), inputs.dtype)
        d_joined = d_thirds.reshape(n_steps, n_subjects, -1)
        d_candidates, d_step, closed = map(
            np.empty_like, (states[1:], drive, gate_drive)
        )
        d_gates, (d_reset, d_update, d_recalled), renewal = (
            d_step[:2],
            d_step,
            closed[1],
        )
        d_state, spare = np.zeros_like(states[:2])
        for step in reversed(range(n_steps)):
            gates, reset, update, recalled, candidate, before = steps[step]
            d_state += d_states[step]
            np.subtract(one, gates, out=closed)
            d_candidate = np.multiply(d_state, renewal, out=d_candidates[step])
            d_candidate *= np.subtract(one, np.square(candidate, out=spare), out=spare)
            np.multiply(d_candidate, recalled, out=d_reset)
            np.subtract(before, candidate, out=d_update)
            d_update *= d_state
            d_gates *= gates
            d_gates *= closed
            np.multiply(d_candidate, reset, out=d_recalled)
            d_thirds[step] = d_step.swapaxes(0, 1)
            d_state *= update
            d_state += np.dot(d_joined[step], weight_h, out=spare)
        _store_linear_gradients(
            gradients, f"{name}.weight_h", f"{name}.bias_h", states[:-1], d_joined
        )
        d_thirds[:, :, 2] = d_candidates
        _store_linear_gradients(
            gradients, f"{name}.weight_x", f"{name}.bias_x", inputs, d_joined
        )
        return np.tensordot(d_joined, weight_x, 1)

    return states[1:], backward


def _attention_pool(attention: np.ndarray, states: np.ndarray) -> LayerOutput:
    """Weighted sums over the steps, side by side; `attention` is sums x steps x subjects."""
    sums = np.einsum("kts,tsw->skw", attention, states)

    def backward(d_pooled: np.ndarray, _: Tensors) -> np.ndarray:
        return np.einsum("kts,skw->tsw", attention, d_pooled.reshape(sums.shape))

    return sums.reshape(len(sums), -1), backward


@dataclass(frozen=True)
class Network:
    """A tanh layer on every step, any number of GRU layers, and a linear layer to two logits.

    The last layer reads the final step. Without GRU layers nothing carries earlier steps there,
    so it also reads the mean of all steps.
    """

    input_width: int
    recurrent_widths: tuple[int, ...]
    learning_rate: float
    n_features: int = len(FEATURES)

    @property
    def shapes(self) -> Shapes:
        """Name and shape of every tensor. A matrix has one row per output."""
        width = self.input_width
        shapes = {"input.weight": (width, self.n_features), "input.bias": (width,)}
        for number, state in enumerate(self.recurrent_widths, 1):
            shapes[f"gru{number}.weight_x"] = (3 * state, width)
            shapes[f"gru{number}.weight_h"] = (3 * state, state)
            shapes[f"gru{number}.bias_x"] = shapes[f"gru{number}.bias_h"] = (3 * state,)
            width = state
        pooled = width if self.recurrent_widths else 2 * width
        return {**shapes, "output.weight": (2, pooled), "output.bias": (2,)}

    def initial_weights(self, seed: int) -> Tensors:
        """Random matrices that keep the variance of their input, and zero biases."""
        random = np.random.default_rng(seed)
        return {
            name: (
                random.normal(0, shape[1] ** -0.5, shape)
                if len(shape) == 2
                else np.zeros(shape)
            )
            for name, shape in self.shapes.items()
        }

    def _forward(
        self, weights: Tensors, steps: np.ndarray, lengths: np.ndarray, keep: Callable
    ) -> np.ndarray:
        """The logits. `keep` is handed the backward function of each layer, in order."""

        def through(layer: LayerOutput) -> np.ndarray:
            keep(layer[1])
            return layer[0]

        values = through(
            _tanh(through(_linear(weights, "input.weight", "input.bias", steps)))
        )
        for gru in (f"gru{number + 1}" for number in range(len(self.recurrent_widths))):
            values = through(_gru_layer(weights, gru, values))
        step = np.arange(len(steps))[:, None]
        final = step == lengths - 1
        mean = (step < lengths) / lengths
        attention = np.array(
            [final] if self.recurrent_widths else [final, mean], values.dtype
        )
        pooled = through(_attention_pool(attention, values))
        return through(_linear(weights, "output.weight", "output.bias", pooled))

    def logits(
        self, weights: Tensors, steps: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """The two outputs for each subject of a batch."""
        return self._forward(weights, steps, lengths, keep=lambda backward: None)

    def loss_and_gradients(
        self,
        weights: Tensors,
        steps: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[float, Tensors]:
        """The mean cross-entropy of a batch, and its gradient for every tensor."""
        layers: list[BackwardFn] = []
        logits = self._forward(weights, steps, lengths, keep=layers.append)
        log_chances = logits - np.logaddexp(logits[:, :1], logits[:, 1:])
        truth = np.eye(2, dtype=logits.dtype)[labels]
        gradient = (np.exp(log_chances) - truth) / len(labels)
        gradients = {}
        for backward in reversed(layers):
            gradient = backward(gradient, gradients)
        return float(-(truth * log_chances).sum() / len(labels)), gradients


RECURRENT = Network(input_width=128, recurrent_widths=(64, 64, 64), learning_rate=0.001)
FEED_FORWARD = Network(input_width=32, recurrent_widths=(), learning_rate=0.01)
