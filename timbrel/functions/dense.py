"""NumPy routines for dense network training and inference within a single Spark task.

All weights are stored in one flat vector, which Spark averages across shards; `tensors` returns named views of it.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from timbrel.settings import SEED

NORM_EPSILON = 1e-3
NORM_MOMENTUM = 0.99
ADAM_DECAYS = (0.9, 0.999)
ADAM_EPSILON = 1e-7

LARGEST_INPUT = 1e15
MAX_PARAMETERS = 2_000_000
NEGLIGIBLE = 1e-20
STEPS_PER_FLUSH = 64

Shapes = dict[str, tuple[int, ...]]
Tensors = dict[str, np.ndarray]


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. Setting ``patience`` enables early stopping on validation loss.

    Training splits ``n`` rows into ``sqrt(n / shard_balance)`` shards and averages their weights after every epoch.
    The weights are sent to every task, so networks with more than ``max_parameters`` parameters are rejected.
    """

    hidden: tuple[int, ...] = (256, 128)
    dropout: float = 0.3
    learning_rate: float = 0.001
    batch_size: int = 32
    epochs: int = 100
    patience: int | None = None
    shard_balance: float = 128
    max_parameters: int = MAX_PARAMETERS
    seed: int = SEED


def tensor_shapes(layer_sizes: Sequence[int]) -> Shapes:
    """Return the shape of each tensor, given the input, hidden and output layer sizes."""
    shapes = dict.fromkeys(
        ("gamma", "beta", "moving_mean", "moving_variance"), (layer_sizes[0],)
    )
    for layer, (fan_in, fan_out) in enumerate(pairwise(layer_sizes), 1):
        shapes |= {f"w{layer}": (fan_in, fan_out), f"b{layer}": (fan_out,)}
    return shapes


def tensors(weights: np.ndarray, shapes: Shapes) -> Tensors:
    """Return views of a flat vector keyed by tensor name. Writing to a view modifies the vector."""
    parts = np.split(weights, list(accumulate(map(math.prod, shapes.values()))))
    return {
        name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)
    }


def _layers(named: Tensors) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        (named[name], named[f"b{name[1:]}"]) for name in named if name.startswith("w")
    ]


def init_weights(shapes: Shapes, seed: int) -> np.ndarray:
    """Initialize kernels with Glorot uniform, biases to zero and batch normalization to the identity."""
    weights = np.zeros(sum(map(math.prod, shapes.values())))
    rng = np.random.default_rng(seed)
    named = tensors(weights, shapes)
    named["gamma"][:] = named["moving_variance"][:] = 1
    for kernel, _ in _layers(named):
        kernel[:] = rng.uniform(-1, 1, kernel.shape) * math.sqrt(6 / sum(kernel.shape))
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _rescale_large_rows(inputs: np.ndarray) -> np.ndarray:
    """Scale down large rows so their squares cannot overflow float32. Applied in both training and inference."""
    return inputs / np.maximum(
        1, np.abs(inputs).max(axis=1, keepdims=True) / LARGEST_INPUT
    )


def predict(named: Tensors, inputs: np.ndarray) -> np.ndarray:
    """Return class probabilities, using the batch normalization moving statistics and no dropout."""
    normalized = (_rescale_large_rows(inputs) - named["moving_mean"]) / np.sqrt(
        named["moving_variance"] + NORM_EPSILON
    )
    activation = normalized * named["gamma"] + named["beta"]
    *hidden_layers, (output_kernel, output_bias) = _layers(named)
    for kernel, bias in hidden_layers:
        activation = activation @ kernel
        np.maximum(np.add(activation, bias, out=activation), 0, out=activation)
    return _softmax(activation @ output_kernel + output_bias)


def _standardize(named: Tensors, batches: np.ndarray) -> np.ndarray:
    """Standardize equal-sized batches by their own mean and variance, updating the moving statistics per batch."""
    means = batches.mean(axis=1, keepdims=True)
    centred = batches - means
    variances = (centred * centred).mean(axis=1, keepdims=True)
    moving_stats = np.stack([named["moving_mean"], named["moving_variance"]])
    for batch_stats in np.concatenate([means, variances], axis=1):
        moving_stats += (1 - NORM_MOMENTUM) * (batch_stats - moving_stats)
    named["moving_mean"][:], named["moving_variance"][:] = moving_stats
    return centred / np.sqrt(variances + NORM_EPSILON)


def _make_gradient_fn(
    named: Tensors, grads: Tensors
) -> Callable[[np.ndarray, np.ndarray, list[np.ndarray]], None]:
    """Return a function that writes gradients to ``grads``, given a standardized batch, labels and dropout masks."""
    layers = _layers(named)
    layer_grads = _layers(grads)

    def compute_gradients(
        normalized: np.ndarray, labels: np.ndarray, masks: list[np.ndarray]
    ) -> None:
        activations = [normalized * named["gamma"] + named["beta"]]
        combined_masks = []
        for (kernel, bias), mask in zip(layers, masks):
            activation = activations[-1] @ kernel
            activation += bias
            # Combine ReLU and dropout into one mask, which is reused in the backward pass.
            combined_mask = (activation > 0).astype(activation.dtype)
            combined_mask *= mask
            activation *= combined_mask
            activations.append(activation)
            combined_masks.append(combined_mask)
        delta = _softmax(activations[-1] @ layers[-1][0] + layers[-1][1])
        delta[delta < NEGLIGIBLE] = 0
        delta[np.arange(len(labels)), labels] -= 1
        delta /= len(labels)
        for layer in reversed(range(len(layers))):
            kernel_grad, bias_grad = layer_grads[layer]
            np.matmul(activations[layer].T, delta, out=kernel_grad)
            np.add.reduce(delta, out=bias_grad)
            delta = delta @ layers[layer][0].T
            if layer:
                delta *= combined_masks[layer - 1]
        np.add.reduce(delta * normalized, out=grads["gamma"])
        np.add.reduce(delta, out=grads["beta"])

    return compute_gradients


def backpropagate(
    named: Tensors,
    grads: Tensors,
    inputs: np.ndarray,
    labels: np.ndarray,
    masks: list[np.ndarray],
) -> None:
    """Write the gradient of a batch's mean cross-entropy to ``grads`` and update the moving statistics."""
    _make_gradient_fn(named, grads)(
        _standardize(named, inputs[np.newaxis])[0], labels, masks
    )


def _iter_standardized_batches(
    named: Tensors, inputs: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Yield standardized batches of ``size`` rows. The last batch may be smaller."""
    full_batches_end = len(inputs) - len(inputs) % size
    yield from _standardize(
        named, inputs[:full_batches_end].reshape(-1, size, inputs.shape[1])
    )
    if full_batches_end < len(inputs):
        yield from _standardize(named, inputs[np.newaxis, full_batches_end:])


def _dropout_mask(
    rng: np.random.Generator, shape: tuple[int, int], keep_prob: np.float32
) -> np.ndarray:
    mask = (rng.random(shape, np.float32) < keep_prob).astype(np.float32)
    return np.multiply(mask, 1 / keep_prob, out=mask)


def init_training_state(weights: np.ndarray) -> np.ndarray:
    """Create a flat training state holding the weights, Adam's first and second moments, and the step count."""
    return np.concatenate([weights, np.zeros(2 * len(weights) + 1)])


def get_weights(state: np.ndarray) -> np.ndarray:
    """Return a view of the weights in a training state."""
    return state[: len(state) // 3]


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, step: int, learning_rate: float
) -> None:
    """Update the weights and both moments in place."""
    weights, first_moment, second_moment = state[:-1].reshape(3, -1)
    buffer = np.square(gradient)
    for moment, decay, value in zip(
        (first_moment, second_moment), ADAM_DECAYS, (gradient, buffer)
    ):
        moment -= value
        moment *= decay
        moment += value
    step_size = (
        learning_rate
        * math.sqrt(1 - ADAM_DECAYS[1] ** step)
        / (1 - ADAM_DECAYS[0] ** step)
    )
    np.add(np.sqrt(second_moment, out=buffer), ADAM_EPSILON, out=buffer)
    weights -= np.multiply(
        np.divide(first_moment, buffer, out=buffer), step_size, out=buffer
    )


def train_epoch(
    state: np.ndarray,
    shapes: Shapes,
    inputs: np.ndarray,
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run one epoch of Adam over shuffled mini-batches in float32 and return the updated state."""
    state, step = state.astype(np.float32), int(state[-1])
    gradient = np.zeros_like(get_weights(state))
    named = tensors(get_weights(state), shapes)
    grads = tensors(gradient, shapes)
    inputs = _rescale_large_rows(inputs).astype(np.float32)
    hidden_widths = [len(bias) for _, bias in _layers(named)[:-1]]
    keep_prob = np.float32(1 - settings.dropout)
    order = rng.permutation(len(labels))
    batch_size = settings.batch_size
    gradient_fn = _make_gradient_fn(named, grads)
    for start in range(0, len(order), batch_size * STEPS_PER_FLUSH):
        # Flush tiny values to zero: moments of inactive units decay into subnormals, which are very slow on CPUs.
        state[np.abs(state) < NEGLIGIBLE] = 0
        row_indices = order[start : start + batch_size * STEPS_PER_FLUSH]
        for batch_idx, batch in enumerate(
            _iter_standardized_batches(named, inputs[row_indices], batch_size)
        ):
            masks = [
                _dropout_mask(rng, (len(batch), width), keep_prob)
                for width in hidden_widths
            ]
            gradient_fn(
                batch,
                labels[
                    row_indices[batch_idx * batch_size : (batch_idx + 1) * batch_size]
                ],
                masks,
            )
            step += 1
            _adam_step(state, gradient, step, settings.learning_rate)
    state[-1] = step
    return state
