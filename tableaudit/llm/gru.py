"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (steps, features, batch). With the batch axis last, each gate is one contiguous array, and a step
over thousands of sequences takes a few vectorised operations. Weights are a dict of arrays, so they are easy to pickle.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def init_matrix(rows: int, columns: int) -> np.ndarray:
        return rng.normal(0, columns**-0.5, (rows, columns)).astype(np.float32)

    weights = {
        "attention": init_matrix(hidden_size, 2 * hidden_size),
        "query": init_matrix(1, hidden_size),
        "output": init_matrix(1, 2 * hidden_size),
        "offset": np.zeros(1, np.float32),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = init_matrix(3 * hidden_size, input_size)
        weights[f"{direction}_state"] = init_matrix(3 * hidden_size, hidden_size)
        weights[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1), np.float32)
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, remember: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return one logit per sequence and a backward function. Attention ignores padding steps, where `mask` is false.

    Set `remember` to cache the activations that the backward function needs. It maps the gradient of the loss with
    respect to the logits to its gradients with respect to the weights and the inputs.
    """
    n_steps, _, batch_size = inputs.shape
    hidden_size = weights["query"].shape[1]
    states = np.empty((n_steps, 2 * hidden_size, batch_size), inputs.dtype)
    caches = {
        direction: _forward_pass(
            weights, direction, inputs[order], direction_states[order], remember
        )
        for (direction, order), direction_states in zip(
            _DIRECTIONS.items(), np.split(states, 2, axis=1)
        )
    }
    keys = np.tanh(weights["attention"] @ states)
    scores = np.where(mask, (weights["query"] @ keys)[:, 0], -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("ts,ths->hs", attention, states)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_pooled = weights["output"].T * grad_logits
        grad_attention = np.einsum("hs,ths->ts", grad_pooled, states)
        grad_scores = (
            mask
            * attention
            * (grad_attention - (attention * grad_attention).sum(axis=0))
        )[:, None]
        grad_keys = weights["query"].T * grad_scores * (1 - keys**2)
        grad_states = (
            attention[:, None] * grad_pooled + weights["attention"].T @ grad_keys
        )
        gradients = {
            "attention": _shared_weight_gradient(grad_keys, states),
            "query": _shared_weight_gradient(grad_scores, keys),
            "output": (pooled @ grad_logits)[None],
            "offset": grad_logits.sum(keepdims=True),
        }
        grad_inputs = np.zeros_like(inputs)
        for (direction, order), grad_direction in zip(
            _DIRECTIONS.items(), np.split(grad_states, 2, axis=1)
        ):
            grad_input_proj, grad_state_weights = _backward_pass(
                weights[f"{direction}_state"], caches[direction], grad_direction[order]
            )
            gradients[f"{direction}_input"] = _shared_weight_gradient(
                grad_input_proj, inputs[order]
            )
            gradients[f"{direction}_state"] = grad_state_weights
            gradients[f"{direction}_bias"] = grad_input_proj.sum(axis=(0, 2))[:, None]
            grad_inputs[order] += weights[f"{direction}_input"].T @ grad_input_proj
        return gradients, grad_inputs

    return (weights["output"] @ pooled)[0] + weights["offset"], backward


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )


def _forward_pass(
    weights: Weights,
    direction: str,
    inputs: np.ndarray,
    states: np.ndarray,
    remember: bool,
) -> list[tuple]:
    """Fill one direction's `states` in place. With `remember`, return each step's activations for backpropagation."""
    hidden_size = states.shape[1]
    state, cache = np.zeros_like(states[0]), []
    for step, features in enumerate(inputs):
        input_proj = weights[f"{direction}_input"] @ features
        input_proj += weights[f"{direction}_bias"]
        state_proj = weights[f"{direction}_state"] @ state
        gates = sigmoid(input_proj[hidden_size:] + state_proj[hidden_size:])
        reset = gates[:hidden_size]
        update = gates[hidden_size:]
        candidate = np.tanh(input_proj[:hidden_size] + reset * state_proj[:hidden_size])
        if remember:
            cache.append((state, state_proj[:hidden_size], reset, update, candidate))
        state = np.add(state, update * (candidate - state), out=states[step])
    return cache


def _backward_pass(
    state_weights: np.ndarray, cache: list[tuple], grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time, returning gradients for each step's input projection and for the state weights."""
    grad_input_projs = []
    grad_weights = np.zeros_like(state_weights)
    grad_state = 0
    for (prev_state, state_proj, reset, update, candidate), grad_output in zip(
        reversed(cache), grad_states[::-1]
    ):
        grad_state = grad_state + grad_output
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_reset = grad_candidate * state_proj * reset * (1 - reset)
        grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
        grad_input_projs.append(np.vstack([grad_candidate, grad_reset, grad_update]))
        grad_state_proj = np.vstack([grad_candidate * reset, grad_reset, grad_update])
        grad_weights += grad_state_proj @ prev_state.T
        grad_state = grad_state * (1 - update) + state_weights.T @ grad_state_proj
    return np.stack(grad_input_projs[::-1]), grad_weights


def _shared_weight_gradient(grad_outputs: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the gradient with respect to a weight matrix shared across all time steps."""
    return (grad_outputs @ inputs.transpose(0, 2, 1)).sum(axis=0)
