"""Forward and backward passes for a small bidirectional GRU with attention pooling.

Inputs have shape (step, channel, window). Channel 0 is 1 at word positions, and all channels are 0 where a short
window is padded. The two directions are stacked, so one loop runs both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

from cupel.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]

_PADDING_PENALTY = 50
_LEARNING_RATE = 0.02
_MOMENTUM = 0.9
_SMOOTHING = 0.99


def initialise_weights(
    n_channels: int, n_hidden: int, rng: np.random.Generator
) -> Weights:
    """Sample initial weights that bias the network towards attending to large inputs and scoring them highly."""
    weights = {
        "input": rng.normal(0, 0.1, (2, 3 * n_hidden, n_channels)),
        "recurrent": rng.normal(0, 0.1, (2, 3 * n_hidden, n_hidden)),
        "attention": rng.uniform(0, 1, 2 * n_hidden),
        "output": rng.uniform(0, 1, 2 * n_hidden),
    }
    weights["input"][:, 2 * n_hidden :, 1:] = rng.uniform(
        0, 0.15, (2, n_hidden, n_channels - 1)
    )
    weights["input"][:, 2 * n_hidden :, 0] = -0.7
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch of windows. ``scores`` holds one logit per window."""

    def __init__(self, weights: Weights, inputs: np.ndarray):
        self.weights = weights
        n_hidden = weights["recurrent"].shape[2]
        self.inputs = np.stack((inputs, inputs[::-1]), axis=1)
        self.states = np.zeros(
            (len(inputs) + 1, 2, n_hidden, inputs.shape[2]), inputs.dtype
        )
        self.steps = []
        for step, step_input in enumerate(self.inputs):
            state = self.states[step]
            input_proj = weights["input"] @ step_input
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
            )
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            recurrent_term = hidden_proj[:, 2 * n_hidden :]
            candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * recurrent_term)
            self.states[step + 1] = state + update * (candidate - state)
            self.steps.append((reset, update, recurrent_term, candidate))

        self.encoded = np.concatenate(
            (self.states[1:, 0], self.states[:0:-1, 1]), axis=1
        )
        energy = weights["attention"] @ self.encoded + _PADDING_PENALTY * (
            inputs[:, 0] - 1
        )
        attention = np.exp(energy - energy.max(axis=0))
        self.attention = attention / attention.sum(axis=0)
        self.values = weights["output"] @ self.encoded
        self.scores = (self.attention * self.values).sum(axis=0)

    def gradients(self, d_scores: np.ndarray) -> Weights:
        """Compute weight gradients by backpropagation through time, given the loss gradient for ``scores``."""
        weights = self.weights
        n_hidden = self.states.shape[2]
        d_values = self.attention * d_scores.astype(self.scores.dtype)
        d_energy = d_values * (self.values - self.scores)
        d_encoded = (
            weights["attention"][:, None] * d_energy[:, None]
            + weights["output"][:, None] * d_values[:, None]
        )
        d_states = np.stack(
            (d_encoded[:, :n_hidden], d_encoded[::-1, n_hidden:]), axis=1
        )
        grads = {
            "input": np.zeros_like(weights["input"]),
            "recurrent": np.zeros_like(weights["recurrent"]),
            "attention": np.einsum("sw,shw->h", d_energy, self.encoded),
            "output": np.einsum("sw,shw->h", d_values, self.encoded),
        }
        d_state = 0
        for step, (reset, update, recurrent_term, candidate) in reversed(
            list(enumerate(self.steps))
        ):
            prev_state = self.states[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_hidden_proj = np.concatenate(
                (d_reset, d_update, d_candidate * reset), axis=1
            )
            d_input_proj = np.concatenate((d_reset, d_update, d_candidate), axis=1)
            grads["input"] += d_input_proj @ self.inputs[step].swapaxes(1, 2)
            grads["recurrent"] += d_hidden_proj @ prev_state.swapaxes(1, 2)
            d_state = (
                d_state * (1 - update)
                + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
            )
        return grads


def optimise(
    weights: Weights,
    grad_func: Callable[[Weights, np.ndarray], Weights],
    batches: Iterable,
) -> Weights:
    """Run one Adam step (Kingma and Ba, 2015) per batch, with a learning rate that decays linearly towards zero."""
    batches, weights = list(batches), dict(weights)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step, batch in enumerate(batches, start=1):
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / len(batches))
            * (1 - _SMOOTHING**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for name, gradient in grad_func(weights, batch).items():
            first_moment[name] = (
                _MOMENTUM * first_moment[name] + (1 - _MOMENTUM) * gradient
            )
            second_moment[name] = (
                _SMOOTHING * second_moment[name]
                + (1 - _SMOOTHING) * gradient * gradient
            )
            weights[name] = weights[name] - lr * first_moment[name] / (
                np.sqrt(second_moment[name]) + 1e-8
            )
    return weights
