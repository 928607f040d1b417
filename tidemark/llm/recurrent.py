"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window), so every operation is vectorized over a batch of windows.
The two directions are stacked on an extra axis and computed in the same loop.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class ForwardCache:
    """Forward pass results: the ``logits``, one per window, and the activations needed for backpropagation."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def init_weights(
    n_features: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights for ``hidden_size`` units per direction. Gates are stacked as reset, update, candidate."""
    weights = {
        "input": rng.normal(0, n_features**-0.5, (2, 3 * hidden_size, n_features)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> ForwardCache:
    """Score each window. ``attention_mask`` (step, window) marks the valid steps; every window needs at least one."""
    hidden_size = weights["recurrent"].shape[2]
    stacked_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
    steps = []
    states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[2]), inputs.dtype)
    for step, step_inputs in enumerate(stacked_inputs):
        input_proj = weights["input"] @ step_inputs + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate_proj = hidden_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        steps.append((state, reset, update, candidate_proj, candidate))
        state = candidate + update * (state - candidate)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    scores = np.where(attention_mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,shw->hw", attention, states)
    return ForwardCache(
        stacked_inputs,
        steps,
        states,
        attention,
        pooled,
        weights["output"] @ pooled + weights["output_bias"],
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the gradients of the weights and the inputs."""
    hidden_size = weights["recurrent"].shape[2]
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = cache.attention * np.einsum(
        "hw,shw->sw", d_pooled, cache.states - cache.pooled
    )
    d_states = (
        cache.attention[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )
    d_step_states = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )

    d_input_proj = np.empty(
        (*d_step_states.shape[:2], 3 * hidden_size, len(d_logits)), d_step_states.dtype
    )
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_state = 0
    for step, (prev_state, reset, update, candidate_proj, candidate) in reversed(
        list(enumerate(cache.steps))
    ):
        d_state = d_state + d_step_states[step]
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_input_proj[step] = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        d_recurrent += d_hidden_proj @ prev_state.swapaxes(1, 2)
        d_state = d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj

    gradients = {
        "input": (d_input_proj @ cache.inputs.swapaxes(2, 3)).sum(axis=0),
        "recurrent": d_recurrent,
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("sw,shw->h", d_scores, cache.states),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].swapaxes(1, 2) @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba) with decoupled weight decay. Updates the weights in place."""

    def __init__(self, weights: Weights, weight_decay: float):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6)
            )
            self._weights[name] -= learning_rate * (
                direction + self._decay * self._weights[name]
            )
