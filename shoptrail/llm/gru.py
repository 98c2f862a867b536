"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (timestep, feature, sequence). Both directions run in one loop, the second over
the reversed timesteps. The batch dimension is last so that each gate is contiguous in memory.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class _StepCache(NamedTuple):
    previous: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


class ForwardCache(NamedTuple):
    """Intermediate values from the forward pass, saved for ``backward``."""

    inputs: np.ndarray
    steps: list[_StepCache]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": 0.5 * sample_normal(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "query": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "threshold": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ForwardCache]:
    """Compute one logit per sequence, attending only to timesteps where ``mask`` is true."""
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    hidden_size = weights["recurrent"].shape[-1]
    states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[-1]), inputs.dtype)
    state = np.zeros((2, hidden_size, inputs.shape[-1]), inputs.dtype)
    steps = []
    for t, step_inputs in enumerate(bidir_inputs):
        input_proj = weights["input"] @ step_inputs + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
        )
        steps.append(
            _StepCache(state, reset, update, hidden_proj[:, :hidden_size], candidate)
        )
        state = candidate + update * (state - candidate)
        states[t, :hidden_size], states[-1 - t, hidden_size:] = state

    scores = np.where(mask, weights["query"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tn,thn->hn", attention, states)
    logits = weights["output"] @ pooled - weights["threshold"]
    return logits, ForwardCache(bidir_inputs, steps, states, attention, pooled)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the weight gradients and input gradients."""
    d_pooled = weights["output"][:, None] * d_logits
    d_scores = cache.attention * ((cache.states - cache.pooled) * d_pooled).sum(axis=1)
    d_states = (
        cache.attention[:, None] * d_pooled
        + d_scores[:, None] * weights["query"][:, None]
    )
    gradients = {
        name: np.zeros_like(weights[name]) for name in ("input", "recurrent", "bias")
    } | {
        "query": np.einsum("tn,thn->h", d_scores, cache.states),
        "output": cache.pooled @ d_logits,
        "threshold": -d_logits.sum(keepdims=True),
    }

    hidden_size = weights["recurrent"].shape[-1]
    d_bidir_inputs = np.empty_like(cache.inputs)
    d_state = np.zeros_like(cache.steps[0].previous)
    for t, step in reversed(list(enumerate(cache.steps))):
        d_state += np.stack([d_states[t, :hidden_size], d_states[-1 - t, hidden_size:]])
        d_candidate = d_state * (1 - step.update) * (1 - step.proposal**2)
        d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
        d_update = (
            d_state * (step.previous - step.proposal) * step.update * (1 - step.update)
        )
        d_input_proj = np.concatenate([d_candidate, d_reset, d_update], axis=1)
        d_hidden_proj = np.concatenate(
            [d_candidate * step.reset, d_reset, d_update], axis=1
        )

        gradients["input"] += d_input_proj @ cache.inputs[t].swapaxes(1, 2)
        gradients["recurrent"] += d_hidden_proj @ step.previous.swapaxes(1, 2)
        gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_bidir_inputs[t] = weights["input"].swapaxes(1, 2) @ d_input_proj
        d_state = (
            d_state * step.update + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
        )
    return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with the default betas and epsilon."""

    def __init__(self, weights: Weights, learning_rate: float) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
