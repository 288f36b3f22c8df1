"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays use the axis order (time, direction, feature, sequence), omitting axes that do not apply.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_MIN_UPDATE_GATE_BIAS = -4
_MAX_ATTENTION_SCORE = 2


class ForwardPass(NamedTuple):
    """Per-sequence logits and the intermediate activations needed by ``backward``."""

    logits: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights scaled by fan-in.

    Update gate biases range from open to nearly closed, so some units retain state for dozens of steps.
    """
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "key": (n_hidden // 2, 2 * n_hidden),
        "query": (n_hidden // 2,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * n_hidden, 1)), "offset": np.zeros(1)}
    weights["bias"][:, n_hidden : 2 * n_hidden, 0] = np.linspace(
        0, _MIN_UPDATE_GATE_BIAS, n_hidden
    )
    return {name: array.astype(np.float32) for name, array in weights.items()}


def constrain_attention(weights: Weights) -> None:
    """Rescale the query in place to bound the attention scores.

    Attention that approaches max pooling cannot distinguish one match from many.
    """
    weights["query"] *= min(1, _MAX_ATTENTION_SCORE / np.abs(weights["query"]).sum())


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, keep: bool = False
) -> ForwardPass:
    """Run the GRU in both directions and pool the hidden states with attention.

    ``mask`` is false at padded positions. Set ``keep`` to cache per-step activations for ``backward``.
    """
    n_hidden = weights["recurrent"].shape[-1]
    steps = []
    states = np.empty((len(inputs), 2 * n_hidden, inputs.shape[-1]), inputs.dtype)
    state = np.zeros((2, n_hidden, inputs.shape[-1]), inputs.dtype)
    for t in range(len(inputs)):
        time_indices = [t, -1 - t]
        step_input = inputs[time_indices]
        step_mask = mask[time_indices, None]
        input_proj = weights["input"] @ step_input + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, n_hidden:] + hidden_proj[:, n_hidden:])
        update = gates[:, :n_hidden] * step_mask
        reset = gates[:, n_hidden:]
        candidate = np.tanh(
            input_proj[:, :n_hidden] + reset * hidden_proj[:, :n_hidden]
        )
        if keep:
            steps.append(
                (step_input, state, update, reset, candidate, hidden_proj[:, :n_hidden])
            )
        state = state + update * (candidate - state)
        states[t, :n_hidden], states[-1 - t, n_hidden:] = state

    keys = np.tanh(weights["key"] @ states)
    scores = np.where(mask, weights["query"] @ keys, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights["offset"]
    return ForwardPass(logits, steps, states, keys, attention)


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the weight and input gradients for a forward pass run with ``keep=True``."""
    values = weights["output"] @ cache.states
    d_values = cache.attention * d_logits
    d_scores = d_values * (values - (cache.attention * values).sum(axis=0))
    d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - cache.keys**2)
    d_states = (
        weights["output"][:, None] * d_values[:, None] + weights["key"].T @ d_keys
    )
    grads = {
        name: np.zeros_like(weights[name]) for name in ("input", "recurrent", "bias")
    } | {
        "offset": d_logits.sum(keepdims=True),
        "output": np.einsum("tb,thb->h", d_values, cache.states),
        "query": np.einsum("tb,tkb->k", d_scores, cache.keys),
        "key": (d_keys @ cache.states.mT).sum(axis=0),
    }

    n_steps, _, n_sequences = d_states.shape
    d_states = d_states.reshape(n_steps, 2, -1, n_sequences)
    d_inputs = np.zeros(
        (n_steps, weights["input"].shape[-1], n_sequences), d_states.dtype
    )
    d_state = 0
    for t, step in reversed(list(enumerate(cache.steps))):
        step_input, state, update, reset, candidate, hidden_proj = step
        d_state = d_state + d_states[[t, -1 - t], [0, 1]]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_candidate, d_update, d_reset], axis=1)
        d_hidden_proj = np.concatenate([d_candidate * reset, d_update, d_reset], axis=1)
        grads["input"] += d_input_proj @ step_input.mT
        grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        grads["recurrent"] += d_hidden_proj @ state.mT
        d_forward, d_backward = weights["input"].mT @ d_input_proj
        d_inputs[t] += d_forward
        d_inputs[-1 - t] += d_backward
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return grads, d_inputs
