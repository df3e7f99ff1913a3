"""A bidirectional GRU with attention pooling that scores windows of word embeddings.

Arrays are float32 with the batch (window) dimension last, so that every operation runs over long
contiguous rows. The two directions are stacked on a separate axis and computed together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from mealmart.llm.logistic import sigmoid

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialize the weights. Gates are stacked in the order update, reset, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "state": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(1, 2 * hidden_size),
        "output": sample_normal(1, 2 * hidden_size),
        "offset": np.zeros(1, np.float32),
    }


def window_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Compute logits for ``inputs`` of shape (word, embedding, window); ``mask`` is 0 at padding.

    Also returns a backward function that maps the logit gradients to the weight and input
    gradients.
    """
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    masks = np.stack([mask, mask[::-1]], axis=1)[:, :, None]
    states, gru_backward = _run_gru(weights, bidir_inputs, masks)
    states = np.concatenate([states[:, 0], states[::-1, 1]], axis=1)

    attn_scores = (weights["attention"] @ states)[:, 0] + (mask - 1) * 1e4
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    word_logits = (weights["output"] @ states)[:, 0]
    pooled = (attn_weights * word_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_word_logits = (attn_weights * grad_logits)[:, None]
        grad_attn_scores = grad_word_logits * (word_logits - pooled)[:, None]
        grad_states = (
            weights["output"].T * grad_word_logits
            + weights["attention"].T * grad_attn_scores
        )
        grad_forward, grad_reverse = np.split(grad_states, 2, axis=1)
        gradients, grad_bidir_inputs = gru_backward(
            np.stack([grad_forward, grad_reverse[::-1]], axis=1)
        )
        gradients["attention"] = _sum_outer_products(grad_attn_scores, states)
        gradients["output"] = _sum_outer_products(grad_word_logits, states)
        gradients["offset"] = grad_logits.sum(keepdims=True)
        return gradients, grad_bidir_inputs[:, 0] + grad_bidir_inputs[::-1, 1]

    return pooled + weights["offset"], backward


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )


def _run_gru(
    weights: Weights, inputs: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return per-step hidden states and a backward function. Padding leaves the state unchanged."""
    seq_len, _, _, batch_size = inputs.shape
    hidden_size = weights["state"].shape[-1]
    gate_slice = slice(0, 2 * hidden_size)
    candidate_slice = slice(2 * hidden_size, None)
    states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
    activations = []
    for t in range(seq_len):
        input_proj = weights["input"] @ inputs[t] + weights["bias"]
        state_proj = weights["state"] @ states[t]
        gates = sigmoid(input_proj[:, gate_slice] + state_proj[:, gate_slice])
        update, reset = gates[:, :hidden_size] * masks[t], gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, candidate_slice] + reset * state_proj[:, candidate_slice]
        )
        states[t + 1] = states[t] + update * (candidate - states[t])
        activations.append((update, reset, candidate, state_proj[:, candidate_slice]))

    def backward(grad_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_input_proj = np.empty(
            (seq_len, 2, 3 * hidden_size, batch_size), inputs.dtype
        )
        grad_state_proj = np.empty_like(grad_input_proj)
        grad_recurrent = 0
        for t in reversed(range(seq_len)):
            update, reset, candidate, candidate_state_proj = activations[t]
            grad_state = grad_states[t] + grad_recurrent
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - states[t]) * update * (1 - update)
            grad_reset = grad_candidate * candidate_state_proj * reset * (1 - reset)
            grad_input_proj[t] = np.hstack([grad_update, grad_reset, grad_candidate])
            grad_state_proj[t] = np.hstack(
                [grad_update, grad_reset, grad_candidate * reset]
            )
            grad_recurrent = (
                grad_state * (1 - update) + weights["state"].mT @ grad_state_proj[t]
            )
        gradients = {
            "input": _sum_outer_products(grad_input_proj, inputs),
            "state": _sum_outer_products(grad_state_proj, states[:-1]),
            "bias": grad_input_proj.sum(axis=(0, 3))[..., None],
        }
        return gradients, weights["input"].mT @ grad_input_proj

    return states[1:], backward


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products over all words and windows."""
    return (left @ right.mT).sum(axis=0)
