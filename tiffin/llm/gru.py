"""A NumPy bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (step, feature, sequence). Both directions run in one loop, stacked along a
separate axis, with the second direction reading the input in reverse.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights and zero biases; ``hidden_size`` is per direction."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (hidden_size, 2 * hidden_size),
        "context": (1, hidden_size),
        "output": (1, 2 * hidden_size),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass that computes ``logits`` and caches activations for backpropagation.

    ``mask`` (step, sequence) is True at the steps to attend to; each sequence needs at least one.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> None:
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        hidden_size = weights["recurrent"].shape[-1]
        seq_len, _, batch_size = inputs.shape
        self._hidden = hidden = np.zeros(
            (seq_len + 1, 2, hidden_size, batch_size), inputs.dtype
        )
        self._gates = []
        for step in range(seq_len):
            input_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ hidden[step]
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            recurrent_term = hidden_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * recurrent_term
            )
            hidden[step + 1] = candidate + update * (hidden[step] - candidate)
            self._gates.append((update, reset, recurrent_term, candidate))

        self._states = np.concatenate([hidden[1:, 0], hidden[:0:-1, 1]], axis=1)
        self._keys = np.tanh(weights["attention"] @ self._states)
        attn_scores = np.where(mask[:, None], weights["context"] @ self._keys, -np.inf)
        exp_scores = np.exp(attn_scores - attn_scores.max(axis=0))
        self._focus = exp_scores / exp_scores.sum(axis=0)
        self._pooled = (self._focus * self._states).sum(axis=0)
        self.logits = (weights["output"] @ self._pooled)[0] + weights["output_bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients for the weights and inputs."""
        weights, hidden = self._weights, self._hidden
        d_pooled = weights["output"].T * d_logits
        d_attn_weights = (d_pooled * self._states).sum(axis=1, keepdims=True)
        d_attn_scores = self._focus * (
            d_attn_weights - (self._focus * d_attn_weights).sum(axis=0)
        )
        d_keys = weights["context"].T * d_attn_scores * (1 - self._keys**2)
        d_states = self._focus * d_pooled + weights["attention"].T @ d_keys
        d_forward, d_backward = np.split(d_states, 2, axis=1)
        d_outputs = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_input_proj, d_hidden_proj, d_hidden = [], [], 0
        for step in reversed(range(len(self._gates))):
            update, reset, recurrent_term, candidate = self._gates[step]
            d_hidden = d_hidden + d_outputs[step]
            d_candidate = d_hidden * (1 - update) * (1 - candidate**2)
            d_update = d_hidden * (hidden[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_hidden = d_hidden * update + weights["recurrent"].mT @ d_hidden_proj[-1]
        d_input_proj = np.stack(d_input_proj[::-1])
        d_hidden_proj = np.stack(d_hidden_proj[::-1])

        gradients = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ hidden[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": (d_keys @ self._states.mT).sum(axis=0),
            "context": (d_attn_scores @ self._keys.mT).sum(axis=0),
            "output": (self._pooled @ d_logits)[None],
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one optimization step with learning rate ``lr``."""
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.01 * (gradient**2 - self._square[name])
            self._weights[name] -= (
                lr * self._mean[name] / (np.sqrt(self._square[name]) + 1e-6)
            )
