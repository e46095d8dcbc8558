"""Training and inference for a bidirectional GRU that classifies each byte.

Byte windows are processed in batches. Arrays have shape (step, direction, unit, batch), where the
second direction reads the window backwards. There are no bias terms, since the byte embeddings can
supply them. As a result, padding, which has a zero embedding, leaves a zero hidden state unchanged.
Gates and candidates use the activation ``x / sqrt(1 + x * x)``, which is shaped like tanh but is much
cheaper to compute.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PAD = 0xFF


class BiGru(NamedTuple):
    """Bidirectional GRU weights. Row order in ``inputs`` and ``recurrent`` is update gate, reset gate, candidate."""

    embedding: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def random(cls, num_labels: int, units: int, rng: np.random.Generator) -> BiGru:
        """Initialize random weights, with the embedding size equal to the hidden size."""
        embedding = rng.standard_normal((256, units), np.float32)
        embedding[PAD] = 0
        shapes = ((2, 3 * units, units), (2, 3 * units, units), (2, num_labels, units))
        return cls(
            embedding,
            *(rng.standard_normal(shape, np.float32) * units**-0.5 for shape in shapes),
        )

    def probabilities(
        self, windows: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run the forward pass on bytes (step, batch) and return probabilities (step, label, batch).

        If ``cache`` is given, append each step's activations to it for backpropagation.
        """
        units = self.recurrent.shape[2]
        state = np.zeros((2, units, windows.shape[1]), self.embedding.dtype)
        logits = np.empty(
            (len(windows), 2, self.outputs.shape[1], windows.shape[1]), state.dtype
        )
        for step, symbols in enumerate(_stack_bidirectional(windows)):
            embedded = self.embedding.take(symbols, axis=0)
            input_proj = self.inputs @ embedded.mT
            hidden_proj = self.recurrent @ state
            gates = input_proj[:, : 2 * units]
            candidate = input_proj[:, 2 * units :]
            gates += hidden_proj[:, : 2 * units]
            _apply_activation(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[:, units:] * hidden_proj[:, 2 * units :]
            _apply_activation(candidate)
            next_state = candidate - state
            next_state *= gates[:, :units]
            next_state += state
            if cache is not None:
                cache.append(
                    (
                        embedded,
                        state,
                        gates,
                        hidden_proj[:, 2 * units :],
                        candidate,
                        next_state,
                    )
                )
            state = next_state
            np.matmul(self.outputs, state, out=logits[step])
        probs = logits[:, 0] + logits[::-1, 1]
        probs -= probs.max(axis=1, keepdims=True)
        np.exp(probs, out=probs)
        probs /= probs.sum(axis=1, keepdims=True)
        return probs

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> BiGru:
        """Compute gradients by backpropagation through time.

        The loss is the mean cross-entropy of all non-padding bytes against their window's label.
        """
        units = self.recurrent.shape[2]
        cache = []
        valid_mask = windows != PAD
        d_logits = self.probabilities(windows, cache)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= valid_mask[:, None] / valid_mask.sum()
        grads = BiGru(*map(np.zeros_like, self))
        d_state, d_embedded = 0, []
        for d_step_logits, values in zip(
            _stack_bidirectional(d_logits)[::-1], reversed(cache)
        ):
            embedded, state, gates, hidden_proj, candidate, next_state = values
            update, reset = gates[:, :units], gates[:, units:]
            d_state = d_state + self.outputs.mT @ d_step_logits
            d_candidate = d_state * update * _activation_derivative(candidate)
            d_gates = (
                np.hstack([d_state * (candidate - state), d_candidate * hidden_proj])
                * _activation_derivative(2 * gates - 1)
                / 2
            )
            d_input_proj = np.hstack([d_gates, d_candidate])
            d_hidden_proj = np.hstack([d_gates, d_candidate * reset])
            grads.outputs[:] += d_step_logits @ next_state.mT
            grads.inputs[:] += d_input_proj @ embedded
            grads.recurrent[:] += d_hidden_proj @ state.mT
            d_embedded.append(d_input_proj.mT @ self.inputs)
            d_state = d_state * (1 - update) + self.recurrent.mT @ d_hidden_proj
        symbols = _stack_bidirectional(windows)[::-1].ravel().astype(np.intp)
        for unit, values in enumerate(np.stack(d_embedded).reshape(-1, units).T):
            grads.embedding[:PAD, unit] = np.bincount(symbols, values, 256)[:PAD]
        return grads


def train(
    network: BiGru,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Train ``network`` in place with Adam, decaying the learning rate linearly from ``rate`` to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, network.gradients(*next_batch()), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _apply_activation(values: np.ndarray) -> None:
    scale = np.square(values)
    scale += 1
    values /= np.sqrt(scale, out=scale)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of :func:`_apply_activation` from its output."""
    complement = np.abs(1 - activations * activations)
    return complement * np.sqrt(complement)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
