"""A bidirectional GRU for per-byte classification, trained by backpropagation through time (BPTT).

Texts are processed as batches of windows. Array axes, where present, are ordered as time, gate
(update, reset, candidate), direction, window and hidden unit.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. Its update gate is closed, so the state is unchanged.
PADDING = 256
_SYMBOLS = PADDING + 1
_CLOSED_GATE_BIAS = -40


class ByteGru(NamedTuple):
    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, units: int, n_labels: int, rng: np.random.Generator) -> ByteGru:
        inputs = rng.normal(0, 0.3, (3, 2, _SYMBOLS, units))
        # Vary the update gate bias so that units start with different memory timescales.
        inputs[0] -= np.linspace(-1, 3, units)
        inputs[0, :, PADDING] = _CLOSED_GATE_BIAS
        recurrent = rng.normal(0, units**-0.5, (3, 2, units, units))
        outputs = rng.normal(0, units**-0.5, (2, n_labels, units))
        weights = (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return (time, label, window) probabilities for symbols of shape (time, window)."""
        return self._labelled(self._states(_bidirectional_indices(windows)))

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Return the gradient of the mean per-byte cross-entropy, given one label per window."""
        symbols = _bidirectional_indices(windows)
        tape = []
        states = self._states(symbols, tape)
        d_logits = self._labelled(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (windows != PADDING)[:, None] / np.count_nonzero(windows != PADDING)
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        update, reset, candidate, hidden_proj = (
            np.stack(steps) for steps in zip(*tape)
        )
        d_candidate = update * (1 - candidate**2)
        d_update = (candidate - states[:-1]) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_gates = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
        d_state = d_logits.mT @ self.outputs
        for t in reversed(range(len(symbols))):
            d_gates[t] *= d_state[t]
            if t:
                d_prev_state = (d_gates[t] @ self.recurrent.mT).sum(axis=0)
                d_state[t - 1] += d_prev_state + d_state[t] * (1 - update[t])

        d_recurrent = (states[:-1, None].mT @ d_gates).sum(axis=0)
        d_gates[:, 2] = d_candidate * d_state
        units = states.shape[-1]
        flat_indices = (symbols[..., None] * units + np.arange(units)).ravel()
        size = self.inputs[0].size
        d_inputs = [
            np.bincount(flat_indices, d_gates[:, gate].ravel(), size)
            for gate in range(3)
        ]
        d_outputs = (d_logits @ states[1:]).sum(axis=0)
        d_bias = d_logits[:, 0].sum(axis=(0, 2))[:, None]
        return ByteGru(
            np.reshape(d_inputs, self.inputs.shape), d_recurrent, d_outputs, d_bias
        )

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: np.ndarray,
    ) -> None:
        """Take one Adam step per batch of windows and labels, at the given learning rates."""
        moments = [np.zeros((2, *weights.shape), weights.dtype) for weights in self]
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            for weights, grad, (mean, mean_sq) in zip(
                self, self.gradient(*batch), moments
            ):
                mean += 0.1 * (grad - mean)
                mean_sq += 0.01 * (grad**2 - mean_sq)
                rms = np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8
                weights -= lr * mean / (1 - 0.9**step) / rms

    def _states(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the initial and per-step hidden states, saving activations to ``tape`` for BPTT."""
        table = self.inputs.reshape(3, 2 * _SYMBOLS, -1)
        states = np.empty(
            (len(symbols) + 1, *symbols.shape[1:], table.shape[2]), table.dtype
        )
        states[0] = 0
        for state, next_state, symbol in zip(states, states[1:], symbols):
            gates = table.take(symbol, axis=1)
            hidden_proj = state @ self.recurrent
            (update, reset), candidate = (
                _sigmoid_of_sum(gates[:2], hidden_proj[:2]),
                gates[2],
            )
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= update
            next_state += state
            if tape is not None:
                tape.append((update, reset, candidate, hidden_proj[2]))
        return states

    def _labelled(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states[1:].mT
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the input table row indices for each direction, in processing order."""
    return np.stack([windows, windows[::-1] + _SYMBOLS], axis=1).astype(np.intp)


def _sigmoid_of_sum(values: np.ndarray, addend: np.ndarray) -> np.ndarray:
    """Overwrite ``values`` with ``sigmoid(values + addend)``, using tanh to avoid overflow."""
    values += addend
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
