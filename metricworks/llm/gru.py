"""A bidirectional gated recurrent unit (GRU) network that classifies each byte of a window.

Arrays are laid out so that one NumPy call advances both directions for a batch of windows. The
first axis of the weights indexes the update gate, reset gate and candidate state. Gates use the
hard sigmoid, which costs an eighth as much as the logistic sigmoid.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Pads a window after the end of its text. Its embedding stays zero, which leaves a zero state
# unchanged, so the backward direction starts from a zero state at the last non-padding byte.
PAD = 256
_VOCAB_SIZE = PAD + 1


class _StepCache(NamedTuple):
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """The network's weights. Biases of the recurrent layer are folded into the embedding."""

    embedding: np.ndarray  # (3, 2 directions * vocab size, hidden)
    recurrent: np.ndarray  # (3, 2 directions, hidden, hidden)
    readout: np.ndarray  # (2 directions, classes, hidden)
    bias: np.ndarray  # (classes,)

    @classmethod
    def random(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteGru:
        """Initialise random weights, varying the update gate bias so units forget at different rates."""
        embedding = rng.normal(0, 1, (3, 2 * _VOCAB_SIZE, hidden_size)) * [
            [[0.03]],
            [[0.1]],
            [[0.5]],
        ]
        embedding[0] += np.linspace(0.1, 0.9, hidden_size)
        embedding[1] += 0.5
        embedding[:, PAD::_VOCAB_SIZE] = 0
        recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        recurrent[:2] *= 0.1
        readout = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        weights = (embedding, recurrent, readout, np.zeros(num_classes))
        return cls(*[weight.astype(np.float32) for weight in weights])

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (classes, positions, windows), with zeros for padding."""
        states = np.empty(
            (2, *windows.T.shape, self.recurrent.shape[-1]), self.bias.dtype
        )
        for position, step in enumerate(self._run(_embedding_indices(windows))):
            states[0, position], states[1, -1 - position] = step.state
        return self._probabilities(states, windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _embedding_indices(windows)
        steps = list(self._run(input_ids))
        states = _flip_backward(np.stack([step.state for step in steps], axis=1))
        hidden_size = states.shape[-1]

        valid_mask = windows.T != PAD
        grad_logits = self._probabilities(states, windows)
        grad_logits[labels, :, np.arange(len(windows))] -= valid_mask.T
        grad_logits = grad_logits.reshape(len(grad_logits), -1) / int(valid_mask.sum())
        grad_outputs = _flip_backward(
            (grad_logits.T @ self.readout).reshape(states.shape)
        )

        grad_inputs = np.empty((3, *input_ids.shape, hidden_size), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        recurrent_transposed = self.recurrent.mT.copy()
        grad_from_next = initial_state = np.zeros_like(steps[0].state)
        for position in reversed(range(len(steps))):
            gates, hidden_projection, candidate, _ = steps[position]
            prev_state = steps[position - 1].state if position else initial_state
            grad_state = grad_from_next + grad_outputs[:, position]
            grad_candidate = grad_state * gates[0] * (1 - candidate * candidate)
            grad_gates = np.stack(
                [
                    grad_state * (candidate - prev_state),
                    grad_candidate * hidden_projection,
                ]
            )
            grad_gates *= (gates > 0) & (gates < 1)
            grad_inputs[:2, position], grad_inputs[2, position] = (
                grad_gates,
                grad_candidate,
            )
            grad_projections = np.concatenate([grad_gates, [grad_candidate * gates[1]]])
            grad_recurrent += prev_state.mT @ grad_projections
            grad_from_next = grad_state * (1 - gates[0]) + (
                grad_projections @ recurrent_transposed
            ).sum(axis=0)

        flat_indices = (
            input_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        grad_sums = [
            np.bincount(flat_indices, grad.ravel(), self.embedding[0].size)
            for grad in grad_inputs
        ]
        grad_embedding = np.reshape(grad_sums, self.embedding.shape).astype(
            states.dtype
        )
        grad_embedding[:, PAD::_VOCAB_SIZE] = 0
        grad_readout = grad_logits @ states.reshape(2, -1, hidden_size)
        return ByteGru(
            grad_embedding, grad_recurrent, grad_readout, grad_logits.sum(axis=1)
        )

    def _run(self, input_ids: np.ndarray) -> Iterator[_StepCache]:
        state = np.zeros(
            (*input_ids.shape[1:], self.recurrent.shape[-1]), self.bias.dtype
        )
        for step_ids in input_ids:
            inputs = self.embedding.take(step_ids, axis=1, mode="clip")
            projections = state @ self.recurrent
            gates, candidate = inputs[:2], inputs[2]
            gates += projections[:2]
            gates.clip(0, 1, out=gates)
            candidate += gates[1] * projections[2]
            np.tanh(candidate, out=candidate)
            delta = candidate - state
            delta *= gates[0]
            state = np.add(state, delta, out=delta)
            yield _StepCache(gates, projections[2], candidate, state)

    def _probabilities(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        forward, backward = self.readout @ states.reshape(2, -1, states.shape[-1]).mT
        scores = np.add(forward, backward, out=forward)
        scores += self.bias[:, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (windows.T != PAD).ravel() / scores.sum(axis=0)
        return scores.reshape(-1, *windows.T.shape)


def _embedding_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding indices of shape (steps, directions, windows). Direction 1 is reversed."""
    time_major = windows.T.astype(np.intp, order="C")
    return np.stack([time_major, time_major[::-1] + _VOCAB_SIZE], axis=1)


def _flip_backward(states: np.ndarray) -> np.ndarray:
    """Reverse the backward direction's states, converting between processing and text order."""
    return np.stack([states[0], states[1, ::-1]])
