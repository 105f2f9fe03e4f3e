"""A bidirectional GRU for byte-level sequence labelling, and its training loop."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding token for short windows, following the 256 byte values. Leaves the hidden state unchanged.
PADDING = 256
_VOCAB_SIZE = PADDING + 1


class BidirectionalGRU(NamedTuple):
    """Model weights. Gate order: update, reset, candidate. Direction order: forward, backward."""

    inputs: np.ndarray  # (gate, direction, token, hidden)
    recurrent: np.ndarray  # (gate, direction, hidden, hidden)
    outputs: np.ndarray  # (direction, label, hidden)
    bias: np.ndarray  # (label,)

    @classmethod
    def initial(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        shapes = [
            (3, 2, _VOCAB_SIZE, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, n_labels, hidden_size),
            (n_labels,),
        ]
        model = cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))
        # Bias update gates towards zero to retain long-range context; force them to zero for padding.
        model.inputs[0] -= 2
        model.inputs[0, :, PADDING] = -1e4
        return model

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict probabilities (label, position, window) for token `windows` (window, position)."""
        return self._read_out(
            np.stack([state for state, *_ in self._steps(windows)], axis=1)
        )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> BidirectionalGRU:
        """Compute the gradient of mean per-byte cross-entropy by backpropagation through time."""
        steps = list(self._steps(windows))
        states = np.stack([state for state, *_ in steps], axis=1)
        hidden_size = states.shape[-1]
        mask = (windows != PADDING).T
        grad_logits = self._read_out(states)
        grad_logits[labels, :, np.arange(len(labels))] -= 1
        grad_logits *= mask / mask.sum()
        grad_logits_by_dir = np.stack([grad_logits, grad_logits[:, ::-1]]).reshape(
            2, len(grad_logits), -1
        )
        grad_output = (grad_logits_by_dir.mT @ self.outputs).reshape(states.shape)

        prev_states = np.concatenate(
            [np.zeros_like(states[:, :1]), states[:, :-1]], axis=1
        )
        grad_input_proj, grad_hidden_proj = np.empty(
            (2, 3, *states.shape), states.dtype
        )
        grad_state = 0
        for t, (_, update, reset, hidden_proj, candidate) in reversed(
            list(enumerate(steps))
        ):
            grad_state = grad_state + grad_output[:, t]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_gates = [
                grad_state * (candidate - prev_states[:, t]) * update * (1 - update),
                grad_candidate * hidden_proj * reset * (1 - reset),
            ]
            grad_input_proj[:, :, t], grad_hidden_proj[:, :, t] = [
                *grad_gates,
                grad_candidate,
            ], [*grad_gates, grad_candidate * reset]
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj[:, :, t] @ self.recurrent.mT
            ).sum(0)

        flat_indices = (
            _bidirectional_indices(windows).transpose(1, 0, 2)[..., None] * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        grad_embeddings = [
            np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
            for grad in grad_input_proj
        ]
        return BidirectionalGRU(
            np.reshape(grad_embeddings, self.inputs.shape),
            prev_states.reshape(2, -1, hidden_size).mT
            @ grad_hidden_proj.reshape(3, 2, -1, hidden_size),
            grad_logits_by_dir @ states.reshape(2, -1, hidden_size),
            grad_logits.sum(axis=(1, 2)),
        )

    def _steps(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Run both directions together, yielding each state and the activations for backprop."""
        hidden_size = self.inputs.shape[-1]
        embeddings = self.inputs.reshape(3, -1, hidden_size)
        state = np.zeros((2, len(windows), hidden_size), embeddings.dtype)
        for indices in _bidirectional_indices(windows):
            input_proj = embeddings.take(indices, axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            # Compute the sigmoid in place as (1 + tanh(x / 2)) / 2.
            gates += hidden_proj[:2]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = state + update * (candidate - state)
            yield state, update, reset, hidden_proj[2], candidate

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        _, seq_len, batch_size, hidden_size = states.shape
        logits_by_dir = (self.outputs @ states.reshape(2, -1, hidden_size).mT).reshape(
            2, -1, seq_len, batch_size
        )
        logits = logits_by_dir[0] + logits_by_dir[1, :, ::-1] + self.bias[:, None, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding table indices with shape (time, direction, window)."""
    return np.stack([windows.T, windows.T[::-1] + _VOCAB_SIZE], axis=1)


def train(
    model: BidirectionalGRU, batches: list[tuple[np.ndarray, np.ndarray]], rate: float
) -> BidirectionalGRU:
    """Run one Adam step per (windows, labels) batch, with linear learning rate decay to zero."""
    model = BidirectionalGRU(*(weights.copy() for weights in model))
    moments = [np.zeros((2, *weights.shape), weights.dtype) for weights in model]
    for step, batch in enumerate(batches, 1):
        step_size = (
            rate
            * (1 - (step - 1) / len(batches))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        grads = model.gradient(*batch)
        clip_factor = max(1.0, np.sqrt(sum((grad**2).sum() for grad in grads)))
        for weights, grad, (exp_avg, exp_avg_sq) in zip(
            model, grads, moments, strict=True
        ):
            exp_avg += 0.1 * (grad / clip_factor - exp_avg)
            exp_avg_sq += 0.01 * ((grad / clip_factor) ** 2 - exp_avg_sq)
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
    return model
