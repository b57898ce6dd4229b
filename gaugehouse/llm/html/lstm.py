"""A batched bidirectional LSTM layer with backpropagation through time.

Sequences are packed rather than padded. They are sorted by descending length, so those active at
a time step always form a prefix, and both directions are computed in one matrix product.
"""

from collections.abc import Mapping

import numpy as np

from gaugehouse.llm.arrays.ragged import lengths_to_offsets, span_indices

Weights = dict[str, np.ndarray]
_NUM_GATES = 4


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    input_size: int, state_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize both directions, with a forget gate bias of 1 to preserve long-range context."""
    bias = np.zeros((2, 1, _NUM_GATES * state_size))
    bias[..., state_size : 2 * state_size] = 1
    return {
        "input": rng.normal(
            0, input_size**-0.5, (2, input_size, _NUM_GATES * state_size)
        ),
        "recurrent": rng.normal(
            0, state_size**-0.5, (2, state_size, _NUM_GATES * state_size)
        ),
        "gate_bias": bias,
    }


class LstmPass:
    """A forward pass over `inputs`, which holds concatenated sequences of the given lengths.

    `outputs` has one row per input row: the concatenated forward and backward hidden states.
    """

    def __init__(
        self, weights: Mapping[str, np.ndarray], inputs: np.ndarray, lengths: np.ndarray
    ):
        self._weights = weights
        self._order, self._steps = _build_schedule(lengths)
        self._inputs = inputs[self._order]
        self._gates = self._inputs @ weights["input"] + weights["gate_bias"]
        state_size = weights["recurrent"].shape[1]
        # Prepend one row of zeros per sequence as its initial state.
        self._lead = len(lengths)
        self._states = np.zeros((2, self._lead + len(inputs), state_size), inputs.dtype)
        self._cells = np.zeros_like(self._states)

        states = self._states[:, self._lead :]
        cells = self._cells[:, self._lead :]
        for curr, prev in self._steps:
            gates = self._gates[:, curr]
            gates += self._states[:, prev] @ weights["recurrent"]
            gates[..., :-state_size] = sigmoid(gates[..., :-state_size])
            gates[..., -state_size:] = np.tanh(gates[..., -state_size:])
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates)
            cells[:, curr] = in_gate * candidate + forget_gate * self._cells[:, prev]
            states[:, curr] = out_gate * np.tanh(cells[:, curr])
        self.outputs = np.hstack(self._in_input_order(states))

    def gradients(self, grad_outputs: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `grad_outputs` and return the weight and input gradients."""
        grad_states = np.zeros_like(self._states)
        grad_cells = np.zeros_like(self._cells)
        for direction, grad in enumerate(np.hsplit(grad_outputs, 2)):
            grad_states[direction, self._lead :] = grad[self._order[direction]]
        tanh_cells = np.tanh(self._cells[:, self._lead :])
        grad_gates = self._gates * (1 - self._gates)
        _split_gates(grad_gates)[-1][:] = 1 - _split_gates(self._gates)[-1] ** 2
        prev_states = np.empty_like(tanh_cells)

        for curr, prev in reversed(self._steps):
            in_gate, forget_gate, out_gate, candidate = _split_gates(
                self._gates[:, curr]
            )
            grad_state = grad_states[:, self._lead :][:, curr]
            grad_cell = grad_cells[:, self._lead :][:, curr]
            grad_cell += grad_state * out_gate * (1 - tanh_cells[:, curr] ** 2)
            grad_in_gate, grad_forget_gate, grad_out_gate, grad_candidate = (
                _split_gates(grad_gates[:, curr])
            )
            grad_in_gate *= grad_cell * candidate
            grad_forget_gate *= grad_cell * self._cells[:, prev]
            grad_out_gate *= grad_state * tanh_cells[:, curr]
            grad_candidate *= grad_cell * in_gate
            grad_cells[:, prev] = grad_cell * forget_gate
            grad_states[:, prev] += grad_gates[:, curr] @ self._weights["recurrent"].mT
            prev_states[:, curr] = self._states[:, prev]

        grad_weights = {
            "input": self._inputs.mT @ grad_gates,
            "recurrent": prev_states.mT @ grad_gates,
            "gate_bias": grad_gates.sum(axis=1, keepdims=True),
        }
        return grad_weights, self._in_input_order(
            grad_gates @ self._weights["input"].mT
        ).sum(axis=0)

    def _in_input_order(self, packed: np.ndarray) -> np.ndarray:
        unpacked = np.empty_like(packed)
        unpacked[[[0], [1]], self._order] = packed
        return unpacked


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    size = gates.shape[-1] // _NUM_GATES
    return [gates[..., gate * size : (gate + 1) * size] for gate in range(_NUM_GATES)]


def _build_schedule(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the packed row order for each direction and the slices for each time step.

    Each step pairs its slice of the packed rows with the slice holding their previous states.
    """
    sorted_indices = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[sorted_indices]
    lengths = lengths[sorted_indices]
    time_steps = span_indices(np.zeros_like(lengths), lengths)
    forward = np.repeat(starts, lengths) + time_steps
    backward = np.repeat(starts + lengths - 1, lengths) - time_steps
    order = np.stack([forward, backward])[:, np.argsort(time_steps, kind="stable")]

    steps, start, prev_start = [], 0, 0
    for batch_size in np.bincount(time_steps).tolist():
        steps.append(
            (
                slice(start, start + batch_size),
                slice(prev_start, prev_start + batch_size),
            )
        )
        start, prev_start = start + batch_size, len(lengths) + start
    return order, steps
