"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window."""

from dataclasses import dataclass

import numpy as np

from deedbook.llm.learning import Parameters, sum_by_row

PADDING_ID = 256
_VOCAB_SIZE = PADDING_ID + 1
_UPDATE, _RESET, _CANDIDATE = range(3)


@dataclass(frozen=True)
class BidirectionalGru:
    """A GRU that runs both directions at once. Inputs have shape (position, window), padded with ``PADDING_ID``.

    The gates are hard sigmoids. Padding zeroes the update gate, leaving the hidden state unchanged.
    """

    parameters: Parameters

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "BidirectionalGru":
        input_weights = rng.normal(0, 0.1, (3, 2, _VOCAB_SIZE, hidden_size))
        input_weights[_UPDATE] = np.geomspace(0.9, 0.1, hidden_size)
        input_weights[_RESET] += 0.7
        input_weights[_UPDATE, :, PADDING_ID] = -1e4
        parameters = {
            "inputs": input_weights.reshape(3, 2 * _VOCAB_SIZE, hidden_size),
            "recurrent": rng.normal(0, 1, (3, 2, hidden_size, hidden_size))
            * np.reshape([0.02, 0.05, 0.2], (3, 1, 1, 1)),
            "output": rng.normal(0, 0.3, (2, num_classes, hidden_size)),
            "bias": np.zeros((num_classes, 1)),
        }
        return cls(
            {name: value.astype(np.float32) for name, value in parameters.items()}
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (class, position, window), set to zero at padded positions."""
        return self._classify(self._run(_bidirectional_indices(windows)), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Parameters:
        """Compute gradients of the mean per-byte log loss by backpropagation through time, given one label per window."""
        input_ids = _bidirectional_indices(windows)
        cache = []
        states = self._run(input_ids, cache)
        _, seq_len, batch_size, hidden_size = states.shape
        grad_logits = self._classify(states, windows)
        grad_logits[labels, :, np.arange(batch_size)] -= (windows != PADDING_ID).T
        grad_logits /= max((windows != PADDING_ID).sum(), 1)
        grad_logits = np.stack([grad_logits, grad_logits[:, ::-1]]).reshape(
            2, len(grad_logits), -1
        )
        grad_from_output = (
            grad_logits.swapaxes(1, 2) @ self.parameters["output"]
        ).reshape(states.shape)

        prev_states = np.concatenate(
            [np.zeros_like(states[:, :1]), states[:, :-1]], axis=1
        )
        grad_inputs, grad_hidden_proj = np.empty((2, 3, *states.shape), states.dtype)
        recurrent_transposed = np.ascontiguousarray(
            self.parameters["recurrent"].swapaxes(2, 3)
        )
        grad_from_next_step = 0
        for step in reversed(range(seq_len)):
            gates, candidate, candidate_proj = cache[step]
            grad_state = grad_from_next_step + grad_from_output[:, step]
            grad_candidate = grad_state * gates[_UPDATE] * (1 - candidate * candidate)
            step_grads = np.stack(
                [
                    grad_state * (candidate - prev_states[:, step]),
                    grad_candidate * candidate_proj,
                    grad_candidate,
                ]
            )
            step_grads[:_CANDIDATE] *= (gates > 0) & (gates < 1)
            grad_inputs[:, :, step] = step_grads
            step_grads[_CANDIDATE] *= gates[_RESET]
            grad_hidden_proj[:, :, step] = step_grads
            grad_from_next_step = grad_state * (1 - gates[_UPDATE]) + (
                step_grads @ recurrent_transposed
            ).sum(axis=0)

        row_indices = input_ids.swapaxes(0, 1)
        return {
            "inputs": np.stack(
                [
                    sum_by_row(row_indices, grad_gate, 2 * _VOCAB_SIZE)
                    for grad_gate in grad_inputs
                ]
            ),
            "recurrent": prev_states.reshape(2, -1, hidden_size).swapaxes(1, 2)
            @ grad_hidden_proj.reshape(3, 2, -1, hidden_size),
            "output": grad_logits @ states.reshape(2, -1, hidden_size),
            "bias": grad_logits[0].sum(axis=1, keepdims=True),
        }

    def _run(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return hidden states with shape (direction, step, window, unit)."""
        input_weights = self.parameters["inputs"]
        recurrent_weights = self.parameters["recurrent"]
        seq_len, _, batch_size = input_ids.shape
        states = np.empty(
            (2, seq_len, batch_size, input_weights.shape[-1]), input_weights.dtype
        )
        state = np.zeros_like(states[:, 0])
        for step in range(seq_len):
            inputs = input_weights.take(input_ids[step], axis=1)
            hidden_proj = state @ recurrent_weights
            gates = inputs[:_CANDIDATE]
            candidate = inputs[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            gates.clip(0, 1, out=gates)
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            state += gates[_UPDATE] * (candidate - state)
            states[:, step] = state
            if cache is not None:
                cache.append((gates, candidate, hidden_proj[_CANDIDATE]))
        return states

    def _classify(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        flat_states = states.reshape(2, -1, states.shape[-1])
        forward_logits, backward_logits = (
            self.parameters["output"] @ flat_states.swapaxes(1, 2)
        ).reshape(2, -1, *windows.shape)
        logits = forward_logits + backward_logits[:, ::-1]
        logits += self.parameters["bias"][:, None]
        logits -= logits.max(axis=0)
        probs = np.exp(logits, out=logits)
        probs *= (windows != PADDING_ID) / probs.sum(axis=0)
        return probs


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )
