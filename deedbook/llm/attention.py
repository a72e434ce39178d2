"""A single-layer causal self-attention model small enough to train on and score an entire corpus."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from deedbook.llm.learning import Adam, Parameters, RowAccumulator
from deedbook.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

BOUNDARY = 0
# Each window has WINDOW input tokens. The last STRIDE positions predict the next token; the rest are context only.
WINDOW, STRIDE = 20, 16
# At equal compute, more mixture components predict better than wider embeddings.
_WIDTH, _COMPONENTS = 4, 32
# Windows per chunk, sized so that intermediate arrays fit in the CPU cache.
_CHUNK_SIZE = 256
# Distance from each query position back to each key position. The causal mask hides future positions.
_DISTANCES = np.arange(WINDOW - STRIDE, WINDOW)[:, None] - np.arange(WINDOW)
_CAUSAL_MASK = _DISTANCES >= 0
_EPSILON = 1e-6


@dataclass(frozen=True)
class Windows:
    """Sliding windows in which every token and end-of-sequence marker is a target exactly once."""

    symbols: np.ndarray
    predicted: np.ndarray
    owners: np.ndarray

    @classmethod
    def over(cls, sequences: Ragged) -> "Windows":
        """Build windows, padding each sequence with ``BOUNDARY`` so that no window spans two sequences."""
        left_padding = WINDOW - STRIDE + 1
        window_counts = sequences.lengths // STRIDE + 1
        offsets = lengths_to_offsets(left_padding + window_counts * STRIDE)
        padded = np.full(offsets[-1] + WINDOW + 1, BOUNDARY, sequences.values.dtype)
        for offset, tokens in zip(offsets + left_padding, sequences):
            padded[offset : offset + len(tokens)] = tokens
        sequence_indices = np.repeat(np.arange(len(sequences)), window_counts)
        starts = concat_ranges(0, window_counts) * STRIDE
        target_mask = (
            np.arange(STRIDE) <= (sequences.lengths[sequence_indices] - starts)[:, None]
        )
        return cls(
            sliding_window_view(padded, WINDOW + 1)[offsets[sequence_indices] + starts],
            target_mask,
            sequence_indices,
        )

    def __len__(self) -> int:
        return len(self.owners)


class _AttentionOutput(NamedTuple):
    embedded: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    affinity_slopes: np.ndarray
    attention: np.ndarray
    inverse_totals: np.ndarray
    context: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A language model that uses causal attention to weight a mixture of learned next-token distributions.

    The mixture is normalized without a pass over the vocabulary. With a single head, the key and value
    projections are absorbed into the ``query`` and ``context`` matrices.
    """

    parameters: Parameters

    @classmethod
    def untrained(cls, token_counts: np.ndarray) -> "AttentionModel":
        """Initialize a model that approximates the unigram distribution."""
        rng = np.random.default_rng(0)
        parameters = {
            "embedding": rng.normal(0, 0.1, (len(token_counts), _WIDTH)),
            "query": rng.normal(0, 0.02, (_WIDTH, _WIDTH)),
            "distance": np.ones(WINDOW),
            "own": rng.normal(0, 0.1, (_WIDTH, _COMPONENTS)),
            "context": rng.normal(0, 0.1, (_WIDTH, _COMPONENTS)),
            "components": np.log(token_counts + 0.5)
            + rng.normal(0, 1, (_COMPONENTS, len(token_counts))),
        }
        return cls(
            {name: value.astype(np.float32) for name, value in parameters.items()}
        )

    def flattened(self) -> np.ndarray:
        return np.concatenate([value.ravel() for value in self.parameters.values()])

    def with_values(self, flat_values: np.ndarray) -> "AttentionModel":
        sizes = [value.size for value in self.parameters.values()]
        parts = zip(self.parameters.items(), np.split(flat_values, np.cumsum(sizes)))
        return AttentionModel(
            {
                name: part.reshape(old.shape).astype(old.dtype)
                for (name, old), part in parts
            }
        )

    def trained(
        self, windows: Windows, *, batch: int, rate: float, steps: int | None = None
    ) -> "AttentionModel":
        """Return a copy trained on shuffled windows for one epoch, or for ``steps`` steps if given."""
        model = self.with_values(self.flattened())
        order = np.random.default_rng(0).permutation(len(windows))
        order = order if steps is None else np.resize(order, steps * batch)
        optimizer = Adam(model.parameters, rate, -(-len(order) // batch))
        for start in range(0, len(order), batch):
            batch_indices = order[start : start + batch]
            optimizer.step(
                model.gradients(
                    windows.symbols[batch_indices], windows.predicted[batch_indices]
                )
            )
        return model

    def log10_probabilities(self, sequences: Ragged) -> np.ndarray:
        """Return the log10 probability of each sequence, including its end-of-sequence marker."""
        windows = Windows.over(sequences)
        components = self._components()
        position_bias = self._offsets()
        window_log_probs = np.empty(len(windows))
        for start in range(0, len(windows), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            chunk_tokens = windows.symbols[chunk].astype(np.intp)
            targets = chunk_tokens[:, -STRIDE:].ravel()
            gates = self._gates(self._attend(chunk_tokens[:, :-1], position_bias))[0]
            gate_totals = _sum_last_axis(gates)
            gates *= components.take(targets, axis=0)
            log_probs = np.log10(_sum_last_axis(gates) / gate_totals).reshape(
                -1, STRIDE
            )
            window_log_probs[chunk] = np.einsum(
                "ij,ij->i", log_probs, windows.predicted[chunk]
            )
        return np.bincount(windows.owners, window_log_probs, len(sequences)).astype(
            np.float64
        )

    def gradients(self, tokens: np.ndarray, target_mask: np.ndarray) -> Parameters:
        """Compute gradients of the mean log loss over the positions selected by ``target_mask``."""
        weights = self.parameters
        components = self._components()
        position_bias = self._offsets()
        loss_weights = target_mask.astype(components.dtype) / int(target_mask.sum())
        responsibilities = RowAccumulator(*components.shape, loss_weights.dtype)
        grad_embedding = RowAccumulator(len(components), _WIDTH, loss_weights.dtype)
        # Training amplifies rounding errors, so the summation order over the batch must not depend on chunking.
        query_inputs, context, batch_grad_queries = np.empty(
            (3, loss_weights.size, _WIDTH), loss_weights.dtype
        )
        batch_grad_gates = np.empty(
            (loss_weights.size, _COMPONENTS), loss_weights.dtype
        )
        grad_position_bias = 0
        for start in range(0, len(tokens), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            rows = slice(start * STRIDE, (start + _CHUNK_SIZE) * STRIDE)
            chunk_tokens = tokens[chunk].astype(np.intp)
            attn_output = self._attend(chunk_tokens[:, :-1], position_bias)
            targets = chunk_tokens[:, -STRIDE:].ravel()
            gates, gate_slopes = self._gates(attn_output)

            gate_totals = _sum_last_axis(gates)
            grad_gates = components.take(targets, axis=0)
            joint = np.multiply(gates, grad_gates, out=gates)
            joint_scale = _expand_row_values(
                loss_weights[chunk].ravel() / _sum_last_axis(joint), joint
            )
            joint *= joint_scale
            responsibilities.add(targets, joint)
            grad_gates *= joint_scale
            np.subtract(
                _expand_row_values(loss_weights[chunk].ravel() / gate_totals, joint),
                grad_gates,
                out=grad_gates,
            )
            grad_gates = np.multiply(
                grad_gates, gate_slopes, out=batch_grad_gates[rows]
            )
            grad_query_inputs = grad_gates @ (4 * weights["own"].T)
            grad_context = grad_gates @ (4 * weights["context"].T)

            grad_context *= attn_output.inverse_totals
            grad_weighted_sums = grad_context.reshape(attn_output.queries.shape)
            grad_scores = (4 * grad_weighted_sums) @ attn_output.embedded.swapaxes(1, 2)
            grad_scores -= _expand_row_values(
                4 * _sum_last_axis(grad_context * attn_output.context), grad_scores
            )
            grad_scores *= attn_output.affinity_slopes
            grad_queries = (grad_scores @ attn_output.embedded).reshape(
                attn_output.own.shape
            )
            grad_embedded = attn_output.attention.swapaxes(1, 2) @ grad_weighted_sums
            grad_embedded += grad_scores.swapaxes(1, 2) @ attn_output.queries
            grad_query_inputs += grad_queries @ weights["query"].T
            grad_embedded[:, -STRIDE:] += grad_query_inputs.reshape(
                attn_output.queries.shape
            )
            grad_embedding.add(chunk_tokens[:, :-1], grad_embedded)
            query_inputs[rows], context[rows], batch_grad_queries[rows] = (
                attn_output.own,
                attn_output.context,
                grad_queries,
            )
            grad_scores[0] += grad_position_bias
            grad_position_bias = grad_scores.sum(axis=0)
        return {
            "embedding": grad_embedding.table,
            "query": query_inputs.T @ batch_grad_queries,
            "distance": np.bincount(
                _DISTANCES[_CAUSAL_MASK], grad_position_bias[_CAUSAL_MASK]
            ).astype(components.dtype),
            "own": 4 * (query_inputs.T @ batch_grad_gates),
            "context": 4 * (context.T @ batch_grad_gates),
            "components": np.ascontiguousarray(
                (
                    components * responsibilities.table.sum(axis=0)
                    - responsibilities.table
                ).T
            ),
        }

    def _components(self) -> np.ndarray:
        """Return probabilities with shape (token, component), where each component sums to one."""
        logits = self.parameters["components"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True)) + 1e-12
        return np.ascontiguousarray(
            (exp_logits / exp_logits.sum(axis=1, keepdims=True)).T
        )

    def _offsets(self) -> np.ndarray:
        """Return the causally masked relative position bias to add to the attention scores."""
        return np.where(_CAUSAL_MASK, self.parameters["distance"][_DISTANCES], -np.inf)

    def _attend(
        self, tokens: np.ndarray, position_bias: np.ndarray
    ) -> _AttentionOutput:
        embedded = self.parameters["embedding"].take(tokens, axis=0)
        query_inputs = embedded[:, -STRIDE:].reshape(-1, _WIDTH)
        queries = (query_inputs @ self.parameters["query"]).reshape(-1, STRIDE, _WIDTH)
        scores = queries @ embedded.swapaxes(1, 2)
        scores += position_bias
        attention, score_slopes = _relu_powers(scores)
        inverse_totals = _expand_row_values(
            1 / (_sum_last_axis(attention) + _EPSILON), query_inputs
        )
        context = (attention @ embedded).reshape(query_inputs.shape)
        context *= inverse_totals
        return _AttentionOutput(
            embedded,
            query_inputs,
            queries,
            score_slopes,
            attention,
            inverse_totals,
            context,
        )

    def _gates(self, attn_output: _AttentionOutput) -> tuple[np.ndarray, np.ndarray]:
        """Return each prediction's unnormalized mixture weights, and their derivatives without the factor of 4."""
        activations = attn_output.own @ self.parameters["own"]
        activations += attn_output.context @ self.parameters["context"]
        activations += 1
        gates, gate_slopes = _relu_powers(activations)
        gates += _EPSILON
        return gates, gate_slopes


def _relu_powers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ReLU^4 (computed in place) and ReLU^3. (1 + x/4)^4 approximates softmax's much slower exp(x)."""
    values.clip(0, np.inf, out=values)
    cubes = values * values
    cubes *= values
    values *= cubes
    return values, cubes


def _expand_row_values(row_values: np.ndarray, template: np.ndarray) -> np.ndarray:
    """Repeat each row's value to match the shape of ``template``. Faster than broadcasting for short rows."""
    return row_values.repeat(template.shape[-1]).reshape(template.shape)


def _sum_last_axis(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )
