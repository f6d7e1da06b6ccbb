"""A neural network that predicts a masked token from its left and right context.

The output is a hierarchical softmax: a softmax predicts the token's class, then the internal nodes
("forks") of that class's binary tree predict its vocabulary entry. The computation is memory-bound,
so arrays hold one row per example or branch decision, matching the embedding table layout, and are
updated in place.
"""

from typing import NamedTuple

import numpy as np

from cartilha.llm.arrays import Ragged, run_start_mask
from cartilha.llm.short_rows import (
    expand_to_rows,
    scatter_add_rows,
    gather,
    blocked_matmul,
    row_sums,
    sum_sorted_segments,
    blocked_transpose_matmul,
)
from cartilha.llm.token_tree import PathLevels
from cartilha.llm.training import Weights, init_layer_weights, sigmoid

CONTEXT_RADIUS = 2
# Input symbol used to pad both ends of a document.
PAD_SYMBOL = 0

_CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)
_EMBEDDING_SIZE, _HIDDEN_SIZE = 8, 32
# Up to this exponent, the product of two exponentials stays well within float32 range.
_MAX_SAFE_EXPONENT = 30
# Weights with one row per entry or tree node. Each training step updates only a few rows.
EMBEDDING_TABLES = ("entries", "forks")


class EntryInputs(NamedTuple):
    """Inputs that distinguish tokens within a class. Without them, the network uses classes only."""

    # Each example's context tokens, as indices into the entry embedding table.
    neighbours: np.ndarray
    # The tree path to each entry, and the count-based log odds of each internal node.
    paths: Ragged
    log_odds: np.ndarray
    # Each example's target entry. Defaults to one example per entry, in order.
    own: np.ndarray | None = None

    def own_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each example's target path in `paths`."""
        if self.own is None:
            return self.paths.starts, self.paths.lengths
        starts = gather(self.paths.offsets, self.own)
        return starts, gather(self.paths.offsets[1:], self.own) - starts


class SparseGradient(NamedTuple):
    """An embedding table's gradient as unique row indices and values. All other rows are zero."""

    numbers: np.ndarray
    values: np.ndarray


class RowAdagrad:
    """Adagrad optimiser with one learning rate per row. Updates the table in place."""

    def __init__(self, table: np.ndarray, initial_accumulator: float):
        self._table = table
        self._squares = np.full(len(table), initial_accumulator, np.float32)
        # View each row as a single item so it is copied as a block, not element by element.
        self._items = table.view((np.void, table.shape[1] * table.itemsize))[:, 0]

    def step(self, gradient: SparseGradient, learning_rate: float) -> None:
        """Apply one Adagrad update to the rows in `gradient`."""
        indices, values = gradient
        sum_squares = gather(self._squares, indices) + row_sums(values * values)
        self._squares[indices] = sum_squares
        updated_rows = expand_to_rows(
            -learning_rate / np.sqrt(sum_squares), values.shape[1]
        )
        updated_rows *= values
        updated_rows += gather(self._table, indices)
        self._items[indices] = updated_rows.view(self._items.dtype)[:, 0]


def init_weights(n_symbols: int, class_priors: np.ndarray) -> Weights:
    """Initialise the network to predict each class's corpus frequency regardless of context."""
    rng = np.random.default_rng(0)
    return {
        "embedding": rng.standard_normal((n_symbols, _EMBEDDING_SIZE), np.float32) / 4,
        "hidden": init_layer_weights(
            rng, len(_CONTEXT_OFFSETS) * _EMBEDDING_SIZE, _HIDDEN_SIZE
        ),
        "hidden_bias": np.zeros((_HIDDEN_SIZE, 1), np.float32),
        "output": np.zeros((len(class_priors), _HIDDEN_SIZE), np.float32),
        "output_bias": np.log(class_priors).astype(np.float32)[:, None],
    }


def init_entry_weights(n_entries: int, n_nodes: int) -> Weights:
    """Initialise the extra weights for `EntryInputs` so each node starts at its count-based odds."""
    return {
        "query": init_layer_weights(
            np.random.default_rng(1), _HIDDEN_SIZE, _EMBEDDING_SIZE
        ),
        "entries": np.zeros((1 + n_entries, _EMBEDDING_SIZE), np.float32),
        "forks": np.zeros((n_nodes, _EMBEDDING_SIZE), np.float32),
    }


def fold_entry_embeddings(weights: Weights, symbols: np.ndarray) -> Weights:
    """Sum the symbol and entry embeddings into a single table, indexed by entry, for inference."""
    embeddings = gather(weights["embedding"], symbols)
    embeddings += weights["entries"]
    return {name: weights[name] for name in weights if name != "entries"} | {
        "embedding": embeddings
    }


def concat_with_padding(symbols: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate documents with padding around each; return the sequence and token positions."""
    positions = np.arange(len(symbols.values)) + (symbols.owners() + 1) * CONTEXT_RADIUS
    sequence = np.full(
        len(positions) + (len(symbols) + 1) * CONTEXT_RADIUS, PAD_SYMBOL, np.int32
    )
    sequence[positions] = symbols.values
    return sequence, positions


def gather_contexts(sequence: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the context window around each position, excluding the centre symbol."""
    contexts = np.empty((len(positions), len(_CONTEXT_OFFSETS)), np.intp)
    for column, offset in enumerate(_CONTEXT_OFFSETS):
        contexts[:, column] = gather(sequence, positions + offset)
    return contexts


def log_probabilities(
    weights: Weights,
    contexts: np.ndarray,
    classes: np.ndarray,
    entries: EntryInputs | None = None,
) -> np.ndarray:
    """Return the natural log probability of each target class, or entry, given its context."""
    hidden = _hidden(weights, _embed_contexts(weights, contexts, entries))
    log_probs = _ClassSoftmax(weights, hidden, classes).log_probabilities()
    if entries is None:
        return log_probs
    starts, lengths = entries.own_paths()
    log_probs = log_probs.astype(np.float64)
    rows_with_path = np.flatnonzero(lengths > 0)
    paths = entries.paths.cut(
        gather(starts, rows_with_path), gather(lengths, rows_with_path)
    )
    node_ids = (paths.values >> 1).astype(np.intp)
    products = blocked_matmul(hidden, weights["query"]).repeat(lengths, axis=0)
    products *= gather(weights["forks"], node_ids)
    logits = row_sums(products) + gather(entries.log_odds, node_ids)
    logits *= (2 * (paths.values & 1) - 1).astype(logits.dtype)
    branch_log_probs = np.minimum(logits, 0) - np.log1p(np.exp(-np.abs(logits)))
    log_probs[rows_with_path] += np.add.reduceat(
        branch_log_probs.astype(np.float64), paths.starts
    )
    return log_probs


def gradients(
    weights: Weights,
    contexts: np.ndarray,
    classes: np.ndarray,
    entries: EntryInputs | None = None,
) -> dict[str, np.ndarray | SparseGradient]:
    """Compute mean negative log-likelihood gradients, as `SparseGradient` for EMBEDDING_TABLES."""
    inputs = _embed_contexts(weights, contexts, entries)
    hidden = _hidden(weights, inputs)
    grad_hidden, grads = _ClassSoftmax(weights, hidden, classes).gradients()
    if entries is not None:
        queries = blocked_matmul(hidden, weights["query"])
        grad_queries, grads["forks"] = _tree_gradients(weights, queries, entries)
        grads["query"] = blocked_transpose_matmul(grad_queries, hidden).T
        grad_hidden += blocked_matmul(grad_queries, weights["query"].T)
    grad_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
    grads["hidden"] = blocked_transpose_matmul(inputs, grad_hidden)
    grads["hidden_bias"] = row_sums(grad_hidden.T)[:, None]
    del inputs, hidden
    grad_inputs = blocked_matmul(grad_hidden, weights["hidden"].T).reshape(
        -1, _EMBEDDING_SIZE
    )
    return grads | _embedding_gradients(weights, contexts, entries, grad_inputs)


class _ClassSoftmax:
    """Softmax over classes, stored in factored form as exp(logit) * exp(bias) / row total.

    The bias factors and row totals are applied to smaller arrays to save passes over the full
    matrix of exponentials.
    """

    def __init__(self, weights: Weights, hidden: np.ndarray, classes: np.ndarray):
        self._output = weights["output"]
        self._hidden = hidden
        self._classes = classes
        bias = weights["output_bias"][:, 0] - weights["output_bias"].max()
        logits = blocked_matmul(hidden, self._output.T)
        self._own = np.arange(0, logits.size, len(bias)) + classes
        target_logits = gather(logits.ravel(), self._own)
        if max(logits.max(), -target_logits.min(), -bias.min()) > _MAX_SAFE_EXPONENT:
            logits += bias
            logits -= logits.max(1, keepdims=True)
            target_logits = gather(logits.ravel(), self._own)
            bias = np.zeros_like(bias)
        self._own_logits = target_logits + gather(bias, classes)
        self._powers = np.exp(logits, out=logits)
        self._factors = np.exp(bias)
        self._totals = self._powers @ self._factors

    def log_probabilities(self) -> np.ndarray:
        """Return the log probability of each example's target class."""
        return self._own_logits - np.log(self._totals)

    def gradients(self) -> tuple[np.ndarray, Weights]:
        """Return hidden activation and output layer gradients. Overwrites the cached exponentials."""
        error = self._powers
        factors = self._factors[:, None] / len(self._classes)
        error.ravel()[self._own] -= self._totals / gather(self._factors, self._classes)
        grad_hidden = blocked_matmul(error, self._output * factors)
        scaled = expand_to_rows(1 / self._totals, _HIDDEN_SIZE)
        grad_hidden *= scaled
        scaled *= self._hidden
        return grad_hidden, {
            "output": blocked_transpose_matmul(error, scaled) * factors,
            "output_bias": ((1 / self._totals) @ error)[:, None] * factors,
        }


def _embed_contexts(
    weights: Weights, contexts: np.ndarray, entries: EntryInputs | None
) -> np.ndarray:
    inputs = gather(weights["embedding"], contexts)
    if entries is not None and "entries" in weights:
        inputs += gather(weights["entries"], entries.neighbours)
    return inputs.reshape(len(contexts), -1)


def _hidden(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    hidden = blocked_matmul(inputs, weights["hidden"])
    hidden += weights["hidden_bias"].T
    return np.tanh(hidden, out=hidden)


def _tree_gradients(
    weights: Weights, queries: np.ndarray, entries: EntryInputs
) -> tuple[np.ndarray, SparseGradient]:
    """Return the gradients of the tree path loss with respect to the queries and node vectors."""
    levels = PathLevels(entries.paths.values, *entries.own_paths())
    node_vectors = gather(weights["forks"], levels.forks)
    node_queries = gather(queries, levels.owners)
    logits = row_sums(node_vectors * node_queries) + gather(
        entries.log_odds, levels.forks
    )
    grad_logits = expand_to_rows(
        (sigmoid(logits) - levels.sides) / len(queries), _EMBEDDING_SIZE
    )
    grad_queries = levels.sums(np.multiply(node_vectors, grad_logits, out=node_vectors))
    grad_nodes = np.multiply(node_queries, grad_logits, out=grad_logits)
    del node_vectors, node_queries
    return grad_queries, _rows(levels.forks, grad_nodes)


def _embedding_gradients(
    weights: Weights,
    contexts: np.ndarray,
    entries: EntryInputs | None,
    grad_inputs: np.ndarray,
) -> dict[str, np.ndarray | SparseGradient]:
    """Accumulate the context tokens' gradients into symbol and entry embedding gradients."""
    symbols = contexts.ravel()
    grads = {"embedding": np.zeros_like(weights["embedding"])}
    if entries is not None:
        # Pre-aggregate by (entry, symbol) once and reuse the sums for both tables.
        first_indices, grad_inputs = sum_sorted_segments(
            grad_inputs, entries.neighbours.ravel(), symbols
        )
        grad_entries = SparseGradient(
            gather(entries.neighbours.ravel(), first_indices), grad_inputs
        )
        grads["entries"] = (
            grad_entries
            if run_start_mask(grad_entries.numbers).all()
            else _rows(*grad_entries)
        )
        symbols = gather(symbols, first_indices)
    scatter_add_rows(grads["embedding"], symbols.astype(np.intp), grad_inputs)
    return grads


def _rows(indices: np.ndarray, values: np.ndarray) -> SparseGradient:
    first_indices, sums = sum_sorted_segments(values, indices)
    return SparseGradient(gather(indices, first_indices), sums)
