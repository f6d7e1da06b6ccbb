"""Language identification with a convolutional network over UTF-8 bytes.

Each text is split into fixed-length windows. Filters of several widths are convolved with each
window's byte embeddings and max-pooled, and a softmax layer outputs language probabilities. A
text's probabilities are the mean over all its windows, weighted by byte length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cartilha.llm.arrays import Ragged, iter_chunks, concat_ranges
from cartilha.llm.corpus import with_arrow_columns
from cartilha.llm.training import (
    Adam,
    Weights,
    stratified_sample,
    init_layer_weights,
    softmax,
)

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4, 5)

_LETTER = r"\p{L}"
_PADDING = 256
_EMBEDDING_SIZE = 8
_WIDEST = max(FILTER_WIDTHS)
_WINDOWS_PER_PASS = 1024
_WINDOWS_PER_STEP = 64
_SHORTENED_SHARE = 0.3
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A trained network. Its size depends only on the numbers of filters and languages."""

    languages: tuple[str, ...]
    weights: Weights

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Return probabilities of shape (n_texts, n_languages). Empty texts get all zeros."""
        windows, text_indices = _split_into_windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            batch = windows.between(start, start + _WINDOWS_PER_PASS)
            _, probs = _classify(
                self.weights, _max_pool(self.weights, _pad_windows(batch))
            )
            np.add.at(
                sums,
                text_indices[start : start + len(batch)],
                probs * batch.lengths[:, None],
            )
        return sums / np.maximum(texts.lengths, 1)[:, None]


def train_language_model(
    examples: DataFrame,
    max_documents: int = 8000,
    windows_per_document: int = 8,
    filters_per_width: int = 16,
    steps: int = 500,
) -> LanguageModel:
    """Train the network on the `text` and `lang` columns.

    Samples at most `max_documents` distinct rows, split equally among the languages, and at most
    `windows_per_document` evenly spaced windows from each. Rows with a null language or no letters
    are skipped; if none remain, the model has no languages. Row order doesn't affect the result.
    """

    def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            windows, text_indices = _split_into_windows(Ragged.of_bytes(chunk["text"]))
            counts = np.bincount(text_indices)
            phase = (
                concat_ranges(0, counts) * windows_per_document % counts[text_indices]
            )
            selected = np.flatnonzero(phase < windows_per_document)
            columns = [
                chunk["lang"].take(text_indices[selected]),
                windows.take(selected).to_binary(),
            ]
            yield pa.record_batch(columns, ["lang", "window"])

    valid_examples = examples.select(col("lang").cast("string"), "text")
    valid_examples = valid_examples.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    sample = stratified_sample(valid_examples, max_documents, col("lang"))
    table = sample.mapInArrow(sample_windows, "lang string, window binary").toArrow()
    if not table.num_rows:
        return LanguageModel((), {})
    table = table.sort_by([("lang", "ascending"), ("window", "ascending")])
    labels = table["lang"].combine_chunks().dictionary_encode()
    windows = _pad_windows(Ragged.of_bytes(table["window"].combine_chunks()))
    weights = _fit(windows, labels.indices.to_numpy(), filters_per_width, steps)
    return LanguageModel(tuple(labels.dictionary.to_pylist()), weights)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full `text`, and its probability `score`.

    Null texts and texts without letters get 'und' and 0, as does every text if the model has no
    languages. Ties are broken alphabetically. All rows are preserved, including duplicates, and
    existing columns with the output names are overwritten.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )

    def predict(texts: pa.Array) -> list:
        encoded = Ragged.of_bytes(texts)
        probs = model.probabilities(encoded)
        lang_indices = np.where(
            encoded.lengths > 0, probs.argmax(1), len(model.languages)
        )
        return [
            pa.array([*model.languages, UNDETERMINED]).take(lang_indices),
            probs.max(1).clip(0, 1),
        ]

    valid_text = when(col("text").rlike(_LETTER), col("text"))
    return with_arrow_columns(
        documents, [valid_text], predict, {"lang_pred": "string", "score": "double"}
    )


def _split_into_windows(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return all byte windows and the text index of each. A text's last window may be shorter."""
    counts = -(-texts.lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = texts.starts[text_indices] + concat_ranges(0, counts) * WINDOW_BYTES
    return Ragged(texts.values, np.append(starts, len(texts.values))), text_indices


def _pad_windows(windows: Ragged) -> np.ndarray:
    """Pad the windows into a matrix so that the widest filter can start at every byte."""
    matrix = np.full((len(windows), WINDOW_BYTES + _WIDEST - 1), _PADDING, np.int16)
    matrix[np.arange(matrix.shape[1]) < windows.lengths[:, None]] = windows.values
    return matrix


def _extract_patches(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return a view of the embedding patches, with shape (n_positions, n_windows, n_inputs)."""
    embedded = weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
    patches = sliding_window_view(embedded, _WIDEST * _EMBEDDING_SIZE, axis=1)
    return patches[:, ::_EMBEDDING_SIZE].swapaxes(0, 1)


def _max_pool(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return each filter's maximum response in each window."""
    pooled = np.full(
        (len(windows), len(weights["bias"])), -np.inf, weights["bias"].dtype
    )
    for patch in _extract_patches(weights, windows):
        np.maximum(pooled, patch @ weights["filters"], out=pooled)
    return pooled


def _classify(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + weights["bias"], 0)
    return features, softmax(features @ weights["output"] + weights["prior"])


def _gradients(weights: Weights, windows: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute gradients of the mean cross-entropy. They flow only through the argmax positions."""
    rows = np.arange(len(windows))
    patches = _extract_patches(weights, windows)
    responses = patches @ weights["filters"]
    max_positions = responses.argmax(0)
    features, grad_logits = _classify(weights, responses.max(0))
    grad_logits[rows, labels] -= 1
    grad_logits /= len(windows)

    grad_pooled = grad_logits @ weights["output"].T * (features > 0)
    grad_patches = grad_pooled[:, :, None] * weights["filters"].T
    byte_ids = windows[
        rows[:, None, None], max_positions[:, :, None] + np.arange(_WIDEST)
    ].ravel()
    grad_embedded = grad_patches.reshape(-1, _EMBEDDING_SIZE).T
    return {
        "embedding": np.column_stack(
            [np.bincount(byte_ids, grad, _PADDING + 1) for grad in grad_embedded]
        ),
        "filters": np.einsum(
            "wfi,wf->if", patches[max_positions, rows[:, None]], grad_pooled
        ),
        "bias": grad_pooled.sum(0),
        "output": features.T @ grad_logits,
        "prior": grad_logits.sum(0),
    }


def _fit(
    windows: np.ndarray, labels: np.ndarray, filters_per_width: int, steps: int
) -> Weights:
    rng = np.random.default_rng(0)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    n_inputs = _WIDEST * _EMBEDDING_SIZE
    n_languages = labels.max() + 1
    # Filters of all widths share one matrix, so mask the weights beyond each filter's width.
    filter_mask = np.arange(n_inputs)[:, None] < widths * _EMBEDDING_SIZE
    weights = {
        "embedding": rng.standard_normal((_PADDING + 1, _EMBEDDING_SIZE), np.float32)
        / 2,
        "filters": init_layer_weights(rng, n_inputs, len(widths)) * filter_mask,
        "bias": np.zeros(len(widths), np.float32),
        "output": init_layer_weights(rng, len(widths), n_languages),
        "prior": np.zeros(n_languages, np.float32),
    }
    optimiser = Adam(weights)
    for step in range(steps):
        batch_indices = rng.integers(len(windows), size=_WINDOWS_PER_STEP)
        # Randomly truncate some windows so that the network also learns one- or two-word texts.
        lengths = rng.integers(
            4, WINDOW_BYTES / _SHORTENED_SHARE, (len(batch_indices), 1)
        )
        batch = np.where(
            np.arange(windows.shape[1]) < lengths, windows[batch_indices], _PADDING
        )
        gradients = _gradients(weights, batch, labels[batch_indices])
        gradients["filters"] *= filter_mask
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return weights
