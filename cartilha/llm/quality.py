"""A quality classifier that learns passage importance from document-level labels.

Each document is a bag of passages. A dense layer encodes each passage, gated attention weights the
passages within a bag, and a logistic unit scores their weighted sum (Ilse, Tomczak and Welling,
"Attention-based Deep Multiple Instance Learning", 2018).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from cartilha.llm.arrays import Ragged, iter_chunks, concat_ranges
from cartilha.llm.corpus import with_arrow_columns
from cartilha.llm.training import (
    Adam,
    Weights,
    stratified_sample,
    init_layer_weights,
    sigmoid,
)
from cartilha.llm.words import tokenize_whitespace

PASSAGE_BYTES = 512

# Bytes up to 127 each have their own bin, and higher bytes share 16 bins. Words are binned by hash.
_BYTE_BIN = np.concatenate([np.arange(128), 128 + np.arange(128) // 8])
_BYTE_BINS = 144
_WORD_BINS = 128
_LENGTH_BINS = 16
_ECHO_LAGS = 4
_N_FEATURES = _BYTE_BINS + _WORD_BINS + _LENGTH_BINS + _ECHO_LAGS + 2
_FEATURE_LEVELS = 255

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.2


@dataclass(frozen=True)
class QualityModel:
    """A trained network with a fixed size of about 40 KB."""

    weights: Weights

    def assess(self, texts: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return each text's score and per-passage attention weights."""
        bags = extract_passage_features(texts)
        activations = _forward(self.weights, bags)
        return activations.scores.astype(np.float64), Ragged(
            activations.attention, bags.offsets
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    passages_per_document: int = 32,
    steps: int = 600,
) -> QualityModel:
    """Train the classifier on the texts in `documents` and the 0/1 labels in `labels.quality`.

    The inputs are joined on `doc_id`. Training uses at most `max_documents` labelled rows and at
    most `passages_per_document` evenly spaced passages from each. Null ids and labels are dropped,
    and conflicting labels are averaged. With no training examples, the model scores every text 0.5.
    """

    def build_training_bags(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            bags = extract_passage_features(Ragged.of_bytes(chunk["text"]))
            sample_keys = (
                concat_ranges(0, bags.lengths)
                * passages_per_document
                % bags.lengths[bags.owners()]
            )
            bags = bags.keep(sample_keys < passages_per_document)
            packed = Ragged(bags.values.ravel(), bags.offsets * _N_FEATURES).to_binary()
            yield pa.record_batch([packed, chunk["label"]], ["bag", "label"])

    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(stratified_sample(mean_labels, max_documents))
    examples = (
        documents.select("doc_id", "text").join(sampled_labels, "doc_id").drop("doc_id")
    )
    encoded = examples.mapInArrow(
        build_training_bags, "bag binary, label double"
    ).distinct()
    # One id may map to several texts, so apply the limit again.
    table = encoded.orderBy(xxhash64("bag"), "label").limit(max_documents).toArrow()
    packed = Ragged.of_bytes(table["bag"].combine_chunks())
    bags = Ragged(packed.values.reshape(-1, _N_FEATURES), packed.offsets // _N_FEATURES)
    return QualityModel(_fit(bags, table["label"].to_numpy().astype(np.float32), steps))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a `score` in [0, 1] for each full `text`, and `predicted` (1 if score >= `threshold`).

    `attention` lists the weight of each passage, where passages are equal splits of the text of at
    most 512 bytes. Null or empty text is scored as one empty passage. All rows are preserved,
    including duplicates, and existing columns with these three names are overwritten.
    """

    def score_batch(texts: pa.Array) -> list:
        scores, attention = model.assess(Ragged.of_bytes(texts))
        return [scores, (scores >= threshold).astype(np.int32), attention.to_lists()]

    schema = {"score": "double", "predicted": "int", "attention": "array<float>"}
    return with_arrow_columns(documents, [col("text")], score_batch, schema)


def extract_passage_features(texts: Ragged) -> Ragged:
    """Return a uint8 feature vector for each passage of each text.

    Features are quantised square roots of ratios: byte, word hash and word length frequencies, word
    repetition rates at short lags, the distinct word ratio, and length relative to a full passage.
    """
    n_passages = np.maximum(-(-texts.lengths // PASSAGE_BYTES), 1)
    text_ids = np.repeat(np.arange(len(texts)), n_passages)
    starts = (
        texts.starts[text_ids]
        + concat_ranges(0, n_passages) * texts.lengths[text_ids] // n_passages[text_ids]
    )
    passages = Ragged(texts.values, np.append(starts, len(texts.values)))
    tokens = tokenize_whitespace(texts)
    words = Ragged(
        tokens.hashes.values, np.searchsorted(tokens.starts, passages.offsets)
    )
    passage_ids = words.owners()

    def histogram(rows: np.ndarray, bins: np.ndarray | int, n_bins: int) -> np.ndarray:
        bin_counts = np.bincount(rows * n_bins + bins, minlength=len(passages) * n_bins)
        return bin_counts.reshape(-1, n_bins)

    def count_repeats(lag: int) -> np.ndarray:
        is_repeat = (words.values[lag:] == words.values[:-lag]) & (
            passage_ids[lag:] == passage_ids[:-lag]
        )
        return histogram(passage_ids[lag:][is_repeat], 0, 1)

    byte_counts = histogram(
        passages.owners(), _BYTE_BIN.take(passages.values), _BYTE_BINS
    )
    word_counts = [
        histogram(passage_ids, words.values % _WORD_BINS, _WORD_BINS),
        histogram(
            passage_ids, np.minimum(tokens.lengths, _LENGTH_BINS) - 1, _LENGTH_BINS
        ),
        *(count_repeats(lag + 1) for lag in range(_ECHO_LAGS)),
        words.as_sets().lengths[:, None],
    ]
    ratios = [
        byte_counts / np.maximum(passages.lengths, 1)[:, None],
        np.hstack(word_counts) / np.maximum(words.lengths, 1)[:, None],
        passages.lengths[:, None] / PASSAGE_BYTES,
    ]
    quantised = np.rint(np.sqrt(np.hstack(ratios, dtype=np.float32)) * _FEATURE_LEVELS)
    return Ragged.of_lengths(quantised.astype(np.uint8), n_passages)


class _Activations(NamedTuple):
    """Layer activations. Fields through `attention` are per passage; the rest are per bag."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _forward(weights: Weights, bags: Ragged) -> _Activations:
    bag_ids = bags.owners()
    inputs = bags.values.astype(np.float32) / _FEATURE_LEVELS
    encoded = np.maximum(inputs @ weights["encoder"] + weights["encoder_bias"], 0)
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, bags.starts)[bag_ids]
    )
    attention /= np.add.reduceat(attention, bags.starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, bags.starts)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return _Activations(inputs, encoded, content, gate, attention, pooled, scores)


def _gradients(weights: Weights, bags: Ragged, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    inputs, encoded, content, gate, attention, pooled, scores = _forward(weights, bags)
    bag_ids = bags.owners()
    error = (scores - labels) / len(bags)
    grad_pooled = np.outer(error[bag_ids], weights["output"])
    grad_attention_logits = attention * (grad_pooled * (encoded - pooled[bag_ids])).sum(
        1
    )
    grad_product = np.outer(grad_attention_logits, weights["attention"])
    grad_content = grad_product * gate * (1 - content * content)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_encoded = attention[:, None] * grad_pooled
    grad_encoded += grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
    grad_encoded *= encoded > 0
    return {
        "encoder": inputs.T @ grad_encoded,
        "encoder_bias": grad_encoded.sum(0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_attention_logits @ (content * gate),
        "output": error @ pooled,
        "output_bias": error.sum(keepdims=True),
    }


def _fit(bags: Ragged, labels: np.ndarray, steps: int) -> Weights:
    rng = np.random.default_rng(0)
    weights = {
        "encoder": init_layer_weights(rng, _N_FEATURES, _ENCODING_SIZE),
        "encoder_bias": np.full(_ENCODING_SIZE, 0.1, np.float32),
        "content": init_layer_weights(rng, _ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_layer_weights(rng, _ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": init_layer_weights(rng, _ATTENTION_SIZE, 1).ravel(),
        "output": np.zeros(_ENCODING_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }
    optimiser = Adam(weights, _WEIGHT_DECAY)
    for step in range(steps if len(bags) else 0):
        batch_indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
        gradients = _gradients(weights, bags.take(batch_indices), labels[batch_indices])
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return weights
