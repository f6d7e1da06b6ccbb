"""Shared training utilities for the small networks: sampling, activations and an optimiser."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    pmod,
    struct,
    xxhash64,
)

# A network's parameters, keyed by name. Gradients use the same keys and shapes.
Weights = dict[str, np.ndarray]

_SAMPLE_HASH_RANGE = 2**40
_OVERSAMPLING_FACTOR = 1.25


def stratified_sample(
    df: DataFrame, limit: int, stratum: Column | None = None
) -> DataFrame:
    """Sample up to `limit` distinct rows by hash, so the result is independent of partitioning.

    Each stratum gets a roughly equal quota, and small strata are included in full. Rows are
    filtered before the shuffle, so little more than the sample itself is shuffled.
    """
    if limit < 1:
        raise ValueError("a sample needs room for at least one row")
    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(lit(0) if stratum is None else stratum).alias("stratum"),
        pmod(xxhash64(*df.columns), lit(_SAMPLE_HASH_RANGE)).alias("ticket"),
    )
    sizes_df = hashed_df.groupBy("stratum").agg(
        approx_count_distinct("ticket").alias("size")
    )
    sizes = dict(sizes_df.take(limit + 1))
    if len(sizes) > limit:
        raise ValueError(f"a sample of {limit} rows can't hold a row of every class")
    size_map = create_map(*(lit(value) for entry in sizes.items() for value in entry))
    stratum_size = size_map.cast("map<bigint, bigint>")[col("stratum")]
    return (
        hashed_df.select(
            "row", (col("ticket") / _SAMPLE_HASH_RANGE * stratum_size).alias("rank")
        )
        .filter(
            col("rank")
            <= _max_rows_per_stratum(list(sizes.values()), limit * _OVERSAMPLING_FACTOR)
        )
        .distinct()
        .orderBy("rank", "row")
        .limit(limit)
        .select("row.*")
    )


def _max_rows_per_stratum(sizes: list[int], budget: float) -> float:
    """Return the per-stratum row limit after redistributing the unused quota of small strata."""
    for n_allocated, size in enumerate(sorted(sizes)):
        quota = budget / (len(sizes) - n_allocated)
        if size > quota:
            return quota
        budget -= size
    return math.inf


def init_layer_weights(
    rng: np.random.Generator, n_inputs: int, n_outputs: int
) -> np.ndarray:
    """Return random weights that preserve the input variance (LeCun normal initialisation)."""
    return rng.standard_normal((n_inputs, n_outputs), np.float32) / math.sqrt(n_inputs)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to probabilities along `axis`, in place."""
    logits -= logits.max(axis, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis, keepdims=True)
    return logits


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimiser with decoupled weight decay (AdamW). Updates the weights in place."""

    _MEAN_MEMORY, _SQUARE_MEMORY, _FLOOR = 0.9, 0.99, 1e-12

    def __init__(self, weights: Weights, decay: float = 0.0):
        self.steps = 0
        self._weights, self._decay = weights, decay
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self.steps += 1
        bias_correction = math.sqrt(1 - self._SQUARE_MEMORY**self.steps)
        bias_correction /= 1 - self._MEAN_MEMORY**self.steps
        for name, gradient in gradients.items():
            weight = self._weights[name]
            mean = self._means[name]
            mean_square = self._squares[name]
            # Add epsilon so the moments of unused weights don't decay into slow subnormal floats.
            gradient = gradient + self._FLOOR
            mean += (1 - self._MEAN_MEMORY) * (gradient - mean)
            mean_square += (1 - self._SQUARE_MEMORY) * (
                gradient * gradient - mean_square
            )
            weight *= 1 - learning_rate * self._decay
            weight -= (
                learning_rate
                * bias_correction
                * mean
                / np.sqrt(mean_square + self._FLOOR)
            )
