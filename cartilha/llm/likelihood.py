"""Score documents by masked pseudo-likelihood under a model trained on the corpus itself.

Each token is masked in turn and predicted from the two tokens on either side. Its probability is
P(class) * P(entry | class), both from a window network. A document's score is the sum of its token
log probabilities (Salazar et al., "Masked Language Model Scoring", 2020).

Each token in the vocabulary's head has its own entry. Tail tokens are hashed into shared entries
and split an entry's probability in proportion to their counts, which are looked up with a join.

The network is trained on every token in the corpus using parameter averaging: in each round, every
task trains a replica on its own partition, and Spark averages the replicas' weights.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    lit,
    log,
    pmod,
    rint,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from cartilha.llm.arrays import Ragged, iter_chunks, lengths_to_offsets
from cartilha.llm.corpus import (
    IDENTITY_COLUMNS,
    with_arrow_columns,
    document_identity,
    checkpoint_stage,
)
from cartilha.llm.short_rows import gather
from cartilha.llm.training import Adam, Weights
from cartilha.llm.vocabulary import N_SYMBOLS, Vocabulary, build_vocabulary
from cartilha.llm.window_network import (
    PAD_SYMBOL,
    EMBEDDING_TABLES,
    EntryInputs,
    RowAdagrad,
    gather_contexts,
    fold_entry_embeddings,
    gradients,
    init_entry_weights,
    init_weights,
    concat_with_padding,
    log_probabilities,
)
from cartilha.llm.words import tokenize_words_and_punctuation
from cartilha.scratch import unique_name

# Documents are hashed into 16 buckets, and each round trains on those between two boundaries. Early
# rounds are short because untrained replicas quickly diverge too far to be averaged.
_BUCKET_BOUNDARIES = (0, 1, 4, 16)
_LEARNING_RATES = (0.02, 0.01, 0.004)
_TOKENS_PER_STEP = 2048
_SCORING_BATCH_TOKENS = 8192
# The floor is about one token's squared gradient, so a row seen once gets only a small update.
_TABLE_RATE = 0.5
_TABLE_FLOOR = _TOKENS_PER_STEP**-2
_WEIGHTS_PER_BLOCK = 512
_CACHE_LINE_BYTES = 64
_CHUNKS_PER_SHUFFLE = 32
# Weights are summed in fixed point at this resolution, so summation order can't affect the result.
_WEIGHT_UNIT = 2.0**-20
# Fixed-point resolution for log counts, for the same reason.
_LOG_UNIT = 2.0**-24


@dataclass(frozen=True)
class Predictor:
    """The part of a model that is sent to every task: the vocabulary's head and the network."""

    vocabulary: Vocabulary
    weights: Weights

    def predict(self, tokens: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return token log probabilities and a mask of tail tokens whose log count isn't added yet."""
        entries = self.vocabulary.look_up(tokens)
        log_probs = gather(self.vocabulary.log_share_of_entry, entries.values)
        for batch_slice, classes, inputs in self.examples(
            entries, _SCORING_BATCH_TOKENS
        ):
            log_probs[batch_slice] += log_probabilities(
                self._folded, inputs.neighbours, classes, inputs
            )
        return log_probs, entries.values >= len(self.vocabulary.hashes)

    def examples(
        self, entries: Ragged, batch_size: int, rng: np.random.Generator | None = None
    ) -> Iterator[tuple[slice, np.ndarray, EntryInputs]]:
        """Yield (slice, classes, `EntryInputs`) per batch, shuffling tokens if `rng` is given."""
        sequence, positions = concat_with_padding(
            Ragged(1 + entries.values, entries.offsets)
        )
        if rng is not None:
            rng.shuffle(positions)
        for start in range(0, len(positions), batch_size):
            batch_slice = slice(start, start + batch_size)
            targets = gather(sequence, positions[batch_slice]).astype(np.intp) - 1
            inputs = EntryInputs(
                gather_contexts(sequence, positions[batch_slice]),
                *self.vocabulary.tree,
                targets,
            )
            yield batch_slice, gather(self.vocabulary.classes, targets), inputs

    @cached_property
    def symbols(self) -> np.ndarray:
        """The symbol for each row of the entry embedding table."""
        return np.insert(self.vocabulary.symbols, 0, PAD_SYMBOL)

    @cached_property
    def _folded(self) -> Weights:
        weights = fold_entry_embeddings(self.weights, self.symbols)
        return _unflatten_weights(_flatten_weights(weights), weights)


@dataclass(frozen=True)
class MaskedModel:
    """A predictor plus a DataFrame of tail token counts that is only valid in its Spark session."""

    predictor: Predictor
    tail: DataFrame

    def token_log_probabilities(self, texts: Ragged) -> Ragged:
        """Return each token's log probability given its context, for a few local texts."""
        tokens = tokenize_words_and_punctuation(texts).hashes
        log_probs, in_tail = self.predictor.predict(tokens)
        if in_tail.any():
            tail_tokens = pa.table(
                {"at": np.flatnonzero(in_tail), "token": tokens.values[in_tail]}
            )
            log_counts = self.with_log_counts(
                self.tail.sparkSession.createDataFrame(tail_tokens)
            ).toArrow()
            log_probs[log_counts["at"].to_numpy()] += (
                log_counts["log_units"].to_numpy() * _LOG_UNIT
            )
        return Ragged(log_probs, tokens.offsets)

    def with_log_counts(self, tokens: DataFrame) -> DataFrame:
        """Keep rows whose `token` has a tail count above 1, adding the log count as `log_units`."""
        log_units = rint(log("n") / _LOG_UNIT).cast("long").alias("log_units")
        log_counts = self.tail.filter(col("n") > 1).select("token", log_units)
        return tokens.join(log_counts, "token")


def train_masked_model(
    documents: DataFrame, vocabulary_size: int = 131_072, epochs: int = 1
) -> MaskedModel:
    """Build the vocabulary and train on every token in `text` for `epochs` epochs.

    Null and empty texts are ignored, and duplicate rows count each time. An empty corpus produces a
    model that scores all tokens equally. The weights depend slightly on the input partitioning.
    `vocabulary_size` is the number of token counts sent to every task; the rest are joined.
    """
    vocabulary, tail = build_vocabulary(documents, vocabulary_size)
    weights = init_weights(N_SYMBOLS, vocabulary.class_shares)
    weights |= init_entry_weights(
        len(vocabulary.classes), len(vocabulary.tree.log_odds)
    )
    model = Predictor(vocabulary, weights)
    for epoch in range(epochs):
        bucket = pmod(
            xxhash64("doc_id", "text", lit(epoch)), lit(_BUCKET_BOUNDARIES[-1])
        )
        for (start, stop), learning_rate in zip(
            pairwise(_BUCKET_BOUNDARIES), _LEARNING_RATES, strict=True
        ):
            model = _train_round(
                model, documents.filter(bucket.between(start, stop - 1)), learning_rate
            )
    return MaskedModel(model, tail)


def score_likelihood(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Add `n_tokens`, the summed `log_likelihood` of each full `text`, and its `perplexity`.

    Perplexity is exp(mean negative log probability); lower values mean more typical text. Null
    texts and texts without tokens get 0, 0 and null. All rows are preserved, including duplicates,
    and existing columns with the output names are overwritten.
    """
    # Put the join key in its own column so that `text` isn't shuffled if the caller drops it.
    key_col = unique_name("key")
    scores_col = unique_name("found")
    scores = _score_documents(documents, model).select(
        struct(*IDENTITY_COLUMNS).alias(key_col),
        struct("n_tokens", "log_likelihood").alias(scores_col),
    )
    scored = documents.withColumn(key_col, struct(*document_identity())).join(
        scores, key_col, "left"
    )
    columns = {name: col(scores_col)[name] for name in ("n_tokens", "log_likelihood")}
    scored = scored.withColumns(columns).drop(key_col, scores_col)
    return scored.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def _score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `n_tokens` and `log_likelihood` per distinct document, keyed by its identity."""
    predictor = model.predictor

    def score_batch(texts: pa.Array) -> list:
        tokens = _tokenize(texts)
        log_probs, in_tail = predictor.predict(tokens)
        sums = np.bincount(tokens.owners(), log_probs, len(tokens))
        return [tokens.lengths, sums, tokens.keep(in_tail).to_lists()]

    schema = {"n_tokens": "bigint", "predicted": "double", "tail": "array<bigint>"}
    partial_scores = with_arrow_columns(
        documents.select("text", *document_identity()),
        [col("text")],
        score_batch,
        schema,
    )
    partial_scores = checkpoint_stage(
        partial_scores.drop("text").dropDuplicates(list(IDENTITY_COLUMNS))
    )
    log_counts = model.with_log_counts(
        partial_scores.select(*IDENTITY_COLUMNS, explode("tail").alias("token"))
    )
    tail_sums = log_counts.groupBy(*IDENTITY_COLUMNS).agg(
        F.sum("log_units").alias("log_units")
    )
    log_likelihood = (col("predicted") + zeroifnull("log_units") * _LOG_UNIT).alias(
        "log_likelihood"
    )
    return checkpoint_stage(
        partial_scores.join(tail_sums, list(IDENTITY_COLUMNS), "left").select(
            *IDENTITY_COLUMNS, "n_tokens", log_likelihood
        )
    )


def _tokenize(texts: pa.Array) -> Ragged:
    return tokenize_words_and_punctuation(Ragged.of_bytes(texts)).hashes


def _train_round(
    model: Predictor, documents: DataFrame, learning_rate: float
) -> Predictor:
    """Train one replica per partition and average the replicas, weighted by step count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat_weights = _flatten_weights(model.weights)
        token_chunks = (
            _tokenize(chunk["text"]) for chunk in iter_chunks(batches, "text")
        )
        if steps := _train(model, flat_weights, token_chunks, learning_rate):
            for name, array in _unflatten_weights(flat_weights, model.weights).items():
                array -= model.weights[name]
            flat_weights /= _WEIGHT_UNIT
            # Serialize as binary: Spark copies bytes in bulk, but arrays element by element.
            deltas = np.rint(flat_weights, out=flat_weights).astype("<i4")
            offsets = np.arange(0, len(deltas) + 1, _WEIGHTS_PER_BLOCK)
            blocks = Ragged(
                deltas.view(np.uint8), offsets * deltas.itemsize
            ).to_binary()
            columns = [offsets[:-1], blocks, np.full(len(blocks), steps)]
            yield pa.record_batch(columns, ["block", "units", "steps"])

    schema = "block long, units binary, steps long"
    updates = (
        documents.select("text")
        .mapInArrow(train_partition, schema)
        .repartition("block")
    )
    averaged = checkpoint_stage(
        updates.mapInArrow(_average_weight_updates, "block long, change array<float>")
    ).toArrow()
    if not averaged.num_rows:
        return model
    mean_deltas = Ragged.of_lists(
        averaged.sort_by("block")["change"].combine_chunks()
    ).values
    return Predictor(
        model.vocabulary,
        _unflatten_weights(
            _flatten_weights(model.weights) + mean_deltas, model.weights
        ),
    )


def _train(
    model: Predictor,
    flat_weights: np.ndarray,
    token_chunks: Iterator[Ragged],
    learning_rate: float,
) -> int:
    """Train a flattened copy of the model's weights in place and return the number of steps."""
    weights = _unflatten_weights(flat_weights, model.weights)
    table_optimisers = {
        name: RowAdagrad(weights[name], _TABLE_FLOOR) for name in EMBEDDING_TABLES
    }
    # Dense layers are stored before the embedding tables, so one step updates them all.
    layer_names = [name for name in weights if name not in EMBEDDING_TABLES]
    optimiser = Adam(
        {"layers": flat_weights[: sum(weights[name].size for name in layer_names)]}
    )
    rng = np.random.default_rng(0)
    for chunks in batched(
        map(model.vocabulary.look_up, token_chunks), _CHUNKS_PER_SHUFFLE
    ):
        entry_ids = np.concatenate([chunk.values for chunk in chunks])
        entries = Ragged.of_lengths(
            entry_ids, np.concatenate([chunk.lengths for chunk in chunks])
        )
        for _, classes, inputs in model.examples(entries, _TOKENS_PER_STEP, rng):
            grads = gradients(
                weights, gather(model.symbols, inputs.neighbours), classes, inputs
            )
            for name, table_optimiser in table_optimisers.items():
                table_optimiser.step(grads.pop(name), _TABLE_RATE)
            optimiser.step(
                {"layers": np.concatenate([grads[name] for name in layer_names], None)},
                learning_rate,
            )
    return optimiser.steps


def _ordered_weight_names(weights: Weights) -> list[str]:
    return sorted(weights, key=lambda name: (name in EMBEDDING_TABLES, name))


def _flatten_weights(weights: Weights) -> np.ndarray:
    """Copy all weights into one flat array, zero-padded to a multiple of the block size."""
    size = sum(array.size for array in weights.values())
    buffer = np.zeros(size + 2 * _WEIGHTS_PER_BLOCK, np.float32)
    # Align to a cache line so that no embedding table row spans two lines.
    aligned = buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :]
    np.concatenate(
        [weights[name].ravel() for name in _ordered_weight_names(weights)],
        out=aligned[:size],
    )
    return aligned[: size + -size % _WEIGHTS_PER_BLOCK]


def _unflatten_weights(flat_weights: np.ndarray, template: Weights) -> Weights:
    """Return zero-copy views of `flat_weights` with the names and shapes of `template`."""
    names = _ordered_weight_names(template)
    offsets = lengths_to_offsets(np.array([template[name].size for name in names]))
    named_ranges = zip(names, pairwise(offsets), strict=True)
    return {
        name: flat_weights[start:stop].reshape(template[name].shape)
        for name, (start, stop) in named_ranges
    }


def _average_weight_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average each weight over the replicas that updated it, since only some see a rare token."""
    sums = defaultdict(int)
    for batch in iter_chunks(batches, "units"):
        deltas = (
            Ragged.of_bytes(batch["units"]).values.view("<i4").reshape(len(batch), -1)
        )
        contributions = np.stack([deltas, deltas != 0], axis=1, dtype=np.int64)
        contributions *= batch["steps"].to_numpy()[:, None, None]
        for block, contribution in zip(
            batch["block"].to_pylist(), contributions, strict=True
        ):
            sums[block] += contribution
    if sums:
        means = (
            delta_sum / np.maximum(steps, 1) * _WEIGHT_UNIT
            for delta_sum, steps in sums.values()
        )
        mean_deltas = [mean.astype(np.float32) for mean in means]
        yield pa.record_batch([list(sums), mean_deltas], ["block", "change"])
