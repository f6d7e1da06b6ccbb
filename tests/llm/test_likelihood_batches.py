import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cartilha.llm import vocabulary, window_network
from cartilha.llm.arrays import Ragged
from cartilha.llm.token_tree import build_tree
from tests.llm.gradients import assert_gradients, randomise_weights


def make_network_and_batch(batch_size, n_entries=20_000):
    """Return random weights and a batch sampled from a Zipf-distributed vocabulary."""
    rng = np.random.default_rng(6)
    ranks = np.arange(n_entries)
    frequencies = 1 / (1 + ranks)
    classes = np.where(ranks < 48, ranks, 48 + ranks % 32)
    tree = build_tree(frequencies, classes)
    weights = window_network.init_weights(80, np.full(80, 1 / 80))
    weights |= window_network.init_entry_weights(n_entries, len(tree.log_odds))
    samples = rng.choice(n_entries, (batch_size, 5), p=frequencies / frequencies.sum())
    targets = samples[:, 0]
    neighbours = samples[:, 1:]
    entries = window_network.EntryInputs(
        neighbours, tree.paths.take(targets), tree.log_odds
    )
    return randomise_weights(weights), (classes[neighbours], classes[targets], entries)


def compute_unbatched_reference(weights, contexts, classes, entries):
    for i, target_class in enumerate(classes):
        inputs = (
            weights["embedding"][contexts[i]]
            + weights["entries"][entries.neighbours[i]]
        )
        hidden = np.tanh(
            inputs.ravel() @ weights["hidden"] + weights["hidden_bias"][:, 0]
        )
        logits = weights["output"] @ hidden + weights["output_bias"][:, 0]
        nodes, branches = np.divmod(entries.paths[i], 2)
        node_logits = (
            weights["forks"][nodes] @ (hidden @ weights["query"])
            + entries.log_odds[nodes]
        )
        branch_log_probs = -np.logaddexp(
            0, np.where(branches, -node_logits, node_logits)
        )
        yield logits[target_class] - np.logaddexp.reduce(
            logits
        ) + branch_log_probs.sum()


@pytest.mark.parametrize("size", [1, 256, 700])
@pytest.mark.parametrize("huge", [None, "output", "output_bias"])
def test_batched_results_match_unbatched_reference(size, huge):
    weights, batch = make_network_and_batch(size, 500)
    if huge:
        weights[huge] *= 1000

    def loss(params):
        return -np.mean(list(compute_unbatched_reference(params, *batch)))

    actual = window_network.log_probabilities(weights, *batch)
    assert actual == pytest.approx(list(compute_unbatched_reference(weights, *batch)))
    actual = window_network.gradients(weights, *batch)
    for name in window_network.EMBEDDING_TABLES:
        sparse_grad, actual[name] = actual[name], np.zeros_like(weights[name])
        actual[name][sparse_grad.numbers] = sparse_grad.values
    assert_gradients(loss, weights, actual)


def test_training_step_peak_memory_is_bounded():
    weights, batch = make_network_and_batch(2048)
    weights = {name: array.astype(np.float32) for name, array in weights.items()}
    tracemalloc.start()
    try:
        window_network.gradients(weights, *batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.5e6


def test_token_counts_are_preaggregated_per_task():
    # Synthetic input: 4 MB of text containing only two distinct words.
    batch = pa.record_batch({"text": ["to be to " * 500] * 900})
    counts = pa.Table.from_batches(vocabulary._count_tokens([batch])).to_pydict()
    assert (counts["initial"], counts["n"]) == (
        [ord("t"), ord("b")],
        [900_000, 450_000],
    )


def test_token_hashes_with_same_low_bits_map_to_distinct_entries():
    hashes = np.arange(-35_000, 35_000) << 12
    head_counts = pd.DataFrame({"token": hashes, "initial": ord("a"), "n": 2})
    vocab = vocabulary._vocabulary_from_counts(
        head_counts, pd.DataFrame({"bucket": [0], "n": [1]})
    )
    bucketed_hash, unseen_hash = 2**40, 1
    tokens = np.append(hashes, [bucketed_hash, unseen_hash])
    entry_ids = vocab.look_up(Ragged.of_lengths(tokens, np.array([len(tokens)])))
    assert entry_ids.values.tolist() == list(range(len(tokens)))
