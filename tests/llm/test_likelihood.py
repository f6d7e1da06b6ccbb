import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm import window_network
from cartilha.llm.arrays import Ragged
from cartilha.llm.likelihood import score_likelihood, train_masked_model
from cartilha.llm.token_tree import build_tree
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.llm.gradients import assert_gradients, randomise_weights
from tests.support import collect_sorted_rows

WORDS = [f"{letter}{i}" for letter in "abc" for i in range(20)]


def generate_random_walk(rng, length=60):
    """Generate synthetic tokens by advancing one or two positions at a time through WORDS, wrapping around."""
    positions = np.cumsum([rng.randrange(60), *rng.choices([1, 2], k=length - 1)])
    return [WORDS[pos % len(WORDS)] for pos in positions]


def log_probabilities(model, *texts):
    return model.token_log_probabilities(Ragged.of_bytes(pa.array(texts)))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    return documents(
        spark,
        [(doc_id, " ".join(generate_random_walk(rng, 300))) for doc_id in range(1500)],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_masked_model(corpus, epochs=2)


def test_unseen_text_has_lower_perplexity_than_shuffled_text(spark, model):
    rng = random.Random(2)
    tokens = generate_random_walk(rng)
    rows = enumerate([" ".join(tokens), " ".join(rng.sample(tokens, len(tokens)))])
    actual = collect_sorted_rows(
        score_likelihood(documents(spark, rows), model), "doc_id", "perplexity"
    )
    assert actual[0][1] < len(WORDS) / 5
    assert actual[1][1] > len(WORDS)


def test_context_window_is_two_tokens_on_each_side(model):
    base_text = "a1 a2 a3 a4 a5 a6 a7"
    variants = [
        base_text.replace(word, "c9") for word in ("a1", "a2", "a3", "a5", "a6", "a7")
    ]
    target_log_probs = log_probabilities(model, base_text, *variants).values[3::7]
    assert np.isclose(
        target_log_probs[1:], target_log_probs[0], atol=1e-5
    ).tolist() == [True, *[False] * 4, True]


def test_token_probabilities_at_a_position_sum_to_one(model):
    log_probs = log_probabilities(
        model, *(f"a1 a2 {word} a4" for word in [*WORDS, "unknown"])
    )
    assert np.exp(log_probs.values[2::4]).sum() == pytest.approx(1, abs=1e-3)


def test_document_score_sums_token_log_probabilities_regardless_of_batch(spark, model):
    texts = [
        "a1 a2, a3",
        "b7",
        " ".join(generate_random_walk(random.Random(3), 200_000)),
    ]
    actual = collect_sorted_rows(
        score_likelihood(documents(spark, enumerate(texts)).coalesce(1), model)
    )
    for (_, text, n_tokens, log_likelihood, perplexity), expected_n_tokens in zip(
        actual, (4, 1, 200_000)
    ):
        assert n_tokens == expected_n_tokens
        assert log_likelihood == pytest.approx(
            log_probabilities(model, text).values.sum(), rel=1e-5
        )
        assert perplexity == pytest.approx(math.exp(-log_likelihood / n_tokens))


def test_untrained_model_predicts_unigram_frequencies(spark):
    rows = [(1, "a a b"), (1, "a a b"), (None, "a c d"), (2, None)]
    unigram_model = train_masked_model(
        documents(spark, rows), vocabulary_size=2, epochs=0
    )
    probs = np.exp(log_probabilities(unigram_model, "a b c unseen").values)
    assert probs == pytest.approx(np.array([5, 2, 1, 1]) / 10, rel=1e-4)


@pytest.mark.parametrize("head", [0, 2, 100])
def test_token_counts_are_independent_of_vocabulary_size(spark, head):
    rows = [
        (1, "a a b c d"),
        (1, "a a b c d"),
        (1, "a b c"),
        (None, "b c d e e"),
        (None, "f"),
    ]
    counts = Counter(word for _, text in rows for word in text.split()) + Counter(
        ["unseen"]
    )
    expected_log_probs = {
        word: math.log(n / counts.total()) for word, n in counts.items()
    }
    unigram_model = train_masked_model(
        documents(spark, rows), vocabulary_size=head, epochs=0
    )
    assert log_probabilities(
        unigram_model, *expected_log_probs
    ).values == pytest.approx([*expected_log_probs.values()], abs=1e-4)

    scored_df = score_likelihood(
        documents(spark, [*rows, (2, "unseen e")]), unigram_model
    )
    actual = collect_sorted_rows(scored_df, "text", "log_likelihood")
    assert len(actual) == len(rows) + 1
    for text, log_likelihood in actual:
        assert log_likelihood == pytest.approx(
            sum(map(expected_log_probs.get, text.split())), abs=1e-3
        )


@pytest.mark.parametrize("head", [131_072, 2100])
def test_learns_cooccurrence_of_rare_words_in_same_class(spark, head):
    # Synthetic vocabulary: 2,100 frequent words, plus rarer words that share an initial and occur in fixed pairs.
    frequent_words = [f"f{i}" for i in range(2100)]
    pairs = [f"x{i} x{i + 20}" for i in range(20)]
    docs_df = documents(
        spark, enumerate([" ".join(frequent_words)] * 101 + pairs * 100)
    )
    trained_model = train_masked_model(docs_df, vocabulary_size=head, epochs=2)
    mismatched_pairs = [f"x{i} x{(i + 1) % 20 + 20}" for i in range(20)]
    matched_scores, mismatched_scores = (
        log_probabilities(trained_model, *pairs, *mismatched_pairs)
        .values.reshape(2, 20, 2)
        .sum(2)
    )
    assert (matched_scores - mismatched_scores).mean() > 1

    words = [*frequent_words, *(f"x{i}" for i in range(40)), "unknown"]
    log_probs = log_probabilities(trained_model, *(f"x0 {word}" for word in words))
    assert np.exp(log_probs.values[1::2]).sum() == pytest.approx(1, abs=1e-3)


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), "perplexity", "token", "n"
    )
    scored_df = score_likelihood(docs_df, train_masked_model(docs_df))
    actual = collect_sorted_rows(
        scored_df, "doc_id", "n_tokens", "log_likelihood", "perplexity", "n"
    )
    assert actual[:4] == [(doc_id, 0, 0.0, None, "mine") for doc_id in range(4)]
    assert all(
        n_tokens > 0 and -math.inf < log_likelihood < 0
        for _, n_tokens, log_likelihood, _, _ in actual[4:]
    )


def test_empty_corpus_yields_uniform_model_and_no_rows(spark):
    empty_df = documents(spark, [])
    empty_model = train_masked_model(empty_df)
    assert score_likelihood(empty_df, empty_model).collect() == []
    assert np.ptp(log_probabilities(empty_model, "a b c").values) == 0


def test_gradients_match_finite_differences():
    weights = randomise_weights(window_network.init_weights(6, np.full(5, 0.2)))
    contexts = np.random.default_rng(4).integers(6, size=(9, 4))
    classes = np.arange(9) % 5

    def loss(params):
        return -window_network.log_probabilities(params, contexts, classes).mean()

    assert_gradients(
        loss, weights, window_network.gradients(weights, contexts, classes)
    )


def test_entry_and_tree_node_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    classes = np.minimum(np.arange(9), 2)
    tree = build_tree(np.arange(1.0, 10), classes)
    weights = window_network.init_weights(6, np.full(3, 1 / 3))
    weights = randomise_weights(
        weights | window_network.init_entry_weights(9, len(tree.log_odds))
    )
    entries = window_network.EntryInputs(rng.integers(10, size=(9, 4)), *tree)
    batch = rng.integers(6, size=(9, 4)), classes, entries

    def loss(params):
        return -window_network.log_probabilities(params, *batch).mean()

    grads = window_network.gradients(weights, *batch)
    for name in window_network.EMBEDDING_TABLES:
        sparse_grad, grads[name] = grads[name], np.zeros_like(weights[name])
        grads[name][sparse_grad.numbers] = sparse_grad.values
    assert_gradients(loss, weights, grads)
