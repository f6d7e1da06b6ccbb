"""Validate each plan on sample data against SQL, brute force, a round trip or held-out labels."""

import hashlib
import re
import zlib
from collections import Counter

import pandas as pd
import pytest

from cartilha.llm import plans, plans_sql
from cartilha.llm.likelihood import score_likelihood, train_masked_model
from tests.llm import brute_force
from tests.support import assert_matches_sql, sample_folder


@pytest.fixture(scope="module")
def folder():
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def documents(folder):
    return (
        pd.read_parquet(f"{folder}/documents.parquet").set_index("doc_id").sort_index()
    )


@pytest.fixture
def per_document(spark, folder, documents):
    """Return a function that runs a plan and asserts it produces one row per document."""

    def run_plan(plan):
        actual = (
            plan(spark, folder).toArrow().to_pandas().set_index("doc_id").sort_index()
        )
        assert actual.index.equals(documents.index)
        return actual

    return run_plan


def assign_folds(documents, n_folds):
    return documents.index.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds
    )


def bare(text):
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        pytest.param(
            plans.near_duplicate_groups,
            plans_sql.NEAR_DUPLICATE_GROUPS_SQL,
            id="groups",
        ),
        pytest.param(
            plans.nearest_vectors, plans_sql.NEAREST_VECTORS_SQL, id="vectors"
        ),
    ],
)
def test_plan_matches_reference_sql(spark, folder, plan, sql):
    assert_matches_sql(plan(spark, folder).toArrow(), folder, sql)


def test_language_prediction_accuracy_on_held_out_documents(per_document, documents):
    actual = per_document(plans.predicted_languages)
    assert list(actual.held_out) == list(assign_folds(documents, 4) == 2)
    assert (actual.lang_pred == documents.lang)[actual.held_out].mean() >= 0.98
    assert actual.score.between(0, 1).all()


def test_quality_prediction_recall_on_held_out_documents(
    per_document, documents, folder
):
    actual = per_document(plans.quality_scores)
    assert list(actual.held_out) == list(assign_folds(documents, 5) == 0)
    holdout = (
        pd.read_parquet(f"{folder}/labels.parquet")
        .join(actual, "doc_id")
        .query("held_out")
    )
    recall = (holdout.predicted == holdout.quality).groupby(holdout.quality).mean()
    assert recall[0] >= 0.9
    assert recall[1] >= 0.98


def test_repeated_span_removal_matches_brute_force(per_document, documents):
    reference = brute_force.repeated_spans(documents.text, 100)
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped),
        )
        for text, (spans, deduped) in zip(documents.text, reference)
    ]
    actual = per_document(plans.repeated_spans).itertuples(index=False, name=None)
    assert list(actual) == [
        (*counts, digest.hexdigest()) for *counts, digest in expected
    ]


def test_flags_benchmark_contamination_but_not_unrelated_documents(
    per_document, documents, folder
):
    items = pd.read_parquet(f"{folder}/benchmark.parquet").text.map(bare)
    ngrams = set().union(*(brute_force.shingle_set(item.split(), 5) for item in items))
    texts = documents.text.map(bare)
    contains_item = texts.map(lambda text: any(item in text for item in items))
    unrelated = texts.map(
        lambda text: ngrams.isdisjoint(brute_force.shingle_set(text.split(), 5))
    )
    flagged = per_document(plans.contaminated_documents).contaminated
    assert contains_item.any()
    assert flagged[contains_item].all()
    assert not flagged[unrelated].any()


def test_context_improves_likelihood_over_count_baseline(spark, per_document, folder):
    corpus_df = plans.read_table(spark, folder, "documents")
    baseline_df = score_likelihood(corpus_df, train_masked_model(corpus_df, epochs=0))
    (baseline_log_likelihood,) = baseline_df.groupBy().sum("log_likelihood").first()
    actual = per_document(plans.likelihood_scores)
    assert (
        actual.log_likelihood.sum() - baseline_log_likelihood
    ) / actual.n_tokens.sum() > 0.3


def test_deduplicates_lines_and_preserves_order(per_document, documents):
    actual = per_document(plans.deduplicated_lines)
    line_counts = Counter(
        line for text in actual.text for line in text.split("\n") if line.strip()
    )
    assert max(line_counts.values()) == 1
    assert 0 < actual.n_removed.sum() < 0.3 * actual.n_lines.sum()
    for before, after in zip(documents.text, actual.text):
        lines = iter(before.split("\n"))
        assert all(line in lines for line in after.splitlines())


def test_encoding_round_trips_every_document(per_document, documents):
    actual = per_document(plans.encoded_documents)
    assert actual.round_trip.all()
    assert 0 < actual.n_pieces.sum() < documents.n_chars.sum() / 2


def test_adding_shard_moves_documents_only_to_new_shard(per_document, documents):
    manifest = per_document(plans.shard_manifest)
    content = documents.text.str.encode("utf-8")
    assert list(manifest["size"]) == list(content.map(len) + 8)
    assert list(manifest.text_crc32) == list(content.map(zlib.crc32))
    assert list(manifest.slot) == list(manifest.groupby("shard").cumcount())
    assert set(manifest.shard) == set(range(24))
    assert set(manifest.grown_shard[manifest.grown_shard != manifest.shard]) == {24}
