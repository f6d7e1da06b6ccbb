import random

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm import quality
from cartilha.llm.arrays import Ragged
from cartilha.llm.quality import QualityModel, score_quality, train_quality_model
from cartilha.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients, randomise_weights
from tests.support import collect_sorted_rows

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def texts(seed, count):
    """Yield prose texts. Even-indexed texts get one low-quality passage at a random position."""
    rng = random.Random(seed)
    for i in range(count):
        passages = [generate_prose(rng, 80) for _ in range(rng.randint(2, 8))]
        if i % 2 == 0:
            passages.insert(
                rng.randint(0, len(passages)), generate_low_quality_text(rng, 80)
            )
        yield "\n".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(1, 1), (2, 1), (3, None), (None, 0), (9999, 0)]
    labels_df = create_local_df(
        spark, [*((i, i % 2) for i in range(200)), *edge_case_labels], LABELS_SCHEMA
    )
    return train_quality_model(
        documents(spark, enumerate(texts(1, 200))), labels_df, steps=200
    )


def test_rejects_unseen_documents_with_one_low_quality_passage(spark, model):
    scored_df = score_quality(documents(spark, enumerate(texts(2, 200))), model)
    assert scored_df.filter("doc_id % 2 = predicted").count() >= 196


def test_attention_focuses_on_trailing_low_quality_passage(spark, model):
    rng = random.Random(3)
    text = f"{generate_prose(rng, 900)}\n{generate_low_quality_text(rng, 80)}"
    (row,) = score_quality(documents(spark, [(1, text)]), model).collect()
    assert len(row.attention) == -(-len(text) // quality.PASSAGE_BYTES)
    assert sum(row.attention) == pytest.approx(1)
    assert sum(row.attention[-2:]) > 0.5
    assert row.predicted == 0


def test_scores_all_edge_case_rows(spark, model):
    long_text = generate_prose(random.Random(4), 200_000)
    df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    )
    scored_df = score_quality(
        with_conflicting_columns(df, "score", "quality", "label"), model
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "score", "predicted", "label")
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2
    assert all(
        0 <= s <= 1 and p == (s >= 0.3) and label == "mine" for _, s, p, label in actual
    )
    assert actual[0][1] == pytest.approx(actual[1][1])
    assert actual[-1] == actual[-2]
    assert actual[-1][2] == 1
    assert score_quality(documents(spark, []), model).collect() == []


def test_model_trained_without_labels_accepts_all_documents(spark):
    df = with_conflicting_columns(
        documents(spark, [(1, "kari"), (2, None)]), "label", "quality", "row"
    )
    untrained_model = train_quality_model(df, create_local_df(spark, [], LABELS_SCHEMA))
    assert (
        collect_sorted_rows(score_quality(df, untrained_model), "score", "predicted")
        == [(0.5, 1)] * 2
    )


def test_gradients_match_finite_differences(model):
    sample = Ragged.of_bytes(pa.array([*texts(5, 2), ""]))
    labels = np.array([0.0, 1.0, 0.5])

    def compute_loss(weights):
        scores, _ = QualityModel(weights).assess(sample)
        return -(labels * np.log(scores) + (1 - labels) * np.log(1 - scores)).mean()

    weights = randomise_weights(model.weights)
    gradients = quality._gradients(
        weights, quality.extract_passage_features(sample), labels
    )
    assert_gradients(compute_loss, weights, gradients)
