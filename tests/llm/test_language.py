import random

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm import language
from cartilha.llm.arrays import Ragged
from cartilha.llm.language import identify_language, train_language_model
from cartilha.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients, randomise_weights
from tests.support import physical_plan, collect_sorted_rows


def make_labelled_texts(seed, n_per_language):
    rng = random.Random(seed)
    return [
        (generate_prose(rng, rng.randint(3, 80), lang), lang)
        for lang in list(SYLLABLES) * n_per_language
    ]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        *make_labelled_texts(1, 60),
        (None, "xx"),
        ("123", "yy"),
        ("kari tomu", None),
    ]
    return create_local_df(spark, rows, {"text": "string", "lang": "string"})


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples, steps=60)


def test_identifies_language_of_unseen_texts(spark, model):
    texts, languages = zip(*make_labelled_texts(2, 50))
    predictions = collect_sorted_rows(
        identify_language(documents(spark, enumerate(texts)), model)
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert [row[2] for row in predictions] == list(languages)
    assert all(0.5 < row[3] <= 1 for row in predictions)


def test_classifies_long_text_without_truncation(spark, model):
    rng = random.Random(3)
    prefix = generate_prose(rng, 20_000, "ka")
    body = generate_prose(rng, 40_000, "gr")
    (prediction,) = identify_language(
        documents(spark, [(1, f"{prefix} {body}")]), model
    ).collect()
    body_fraction = len(body.encode()) / (len(body.encode()) + len(prefix))
    assert (prediction.lang_pred, prediction.score) == (
        "gr",
        pytest.approx(body_fraction, abs=0.03),
    )


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, model
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "kari"), (None, "kari")]
    result_df = identify_language(
        with_conflicting_columns(documents(spark, rows), "score", "lang"), model
    )
    assert result_df.columns == ["doc_id", "text", "score", "lang", "lang_pred"]
    predictions = [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "doc_id", "lang_pred", "score", "lang"
        )
    ]
    assert predictions[:7] == [("und", 0.0, "mine")] * 5 + [
        predictions[5],
        ("und", 0.0, "mine"),
    ]
    assert {predictions[5][0], predictions[7][0]} <= set(SYLLABLES)
    assert predictions[-1] == predictions[-2]


def test_empty_training_set_yields_undetermined_predictions(spark, examples, model):
    empty_model = train_language_model(examples.limit(0))
    result_df = identify_language(documents(spark, [(1, "kari")]), empty_model)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_language(documents(spark, []), model).collect() == []


def test_training_is_invariant_to_row_order_and_duplicates(examples, model):
    retrained = train_language_model(examples.union(examples).repartition(5), steps=60)
    assert all(
        np.array_equal(retrained.weights[name], model.weights[name])
        for name in model.weights
    )


def test_prediction_uses_single_arrow_udf_step_without_shuffle(examples, model):
    plan = physical_plan(identify_language(examples, model))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_forward_pass_matches_multi_width_convolution_with_max_pooling(model):
    weights = model.weights
    text = "grö kari".encode()
    embeddings = weights["embedding"][[*text, *[256] * 5]]
    kernels = weights["filters"].T.reshape(-1, 5, embeddings.shape[1])
    pooled = [
        max(
            (embeddings[pos : pos + width] * kernel[:width]).sum()
            for pos in range(len(text) + 1)
        )
        for kernel, width in zip(
            kernels, np.repeat(language.FILTER_WIDTHS, 16), strict=True
        )
    ]
    exp_logits = np.exp(
        np.maximum(pooled + weights["bias"], 0) @ weights["output"] + weights["prior"]
    )
    (probs,) = model.probabilities(Ragged.of_bytes(pa.array([text])))
    assert probs == pytest.approx(exp_logits / exp_logits.sum(), abs=1e-4)


def test_gradients_match_finite_differences(model):
    texts = Ragged.of_bytes(pa.array(["kari tomu", "größe", "ра"]))
    labels = np.array([1, 0, 2])

    def loss(weights):
        probs = language.LanguageModel(model.languages, weights).probabilities(texts)
        return -np.log(probs[np.arange(3), labels]).mean()

    weights = randomise_weights(model.weights)
    assert_gradients(
        loss,
        weights,
        language._gradients(weights, language._pad_windows(texts), labels),
    )
