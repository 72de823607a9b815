"""Toxicity classifier tests on synthetic data, where any word with the stem ``zork`` is toxic."""

import random

import numpy as np
import pytest

from lexitide.llm.recurrent import Network, sigmoid
from lexitide.llm.toxicity import (
    STRIDE,
    WINDOW,
    TrainingConfig,
    _sample_training_data,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_post(rng: random.Random, is_toxic: bool) -> str:
    words = generate_words(rng, rng.randint(3, 200))
    for suffix in generate_words(rng, is_toxic * rng.randint(1, 2)):
        words.insert(rng.randrange(len(words)), f"Zork{suffix}!")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [*(generate_post(rng, doc_id % 4 == 0) for doc_id in range(300)), None],
        )
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(301)] + [
        (1, None),
        (None, 1),
        (2, 0),
        (3, 1),
        (5, 7),
    ]
    return fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), TrainingConfig(steps=80)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(size=weights.shape) for weights in Network.random(3, 2, rng))
    )
    windows = rng.normal(size=(5, 4, 3))
    labels = np.array([0, 1, 1, 0])
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]

    def compute_loss() -> float:
        positive_prob = 0.1 + 0.9 * sigmoid(network.logits(windows, mask))
        return -np.log(np.where(labels, positive_prob, 1 - positive_prob)).mean()

    weight_grads, input_grads = network.gradients(
        windows, mask, labels, false_alarms=0.1
    )
    for values, gradient in zip([*network, windows], [*weight_grads, input_grads]):
        for index in np.ndindex(values.shape):
            loss_before = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_generalizes_to_unseen_texts_and_toxic_words(spark, model):
    rng = random.Random(1)
    predictions = rows(
        score_toxicity(
            create_documents_df(
                spark, [generate_post(rng, doc_id % 2) for doc_id in range(200)]
            ),
            model,
        )
    )
    assert sum((score >= 0.7) == doc_id % 2 for doc_id, score, *_ in predictions) >= 196


def test_detects_single_toxic_word_anywhere_in_long_text(spark, model):
    words = generate_words(random.Random(2), 40_000)
    positions = [0, WINDOW - 1, WINDOW, 25_000, 40_000]
    texts = [
        " ".join([*words[:position], "zorkling", *words[position:]])
        for position in positions
    ]
    for position, (_, score, n_windows, window_start) in zip(
        positions, rows(score_toxicity(create_documents_df(spark, texts), model))
    ):
        assert score >= 0.7 and window_start <= position < window_start + WINDOW
        assert (
            (n_windows - 2) * STRIDE + WINDOW
            < 40_001
            <= (n_windows - 1) * STRIDE + WINDOW
        )


def test_texts_without_words_score_zero(spark, model):
    assert rows(
        score_toxicity(create_documents_df(spark, [None, "", " \n"]), model)
    ) == [(n, 0, 0, None) for n in range(3)]


def test_single_class_model_scores_all_windows_at_one_half(spark):
    docs_df = create_documents_df(spark, ["some words " * 50])
    assert rows(
        score_toxicity(
            docs_df,
            fit_toxicity(docs_df, spark.createDataFrame([(0, 1)], LABELS_SCHEMA)),
        )
    ) == [(0, 0.5, 4, 0)]


def test_training_sample_respects_limits_without_truncating_texts(spark):
    docs_df = create_documents_df(
        spark, [f"{doc_id:0{40 if doc_id % 2 else 10}d}" for doc_id in range(100)]
    )
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic")
    texts, labels = _sample_training_data(
        docs_df, labels_df, TrainingConfig(max_documents=7, max_bytes=130)
    )
    assert (
        sorted(zip(labels, map(len, texts.to_pylist())))
        == [(0, 10)] * 7 + [(1, 40)] * 3
    )
