"""Test GRU gradients and language identification on unseen texts."""

import numpy as np
import pytest

from cupel.llm import gru, language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents_from_texts,
    documents_from_rows,
    generate_text,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 120, lang), lang)
        for lang in SYLLABLES
        for n in range(100, 140)
    ]
    invalid_rows = [
        (1, generate_text(1, 50), None),
        (2, None, "west"),
        (3, "12 34", "west"),
    ]
    return language.fit(
        documents_from_rows(spark, rows + invalid_rows), max_documents=60, steps=80
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    directions = (gru.Direction.untrained(4, 3, rng) for _ in range(2))
    network = gru.Network(
        *(gru.Direction(*(w.astype(float) for w in params)) for params in directions)
    )
    symbols = rng.choice([0, 1, 2, 3, gru.SEPARATOR], size=(9, 5))
    labels = rng.integers(3, size=symbols.shape)
    loss, gradients = network.loss_and_gradients(symbols, labels)
    for direction, direction_gradients in zip(network, gradients):
        for weights, gradient in zip(direction, direction_gradients):
            for index in np.ndindex(weights[:, :4].shape):
                weights[index] += 1e-7
                loss_delta = network.loss_and_gradients(symbols, labels)[0] - loss
                weights[index] -= 1e-7
                assert gradient[index] == pytest.approx(loss_delta / 1e-7, abs=1e-6)


def test_predicts_language_of_unseen_texts(spark, model):
    rows = [
        (n, generate_text(n, 4 + n, lang), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    predictions = language.with_language(
        documents_from_rows(spark, rows), model
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(row.lang_pred == row.lang and row.score > 0.7 for row in predictions)


def test_prediction_uses_all_bytes_of_mixed_language_text(spark, model):
    prefix = generate_text(1, 20_000, "south")
    body = generate_text(2, 60_000)
    (row,) = language.with_language(
        documents_from_texts(spark, [f"{prefix} {body}"]), model
    ).collect()
    assert row.lang_pred == "north"
    expected_share = len(prefix.encode()) / len(row.text.encode())
    assert row.lang_shares["south"] == pytest.approx(expected_share, abs=0.02)
    assert sum(row.lang_shares.values()) == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (7, "12 + 30 = 42 🙂", "north"), (8, "数", None)]
    docs = with_extra_columns(documents_from_rows(spark, rows), "score", "lang_pred")
    predictions = language.with_language(docs, model).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {1, 2, 3, 7}
    for row in predictions:
        assert row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1


def test_model_without_training_examples_predicts_undetermined(spark):
    docs = documents_from_rows(spark, [(1, "text", None)])
    assert language.with_language(docs, language.fit(docs)).first()[3:] == (
        "und",
        0.0,
        {},
    )
