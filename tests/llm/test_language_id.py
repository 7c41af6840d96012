import random

import numpy as np
import pytest

from tests.helpers import create_df, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus,
    create_edge_case_corpus,
    generate_prose,
)
from tillworks.llm import gru, queries
from tillworks.llm.language_id import (
    fit_language_model,
    identify_language,
    language_spans,
)

# Synthetic languages with identical letter frequencies, so only an order-aware model can distinguish them.
SYLLABLES = {"up": ("abc", "def", "ghi"), "down": ("cba", "fed", "ihg")}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    rows = [
        (generate_prose(rng, 40, SYLLABLES[lang]), lang)
        for lang in ["up"] * 150 + ["down"] * 30
    ]
    return create_df(
        spark,
        [*rows, (None, "up"), ("123", "digits"), ("abc", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_rows=120, n_steps=80)


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(3, 4, rng))
    )
    windows = rng.integers(0, 5, (7, 6))
    classes = rng.integers(0, 4, 6)
    windows[4:, :2] = gru.PAD

    def compute_loss():
        true_class_probs = gru.predict_proba(weights, windows)[:, classes, np.arange(6)]
        return -np.log(true_class_probs[windows != gru.PAD]).mean()

    for param, gradient in zip(
        weights, gru.compute_gradients(weights, windows, classes)
    ):
        step = 1e-7 * rng.normal(size=param.shape)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_padding_does_not_change_probabilities():
    weights = gru.init_weights(4, 3, np.random.default_rng(0))
    window = np.array([[7], [8], [9]])
    padded_probs = gru.predict_proba(
        weights, np.vstack([window, np.full((5, 1), gru.PAD)])
    )
    assert (
        np.allclose(padded_probs[:3], gru.predict_proba(weights, window))
        and not padded_probs[3:].any()
    )


def test_scores_full_text_and_labels_every_byte(spark, model):
    rng = random.Random(5)
    prefix = generate_prose(rng, 2000, SYLLABLES["up"])
    suffix = generate_prose(rng, 6000, SYLLABLES["down"])
    row = language_spans(
        identify_language(create_corpus(spark, [(1, prefix + suffix)]), model), model
    ).first()
    assert model.languages == ("down", "up")
    assert row.lang_pred == "down" and row.score == pytest.approx(0.75, abs=0.05)
    predicted_labels = [
        span.lang for span in row.lang_spans for _ in range(span.start, span.end)
    ]
    true_labels = ["up"] * len(prefix) + ["down"] * len(suffix)
    assert np.mean(np.array(predicted_labels) == np.array(true_labels)) > 0.97


def test_edge_case_texts_are_undetermined_only_without_letters(spark, model):
    rows = language_spans(
        identify_language(create_edge_case_corpus(spark, "Score", "lang_pred"), model),
        model,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.5 <= row.score <= 1
            assert row.lang_spans[-1].end == len(row.text.encode())
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])


def test_training_does_not_depend_on_partitioning(labelled):
    first_model, second_model = (
        fit_language_model(labelled.repartition(n), max_rows=40, n_steps=2)
        for n in (1, 5)
    )
    assert all(map(np.array_equal, first_model.weights, second_model.weights))


def test_model_fit_on_empty_input_predicts_undetermined(spark, labelled, model):
    untrained_model = fit_language_model(labelled.limit(0))
    assert identify_language(
        create_corpus(spark, [(1, "abc")]), untrained_model
    ).first()[2:] == ("und", 0)
    assert identify_language(create_corpus(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, shop_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(shop_dir, "documents")
    }
    rows = queries.document_languages(spark, shop_dir).collect()
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
