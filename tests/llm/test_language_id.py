"""Tests for language identification: model gradients and full-text inference."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from deedbook.llm.language_id import (
    WINDOW_BYTES,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from deedbook.llm.training import SampleLimit
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import create_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(Random(i), 40, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    return fit_language_model(
        create_df(spark, rows, "doc_id long, text string, lang string"), steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = LanguageModel(
        ("a", "b"),
        *(rng.normal(0, 0.3, shape) for shape in [(256, 8), (24, 5), 5, (5, 2), 2]),
    )
    windows = rng.integers(0, 256, (6, WINDOW_BYTES))
    labels = np.array([0, 1, 1, 0, 0, 1])

    def compute_loss():
        return -np.log(model.probabilities(windows)[range(6), labels]).mean()

    for param, gradient in zip(model.parameters, model.gradients(windows, labels)):
        direction = rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += 1e-7 * direction
        assert (gradient * direction).sum() == pytest.approx(
            (compute_loss() - base_loss) / 1e-7, rel=1e-3
        )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = Random(99)
    texts = [
        f"{generate_text(rng, 3000, 'en')} {generate_text(rng, 9000, 'de')}",
        generate_text(rng, 5, "ru").upper(),
        "12 !",
        None,
    ]
    predictions = collect_sorted_tuples(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [language for _, language, _ in predictions] == ["de", "ru", "und", "und"]
    assert [score for _, _, score in predictions] == pytest.approx(
        [0.77, 1, 0, 0], abs=0.05
    )


def test_scores_match_reference_forward_pass(spark, model):
    def predict_proba(window):
        padded = window + b"\xff" * (WINDOW_BYTES + 3 - len(window))
        activations = [
            model.embeddings[list(padded[i : i + 4])].ravel() @ model.filters
            for i in range(WINDOW_BYTES)
        ]
        exp_logits = np.exp(
            np.maximum(np.max(activations, axis=0) + model.filter_bias, 0)
            @ model.output
            + model.output_bias
        )
        return exp_logits / exp_logits.sum()

    rng = Random(1)
    texts = [
        f"{generate_text(rng, num_words, 'de')} {generate_text(rng, 9, 'ru').upper()}"
        for num_words in (0, 3, 20, 90)
    ]
    for text, language, score in collect_sorted_tuples(
        identify_languages(documents(spark, texts), model).drop("doc_id")
    ):
        text_bytes = f"{text.lower()}\n".encode()
        windows = [
            text_bytes[start : start + WINDOW_BYTES]
            for start in range(0, len(text_bytes), WINDOW_BYTES)
        ]
        mean_probs = sum(
            predict_proba(window) * len(window) for window in windows
        ) / len(text_bytes)
        assert (language, score) == (
            model.languages[mean_probs.argmax()],
            pytest.approx(mean_probs.max(), abs=1e-4),
        )


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = replace(
        model, output=0 * model.output, output_bias=0 * model.output_bias
    )
    assert collect_sorted_tuples(
        identify_languages(documents(spark, ["text"]), uniform_model), "lang_pred"
    ) == [("de",)]


def test_fitted_model_supports_streaming_input(spark, model, tmp_path):
    input_path = str(tmp_path / "arriving")
    output_path = str(tmp_path / "identified")
    documents(spark, [generate_text(Random(0), 30, "de")]).write.parquet(input_path)
    writer = identify_languages(
        spark.readStream.schema("text string").parquet(input_path), model
    ).writeStream
    writer.trigger(availableNow=True).start(
        output_path, checkpointLocation=str(tmp_path / "state")
    ).awaitTermination()
    assert collect_sorted_tuples(spark.read.parquet(output_path), "lang_pred") == [
        ("de",)
    ]


def test_learns_languages_too_rare_for_uniform_sampling(spark):
    rng = Random(7)
    rows = [
        (i, generate_text(rng, 40, lang), lang)
        for i, lang in enumerate(["en"] * 5000 + ["de", "ru"] * 4)
    ]
    model = fit_language_model(
        create_df(spark, rows, "doc_id long, text string, lang string"),
        SampleLimit(documents=40),
    )
    unseen_df = create_df(
        spark,
        [(lang, generate_text(rng, 40, lang)) for lang in ("de", "en", "ru")],
        "lang string, text string",
    )
    assert collect_sorted_tuples(
        identify_languages(unseen_df, model), "lang", "lang_pred"
    ) == [("de", "de"), ("en", "en"), ("ru", "ru")]
