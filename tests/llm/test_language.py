import numpy as np
import pandas as pd
import pytest

from queuecast.llm.language import network
from queuecast.llm.language.identification import (
    identify_languages,
    filter_by_language,
    language_spans,
    train_language_model,
)
from queuecast.llm.queries import document_languages
from tests.helpers import get_physical_plan, values
from tests.llm.corpus import generate_text, table

# These synthetic languages differ only in letter order, so only a sequence model can distinguish them.
LANGUAGES = {
    "up": ["abc", "déf", "ghi"],
    "down": ["cba", "féd", "ihg"],
    "across": ["adg", "béh", "cfi"],
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(lang: str, num_words: int, seed: object = "unseen") -> str:
    return generate_text(seed, num_words, LANGUAGES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_language_text(lang, 40, doc_id), lang)
        for doc_id in range(30)
        for lang in LANGUAGES
    ]
    rows += [(None, None, "up"), (1, "123", "digits"), (2, "unlabelled", None)]
    return train_language_model(
        table(spark, rows, LABELLED_SCHEMA, "key excerpts count"), max_rows=80, steps=80
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = network.Network(
        *(param.astype(float) for param in network.init_network(3, 4, rng))
    )
    symbols = rng.integers(3, size=(7, 5))
    labels = rng.integers(3, size=5)
    symbols[4:, :2] = network.PADDING

    def compute_loss() -> float:
        label_probs = network.predict_probabilities(weights, symbols)[
            labels, :, np.arange(5)
        ].T
        return -np.log(label_probs[symbols != network.PADDING]).mean()

    for param, gradient in zip(
        weights, network.compute_gradients(weights, symbols, labels)
    ):
        perturbation = rng.normal(0, 1e-7, param.shape)
        base_loss = compute_loss()
        param += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        param -= perturbation


def test_predictions_use_bidirectional_context_and_ignore_padding():
    weights = network.init_network(2, 4, np.random.default_rng(0))
    symbols = np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]])
    unpadded = network.predict_probabilities(weights, symbols)
    assert len(set(unpadded[0, 1])) == 3
    padded = network.predict_probabilities(
        weights, np.pad(symbols, ((0, 5), (0, 0)), constant_values=network.PADDING)
    )
    np.testing.assert_allclose(padded[:, :3], unpadded, atol=1e-6)


def test_identification_scores_full_text_and_handles_edge_cases(spark, model):
    long_text = f"{generate_language_text('up', 10_000)} {generate_language_text('down', 30_000)}"
    rows = [
        (1, generate_language_text("up", 9)),
        (1, generate_language_text("up", 9)),
        (2, long_text),
        (None, generate_language_text("across", 9)),
    ]
    rows += [(3, None), (4, ""), (5, "12 + 3 ²")]
    predictions_df = identify_languages(
        table(spark, rows, clashing="lang_pred score lang"), model
    )
    assert predictions_df.columns == ["doc_id", "text", "lang_pred", "score", "lang"]
    predicted, scores = zip(
        *values(predictions_df.orderBy("doc_id"), "lang_pred", "score")
    )
    assert predicted == ("across", "up", "up", "down", "und", "und", "und")
    assert scores == pytest.approx((1, 1, 1, 0.75, 0, 0, 0), abs=0.06)


def test_filter_drops_low_confidence_texts_in_one_inference_pass(spark, model):
    mixed_text = " ".join(generate_language_text(lang, 30) for lang in LANGUAGES)
    rows = [
        (1, generate_language_text("up", 30)),
        (2, generate_language_text("down", 30)),
        (3, mixed_text),
        (4, "!"),
    ]
    filtered_df = filter_by_language(table(spark, rows), model)
    assert sorted(values(filtered_df, "doc_id")) == [1, 2]
    assert (
        get_physical_plan(filter_by_language(table(spark, rows), model)).count(
            ") ArrowEvalPython"
        )
        == 1
    )
    assert values(
        filter_by_language(table(spark, rows), model, languages=["down"]), "doc_id"
    ) == [2]


def test_spans_cover_every_byte_and_detect_language_boundary(spark, model):
    first = generate_language_text("up", 60)
    second = generate_language_text("down", 60)
    spans = (
        language_spans(table(spark, [(1, first + second), (2, None), (3, "")]), model)
        .orderBy("start")
        .collect()
    )
    labels = np.concatenate([[span.lang] * (span.end - span.start) for span in spans])
    assert (
        labels == np.repeat(["up", "down"], [len(first.encode()), len(second.encode())])
    ).mean() > 0.95


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, model
):
    docs_df = table(spark, [(1, "words", None), (2, "?", "up")], LABELLED_SCHEMA)
    empty_df = table(spark, [], LABELLED_SCHEMA)
    untrained_model = train_language_model(docs_df)
    assert untrained_model == train_language_model(empty_df)
    assert set(
        values(identify_languages(docs_df, untrained_model), "lang_pred", "score")
    ) == {("und", 0)}
    assert values(filter_by_language(docs_df, untrained_model), "doc_id") == [1]
    assert (
        language_spans(docs_df, untrained_model).collect()
        == identify_languages(empty_df, model).collect()
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    result = (
        document_languages(spark, sample_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/documents.parquet"))
    )
    held_out = result[result["held_out"]]
    assert 0.1 < len(held_out) / len(result) < 0.3
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.95
