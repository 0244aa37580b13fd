"""Test language identification: held-out accuracy, numerical correctness and edge cases."""

import random
import zlib

import numpy as np
import pytest

from orderlake.llm.language_id import TrainingConfig, train_language_id
from orderlake.llm.queries import predicted_languages
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import BLANK_TEXTS, column, documents, random_text, table

ALPHABETS = {"el": "αβγδε", "ko": "가나다라마", "la": "abcde"}
LABELLED_SCHEMA = "text string, lang string"


def collect_predictions(spark, model, texts: list) -> list[tuple]:
    predictions = documents(spark, texts).select(
        "doc_id", model.predict("text").alias("found")
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(predictions.select("doc_id", "found.*"))
    ]


def test_predicts_language_of_held_out_documents(spark, corpus):
    labels = column(corpus, "documents", "doc_id", "lang")
    rows = collect_dicts(predicted_languages(spark, corpus))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        > 0.98
    )


def test_aggregates_all_windows_and_labels_non_alphabetic_text_undetermined(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 30, alphabet), lang)
        for lang, alphabet in [*ALPHABETS.items()] * 20
    ]
    rows += [(None, "xx"), ("", "xx"), ("abc", None), rows[0]]
    model = train_language_id(
        table(spark, rows, LABELLED_SCHEMA), training=TrainingConfig(steps=80)
    )
    assert model.languages == tuple(ALPHABETS)

    mixed_text = random_text(rng, 100_000, ALPHABETS["la"]) + random_text(
        rng, 200_000, ALPHABETS["el"]
    )
    predictions = collect_predictions(
        spark, model, ["가나", "ABE CAD", mixed_text, "12 + 3!", *BLANK_TEXTS]
    )
    assert [lang for lang, _ in predictions[:3]] == ["ko", "la", "el"]
    assert predictions[2][1] == pytest.approx(1.8 / 2.3, abs=0.03)
    assert predictions[3:] == [("und", 0)] * 4


def test_empty_or_single_language_training_set_gives_constant_predictions(spark):
    empty_model = train_language_id(table(spark, [], LABELLED_SCHEMA))
    assert collect_predictions(spark, empty_model, ["abc"]) == [("und", 0)]
    assert collect_predictions(spark, empty_model, []) == []
    single_language_model = train_language_id(
        table(spark, [("abc", "la")], LABELLED_SCHEMA)
    )
    assert collect_predictions(spark, single_language_model, ["xyz"]) == [("la", 1)]


@pytest.fixture
def untrained():
    rng = np.random.default_rng(3)
    model, _ = TrainingConfig(widths=(1, 3, 5), window=12)._untrained(
        ("a", "b", "c"), rng
    )
    return model, rng.integers(0, 256, (12 + len(model.taps) - 1, 6)).astype(np.uint8)


def test_byte_pair_pooling_matches_direct_convolution(untrained):
    model, windows = untrained
    expected = model.responses(windows).max(axis=0)
    assert model.pooled(windows, model.pair_taps()) == pytest.approx(expected, abs=1e-6)


def test_gradients_match_finite_differences(untrained):
    model, windows = untrained
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        probabilities = model.classify(
            model.responses(windows).max(axis=0).astype(float)
        )[1]
        return -np.log(probabilities[np.arange(6), labels]).mean()

    params = (model.taps, model.filter_bias, model.output, model.output_bias)
    for param, gradient in zip(
        params, TrainingConfig._gradients(model, windows, labels)
    ):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        param.flat[index] += 1e-4
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(
            gradient.flat[index], rel=0.03
        )
