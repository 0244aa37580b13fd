"""Test language model scoring: the baseline against SQL, network numerics and held-out scores."""

import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.lm_scoring import train_language_model
from orderlake.llm.log_bilinear import ModelConfig, LogBilinear
from orderlake.llm.queries import language_model_scores
from tests.compare import assert_rows_equal, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    BLANK_TEXTS,
    column,
    documents,
    random_text,
    run_reference_sql,
    write_corpus,
)

SMALL_ARCHITECTURE = ModelConfig(context=2, dimension=8, class_size=4, batch=64)


def test_baseline_matches_reference_sql_and_model_outperforms_it(
    spark, corpus, tmp_path
):
    texts = [*column(corpus, "documents", "doc_id", "text").values(), *BLANK_TEXTS]
    texts += ["É\x1cb\xa0C\x0bd ", "x" * 100, "x" * 100] * 3
    doc_ids = range(len(texts))
    folds = {
        "doc_id": doc_ids,
        "held_out": [zlib.crc32(str(n).encode()) % 7 == 2 for n in doc_ids],
    }
    docs = pa.table({"doc_id": doc_ids, "text": texts})
    corpus_dir = write_corpus(tmp_path, documents=docs, folds=pa.table(folds))
    rows = collect_dicts(language_model_scores(spark, corpus_dir))
    gains = [(row.pop("score") - row["base_score"], row["held_out"]) for row in rows]
    assert_rows_equal(rows, run_reference_sql(corpus_dir, "unigram_scores"))
    assert np.mean([gain > 0 for gain, held_out in gains if held_out]) > 0.8


@pytest.mark.parametrize("scale", [0.5, 30])
def test_probabilities_sum_to_one_for_each_context(scale):
    rng = np.random.default_rng(1)
    network = LogBilinear(rng.integers(1, 50, 11), SMALL_ARCHITECTURE)
    network.state[0] = scale * rng.standard_normal(network.state.shape[1])
    for context in rng.integers(0, 12, (5, 2)):
        log_probs = network.log_probabilities(
            np.tile(context, (11, 1)), rng.permutation(11)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("sizes", [[1], [1, 1, 5, 2, 1], [7, 3]])
def test_contexts_do_not_cross_document_boundaries(sizes):
    network = LogBilinear(np.ones(256), ModelConfig(context=3))
    offsets = np.cumsum([0, *sizes])
    token_ids = 255 - np.arange(offsets[-1])
    expected = [
        [
            token_ids[position - lag] if position - lag >= start else network.start
            for lag in (1, 2, 3)
        ]
        for start, end in pairwise(offsets)
        for position in range(start, end)
    ]
    assert network.contexts(token_ids, offsets).tolist() == expected


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    network = LogBilinear(rng.integers(1, 50, 11), SMALL_ARCHITECTURE)
    network.state[0] = 0.5 * rng.standard_normal(network.state.shape[1])
    contexts = rng.integers(0, 12, (40, 2))
    token_ids = rng.integers(0, 11, 40)
    noise_ids = np.array([3, 3, 7, 10, 0])

    def nce_loss(params):
        weights, total = network._parts(params), 0.0
        for context, token_id in zip(contexts, token_ids):
            predicted = np.append(
                (weights.inputs[context].ravel() @ weights.positions)[:-1], 1
            )
            for vectors in (weights.tokens, weights.classes[network.class_of]):
                logits = vectors @ predicted - np.log(len(noise_ids))
                total += (
                    np.logaddexp(0, -logits[token_id])
                    + np.logaddexp(0, logits[noise_ids]).sum()
                )
        return total

    params = network.state[0].astype(float)
    expected = [
        (nce_loss(params + step) - nce_loss(params - step)) / 2e-5
        for step in 1e-5 * np.eye(len(params))
    ]
    assert network.gradient(contexts, token_ids, noise_ids) == pytest.approx(
        expected, abs=1e-3
    )


def test_distributed_training_learns_word_order(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(12)]
    sequences = (
        (words * 9)[rng.randrange(12) :][: rng.randint(20, 90)] for _ in range(400)
    )
    texts = list(map(" ".join, sequences))
    model = train_language_model(documents(spark, texts), shape=SMALL_ARCHITECTURE)
    eval_df = documents(spark, [" ".join(words * 2), " ".join(words[::-1] * 2)])
    (*_, forward_base, forward), (*_, backward_base, backward) = collect_sorted_tuples(
        model.score(eval_df)
    )
    assert (
        forward_base == pytest.approx(backward_base)
        and backward < forward_base < 3 * forward < 0
    )


def test_joined_and_in_memory_counts_give_same_scores_on_edge_cases(
    spark, many_partitions
):
    rng = random.Random(3)
    train_df = documents(
        spark, [random_text(rng, 50, "abc") for _ in range(40)] + BLANK_TEXTS
    )
    texts = [
        *BLANK_TEXTS,
        random_text(rng, 150_000, "abcd"),
        "ab ba",
        "ab ba",
        "unseen",
    ]
    eval_df = documents(spark, texts, [0, 1, 2, 3, 4, 4, None])
    in_memory, joined = (
        collect_sorted_tuples(
            train_language_model(train_df, vocabulary=5, listed_tokens=count).score(
                eval_df
            )
        )
        for count in (10_000, 5)
    )
    token_counts = [(0, 1), (1, 1), (2, 1), (3, 150_001), (4, 3), (4, 3), (None, 2)]
    assert [row[:2] for row in in_memory] == [row[:2] for row in joined] == token_counts
    assert [row[2:] for row in joined] == [
        pytest.approx(row[2:], rel=1e-5) for row in in_memory
    ]


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert collect_sorted_tuples(model.score(documents(spark, ["two words"]))) == [
        (0, 3, 0, 0, 0)
    ]
    assert model.score(documents(spark, [])).isEmpty()
