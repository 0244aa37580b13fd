"""Test toxicity classification: held-out F1 score, feature hashing and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa

from orderlake.llm.batches import WordNormalizer
from orderlake.llm.queries import toxicity_scores
from orderlake.llm.toxicity import (
    NGRAM_OFFSETS,
    Ftrl,
    extract_hashed_features,
    train_toxicity,
)
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import BLANK_TEXTS, column, documents, random_text, table

LABEL_SCHEMA = "doc_id long, toxic int"


def collect_scores(spark, model, texts: list) -> list[float]:
    scored_df = documents(spark, texts).select(
        "doc_id", model.score("text").alias("found")
    )
    return [score for _, score in collect_sorted_tuples(scored_df)]


def test_held_out_f1_score_exceeds_threshold(spark, data_dir):
    corpus = str(data_dir / "sf0.1")
    labels = column(corpus, "labels", "doc_id", "toxic")
    rows = collect_dicts(toxicity_scores(spark, corpus))
    assert len(rows) == len(column(corpus, "documents", "doc_id", "lang"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    y_true, y_pred = np.array(
        [(labels[row["doc_id"]], row["predicted"]) for row in eval_rows]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.9


def test_feature_hashes_map_one_to_one_to_ngram_words_and_offsets():
    texts = ["One, two THREE one two;four", "", "two", "ÉTÉ été three one"]
    tokenized = [
        text.lower().replace(",", " ").replace(";", " ").split() for text in texts
    ]
    expected = [
        (row_index, (offsets, *(words[start + offset] for offset in offsets)))
        for offsets in NGRAM_OFFSETS
        for row_index, words in enumerate(tokenized)
        for start in range(len(words) - offsets[-1])
    ]
    row_indices, hashes = extract_hashed_features(WordNormalizer(), pa.array(texts))
    ngrams = [ngram for _, ngram in expected]
    assert row_indices.tolist() == [row_index for row_index, _ in expected]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_learns_skip_gram_and_detects_it_at_end_of_long_text(spark):
    rng = random.Random(1)
    phrases = ["{} you {} turnip", "{} turnip {} you"]
    texts = [
        phrases[n % 4 > 0].format(random_text(rng, 20), random_text(rng, 1))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(203)] * 2 + [
        (None, 1),
        (1, None),
        (999, 1),
    ]
    model = train_toxicity(
        documents(spark, texts + BLANK_TEXTS), table(spark, labels, LABEL_SCHEMA)
    )

    long_text = random_text(rng, 300_000, "klmnop")
    eval_texts = [
        "You big turnip!",
        f"{long_text} you old turnip",
        "turnip for you",
        long_text,
        *BLANK_TEXTS,
    ]
    scores = collect_scores(spark, model, eval_texts)
    assert [score >= 0.5 for score in scores] == [True, True] + [False] * 5
    assert len(set(scores[-3:])) == 1


def test_stronger_l1_regularization_increases_sparsity():
    rng = np.random.default_rng(2)
    labels = (np.arange(400) % 4 == 0).astype(int)
    noise = (rng.integers(10, 3000, 60) for _ in labels)
    examples = [
        np.union1d(features, [label]).astype(np.uint32)
        for features, label in zip(noise, labels)
    ]
    dense, sparse = (Ftrl(l1=l1, doubt=0).fit(examples, labels) for l1 in (0, 3))
    assert 1 in sparse.features and len(sparse.features) * 20 < len(dense.features)


def test_training_sample_is_limited_by_max_chars(spark):
    docs_df = documents(spark, ["you turnip", "good day"] * 30)
    labels_df = table(spark, [(n, 1 - n % 2) for n in range(60)], LABEL_SCHEMA)
    assert len(train_toxicity(docs_df, labels_df).features) > 0
    assert len(train_toxicity(docs_df, labels_df, max_chars=15).features) == 0


def test_predicts_non_toxic_without_training_examples(spark):
    model = train_toxicity(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert max(collect_scores(spark, model, ["anything", None])) < 0.5
    assert collect_scores(spark, model, []) == []
