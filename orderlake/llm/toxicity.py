"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). L1 regularization keeps it sparse, so scoring takes one pass and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import (
    WordNormalizer,
    to_list_array,
    mix64,
    find_item_indices,
    runs,
    apply_text_udf,
)
from orderlake.llm.tables import hash_sample_filter
from orderlake.session import checkpoint_to_parquet

# Word offsets relative to a feature's first word: unigrams, bigrams and two skip-grams.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))

# An odd multiplier, so that it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_PREFILTER_BITS = 20


def _hash_words(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each word, independent of its position in ``codes``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = (
        np.cumprod(np.full(len(codes), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    return mix64(np.add.reduceat(powers * codes, starts) * inverses[starts])


def extract_hashed_features(
    normalizer: WordNormalizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 32-bit hash of every feature occurrence."""
    codes, bounds = normalizer(texts)
    starts, _ = runs(codes != 0)
    hashes = _hash_words(codes, starts)
    text_indices = find_item_indices(bounds, starts)
    rows, features = [], []
    for offsets in NGRAM_OFFSETS:
        count = max(len(hashes) - offsets[-1], 0)
        combined = hashes[:count]
        for offset in offsets[1:]:
            combined = (
                combined * np.uint64(_HASH_BASE + 2 * offset) + hashes[offset:][:count]
            )
        in_same_text = text_indices[:count] == text_indices[offsets[-1] :]
        rows.append(text_indices[:count][in_same_text])
        features.append((combined[in_same_text] >> 32).astype(np.uint32))
    return np.concatenate(rows), np.concatenate(features)


def _deduplicate_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | features)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.uint32)


def _find_feature_indices(
    vocab: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the features found in the sorted ``vocab``, and their indices in it."""
    indices = np.searchsorted(vocab, features)
    found = indices < len(vocab)
    found[found] = vocab[indices[found]] == features[found]
    return found, indices[found]


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: sorted feature hashes, nonzero weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text as a whole is toxic.

        A feature counts once however often it occurs, so insults are not diluted in a long text.
        Null and empty texts are scored using only the bias.
        """

        def make_scorer():
            normalizer = WordNormalizer()
            prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
            prefilter[self.features >> 32 - _PREFILTER_BITS] = True

            def score_batch(texts: pa.Array) -> pa.Array:
                rows, features = extract_hashed_features(normalizer, texts)
                is_candidate = prefilter.take(features >> 32 - _PREFILTER_BITS)
                rows, features = _deduplicate_features(
                    rows[is_candidate], features[is_candidate]
                )
                found, indices = _find_feature_indices(self.features, features)
                margins = np.bincount(rows[found], self.weights[indices], len(texts))
                return pa.array(_sigmoid(margins + self.bias))

            return score_batch

        return apply_text_udf(make_scorer, text, "double")


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal with per-coordinate rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    A feature's value is its toxic to non-toxic log-count ratio (Wang and Manning, "Baselines and
    Bigrams", 2012), minus ``doubt`` standard errors and clipped at 0. Harmless words therefore get
    no weight and cannot be used to offset an insult.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 6
    min_texts: int = 2
    doubt: float = 1.5

    def _values(self, examples: list[np.ndarray], labels: np.ndarray):
        """Return the sorted features that are associated with toxicity, and their values."""
        toxic = [features for features, label in zip(examples, labels) if label]
        toxic_features = np.concatenate([np.zeros(0, np.uint32), *toxic])
        vocab, pos_counts = np.unique(toxic_features, return_counts=True)
        vocab = vocab[pos_counts >= self.min_texts]
        pos_counts = pos_counts[pos_counts >= self.min_texts]
        neg_counts = np.full(len(vocab), 0.5)
        for features, label in zip(examples, labels):
            if not label:
                neg_counts[_find_feature_indices(vocab, features)[1]] += 1
        log_ratio = np.log(
            pos_counts / (len(toxic) + 1) * (len(labels) - len(toxic) + 1) / neg_counts
        )
        values = log_ratio - self.doubt * np.sqrt(1 / pos_counts + 1 / neg_counts)
        return vocab[values > 0], values[values > 0]

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(self, examples: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
        """Fit a model on each example's distinct features and binary (0 or 1) label."""
        vocab, values = self._values(examples, labels)
        # The last coordinate is the bias, initialized from the smoothed fraction of toxic examples.
        values = np.append(values, 1.0)
        prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
        active_indices = [
            np.append(_find_feature_indices(vocab, features)[1], len(vocab))
            for features in examples
        ]
        z, n = np.zeros((2, len(values)))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(labels)):
                indices = active_indices[i]
                weights = self._weights(z[indices], n[indices])
                error = _sigmoid(prior + weights @ values[indices]) - labels[i]
                gradient = error * values[indices]
                new_n = n[indices] + gradient**2
                z[indices] += (
                    gradient
                    - (np.sqrt(new_n) - np.sqrt(n[indices])) / self.alpha * weights
                )
                n[indices] = new_n
        weights = self._weights(z, n) * values
        nonzero = np.flatnonzero(weights[:-1])
        return ToxicityModel(
            vocab[nonzero], weights[nonzero], float(prior + weights[-1])
        )


def _make_feature_extractor():
    normalizer = WordNormalizer()

    def extract_batch(texts: pa.Array) -> pa.Array:
        rows, features = _deduplicate_features(
            *extract_hashed_features(normalizer, texts)
        )
        return to_list_array(
            features.view(np.int32), np.searchsorted(rows, np.arange(len(texts) + 1))
        )

    return extract_batch


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 20_000,
    max_chars: int = 24_000_000,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Fit a model on labelled documents sampled by a hash of their ids.

    The sample is limited to ``max_examples`` untruncated texts and ``max_chars`` in total. Null ids,
    texts and labels are ignored and duplicate rows count once. An id with several labels is toxic
    if any of them is nonzero. If there are no toxic examples, every text scores below 0.5.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("bad")
    )
    valid_labels = valid_labels.dropna()
    candidates = valid_labels.filter(
        hash_sample_filter(F.xxhash64("id"), max_examples, valid_labels.count())
    )
    doc_labels = candidates.groupBy("id").agg(F.max("bad").cast("int").alias("label"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).dropna()
    labelled = texts.join(F.broadcast(sampled_labels), "id")
    examples = checkpoint_to_parquet(
        labelled.select(
            F.xxhash64("id", "text").alias("lot"), "label", "text"
        ).distinct()
    )
    sizes = examples.select("lot", F.length("text").alias("chars")).orderBy("lot")
    cumulative_chars = F.sum("chars").over(Window.orderBy("lot"))
    budget_flags = sizes.limit(max_examples).select(
        "lot", (cumulative_chars <= max_chars).alias("fits")
    )
    sample = examples.join(F.broadcast(budget_flags.filter("fits")), "lot", "left_semi")
    features = apply_text_udf(_make_feature_extractor, "text", "array<int>").alias(
        "features"
    )
    table = sample.select("lot", "label", features).toArrow()
    order = np.argsort(table["lot"].to_numpy())
    feature_arrays = [
        hashes.values.to_numpy().view(np.uint32) for hashes in table["features"]
    ]
    return learner.fit(
        [feature_arrays[i] for i in order], table["label"].to_numpy()[order]
    )
