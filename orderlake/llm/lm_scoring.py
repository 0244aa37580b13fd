"""Score documents with a log-bilinear language model and a unigram baseline.

Texts are ASCII lower-cased and split on ASCII whitespace, with one end token appended per text.
Every training token is counted and trained on: each task trains on its own partition, and the
tasks' weights are averaged. The network predicts the most common tokens plus one out-of-vocabulary
class, whose probability is split among its tokens by add-one smoothed counts. The counts stay in a
DataFrame: those of frequent tokens are sent to each task as a lookup table and the rest are joined.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    apply_text_udf,
    text_or_empty,
    text_slices,
    configure_batch_size,
    with_suffix,
)
from orderlake.llm.log_bilinear import ModelConfig, LogBilinear
from orderlake.session import checkpoint_to_parquet

# Each lookup call builds a hash table of the listed tokens; large chunks amortise that cost.
_CHUNK_BYTES = BATCH_BYTES
_MAX_LISTED_TOKEN_LENGTH = 64
# Inclusive ranges of the 16 text hash buckets; weights are averaged after each round.
# The first round is short so that tasks share an embedding basis early.
_ROUNDS = ((0, 1), (2, 15))
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens:long,n_listed:long,n_rare:long,log_counts:double,rare_log_counts:double,"
    "network:double,unlisted:array<string>"
)


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text offsets. The end token is the empty string."""
    terminated = pc.ascii_ltrim_whitespace(with_suffix(pc.ascii_lower(texts), " "))
    token_lists = pc.ascii_split_whitespace(terminated.cast(pa.string()))
    return token_lists.values, token_lists.offsets.to_numpy()


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for chunk in text_slices(batch["text"], _CHUNK_BYTES):
            yield tokenize(batch["text"][chunk])


def _lookup_ranks(tokens: pa.Array, listed: pa.Array) -> np.ndarray:
    """Return each token's index in ``listed``, or ``len(listed)`` if it is missing."""
    return pc.index_in(tokens, listed).fill_null(len(listed)).to_numpy().astype(np.intp)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens, _ in _iter_token_chunks(batches):
        yield pa.record_batch(pc.value_counts(tokens).flatten(), ["token", "count"])


def _get_top_tokens(counts: DataFrame, k: int) -> pa.Table:
    """Return the top-k tokens, prefiltered by a count histogram so that no task sorts them all.

    N tokens have fewer than sqrt(2 N) distinct counts, which bounds the unpartitioned window.
    """
    short_tokens = counts.filter(F.octet_length("token") <= _MAX_LISTED_TOKEN_LENGTH)
    histogram = short_tokens.groupBy("count").agg(F.count("*").alias("tokens"))
    n_more_frequent = F.sum("tokens").over(Window.orderBy(F.desc("count"))) - F.col(
        "tokens"
    )
    top_bins = histogram.withColumn("above", n_more_frequent).filter(F.col("above") < k)
    frequent = short_tokens.filter(
        F.col("count") >= top_bins.agg(F.min("count")).first()[0]
    )
    return frequent.orderBy(F.desc("count"), "token").limit(k).toArrow()


def _train_and_average(
    texts: DataFrame, start: LogBilinear, counts: np.ndarray, vocab: pa.Array, seed: int
):
    """Train a copy of ``start`` per partition and average the copies, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        network = LogBilinear(counts, start.shape, start.state)
        n_tokens = 0
        for tokens, offsets in _iter_token_chunks(batches):
            network.train(_lookup_ranks(tokens, vocab), offsets, rng)
            n_tokens += len(tokens)
        if n_tokens:
            weighted_state = np.append(network.state, np.float32(1)) * np.float32(
                n_tokens
            )
            yield pa.record_batch({"state": [weighted_state.tobytes()]})

    states = texts.mapInArrow(train_partition, "state binary").rdd.map(
        lambda r: np.frombuffer(r[0], "f4")
    )
    total = states.treeAggregate(np.zeros(1, "f4"), operator.add, operator.add, depth=4)
    if not total[-1]:
        return start
    return LogBilinear(counts, start.shape, (total[:-1] / total[-1]).reshape(2, -1))


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, all token ``counts``, and a lookup table of the top tokens, ``listed``."""

    network: LogBilinear
    counts: DataFrame
    listed: pa.Array
    listed_counts: np.ndarray
    train_tokens: int
    distinct_tokens: int

    def _partial_scores(self, text_col: str):
        """Return the per-text score components that do not need the counts of unlisted tokens."""
        network, listed = self.network, self.listed
        log_counts = np.log10(np.append(self.listed_counts, 0) + 1)
        rare_id = network.start - 1

        def score_batch(texts: pa.Array) -> pa.Array:
            tokens, offsets = tokenize(texts)
            ranks = _lookup_ranks(tokens, listed)
            ids = np.minimum(ranks, rare_id)
            token_log_counts = log_counts[ranks]
            contexts = network.contexts(ids, offsets)
            chunks = [slice(i, i + (1 << 16)) for i in range(0, len(ids), 1 << 16)]
            log_probs = [
                network.log_probabilities(contexts[chunk], ids[chunk])
                for chunk in chunks
            ]
            per_token = {
                "n_tokens": np.ones(len(ids), np.int64),
                "n_listed": (ranks < len(listed)).astype(np.int64),
                "n_rare": (ids == rare_id).astype(np.int64),
                "log_counts": token_log_counts,
                "rare_log_counts": token_log_counts * (ids == rare_id),
                "network": np.concatenate(log_probs) / math.log(10),
            }
            sums = [
                np.add.reduceat(values, offsets[:-1]) for values in per_token.values()
            ]
            unlisted_idx = np.flatnonzero(ranks == len(listed))
            unlisted = to_list_array(
                tokens.take(unlisted_idx), np.searchsorted(unlisted_idx, offsets)
            )
            return pa.StructArray.from_arrays(
                [*sums, unlisted], [*per_token, "unlisted"]
            )

        return apply_text_udf(
            lambda: score_batch,
            text_col,
            f"struct<{_PARTIAL_SCORE_SCHEMA}>",
            _CHUNK_BYTES,
        )

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score every input row, even if its id is null or duplicated; null text counts as empty.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the log10
        probability of the whole text under add-one smoothed unigrams (``base_score``) and under the
        model (``score``). Both treat all unseen tokens as a single unknown token.
        """
        scored = docs.select(
            F.col(id_col).alias("doc_id"),
            self._partial_scores(text_col).alias("partial"),
        )
        row_id = F.monotonically_increasing_id().alias("row")
        partial_scores = checkpoint_to_parquet(
            scored.select(row_id, "doc_id", "partial.*")
        )
        unlisted_stats = (
            partial_scores.select("row", F.explode("unlisted").alias("token"))
            .join(self.counts.hint("shuffle_hash"), "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_joined"),
                F.sum(F.log10(F.col("count") + 1)).alias("joined"),
            )
        )
        vocab_counts = self.listed_counts[: self.network.start - 1]
        total = self.train_tokens + self.distinct_tokens + 1
        rare_total = total - int(vocab_counts.sum()) - len(vocab_counts)
        base_score = (
            F.col("log_counts")
            + F.col("joined")
            - F.col("n_tokens") * math.log10(total)
        )
        rare_score = (
            F.col("rare_log_counts")
            + F.col("joined")
            - F.col("n_rare") * math.log10(rare_total)
        )
        joined = partial_scores.join(unlisted_stats, "row", "left").fillna(
            0, ["n_joined", "joined"]
        )
        return joined.select(
            "doc_id",
            "n_tokens",
            (F.col("n_listed") + F.col("n_joined")).alias("n_known"),
            base_score.alias("base_score"),
            (F.col("network") + rare_score).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    vocabulary: int = 4095,
    listed_tokens: int = 200_000,
    epochs: int = 1,
    shape: ModelConfig = ModelConfig(),
) -> LanguageModel:
    """Count tokens and train a model on every row; null text counts as empty.

    The network has embeddings for the ``vocabulary`` most common tokens, and the counts of the top
    ``listed_tokens`` are sent to each task. Neither limits what is counted or scored. If the input
    is empty, every token is unseen and so has probability 1.
    """
    configure_batch_size(docs.sparkSession)
    texts = docs.select(text_or_empty(text_col).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count long")
    counts = checkpoint_to_parquet(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    top_tokens = _get_top_tokens(counts, max(listed_tokens, vocabulary))
    listed = top_tokens["token"].combine_chunks()
    listed_counts = top_tokens["count"].to_numpy()

    vocab_tokens = pa.array(listed[:vocabulary].to_pylist(), pa.string())
    counts_by_id = np.append(
        listed_counts[:vocabulary], n_tokens - listed_counts[:vocabulary].sum() + 1
    )
    network = LogBilinear(counts_by_id, shape)
    for seed, bucket_range in enumerate(_ROUNDS * epochs):
        round_texts = texts.filter(
            F.pmod(F.xxhash64("text"), 16).between(*bucket_range)
        )
        network = _train_and_average(
            round_texts, network, counts_by_id, vocab_tokens, seed
        )
    return LanguageModel(network, counts, listed, listed_counts, n_tokens, n_distinct)
