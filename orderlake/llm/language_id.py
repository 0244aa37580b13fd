"""Language identification with a byte-level convolutional network.

Filters of several widths are convolved over a window of one-hot bytes, max-pooled, and fed to a
softmax classifier (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).
Each text is split into fixed-length windows, and their predictions are averaged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import byte_view, lengths_to_offsets, spans, apply_text_udf

UNDETERMINED = "und"

# Windows per forward pass, chosen so that the activations fit in the CPU cache.
_BLOCK_SIZE = 512


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return one column of ``size`` bytes per start offset, zero-padded from its end offset."""
    indices = starts + np.arange(size)[:, None]
    return np.append(data, np.uint8(0)).take(indices, mode="clip") * (indices < ends)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageNetwork:
    """A byte-level CNN; ``taps[i, byte, filter]`` is a filter's weight for a byte at offset i."""

    languages: tuple[str, ...]
    window: int
    taps: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by position, window and filter."""
        return sum(tap[windows[i : i + self.window]] for i, tap in enumerate(self.taps))

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and language probabilities for pooled responses."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, _softmax(hidden @ self.output + self.output_bias)

    def pair_taps(self) -> np.ndarray:
        """Precompute the sum of adjacent taps for every byte pair, which halves the lookups."""
        pairs = self.taps[0::2, :, None] + self.taps[1::2, None, :]
        return pairs.reshape(len(pairs), 256 * 256, -1)

    def pooled(self, windows: np.ndarray, pair_taps: np.ndarray) -> np.ndarray:
        """Max-pool ``responses`` over all positions without materialising them."""
        pairs = windows[:-1].astype(np.intp) << 8 | windows[1:]
        maxima, total, buffer = np.full(
            (3, windows.shape[1], len(self.filter_bias)), -np.inf, "f4"
        )
        for position in range(self.window):
            pair_taps[0].take(pairs[position], 0, total, "clip")
            for i in range(1, len(pair_taps)):
                total += pair_taps[i].take(pairs[position + 2 * i], 0, buffer, "clip")
            np.maximum(maxima, total, out=maxima)
        return maxima

    def probabilities(self, texts: pa.Array, pair_taps: np.ndarray) -> np.ndarray:
        """Average the language probabilities of each text's windows, weighted by byte length."""
        data, offsets = byte_view(pc.ascii_lower(texts))
        counts = np.maximum(-(-np.diff(offsets) // self.window), 1)
        starts = np.repeat(offsets[:-1], counts) + self.window * spans(
            np.zeros_like(counts), counts
        )
        ends = np.repeat(offsets[1:], counts)
        window_probs = np.empty((len(starts), len(self.languages)))
        for block_start in range(0, len(starts), _BLOCK_SIZE):
            block = slice(block_start, block_start + _BLOCK_SIZE)
            windows = _extract_windows(
                data, starts[block], ends[block], self.window + len(self.taps) - 1
            )
            window_probs[block] = self.classify(self.pooled(windows, pair_taps))[1]
        window_probs *= np.clip(ends - starts, 1, self.window)[:, None]
        totals = np.add.reduceat(window_probs, lengths_to_offsets(counts)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the whole text's most likely language, ``lang``, and its ``score``.

        Ties go to the language that sorts first. Texts that are null or have no letters get ``und``
        with score 0, as do all texts if the network was not trained on any language.
        """

        def make_predictor():
            pair_taps = self.pair_taps()

            def predict_batch(texts: pa.Array) -> pa.Array:
                langs = np.full(len(texts), UNDETERMINED, object)
                scores = np.zeros(len(texts))
                if self.languages:
                    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                        False
                    )
                    probs = self.probabilities(texts, pair_taps)[has_letters]
                    langs[has_letters] = np.array(self.languages, object)[
                        probs.argmax(axis=1)
                    ]
                    scores[has_letters] = probs.max(axis=1)
                fields = [pa.array(langs, pa.string()), pa.array(scores)]
                return pa.StructArray.from_arrays(fields, ["lang", "score"])

            return predict_batch

        return apply_text_udf(make_predictor, text, "struct<lang:string,score:double>")


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and Adam settings for training on random windows of labelled texts."""

    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    window: int = 64
    steps: int = 600
    batch: int = 96
    rate: float = 0.03

    def _untrained(
        self, languages: tuple[str, ...], rng
    ) -> tuple[LanguageNetwork, np.ndarray]:
        """Return a randomly initialised network and a mask limiting each filter to its width."""
        widths = np.repeat(self.widths, self.filters_per_width)
        mask = np.arange(widths.max() + widths.max() % 2)[:, None, None] < widths
        taps = 0.05 * rng.standard_normal((len(mask), 256, len(widths)), "f4") * mask
        output = 0.1 * rng.standard_normal((len(widths), len(languages)), "f4")
        biases = np.zeros(len(widths), "f4"), np.zeros(len(languages), "f4")
        return (
            LanguageNetwork(languages, self.window, taps, biases[0], output, biases[1]),
            mask,
        )

    @staticmethod
    def _gradients(
        net: LanguageNetwork, windows: np.ndarray, labels: np.ndarray
    ) -> list:
        """Return mean cross-entropy gradients for the taps, filter bias, output and output bias."""
        responses = net.responses(windows)
        max_positions = responses.argmax(axis=0)
        hidden, grad_logits = net.classify(responses.max(axis=0))
        rows = np.arange(len(labels))
        filters = np.arange(hidden.shape[1])
        grad_logits[rows, labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ net.output.T * (hidden > 0)
        grad_taps = np.zeros_like(net.taps)
        for i, grad_tap in enumerate(grad_taps):
            np.add.at(
                grad_tap,
                (windows[max_positions + i, rows[:, None]], filters),
                grad_pooled,
            )
        return [
            grad_taps,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def fit(self, texts: pa.Array, text_langs: list[str]) -> LanguageNetwork:
        """Train a network on texts and their language labels."""
        rng = np.random.default_rng(0)
        languages, labels = np.unique(np.array(text_langs, object), return_inverse=True)
        net, mask = self._untrained(tuple(languages), rng)
        if len(languages) < 2:
            return net
        data, offsets = byte_view(pc.ascii_lower(texts))
        params = [net.taps, net.filter_bias, net.output, net.output_bias]
        first_moments, second_moments = (
            [np.zeros_like(p) for p in params] for _ in range(2)
        )
        size = self.window + len(net.taps) - 1
        for step in range(1, self.steps + 1):
            indices = rng.integers(len(labels), size=self.batch)
            starts = rng.integers(offsets[indices], offsets[indices + 1])
            # Truncate about half of the windows to simulate short texts.
            ends = np.minimum(
                offsets[indices + 1], starts + rng.integers(4, 2 * size, self.batch)
            )
            grads = self._gradients(
                net, _extract_windows(data, starts, ends, size), labels[indices]
            )
            grads[0] *= mask
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = self.rate * (1 - step / (self.steps + 1)) * bias_correction
            for param, grad, m, v in zip(params, grads, first_moments, second_moments):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-6)
        return net


def train_language_id(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    max_examples: int = 8_000,
    excerpt_chars: int = 1_000,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageNetwork:
    """Fit a network on a sample of the documents that have both a text and a language.

    Sampling is by text hash and stratified, with an equal quota per language. It yields at most
    ``max_examples`` distinct excerpts of ``excerpt_chars``, each from a pseudorandom offset.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.filter(F.col("lang").isNotNull())
    lang_counts = labelled.groupBy("lang").count()
    examples_per_lang = max_examples / max(lang_counts.count(), 1)
    max_start = F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    start = F.pmod(F.xxhash64("text", F.lit(1)), max_start).cast("int") + 1
    excerpt = F.make_valid_utf8(F.substring("text", start, excerpt_chars))
    sample = (
        labelled.filter(F.col("text") != "")
        .join(
            F.broadcast(
                lang_counts.orderBy(F.desc("count"), "lang").limit(max_examples)
            ),
            "lang",
        )
        .filter(F.pmod(F.xxhash64("text"), "count") < examples_per_lang)
        .select("lang", excerpt.alias("text"))
        .distinct()
        .orderBy(F.xxhash64("text"), "lang")
        .limit(max_examples)
        .toArrow()
    )
    return training.fit(sample["text"].combine_chunks(), sample["lang"].to_pylist())
