"""Detect secrets using known regex patterns and a randomness classifier.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are
trained on labelled samples. A long token is flagged as a secret if its log-likelihood ratio reaches
a threshold. Scanning takes a single pass over the texts and needs no shuffle.
"""

import re
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import (
    byte_view,
    lengths_to_offsets,
    find_item_indices,
    runs,
    spans,
    apply_text_udf,
    with_suffix,
)
from orderlake.llm.tables import hash_sample_filter

# Valid token characters. Symbol 0 represents the boundary before a token.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array(
    [ALPHABET.find(chr(byte)) + 1 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class SecretPattern:
    """A rule that flags leftmost matches of ``pattern``.

    The last group captures the secret value, which must be at least ``min_chars`` long.
    """

    kind: str
    pattern: str
    min_chars: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{12,})", 16),
    SecretPattern("hex", r"([0-9a-f]{32,})", 32),
)
RANDOM_KIND = "random"


class Span(NamedTuple):
    """A detected secret. The prefix before ``value_start``, e.g. ``password=``, is not sensitive."""

    kind: str
    start: int
    end: int
    value_start: int


_SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), *((name, pa.int64()) for name in Span._fields[1:])]
)
_SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long,value_start:long>>"


def _trigram_indices(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the flat table index of the trigram ending at each character of the given tokens."""
    current = symbols[spans(starts, lengths)].astype(np.int64)
    positions = spans(np.zeros_like(starts), lengths)
    prev1, prev2 = (np.roll(current, lag) * (positions >= lag) for lag in (1, 2))
    return (prev2 * _NUM_SYMBOLS + prev1) * _NUM_SYMBOLS + current


def markov_log_probabilities(samples: pa.Array) -> np.ndarray:
    """Estimate log2 P(symbol | previous two), with Witten-Bell smoothing down to a uniform model.

    Words repeat across samples, so raw counts underestimate the probability of unseen ones. To
    compensate, the lower-order model always gets at least a quarter of the weight.
    """
    symbols = _BYTE_TO_SYMBOL[byte_view(with_suffix(samples, " "))[0]]
    starts, ends = runs(symbols > 0)
    counts = np.bincount(
        _trigram_indices(symbols, starts, ends - starts), minlength=_NUM_SYMBOLS**3
    )
    counts = counts.reshape((_NUM_SYMBOLS,) * 3)
    probs = np.full(_NUM_SYMBOLS, 1 / len(ALPHABET))
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total = ngram_counts.sum(axis=-1, keepdims=True)
        backoff_weight = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1 + total / 3
        )
        probs = (ngram_counts + backoff_weight * probs) / (total + backoff_weight)
    return np.log2(probs).ravel()


@dataclass(frozen=True)
class SecretScanner:
    """A secret detector. ``ratios`` holds per-trigram log2 likelihood ratios (random / ordinary)."""

    ratios: np.ndarray
    min_chars: int = 16
    min_bits: float = 20.0

    def _random_tokens(self, texts: pa.Array):
        """Return the row index and code point span of each token classified as random."""
        data, offsets = byte_view(with_suffix(texts, " "))
        symbols = _BYTE_TO_SYMBOL.take(data)
        starts, ends = runs(symbols > 0)
        is_long = ends - starts >= self.min_chars
        starts, lengths = starts[is_long], (ends - starts)[is_long]
        log_ratios = self.ratios[_trigram_indices(symbols, starts, lengths)]
        is_random = (
            np.add.reduceat(log_ratios, lengths_to_offsets(lengths)[:-1])
            >= self.min_bits
        )
        starts, lengths = starts[is_random], lengths[is_random]
        rows = find_item_indices(offsets, starts)
        continuations = np.flatnonzero(data >> 6 == 0b10)
        token_pos, text_pos = (
            pos - np.searchsorted(continuations, pos) for pos in (starts, offsets[rows])
        )
        return zip(
            rows.tolist(),
            (token_pos - text_pos).tolist(),
            (token_pos - text_pos + lengths).tolist(),
        )

    def _found(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for rule in SECRET_PATTERNS:
            # Prefilter with Arrow's regex engine so Python's slower one only scans matching texts.
            for row in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
                for match in re.finditer(rule.pattern, texts[row].as_py(), re.ASCII):
                    value_start, value_end = match.span(match.lastindex)
                    if value_end - value_start >= rule.min_chars:
                        spans_by_row[row].append(
                            Span(rule.kind, *match.span(), value_start)
                        )
        for row, start, end in self._random_tokens(texts):
            spans_by_row[row].append(Span(RANDOM_KIND, start, end, start))
        return [
            _resolve_overlaps(secrets) if secrets else secrets
            for secrets in spans_by_row
        ]

    def spans(self, text: Column | str) -> Column:
        """Scan the full text and return its secrets as an array of ``Span`` structs.

        Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind
        in ``SECRET_PATTERNS`` order. Kind ``random`` sorts last and is omitted when a regex match
        covers it. Null and empty texts have no spans.
        """

        def scan_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self._found(texts), pa.list_(_SPAN_ARROW_TYPE))

        return apply_text_udf(lambda: scan_batch, text, _SPANS_SCHEMA)

    def redact(self, text: Column | str, mask: str = "[SECRET]") -> Column:
        """Replace secret values with ``mask``, merging any that overlap. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            redacted = [
                _mask_secrets(texts[row].as_py(), secrets, mask) if secrets else None
                for row, secrets in enumerate(self._found(texts))
            ]
            return pa.array(redacted, pa.string())

        return F.coalesce(apply_text_udf(lambda: redact_batch, text, "string"), text)


def _resolve_overlaps(secrets: list[Span]) -> list[Span]:
    resolved, max_end = [], 0
    for secret in sorted(secrets, key=lambda secret: secret.start):
        if secret.kind != RANDOM_KIND or secret.end > max_end:
            resolved.append(secret)
        max_end = max(max_end, secret.end)
    return resolved


def _mask_secrets(text: str, secrets: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def train_secret_scanner(
    samples: DataFrame,
    *,
    token_col: str = "token",
    label_col: str = "is_random",
    max_samples: int = 400_000,
    sample_chars: int = 128,
    min_chars: int = 16,
    min_bits: float = 20.0,
) -> SecretScanner:
    """Fit both Markov models on a hash-based sample of at most ``max_samples`` labelled tokens.

    Samples that contain a null or are longer than ``sample_chars`` are ignored. The scanner flags
    tokens of ``min_chars`` or more that are at least ``2 ** min_bits`` times more likely to be
    random than ordinary. If either class has no samples, it reports only regex matches.
    """
    token = F.col(token_col).alias("token")
    label = F.col(label_col).cast("boolean").alias("random")
    valid = (
        samples.select(token, label).dropna().filter(F.length("token") <= sample_chars)
    )
    candidates = valid.filter(
        hash_sample_filter(F.xxhash64("token"), max_samples, samples.count())
    )
    sampled = (
        candidates.orderBy(F.xxhash64("token"), "random").limit(max_samples).toArrow()
    )
    random_tokens, ordinary_tokens = (
        sampled["token"].filter(class_mask).combine_chunks()
        for class_mask in (sampled["random"], pc.invert(sampled["random"]))
    )
    ratios = np.zeros(_NUM_SYMBOLS**3, np.float32)
    if len(random_tokens) and len(ordinary_tokens):
        ratios[:] = markov_log_probabilities(random_tokens) - markov_log_probabilities(
            ordinary_tokens
        )
    return SecretScanner(ratios, min_chars, min_bits)
