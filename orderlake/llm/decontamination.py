"""Benchmark decontamination by exact and approximate passage matching.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m + 1 - q(k + 1) q-grams with the text, all on k + 1 adjacent diagonals. Shared q-grams are
counted in overlapping bands of diagonals (Rasmussen et al., "Efficient q-gram Filters for Finding
All epsilon-Matches over a Given Length", 2006), and only bands that meet the threshold are aligned.
The filter has no false negatives. Texts are compared as lowercase words, without punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import (
    WordNormalizer,
    to_list_array,
    split_by_size,
    find_item_indices,
    spans,
    apply_text_udf,
    text_or_empty,
)
from orderlake.session import checkpoint_to_parquet

_MAX_Q = 8
_PREFILTER_BITS = 22
_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 12
_SENTINEL_CHAR = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class LeakRule:
    """Defines a leak as a passage match with at most ``error_rate`` edits per character.

    Passages are ``passage_chars`` long and start every ``stride`` characters; the last is aligned
    to the end of the item. A shorter item is a single passage. Items below ``min_chars`` are
    ignored because they could match by chance.
    """

    passage_chars: int = 100
    stride: int = 25
    error_rate: float = 0.1
    min_chars: int = 20

    def __post_init__(self):
        if not (
            0 <= self.error_rate < 0.5 and 0 < self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "need 0 <= error_rate < 0.5 and 0 < min_chars <= passage_chars"
            )
        if not 0 < self.stride <= self.passage_chars:
            raise ValueError(
                "passages must cover the item: need 0 < stride <= passage_chars"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths * self.error_rate + 1e-9).astype(np.int64)


def _hash_qgrams(code_points: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram starting at each position. Collisions only add candidates."""
    char_bytes = np.append(
        (code_points ^ code_points >> 8).astype(np.uint8), np.zeros(8, np.uint8)
    )
    windows = np.ndarray(len(code_points), "<u8", char_bytes, strides=(1,))
    return windows * np.uint64((0x9E3779B97F4A7C15 << 8 * (8 - q)) % 2**64)


class _Postings:
    """Inverted index from each q-gram to its positions in the benchmark items."""

    def __init__(self, code_points: np.ndarray, positions: np.ndarray, q: int):
        hashes = _hash_qgrams(code_points, q)[positions]
        order = np.argsort(hashes)
        self.q, self.places = q, positions[order]
        self.grams, self.first, self.count = np.unique(
            hashes[order], True, return_counts=True
        )
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[self.grams >> 64 - _PREFILTER_BITS] = True

    def hits(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text and item positions with matching q-grams, in text order."""
        hashes = _hash_qgrams(code_points, self.q)
        text_pos = np.flatnonzero(
            self.sieve.take((hashes >> 64 - _PREFILTER_BITS).view(np.int64))
        )
        gram_idx = np.minimum(
            np.searchsorted(self.grams, hashes[text_pos]), len(self.grams) - 1
        )
        is_match = self.grams[gram_idx] == hashes[text_pos]
        text_pos = text_pos[is_match]
        starts = self.first[gram_idx[is_match]]
        counts = self.count[gram_idx[is_match]]
        for batch in split_by_size(counts, _HITS_AT_ONCE):
            yield np.repeat(text_pos[batch], counts[batch]), self.places[
                spans(starts[batch], counts[batch])
            ]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


class LeakFinder:
    """Finds leaked passages using a q-gram index over a set of benchmark items."""

    def __init__(self, items: pa.Array, rule: LeakRule):
        self.rule, self.words = rule, WordNormalizer()
        self.codes, offsets = self.words(items)
        self.start = offsets[:-1]
        self.chars = np.maximum(np.diff(offsets) - 1, 0)
        self.item_at = np.repeat(np.arange(len(items)), np.diff(offsets))
        self.length = np.minimum(self.chars, rule.passage_chars)
        self.passages = -((self.length - self.chars) // rule.stride) + 1
        self.edits = rule.edits(self.length)
        # Choose the largest q for which a match must still share a tenth of the passage's q-grams.
        q = np.clip((self.length - self.length // 10) // (self.edits + 1), 1, _MAX_Q)
        self.bound = self.length + 1 - q * (self.edits + 1)
        # A band spans two adjacent strips of diagonals, so every alignment fits within one band.
        self.strip = int(rule.edits(np.array(rule.passage_chars))) + 1
        self.shift = self.strip * (int(self.chars.max(initial=0)) // self.strip + 2)
        self.postings = []
        for gram_size in np.unique(q[self.chars >= rule.min_chars]).tolist():
            item_mask = (q == gram_size) & (self.chars >= rule.min_chars)
            positions = spans(
                self.start[item_mask], self.chars[item_mask] - gram_size + 1
            )
            self.postings.append(_Postings(self.codes, positions, gram_size))

    def _full_bands(
        self, postings: _Postings, code_points: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bands that meet their item's q-gram threshold, as ``item << 32 | first strip``."""
        strip_keys = counts = np.zeros(0, np.int64)
        for text_pos, item_pos in postings.hits(code_points):
            item_idx = self.item_at[item_pos]
            strip_idx = (
                text_pos - (item_pos - self.start[item_idx]) + self.shift
            ) // self.strip
            batch_histogram = np.unique(item_idx << 32 | strip_idx, return_counts=True)
            # Keep earlier counts only for strips that can still receive hits.
            is_active = (strip_keys & 0xFFFFFFFF) >= text_pos[0] // self.strip
            strip_keys, counts = _sum_by_key(
                *map(
                    np.append,
                    (strip_keys[is_active], counts[is_active]),
                    batch_histogram,
                )
            )
            band_counts = counts + np.append(counts[1:] * (np.diff(strip_keys) == 1), 0)
            threshold = self.bound[strip_keys >> 32]
            yield np.append(
                strip_keys[band_counts >= threshold],
                strip_keys[counts >= threshold] - 1,
            )

    def _regions(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of alignment candidates as (text, item, passage, first diagonal) arrays."""
        for postings in self.postings:
            for bands in map(np.unique, self._full_bands(postings, code_points)):
                items = bands >> 32
                diagonals = (bands & 0xFFFFFFFF) * self.strip - self.shift
                endpoints = diagonals, diagonals + self.chars[items] + 2 * self.strip
                first_text, last_text = (
                    find_item_indices(offsets, pos.clip(0, len(code_points) - 1))
                    for pos in endpoints
                )
                candidate_counts = (last_text - first_text + 1) * self.passages[items]
                for batch in split_by_size(candidate_counts, _ALIGNMENT_BATCH_SIZE):
                    band_idx = np.repeat(
                        np.arange(batch.start, batch.stop), candidate_counts[batch]
                    )
                    candidate_idx = spans(
                        np.zeros_like(candidate_counts[batch]), candidate_counts[batch]
                    )
                    relative_text_idx, passage_idx = np.divmod(
                        candidate_idx, self.passages[items[band_idx]]
                    )
                    yield first_text[band_idx] + relative_text_idx, items[
                        band_idx
                    ], passage_idx, diagonals[band_idx]

    def _align(
        self, code_points, offsets, text_idx, item_idx, passage_idx, diagonal
    ) -> np.ndarray:
        """Compute the minimum banded edit distance of each passage to a substring of its text."""
        length = self.length[item_idx]
        band_width = 2 * self.strip
        passage_start = np.minimum(
            passage_idx * self.rule.stride, self.chars[item_idx] - length
        )
        text_pos = (
            diagonal + passage_start + np.arange(length.max() + band_width)[:, None]
        )
        in_bounds = (text_pos >= offsets[text_idx]) & (
            text_pos < offsets[text_idx + 1] - 1
        )
        region = np.where(
            in_bounds, code_points.take(text_pos, mode="clip"), _SENTINEL_CHAR
        )
        gap_costs = np.arange(band_width, dtype=np.int32)[:, None]
        cost = np.zeros((band_width, len(item_idx)), np.int32)
        min_edits = np.zeros(len(item_idx), np.int64)
        for row in range(length.max()):
            expected_chars = self.codes.take(
                self.start[item_idx] + passage_start + row, mode="clip"
            )
            next_cost = cost + (region[row : row + band_width] != expected_chars)
            np.minimum(next_cost[:-1], cost[1:] + 1, out=next_cost[:-1])
            cost = np.minimum.accumulate(next_cost - gap_costs) + gap_costs
            if (is_done := length == row + 1).any():
                min_edits[is_done] = cost[:, is_done].min(axis=0)
        return min_edits

    def find(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return one entry per matching (text, item) pair, sorted by text and then item."""
        code_points, offsets = self.words(texts)
        matches = [np.zeros((0, 4), np.int64)]
        for text_idx, item_idx, passage_idx, diagonal in self._regions(
            code_points, offsets
        ):
            edits = self._align(
                code_points, offsets, text_idx, item_idx, passage_idx, diagonal
            )
            batch_matches = np.column_stack([text_idx, item_idx, passage_idx, edits])[
                edits <= self.edits[item_idx]
            ]
            matches.append(np.unique(batch_matches, axis=0))
        rows = np.unique(np.concatenate(matches), axis=0)
        is_changed = np.diff(rows, axis=0, prepend=-1) != 0
        group_starts = np.flatnonzero(is_changed[:, :2].any(axis=1))
        return {
            "text": rows[group_starts, 0],
            "item": rows[group_starts, 1],
            "passages": np.add.reduceat(
                is_changed[:, :3].any(axis=1), group_starts, dtype=np.int64
            ),
            "item_passages": self.passages[rows[group_starts, 1]],
            "edits": np.minimum.reduceat(rows[:, 3], group_starts),
        }


def _build_leaks_column(items: DataFrame, text_col: str, rule: LeakRule) -> Column:
    """Build an array column of each text's matches against the given benchmark items."""
    items_table = items.toArrow()
    item_ids, item_texts = (
        items_table[name].combine_chunks() for name in ("item_id", "text")
    )

    def create_worker():
        finder = LeakFinder(item_texts, rule)

        def find_batch_leaks(texts: pa.Array) -> pa.Array:
            matches = finder.find(texts)
            offsets = np.searchsorted(matches.pop("text"), np.arange(len(texts) + 1))
            fields = {"item_id": item_ids.take(matches.pop("item"))} | matches
            return to_list_array(
                pa.StructArray.from_arrays(fields.values(), list(fields)), offsets
            )

        return find_batch_leaks

    id_type = items.schema["item_id"].dataType.simpleString()
    fields = f"item_id:{id_type},passages:long,item_passages:long,edits:long"
    return apply_text_udf(create_worker, text_col, f"array<struct<{fields}>>")


def _shard_benchmark(benchmark_df: DataFrame, index_chars: int) -> list[DataFrame]:
    """Deduplicate items and hash-partition them into shards of up to about ``index_chars``."""
    items = benchmark_df.select(
        "item_id", text_or_empty("text").alias("text")
    ).distinct()
    num_shards = (
        items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) // index_chars + 1
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), num_shards) == i)
        for i in range(num_shards)
    ]


def find_leaks(
    docs: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    index_chars: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document row and leaked item of ``benchmark_df`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``passages`` (matched passages),
    ``item_passages`` (total passages in the item) and ``edits`` (minimum edit distance). Null or
    empty texts and items never match, items are deduplicated, and ids pass through unchanged.
    Each task indexes about ``index_chars`` characters of the benchmark; a larger benchmark
    requires multiple scans of the documents.
    """
    leak_dfs = [
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.inline(_build_leaks_column(items, text_col, rule)),
        )
        for items in _shard_benchmark(benchmark_df, index_chars)
    ]
    return reduce(DataFrame.union, leak_dfs)


def decontaminate(
    docs: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    index_chars: int = 2_000_000,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag, preserving all columns."""
    for shard_idx, items in enumerate(_shard_benchmark(benchmark_df, index_chars)):
        remaining_df = checkpoint_to_parquet(docs) if shard_idx else docs
        docs = remaining_df.filter(
            F.size(_build_leaks_column(items, text_col, rule)) == 0
        )
    return docs
