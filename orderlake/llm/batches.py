"""Helpers for running vectorized NumPy code on a text column in batches of whole texts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderlake.session import apply_defaults

# Bytes of text processed at a time; intermediate arrays are tens of times larger than the input.
CHUNK_BYTES = 1 << 20
# Arrow batch size; several off-heap copies of each batch exist across the JVM and Python.
BATCH_BYTES = 4 << 20

TextWorker = Callable[[pa.Array], pa.Array]


def configure_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES`` unless the user has configured a size."""
    apply_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def text_or_empty(text_col: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def with_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    """Append ``suffix`` to each text so that words from adjacent texts stay separate."""
    empty, separator = (pa.scalar(value, texts.type) for value in ("", suffix))
    return pc.binary_join_element_wise(texts, empty, separator)


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices that exceed ``target_size`` by at most one item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return split_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Release freed memory to the OS on exit, since Spark reuses the Python worker across tasks.

    Inside the block, Arrow allocates from the same heap as NumPy and other native code, so they
    can reuse each other's freed memory and releasing that one pool covers them all.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        # Arrow releases whichever pool is the default, so the order matters.
        system_pool.release_unused()
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()


def apply_text_udf(
    worker_factory: Callable[[], TextWorker],
    text_col: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a worker to a text column as an Arrow UDF that returns ``return_type``.

    Each task creates one worker. Spark broadcasts any model captured by ``worker_factory``.
    """

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            worker = None
            for texts in batches:
                worker = worker or worker_factory()
                yield pa.concat_arrays(
                    [worker(texts[chunk]) for chunk in text_slices(texts, chunk_bytes)]
                )
            del worker

    configure_batch_size(SparkSession.active())
    return apply(text_or_empty(text_col))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of consecutive true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into a single flat array of indices."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and boundary offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class WordNormalizer:
    """Normalizes texts to code point arrays of lowercase words, each terminated by a single 0.

    Words are runs of letters and digits. All characters outside the Basic Multilingual Plane are
    treated as caseless letters.
    """

    def __init__(self):
        bmp_chars = map(chr, range(0x10000))
        self.folded = np.arange(0x110000, dtype=np.uint32)
        self.folded[:0x10000] = [
            ord(c.lower()[0]) if c.isalnum() else 0 for c in bmp_chars
        ]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points of the normalized texts and their offsets."""
        padded_texts = with_suffix(texts, " ")
        utf32_bytes = byte_view(padded_texts)[0].tobytes().decode().encode("utf-32-le")
        code_points = self.folded.take(np.frombuffer(utf32_bytes, "<u4"))
        in_word = code_points != 0
        is_extra_separator = ~in_word
        is_extra_separator[1:] &= ~in_word[:-1]
        offsets = lengths_to_offsets(pc.utf8_length(padded_texts).to_numpy())
        return code_points[~is_extra_separator], offsets - np.searchsorted(
            np.flatnonzero(is_extra_separator), offsets
        )
