"""Pack tokenized documents into fixed-length sequences.

The packing plan uses shortest-pack-first histogram packing (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021). It needs only a histogram of piece lengths, so its size
depends on the sequence length, not the corpus size. Pieces are then assigned to slots by rank.

    pieces = token_pieces(docs, "tokenizer.json")
    sequences = assemble_sequences(pack(pieces))
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    spans,
    apply_text_udf,
)
from orderlake.llm.tables import literal_table
from orderlake.llm.tokens import TokenizerFile
from orderlake.session import checkpoint_to_parquet

ID_BYTES = 4
# Each encoder call rehashes the whole word cache, so use larger chunks to amortize that cost.
_CHUNK_BYTES = 2 << 20
_PIECE_SCHEMA = "start:long,length:long,doc_tokens:long,ids:binary"
_SLOT_SCHEMA = "length:long,first_rank:long,end_rank:long,copies:long,first_sequence:long,offset:long"


class Pattern(NamedTuple):
    """A layout shared by ``count`` packs: ``runs`` of (length, copies) totalling ``used`` tokens."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, copies: int, count: int) -> "Pattern":
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + copies
        return Pattern(self.used + length * copies, tuple(runs.items()), count)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Compute packing patterns that exactly cover a histogram of piece lengths.

    Pieces are assigned in descending length order to the shortest packs that have room. Any
    remaining pieces go into as few new packs as possible.
    """
    packs: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].used + length <= capacity:
            shortest = heapq.heappop(packs)
            num_assigned = min(shortest.count, remaining)
            heapq.heappush(packs, shortest.extended(length, 1, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    packs, shortest._replace(count=shortest.count - num_assigned)
                )
            remaining -= num_assigned
        num_full_packs, remainder = divmod(remaining, capacity // length)
        for copies, count in ((capacity // length, num_full_packs), (remainder, 1)):
            if copies and count:
                heapq.heappush(
                    packs, Pattern(length * copies, ((length, copies),), count)
                )
    return sorted(packs, reverse=True)


def _iter_slots(patterns: list[Pattern]) -> Iterator[dict]:
    """Yield the piece rank range, first sequence id and offset for each run of each pattern."""
    next_rank_by_length: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank_by_length.get(length, 0)
            next_rank_by_length[length] = first_rank + copies * pattern.count
            yield {
                "length": length,
                "first_rank": first_rank,
                "end_rank": next_rank_by_length[length],
                "copies": copies,
                "first_sequence": sequence_id,
                "offset": offset,
            }
            offset += length * copies
        sequence_id += pattern.count


def _split_into_pieces(id_lists: pa.Array, end_id: int, capacity: int) -> pa.Array:
    """Append ``end_id`` to each id list and split it into full-size pieces and a remainder."""
    offsets = id_lists.offsets.to_numpy()
    ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    counts = -(-doc_lengths // capacity)
    starts = capacity * spans(np.zeros_like(counts), counts)
    doc_tokens = np.repeat(doc_lengths, counts)
    lengths = np.minimum(doc_tokens - starts, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths * ID_BYTES)),
        pa.py_buffer(ids),
    ]
    blobs = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    fields = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens,
        "ids": blobs,
    }
    return to_list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)),
        lengths_to_offsets(counts),
    )


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split it into pieces that fit a sequence.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` as little-endian uint32 values. A null or empty text yields only
    ``end_id``. Each row is treated as a separate document, even if its id is null or duplicated.
    """
    tokenizer = TokenizerFile(tokenizer_file)

    def create_worker():
        encode = tokenizer.encoder()
        return lambda texts: _split_into_pieces(encode(texts), end_id, capacity)

    pieces = apply_text_udf(
        create_worker, text_col, f"array<struct<{_PIECE_SCHEMA}>>", _CHUNK_BYTES
    )
    return docs.select(F.col(id_col).alias("doc_id"), F.inline(pieces))


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign a zero-based rank within each length, salting common lengths to avoid skew.

    Creates at most eight groups per shuffle partition, plus one per length.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_size = sum(histogram.values()) // (8 * num_partitions) + 1
    salt_counts = (
        {"length": length, "salts": -(-n // group_size)}
        for length, n in histogram.items()
    )
    salts = literal_table(df.sparkSession, salt_counts, "length:long,salts:long")
    salted = df.join(F.broadcast(salts), "length").select(
        "length", "row", "piece", F.pmod(F.xxhash64("row"), "salts").alias("salt")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    group_offsets = (
        salted.groupBy("length", "salt").count().withColumn("before", rank_offset)
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("row")
    )
    return salted.join(F.broadcast(group_offsets), ["length", "salt"]).select(
        "length", "piece", (F.col("before") + rank_in_group - 1).alias("rank")
    )


def pack(
    pieces: DataFrame, *, capacity: int = 1024, length_col: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Existing columns with those names are replaced; all others are preserved. Duplicate rows are
    packed separately. Pieces with a null or non-positive length are dropped. Raises ValueError if
    any piece is longer than ``capacity``.
    """
    payload = pieces.drop("sequence_id", "offset")
    with_row_ids = payload.select(
        F.col(length_col).cast("long").alias("length"),
        F.monotonically_increasing_id().alias("row"),
        F.struct("*").alias("piece"),
    )
    non_empty = checkpoint_to_parquet(with_row_ids).filter("length > 0")
    clipped_length = F.least("length", F.lit(capacity + 1))
    histogram = dict(non_empty.groupBy(clipped_length).count().collect())
    if num_oversized := histogram.get(capacity + 1):
        raise ValueError(f"{num_oversized} pieces are longer than {capacity} tokens")
    plan = _iter_slots(shortest_pack_first(histogram, capacity))
    slots = literal_table(pieces.sparkSession, plan, _SLOT_SCHEMA)
    return (
        _rank_within_length(non_empty, histogram)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(
    packed: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed ``token_pieces`` into training sequences.

    Returns ``sequence_id``, ``tokens`` (the count excluding padding), ``ids``, and the ``doc_ids``
    and ``offsets`` of the pieces, from which attention masks can be derived. The ids are padded to
    ``capacity`` unless the token count is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("tokens")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        F.when(F.bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
