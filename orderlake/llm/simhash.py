"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code keys to find candidates.

Fingerprints are deduplicated first, so exact duplicates share one graph node. Distinct fingerprints
are bucketed by key and compared by Hamming distance. Each bucket emits a spanning forest instead of
all matching pairs, which preserves connectivity.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import split_by_size, apply_text_udf
from orderlake.llm.golay import MAX_DISTANCE, GolayHash
from orderlake.operators.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from orderlake.operators.joins import shuffle_join
from orderlake.operators.ranking import first_per_key
from orderlake.session import checkpoint_to_parquet

_FINGERPRINT_BATCH_SIZE = 1 << 13


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the XXH64 hashes (seed 42) of the word shingles, including duplicates. A
    text with fewer than ``shingle_words`` words forms one shingle. Null or blank texts hash to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(raw, shingle_words)
            for raw in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return apply_text_udf(lambda: fingerprint_batch, text, "long")


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    golay = GolayHash()
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, counts = golay.keys(fingerprints)
        yield pa.record_batch(
            {"key": keys, "fingerprint": np.repeat(fingerprints, counts)}
        )


def _build_tiles(fingerprints: DataFrame, slice_size: int) -> DataFrame:
    """Group fingerprints into tiles so that any two that share a key also share a tile.

    Large buckets are hash-partitioned into slices, and each pair of slices forms a tile. This caps
    tiles at roughly ``2 * slice_size`` members and spreads a hot key across many tasks.
    """
    keyed = fingerprints.mapInArrow(_with_keys, "key long, fingerprint long")
    shared_keys = keyed.groupBy("key").count().filter("count > 1")
    num_slices = F.greatest(F.ceil(F.col("count") / slice_size), F.lit(2))
    slice_id = F.pmod(F.xxhash64("fingerprint"), num_slices)
    other_slice_id = F.explode(F.sequence(F.lit(0), num_slices - 1))
    tile_cols = "key", "low", "high"
    return (
        shuffle_join(keyed, shared_keys, "key", "inner")
        .select(
            "key", "fingerprint", slice_id.alias("own"), other_slice_id.alias("other")
        )
        .filter("own != other")
        .selectExpr(
            "key", "fingerprint", "least(own, other) low", "greatest(own, other) high"
        )
        # The join output is partitioned by key, so groupBy alone would keep a bucket in one task.
        .repartition(*tile_cols)
        .groupBy(*tile_cols)
        .agg(F.collect_list("fingerprint").alias("members"))
        .select(F.sort_array("members").alias("members"))
    )


def _build_spanning_forest(tiles: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Union the pairs within ``max_distance`` in each tile and return edges to their roots."""
    members = tiles.flatten().to_numpy()
    sizes = tiles.value_lengths().to_numpy()
    bits = members.view(np.uint64)
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    roots = np.arange(len(members))
    left = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = left[left + offset < tile_ends[left]]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        union_sets(roots, matches, matches + offset)
    return build_star_edges(members, roots)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, slice_size: int = 1024
) -> DataFrame:
    """Transitively cluster distinct fingerprints within Hamming distance ``max_distance``.

    Returns each ``fingerprint`` with its cluster's minimum as ``root``, omitting the roots' rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find all links only up to {MAX_DISTANCE} differing bits"
        )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = batch["members"]
            for chunk in split_by_size(
                tiles.value_lengths().to_numpy(), _FINGERPRINT_BATCH_SIZE
            ):
                yield _build_spanning_forest(tiles[chunk], max_distance)

    edges = _build_tiles(fingerprints.select("fingerprint"), slice_size).mapInArrow(
        verify, EDGE_SCHEMA
    )
    return connected_components(edges).selectExpr(
        "node AS fingerprint", "parent AS root"
    )


def _with_cluster_min_id(df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum id in its cluster as ``first``."""
    nodes = df.groupBy("fingerprint").agg(F.min("id").alias("first"))
    # Each fingerprint expands to 32 keyed rows, which Spark's size estimate does not account for.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = nodes.repartition(num_partitions, F.xxhash64("fingerprint"))
    clusters = cluster_fingerprints(repartitioned, max_distance)
    clustered = nodes.join(clusters.hint("merge"), "fingerprint", "left").selectExpr(
        "fingerprint", "first", "nvl(root, fingerprint) AS root"
    )
    min_ids = clustered.groupBy("root").agg(F.min("first").alias("first"))
    return shuffle_join(clustered.drop("first"), min_ids, "root", "inner").drop("root")


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the minimum id in the connected component, where edges link fingerprints at
    most ``max_distance`` bits apart. Null and empty texts are duplicates of each other. Rows with
    null ids are clustered normally; a component with only null ids has a null ``component_id``.
    """
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    fingerprints = checkpoint_to_parquet(
        docs.select(F.col(id_col).alias("id"), fingerprint)
    )
    min_ids = _with_cluster_min_id(fingerprints, max_distance)
    return shuffle_join(fingerprints, min_ids, "fingerprint", "inner").selectExpr(
        "id AS doc_id", "fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per ``find_near_duplicates`` component, keeping all columns.

    Keeps a row with the minimum id, even when ids are null or duplicated.
    """
    row_key = F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("name"),
        F.xxhash64(text_col).alias("digest"),
    ).alias("id")
    fingerprints = checkpoint_to_parquet(
        docs.select(row_key, simhash(text_col, shingle_words).alias("fingerprint"))
    )
    min_ids = (
        _with_cluster_min_id(fingerprints, max_distance)
        .select(F.col("first").alias("id"))
        .distinct()
    )
    # Match the checkpointed key's exact type, or the join would cast it and reshuffle the texts.
    keyed_docs = docs.select(
        row_key.cast(fingerprints.schema["id"].dataType), F.struct("*").alias("row")
    )
    unique_docs = first_per_key(keyed_docs, ["id"], [F.xxhash64(F.to_json("row"))])
    return unique_docs.join(min_ids.hint("merge"), "id", "left_semi").select("row.*")
