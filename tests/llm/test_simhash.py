"""Test SimHash near-duplicate detection and Golay bucket keys against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import simhash
from orderlake.llm.golay import GolayHash
from orderlake.llm.queries import simhash_components
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import BLANK_TEXTS, column, documents, random_text, write_corpus


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[n : n + 3] for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bits = [
        f"{xxhash.xxh64(' '.join(s).encode(), seed=42).intdigest():064b}"
        for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def reference_components(
    ids: list[int], fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    """Return the minimum ID in each fingerprint's connected component by comparing all pairs."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_corpus_components_match_brute_force(spark, corpus, tmp_path):
    texts = column(corpus, "documents", "doc_id", "text")
    texts |= {-n: f"{texts[n % 50]} edit{n}" for n in range(1, 200)}
    docs = pa.table({"doc_id": [*texts], "text": texts.values()})
    corpus = write_corpus(tmp_path, documents=docs)
    fingerprints = list(map(plain_fingerprint, texts.values()))
    expected = zip(
        texts,
        map("{:016x}".format, fingerprints),
        reference_components(list(texts), fingerprints),
    )
    actual = collect_sorted_tuples(simhash_components(spark, corpus))
    assert actual == sorted(expected) and len({row[2] for row in actual}) < len(
        set(fingerprints)
    )


def test_fingerprints_within_hamming_distance_three_share_a_key():
    bit_positions = (
        bits for size in range(4) for bits in combinations(range(64), size)
    )
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)
    for fingerprint in (0, -1, *np.random.default_rng(1).integers(-(2**63), 2**63, 4)):
        keys, counts = GolayHash().keys(fingerprint ^ flip_masks)
        is_shared = np.isin(keys, keys[: counts[0]])
        assert np.logical_or.reduceat(is_shared, np.cumsum(counts) - counts).all()
        assert 6 <= counts.min() and counts.max() <= 36


@pytest.mark.parametrize("distance", [1, 3])
def test_splitting_hot_buckets_preserves_components(spark, many_partitions, distance):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(rng.choice([values[0], values[-1]]) ^ flip_mask)
    signed = sorted({value - 2**63 for value in values})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    ).coalesce(2)
    expected = zip(signed, reference_components(signed, signed, distance))
    actual = collect_sorted_tuples(
        simhash.cluster_fingerprints(fingerprints_df, distance, slice_size=10)
    )
    assert actual == [(value, root) for value, root in expected if value != root]
    assert (
        simhash._build_tiles(fingerprints_df, 10)
        .agg(F.max(F.size("members")))
        .first()[0]
        < 50
    )


def test_single_bucket_tiles_are_distributed_across_all_partitions(
    spark, many_partitions, monkeypatch
):
    def with_constant_key(batches):
        for batch in batches:
            yield pa.record_batch(
                {"key": [7] * len(batch), "fingerprint": batch["fingerprint"]}
            )

    monkeypatch.setattr(simhash, "_with_keys", with_constant_key)
    tiles_df = simhash._build_tiles(spark.range(0, 100, 1, 2).toDF("fingerprint"), 10)
    assert (
        len(
            {
                partition_id
                for partition_id, _ in tiles_df.select(
                    F.spark_partition_id(), "members"
                ).collect()
            }
        )
        == 4
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = random_text(random.Random(4), 30_000)
    texts = [
        *BLANK_TEXTS,
        long_text,
        f"{long_text} more",
        "É\x1cb\xa0C",
        "Two words",
        "two\tWORDS",
    ]
    texts += ["a", "a", "b"]
    doc_ids = [3, 1, 2, 5, 4, None, None, 6, 7, 7, 7]
    docs_df = documents(spark, texts, doc_ids)
    actual = simhash.find_near_duplicates(docs_df).collect()
    components = [1, 1, 1, 4, 4, None, 6, 6, 7, 7, 7]
    expected = zip(doc_ids, map(plain_fingerprint, texts), components)
    assert sorted(((n, f % 2**64, c) for n, f, c in actual), key=str) == sorted(
        expected, key=str
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (doc_ids[n], texts[n]) for n in (1, 4, 7, 8, 10, 5)
    ]


def test_assigns_components_without_broadcast(spark, no_room_to_broadcast):
    long_text = random_text(random.Random(4), 30_000)
    docs_df = documents(spark, [long_text, f"{long_text} more", "a", "A"], [2, 1, 3, 4])
    components_df = simhash.find_near_duplicates(docs_df)
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
    ]


def test_handles_empty_input_and_rejects_distance_above_three(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="up to 3"):
        simhash.find_near_duplicates(documents(spark, []), max_distance=4)
