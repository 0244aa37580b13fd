"""Test sequence packing: lossless token ID round trips and plans for arbitrary length histograms."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.packing import (
    assemble_sequences,
    pack,
    shortest_pack_first,
    token_pieces,
)
from orderlake.llm.queries import packed_pieces
from orderlake.llm.tokens import TokenizerFile
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import BLANK_TEXTS, column, documents, random_text, table

# Text fragments that exercise edge cases in a byte-level tokenizer's splitting rules.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\xa0\x85\u2003\u3000",
    *[
        "  ",
        "'s",
        "'ll",
        "'",
        "the",
        " The",
        "é",
        "à",
        "ß",
        "ª",
        "×",
        "e\u0301",
        "٣",
        "²",
        "12",
    ],
    *["日本", "😀", ".", "...", "<|endoftext|>", "<|", "|>", "_", "-", "Привет"],
]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list, name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return each sequence's token count, asserting that pieces and sequence IDs are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr("orderlake.llm.tokens._MEMORY_BYTES", 50_000)
    rng = random.Random(1)
    encode = TokenizerFile(tokenizer_path(name)).encoder()
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(6000)]
    batches = [
        pa.array(["x", *texts[start : start + 500]])[1:]
        for start in range(0, 6000, 500)
    ]
    assert [
        ids for batch in batches for ids in encode(batch).to_pylist()
    ] == reference_token_ids(texts, name)
    assert encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_encoder_cache_is_bounded_and_retains_frequent_words(monkeypatch):
    monkeypatch.setattr("orderlake.llm.tokens._MEMORY_BYTES", 20_000)
    encode = TokenizerFile(tokenizer_path()).encoder()
    encode(pa.array([" common" * 50]))
    texts = [
        " ".join(map(str, range(start, start + 100))) for start in range(0, 5000, 100)
    ]
    for text, ids in zip(texts, reference_token_ids(texts)):
        assert encode(pa.array([text])).to_pylist() == [ids]
        assert encode.words.nbytes + encode.ids.nbytes < 25_000
    assert " common" in encode.words.to_pylist()


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_packing_patterns_preserve_length_histogram(histogram):
    patterns = shortest_pack_first(histogram, 64)
    packed_counts = Counter()
    for num_tokens, runs, count in patterns:
        assert num_tokens == sum(length * copies for length, copies in runs) <= 64
        packed_counts.update({length: copies * count for length, copies in runs})
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_assigns_piece_to_shortest_pack():
    runs = {pattern.runs for pattern in shortest_pack_first({8: 1, 6: 1, 2: 1}, 10)}
    assert runs == {((8, 1),), ((6, 1), (2, 1))}


def test_packs_corpus_losslessly_with_low_padding(spark, corpus):
    texts = column(corpus, "documents", "doc_id", "text")
    pieces = collect_dicts(packed_pieces(spark, corpus))
    ids_by_doc = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in zip(texts, reference_token_ids(texts.values()))
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_id, start = piece["doc_id"], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[doc_id],
            len(ids_by_doc[doc_id]),
        )
        packed_counts[doc_id] += piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(
            ids_by_doc[doc_id][start : packed_counts[doc_id]].tobytes()
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.99 * 1024


def test_edge_case_documents_round_trip_through_sequences(spark):
    long_text = random_text(random.Random(2), 3000)
    texts = [*BLANK_TEXTS, long_text, "twice", "twice", "no id", "a" + " a" * 10]
    doc_ids = [0, 1, 2, 3, 4, 4, None, 5]
    pieces_df = token_pieces(
        documents(spark, texts, doc_ids), tokenizer_path(), capacity=12
    )
    actual = Counter()
    for row in collect_dicts(
        assemble_sequences(pack(pieces_df, capacity=12), capacity=12, pad_id=7)
    ):
        ids, num_tokens = np.frombuffer(row["ids"], "<u4").tolist(), row["tokens"]
        assert ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (12 - num_tokens)
        )
        ends = [*row["offsets"][1:], num_tokens]
        actual.update(
            (doc_id, *ids[start:end])
            for doc_id, start, end in zip(row["doc_ids"], row["offsets"], ends)
        )
    assert actual == Counter(
        (doc_id, *[*ids, 0][start : start + 12])
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
        for start in range(0, len(ids) + 1, 12)
    )


def test_skewed_piece_length_is_ranked_across_partitions(spark, many_partitions):
    rows = [(5,)] * 4000 + [(None,), (0,)]
    packed_df = pack(table(spark, rows, "length int"), capacity=16)
    pieces = collect_dicts(packed_df.withColumn("task", F.spark_partition_id()))
    assert Counter(sequence_lengths(pieces)) == {15: 1333, 5: 1}
    assert max(Counter(piece["task"] for piece in pieces).values()) < 2000


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        collect_sorted_tuples(
            assemble_sequences(
                pack(token_pieces(documents(spark, []), tokenizer_path()))
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="longer than 16"):
        pack(table(spark, [(17,)], "length int"), capacity=16)
