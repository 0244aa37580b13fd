"""Test decontamination against brute-force alignment of every passage with every text."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.decontamination import (
    LeakFinder,
    LeakRule,
    decontaminate,
    find_leaks,
)
from orderlake.llm.queries import benchmark_leaks
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import BLANK_TEXTS, column, documents, random_text, table

ITEM_SCHEMA = "item_id long, text string"


def plain(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    cost = np.zeros_like(offsets)
    for row, char in enumerate(passage, 1):
        cost = np.append(row, np.minimum(cost[:-1] + (chars != char), cost[1:] + 1))
        cost = np.minimum.accumulate(cost - offsets) + offsets
    return cost.min()


def reference_leaks(texts: list[str], items: list[str], rule: LeakRule):
    for text_index, text in enumerate(map(plain, texts)):
        for item_index, item in enumerate(map(plain, items)):
            size = min(len(item), rule.passage_chars)
            starts = [*range(0, len(item) - size, rule.stride), len(item) - size]
            distances = [
                min_substring_edit_distance(item[start : start + size], text)
                for start in starts
            ]
            match_distances = [
                distance
                for distance in distances
                if distance <= size * rule.error_rate + 1e-9
            ]
            if match_distances and size >= rule.min_chars:
                yield text_index, item_index, len(match_distances), len(starts), min(
                    match_distances
                )


def apply_random_edits(rng: random.Random, text: str, rate: float) -> str:
    chars = list(text)
    edit_ops = rng.choice([[(0, "x")], [(1, "")], [(0, "x"), (1, ""), (1, "ж")]])
    for _ in range(round(len(text) * rate)):
        position, (num_deleted, inserted) = rng.randrange(len(chars)), rng.choice(
            edit_ops
        )
        chars[position : position + num_deleted] = inserted
    return "".join(chars)


@pytest.mark.parametrize(
    ("rule", "hits_at_once"),
    [
        (LeakRule(), 1 << 20),
        (LeakRule(40, 15, 0.2, 8), 50),
        (LeakRule(30, 30, 0.0, 1), 7),
    ],
)
def test_candidate_filter_has_no_false_negatives(monkeypatch, rule, hits_at_once):
    monkeypatch.setattr("orderlake.llm.decontamination._HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)
    items = [
        random_text(rng, num_words, "abcé") for num_words in (0, 1, 5, 9, 18, 30)
    ] + ["ha " * 20]
    texts = ["", "ha " * 70]
    for _ in range(120):
        edited_item = apply_random_edits(
            rng, rng.choice(items[1:]), rng.choice([0, 0.05, 0.1, 0.12, 0.25])
        )
        prefix, suffix = (
            random_text(rng, rng.choice([0, 0, 9]), "abcé") for _ in range(2)
        )
        texts.append(prefix + edited_item[rng.choice([0, 0, 3, 40]) :] + suffix)
    actual = LeakFinder(pa.array(items), rule).find(pa.array(texts))
    expected = list(reference_leaks(texts, items, rule))
    assert list(zip(*actual.values())) == expected and len(expected) > 20


def test_finds_benchmark_items_quoted_in_corpus(spark, corpus):
    texts, items = (
        {
            key: plain(text)
            for key, text in column(corpus, table_name, key_column, "text").items()
        }
        for table_name, key_column in (
            ("documents", "doc_id"),
            ("benchmark", "item_id"),
        )
    )
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    actual = collect_sorted_tuples(benchmark_leaks(spark, corpus), "doc_id", "item_id")
    assert expected and actual == sorted(expected)


@pytest.mark.parametrize("index_chars", [150, 10_000])
def test_handles_edge_case_rows_and_sharded_benchmark(spark, index_chars):
    rng = random.Random(2)
    first_item, second_item, long_text = (
        random_text(rng, num_words) for num_words in (15, 30, 300_000)
    )
    rows = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "short"),
    ]
    benchmark = table(spark, rows, ITEM_SCHEMA)
    reformatted = first_item.upper().replace(" ", "!!\n")
    texts = [
        *BLANK_TEXTS,
        "short",
        long_text,
        f"{long_text} {second_item}",
        reformatted,
        reformatted,
    ]
    docs = documents(spark, texts, [0, 1, 2, 3, 4, 5, None, None])
    leaks = find_leaks(docs, benchmark, index_chars=index_chars)
    assert collect_sorted_tuples(leaks, "doc_id", "item_id", "edits") == [
        (5, None, 0),
        *[(None, 1, 0)] * 2,
    ]
    clean_docs = decontaminate(docs, benchmark, index_chars=index_chars)
    assert clean_docs.columns == docs.columns and collect_sorted_tuples(
        clean_docs, "doc_id"
    ) == [(n,) for n in range(5)]


def test_empty_inputs_produce_no_leaks(spark):
    item = "a sentence that is long enough to count"
    assert (
        decontaminate(documents(spark, [item]), table(spark, [], ITEM_SCHEMA)).count()
        == 1
    )
    assert find_leaks(
        documents(spark, []), table(spark, [(1, item)], ITEM_SCHEMA)
    ).isEmpty()
