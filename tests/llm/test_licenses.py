"""Test license scanning against brute-force containment of each template in each document."""

import random
import re
from itertools import pairwise

from orderlake.llm.license_templates import LICENSE_TEXTS, standard_templates
from orderlake.llm.licenses import (
    MIN_SIMILARITY,
    ROWS_PER_BAND,
    bands_needed,
    scan_licenses,
)
from orderlake.llm.queries import license_matches
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import BLANK_TEXTS, column, documents, random_text, table

TEMPLATE_SCHEMA = "template string, license string, text string"


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def test_best_matches_equal_verbatim_notices_in_corpus(spark, corpus, capsys):
    templates = {
        name: " ".join(words(text))
        for name, _, text in collect_sorted_tuples(standard_templates(spark))
    }
    texts = column(corpus, "documents", "doc_id", "text")
    normalized = {doc_id: " ".join(words(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, name)
        for doc_id in normalized
        for name in templates
        if templates[name] in normalized[doc_id]
    ]
    matches_df = license_matches(spark, corpus)
    assert expected and collect_sorted_tuples(
        matches_df.filter("is_best"), "doc_id", "template"
    ) == sorted(expected)
    matches_df.explain()
    assert not re.search(
        "Python|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_edited_templates_match_only_when_containment_meets_threshold(spark):
    rng = random.Random(1)
    templates = [random_text(rng, size) for size in (3, 4, 6, 7, 12, 25, 60, 150)]
    texts = []
    for _ in range(300):
        edited = rng.choice(templates).split()
        for _ in range(rng.randint(0, 1 + len(edited) // 6)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = ["odd"] * rng.randint(
                0, 1
            )
        prefix, suffix = (random_text(rng, rng.randrange(9)) for _ in range(2))
        texts.append(f"{prefix} {' '.join(edited).upper()}. {suffix}")
    containments = [
        (
            doc_id,
            str(template_id),
            len(bigrams & set(pairwise(words(text)))) / len(bigrams),
        )
        for doc_id, text in enumerate(texts)
        for template_id, bigrams in enumerate(
            set(pairwise(words(template))) for template in templates
        )
    ]
    templates_df = table(
        spark,
        [(str(n), "made-up", text) for n, text in enumerate(templates)],
        TEMPLATE_SCHEMA,
    )
    matches_df = scan_licenses(documents(spark, texts), templates_df, index_words=200)
    expected = [row for row in containments if row[2] >= 0.8]
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "template", "containment")
        == expected
    )
    assert (
        50 < sum(containment < 1 for _, _, containment in expected)
        and len(expected) < 280
    )


def test_handles_edge_case_rows_and_license_at_end_of_long_text(spark):
    filler = random_text(random.Random(2), 100_000)
    split_notice = f"all rights {filler} rights reserved"
    mit_licensed = f"{filler} {LICENSE_TEXTS['MIT'][2]}"
    texts = [*BLANK_TEXTS, split_notice, mit_licensed, *["All rights reserved"] * 3]
    docs_df = documents(spark, texts, [0, 1, 2, 3, 4, 5, 5, None])
    actual = collect_sorted_tuples(
        scan_licenses(docs_df, standard_templates(spark)).drop("template")
    )
    mit_word_count = len(words(LICENSE_TEXTS["MIT"][2]))
    proprietary_matches = [
        (doc_id, "LicenseRef-Proprietary", 1, 0, 3, True) for doc_id in (5, None)
    ]
    assert actual == [
        (4, "MIT", 1, 100_000, 100_000 + mit_word_count, True),
        *proprietary_matches,
    ]


def test_no_matches_without_documents_or_valid_templates(spark):
    assert scan_licenses(documents(spark, []), standard_templates(spark)).isEmpty()
    invalid_templates_df = table(
        spark, [("a", "a", None), ("b", "b", "two words")], TEMPLATE_SCHEMA
    )
    assert scan_licenses(
        documents(spark, ["two words here"]), invalid_templates_df
    ).isEmpty()


def test_band_count_is_minimal_for_target_false_negative_rate():
    band_miss_rate = 1 - MIN_SIMILARITY**ROWS_PER_BAND
    num_bands = bands_needed(1e-5)
    assert band_miss_rate**num_bands <= 1e-5 < band_miss_rate ** (num_bands - 1)
