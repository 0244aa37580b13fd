"""Test secret detection and redaction. All keys and passwords are fake."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest

from orderlake.llm.queries import secret_spans
from orderlake.llm.secret_samples import build_labelled_samples
from orderlake.llm.secret_scan import Span, train_secret_scanner
from orderlake.llm.tables import read_table
from tests.compare import collect_dicts
from tests.llm.corpus import BLANK_TEXTS, column, documents, table, write_corpus

FAKE_SECRET = "q8ZxT3vKp0LmW7yBn2RfJ9sD"
KINDS = ("assign", "access", "hex")
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
FRAGMENTS = [
    *[
        "token",
        "Api_Key",
        "APIKEY",
        "pa\u017f\u017fword",
        "to\u212aen",
        "secret=",
        "passwd: '",
    ],
    *[
        "AKIA",
        "AKIAB2C3D4",
        "X7Y8Z9",
        "0123456789abcdef",
        "deadbeef",
        "é",
        "😀",
        *' =:"\n.-',
    ],
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    rules = (
        (ASSIGNMENT_PATTERN, re.I, 2, 8),
        ("AKIA[A-Z0-9]+", 0, 0, 16),
        ("[0-9a-f]+", 0, 0, 32),
    )
    spans = [
        (kind, *match.span())
        for kind, (pattern, flags, group, min_length) in zip(KINDS, rules)
        for match in re.finditer(pattern, text, flags | re.A)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark, corpus):
    return train_secret_scanner(
        build_labelled_samples(read_table(spark, corpus, "documents"))
    )


def applied(spark, column_fn, texts: list) -> list:
    rows = collect_dicts(
        documents(spark, texts).select("doc_id", column_fn("text").alias("found"))
    )
    return [row["found"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_known_secret_formats_match_reference_regexes(spark, corpus, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1500)]
    texts += [*BLANK_TEXTS, *column(corpus, "documents", "doc_id", "text").values()]
    write_corpus(
        tmp_path, documents=pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    rows = collect_dicts(secret_spans(spark, str(tmp_path)))
    assert len(rows) == len(texts) and all(
        any(row[f"n_{k}"] for row in rows) for k in KINDS
    )
    for row in rows:
        spans = reference_spans(texts[row["doc_id"]] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            serialized.count(kind) for kind in KINDS
        ]
        assert (
            ",".join(s for s in row["spans"].split(",") if "random" not in s)
            == serialized
        )


def test_distinguishes_unseen_random_strings_from_identifiers(spark, scanner):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ] * 150
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48))) for alphabet in alphabets
    ]
    identifiers = {
        name for module in (pa, pytest, random, re, string) for name in dir(module)
    }
    identifiers = [name for name in identifiers if len(name) >= 16] + [
        "4845168114407329",
        "2025-06-18-report",
    ]
    assert sum(map(bool, applied(spark, scanner.spans, keys))) >= 0.97 * len(keys)
    assert sum(map(bool, applied(spark, scanner.spans, identifiers))) <= 0.03 * len(
        identifiers
    )


def test_corpus_prose_has_few_false_positives(spark, scanner, data_dir):
    docs_df = read_table(spark, str(data_dir / "sf0.1"), "documents")
    kinds_df = docs_df.select("text", scanner.spans("text")["kind"].alias("kinds"))
    flagged_df = kinds_df.filter(
        "array_contains(kinds, 'random') AND text NOT RLIKE '[0-9]'"
    )
    assert flagged_df.count() <= 2


def test_redaction_merges_overlapping_spans_and_scans_full_text(spark, scanner):
    prefix = "wörter und mehr " * 100_000
    texts = [
        f'é token = "{"ab12" * 10}" and {FAKE_SECRET}.',
        f"{prefix}{FAKE_SECRET}",
        "nothing here",
        *BLANK_TEXTS,
    ]
    expected = ['é token = "[SECRET]" and [SECRET].', f"{prefix}[SECRET]", *texts[2:]]
    assert applied(spark, scanner.redact, texts) == expected
    span = Span(
        "random", len(prefix), len(prefix) + len(FAKE_SECRET), len(prefix)
    )._asdict()
    assert applied(spark, scanner.spans, texts)[1:] == [[span], [], [], [], []]


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, scanner):
    texts = [f"é token: {FAKE_SECRET}", f"{'0f' * 16}apikey={FAKE_SECRET}"]
    expected = [
        [Span("assign", 2, 33, 9)],
        [Span("hex", 0, 33, 0), Span("assign", 32, 63, 39)],
    ]
    actual = applied(spark, scanner.spans, texts)
    assert [
        [Span(**s) for s in spans if s["kind"] != "random"] for spans in actual
    ] == expected
    first, second = applied(spark, scanner.redact, texts)
    assert first == "é token: [SECRET]"
    assert second.startswith("[SECRET]") and second.endswith("=[SECRET]")


def test_detects_only_known_formats_without_training_samples(spark):
    samples_df = table(
        spark, [(None, True), ("word", None)], "token string, is_random boolean"
    )
    untrained = train_secret_scanner(samples_df)
    assert applied(
        spark, untrained.redact, [f"{FAKE_SECRET} secret={FAKE_SECRET}"]
    ) == [f"{FAKE_SECRET} secret=[SECRET]"]
    empty_corpus_scanner = train_secret_scanner(
        build_labelled_samples(documents(spark, []))
    )
    assert applied(spark, empty_corpus_scanner.redact, [FAKE_SECRET]) == ["[SECRET]"]
    assert applied(spark, empty_corpus_scanner.spans, []) == []
