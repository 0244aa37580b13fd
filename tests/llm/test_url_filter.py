"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from orderlake.llm import url_filter
from orderlake.llm.queries import url_verdicts
from orderlake.llm.url_rules import standard_rules
from tests.compare import assert_rows_equal, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import run_reference_sql, table, write_corpus

PAGES = "page_id long, url string"
PATTERNS = "pattern string, verdict string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "http://telecom/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/x",
        "http://www.example.com/EN/",
        "http://awww.example.com/en/",
    ),
    *(
        "http://a.net?/es/",
        "http://a.net#/es/",
        "http://a.net/es",
        "http://a.net:80/es/",
    ),
    *("http://É.net/fr/a\nb?c#d", "x://a.org/http://a.net/es/"),
    *("http://.net/fr/", "http://net/es/"),
    "http://a.example.com/en/" + "long/" * 20_000,
]


@pytest.mark.parametrize("odd", [False, True])
def test_site_rule_verdicts_match_reference_sql(spark, corpus, tmp_path, odd):
    if odd:
        pages = pa.table({"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS})
        corpus = write_corpus(tmp_path, pages=pages)
    site_verdict_expr = "IF(rule IS NULL, NULL, verdict) AS verdict"
    verdicts_df = url_verdicts(spark, corpus).selectExpr(
        "page_id", "host", "path", "rule", site_verdict_expr
    )
    assert_rows_equal(
        collect_dicts(verdicts_df), run_reference_sql(corpus, "site_verdicts")
    )


def test_falls_back_to_pattern_rules_without_python_udfs(spark, tmp_path, capsys):
    expected = {
        "https://m.casino-win.example.org/1": "block",
        "https://free-bets.example.org/": "block",
        "https://example.org/login?next=1": "block",
        "https://casino.example.com/de/": "allow",
        "https://roads.example.org/alphabets.html": "allow",
        None: "allow",
    }
    pages = pa.table({"page_id": range(len(expected)), "url": list(expected)})
    verdicts_df = url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert [
        verdict
        for _, verdict in collect_sorted_tuples(verdicts_df, "page_id", "verdict")
    ] == list(expected.values())
    verdicts_df.explain()
    assert not re.search(
        "Python|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def fits(pattern: str, address: str) -> bool:
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.endswith("|")
    wildcards = {"*": ".*", "^": r"([^\w.%-]|$)"}
    body = "".join(wildcards.get(char, re.escape(char)) for char in pattern.strip("|"))
    return bool(
        re.search(
            r"^([^/?#]*\.)?" * host_anchored + body + "$" * end_anchored,
            address,
            re.I | re.A,
        )
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_token_index_matches_brute_force(spark, many_partitions, broadcast_bytes):
    rng = random.Random(1)
    fragments = ["ad", "ads", "Bad", "x", "7", "net", *"..//-?=+("]

    def random_string(parts: list[str], min_parts: int, max_parts: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(min_parts, max_parts)))

    addresses = [random_string(fragments, 1, 14) for _ in range(1500)]
    patterns = (
        random_string(["", "||"], 1, 1) + random_string([*fragments, *"*^"], 3, 5)
        for _ in range(300)
    )
    rules = {
        (pattern + random_string(["|"], 0, 1), rng.choice(["allow", "block"]))
        for pattern in patterns
    }
    pages_df = table(
        spark, [(n, f"http://{address}") for n, address in enumerate(addresses)], PAGES
    )
    patterns_df = table(spark, [*rules, (None, "block"), ("x", None)], PATTERNS)
    rules_df = url_filter.pattern_rules(patterns_df)
    verdicts_df = url_filter.classify_urls(
        pages_df, rules_df, default="new", broadcast_bytes=broadcast_bytes
    )
    expected = [
        (
            n,
            *min(
                (
                    (verdict, pattern)
                    for pattern, verdict in rules
                    if fits(pattern, address)
                ),
                default=("new", None),
            ),
        )
        for n, address in enumerate(addresses)
    ]
    assert collect_sorted_tuples(verdicts_df, "page_id", "verdict", "rule") == expected
    assert len({rule for _, _, rule in expected}) > 30


def test_indexes_rule_by_rarest_complete_token(spark):
    patterns = ["||ads.example.com^", "track.example.co", "*.x*"]
    rules_df = url_filter.pattern_rules(
        table(spark, [(p, "block") for p in patterns], PATTERNS)
    )
    token_counts = [("example", 90), ("com", 50), ("ads", 2)]
    token_counts_df = spark.createDataFrame(token_counts, "token string, uses long")
    index = dict(
        collect_sorted_tuples(
            url_filter._index_by_rarest_token(rules_df, token_counts_df),
            "rule",
            "token",
        )
    )
    assert [index[pattern] for pattern in patterns] == ["ads", "example", ""]


def test_preserves_duplicate_pages_and_handles_empty_inputs(spark):
    pages_df = table(spark, [(None, "http://a.net/es/")] * 2, PAGES)
    rules_df = standard_rules(spark)
    assert (
        collect_sorted_tuples(url_filter.classify_urls(pages_df, rules_df), "verdict")
        == [("block",)] * 2
    )
    assert (
        collect_sorted_tuples(
            url_filter.classify_urls(pages_df, rules_df.limit(0)), "verdict"
        )
        == [("allow",)] * 2
    )
    assert url_filter.classify_urls(pages_df.limit(0), rules_df).isEmpty()
