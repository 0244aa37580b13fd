"""Test the corpus pipeline on synthetic cases, edge-case rows and empty input. The secret is fake."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from orderlake.llm.tables import read_table
from orderlake.session import checkpoint_to_parquet
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import CONFLICTING_COLUMNS, random_text, write_corpus

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, "string")
)
BENCHMARK_ITEM = random_text(random.Random(1), 30, "abcde")


def make_corpus(corpus_dir, rows: list[tuple]) -> str:
    docs = [
        {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": 0}
        for doc_id, text, lang in rows
    ]
    benchmark = pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]})
    documents = pa.Table.from_pylist(docs, DOCUMENT_SCHEMA)
    return write_corpus(corpus_dir, documents=documents, benchmark=benchmark)


@pytest.fixture
def planted(tmp_path) -> str:
    rng = random.Random(2)
    alphabets = {"aa": "abcde", "zz": "vwxyz"}
    rows = [
        (doc_id, random_text(rng, 60, alphabets[lang]), lang)
        for doc_id, lang in enumerate([*alphabets] * 15)
    ]
    long_text = random_text(rng, 20_000, "abcde")
    rows += [
        (30, long_text, None),
        (31, f"{random_text(rng, 60, 'vwxyz')} password=hunter2hunter2", "zz"),
        (40, None, "aa"),
        (41, "12 34 !", "aa"),
        (50, rows[0][1].upper(), "aa"),
        (51, f"{long_text} abe", "aa"),
        rows[1],
        (60, f"{random_text(rng, 40, 'abcde')} {BENCHMARK_ITEM}", "aa"),
    ]
    return make_corpus(tmp_path, rows)


def test_each_stage_affects_only_targeted_documents(spark, planted):
    docs_df, clean_ids = read_table(spark, planted, "documents"), list(range(32))
    ids_by_stage = [[*clean_ids, 1, 50, 51, 60], [*clean_ids, 60], clean_ids, clean_ids]
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(filter_stages, ids_by_stage, strict=True):
        input_dtypes, docs_df = docs_df.dtypes, checkpoint_to_parquet(
            stage(spark, docs_df, planted)
        )
        assert docs_df.dtypes == input_dtypes
        assert [n for (n,) in collect_sorted_tuples(docs_df, "doc_id")] == sorted(
            expected
        )
    [(doc_id, text, n_chars)] = collect_sorted_tuples(
        docs_df.filter("n_chars > 0"), "doc_id", "text", "n_chars"
    )
    assert doc_id == 31 and text.endswith(" password=[SECRET]") and n_chars == len(text)
    assert {
        n
        for (n,) in collect_sorted_tuples(
            packing_stage(spark, docs_df, planted), "doc_id"
        )
    } == set(clean_ids)


def test_deduplicates_without_broadcast(spark, planted, no_room_to_broadcast):
    deduplicated_df = corpus_pipeline.keep_one_of_each(
        spark, read_table(spark, planted, "documents"), planted
    )
    assert [n for (n,) in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        *range(32),
        40,
        41,
        60,
    ]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, make_corpus(tmp_path, []))
    assert pieces_df.isEmpty() and {"doc_id", "sequence_id", "offset"} < set(
        pieces_df.columns
    )
