"""Builders for small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import statements
from orderlake.llm.queries import SQL_FOLDER
from tests.compare import run_sql

# Input columns that operators must tolerate: names they use internally and names that need quoting.
CONFLICTING_COLUMNS = (
    "id row count score start length offset token words fingerprint rank rule host label key "
    "lot first old new piece vector address a.b"
).split()

BLANK_TEXTS = [None, "", " \t\r\n"]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions, adding any missing conflicting columns."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def documents(
    spark: SparkSession, texts: list[str | None], ids: list | None = None
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    return table(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
    )


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghij"
) -> str:
    """Generate a string of random space-separated words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def write_corpus(corpus_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def column(corpus: str, table_name: str, key_column: str, value_column: str) -> dict:
    """Read a corpus table as a mapping from ``key_column`` to ``value_column``."""
    arrow_table = pq.read_table(f"{corpus}/{table_name}.parquet")
    return dict(
        zip(arrow_table[key_column].to_pylist(), arrow_table[value_column].to_pylist())
    )


def run_reference_sql(corpus: str, query_name: str) -> list[dict]:
    return run_sql(corpus, statements.load_statement(query_name, [SQL_FOLDER]))
