"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are checkpointed as Parquet in the
shared scratch directory, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontamination import decontaminate
from orderlake.llm.language_id import train_language_id
from orderlake.llm.queries import packing_manifest
from orderlake.llm.secret_samples import build_labelled_samples
from orderlake.llm.secret_scan import train_secret_scanner
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.llm.tables import read_table
from orderlake.session import checkpoint_to_parquet

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are not mostly in a labelled language.

    If no document has a ``lang`` label, all documents are dropped.
    """
    return docs.filter(
        train_language_id(docs).predict("text")["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or approximate match of a benchmark passage."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for the affected texts. No documents are dropped."""
    scanner = train_secret_scanner(build_labelled_samples(docs))
    redacted_df = docs.select(
        F.struct("*").alias("old"), scanner.redact("text").alias("text")
    )
    is_changed = F.col("text") != F.col("old.text")
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("old.n_chars"))
    updated_row = (
        F.col("old").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_row.alias("new")).select("new.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into 1,024-token sequences."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus's ``documents`` table and return the packing manifest."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
