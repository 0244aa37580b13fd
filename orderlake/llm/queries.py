"""Queries that run each operator on a full corpus table with its production settings.

A corpus is a directory with the Parquet tables ``documents`` (doc_id, text, lang), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id,
embedding). Queries that train a model hold out one fold of the documents for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontamination import find_leaks
from orderlake.llm.language_id import train_language_id
from orderlake.llm.license_templates import standard_templates
from orderlake.llm.licenses import scan_licenses
from orderlake.llm.lm_scoring import train_language_model
from orderlake.llm.packing import pack, token_pieces
from orderlake.llm.secret_samples import build_labelled_samples
from orderlake.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, train_secret_scanner
from orderlake.llm.simhash import find_near_duplicates
from orderlake.llm.tables import read_table
from orderlake.llm.top_k import top_k
from orderlake.llm.toxicity import train_toxicity
from orderlake.llm.url_filter import classify_urls
from orderlake.llm.url_rules import standard_rules

# Equivalent DuckDB queries for the results, or parts of results, expressible in plain SQL.
SQL_FOLDER = Path(__file__).parent / "sql"


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in ``fold`` by the CRC-32 of its id. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four of five folds."""
    docs = read_table(spark, corpus, "documents")
    held_out = _in_fold(0, 5)
    model = train_toxicity(docs, read_table(spark, corpus, "labels").filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum.

    Loads ``byte_bpe_50k.json`` from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR.
    """
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(docs, os.path.join(directory, "byte_bpe_50k.json"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack(pieces.select("doc_id", "start", "length", checksum, "doc_tokens"))


def packed_pieces(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_manifest`` for all documents in the corpus."""
    return packing_manifest(read_table(spark, corpus, "documents"), tokenizer_dir)


def license_matches(spark: SparkSession, corpus: str) -> DataFrame:
    """Find standard license texts and notices in each document."""
    return scan_licenses(
        read_table(spark, corpus, "documents"), standard_templates(spark)
    )


def secret_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of the regex spans.

    The result excludes the secret values, so it is safe to share.
    """
    docs = read_table(spark, corpus, "documents")
    scanner = train_secret_scanner(build_labelled_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return docs.select("doc_id", scanner.spans("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.size(filter_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
    )


def simhash_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate cluster."""
    components = find_near_duplicates(read_table(spark, corpus, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every id divisible by 50.

    Components are first quantised by scaling by 256 and flooring, so scores are exact integers.
    """

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    embedding = F.transform("embedding", quantise).alias("embedding")
    vectors = read_table(spark, corpus, "embeddings").select("vec_id", embedding)
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return whether each page is allowed, with the matching site ``rule`` or else ``pattern``."""
    classified = classify_urls(
        read_table(spark, corpus, "pages"), standard_rules(spark)
    )
    is_site_rule = F.col("priority") > 0
    return classified.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute each document's log10 probability with models trained on six of seven folds."""
    docs = read_table(spark, corpus, "documents")
    held_out = _in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model trained on two of three folds."""
    docs = read_table(spark, corpus, "documents")
    held_out = _in_fold(1, 3)
    prediction = (
        train_language_id(docs.filter(~held_out)).predict("text").alias("found")
    )
    return docs.select("doc_id", prediction).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Find documents that contain a benchmark passage, with one row per document and item."""
    docs, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)
