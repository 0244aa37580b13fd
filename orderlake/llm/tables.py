"""Helpers for reading corpus tables, taking bounded samples and building small lookup tables."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read the table at ``<corpus>/<name>.parquet``."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def hash_sample_filter(row_hash: Column, size: int, total: int) -> Column:
    """Build a predicate that samples about ``2 * size`` of ``total`` rows by hash, or all if fewer.

    A limit alone would make every task send ``size`` rows to a single partition. Filtering first
    reduces that to about ``2 * size`` rows overall, regardless of the number of tasks.
    """
    return F.pmod(row_hash, max(total, 1)) < 2 * size


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows without starting Python workers on executors."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))
