"""Dead-letter records: rejected input, stored with its raw text for inspection and replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTAKE_STAGE = "intake"
DELETE_STAGE = "delete"
PARSE_STAGE = "parse"
ENRICH_STAGE = "enrich"
LOAD_STAGE = "load"

DEAD_LETTER_KEY = ("stage", "source_id")


def to_dead_letters(
    df: DataFrame, stage: str, source_id_col: str, raw_col: str
) -> DataFrame:
    """Convert rows with a non-null ``reason`` to dead letters for the given stage."""
    return df.filter("reason IS NOT NULL").select(
        F.lit(stage).alias("stage"),
        F.col(source_id_col).cast("string").alias("source_id"),
        F.col(raw_col).alias("raw"),
        "reason",
    )


def to_messages(dead_letters: DataFrame) -> DataFrame:
    """Convert dead-lettered messages back to their original message format."""
    return dead_letters.selectExpr(
        "try_cast(source_id AS bigint) AS message_id", "raw AS value"
    )
