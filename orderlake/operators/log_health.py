"""Health metrics for the raw order log: row counts, freshness and delivery latency."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.times import timestamp_literal, utc_day

# Latency percentiles to report, and the percentile_approx accuracy (1 / relative rank error).
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
LATENCY_ACCURACY = 2000


def row_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count raw rows by delete flag and by event type."""
    return [
        F.count_if(F.col("is_deleted") == 0).alias("not_deleted"),
        F.count_if(F.col("is_deleted") == 1).alias("deleted"),
        F.count_if(F.col("event_type") == "CREATED").alias("created_events"),
        F.count_if(F.col("event_type") == "DELETED").alias("deleted_events"),
    ]


def summarize_row_counts(log: DataFrame) -> DataFrame:
    """Compute five raw row counts in a single pass, returning one row per metric."""
    counts = log.agg(F.count("*").alias("all"), *row_count_aggregates())
    return counts.unpivot([], None, "metric", "row_count")


def freshness(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the row count, the latest load time and its age in seconds."""
    last_loaded_at = F.max("created_at")
    return log.agg(
        F.count("*").alias("row_count"),
        last_loaded_at.alias("last_loaded_at"),
        (
            F.unix_seconds(timestamp_literal(as_of)) - F.unix_seconds(last_loaded_at)
        ).alias("seconds_behind"),
    )


def delivery_latency(log: DataFrame, target_ms: int) -> DataFrame:
    """Summarize latency from event time to first load by load date, ignoring later duplicates."""
    first_loaded_at = F.min("created_at")
    events = log.groupBy("order_id", "version", "event_type").agg(
        utc_day(first_loaded_at).alias("load_date"),
        F.try_subtract(F.unix_millis(first_loaded_at), "version").alias("lag"),
    )
    quantiles = F.percentile_approx(
        "lag", list(LATENCY_QUANTILES.values()), LATENCY_ACCURACY
    )
    return events.groupBy("load_date").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("lag") <= target_ms).alias("within_target"),
        F.max("lag").alias("max_ms"),
        *(quantiles[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)),
    )
