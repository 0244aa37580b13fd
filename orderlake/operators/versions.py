"""Derive the current state of each order from the append-only order log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ranking import first_per_key
from orderlake.schemas import ORDER_KEY

# The latest row per key sorts highest on these columns. Version ties prefer tombstones, then the
# most recent load. The remaining columns are only tie-breakers to keep the result deterministic.
PRECEDENCE_COLUMNS = ("version", "is_deleted", "created_at", "user_email", "message_id")


def latest_versions(log: DataFrame) -> DataFrame:
    """Return the latest row for each order key, including tombstones."""
    return first_per_key(
        log, ORDER_KEY, [F.desc(column) for column in PRECEDENCE_COLUMNS]
    )


def active_orders(log: DataFrame) -> DataFrame:
    """Return the latest row for each non-deleted order.

    Tombstones are filtered after deduplication; filtering first would restore deleted orders.
    """
    return latest_versions(log).filter("is_deleted = 0")


def version_struct(*columns: str) -> Column:
    """Pack precedence columns and ``columns`` into a struct whose max per key is the latest row."""
    return F.struct(
        *PRECEDENCE_COLUMNS,
        *(column for column in columns if column not in PRECEDENCE_COLUMNS)
    )


def aggregate_by_order_key(log: DataFrame, *columns: str) -> DataFrame:
    """Count ``log_rows`` per order key, with the latest row's precedence fields and ``columns``."""
    return (
        log.groupBy(*ORDER_KEY)
        .agg(
            F.count("*").alias("log_rows"),
            F.max(version_struct(*columns)).alias("latest"),
        )
        .select(*ORDER_KEY, "log_rows", "latest.*")
    )
