"""Data quality audits and reconciliation for the operational tables and the order log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.defaults import GRACE_DAYS
from orderlake.functions.times import default_to_now
from orderlake.operators import constraints, log_health, reconcile
from orderlake.operators.rollups import ROLLUPS
from orderlake.plans.warehouse import read_active, read_stored_rollups
from orderlake.schemas import (
    LEGACY_ROLLUP_NAMES,
    ORDER_LOG,
    ORDERS,
    OUTBOX,
    TOPIC_MESSAGES,
    TableSpec,
)
from orderlake.sources.store import Folders, open_source


def log_row_counts(spark: SparkSession, source: Folders) -> DataFrame:
    """Count the raw log's rows by delete flag and by event type."""
    return log_health.summarize_row_counts(open_source(spark, source).read(ORDER_LOG))


def load_freshness(
    spark: SparkSession, source: Folders, *, as_of: datetime | None = None
) -> DataFrame:
    """Report the log's row count and the time since its last load."""
    as_of = default_to_now(as_of)
    return log_health.freshness(open_source(spark, source).read(ORDER_LOG), as_of)


def delivery_latency(
    spark: SparkSession, source: Folders, *, target_ms: int = 10_000
) -> DataFrame:
    """Measure daily event-to-log latency against a target, with approximate percentiles."""
    return log_health.delivery_latency(
        open_source(spark, source).read(ORDER_LOG), target_ms
    )


def constraint_violations(spark: SparkSession, source: Folders) -> DataFrame:
    """List operational rows that violate a unique, foreign key, allowed-value or range constraint.

    Fails fast on duplicate primary keys or nulls in required columns.
    """
    store = open_source(spark, source)
    tables = {spec: store.read(spec) for spec in constraints.AUDITED_TABLES}
    constraints.validate_table_integrity(tables)
    return constraints.find_violations(tables)


def rollup_drift(spark: SparkSession, source: Folders) -> DataFrame:
    """Reconcile a store's rollups against its active orders by day."""
    store = open_source(spark, source)
    return reconcile.rollup_drift(read_stored_rollups(store), read_active(store))


def legacy_rollup_drift(spark: SparkSession, source: Folders) -> DataFrame:
    """Reconcile the legacy system's rollups against the active orders by day."""
    store = open_source(spark, source)
    legacy_rollups = {
        rollup: store.read(
            TableSpec(LEGACY_ROLLUP_NAMES[rollup.table], rollup.table.columns)
        )
        for rollup in ROLLUPS
    }
    return reconcile.rollup_drift(legacy_rollups, read_active(store))


def reconcile_source_counts(
    spark: SparkSession, source: Folders, *, as_of: datetime | None = None
) -> DataFrame:
    """Compare total, today's and active order counts between the operational tables and the log."""
    as_of = default_to_now(as_of)
    store = open_source(spark, source)
    return reconcile.source_counts(store.read(ORDERS), store.read(ORDER_LOG), as_of)


def reconcile_source_ids(
    spark: SparkSession,
    source: Folders,
    *,
    as_of: datetime | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """List orders that differ between the operational tables and the log."""
    as_of = default_to_now(as_of)
    store = open_source(spark, source)
    orders = store.read(ORDERS)
    log = store.read(ORDER_LOG)
    return reconcile.find_mismatched_orders(orders, log, as_of, grace_days)


def trace_missing_orders(spark: SparkSession, source: Folders) -> DataFrame:
    """Find the last pipeline stage reached by each order missing from the log."""
    store = open_source(spark, source)
    tables = (store.read(spec) for spec in (ORDERS, ORDER_LOG, OUTBOX, TOPIC_MESSAGES))
    return reconcile.trace_missing(*tables)


def trace_deletions(
    spark: SparkSession,
    source: Folders,
    *,
    as_of: datetime | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Report how far each order's soft delete has propagated toward the log."""
    as_of = default_to_now(as_of)
    store = open_source(spark, source)
    tables = (store.read(spec) for spec in (ORDERS, ORDER_LOG, OUTBOX))
    return reconcile.trace_deletions(*tables, as_of, grace_days)


def deletion_audit(spark: SparkSession, source: Folders) -> DataFrame:
    """Check that each user's deletes have propagated to the log."""
    store = open_source(spark, source)
    return reconcile.deletion_audit(
        store.read(ORDERS), store.read(ORDER_LOG), store.read(OUTBOX)
    )
