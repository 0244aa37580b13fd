"""Jobs that read active orders and compute, rebuild, repair, refresh and restate their rollups."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import days_to_ranges, in_date_ranges, default_to_now
from orderlake.operators import products, records, rollups, versions
from orderlake.operators.joins import union_by_name
from orderlake.operators.reconcile import find_rollup_mismatches, rollup_totals
from orderlake.plans import warehouse
from orderlake.plans.shop import read_topic
from orderlake.schemas import (
    DAILY_SALES,
    DISCOUNTED_DAILY_SALES,
    FACT_COLUMNS,
    ORDER_ITEMS,
    ORDER_LOG,
    PRODUCTS,
    RECORD_RECEIPTS,
)
from orderlake.session import run_concurrently
from orderlake.sources.store import Folders, Store, open_source, open_target
from orderlake.sources.table import load_name


class RollupMismatchError(RuntimeError):
    """Newly written rollups do not reconcile with the orders they were built from."""


def _read_active_orders(spark: SparkSession, source: Folders) -> DataFrame:
    return warehouse.read_active(open_source(spark, source))


def active_orders(spark: SparkSession, source: Folders) -> DataFrame:
    """Resolve the log to the current state of every order that is not deleted."""
    return _read_active_orders(spark, source).select(*FACT_COLUMNS)


def daily_sales(spark: SparkSession, source: Folders) -> DataFrame:
    """Aggregate active orders by day under each of the three sales policies."""
    return rollups.daily_sales_by_policy(_read_active_orders(spark, source))


def hourly_sales(
    spark: SparkSession, source: Folders, *, policy: str = "net"
) -> DataFrame:
    """Aggregate active orders by hour, excluding cancelled and refunded orders by default."""
    return rollups.hourly_sales(_read_active_orders(spark, source), policy)


def user_daily(spark: SparkSession, source: Folders) -> DataFrame:
    """Aggregate active orders by customer and day."""
    return rollups.user_daily(_read_active_orders(spark, source)).drop("net_orders")


def status_daily(spark: SparkSession, source: Folders) -> DataFrame:
    """Aggregate active orders by day and current status."""
    return rollups.status_daily(_read_active_orders(spark, source))


def overall_stats(spark: SparkSession, source: Folders) -> DataFrame:
    """Return all-time totals for orders, revenue and customers."""
    return rollups.overall_stats(_read_active_orders(spark, source))


def product_sales(spark: SparkSession, source: Folders) -> DataFrame:
    """List every line item of the active orders with its product name and revenue."""
    store = open_source(spark, source)
    active = warehouse.read_active(store)
    return products.product_sales(active, store.read(ORDER_ITEMS), store.read(PRODUCTS))


def rebuild_rollups(
    spark: SparkSession, source: Folders, target: str | None = None
) -> DataFrame:
    """Recompute all four rollups from the log, overwrite the stored ones and verify them.

    Returns each rollup's row count and totals as read back, alongside the active orders' totals.
    """
    source_store = open_source(spark, source, "rebuild_rollups")
    target_store = open_target(spark, target)
    warehouse.require_matching_log(source_store, target_store)
    with (
        warehouse.cache_rollup_input(warehouse.read_active(source_store)) as active,
        target_store.changing("rebuild_rollups"),
    ):
        warehouse.write_rollups(target_store, active)
        totals = rollup_totals(warehouse.read_stored_rollups(target_store), active)
        report = target_store.save("rebuild_report", totals)
        mismatch_condition = (
            "total_orders <> expected_orders OR total_revenue <> expected_revenue"
        )
        if mismatches := report.filter(mismatch_condition).collect():
            raise RollupMismatchError(
                f"the rollups do not match the active orders: {mismatches}"
            )
    return report


def repair_rollups(spark: SparkSession, source: Folders, target: str) -> DataFrame:
    """Reconcile the target's rollups with the source's log and rewrite only the mismatched days.

    Unlike a rebuild, this leaves correct partitions untouched and the store readable. Returns the
    counts of incorrect and missing rows for each rollup and repaired day.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    warehouse.require_matching_log(source_store, target_store)
    stored_rollups = warehouse.read_stored_rollups(target_store)

    def repair_rollup(
        rollup: rollups.Rollup, mismatches: DataFrame, active: DataFrame
    ) -> None:
        # Collects at most one row per calendar day.
        mismatched_days = (
            mismatches.filter(F.col("rollup_name") == rollup.name)
            .select("order_date")
            .collect()
        )
        if date_ranges := days_to_ranges(day for (day,) in mismatched_days):
            rebuilt = rollup.build(
                active.filter(in_date_ranges("order_date", "timestamp", date_ranges))
            )
            target_store.table(rollup.table).replace_days(rebuilt, date_ranges)

    with warehouse.cache_rollup_input(warehouse.read_active(source_store)) as active:
        all_mismatches = union_by_name(
            *(
                find_rollup_mismatches(rollup, df, active)
                for rollup, df in stored_rollups.items()
            )
        )
        report = target_store.save("repair_report", all_mismatches)
        run_concurrently(
            spark,
            *(
                partial(repair_rollup, rollup, report, active)
                for rollup in stored_rollups
            ),
        )
    return report


def _append_records(source: Store, target: Store, as_of: datetime) -> DataFrame:
    """Load the record topic messages that no earlier run has loaded or rejected.

    Receipts are written last, so an interrupted run is retried under the same load id.
    """
    receipts = target.table(RECORD_RECEIPTS)
    load_id = load_name("records", len(receipts.loads()))
    messages = read_topic(source, records.RECORD_TOPIC)
    new_messages = messages.join(
        receipts.read_without(load_id), "message_id", "left_anti"
    )
    appended = warehouse.load_records(
        target, records.parse_records(new_messages), load_id, as_of
    )
    receipts.append(new_messages, load_id)
    return appended


def refresh_touched_days(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Append pending records to the stored log and refresh only the affected days.

    A target without a log is first bootstrapped with the source's log and its rollups. Returns
    daily sales for the affected days; a day with no remaining orders shows zeros.
    """
    as_of = default_to_now(as_of)
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    warehouse.bootstrap_target(source_store, target_store)
    affected_days = (
        _append_records(source_store, target_store, as_of)
        .select(rollups.order_day())
        .distinct()
    )
    refreshed = affected_days.join(target_store.read(DAILY_SALES), "order_date", "left")
    return refreshed.fillna(0, ["order_count", "total_revenue", "unique_customers"])


def discounted_daily_sales(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Store pending records with their discounts and restate daily revenue net of discounts.

    The source's log is read in place; its files lack the column, which is treated as no discount.
    """
    as_of = default_to_now(as_of)
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    warehouse.back_rollups(source_store, target_store)
    _append_records(source_store, target_store, as_of)
    source_log = source_store.table(ORDER_LOG)
    target_log = target_store.table(ORDER_LOG)
    log_df = (
        target_log.read()
        if target_log.is_same_as(source_log)
        else source_log.read().unionByName(target_log.read())
    )
    sales_table = target_store.table(DISCOUNTED_DAILY_SALES)
    sales_table.replace(rollups.discounted_daily_sales(versions.active_orders(log_df)))
    return sales_table.read()
