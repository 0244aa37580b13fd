"""Reconciliation checks between the operational store, the order log and the rollups."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import count_sum, money_sum
from orderlake.functions.status import is_counted_by_policy
from orderlake.functions.times import to_utc, timestamp_literal, utc_day
from orderlake.operators.events import EVENT_TOPIC
from orderlake.operators.joins import prefilter_by_hash, union_by_name
from orderlake.operators.outbox import ORDER_DELETED, is_pending, unsent_deletes
from orderlake.operators.records import RECORD_TOPIC
from orderlake.operators.rollups import (
    BY_STATUS,
    BY_USER,
    DAILY,
    HOURLY,
    Rollup,
    status_daily,
)
from orderlake.operators.versions import (
    aggregate_by_order_key,
    latest_versions,
    version_struct,
)
from orderlake.schemas import MONEY_SUM, ORDER_KEY

StoredRollups = Mapping[Rollup, DataFrame]


def _union_stored_and_expected(
    stored: StoredRollups, active_orders: DataFrame
) -> DataFrame:
    """Union stored rollup rows with the totals expected under each rollup's status policy."""
    stored_dfs = [
        df.select(
            F.lit(rollup.name).alias("rollup_name"),
            rollup.day().alias("order_date"),
            F.col("order_count").alias("stored_orders"),
            F.col(rollup.amount).alias("stored_revenue"),
        )
        for rollup, df in stored.items()
    ]
    names = F.array(
        *(F.when(is_counted_by_policy(rollup.policy), rollup.name) for rollup in stored)
    )
    expected = status_daily(active_orders).select(
        F.explode(F.array_compact(names)).alias("rollup_name"),
        "order_date",
        F.col("order_count").alias("expected_orders"),
        F.col("total_amount").alias("expected_revenue"),
    )
    return union_by_name(*stored_dfs, expected)


def _comparison_aggregates() -> list[Column]:
    return [
        count_sum("stored_orders").alias("stored_orders"),
        money_sum("stored_revenue").alias("stored_revenue"),
        count_sum("expected_orders").alias("expected_orders"),
        money_sum("expected_revenue").alias("expected_revenue"),
    ]


def rollup_drift(stored: StoredRollups, active_orders: DataFrame) -> DataFrame:
    """Compare stored order counts and revenue with the active orders, by rollup and day."""
    daily = (
        _union_stored_and_expected(stored, active_orders)
        .groupBy("rollup_name", "order_date")
        .agg(*_comparison_aggregates())
    )
    in_sync = F.expr(
        "stored_orders = expected_orders AND stored_revenue = expected_revenue"
    )
    return daily.withColumn("in_sync", in_sync)


def rollup_totals(stored: StoredRollups, active_orders: DataFrame) -> DataFrame:
    """Return each rollup's row count and stored and expected totals, including empty rollups."""
    names = F.lit([rollup.name for rollup in stored])
    all_rollups = active_orders.sparkSession.tvf.explode(names).toDF("rollup_name")
    return (
        union_by_name(_union_stored_and_expected(stored, active_orders), all_rollups)
        .groupBy("rollup_name")
        .agg(F.count("stored_orders").alias("row_count"), *_comparison_aggregates())
        .withColumnsRenamed(
            {"stored_orders": "total_orders", "stored_revenue": "total_revenue"}
        )
    )


def find_inconsistent_days(stored: StoredRollups) -> DataFrame:
    """Return the days on which the four rollups' totals disagree, such as during a refresh."""
    sales = stored[BY_STATUS].filter(is_counted_by_policy("net"))

    def explode_metrics(
        pair: str, sign: int, rollup: Rollup, df: DataFrame, *metrics: str
    ) -> DataFrame:
        values = [(sign * F.col(name)).cast(MONEY_SUM) for name in metrics]
        day = rollup.day().alias("day")
        return df.select(F.lit(pair).alias("pair"), day, F.posexplode(F.array(values)))

    signed_dfs = [
        explode_metrics("sales", 1, BY_USER, stored[BY_USER], "net_orders"),
        explode_metrics("sales", -1, BY_STATUS, sales, "order_count"),
    ]
    for rollup, baseline in (
        (DAILY, sales),
        (HOURLY, sales),
        (BY_USER, stored[BY_STATUS]),
    ):
        signed_dfs.append(
            explode_metrics(
                rollup.name, 1, rollup, stored[rollup], "order_count", rollup.amount
            )
        )
        signed_dfs.append(
            explode_metrics(
                rollup.name, -1, BY_STATUS, baseline, "order_count", BY_STATUS.amount
            )
        )
    diffs = (
        union_by_name(*signed_dfs)
        .groupBy("day", "pair", "pos")
        .agg(F.sum("col").alias("balance"))
    )
    return diffs.filter("balance <> 0").select("day").distinct()


def find_rollup_mismatches(
    rollup: Rollup, stored: DataFrame, active_orders: DataFrame
) -> DataFrame:
    """Count unexpected and missing rollup rows for each day that has a mismatch.

    Entire rows are compared, so this also detects errors that do not affect the daily totals.
    """
    expected = rollup.build(active_orders).withColumn("copies", F.lit(-1))
    diffs = (
        union_by_name(stored.withColumn("copies", F.lit(1)), expected)
        .groupBy(*rollup.table.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies <> 0")
    )
    day = rollup.day().alias("order_date")
    return diffs.groupBy(F.lit(rollup.name).alias("rollup_name"), day).agg(
        count_sum(F.greatest("copies", F.lit(0))).alias("wrong_rows"),
        F.count_if(F.col("copies") < 0).alias("missing_rows"),
    )


def source_counts(orders: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Compare total, today's and active order counts between the operational store and the log."""
    today = F.lit(to_utc(as_of).date())
    log_orders = (
        latest_versions(log)
        .groupBy("order_id")
        .agg(
            F.max((utc_day("order_date") == today).cast("int")).alias("today"),
            F.count_if(F.col("is_deleted") == 0).alias("active"),
        )
    )
    source_orders = orders.select(
        (utc_day("created_at") == today).cast("int").alias("today"),
        F.isnull("deleted_at").cast("int").alias("active"),
    )

    def count_by_scope(df: DataFrame, count_col: str) -> DataFrame:
        scopes = [count_sum(scope).alias(scope) for scope in ("today", "active")]
        return df.agg(F.count("*").alias("all"), *scopes).unpivot(
            [], None, "scope", count_col
        )

    counts = union_by_name(
        count_by_scope(source_orders, "source_orders"),
        count_by_scope(log_orders, "log_orders"),
    )
    source_count = count_sum("source_orders")
    log_count = count_sum("log_orders")
    return counts.groupBy("scope").agg(
        source_count.alias("source_orders"),
        log_count.alias("log_orders"),
        (source_count - log_count).alias("difference"),
        (source_count == log_count).alias("in_sync"),
    )


def find_mismatched_orders(
    orders: DataFrame, log: DataFrame, as_of: datetime, grace_days: int
) -> DataFrame:
    """Return the orders that differ between the store and the log, with the type of mismatch.

    Orders deleted at least ``grace_days`` ago may have expired, so are not reported as missing.
    """
    combined = union_by_name(
        orders.selectExpr("id AS order_id", "true AS in_source", "deleted_at"),
        aggregate_by_order_key(log).selectExpr(
            "order_id", "log_rows", "is_deleted = 0 AS active"
        ),
    )
    in_source = F.count("in_source") > 0
    active_in_log = F.count_if("active") > 0
    log_rows = count_sum("log_rows")
    deleted_at = F.max("deleted_at")
    past_grace_period = (
        deleted_at <= timestamp_literal(as_of - timedelta(days=grace_days))
    ).eqNullSafe(True)
    finding = (
        F.when(~in_source, "missing_in_source")
        .when(log_rows == 0, F.when(~past_grace_period, "missing_in_log"))
        .when(deleted_at.isNotNull() & active_in_log, "delete_not_applied")
        .when(deleted_at.isNull() & ~active_in_log, "deleted_only_in_log")
    )
    findings = combined.groupBy("order_id").agg(
        finding.alias("finding"), log_rows.alias("log_rows")
    )
    return findings.filter("finding IS NOT NULL")


def trace_missing(
    orders: DataFrame, log: DataFrame, outbox: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the last pipeline stage reached by each order that is missing from the log."""
    order_messages = messages.filter(F.col("topic").isin(EVENT_TOPIC, RECORD_TOPIC))
    combined = union_by_name(
        orders.selectExpr("id AS order_id", "true AS stored"),
        log.selectExpr("order_id", "true AS logged"),
        outbox.select(
            F.col("aggregate_id").alias("order_id"), is_pending().alias("pending")
        ),
        order_messages.select(
            F.col("key").alias("order_id"),
            (F.col("topic") == RECORD_TOPIC).alias("is_record"),
        ),
    )
    outbox_rows = F.count("pending")
    message_count = F.count("is_record")
    stage = (
        F.when(F.count_if("is_record") > 0, "record_topic")
        .when(message_count > 0, "event_topic")
        .when(F.count_if("pending") > 0, "outbox_pending")
        .when(outbox_rows > 0, "lost")
        .otherwise("no_event")
    )
    traced = combined.groupBy("order_id").agg(
        stage.alias("stage"),
        outbox_rows.alias("outbox_rows"),
        message_count.alias("message_count"),
        ((F.count("stored") > 0) & (F.count("logged") == 0)).alias("missing"),
    )
    return traced.filter("missing").drop("missing")


def trace_deletions(
    orders: DataFrame,
    log: DataFrame,
    outbox: DataFrame,
    as_of: datetime,
    grace_days: int,
) -> DataFrame:
    """Return the delete's propagation stage and load latency for each soft-deleted order.

    Once a tombstone is loaded, the stage is ``applied``, or ``still_active`` if the tombstone has a
    different key or is superseded by a later version. Without a tombstone, the stage is
    ``outbox_pending``, ``expired`` (all the order's log rows aged out), ``sent`` or ``no_event``.
    """
    delete_events = outbox.filter(F.col("event_type") == ORDER_DELETED)
    deleted = orders.filter("deleted_at IS NOT NULL").selectExpr(
        "id AS order_id", "deleted_at"
    )
    is_tombstone = F.col("is_deleted") == 1
    log_by_key = prefilter_by_hash(log, deleted, "order_id").groupBy(*ORDER_KEY)
    combined = union_by_name(
        deleted,
        delete_events.select(
            F.col("aggregate_id").alias("order_id"), is_pending().alias("pending")
        ),
        log_by_key.agg(
            F.count_if(is_tombstone).alias("loaded"),
            F.min(F.when(is_tombstone, F.col("created_at"))).alias("loaded_at"),
            (F.max(version_struct())["is_deleted"] == 0).alias("active"),
        ),
    )
    deleted_at = F.max("deleted_at")
    tombstone_count = count_sum("loaded")
    past_grace_period = deleted_at <= timestamp_literal(
        as_of - timedelta(days=grace_days)
    )
    stage = (
        F.when((tombstone_count > 0) & F.bool_or("active"), "still_active")
        .when(tombstone_count > 0, "applied")
        .when(F.bool_or("pending"), "outbox_pending")
        .when((F.count("active") == 0) & past_grace_period, "expired")
        .when(F.count("pending") > 0, "sent")
        .otherwise("no_event")
    )
    traced = combined.groupBy("order_id").agg(
        stage.alias("stage"),
        F.count("pending").alias("delete_events"),
        tombstone_count.alias("tombstones"),
        (F.unix_seconds(F.min("loaded_at")) - F.unix_seconds(deleted_at)).alias(
            "seconds_to_log"
        ),
        deleted_at.isNotNull().alias("deleted"),
    )
    return traced.filter("deleted").drop("deleted")


def deletion_audit(orders: DataFrame, log: DataFrame, outbox: DataFrame) -> DataFrame:
    """Count each user's active and deleted orders in the store and the log, and unsent deletes."""
    source_orders = orders.join(unsent_deletes(outbox), "id", "left")
    combined = union_by_name(
        source_orders.selectExpr(
            "user_id", "deleted_at IS NULL AS live", "unsent_deletes"
        ),
        latest_versions(log).select("user_id", "is_deleted"),
    )
    source_active = F.count_if("live")
    log_active = F.count_if(F.col("is_deleted") == 0)
    return combined.groupBy("user_id").agg(
        source_active.alias("source_active"),
        F.count_if(~F.col("live")).alias("source_deleted"),
        log_active.alias("log_active"),
        F.count_if(F.col("is_deleted") == 1).alias("log_deleted"),
        count_sum("unsent_deletes").alias("unsent_deletes"),
        (source_active == log_active).alias("in_sync"),
    )
