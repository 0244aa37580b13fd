"""Maintenance jobs for the order log.

Jobs that take a target accept their source as the target. The log is then rewritten in place via a
full staging copy, so an interruption at any point loses no rows. No stream may write to the log
during a rewrite; ``stream_log_upkeep`` is the stream that runs its own maintenance.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.defaults import GRACE_DAYS
from orderlake.functions.times import DayRange, in_date_ranges, default_to_now
from orderlake.operators import retention
from orderlake.operators.rollups import ROLLUPS
from orderlake.operators.versions import latest_versions
from orderlake.plans.warehouse import COMPACTED_LOAD_ID, rebuild_materialized_rollups
from orderlake.schemas import FACT_COLUMNS, ORDER_LOG
from orderlake.session import cached, run_concurrently
from orderlake.sources.catalog import drop_partitions_below, create_scratch_database
from orderlake.sources.periods import Grain
from orderlake.sources.rewrites import Transform, rewrite_from, recover_rewrite, rewrite
from orderlake.sources.store import Folders, Store, open_source, open_target
from orderlake.sources.table import Table


def compact_log(
    spark: SparkSession, source: Folders, target: str | None = None
) -> DataFrame:
    """Compact the log to the latest version of each order and return the stored result.

    Tombstones are retained so that a late-arriving create cannot restore a deleted order. In-place
    compaction sequentially rewrites only the partitions with new rows since their last compaction.
    """
    source_log = open_source(spark, source).table(ORDER_LOG)
    target_store = open_target(spark, target)
    log = target_store.table(ORDER_LOG)
    recover_rewrite(log)
    if log.is_same_as(source_log) and log.has_load():
        compact_in_place(log)
    else:
        rewrite_from(log, source_log, latest_versions, COMPACTED_LOAD_ID)
        _sync_rollups_with_new_log(target_store, source_log)
    return log.read().select(*FACT_COLUMNS)


def compact_in_place(log: Table) -> None:
    """Compact the partitions that received new rows since their last compaction."""
    for period_number, period in log.periods().items():
        if period.loads() - {COMPACTED_LOAD_ID}:
            rewrite(log, latest_versions, COMPACTED_LOAD_ID, period_number)


def clear_months(store: Store, months: Sequence[DayRange]) -> None:
    """Delete whole months from a store's rollups and then its log, leaving other files untouched."""
    for spec in (*(rollup.table for rollup in ROLLUPS), ORDER_LOG):
        store.table(spec).clear_periods(months)


def _sync_rollups_with_new_log(target: Store, source_log: Table) -> None:
    """Rebuild the rollups if the log came from another store, as its active orders may differ."""
    if not target.table(ORDER_LOG).is_same_as(source_log):
        rebuild_materialized_rollups(target)


def expire_deleted(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Remove all rows of the orders deleted at least ``grace_days`` ago; return the rest."""
    as_of = default_to_now(as_of)
    source_log = open_source(spark, source).table(ORDER_LOG)
    target_store = open_target(spark, target)
    log = target_store.table(ORDER_LOG)
    recover_rewrite(log)
    expire = partial(retention.expire_deleted, as_of=as_of, grace_days=grace_days)
    rewrite_from(log.sized_for(source_log.read()), source_log, expire)
    _sync_rollups_with_new_log(target_store, source_log)
    return log.read().select(*FACT_COLUMNS)


def log_maintenance(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
    keep_from: int | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Drop old months, expire deleted orders and compact the rest.

    ``keep_from`` is the first month to retain, as year * 100 + month; by default all are retained.
    Returns row counts by retention outcome for each month.
    """
    as_of = default_to_now(as_of)
    source_log = open_source(spark, source).table(ORDER_LOG)
    target_store = open_target(spark, target)
    log = target_store.table(ORDER_LOG)
    ranges_to_drop = retention.days_before_month(keep_from)
    recover_rewrite(log)

    def classify_keys(df: DataFrame) -> DataFrame:
        recent = df.filter(~in_date_ranges("order_date", "timestamp", ranges_to_drop))
        return retention.judge_keys(recent, as_of, grace_days)

    def write_report(keys: DataFrame) -> DataFrame:
        dropped = source_log.read(ranges_to_drop)
        return target_store.save(
            "maintenance_report", retention.upkeep_report(keys, dropped)
        )

    if log.is_same_as(source_log):
        report = write_report(classify_keys(log.read()))
        _rewrite_changed_months(
            target_store, report, lambda df: retention.kept_rows(classify_keys(df))
        )
        return report
    with cached(classify_keys(source_log.read())) as keys:
        write_log = partial(log.replace, retention.kept_rows(keys), COMPACTED_LOAD_ID)
        report, _ = run_concurrently(spark, partial(write_report, keys), write_log)
    rebuild_materialized_rollups(target_store)
    return report


def _rewrite_changed_months(
    store: Store, report: DataFrame, transform: Transform
) -> None:
    """Clear the months that lose all their rows, and rewrite those that lose some."""
    log = store.table(ORDER_LOG)
    months_to_clear = []
    months_to_rewrite = []
    for month in report.filter("kept_rows < rows_before").collect():
        month_range = Grain.MONTH.period_of(retention.first_day(month.order_month))
        (months_to_rewrite if month.kept_rows else months_to_clear).append(month_range)
    if log.has_load():
        for period_number in log.periods(months_to_rewrite):
            rewrite(log, transform, COMPACTED_LOAD_ID, period_number)
        clear_months(store, months_to_clear)
    elif months_to_clear or months_to_rewrite:
        # A log not yet partitioned by period is rewritten in full, after updating its rollups.
        clear_months(store, months_to_clear)
        rewrite(log, transform, COMPACTED_LOAD_ID)


def drop_months(
    spark: SparkSession,
    source: Folders,
    *,
    table: str | None = None,
    keep_from: int | None = None,
) -> DataFrame:
    """Store the log as a month-partitioned catalog table and drop partitions before ``keep_from``.

    A missing ``table`` is created from the source, in a scratch database if no name is given.
    Files in other partitions are untouched. Returns a summary of each remaining month.
    """
    source_log = open_source(spark, source).table(replace(ORDER_LOG, appendable=False))
    table = table or f"{create_scratch_database(spark)}.{ORDER_LOG.name}"
    if not spark.catalog.tableExists(table):
        df = source_log.read()
        source_log.sized_for(df).writer(df, grain=Grain.MONTH).saveAsTable(table)
    drop_partitions_below(spark, table, "order_month", keep_from or 0)
    return retention.month_inventory(spark.table(table))
